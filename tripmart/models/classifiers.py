"""Logistic regression classifiers for payment type (card or cash) and passenger survival."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.labels import CARD, CASH, UNKNOWN_PAYMENT
from tripmart.models.logistic import fit_probability
from tripmart.operators.quantiles import impute_median
from tripmart.schemas import RIDE_KEY

# Meters only record tips paid by card. The features are coarse so that billions of trips reduce to a few
# thousand distinct training examples.
_PAYMENT_FEATURES = {
    "tipped": "int(tip_amount != 0)",
    "tolled": "int(tolls_amount > 0)",
    "fare_size": "rint(4 * log1p(fare_amount))",
    "at_night": "int(hour(pickup_datetime) NOT BETWEEN 6 AND 21)",
    "at_weekend": "int(weekday(trip_date) > 4)",
}
# A tip almost perfectly predicts card payment; regularization keeps that coefficient finite.
_PAYMENT_PENALTY = 1e-4

PAYMENT_INPUTS = (
    *RIDE_KEY,
    "trip_date",
    "payment_type_id",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
)

SURVIVAL_FEATURES = ("age", "fare", "parch", "pclass", "sib_sp")


def infer_payment_type(trips: DataFrame, holdout_start: date) -> DataFrame:
    """Predict ``card_probability`` for trips with an unknown payment type and for held-out card and cash trips.

    The model is trained on card and cash trips before ``holdout_start``; if there are none, the result
    is empty. ``trips`` is read twice.
    """
    featurized = trips.withColumns(
        {name: F.expr(sql) for name, sql in _PAYMENT_FEATURES.items()}
    )
    payment = F.col("payment_type_id")
    is_known = payment.isin(CARD, CASH)
    is_train = F.col("trip_date") < holdout_start

    train_df = featurized.where(is_known & is_train).withColumn(
        "by_card", (payment == CARD).cast("int")
    )
    prob = fit_probability(
        train_df, list(_PAYMENT_FEATURES), "by_card", _PAYMENT_PENALTY, tolerance=1e-4
    )
    return featurized.where(
        F.lit(prob is not None)
        & ((payment == UNKNOWN_PAYMENT) | (is_known & ~is_train))
    ).select(
        *RIDE_KEY,
        "payment_type_id",
        "tip_amount",
        "total_amount",
        F.lit(prob).cast("double").alias("card_probability")
    )


def score_survival(passengers: DataFrame) -> DataFrame:
    """Return each record's ``outcome`` and survival ``probability`` from an unregularized fit on all records.

    Missing values are first imputed with the median, and all-null columns are excluded from the model.
    """
    imputed = impute_median(passengers, [*SURVIVAL_FEATURES, "survived"])
    imputed = imputed.selectExpr("*", "int(survived <=> 1) AS outcome")
    # After imputation, only all-null columns still contain nulls, so checking one row is enough.
    first_row = imputed.first()
    features = [
        name for name in SURVIVAL_FEATURES if first_row and first_row[name] is not None
    ]
    prob = fit_probability(imputed, features, "outcome")
    return imputed.select(
        "line_no", "outcome", F.lit(prob).cast("double").alias("probability")
    )
