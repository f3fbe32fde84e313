"""Logistic regression fitted with MLlib and scored as a plain column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.copies import count_row_occurrences
from tripmart.scratch import materialize


def fit_probability(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    reg_param: float = 0.0,
    tolerance: float = 1e-12,
) -> Column | None:
    """Fit a model and return the probability that the binary label is 1, or None if ``train_df`` is empty.

    Features must be non-null. Duplicate rows are first collapsed into one weighted row, so each optimiser
    iteration scans only the distinct rows.
    """
    weighted_df = materialize(
        count_row_occurrences(train_df.select(label_col, *feature_cols))
    )
    positive_rate = weighted_df.selectExpr(
        f"sum({label_col} * copies) / sum(copies)"
    ).first()[0]
    if positive_rate is None:
        return None
    if positive_rate in (0, 1) or not feature_cols:
        return F.lit(positive_rate)

    features_df = weighted_df.withColumn(
        "_features", array_to_vector(F.array(*feature_cols).cast("array<double>"))
    )
    model = LogisticRegression(
        featuresCol="_features",
        labelCol=label_col,
        weightCol="copies",
        regParam=reg_param,
        tol=tolerance,
        maxIter=200,
    ).fit(features_df)
    terms = (
        F.col(name) * float(coef)
        for name, coef in zip(feature_cols, model.coefficients.toArray())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
