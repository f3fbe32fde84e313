"""Trip duration prediction from distance, route and pickup time."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.schemas import RIDE_KEY, ROUTE_KEY
from tripmart.scratch import materialize

DURATION_INPUTS = (*RIDE_KEY, "trip_date", "trip_distance", "trip_duration_minutes")

# Shrinkage prior: each effect is estimated as if this many extra trips had shown zero effect.
_PRIOR_TRIPS = 20

# Log ratio to the typical distance or pace at which a trip's weight halves: factors of about 55 and 7.
_DISTANCE_OUTLIER_SCALE = 4.0
_PACE_OUTLIER_SCALE = 2.0


def _add_features(trips: DataFrame) -> DataFrame:
    """Add ``log_miles`` and ``time_slot``. A distance of 0 means unmeasured and gives a null ``log_miles``."""
    return trips.selectExpr(
        "*",
        "ln(trip_distance) AS log_miles",
        "hour(pickup_datetime) + if(weekday(pickup_datetime) > 4, 24, 0) AS time_slot",
    )


def _robust_weight(deviation: Column, scale: float) -> Column:
    """Return a weight near 1 for typical values that decays smoothly to 0 for outliers. Nulls get 0."""
    return F.zeroifnull(1 / (1 + F.pow(deviation / scale, 8)))


def _weighted_mean(value: Column, prior_trips: float = 0) -> Column:
    return F.try_divide(F.sum(F.col("weight") * value), F.sum("weight") + prior_trips)


@dataclass(frozen=True)
class DurationModel:
    """Log-linear model: ln(minutes) = intercept + slope * ln(miles) + time slot effect + route effect.

    The terms are fitted sequentially, each with one aggregation over the residuals. Fitting in log space
    targets the typical trip and keeps predictions positive. Trips with an outlying distance or pace
    are downweighted, so faulty meters do not bias the fit.
    """

    intercept: float
    slope: float
    usual_log_miles: float
    time_effects: DataFrame
    route_effects: DataFrame

    @classmethod
    def fit(cls, trips: DataFrame) -> "DurationModel | None":
        """Fit the model in four passes over ``trips``. Return None if the input is empty."""
        # Treat a duration rounded to 0.00 as 0.0025 minutes, the midpoint of the values that round to it.
        log_minutes = F.expr("ln(coalesce(nullif(trip_duration_minutes, 0), 0.0025))")
        train_df = _add_features(trips).withColumn("log_minutes", log_minutes)
        mean_log_minutes, mean_log_miles, mean_log_pace = train_df.selectExpr(
            "avg(log_minutes)",
            "coalesce(avg(log_miles), 0)",
            "coalesce(avg(log_minutes - log_miles), 0)",
        ).first()
        if mean_log_minutes is None:
            return None

        x = F.col("log_miles") - mean_log_miles
        y = F.col("log_minutes")
        weight = _robust_weight(x, _DISTANCE_OUTLIER_SCALE) * _robust_weight(
            y - F.col("log_miles") - mean_log_pace, _PACE_OUTLIER_SCALE
        )
        train_df = train_df.withColumn("weight", weight)
        mean_x, mean_y, mean_xx, mean_xy = train_df.agg(
            *map(_weighted_mean, (x, y, x * x, x * y))
        ).first()
        intercept, slope = mean_log_minutes, 0.0
        if mean_x is not None and mean_xx - mean_x**2 > 1e-12:
            slope = (mean_xy - mean_x * mean_y) / (mean_xx - mean_x**2)
            intercept = mean_y - slope * (mean_x + mean_log_miles)

        residual = y - intercept - slope * F.col("log_miles")
        time_effect = _weighted_mean(residual, _PRIOR_TRIPS).alias("time_effect")
        time_effects = materialize(train_df.groupBy("time_slot").agg(time_effect))
        route_effects = materialize(
            train_df.join(time_effects, "time_slot")
            .groupBy(*ROUTE_KEY)
            .agg(
                _weighted_mean(residual - F.col("time_effect"), _PRIOR_TRIPS).alias(
                    "route_effect"
                ),
                (mean_log_miles + _weighted_mean(x, 1)).alias("route_log_miles"),
            )
        )
        return cls(intercept, slope, mean_log_miles, time_effects, route_effects)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_minutes``, shrinking outlying distances towards the route's typical distance."""
        distance_weight = _robust_weight(
            F.col("log_miles") - self.usual_log_miles, _DISTANCE_OUTLIER_SCALE
        )
        route_log_miles = F.coalesce("route_log_miles", F.lit(self.usual_log_miles))
        log_miles = (
            distance_weight * F.zeroifnull("log_miles")
            + (1 - distance_weight) * route_log_miles
        )
        effects = F.zeroifnull("time_effect") + F.zeroifnull("route_effect")
        log_minutes = self.intercept + self.slope * log_miles + effects
        return (
            _add_features(trips)
            .join(self.time_effects, "time_slot", "left")
            .join(self.route_effects, list(ROUTE_KEY), "left")
            .select(*trips.columns, F.exp(log_minutes).alias("predicted_minutes"))
        )


def predict_held_out_durations(trips: DataFrame, holdout_start: date) -> DataFrame:
    """Train on trips before ``holdout_start`` and predict the rest. Return no rows if the training set is empty."""
    is_train = F.col("trip_date") < holdout_start
    test_df = trips.where(~is_train).select(
        *RIDE_KEY, "trip_distance", "trip_duration_minutes"
    )
    model = DurationModel.fit(trips.where(is_train))
    return (
        model.predict(test_df)
        if model
        else test_df.where("false").selectExpr("*", "double(NULL) AS predicted_minutes")
    )
