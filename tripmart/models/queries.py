"""Queries that fit and apply each model on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.clock import month_period
from tripmart.models import classifiers, demand, duration
from tripmart.plans import inputs
from tripmart.plans.inputs import YEAR
from tripmart.scratch import materialize

HELD_OUT_FROM = date(YEAR, 11, 1)


def duration_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict November and December trip durations with a model trained on the earlier months."""
    trips = materialize(inputs.trips(spark, data_dir).select(*duration.DURATION_INPUTS))
    return duration.predict_held_out_durations(trips, HELD_OUT_FROM)


def payment_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict card payment probability for unlabelled trips and for labelled trips in the last two months."""
    trips = materialize(
        inputs.trips(spark, data_dir).select(*classifiers.PAYMENT_INPUTS)
    )
    return classifiers.infer_payment_type(trips, HELD_OUT_FROM)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast December's daily pickups per location from the rest of the year."""
    return demand.forecast_demand(
        inputs.trips(spark, data_dir), *month_period(YEAR, 12)
    )


def location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup locations into four clusters by time-of-day demand profile."""
    return demand.cluster_locations(inputs.trips(spark, data_dir))


def survival_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's fitted survival probability."""
    passengers = inputs.read_passengers(spark, data_dir).select(
        "line_no", "survived", *classifiers.SURVIVAL_FEATURES
    )
    return classifiers.score_survival(materialize(passengers))
