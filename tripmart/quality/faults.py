"""Detect, report and quarantine bad rows.

An *erroneous* row matches an error rule on its source values. A *rejected* row is one that staging drops.
Neither set contains the other: a negative tip is erroneous but staged, and a null timestamp is rejected
but not erroneous.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.cleaning import clean_money
from tripmart.functions.exact import exact_percentage, exact_sum
from tripmart.plans.trips import is_valid, staging_faults
from tripmart.schemas import SOURCE_SCHEMA, SOURCE_COLUMNS, STRING, columns
from tripmart.sources import storage
from tripmart.sources.tables import Table

# Maps each error type to a SQL predicate on the source columns.
ERROR_RULES = {
    "time_inverted": "tpep_dropoff_datetime <= tpep_pickup_datetime",
    "negative_distance": "trip_distance < 0",
    "negative_amount": "fare_amount < 0 OR total_amount < 0 OR tip_amount < 0 OR tolls_amount < 0",
    "no_passenger": "passenger_count <= 0",
    "missing_location": "pu_location_id IS NULL OR do_location_id IS NULL",
}

QUARANTINE_SCHEMA = columns(columns(file_name=STRING), SOURCE_SCHEMA, reasons=STRING)


def has_error(*rule_names: str) -> Column:
    """Return whether a row matches any of the named ``ERROR_RULES`` (all rules by default). Never null."""
    return F.expr(
        f"({' OR '.join(ERROR_RULES[name] for name in rule_names or ERROR_RULES)}) IS TRUE"
    )


def filter_trips_with_error(deliveries: DataFrame, *rule_names: str) -> DataFrame:
    """Return the file name and source columns of the rows that match ``has_error``."""
    return deliveries.where(has_error(*rule_names)).selectExpr(
        "file_name", *SOURCE_COLUMNS
    )


def flag_erroneous_trips(deliveries: DataFrame) -> DataFrame:
    """Return each erroneous row once, with a boolean column per error rule."""
    return filter_trips_with_error(deliveries).withColumns(
        {name: has_error(name) for name in ERROR_RULES}
    )


def compute_error_rate(deliveries: DataFrame, *group_cols: str) -> DataFrame:
    """Compute total rows, erroneous rows and the error percentage (four decimal places), per group or overall."""
    return (
        deliveries.groupBy(*group_cols)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(has_error()).alias("erroneous_rows"),
        )
        .withColumn(
            "error_pct", exact_percentage(F.col("erroneous_rows"), F.col("row_count"))
        )
    )


def find_rejected_trips(deliveries: DataFrame) -> DataFrame:
    """Return the raw rows that staging drops, with all rejection ``reasons`` as a comma-separated string."""
    reasons = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in staging_faults().items())
    )
    return (
        deliveries.where(~is_valid())
        .selectExpr("file_name", *SOURCE_COLUMNS)
        .withColumn("reasons", reasons)
    )


def quarantine(deliveries: DataFrame, path: str) -> DataFrame:
    """Overwrite the quarantine table with the output of ``find_rejected_trips`` and return the stored rows."""
    storage.require_safe_overwrite(deliveries.sparkSession, path)
    table = Table(deliveries.sparkSession, path, QUARANTINE_SCHEMA)
    table.replace(find_rejected_trips(deliveries).hint("rebalance"))
    return table.read()


def compare_bad_row_rules(deliveries: DataFrame) -> DataFrame:
    """Total each file's rows and amounts for all four combinations of erroneous (``flagged``) and rejected (``dropped``)."""
    totals = deliveries.groupBy(
        "file_name", has_error().alias("is_flagged"), (~is_valid()).alias("is_dropped")
    ).agg(
        F.count("*").alias("row_count"),
        F.sum(clean_money(F.col("total_amount"))).alias("total_amount"),
    )
    match_condition = "flagged = is_flagged AND dropped = is_dropped"
    return (
        totals.selectExpr("*", "explode(array(false, true)) AS flagged")
        .selectExpr("*", "explode(array(false, true)) AS dropped")
        .groupBy("file_name", "flagged", "dropped")
        .agg(
            F.expr(f"sum(if({match_condition}, row_count, 0)) AS row_count"),
            exact_sum(F.expr(f"if({match_condition}, total_amount, 0)")).alias(
                "total_amount"
            ),
        )
    )
