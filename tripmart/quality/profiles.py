"""Data quality profiles of the raw source files."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.hashing import fingerprint
from tripmart.operators.copies import count_row_occurrences
from tripmart.plans.trips import cleaned_values, is_valid
from tripmart.quality.faults import ERROR_RULES
from tripmart.schemas import AMOUNT_COLUMNS, SOURCE_COLUMNS

log = logging.getLogger(__name__)

# Maps each staging column that cleaning can change to its source column.
_CLEANED_TO_SOURCE_COLUMN = {
    "passenger_count": "passenger_count",
    "trip_distance": "trip_distance",
    "rate_code_id": "ratecode_id",
    "store_and_fwd_flag": "store_and_fwd_flag",
    "pickup_location_id": "pu_location_id",
    "dropoff_location_id": "do_location_id",
    "payment_type_id": "payment_type",
    **{col_name: col_name for col_name in AMOUNT_COLUMNS},
}


def profile_raw_quality(deliveries: DataFrame) -> DataFrame:
    """Compute the ``row_count`` and its ``pct`` of the file for each file and ``metric`` in a single scan.

    The metrics are total rows, nulls per column, duplicates, matches per error rule and erroneous rows.
    Only the file name, a 128-bit hash and one bit per condition are shuffled for each row.
    """
    conditions = {
        **{f"null_{name}": f"{name} IS NULL" for name in SOURCE_COLUMNS},
        **ERROR_RULES,
        "erroneous": " OR ".join(ERROR_RULES.values()),
    }
    metrics = {
        "rows": "sum(copies)",
        "duplicates": "sum(copies - 1)",
        **{
            metric: f"sum(getbit(mask, {bit}) * copies)"
            for bit, metric in enumerate(conditions)
        },
    }
    mask_expr = " | ".join(
        f"if({condition}, {1 << bit}, 0)"
        for bit, condition in enumerate(conditions.values())
    )
    hashes = [
        fingerprint(SOURCE_COLUMNS, seed).alias(f"hash_{seed}") for seed in (1, 2)
    ]
    return (
        count_row_occurrences(
            deliveries.select("file_name", *hashes, F.expr(mask_expr).alias("mask"))
        )
        .groupBy("file_name")
        .agg(
            F.expr("sum(copies) AS file_rows"),
            *(F.expr(f"{sql} AS `{metric}`") for metric, sql in metrics.items()),
        )
        .unpivot(["file_name", "file_rows"], list(metrics), "metric", "row_count")
        .selectExpr(
            "file_name", "metric", "row_count", "100D * row_count / file_rows AS pct"
        )
    )


def log_profile(profile: DataFrame) -> None:
    """Log the columns with nulls and the erroneous row count from a materialized ``profile_raw_quality`` result."""
    totals = dict(profile.groupBy("metric").sum("row_count").collect())
    if totals:
        log.info(
            "columns with nulls: %s",
            [name for name in SOURCE_COLUMNS if totals[f"null_{name}"]],
        )
        log.info(
            "erroneous rows: %d (%.4f%%)",
            totals["erroneous"],
            100 * totals["erroneous"] / totals["rows"],
        )


def find_missing_value_patterns(deliveries: DataFrame) -> DataFrame:
    """Return one row per combination of null columns, with its share of rows and its first and last file.

    Rows are grouped by a null bitmask, which is decoded to column names once per group (at most 2^20 groups).
    """
    column_bits = {name: 1 << position for position, name in enumerate(SOURCE_COLUMNS)}
    mask_expr = " | ".join(
        f"if({name} IS NULL, {bit}, 0)" for name, bit in column_bits.items()
    )
    name_exprs = ", ".join(
        f"if((mask & {bit}) > 0, '{name}', NULL)" for name, bit in column_bits.items()
    )
    return (
        deliveries.groupBy(F.expr(f"{mask_expr} AS mask"), "file_name")
        .count()
        .groupBy("mask")
        .agg(
            F.sum("count").alias("row_count"),
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
        )
        .withColumn(
            "pct",
            100.0 * F.col("row_count") / F.sum("row_count").over(Window.partitionBy()),
        )
        .selectExpr(
            f"concat_ws(',', {name_exprs}) AS missing_columns",
            "row_count",
            "pct",
            "first_file",
            "last_file",
        )
    )


def cleaning_impact(deliveries: DataFrame) -> DataFrame:
    """Count the values in each column that cleaning nulls, defaults, alters or leaves unchanged.

    Cleaning depends only on the value itself, so value counts are computed first and each distinct
    value is cleaned once instead of once per row.
    """
    source_cols = list(_CLEANED_TO_SOURCE_COLUMN.values())
    string_col = "store_and_fwd_flag"
    numeric_exprs = ", ".join(
        "NULL" if name == string_col else f"double({name})" for name in source_cols
    )
    value_counts = (
        deliveries.selectExpr(
            string_col, f"posexplode(array({numeric_exprs})) AS (position, number)"
        )
        .groupBy(
            "position",
            "number",
            F.expr(
                f"if(position = {source_cols.index(string_col)}, {string_col}, NULL) AS {string_col}"
            ),
        )
        .count()
        .selectExpr(
            "*", *(f"number AS {name}" for name in source_cols if name != string_col)
        )
    )

    outcomes = []
    for position, (name, source_col) in enumerate(_CLEANED_TO_SOURCE_COLUMN.items()):
        cleaned = cleaned_values()[name]
        outcome = F.struct(
            cleaned.isNull().alias("null_after"),
            (cleaned != F.col(source_col)).alias("differs"),
        )
        outcomes.append(F.when(F.col("position") == position, outcome))
    # Placeholder rows keep every column in the report when the input is empty, without affecting the counts.
    placeholders = deliveries.sparkSession.range(1).select(
        F.explode(F.lit(list(_CLEANED_TO_SOURCE_COLUMN))).alias("column_name")
    )
    return (
        value_counts.select(
            F.get(F.lit(list(_CLEANED_TO_SOURCE_COLUMN)), "position").alias(
                "column_name"
            ),
            F.expr(f"number IS NULL AND {string_col} IS NULL AS null_before"),
            F.coalesce(*outcomes).alias("outcome"),
            "count",
        )
        .select("column_name", "null_before", "outcome.*", "count")
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.expr("sum(if(null_after AND NOT null_before, count, 0)) AS nulled_rows"),
            F.expr(
                "sum(if(null_before AND NOT null_after, count, 0)) AS defaulted_rows"
            ),
            F.expr("sum(if(differs, count, 0)) AS altered_rows"),
            F.expr(
                "sum(if(NOT differs OR (null_before AND null_after), count, 0)) AS unchanged_rows"
            ),
        )
    )


def count_late_arrivals(deliveries: DataFrame) -> DataFrame:
    """Count each file's rows by the months from pickup to the file's month. Negative values are future-dated."""
    lag_expr = "12 * (source_year - year(tpep_pickup_datetime)) + source_month - month(tpep_pickup_datetime)"
    return (
        deliveries.where("tpep_pickup_datetime IS NOT NULL")
        .groupBy("file_name", F.expr(f"{lag_expr} AS months_late"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_valid()).alias("valid_rows"),
            F.min("tpep_pickup_datetime").alias("first_pickup"),
            F.max("tpep_pickup_datetime").alias("last_pickup"),
        )
    )


def check_year_complete(raw: DataFrame) -> DataFrame:
    """Report the present and missing months of each source year, and whether it is ``ready`` to be built."""
    return (
        raw.groupBy("source_year", "source_month")
        .count()
        .groupBy("source_year")
        .agg(
            F.collect_set("source_month").alias("months"),
            F.sum("count").alias("raw_rows"),
        )
        .selectExpr(
            "source_year",
            "size(months) AS months_present",
            "array_join(array_except(sequence(1, 12), months), ',') AS missing_months",
            "raw_rows",
            "size(months) = 12 AS ready",
        )
    )
