"""Validate the fact table grain: one row per valid trip."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.analytics.summaries import (
    GRAIN_PREVIEW_COLUMNS,
    KEY_PREVIEW_COLUMNS,
    preview,
)
from tripmart.functions.clock import duration_minutes
from tripmart.functions.hashing import fingerprint
from tripmart.operators.copies import count_row_occurrences

log = logging.getLogger(__name__)


def check_fact_grain(facts: DataFrame) -> DataFrame:
    """Report total and failed row counts per ``check_name`` without raising. Nulls in checked values are failures.

    ``one_row_per_trip`` fails all but one of the rows that differ only in ``trip_key``. To detect these
    duplicates, only a 128-bit hash and the other check results are shuffled for each row.
    """
    pickup = F.col("pickup_datetime")
    dropoff = F.col("dropoff_datetime")
    rules = {
        "trip_count": F.col("trip_count") == 1,
        "trip_date": F.col("trip_date") == pickup.cast("date"),
        "time_order": dropoff > pickup,
        "duration": F.col("trip_duration_minutes") == duration_minutes(pickup, dropoff),
        "measures": F.expr(
            "trip_distance >= 0 AND fare_amount >= 0 AND total_amount >= 0"
        ),
    }
    hashes = [
        fingerprint(facts.drop("trip_key").columns, seed).alias(f"hash_{seed}")
        for seed in (1, 2)
    ]
    failure_exprs = {name: f"if({name}, 0, copies)" for name in rules} | {
        "one_row_per_trip": "copies - 1"
    }
    count_exprs = {"row_count": "copies", **failure_exprs}
    return (
        count_row_occurrences(
            facts.select(
                *hashes, *(condition.alias(name) for name, condition in rules.items())
            )
        )
        .selectExpr(
            *(
                f"coalesce(sum({expr}), 0) AS {name}"
                for name, expr in count_exprs.items()
            )
        )
        .unpivot("row_count", list(failure_exprs), "check_name", "failed_rows")
        .selectExpr(
            "check_name", "row_count", "failed_rows", "failed_rows = 0 AS passed"
        )
    )


def log_samples(facts: DataFrame, table_name: str) -> None:
    """Log samples of a fact table's key columns and grain columns for manual review."""
    for cols in (KEY_PREVIEW_COLUMNS, GRAIN_PREVIEW_COLUMNS):
        log.info(
            "some rows of %s:\n%s",
            table_name,
            "\n".join(map(str, preview(facts, cols).collect())),
        )
