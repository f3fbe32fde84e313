"""Summary statistics of the warehouse layers, used in run reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.bitsets import count_distinct_in_block, key_block
from tripmart.functions.cleaning import clean_money
from tripmart.functions.exact import exact_sum
from tripmart.operators.conform import union_all
from tripmart.plans.clean_layer import CleanLayer


def summarize_raw_rows(raw_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return ``row_count`` and cleaned ``total_amount`` per group, including duplicate and invalid rows."""
    total_amount = exact_sum(clean_money(F.col("total_amount")))
    return raw_df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"), total_amount.alias("total_amount")
    )


def summarize_clean_tables(clean_layer: CleanLayer) -> DataFrame:
    """Return each clean table's ``row_count`` and, where applicable, its ``max_key`` and summed ``total_amount``."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        key_expr = df.columns[0] if df.columns[0].endswith("_key") else "NULL"
        amount_expr = "total_amount" if "total_amount" in df.columns else "NULL"
        return df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"bigint(max({key_expr})) AS max_key",
            f"cast(sum({amount_expr}) AS decimal(30,2)) AS total_amount",
        )

    return union_all(
        summarize_table(name, table.read())
        for name, table in clean_layer.tables.items()
    )


def summarize_facts_by_month(facts_df: DataFrame) -> DataFrame:
    """Return the trip count, total amount, key range and distinct key count per ``trip_month``."""
    block_stats_df = facts_df.groupBy(
        F.month("trip_date").alias("trip_month"), key_block("trip_key")
    ).agg(
        F.count("*").alias("trips"),
        F.sum("total_amount").alias("total"),
        F.min("trip_key").alias("first_key"),
        F.max("trip_key").alias("last_key"),
        count_distinct_in_block("trip_key").alias("keys"),
    )
    return block_stats_df.groupBy("trip_month").agg(
        F.sum("trips").alias("trips"),
        exact_sum("total").alias("total_amount"),
        F.min("first_key").alias("first_trip_key"),
        F.max("last_key").alias("last_trip_key"),
        F.sum("keys").alias("distinct_keys"),
    )


def summarize_vendor_months(trips_df: DataFrame) -> DataFrame:
    """Aggregate ``trips`` and ``total`` by ``trip_month`` and ``vendor_id``."""
    return trips_df.groupBy(F.month("trip_date").alias("trip_month"), "vendor_id").agg(
        F.count("*").alias("trips"), exact_sum("total_amount").alias("total")
    )


def compare_vendor_months(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Full outer join two ``summarize_vendor_months`` results, filling missing counts and totals with 0."""
    return (
        before_df.alias("old")
        .join(after_df.alias("new"), ["trip_month", "vendor_id"], "full")
        .selectExpr(
            "trip_month",
            "vendor_id",
            "coalesce(old.trips, 0) AS trips_before",
            "coalesce(new.trips, 0) AS trips_after",
            "coalesce(old.total, 0) AS total_before",
            "coalesce(new.total, 0) AS total_after",
        )
    )
