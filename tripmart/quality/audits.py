"""Audits of monetary amounts and warehouse tables."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.analytics.summaries import trips_with_labels
from tripmart.functions.cleaning import clean_money
from tripmart.functions.exact import exact_sum
from tripmart.operators.conform import union_all
from tripmart.operators.copies import count_row_occurrences
from tripmart.operators.profile import row_counts
from tripmart.plans.star import DIMENSIONS
from tripmart.plans.trips import is_valid, trip_values
from tripmart.plans.warehouse import Warehouse
from tripmart.schemas import CHARGE_COLUMNS, LONG, STRING, columns
from tripmart.session import create_small_df
from tripmart.sources import catalog
from tripmart.sources.monthly import ALL_MONTHS

log = logging.getLogger(__name__)

_FACT_SAMPLE_SIZE = 20

# The number of rows a duplicate group contributes to each stage, given the outcome of its retained row.
_STAGES = {
    "raw": "copies",
    "duplicate": "copies - 1",
    "invalid": "int(fate = 'invalid')",
    "staging": "int(fate != 'invalid')",
    "null_vendor": "int(fate = 'null_vendor')",
    "out_of_year": "int(fate = 'out_of_year')",
    "fact": "int(fate = 'fact')",
}


def reconcile_counts(raw_df: DataFrame, year: int) -> DataFrame:
    """Compute the row count and total amount for each ``stage`` in one pass.

    Raw equals duplicate + invalid + staging, and staging equals null_vendor + out_of_year + fact.
    """
    outcome = (
        F.when(~is_valid(), "invalid")
        .when(F.col("vendor_id").isNull(), "null_vendor")
        .when(F.year("tpep_pickup_datetime") != year, "out_of_year")
        .otherwise("fact")
    )
    stage_totals = (
        F.struct(
            F.expr(f"coalesce(sum(trips * ({count_expr})), 0) AS row_count"),
            exact_sum(F.expr(f"amount * ({count_expr})")).alias("total_amount"),
        ).alias(stage)
        for stage, count_expr in _STAGES.items()
    )
    return (
        count_row_occurrences(trip_values(raw_df))
        .groupBy(outcome.alias("fate"), "copies")
        .agg(
            F.count("*").alias("trips"),
            F.sum(clean_money(F.col("total_amount"))).alias("amount"),
        )
        .agg(*stage_totals)
        .unpivot([], list(_STAGES), "stage", "totals")
        .select("stage", "totals.*")
    )


def audit_total_amounts(staging_df: DataFrame) -> DataFrame:
    """Report how often and by how much totals differ from the sum of their charges, by vendor and payment type."""
    return (
        staging_df.where("vendor_id IS NOT NULL")
        .selectExpr(
            "vendor_id",
            "payment_type_id",
            f"total_amount - ({' + '.join(CHARGE_COLUMNS)}) AS difference",
        )
        .groupBy("vendor_id", "payment_type_id", "difference")
        .count()
        .groupBy("vendor_id", "payment_type_id")
        .agg(
            F.sum("count").alias("trips"),
            F.expr("sum(if(difference > 0, count, 0)) AS over_trips"),
            F.expr("sum(if(difference < 0, count, 0)) AS under_trips"),
            exact_sum(F.expr("count * difference")).alias("net_difference"),
            F.expr(
                "min_by(difference, struct(-count, difference)) FILTER (WHERE difference != 0)"
            )
            .cast("decimal(20,2)")
            .alias("usual_difference"),
        )
    )


def count_null_keys(staging_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Count null payment type ids in staging and null payment type keys in the facts. Both should be 0."""
    return union_all(
        df.selectExpr(
            f"'{layer}_null_{column}' AS check_name",
            f"count_if({column} IS NULL) AS observed",
        )
        for layer, df, column in [
            ("staging", staging_df, "payment_type_id"),
            ("fact", facts_df, "payment_type_key"),
        ]
    )


def build_layer_inventory(warehouse: Warehouse, dataset: str, year: int) -> DataFrame:
    """Return the ``row_count`` of each raw month partition and each clean layer table in the catalog."""
    warehouse.publish(dataset, year)
    spark = warehouse.spark
    namespace = warehouse.clean(dataset, year).namespace
    partition_name = F.format_string(f"{dataset}_tripdata_{year}_%02d", "source_month")
    month_counts_df = (
        warehouse.raw(dataset)
        .read(year)
        .groupBy("source_month")
        .agg(F.count("*").alias("row_count"))
    )
    layer_dfs = [
        month_counts_df.select(
            F.lit("raw").alias("layer"), partition_name.alias("table_name"), "row_count"
        )
    ]
    if table_names := catalog.list_tables(spark, namespace):
        table_counts_df = row_counts(
            {name: spark.table(f"{namespace}.{name}") for name in table_names}
        )
        layer_dfs.append(table_counts_df.withColumn("layer", F.lit("clean")))
    return union_all(layer_dfs)


def run_acceptance_checks(warehouse: Warehouse, dataset: str, year: int) -> DataFrame:
    """Run the acceptance checks for a newly built year. Failures are reported in the result, not raised.

    Also logs the table names and two samples of fact rows.
    """
    spark = warehouse.spark
    raw = warehouse.raw(dataset)
    clean = warehouse.clean(dataset, year)
    inventory = build_layer_inventory(warehouse, dataset, year).collect()
    raw_months = sorted(row.table_name for row in inventory if row.layer == "raw")
    clean_counts = {
        row.table_name: row.row_count for row in inventory if row.layer == "clean"
    }
    facts_df = clean.fact.read()
    log.info("raw: %s; clean: %s", raw_months, sorted(clean_counts))
    for df in (facts_df, trips_with_labels(facts_df, clean.read_dimensions())):
        log.info("some facts:\n%s", "\n".join(map(str, df.take(_FACT_SAMPLE_SIZE))))

    checks = [
        (
            "namespaces",
            sum(
                spark.catalog.databaseExists(layer.namespace) for layer in (raw, clean)
            ),
            2,
        ),
        ("raw_tables", len(raw_months), len(ALL_MONTHS)),
        ("clean_tables", len(clean_counts), len(clean.tables)),
        *(
            (name, null_count, 0)
            for name, null_count in count_null_keys(
                clean.staging.read(), facts_df
            ).collect()
        ),
        ("total_staging", clean_counts.get(f"stg_trip_{year}", 0), None),
        ("total_fact_trip", clean_counts.get("fact_trip", 0), None),
        *(
            (dimension.table, clean_counts.get(dimension.table, 0), None)
            for dimension in DIMENSIONS
        ),
    ]
    report_df = create_small_df(
        spark, checks, columns(check_name=STRING, observed=LONG, expected=LONG)
    )
    return report_df.selectExpr(
        "*", "expected IS NULL OR expected = observed AS passed"
    )
