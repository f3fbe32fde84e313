"""Helpers for loading a directory of input tables, used by each package's predefined queries.

``trip_records`` contains the year's monthly files as originally published, ``trip_revisions`` the
republished files and ``trip_backfill`` the files from earlier years. The ``archive_`` tables are a
legacy warehouse's star schema, and ``passenger_csv`` contains the numbered lines of a CSV file.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.hashing import fingerprint, row_hash
from tripmart.operators.conform import normalize_columns
from tripmart.plans.passengers import HEADER, PASSENGER_SCHEMA
from tripmart.plans.star import (
    DIMENSIONS,
    FACT_INPUTS,
    Dimension,
    build_members,
    split_members,
)
from tripmart.plans.trips import (
    RowHash,
    clean_trips,
    select_fact_trips,
    stage_trips,
    filter_valid_trips,
)
from tripmart.plans.warehouse import Warehouse
from tripmart.scratch import materialize, new_scratch_path
from tripmart.sources.csv_files import parse_csv_lines
from tripmart.sources.monthly import ALL_MONTHS, StackedFiles, union_months
from tripmart.sources.tables import DateClusteredTable

DATASET = "yellow"
YEAR = 2025

RECORDS = "trip_records"
REVISIONS = "trip_revisions"
BACKFILL = "trip_backfill"


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one input table without transformations."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def source(spark: SparkSession, data_dir: str, *table_names: str) -> StackedFiles:
    """Return a monthly source over the given trip tables (default: ``trip_records``)."""
    return StackedFiles(
        spark, *(f"{data_dir}/{name}.parquet" for name in table_names or [RECORDS])
    )


def deliveries(spark: SparkSession, data_dir: str, *table_names: str) -> DataFrame:
    """Read raw rows from the given trip tables (default: ``trip_records``), conformed to the declared schema."""
    return union_months(
        table(spark, data_dir, name) for name in table_names or [RECORDS]
    )


def read_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the year's valid, cleaned rows without the deduplication shuffle, for duplicate-insensitive queries."""
    return clean_trips(filter_valid_trips(deliveries(spark, data_dir)))


def staged(
    spark: SparkSession, data_dir: str, hash_func: RowHash = row_hash
) -> DataFrame:
    """Return the rows for the year's staging table."""
    return stage_trips(deliveries(spark, data_dir), hash_func)


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year's trips at fact grain, with business ids."""
    return select_fact_trips(staged(spark, data_dir), YEAR)


def materialize_fact_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the year's staged trips with only the columns needed to build facts."""
    return materialize(staged(spark, data_dir, fingerprint).selectExpr(*FACT_INPUTS))


def create_fact_table(
    spark: SparkSession, data_dir: str, **options
) -> DateClusteredTable:
    """Write and validate the year's fact table without the other layers, passing ``options`` to ``write_fact``."""
    clean_layer = create_empty_warehouse(spark).clean(DATASET, YEAR)
    staged_df = materialize_fact_inputs(spark, data_dir)
    clean_layer.write_fact(
        staged_df, split_members(materialize(build_members(staged_df))), **options
    )
    return clean_layer.fact


def read_archive_dimensions(
    spark: SparkSession, data_dir: str
) -> dict[Dimension, DataFrame]:
    """Read the legacy warehouse's four dimension tables."""
    return {
        dimension: table(spark, data_dir, f"archive_{dimension.table}")
        for dimension in DIMENSIONS
    }


def read_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed passenger records with their ``line_no`` and snake_case column names."""
    lines_df = table(spark, data_dir, "passenger_csv")
    return normalize_columns(
        parse_csv_lines(
            lines_df, "line_text", HEADER, PASSENGER_SCHEMA, keep=["line_no"]
        )
    )


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory, with a unique namespace prefix."""
    return Warehouse(
        spark, new_scratch_path(spark, "warehouse"), prefix=f"w{uuid.uuid4().hex[:12]}_"
    )


def create_raw_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse and load the year's data into its raw layer."""
    warehouse = create_empty_warehouse(spark)
    warehouse.raw(DATASET).load(source(spark, data_dir), YEAR, ALL_MONTHS)
    return warehouse


def create_full_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse with the year's raw and clean layers populated."""
    warehouse = create_raw_warehouse(spark, data_dir)
    warehouse.build_clean(DATASET, YEAR)
    return warehouse


def reload_republished(warehouse: Warehouse, data_dir: str) -> None:
    """Overwrite each republished month in the raw layer with its latest revision."""
    revised_months_df = deliveries(warehouse.spark, data_dir, REVISIONS).select(
        "source_year", "source_month"
    )
    revision_source = source(warehouse.spark, data_dir, REVISIONS)
    for year, months in (
        revised_months_df.distinct()
        .groupBy("source_year")
        .agg(F.collect_set("source_month"))
        .collect()
    ):
        warehouse.raw(DATASET).load(revision_source, year, months, force=True)
