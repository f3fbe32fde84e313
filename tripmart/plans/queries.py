"""Warehouse load, build, merge and export jobs, each run against a directory of input tables.

Jobs that persist data write it to a new directory under ``spark.checkpoint.dir`` and return the
data read back from that location.
"""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.clock import month_period
from tripmart.functions.exact import exact_sum
from tripmart.operators import copies, quantiles
from tripmart.operators.conform import union_all
from tripmart.plans import contents, inputs, merges, star
from tripmart.plans.inputs import BACKFILL, DATASET, RECORDS, REVISIONS, YEAR
from tripmart.plans.migration import MigratedStarSchema
from tripmart.plans.trips import clean_trips, hash_and_clean, is_valid, trip_values
from tripmart.plans.warehouse import LOAD_MONTH_BATCHES
from tripmart.schemas import (
    BOOLEAN,
    FACT,
    FACT_REQUIRED_COLUMNS,
    INT,
    LONG,
    RIDE_KEY,
    SOURCE_MEASURES,
    SOURCE_COLUMNS,
    STAGING,
    STRING,
    TOTAL_TYPE,
    columns,
)
from tripmart.scratch import materialize, new_scratch_path, is_local_mode
from tripmart.session import create_small_df
from tripmart.sources import catalog
from tripmart.sources.csv_files import scan_export, sink_csv
from tripmart.sources.monthly import ALL_MONTHS, file_name
from tripmart.sources.tables import Table

log = logging.getLogger(__name__)

JDBC_URL_SETTING = "spark.tripmart.jdbc.url"

_FILE_ROW_COLUMNS = (*SOURCE_COLUMNS, "source_year", "source_month")


def raw_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the year's twelve files through the landing zone and return the raw table."""
    warehouse = inputs.create_empty_warehouse(spark)
    warehouse.load_raw(inputs.source(spark, data_dir), DATASET, YEAR, ALL_MONTHS)
    return warehouse.raw(DATASET).read().drop("revision")


def loaded_rows_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the year and return the row count for each requested month, or 0 if its file is missing."""
    row_counts = (
        inputs.create_empty_warehouse(spark)
        .raw(DATASET)
        .load(inputs.source(spark, data_dir), YEAR, ALL_MONTHS)
    )
    rows = [(YEAR, month, count) for month, count in row_counts.items()]
    return create_small_df(
        spark, rows, columns(source_year=INT, source_month=INT, row_count=LONG)
    )


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the year's files to the landing zone and return their rows with the original column names."""
    file_names = [file_name(DATASET, YEAR, month) for month in ALL_MONTHS]
    source_df = inputs.table(spark, data_dir, RECORDS)
    landing_dfs = (
        inputs.create_empty_warehouse(spark)
        .landing(inputs.source(spark, data_dir))
        .fetch(file_names)
    )
    return union_all([source_df.limit(0), *landing_dfs]).selectExpr(*source_df.columns)


def union_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the files of all years, resolving schema drift in column names, order and types."""
    return inputs.deliveries(spark, data_dir, BACKFILL, RECORDS).selectExpr(
        *_FILE_ROW_COLUMNS
    )


def ingest_missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load January to April, then incrementally load the full year from a source that has since been revised."""
    raw = inputs.create_empty_warehouse(spark).raw(DATASET)
    raw.load(inputs.source(spark, data_dir), YEAR, LOAD_MONTH_BATCHES[0])
    actions = raw.load_missing(
        inputs.source(spark, data_dir, RECORDS, REVISIONS), YEAR, ALL_MONTHS
    )
    return (
        create_small_df(
            spark, actions.items(), columns(source_month=INT, action=STRING)
        )
        .join(
            contents.summarize_raw_rows(raw.read(YEAR), ["source_month"]),
            "source_month",
            "left",
        )
        .fillna(0)
    )


def overwrite_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each republished month with its latest revision and return the raw table."""
    warehouse = inputs.create_raw_warehouse(spark, data_dir)
    inputs.reload_republished(warehouse, data_dir)
    return warehouse.raw(DATASET).read().selectExpr(*_FILE_ROW_COLUMNS, "revision")


def typed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw row with cleaned values and the derived trip date and duration."""
    return clean_trips(inputs.deliveries(spark, data_dir))


def valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rows that pass staging validation, including duplicates."""
    return inputs.read_valid_rows(spark, data_dir)


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staging rows by ride key, keeping the highest total and breaking ties by highest tip."""
    # Exact duplicates cannot change a maximum, so skip the extra shuffle needed to drop them first.
    cleaned_df = hash_and_clean(
        trip_values(inputs.deliveries(spark, data_dir).where(is_valid()))
    )
    return copies.dedup_by_key(
        cleaned_df, RIDE_KEY, prefer=["total_amount", "tip_amount"]
    )


def stg_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write, validate and return the staging table."""
    clean = inputs.create_empty_warehouse(spark).clean(DATASET, YEAR)
    clean.write_staging(inputs.deliveries(spark, data_dir))
    return clean.staging.read()


def star_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate the four dimension tables, and return the union of their members."""
    clean = inputs.create_empty_warehouse(spark).clean(DATASET, YEAR)
    clean.write_dimensions(inputs.read_valid_rows(spark, data_dir))
    return star.union_dimensions(clean.read_dimensions())


def fact_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write, validate, analyze and return the fact table."""
    return inputs.create_fact_table(spark, data_dir).read()


def write_date_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts clustered by date, read each month back by date range, and return daily totals."""
    fact_table = inputs.create_fact_table(spark, data_dir)
    periods = (month_period(YEAR, month) for month in ALL_MONTHS)
    return (
        union_all(
            fact_table.read_period(start, end).select(
                "trip_date", F.lit(start).alias("period_start"), "total_amount"
            )
            for start, end in periods
        )
        .groupBy("trip_date", "period_start")
        .agg(
            F.count("*").alias("trips"), exact_sum("total_amount").alias("total_amount")
        )
    )


def table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table and return its catalog statistics."""
    fact_table = inputs.create_fact_table(spark, data_dir, analyzed=FACT.names)
    return catalog.read_table_statistics(spark, fact_table.name, FACT.names)


def clean_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the year, rebuild the six clean tables from the raw layer, and summarize each table."""
    return contents.summarize_clean_tables(
        inputs.create_full_warehouse(spark, data_dir).clean(DATASET, YEAR)
    )


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and read the fact table from the catalog, selecting the columns that show its grain."""
    fact_table = inputs.create_full_warehouse(spark, data_dir).clean(DATASET, YEAR).fact
    return spark.table(fact_table.name).selectExpr(
        *FACT_REQUIRED_COLUMNS, "trip_distance", "total_amount", "trip_duration_minutes"
    )


def year_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the year in three batches. The last batch completes the year and triggers the clean build."""
    reports = inputs.create_empty_warehouse(spark).load_year(
        inputs.source(spark, data_dir), DATASET, YEAR
    )
    schema = columns(
        run_no=INT,
        loaded_rows=LONG,
        raw_rows=LONG,
        raw_months=INT,
        clean_built=BOOLEAN,
        staging_rows=LONG,
        fact_rows=LONG,
    )
    return create_small_df(
        spark, [(run_no, *report) for run_no, report in enumerate(reports, 1)], schema
    )


def multi_year_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every available year and build a clean layer for each complete one."""
    years_df = (
        inputs.deliveries(spark, data_dir, BACKFILL, RECORDS)
        .select("source_year")
        .distinct()
    )
    years = sorted(year for (year,) in years_df.collect())
    warehouse = inputs.create_empty_warehouse(spark)
    rows = []
    for year, report in warehouse.backfill(
        inputs.source(spark, data_dir, BACKFILL, RECORDS), DATASET, years
    ).items():
        location_count = total_amount = None
        if report.clean_built:
            clean = warehouse.clean(DATASET, year)
            location_count = clean.dimensions[star.PICKUP_LOCATION].read().count()
            total_amount = clean.read_facts().agg(exact_sum("total_amount")).first()[0]
        metrics = (
            report.raw_rows,
            report.clean_built,
            report.staging_rows,
            report.fact_rows,
        )
        rows.append((year, *metrics, location_count, total_amount))
    schema = columns(
        source_year=INT,
        raw_rows=LONG,
        built=BOOLEAN,
        staging_rows=LONG,
        fact_rows=LONG,
        pickup_locations=LONG,
        total_amount=TOTAL_TYPE,
    )
    return create_small_df(spark, rows, schema)


def clean_refresh_after_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare facts by month and vendor before and after refreshing the clean layer with republished months."""
    warehouse = inputs.create_full_warehouse(spark, data_dir)
    before_df = materialize(
        contents.summarize_vendor_months(warehouse.clean(DATASET, YEAR).read_trips())
    )
    inputs.reload_republished(warehouse, data_dir)
    after_df = contents.summarize_vendor_months(
        warehouse.refresh_clean(DATASET, YEAR).read_trips()
    )
    return contents.compare_vendor_months(before_df, after_df)


def staging_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the year into an empty staging table in three batches and return counts covering every input row."""
    staging_table = inputs.create_empty_warehouse(spark).clean(DATASET, YEAR).staging
    source_df = inputs.deliveries(spark, data_dir)
    rows = []
    for batch_no, months in enumerate(LOAD_MONTH_BATCHES, 1):
        file_names = [file_name(DATASET, YEAR, month) for month in months]
        counts = merges.merge_into_staging(
            staging_table, source_df.where(F.col("file_name").isin(file_names))
        )
        rows.append((batch_no, *counts, staging_table.read().count()))
    schema = columns(
        batch_no=INT,
        **dict.fromkeys(merges.StagingMergeReport._fields, LONG),
        staging_rows=LONG,
    )
    return create_small_df(spark, rows, schema)


def trip_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the original trips, upsert the revisions, and return the current version of each trip."""
    current_trips = merges.CurrentTrips(spark, new_scratch_path(spark, "current_trips"))
    current_trips.upsert(inputs.deliveries(spark, data_dir, RECORDS))
    current_trips.upsert(inputs.deliveries(spark, data_dir, REVISIONS))
    return current_trips.read()


def dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the year's members into the archive dimensions and return each member with its merge status."""
    return _upsert_archive_dimensions(
        spark, data_dir, inputs.read_valid_rows(spark, data_dir)
    )


def _upsert_archive_dimensions(
    spark: SparkSession, data_dir: str, trips_df: DataFrame
) -> DataFrame:
    base_path = new_scratch_path(spark, "dimensions")
    target_tables = {
        d: Table(spark, f"{base_path}/{d.table}", d.schema(LONG))
        for d in star.DIMENSIONS
    }
    return merges.upsert_dimensions(
        inputs.read_archive_dimensions(spark, data_dir), trips_df, target_tables
    )


def fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the year to the archive fact table, continuing its surrogate key sequence, and return the result."""
    history = merges.FactHistory(spark, new_scratch_path(spark, "fact_history"))
    history.start_from(inputs.table(spark, data_dir, "archive_facts"))
    staging_df = inputs.materialize_fact_inputs(spark, data_dir)
    history.append_year(
        staging_df,
        star.split_members(_upsert_archive_dimensions(spark, data_dir, staging_df)),
        YEAR,
    )
    return history.read()


def archive_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the archive to a valid star schema and return both the migrated and the quarantined facts."""
    target = MigratedStarSchema(spark, new_scratch_path(spark, "migration"))
    target.migrate(
        inputs.table(spark, data_dir, "archive_facts"),
        inputs.read_archive_dimensions(spark, data_dir),
    )
    return target.read()


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the passenger CSV file into typed records."""
    return inputs.read_passengers(spark, data_dir)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing passenger counts, distances and amounts in the raw trips with each column's median."""
    raw_df = inputs.deliveries(spark, data_dir).selectExpr("file_name", *SOURCE_COLUMNS)
    return quantiles.impute_median(raw_df, SOURCE_MEASURES)


def export_trips_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staged trips as CSV and read the files back."""
    export_path = new_scratch_path(spark, "trips_csv")
    sink_csv(inputs.staged(spark, data_dir), export_path)
    return scan_export(spark, export_path, STAGING)
