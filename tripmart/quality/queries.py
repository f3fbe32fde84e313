"""Entry points for the data quality reports. Each runs against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import constraints, copies, profile, quantiles
from tripmart.operators.conform import normalize_columns, union_all
from tripmart.plans import inputs
from tripmart.plans.inputs import BACKFILL, DATASET, RECORDS, REVISIONS, YEAR
from tripmart.plans.trips import clean_trips
from tripmart.quality import (
    audits,
    distributions,
    faults,
    grain,
    near_duplicates,
    profiles,
    repeats,
    sketches,
)
from tripmart.schemas import (
    FACT_REQUIRED_COLUMNS,
    RIDE_KEY,
    SOURCE_MEASURES,
    SOURCE_COLUMNS,
)
from tripmart.scratch import materialize, new_scratch_path
from tripmart.sources.monthly import as_delivery


def _read_source_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.deliveries(spark, data_dir).selectExpr(*SOURCE_COLUMNS)


def _find_trips_below_minimum(
    spark: SparkSession, data_dir: str, rule_name: str
) -> DataFrame:
    """Filter before NaN is converted to null to allow predicate pushdown. Safe because NaN is never below a minimum."""
    raw = normalize_columns(inputs.table(spark, data_dir, RECORDS))
    return faults.filter_trips_with_error(
        as_delivery(raw.where(faults.ERROR_RULES[rule_name])), rule_name
    )


def _union_table_reports(reports: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        report.select(F.lit(name).alias("table_name"), "*")
        for name, report in reports.items()
    )


def raw_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, duplicates and errors in each monthly file, and log a summary for the year."""
    report = materialize(
        profiles.profile_raw_quality(inputs.deliveries(spark, data_dir))
    )
    profiles.log_profile(report)
    return report


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each source column for the year."""
    return profile.null_counts(_read_source_values(spark, data_dir))


def null_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null percentage of each source column for the year."""
    return profile.null_percentages(_read_source_values(spark, data_dir))


def columns_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source columns that contain at least one null."""
    return profile.columns_with_nulls(_read_source_values(spark, data_dir))


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which source columns are null together, and how often."""
    return profiles.find_missing_value_patterns(inputs.deliveries(spark, data_dir))


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each column that cleaning nulls, defaults or alters."""
    return profiles.cleaning_impact(inputs.deliveries(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's rows by the number of months from pickup to the file's month."""
    return profiles.count_late_arrivals(inputs.deliveries(spark, data_dir))


def check_year_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each source year has all twelve months."""
    return profiles.check_year_complete(
        inputs.deliveries(spark, data_dir, BACKFILL, RECORDS)
    )


def upper_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact upper median of each raw measure."""
    return quantiles.upper_median(inputs.deliveries(spark, data_dir), SOURCE_MEASURES)


def time_inverted_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw trips whose dropoff time is at or before their pickup time."""
    return faults.filter_trips_with_error(
        inputs.deliveries(spark, data_dir), "time_inverted"
    )


def negative_amount_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw trips with a negative fare, total, tip or tolls amount."""
    return _find_trips_below_minimum(spark, data_dir, "negative_amount")


def no_passenger_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw trips with a passenger count of zero or less. Null counts are excluded."""
    return _find_trips_below_minimum(spark, data_dir, "no_passenger")


def missing_location_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw trips with a null pickup or dropoff location."""
    return faults.filter_trips_with_error(
        inputs.deliveries(spark, data_dir), "missing_location"
    )


def erroneous_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw trips with any error, with a flag per error rule."""
    return faults.flag_erroneous_trips(inputs.deliveries(spark, data_dir))


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error rate per monthly file and vendor."""
    return faults.compute_error_rate(
        inputs.deliveries(spark, data_dir), "file_name", "vendor_id"
    )


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows that staging drops, with all their rejection reasons."""
    return faults.quarantine(
        inputs.deliveries(spark, data_dir), new_scratch_path(spark, "quarantine")
    )


def bad_row_rules_compared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rows flagged as erroneous with the rows that staging rejects."""
    return faults.compare_bad_row_rules(inputs.deliveries(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and duplicate rows across all of the year's files."""
    return copies.count_duplicates(_read_source_values(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate rows within each file, excluding the first occurrence."""
    return copies.find_duplicate_rows(
        inputs.deliveries(spark, data_dir).selectExpr("file_name", *SOURCE_COLUMNS)
    )


def cross_file_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate trips per pair of files, within a month and across months and years."""
    return repeats.cross_file_duplicates(
        inputs.deliveries(spark, data_dir, BACKFILL, RECORDS)
    )


def conflicting_trip_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rides that still have multiple versions after deduplication."""
    return repeats.find_conflicting_trip_versions(inputs.deliveries(spark, data_dir))


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reversals (rows with a negative total) to the charges they cancel."""
    return repeats.match_reversals(inputs.deliveries(spark, data_dir))


def net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per vendor, net of reversed charges and duplicate ride versions."""
    return repeats.compute_net_revenue(inputs.deliveries(spark, data_dir), YEAR)


def revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that each file revision adds or removes relative to the previous version."""
    return repeats.diff_revisions(
        inputs.deliveries(spark, data_dir),
        inputs.deliveries(spark, data_dir, REVISIONS),
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster fact rows whose pickup and dropoff times each differ by at most one minute."""
    return near_duplicates.find_near_duplicate_clusters(inputs.trips(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate surrogate and business keys in the archived star schema."""
    facts = inputs.table(spark, data_dir, "archive_facts")
    reports = {"archive_facts": constraints.check_unique(facts, ["trip_key"])}
    for dimension, df in inputs.read_archive_dimensions(spark, data_dir).items():
        reports[f"archive_{dimension.table}"] = constraints.check_unique(
            df, [dimension.key, dimension.id]
        )
    return _union_table_reports(reports)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls in each required column of the archived star schema."""
    facts = inputs.table(spark, data_dir, "archive_facts")
    reports = {
        "archive_facts": constraints.check_not_null(facts, FACT_REQUIRED_COLUMNS)
    }
    for dimension, df in inputs.read_archive_dimensions(spark, data_dir).items():
        reports[f"archive_{dimension.table}"] = constraints.check_not_null(
            df, dimension.schema().names
        )
    return _union_table_reports(reports)


def check_fact_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the current and archived fact tables have one row per valid trip, and log samples of both."""
    tables = {
        "fact_trip": inputs.create_fact_table(spark, data_dir).read(),
        "archive_facts": inputs.table(spark, data_dir, "archive_facts"),
    }
    for name, facts in tables.items():
        grain.log_samples(facts, name)
    return _union_table_reports(
        {name: grain.check_fact_grain(facts) for name, facts in tables.items()}
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the referential integrity of the archived fact table's four foreign keys."""
    dimensions = {
        dimension.key: df
        for dimension, df in inputs.read_archive_dimensions(spark, data_dir).items()
    }
    return constraints.check_foreign_keys(
        inputs.table(spark, data_dir, "archive_facts"), dimensions
    )


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and amounts across the raw layer, staging and the fact table."""
    return audits.reconcile_counts(inputs.deliveries(spark, data_dir), YEAR)


def total_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each staged total equals the sum of its charges, per vendor and payment type."""
    return audits.audit_total_amounts(inputs.staged(spark, data_dir))


def layer_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and list the contents of both layers."""
    return audits.build_layer_inventory(
        inputs.create_full_warehouse(spark, data_dir), DATASET, YEAR
    )


def warehouse_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and run its acceptance checks."""
    return audits.run_acceptance_checks(
        inputs.create_full_warehouse(spark, data_dir), DATASET, YEAR
    )


def impute_route_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null distances with the route median, falling back to the pickup location or overall median."""
    return distributions.impute_route_median(
        clean_trips(inputs.deliveries(spark, data_dir))
    )


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows whose fare is an outlier for their route."""
    return distributions.find_route_fare_outliers(
        materialize(inputs.trips(spark, data_dir).select(*RIDE_KEY, "fare_amount"))
    )


def duration_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute plausible trip duration bounds per pickup location."""
    return distributions.compute_duration_limits(inputs.trips(spark, data_dir))


def monthly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the distributions of distance, fare and duration."""
    return distributions.compute_monthly_drift(inputs.trips(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct value and trip counts, per file and for the year."""
    return sketches.distinct_profile(inputs.deliveries(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of each fact measure."""
    return sketches.estimate_measure_quantiles(inputs.trips(spark, data_dir))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which routes account for a large share of the raw rows (heavy hitters)."""
    return sketches.estimate_heavy_routes(inputs.deliveries(spark, data_dir))


def approx_known_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many trips in each republished file are new, using a Bloom filter of the loaded trips."""
    bloom_filter = sketches.build_trip_bloom_filter(
        inputs.deliveries(spark, data_dir), new_scratch_path(spark, "known_trips")
    )
    return sketches.estimate_new_trips(
        inputs.deliveries(spark, data_dir, REVISIONS), bloom_filter
    )
