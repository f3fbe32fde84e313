"""Incremental merges into existing tables. All merges are idempotent."""

import logging
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.conform import conform_to_schema, union_all
from tripmart.operators.constraints import require_unique
from tripmart.operators.copies import count_row_occurrences
from tripmart.plans import star
from tripmart.plans.star import DIMENSIONS, Dimension, DimensionTables
from tripmart.plans.trips import (
    clean_trips,
    is_valid,
    trip_values,
    filter_valid_trips,
    with_trip_hash,
)
from tripmart.schemas import (
    FACT,
    FACT_DEFAULTS,
    INT,
    LONG,
    RIDE_KEY,
    STAGED_MEASURE_TYPE,
    STAGING,
    columns,
)
from tripmart.scratch import materialize, release
from tripmart.session import run_concurrently
from tripmart.sources.journal import Journal
from tripmart.sources.tables import DateClusteredTable, Table, cluster_by_day

log = logging.getLogger(__name__)


class StagingMergeReport(NamedTuple):
    """A batch's input row count and its breakdown by merge outcome."""

    offered_rows: int
    invalid_rows: int
    known_rows: int
    inserted_rows: int
    repeated_rows: int


def merge_into_staging(
    staging: DateClusteredTable, raw_df: DataFrame
) -> StagingMergeReport:
    """Insert valid trips that are not already in ``staging``.

    Duplicates have the same pickup date, so the hash lookup only scans the months present in the batch.
    """
    input_count, invalid_count = raw_df.agg(
        F.count("*"), F.count_if(~is_valid())
    ).first()

    inserted_count = duplicate_count = 0
    if input_count > invalid_count:
        new_df = deduped_df = with_trip_hash(
            count_row_occurrences(trip_values(filter_valid_trips(raw_df)))
        )
        if staging.exists():
            deduped_df = materialize(deduped_df)
            existing_df = staging.probe(
                deduped_df.selectExpr(
                    "trip_hash", "date(tpep_pickup_datetime) AS trip_date"
                )
            )
            new_df = deduped_df.join(existing_df, "trip_hash", "left_anti")
        # Collect metrics in the write stage, where Spark counts each task once regardless of retries.
        write_metrics = Observation()
        clustered_df = cluster_by_day(new_df, "tpep_pickup_datetime").observe(
            write_metrics,
            F.count("*").alias("inserted"),
            F.sum(F.col("copies") - 1).alias("repeated"),
        )
        staging.append(clean_trips(clustered_df, keep=["trip_hash"]))
        inserted_count, duplicate_count = (
            write_metrics.get.get(name) or 0 for name in ("inserted", "repeated")
        )
        release(deduped_df)

    report = StagingMergeReport(
        input_count,
        invalid_count,
        input_count - invalid_count - inserted_count - duplicate_count,
        inserted_count,
        duplicate_count,
    )
    log.info("merged into %s: %s", staging.path, report)
    return report


class CurrentTrips:
    """Tracks the latest version of each ride, regardless of the order in which revisions are applied.

    Versions are ranked by revision, then total, tip and payment type. Each ride stores its highest-ranked
    version overall and its highest-ranked original (revision 0). Both are maxima, so upserts are commutative
    and idempotent. If a job fails while swapping a month's partition, recover by reapplying all files.
    """

    _VERSION = columns(
        revision=INT,
        total_amount=STAGED_MEASURE_TYPE,
        tip_amount=STAGED_MEASURE_TYPE,
        payment_type_id=INT,
    )
    _KEY = (*RIDE_KEY, "trip_date")

    def __init__(self, spark: SparkSession, path: str) -> None:
        key_types = {name: STAGING[name].dataType for name in self._KEY}
        self.table = DateClusteredTable(
            spark,
            path,
            columns(**key_types, newest=self._VERSION, original=self._VERSION),
        )

    def upsert(self, raw_df: DataFrame) -> None:
        """Upsert valid rows with a non-null vendor, rewriting only the months that contain changed rides."""
        version_expr = f"struct({', '.join(self._VERSION.names)})"
        incoming_df = materialize(
            clean_trips(filter_valid_trips(raw_df), keep=["revision"])
            .where("vendor_id IS NOT NULL")
            .groupBy(*self._KEY)
            .agg(
                F.expr(f"max({version_expr}) AS newest"),
                F.expr(f"max(if(revision = 0, {version_expr}, NULL)) AS original"),
            )
        )
        existing_df = self.table.probe(incoming_df.select(*self._KEY)).selectExpr(
            *self._KEY, "struct(newest, original) AS held"
        )
        changed_df = materialize(
            incoming_df.join(existing_df, list(self._KEY), "left")
            .withColumns(
                {
                    name: F.greatest(name, f"held.{name}")
                    for name in ("newest", "original")
                }
            )
            .where("NOT (newest <=> held.newest AND original <=> held.original)")
            .drop("held")
        )
        unchanged_df = self.table.probe(changed_df.select(*self._KEY), "left_anti")
        self.table.replace_partitions(
            union_all([unchanged_df, cluster_by_day(changed_df, "trip_date")])
        )
        release(incoming_df, changed_df)

    def read(self) -> DataFrame:
        """Return one row per ride with its revision ``status``: ``inserted``, ``updated`` or ``unchanged``."""
        value_cols = ("payment_type_id", "tip_amount", "total_amount")
        change_condition = " OR ".join(
            f"newest.{name} != original.{name}" for name in value_cols
        )
        return self.table.read().selectExpr(
            *RIDE_KEY,
            "newest.revision",
            *(f"newest.{name}" for name in value_cols),
            f"CASE WHEN original IS NULL THEN 'inserted' WHEN {change_condition} THEN 'updated' ELSE 'unchanged' END AS status",
        )


def upsert_dimensions(
    existing_dimensions: DimensionTables,
    trips_df: DataFrame,
    targets: Mapping[Dimension, Table],
) -> DataFrame:
    """Write the ``upsert_members`` result to the four targets and return it. Targets may be the existing tables."""
    members_df = materialize(
        star.upsert_members(star.union_dimensions(existing_dimensions), trips_df)
    )
    require_unique(members_df, ["dimension", "member_id"], "a dimension")
    run_concurrently(
        trips_df.sparkSession,
        *(partial(table.replace, d.rows(members_df)) for d, table in targets.items()),
    )
    return members_df


class FactHistory:
    """A fact table initialized from a legacy warehouse and extended one year at a time.

    Each appended year has its own partitions, so earlier rows are never rewritten and an
    interrupted append can be recovered by rerunning it.
    """

    SCHEMA = columns(FACT, **{dimension.key: LONG for dimension in DIMENSIONS})
    _ARCHIVED = 0

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = DateClusteredTable(
            spark,
            f"{path}/facts",
            columns(self.SCHEMA, appended_year=INT),
            partition_by=["appended_year"],
            defaults=FACT_DEFAULTS,
        )
        self._journal = Journal(spark, f"{path}/_journal")

    def start_from(self, archive_df: DataFrame) -> None:
        """Initialize the table with the archived facts, preserving nulls and duplicates."""
        if self._journal.read():
            raise ValueError(f"{self.table.path} already has appended years")
        conformed_df = conform_to_schema(
            archive_df,
            self.table.schema,
            {**FACT_DEFAULTS, "appended_year": self._ARCHIVED},
        )
        self.table.replace_partitions(cluster_by_day(conformed_df, "trip_date"))

    def append_year(
        self, staged_df: DataFrame, dimensions: DimensionTables, year: int
    ) -> bool:
        """Append a year's facts with keys above the current maximum. Return False if it was already appended."""
        appended_years = self._journal.read().get("years", [])
        if year in appended_years:
            return False
        other_years_df = self.table.read().where(F.col("appended_year") != year)
        max_key = other_years_df.agg(F.max("trip_key")).first()[0] or 0
        facts_df = star.build_facts(staged_df, dimensions, year, first_key=max_key + 1)
        self.table.replace_partitions(facts_df.withColumn("appended_year", F.lit(year)))
        self._journal.write({"years": [*appended_years, year]})
        return True

    def read(self) -> DataFrame:
        """Read all facts with an ``appended`` flag, which is false for archived rows."""
        return self.table.read().selectExpr(
            *self.SCHEMA.names, f"appended_year != {self._ARCHIVED} AS appended"
        )
