"""Incremental loads of the raw layer, staging and the star schema from a stream of deliveries."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tripmart.functions.hashing import compact_hash
from tripmart.operators.conform import union_all
from tripmart.plans import star
from tripmart.plans.merges import merge_into_staging
from tripmart.plans.star import DIMENSIONS
from tripmart.plans.trips import select_fact_trips, stage_trips
from tripmart.schemas import (
    BINARY,
    DELIVERY_SCHEMA,
    FACT,
    FACT_DEFAULTS,
    INT,
    LONG,
    MEASURES,
    RAW_SCHEMA,
    SOURCE_COLUMNS,
    STAGING,
    columns,
)
from tripmart.scratch import materialize
from tripmart.session import run_concurrently
from tripmart.sources.journal import Journal
from tripmart.sources.monthly import get_undeclared_columns
from tripmart.sources.tables import DateClusteredTable, Table
from tripmart.streaming.base import ForeachBatchJob, StreamJob


class RawIngest(StreamJob):
    """Appends every incoming row exactly once to a raw table partitioned by source month.

    The file sink logs committed files, so output from a failed batch is never read. Every column of the
    stream is stored. A column added on restart is null in earlier rows.

    The sink sorts each task's rows by month. Rows are rebalanced first, so that a task sorts a partition of
    Spark's advisory size rather than an entire input file.
    """

    _PARTITIONS = ("source_year", "source_month")
    # Spark cannot split a shuffle block (one task's output for one partition), so hash each month into buckets.
    _SHARES_PER_MONTH = 16

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._path = f"{root}/raw"
        self._journal = Journal(spark, f"{root}/_journal")

    def writer(self, deliveries_df: DataFrame) -> DataStreamWriter:
        extra_schema = get_undeclared_columns(deliveries_df.schema)
        self._add_columns(extra_schema)
        utc_now = F.expr(
            "TIMESTAMP_NTZ '1970-01-01' + INTERVAL '0.000001' SECOND * unix_micros(current_timestamp())"
        )
        raw_df = deliveries_df.withColumn("ingested_at", utc_now).select(
            *RAW_SCHEMA.names, *extra_schema.names
        )
        bucket = F.pmod(F.hash(*SOURCE_COLUMNS), F.lit(self._SHARES_PER_MONTH))
        rebalanced_df = (
            raw_df.withColumn("_share", bucket)
            .hint("rebalance", *self._PARTITIONS, "_share")
            .drop("_share")
        )
        return (
            rebalanced_df.writeStream.format("parquet")
            .partitionBy(*self._PARTITIONS)
            .option("path", self._path)
        )

    def read(self) -> DataFrame:
        return Table(
            self.spark, self._path, columns(RAW_SCHEMA, self._further_columns())
        ).read()

    def _further_columns(self) -> StructType:
        return StructType.fromJson(self._journal.read() or StructType().jsonValue())

    def _add_columns(self, extra_schema: StructType) -> None:
        existing_schema = self._further_columns()
        merged_schema = columns(existing_schema, extra_schema)
        if conflicts := [
            field.name
            for field in existing_schema
            if field.dataType != merged_schema[field.name].dataType
        ]:
            raise ValueError(
                f"{self._path} holds these columns with another type: {conflicts}"
            )
        if len(merged_schema) > len(existing_schema):
            self._journal.write(merged_schema.jsonValue())


class MonthReplacement(ForeachBatchJob):
    """Keeps the latest revision of each month in a raw table. A revision may span any number of batches."""

    _BEFORE_THE_STREAM = -1

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema = columns(
            DELIVERY_SCHEMA, batch_id=LONG, source_year=INT, source_month=INT
        )
        self.table = Table(
            spark, f"{root}/raw", schema, partition_by=("source_year", "source_month")
        )

    def start_from(self, deliveries_df: DataFrame) -> None:
        """Backfill the files published before the stream started."""
        self.apply(deliveries_df, self._BEFORE_THE_STREAM)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Overwrite months with a newer revision, append to months at the same revision, and ignore stale rows.

        Rows are tagged with their ``batch_id``, so a replayed batch can remove the rows it wrote before.
        """
        batch_revisions = dict(
            batch_df.groupBy(_year_month_key()).max("revision").collect()
        )
        existing_df = self.table.read().where(
            _year_month_key().isin(list(batch_revisions))
        )
        stored_revisions = (
            existing_df.groupBy(_year_month_key()).max("revision", "batch_id").collect()
        )

        newer_revision_months = set(batch_revisions) - {
            month
            for month, revision, _ in stored_revisions
            if revision >= batch_revisions[month]
        }
        same_revision_months = {
            month
            for month, revision, _ in stored_revisions
            if revision == batch_revisions[month]
        }
        replayed_months = same_revision_months & {
            month
            for month, _, last_batch_id in stored_revisions
            if last_batch_id == batch_id
        }

        def get_batch_rows(months: set[int]) -> DataFrame:
            month_revisions = [
                F.struct(F.lit(month), F.lit(batch_revisions[month]))
                for month in months
            ]
            latest_df = batch_df.where(
                F.struct(_year_month_key(), "revision").isin(month_revisions)
            )
            return latest_df.withColumn("batch_id", F.lit(batch_id))

        if newer_revision_months | replayed_months:
            earlier_df = existing_df.where(
                _year_month_key().isin(list(replayed_months))
                & (F.col("batch_id") < batch_id)
            )
            self.table.replace_partitions(
                union_all(
                    [
                        earlier_df,
                        get_batch_rows(newer_revision_months | replayed_months),
                    ]
                )
            )
        if same_revision_months - replayed_months:
            self.table.append(get_batch_rows(same_revision_months - replayed_months))

    def read(self) -> DataFrame:
        return self.table.read().drop("batch_id")


def _year_month_key() -> Column:
    return F.expr("source_year * 100 + source_month")


class Staging(ForeachBatchJob):
    """Merges valid trips into the staging table, dropping duplicates no matter how late they arrive."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.table = DateClusteredTable(spark, f"{root}/staging", STAGING)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_into_staging(self.table, batch_df)

    def read(self) -> DataFrame:
        return self.table.read()


class StarUpsert(ForeachBatchJob):
    """Maintains one year's star schema. Dimension members get stable surrogate keys when first seen.

    Facts include a compact ``trip_hash``, used to detect trips that are already loaded.
    """

    def __init__(self, spark: SparkSession, root: str, year: int) -> None:
        super().__init__(spark, root)
        self.year = year
        self.dimensions = {
            d: Table(spark, f"{root}/{d.table}", d.schema()) for d in DIMENSIONS
        }
        fact_schema = columns(FACT, trip_hash=BINARY)
        self.fact = DateClusteredTable(
            spark, f"{root}/fact_trip", fact_schema, defaults=FACT_DEFAULTS
        )
        self._keys = Journal(spark, f"{root}/_journal")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append new dimension members, then new facts. Both steps insert only missing rows."""
        staged_df = materialize(
            stage_trips(batch_df, compact_hash).selectExpr(*star.FACT_INPUTS)
        )
        self._append_members(staged_df)
        self._append_facts(select_fact_trips(staged_df, self.year))

    def _append_members(self, staged_df: DataFrame) -> None:
        members_df = star.upsert_members(
            star.union_dimensions(self.read_dimensions()), staged_df
        )
        inserted_df = materialize(members_df.where("status = 'inserted'"))
        changed_tables = {
            table for (table,) in inserted_df.select("dimension").distinct().collect()
        }
        appends = (
            partial(table.append, d.rows(inserted_df))
            for d, table in self.dimensions.items()
            if d.table in changed_tables
        )
        run_concurrently(self.spark, *appends)

    def _append_facts(self, trips_df: DataFrame) -> None:
        if self.fact.exists():
            existing_df = self.fact.probe(trips_df.select("trip_hash", "trip_date"))
            trips_df = materialize(trips_df.join(existing_df, "trip_hash", "left_anti"))
        # Reserve surrogate keys before using them, so a failed batch leaves a gap but never a duplicate key.
        first_key = self._keys.read().get("next_key", 1)
        self._keys.write({"next_key": first_key + trips_df.count()})
        self.fact.append(
            star.lookup_keys(
                star.assign_trip_keys(trips_df, first_key), self.read_dimensions()
            )
        )

    def read_dimensions(self) -> star.DimensionTables:
        """Read the four dimension tables."""
        return {dimension: table.read() for dimension, table in self.dimensions.items()}

    def read(self) -> DataFrame:
        """Read the fact table, resolving dimension keys to business IDs."""
        return star.lookup_ids(self.fact.read(), self.read_dimensions()).selectExpr(
            "trip_key",
            "trip_date",
            "pickup_datetime",
            "dropoff_datetime",
            *(d.id for d in DIMENSIONS),
            *MEASURES,
        )
