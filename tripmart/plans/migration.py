"""Migration of an archived warehouse with no enforced constraints to a validated star schema."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.hashing import fingerprint
from tripmart.operators.conform import union_all
from tripmart.operators.constraints import (
    require_foreign_keys,
    require_not_null,
    require_unique,
)
from tripmart.operators.copies import count_row_occurrences
from tripmart.plans import star
from tripmart.plans.star import DIMENSIONS, DimensionTables
from tripmart.schemas import (
    DATE,
    FACT,
    FACT_DEFAULTS,
    FACT_REQUIRED_COLUMNS,
    INT,
    LONG,
    MEASURES,
    STRING,
    TIMESTAMP_NTZ,
    columns,
)
from tripmart.scratch import materialize, scratch_scope
from tripmart.session import run_concurrently
from tripmart.sources.tables import DateClusteredTable, Table

log = logging.getLogger(__name__)

_ID_COLUMNS = [dimension.id for dimension in DIMENSIONS]
_KEY_COLUMNS = [dimension.key for dimension in DIMENSIONS]
_OLD_KEY_COLUMNS = {key: f"old_{key}" for key in ("trip_key", *_KEY_COLUMNS)}
_TIME_COLUMN_TYPES = {
    "trip_date": DATE,
    "pickup_datetime": TIMESTAMP_NTZ,
    "dropoff_datetime": TIMESTAMP_NTZ,
}

_QUARANTINE_SCHEMA = columns(
    status=STRING,
    **dict.fromkeys(_OLD_KEY_COLUMNS.values(), LONG),
    **_TIME_COLUMN_TYPES,
    **dict.fromkeys(_ID_COLUMNS, INT),
    **{name: FACT[name].dataType for name in MEASURES},
)


class MigrationReport(NamedTuple):
    """The archived fact row count and its breakdown into duplicate, quarantined and migrated rows."""

    read_rows: int
    copies: int
    quarantined_rows: int
    migrated_rows: int


class MigratedStarSchema:
    """Four dimensions, a fact table with ``old_trip_key`` for lineage, and a quarantine table in one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.dimensions = {
            d: Table(spark, f"{folder}/{d.table}", d.schema()) for d in DIMENSIONS
        }
        fact_schema = columns(FACT, old_trip_key=LONG)
        self.fact = DateClusteredTable(
            spark, f"{folder}/fact_trip", fact_schema, defaults=FACT_DEFAULTS
        )
        self.quarantine = Table(spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA)

    def migrate(
        self, facts_df: DataFrame, dimensions: DimensionTables
    ) -> MigrationReport:
        """Rebuild all six tables from the archive and validate the star schema. The archive is not modified.

        Duplicates are dropped. Facts missing either timestamp or with an unresolved dimension key are quarantined.
        """
        with scratch_scope(self.spark):
            classified_df = materialize(_classify_facts(facts_df, dimensions))
            is_valid = F.col("status") == "migrated"
            members_df = materialize(star.build_members(classified_df.where(is_valid)))
            dimension_writes = (
                partial(table.replace, d.rows(members_df))
                for d, table in self.dimensions.items()
            )
            run_concurrently(
                self.spark,
                *dimension_writes,
                partial(self.quarantine.replace, classified_df.where(~is_valid)),
            )
            self.fact.replace(
                star.lookup_keys(
                    star.assign_trip_keys(classified_df.where(is_valid)),
                    self._read_dimensions(),
                )
            )
            self._check()
            count_exprs = [
                F.sum("copies"),
                F.sum(F.col("copies") - 1),
                F.count_if(~is_valid),
                F.count_if(is_valid),
            ]
            report = MigrationReport(
                *classified_df.agg(*map(F.zeroifnull, count_exprs)).first()
            )
        log.info("migrated into %s: %s", self.fact.path, report)
        return report

    def read(self) -> DataFrame:
        """Return each distinct archived fact with its ``status``, business ids and, if migrated, its new keys."""
        migrated_df = self.fact.read().withColumn("status", F.lit("migrated"))
        for dimension, dimension_df in self._read_dimensions().items():
            migrated_df = migrated_df.join(
                dimension_df.drop(dimension.name), dimension.key
            )
        return union_all([migrated_df, self.quarantine.read()]).select(
            "old_trip_key",
            "status",
            "trip_key",
            *_TIME_COLUMN_TYPES,
            *_ID_COLUMNS,
            *_KEY_COLUMNS,
            "trip_count",
            *MEASURES,
        )

    def _read_dimensions(self) -> DimensionTables:
        return {dimension: table.read() for dimension, table in self.dimensions.items()}

    def _check(self) -> None:
        facts_df = self.fact.read()
        dimensions = self._read_dimensions()
        members_df = star.union_dimensions(dimensions)
        run_concurrently(
            self.spark,
            partial(require_not_null, members_df, members_df.columns, "a dimension"),
            partial(
                require_unique, members_df, ["dimension", "member_key"], "a dimension"
            ),
            partial(
                require_unique, members_df, ["dimension", "member_id"], "a dimension"
            ),
            partial(require_unique, facts_df, ["trip_key"], self.fact.path),
            partial(require_not_null, facts_df, FACT_REQUIRED_COLUMNS, self.fact.path),
            partial(
                require_foreign_keys,
                facts_df,
                {d.key: df for d, df in dimensions.items()},
                self.fact.path,
            ),
        )


def _classify_facts(facts_df: DataFrame, dimensions: DimensionTables) -> DataFrame:
    """Deduplicate facts and add a ``copies`` count, the minimum business id per dimension key, and a ``status``."""
    id_lookup_df = (
        star.union_dimensions(dimensions)
        .groupBy("dimension", "member_key")
        .agg(F.min("member_id").alias("member_id"))
    )
    id_lookup_df = materialize(
        id_lookup_df.withColumn("member_name", star.derive_member_name())
    )
    deduped_df = count_row_occurrences(facts_df).withColumns(
        {
            "trip_hash": fingerprint(facts_df.columns),
            **{old_key: F.col(key) for key, old_key in _OLD_KEY_COLUMNS.items()},
        }
    )
    status_expr = f"""CASE WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL THEN 'missing_time'
        WHEN {" OR ".join(f"{name} IS NULL" for name in _ID_COLUMNS)} THEN 'unknown_member' ELSE 'migrated' END"""
    return (
        star.lookup_ids(deduped_df, star.split_members(id_lookup_df))
        .drop("trip_key", "trip_count")
        .withColumns(
            {
                "trip_date": F.col("pickup_datetime").cast("date"),
                "status": F.expr(status_expr),
            }
        )
    )
