"""The clean layer for one dataset and year: a staging table, four dimensions and the fact table."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from enum import IntEnum
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.constraints import (
    ConstraintViolation,
    require_values_fit_type,
    require_not_null,
    require_unique,
)
from tripmart.operators.crowding import measure_key_skew
from tripmart.operators.narrowing import repartition_in_cents
from tripmart.plans import star
from tripmart.plans.raw_layer import RawLayer
from tripmart.plans.star import DIMENSIONS, DimensionTables
from tripmart.plans.trips import (
    VALIDATION_COLUMNS,
    distinct_trips,
    hash_and_clean,
    is_fact,
    find_overflow_candidates,
    filter_valid_trips,
)
from tripmart.schemas import (
    FACT,
    FACT_DEFAULTS,
    FACT_MEASURE_TYPE,
    FACT_REQUIRED_COLUMNS,
    MEASURES,
    SOURCE_COLUMNS,
    STAGING,
)
from tripmart.scratch import materialize, scratch_scope
from tripmart.session import run_concurrently
from tripmart.sources import catalog
from tripmart.sources.journal import Journal
from tripmart.sources.tables import DateClusteredTable, Table, cluster_by_day

log = logging.getLogger(__name__)

# Fact columns used in filters and joins, whose statistics help the query planner.
_PLANNING_COLUMNS = ("trip_date", *(dimension.key for dimension in DIMENSIONS))

# Duplicates match on these source columns, which are also the leading sort keys for assigning trip keys.
_TIMESTAMP_COLUMNS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")

# Grouping the high-cardinality columns in a shuffled row keeps the other values contiguous, so they compress well.
_HIGH_CARDINALITY_MEASURES = (
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
)
_SHUFFLE_ORDER = tuple(
    dict.fromkeys(
        (*_TIMESTAMP_COLUMNS, "pu_location_id", "do_location_id", *SOURCE_COLUMNS)
    )
)


class _BuildStep(IntEnum):
    STAGING = 1
    DIMENSIONS = 2
    FACT = 3


class UnfinishedWork(RuntimeError):
    """Raised when a layer is accessed before the job that writes it has completed."""


class CleanLayer:
    """A single build: six tables in one namespace, written in three steps.

    Every build reassigns surrogate keys, so facts must be joined to dimensions from the same build.
    A journal records the build's source raw loads and its completed steps.
    ``is_complete`` is false from the first write until the final validation passes.
    """

    def __init__(
        self, spark: SparkSession, folder: str, namespace: str, year: int
    ) -> None:
        def get_table_kwargs(table: str) -> dict:
            return {
                "spark": spark,
                "path": f"{folder}/{table}",
                "name": f"{namespace}.{table}",
            }

        self.spark = spark
        self.namespace = namespace
        self.year = year
        # The hash makes up half of each staged row, and Snappy cannot compress its hex digits.
        self.staging = DateClusteredTable(
            **get_table_kwargs(f"stg_trip_{year}"),
            schema=STAGING,
            order=star.STAGING_ORDER,
            compression="zstd",
        )
        self.dimensions = {
            d: Table(**get_table_kwargs(d.table), schema=d.schema()) for d in DIMENSIONS
        }
        self.fact = DateClusteredTable(
            **get_table_kwargs("fact_trip"),
            schema=FACT,
            defaults=FACT_DEFAULTS,
            compression="zstd",
        )
        self._journal = Journal(spark, f"{folder}/_journal")

    @property
    def tables(self) -> dict[str, Table]:
        """The six tables keyed by name, in build order."""
        return {
            table.name.split(".")[1]: table
            for table in (self.staging, *self.dimensions.values(), self.fact)
        }

    def is_complete(self) -> bool:
        """Return whether the last build completed."""
        return self._finished_steps() == _BuildStep.FACT

    def read_dimensions(self) -> DimensionTables:
        """Read the four dimension tables."""
        return {dimension: table.read() for dimension, table in self.dimensions.items()}

    def read_staging(self) -> DataFrame:
        """Read the staging table. The build must be complete."""
        return self._read_complete(self.staging)

    def read_facts(self) -> DataFrame:
        """Read the fact table. The build must be complete."""
        return self._read_complete(self.fact)

    def read_trips(self) -> DataFrame:
        """Read the facts with surrogate keys resolved to business ids, as reports and models expect."""
        return star.lookup_ids(self.read_facts(), self.read_dimensions())

    def rebuild(self, raw: RawLayer) -> int:
        """Rebuild all six tables from the year's raw data and return the fact row count."""
        self._journal.write(
            {"raw_loads": self._raw_loads(raw), "finished_steps": 0, "presorted": True}
        )
        return self._finish(raw)

    def refresh(self, raw: RawLayer) -> int:
        """Produce the same result as ``rebuild``, skipping steps already completed for the same raw loads.

        Resumes an interrupted build and is a no-op for an up-to-date one. Reloading any month forces a full
        rebuild: with late-arriving rows and duplicates, one file can affect any month and all subsequent keys.
        """
        return self._finish(raw) if self.started_from(raw) else self.rebuild(raw)

    def started_from(self, raw: RawLayer) -> bool:
        """Return whether this build was started from the raw layer's current loads."""
        progress = self._journal.read()
        return "raw_loads" in progress and progress["raw_loads"] == self._raw_loads(raw)

    def write_staging(self, raw_rows: DataFrame) -> None:
        """Overwrite the staging table and validate that ``trip_hash`` is unique.

        A single range shuffle on the timestamps co-locates duplicates, clusters by day and orders the facts.
        Rows with timestamps too skewed for one task are instead deduplicated map-side and then repartitioned.
        """
        with self._step(_BuildStep.STAGING):
            valid_df = filter_valid_trips(raw_rows)
            skew = measure_key_skew(valid_df, _TIMESTAMP_COLUMNS)
            non_skewed_df = valid_df.where(~skew.crowded).select(*_SHUFFLE_ORDER)
            deduped_non_skewed_df = distinct_trips(
                repartition_in_cents(
                    non_skewed_df,
                    skew.tasks,
                    _TIMESTAMP_COLUMNS,
                    _HIGH_CARDINALITY_MEASURES,
                )
            )
            deduped_skewed_df = cluster_by_day(
                distinct_trips(valid_df.where(skew.crowded)), "tpep_pickup_datetime"
            )
            self.staging.replace(
                hash_and_clean(deduped_non_skewed_df.unionByName(deduped_skewed_df))
            )
            require_unique(self.staging.read(), ["trip_hash"], self.staging.name)

    def write_dimensions(self, staged_df: DataFrame) -> None:
        """Overwrite the four dimension tables, validating that keys and ids are unique and no value is null."""
        with self._step(_BuildStep.DIMENSIONS):
            members_df = materialize(star.build_members(staged_df))
            run_concurrently(
                self.spark,
                *(
                    partial(table.replace, d.rows(members_df))
                    for d, table in self.dimensions.items()
                ),
                partial(
                    require_not_null, members_df, members_df.columns, "a dimension"
                ),
                partial(
                    require_unique,
                    members_df,
                    ["dimension", "member_key"],
                    "a dimension",
                ),
                partial(
                    require_unique,
                    members_df,
                    ["dimension", "member_id"],
                    "a dimension",
                ),
            )

    def write_fact(
        self,
        staged_df: DataFrame,
        dimensions: DimensionTables,
        analyzed: Sequence[str] = _PLANNING_COLUMNS,
        presorted: bool = False,
    ) -> None:
        """Overwrite and validate the fact table, and collect statistics for it and the ``analyzed`` columns.

        Set ``presorted`` when ``staged_df`` is read from a table already sorted by ``write_staging``.
        """
        table_name = self.fact.name
        with self._step(_BuildStep.FACT):
            self.fact.replace(
                star.build_facts(staged_df, dimensions, self.year, presorted=presorted)
            )
            facts_df = self.fact.read()
            run_concurrently(
                self.spark,
                partial(catalog.collect_statistics, self.spark, table_name, analyzed),
                partial(require_unique, facts_df, ["trip_key"], table_name),
                partial(require_not_null, facts_df, FACT_REQUIRED_COLUMNS, table_name),
            )
        log.info(
            "%s holds %d rows",
            table_name,
            catalog.get_analyzed_row_count(self.spark, table_name),
        )

    def _finish(self, raw: RawLayer) -> int:
        if self._finished_steps() < _BuildStep.STAGING:
            if months_missing_columns := raw.months_lacking(
                self.year, VALIDATION_COLUMNS
            ):
                raise ConstraintViolation(
                    f"trips cannot be validated: these months' files lack a column: {months_missing_columns}"
                )
            raw_rows = raw.read(self.year)
            require_values_fit_type(
                find_overflow_candidates(raw_rows, self.year),
                MEASURES,
                FACT_MEASURE_TYPE,
                self.fact.name,
            )
            self.write_staging(raw_rows)
        staged_df = self.staging.read()
        if self._finished_steps() < _BuildStep.DIMENSIONS:
            self.write_dimensions(staged_df)
        if self._finished_steps() < _BuildStep.FACT:
            require_values_fit_type(
                staged_df.where(is_fact(self.year)),
                MEASURES,
                FACT_MEASURE_TYPE,
                self.fact.name,
            )
            self.write_fact(
                staged_df,
                self.read_dimensions(),
                presorted=self._journal.read().get("presorted", False),
            )
        return self.fact.read().count()

    @contextmanager
    def _step(self, step: _BuildStep) -> Iterator[None]:
        """Invalidate this and later steps on entry. On success, mark it complete only if all earlier steps are."""
        progress = self._journal.read()
        completed_steps = min(self._finished_steps(), step - 1)
        self._journal.write(progress | {"finished_steps": completed_steps})
        with scratch_scope(self.spark):
            yield
        if completed_steps == step - 1:
            self._journal.write(progress | {"finished_steps": step})

    def _finished_steps(self) -> int:
        return self._journal.read().get("finished_steps", 0)

    def _raw_loads(self, raw: RawLayer) -> dict[str, str]:
        if unfinished_months := raw.unfinished_months(self.year):
            raise UnfinishedWork(
                f"the raw load of months {unfinished_months} of {self.year} did not finish"
            )
        return {
            str(month): loaded_at
            for month, loaded_at in raw.loaded_at(self.year).items()
        }

    def _read_complete(self, table: Table) -> DataFrame:
        if not self.is_complete():
            raise UnfinishedWork(f"{self.namespace} has no complete build")
        return table.read()
