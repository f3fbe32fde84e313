"""The raw layer: all source rows, unchanged except for normalized column names and added lineage columns."""

import logging
from collections import defaultdict
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.operators.conform import normalize_columns, union_all
from tripmart.schemas import RAW_SCHEMA, columns
from tripmart.session import run_concurrently
from tripmart.sources import catalog, storage
from tripmart.sources.journal import Journal
from tripmart.sources.monthly import (
    ALL_MONTHS,
    MonthlySource,
    add_lineage,
    validate_months,
    fetch_file,
    file_name,
    get_undeclared_columns,
)
from tripmart.sources.tables import Table, overwrite_partition

log = logging.getLogger(__name__)

_PARTITIONS = ("source_year", "source_month")


class _LoadMetadata(NamedTuple):
    """A month's load timestamp and source file schema."""

    time: str
    layout: StructType


class RawLayer:
    """A dataset's raw table, partitioned by source file year and month.

    All source columns are preserved: declared columns use their declared types and are null if missing
    from a file, and undeclared columns are stored as is. Each month's partition is overwritten
    independently, then the written files are recorded in its journal. A month whose files do not match
    the journal is incomplete. A crashed load is therefore never treated as complete, and a reload that
    fails before the partition swap leaves the existing data intact.
    """

    def __init__(
        self, spark: SparkSession, folder: str, namespace: str, dataset: str
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.namespace = namespace
        self.dataset = dataset
        self.path = f"{folder}/{dataset}_tripdata"
        self.name = f"{namespace}.{dataset}_tripdata"

    def read(self, year: int | None = None) -> DataFrame:
        """Read one source year, or all years, widening columns whose type differs between files."""
        months_by_schema = defaultdict(list)
        for month, schema in self._stored_schemas(year).items():
            months_by_schema[schema].append(month)
        year_month = F.expr("source_year * 100 + source_month")
        return union_all(
            self._table(schema).read().where(year_month.isin(months))
            for schema, months in (months_by_schema or {RAW_SCHEMA: []}).items()
        )

    def read_deliveries(self, year: int | None = None) -> DataFrame:
        """Read the raw rows and add their source ``file_name``."""
        name_length = len(file_name(self.dataset, 2000, 1))
        return self.read(year).withColumn(
            "file_name", F.right("source_file_url", F.lit(name_length))
        )

    def loaded_at(self, year: int) -> dict[int, str]:
        """Return the load timestamp of each fully loaded month."""
        return {
            month: metadata.time
            for month, metadata in self._stored_months(year).items()
            if metadata
        }

    def unfinished_months(self, year: int) -> list[int]:
        """Return the months that have data files but no matching journal entry."""
        return [
            month
            for month, metadata in self._stored_months(year).items()
            if not metadata
        ]

    def months_lacking(
        self, year: int, column_names: Sequence[str]
    ) -> dict[str, list[int]]:
        """Map each given column to the fully loaded months whose source file lacked it, if there are any."""
        schemas = {
            month: metadata.layout
            for month, metadata in self._stored_months(year).items()
            if metadata
        }
        missing = {
            name: [
                month for month, schema in schemas.items() if name not in schema.names
            ]
            for name in column_names
        }
        return {name: months for name, months in missing.items() if months}

    def missing_months(self, year: int) -> list[int]:
        """Return the months of the year that are not fully loaded."""
        loaded_months = self.loaded_at(year)
        return [month for month in ALL_MONTHS if month not in loaded_months]

    def load(
        self,
        source: MonthlySource,
        year: int,
        months: Sequence[int],
        force: bool = False,
    ) -> dict[int, int]:
        """Overwrite each requested month's partition and return the number of rows loaded per month.

        A month whose file is empty or missing is left unchanged. ``force`` makes the source refetch its
        files. Months load concurrently, each as a scan and a write with no shuffle. If one month
        fails, the others are still written before the error is raised.
        """
        months = validate_months(months)
        catalog.create_namespace(self.spark, self.namespace, self.folder)
        load_time = datetime.now(UTC).replace(tzinfo=None).isoformat()
        try:
            counts = run_concurrently(
                self.spark,
                *(
                    partial(self._load_month, source, year, m, force, load_time)
                    for m in months
                ),
            )
        finally:
            self.publish()
        counts_by_month = dict(zip(months, counts))
        log.info(
            "rows loaded into %s for %d, by month: %s", self.name, year, counts_by_month
        )
        return counts_by_month

    def load_missing(
        self,
        source: MonthlySource,
        year: int,
        months: Sequence[int],
        force: bool = False,
    ) -> dict[int, str]:
        """Load the requested months that are missing or incomplete, or all of them if ``force`` is set.

        Also used to resume an interrupted load. Returns ``skipped``, ``loaded`` or ``absent`` per month.
        """
        loaded_months = self.loaded_at(year)
        actions = {
            month: "skipped" if month in loaded_months else "absent"
            for month in validate_months(months)
        }
        if months_to_load := [
            month for month in actions if force or month not in loaded_months
        ]:
            actions |= {
                month: "loaded"
                for month, count in self.load(
                    source, year, months_to_load, force
                ).items()
                if count
            }
        return actions

    def publish(self) -> None:
        """Register the table in the catalog, excluding columns whose type differs between files."""
        schemas = self._stored_schemas().values()
        merged_schema = columns(RAW_SCHEMA, *schemas)
        drifted_columns = {
            field.name
            for schema in schemas
            for field in schema
            if field != merged_schema[field.name]
        }
        self._table(
            StructType(
                [field for field in merged_schema if field.name not in drifted_columns]
            )
        ).publish()

    def write_month(self, df: DataFrame, year: int, month: int) -> int:
        """Overwrite one month's partition and return the number of rows written."""
        log.debug("writing month %d of %s", month, self.name)
        return overwrite_partition(df, self.path, source_year=year, source_month=month)

    def _load_month(
        self, source: MonthlySource, year: int, month: int, force: bool, load_time: str
    ) -> int:
        source_df = fetch_file(source, file_name(self.dataset, year, month), force)
        if source_df is None:
            return 0
        row_count = self.write_month(
            add_lineage(source_df, F.lit(load_time).cast("timestamp_ntz")), year, month
        )
        if row_count:
            schema_json = normalize_columns(source_df).schema.jsonValue()
            self._journal(year, month).write(
                {
                    "time": load_time,
                    "layout": schema_json,
                    "files": self._files(year, month),
                }
            )
        return row_count

    def _stored_months(self, year: int) -> dict[int, _LoadMetadata | None]:
        """Map each month that has data files to its load metadata, or to None if the load is incomplete."""
        metadata_by_month = {}
        for month in ALL_MONTHS:
            if fingerprint := self._files(year, month):
                entry = self._journal(year, month).read()
                is_complete = entry.get("files") == fingerprint
                metadata_by_month[month] = (
                    _LoadMetadata(entry["time"], StructType.fromJson(entry["layout"]))
                    if is_complete
                    else None
                )
        return metadata_by_month

    def _stored_schemas(self, year: int | None = None) -> dict[int, StructType]:
        """Return the schema of each stored month, keyed by YYYYMM."""
        dir_name_parts = (
            name.partition("source_year=")
            for name in storage.list_child_names(self.spark, self.path)
        )
        years = sorted(int(value) for _, _, value in dir_name_parts if value)
        return {
            stored_year * 100
            + month: (
                columns(RAW_SCHEMA, get_undeclared_columns(metadata.layout))
                if metadata
                else RAW_SCHEMA
            )
            for stored_year in (years if year is None else [year])
            for month, metadata in self._stored_months(stored_year).items()
        }

    def _table(self, schema: StructType) -> Table:
        return Table(
            self.spark, self.path, schema, name=self.name, partition_by=_PARTITIONS
        )

    def _files(self, year: int, month: int) -> str | None:
        return storage.fingerprint_folder(
            self.spark, f"{self.path}/source_year={year}/source_month={month}"
        )

    def _journal(self, year: int, month: int) -> Journal:
        return Journal(
            self.spark, f"{self.folder}/_journal/{self.dataset}/{year}-{month:02d}"
        )
