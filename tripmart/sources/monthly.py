"""Data sources for monthly trip files.

A source returns rows in the publisher's original schema, one DataFrame per schema, with two extra columns:
``file_name`` and ``source_file_url``, which ends with the file name. Versioned sources also add ``revision``.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.operators.conform import conform_to_schema, normalize_columns, union_all
from tripmart.schemas import DELIVERY_SCHEMA, RAW_SCHEMA, columns
from tripmart.scratch import materialize
from tripmart.session import run_concurrently
from tripmart.sources import storage
from tripmart.sources.journal import Journal
from tripmart.sources.tables import overwrite_partition

ALL_MONTHS = tuple(range(1, 13))


def validate_months(months: Sequence[int]) -> list[int]:
    """Return the sorted distinct months. Raise ``ValueError`` unless given a non-empty list of values from 1 to 12."""
    if not isinstance(months, (list, tuple, range)) or not months:
        raise ValueError(f"months must be a non-empty list, not {months!r}")
    invalid_months = [month for month in months if month not in ALL_MONTHS]
    if invalid_months:
        raise ValueError(f"months run from 1 to 12, which leaves out {invalid_months}")
    return sorted({int(month) for month in months})


def validate_dataset(dataset: str) -> str:
    """Check that a dataset name is safe to use in paths and table names, and return it."""
    if not re.fullmatch(r"[a-z][a-z0-9_]*", dataset):
        raise ValueError(
            f"a dataset is named by lower-case letters, digits and underscores, not {dataset!r}"
        )
    return dataset


def file_name(dataset: str, year: int, month: int) -> str:
    """Return the source file name for a dataset, year and month."""
    return f"{dataset}_tripdata_{year}-{month:02d}.parquet"


def with_file_month(df: DataFrame) -> DataFrame:
    """Add ``source_year`` and ``source_month``, parsed from the ``YYYY-MM.parquet`` suffix of ``file_name``."""
    return df.selectExpr(
        "*",
        "int(substring(file_name, -15, 4)) AS source_year",
        "int(substring(file_name, -10, 2)) AS source_month",
    )


def get_undeclared_columns(schema: StructType) -> StructType:
    """Return the fields that are neither declared source nor lineage columns. Expects normalized column names."""
    return StructType(
        [
            field
            for field in schema
            if field.name not in (*DELIVERY_SCHEMA.names, *RAW_SCHEMA.names)
        ]
    )


def as_delivery(published: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Conform source rows of any schema to ``DELIVERY_SCHEMA``, which includes ``file_name`` and ``revision``.

    Undeclared columns are appended with their original types. Lineage columns are dropped unless listed in ``keep``.
    """
    normalized_df = normalize_columns(published)
    schema = columns(
        DELIVERY_SCHEMA,
        get_undeclared_columns(normalized_df.schema),
        **{name: normalized_df.schema[name].dataType for name in keep},
    )
    return conform_to_schema(normalized_df, schema, {"revision": 0})


def union_months(dfs: Iterable[DataFrame]) -> DataFrame:
    """Conform and union source DataFrames with different schemas, adding each row's source year and month."""
    return with_file_month(union_all(map(as_delivery, dfs)))


def add_lineage(published: DataFrame, ingested_at: Column) -> DataFrame:
    """Add lineage columns and conform to the raw schema. Year and month refer to the source file, not the trip."""
    lineage_df = with_file_month(normalize_columns(published)).withColumn(
        "ingested_at", ingested_at
    )
    return conform_to_schema(
        lineage_df,
        columns(RAW_SCHEMA, get_undeclared_columns(lineage_df.schema)),
        {"revision": 0},
    )


class MonthlySource(Protocol):
    """Interface for fetching monthly files by name."""

    def fetch(self, file_names: Sequence[str], force: bool = False) -> list[DataFrame]:
        """Read the requested files, skipping any that do not exist. ``force`` bypasses any cached copy."""


def fetch_file(
    source: MonthlySource, name: str, force: bool = False
) -> DataFrame | None:
    """Read one file with only its own columns. Return None or an empty DataFrame if the file is missing."""
    dfs = source.fetch([name], force)
    if len(dfs) > 1:
        dfs = [df for df in dfs if not df.isEmpty()]
    if len(dfs) > 1:
        return union_all(map(normalize_columns, dfs))
    return dfs[0] if dfs else None


@dataclass(frozen=True)
class MonthlyFolder:
    """Source backed by a directory with one Parquet file, or one subdirectory of part files, per month."""

    spark: SparkSession
    root: str

    def fetch(self, file_names: Sequence[str], force: bool = False) -> list[DataFrame]:
        """Read each file with its own schema, since schema merging cannot handle the type drift between files."""
        dfs_by_schema = defaultdict(list)
        for name in file_names:
            url = storage.qualify_path(self.spark, f"{self.root}/{name}")
            if storage.exists(self.spark, url):
                df = self.spark.read.parquet(url)
                lineage_columns = {
                    "file_name": F.lit(name),
                    "source_file_url": F.lit(url),
                }
                dfs_by_schema[df.schema.json()].append(df.withColumns(lineage_columns))
        return [union_all(dfs) for dfs in dfs_by_schema.values()]


class StackedFiles:
    """Source backed by Parquet tables that each contain multiple monthly files, identified by ``file_name``.

    A table with a ``revision`` column contains republished files. Only the latest revision of each file is returned.
    """

    def __init__(self, spark: SparkSession, *paths: str) -> None:
        self._tables = [
            spark.read.parquet(path).withColumn(
                "source_file_url", F.concat(F.lit(f"{path}#"), "file_name")
            )
            for path in paths
        ]

    def fetch(self, file_names: Sequence[str], force: bool = False) -> list[DataFrame]:
        """Return one DataFrame per table. The file name filter is pushed down to the Parquet scan."""
        tables = [
            table.where(F.col("file_name").isin(list(file_names)))
            for table in self._tables
        ]
        revision_dfs = [
            table.select("file_name", "revision")
            for table in tables
            if "revision" in table.columns
        ]
        if not revision_dfs:
            return tables
        latest_revisions_df = materialize(
            union_all(revision_dfs)
            .groupBy("file_name")
            .agg(F.max("revision").alias("revision"))
        )
        return [
            (
                table.join(latest_revisions_df, ["file_name", "revision"], "left_semi")
                if "revision" in table.columns
                else table.join(latest_revisions_df, "file_name", "left_anti")
            )
            for table in tables
        ]


@dataclass(frozen=True)
class LandingZone:
    """Caches unmodified copies of an upstream source's files so that each is fetched only once."""

    spark: SparkSession
    root: str
    origin: MonthlySource

    def fetch(self, file_names: Sequence[str], force: bool = False) -> list[DataFrame]:
        """Copy uncached files (or all requested files if ``force`` is set) to the landing zone and read the copies."""
        schemas = run_concurrently(
            self.spark, *(partial(self._land, name, force) for name in file_names)
        )
        paths_by_schema = defaultdict(list)
        for name, schema in zip(file_names, schemas):
            if schema:
                paths_by_schema[schema].append(f"{self.root}/file_name={name}")
        return [
            self.spark.read.schema(schema).option("basePath", self.root).parquet(*paths)
            for schema, paths in paths_by_schema.items()
        ]

    def _land(self, name: str, force: bool) -> str | None:
        """Copy a file if needed and return its schema DDL, or None if the file is missing or empty.

        The schema in the journal acts as a commit marker: it is present only while the copy is complete.
        """
        journal = Journal(self.spark, f"{self.root}/_journal/{name}")
        if schema := journal.read().get("schema"):
            if not force:
                return schema
            journal.write({})
        source_df = fetch_file(self.origin, name, force)
        if source_df is None or not overwrite_partition(
            source_df, self.root, file_name=name
        ):
            return None
        schema = source_df.schema.toDDL()
        journal.write({"schema": schema})
        return schema


def scan_monthly_parquet(
    spark: SparkSession, root: str, dataset: str, year: int, months: Sequence[int]
) -> DataFrame:
    """Read and union the requested months of a ``MonthlyFolder``, using the declared schema plus any extra columns."""
    file_names = [file_name(dataset, year, month) for month in validate_months(months)]
    dfs = MonthlyFolder(spark, root).fetch(file_names)
    if not dfs:
        raise FileNotFoundError(f"{root} holds none of {file_names}")
    return union_months(dfs)
