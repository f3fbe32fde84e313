"""The warehouse and its pipelines from monthly source files to the star schema."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.conform import union_all
from tripmart.plans.builds import CleanBuildManager
from tripmart.plans.clean_layer import CleanLayer
from tripmart.plans.raw_layer import RawLayer
from tripmart.session import run_concurrently
from tripmart.sources.monthly import (
    ALL_MONTHS,
    LandingZone,
    MonthlySource,
    validate_dataset,
)

log = logging.getLogger(__name__)

LOAD_MONTH_BATCHES = ((1, 2, 3, 4), (5, 6, 7, 8), (9, 10, 11, 12))


class LoadReport(NamedTuple):
    """Metrics for one raw load: rows loaded, the year's raw totals, and the resulting clean build, if any."""

    loaded_rows: int
    raw_rows: int
    raw_months: int
    clean_built: bool
    staging_rows: int | None = None
    fact_rows: int | None = None


@dataclass(frozen=True)
class Warehouse:
    """All warehouse layers under one root directory. Supports one writer at a time per dataset and year.

    The namespaces are ``raw`` and ``clean_<dataset>_<year>_build_<n>``. Use ``prefix`` to isolate
    warehouses that share a catalog. Loads copy each file to the landing zone unless ``lands_files`` is false.
    """

    spark: SparkSession
    root: str
    prefix: str = ""
    lands_files: bool = True

    def raw(self, dataset: str) -> RawLayer:
        """Return a dataset's raw layer, covering all years."""
        return RawLayer(
            self.spark,
            f"{self.root}/raw",
            f"{self.prefix}raw",
            validate_dataset(dataset),
        )

    def read_raw(self, datasets: Sequence[str]) -> DataFrame:
        """Union the raw rows of several datasets by column name, adding a ``dataset`` column."""
        return union_all(
            self.raw(name).read().select(F.lit(name).alias("dataset"), "*")
            for name in datasets
        )

    def builds(self, dataset: str, year: int) -> CleanBuildManager:
        """Return the build manager for one year's clean layer. It cannot access other years' tables."""
        name = f"clean_{validate_dataset(dataset)}_{year:d}"
        return CleanBuildManager(
            self.spark, f"{self.root}/{name}", f"{self.prefix}{name}", year
        )

    def clean(self, dataset: str, year: int) -> CleanLayer:
        """Return the current build of one year's clean layer."""
        return self.builds(dataset, year).current()

    def publish(self, dataset: str, year: int) -> CleanLayer:
        """Register the raw table and the current clean build in the session catalog, and return the build."""
        raw = self.raw(dataset)
        clean = self.clean(dataset, year)
        for table in (raw, *clean.tables.values()):
            if not self.spark.catalog.tableExists(table.name):
                table.publish()
        return clean

    def load_raw(
        self,
        source: MonthlySource,
        dataset: str,
        year: int,
        months: Sequence[int],
        force: bool = False,
    ) -> dict[int, int]:
        """Load months through the landing zone, reusing its files unless ``force`` is set."""
        return self.raw(dataset).load(self.landing(source), year, months, force)

    def landing(self, source: MonthlySource) -> MonthlySource:
        """Wrap ``source`` in this warehouse's landing zone if ``lands_files`` is enabled."""
        return (
            LandingZone(self.spark, f"{self.root}/landing", source)
            if self.lands_files
            else source
        )

    def build_clean(self, dataset: str, year: int) -> CleanLayer:
        """Rebuild a year's six clean tables from the raw layer and publish them if they pass validation."""
        return self.builds(dataset, year).rebuild(self.raw(dataset))

    def refresh_clean(self, dataset: str, year: int) -> CleanLayer:
        """Refresh a year's clean tables after an interrupted run or a reload."""
        return self.builds(dataset, year).refresh(self.raw(dataset))

    def load_and_build(
        self,
        source: MonthlySource,
        dataset: str,
        year: int,
        months: Sequence[int],
        force: bool = False,
    ) -> LoadReport:
        """Load the given months, then build the clean layer only if all twelve months are loaded."""
        return self._build_if_complete(
            dataset, year, self.load_raw(source, dataset, year, months, force)
        )

    def load_year(
        self,
        source: MonthlySource,
        dataset: str,
        year: int,
        batches: Sequence[Sequence[int]] = LOAD_MONTH_BATCHES,
    ) -> list[LoadReport]:
        """Run the full pipeline for a year, calling ``load_and_build`` on each batch of months in order."""
        return [
            self.load_and_build(source, dataset, year, months) for months in batches
        ]

    def backfill(
        self, source: MonthlySource, dataset: str, years: Sequence[int]
    ) -> dict[int, LoadReport]:
        """Load all months of each year, then build the clean layers of the complete years concurrently."""
        counts_by_year = {
            year: self.load_raw(source, dataset, year, ALL_MONTHS) for year in years
        }
        build_tasks = (
            partial(self._build_if_complete, dataset, year, counts)
            for year, counts in counts_by_year.items()
        )
        return dict(zip(counts_by_year, run_concurrently(self.spark, *build_tasks)))

    def _build_if_complete(
        self, dataset: str, year: int, counts_by_month: dict[int, int]
    ) -> LoadReport:
        raw = self.raw(dataset)
        missing = raw.missing_months(year)
        report = LoadReport(
            sum(counts_by_month.values()),
            raw.read(year).count(),
            len(ALL_MONTHS) - len(missing),
            not missing,
        )
        if missing:
            log.info(
                "%s %d is not built: months %s are missing", dataset, year, missing
            )
            return report
        clean = self.build_clean(dataset, year)
        return report._replace(
            staging_rows=clean.read_staging().count(),
            fact_rows=clean.read_facts().count(),
        )
