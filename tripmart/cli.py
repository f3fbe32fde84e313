"""The command line: load, build, check, report and export."""

import argparse
import logging
import os
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.constraints import ConstraintViolation
from tripmart.plans.clean_layer import UnfinishedWork
from tripmart.plans.delivery import export_clean_layer
from tripmart.plans.passengers import HEADER, impute_passenger_file
from tripmart.plans.warehouse import Warehouse
from tripmart.quality.audits import run_acceptance_checks
from tripmart.reports import REPORTS, StoredYear
from tripmart.session import get_session
from tripmart.sources.csv_files import sink_csv
from tripmart.sources.database import Database, sink_jdbc
from tripmart.sources.monthly import (
    ALL_MONTHS,
    MonthlyFolder,
    MonthlySource,
    StackedFiles,
)
from tripmart.streaming.base import (
    PUBLISHED_SCHEMA,
    infer_landing_schema,
    read_landing_stream,
)
from tripmart.streaming.demand import BusyPeriods, HourlyDemand
from tripmart.streaming.layers import MonthReplacement, RawIngest, Staging, StarUpsert
from tripmart.streaming.monitor import QualityMonitor
from tripmart.streaming.reversals import ReversalMatching

# The URL may hold a password, so it is read from the environment and not from the command line.
JDBC_URL_ENV_VAR = "TRIPMART_JDBC_URL"

_STREAMS = {
    "raw": RawIngest,
    "revisions": MonthReplacement,
    "staging": Staging,
    "star": StarUpsert,
    "quality": QualityMonitor,
    "hourly-demand": HourlyDemand,
    "busy-periods": BusyPeriods,
    "reversals": ReversalMatching,
}


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(
        spark,
        args.warehouse,
        args.prefix,
        lands_files=not getattr(args, "no_landing", False),
    )


def _create_source(spark: SparkSession, args: argparse.Namespace) -> MonthlySource:
    return (
        StackedFiles(spark, *args.stacked)
        if args.stacked
        else MonthlyFolder(spark, args.folder)
    )


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.csv:
        sink_csv(result, args.csv)
    elif args.parquet:
        result.write.parquet(args.parquet)
    else:
        result.show(args.rows, truncate=False)


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load months into the raw layer, and build the clean layer once the year is complete."""
    source = _create_source(spark, args)
    print(
        _create_warehouse(spark, args).load_and_build(
            source, args.dataset, args.year, args.months, args.force
        )
    )


def catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load only missing or unfinished months, then bring a complete year's clean layer up to date."""
    warehouse = _create_warehouse(spark, args)
    raw = warehouse.raw(args.dataset)
    print(
        raw.load_missing(
            warehouse.landing(_create_source(spark, args)),
            args.year,
            args.months,
            args.force,
        )
    )
    if not raw.missing_months(args.year):
        warehouse.refresh_clean(args.dataset, args.year)


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load whole years and build each complete one."""
    for year, outcome in (
        _create_warehouse(spark, args)
        .backfill(_create_source(spark, args), args.dataset, args.years)
        .items()
    ):
        print(year, outcome)


def build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild a year's clean layer from whatever months the raw layer holds."""
    _create_warehouse(spark, args).build_clean(args.dataset, args.year)


def roll_back(spark: SparkSession, args: argparse.Namespace) -> None:
    """Make the previously published build of a year's clean layer current again."""
    print(
        _create_warehouse(spark, args)
        .builds(args.dataset, args.year)
        .roll_back()
        .namespace,
        "is current",
    )


def accept(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the acceptance checks; the exit status is 1 if any fails."""
    checks = run_acceptance_checks(
        _create_warehouse(spark, args), args.dataset, args.year
    )
    checks.show(truncate=False)
    return 0 if checks.where("NOT passed").isEmpty() else 1


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report on a stored year."""
    _output_result(
        REPORTS[args.name](
            StoredYear(_create_warehouse(spark, args), args.dataset, args.year)
        ),
        args,
    )


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run an SQL statement with the year's clean tables as the current namespace."""
    spark.catalog.setCurrentDatabase(
        _create_warehouse(spark, args).publish(args.dataset, args.year).namespace
    )
    _output_result(spark.sql(args.statement), args)


def _create_database() -> Database:
    if JDBC_URL_ENV_VAR not in os.environ:
        raise ValueError(f"set {JDBC_URL_ENV_VAR} to the database's JDBC URL")
    return Database(os.environ[JDBC_URL_ENV_VAR])


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a raw year to a table of the SQL database at $TRIPMART_JDBC_URL."""
    rows = _create_warehouse(spark, args).raw(args.dataset).read(args.year)
    print(
        sink_jdbc(
            rows,
            _create_database(),
            args.schema,
            args.table,
            args.mode,
            args.batch_size,
        ),
        "rows exported",
    )


def export_clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a year's six clean tables, with their keys, to a schema of the SQL database at $TRIPMART_JDBC_URL."""
    clean = _create_warehouse(spark, args).clean(args.dataset, args.year)
    print(export_clean_layer(clean, _create_database(), args.schema, args.batch_size))


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the files that land in a folder."""
    job_type = _STREAMS[args.job]
    job = (
        StarUpsert(spark, args.root, args.year)
        if job_type is StarUpsert
        else job_type(spark, args.root)
    )
    schema = (
        infer_landing_schema(spark, args.landing)
        if job_type is RawIngest
        else PUBLISHED_SCHEMA
    )
    job.start(
        read_landing_stream(spark, args.landing, schema, args.files_per_batch),
        args.every,
    ).awaitTermination()


def impute(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fill the gaps of a passenger CSV file with medians."""
    impute_passenger_file(
        spark, args.source, args.target, None if args.own_header else HEADER
    )


def _build_parser() -> argparse.ArgumentParser:
    stored, year, source, months, output, database = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    stored.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    stored.add_argument(
        "--prefix", default="", help="prefix of its namespaces in the catalog"
    )
    stored.add_argument("--dataset", default="yellow")
    year.add_argument("--year", type=int, default=2025)
    origin = source.add_mutually_exclusive_group(required=True)
    origin.add_argument("--folder", help="folder with one Parquet file per month")
    origin.add_argument(
        "--stacked",
        nargs="+",
        help="Parquet tables that tell months apart by file_name",
    )
    source.add_argument(
        "--no-landing", action="store_true", help="keep no landing copy of the files"
    )
    months.add_argument("--months", type=int, nargs="+", default=ALL_MONTHS)
    months.add_argument(
        "--force",
        action="store_true",
        help="fetch and load files that are already held",
    )
    output.add_argument(
        "--rows", type=int, default=50, help="rows to show if no folder is given"
    )
    output.add_argument("--csv", help="folder to export the result to")
    output.add_argument("--parquet", help="new folder to write the result to")
    database.add_argument("--schema", required=True)
    database.add_argument("--batch-size", type=int, default=50_000)

    parser = argparse.ArgumentParser(
        prog="tripmart", description="A taxi-trip warehouse on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.replace("_", "-"), parents=shared, help=run.__doc__
        )
        added.set_defaults(run=run)
        return added

    command(load, stored, year, source, months)
    command(catch_up, stored, year, source, months)
    command(backfill, stored, source).add_argument(
        "--years", type=int, nargs="+", required=True
    )
    command(build, stored, year)
    command(roll_back, stored, year)
    command(accept, stored, year)
    command(report, stored, year, output).add_argument("name", choices=REPORTS)
    command(sql, stored, year, output).add_argument("statement")

    command(export_clean, stored, year, database)
    exporting = command(export, stored, year, database)
    exporting.add_argument("--table", required=True)
    exporting.add_argument("--mode", choices=["replace", "append"], required=True)

    streaming = command(stream, year)
    streaming.add_argument("job", choices=_STREAMS)
    streaming.add_argument(
        "--landing", required=True, help="folder in which files arrive"
    )
    streaming.add_argument(
        "--root", required=True, help="folder for the job's tables and checkpoint"
    )
    streaming.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    streaming.add_argument("--files-per-batch", type=int)

    imputing = command(impute)
    imputing.add_argument("source")
    imputing.add_argument("target")
    imputing.add_argument(
        "--own-header",
        action="store_true",
        help="find the columns by the files' first line",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripmart").setLevel(logging.INFO)
    try:
        return args.run(SparkSession.getActiveSession() or get_session(), args) or 0
    except (
        ValueError,
        FileExistsError,
        ConstraintViolation,
        UnfinishedWork,
    ) as refusal:
        print(f"tripmart: {refusal}", file=sys.stderr)
        return 2
