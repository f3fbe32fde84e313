"""Synthetic trips for tests. Each test overrides only the values relevant to it."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmart.plans.trips import select_fact_trips, stage_trips
from tripmart.schemas import AMOUNT_COLUMNS, DELIVERY_SCHEMA
from tripmart.scratch import materialize
from tripmart.session import create_small_df
from tripmart.sources.monthly import file_name, union_months
from tripmart.streaming.base import PUBLISHED_SCHEMA

NAN = float("nan")


def trip(
    at: str | datetime = "2025-01-15 10:00",
    minutes: float = 12.5,
    month: int | None = None,
    **changes
) -> dict:
    """Build a valid trip with pickup time ``at``, in the 2025 file for ``month`` (default: the pickup month)."""
    pickup = datetime.fromisoformat(at) if isinstance(at, str) else at
    assert set(changes) <= set(DELIVERY_SCHEMA.names), changes
    return {
        "file_name": file_name("yellow", 2025, month or pickup.month),
        "revision": 0,
        "vendor_id": 1,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup + timedelta(minutes=minutes),
        "passenger_count": 1.0,
        "trip_distance": 2.5,
        "ratecode_id": 1.0,
        "store_and_fwd_flag": "N",
        "pu_location_id": 100,
        "do_location_id": 200,
        "payment_type": 1,
        **dict.fromkeys(AMOUNT_COLUMNS, 0.0),
        "fare_amount": 10.0,
        "total_amount": 15.0,
        **changes,
    }


def to_source_table(trips: list[dict]) -> pa.Table:
    """Convert trips to an Arrow table with the column names of the monthly source files."""
    return pa.Table.from_pylist(trips, to_arrow_schema(DELIVERY_SCHEMA)).rename_columns(
        PUBLISHED_SCHEMA.names
    )


def deliveries(spark: SparkSession, trips: list[dict]) -> DataFrame:
    return union_months(
        [spark.createDataFrame(to_source_table(trips), PUBLISHED_SCHEMA)]
    )


def create_facts_df(spark: SparkSession, trips: list[dict]) -> DataFrame:
    return materialize(select_fact_trips(stage_trips(deliveries(spark, trips)), 2025))


def publish(folder: Path, trips: list[dict]) -> str:
    """Write the trips to one Parquet file per distinct ``file_name``."""
    folder.mkdir(exist_ok=True)
    for name in {row["file_name"] for row in trips}:
        month_table = to_source_table(
            [row for row in trips if row["file_name"] == name]
        )
        pq.write_table(
            month_table.drop_columns(["file_name", "revision"]), folder / name
        )
    return str(folder)


def create_df(spark: SparkSession, schema: str, records: list[tuple]) -> DataFrame:
    return create_small_df(spark, records, StructType.fromDDL(schema))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns or SQL expressions (default: all columns) as sorted tuples."""
    records = (
        tuple(row) for row in (df.selectExpr(*columns) if columns else df).collect()
    )
    return sorted(records, key=lambda row: [(value is None, value) for value in row])
