"""Spark catalog helpers for table registration and statistics."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.functions.clock import SECOND, to_micros
from tripmart.functions.names import quoted
from tripmart.schemas import STRING, columns
from tripmart.session import create_small_df
from tripmart.sources import storage

# The DESCRIBE EXTENDED output fields that contain column statistics.
_COLUMN_STAT_FIELDS = (
    "col_name",
    "data_type",
    "num_nulls",
    "min",
    "max",
    "distinct_count",
)


def create_namespace(spark: SparkSession, namespace: str, path: str) -> None:
    """Create a namespace at ``path`` if it does not exist. Raise ``ValueError`` if it exists at another location."""
    location = storage.qualify_path(spark, path)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(namespace)} LOCATION :folder",
        {"folder": location},
    )
    actual_location = unquote(spark.catalog.getDatabase(quoted(namespace)).locationUri)
    if storage.qualify_path(spark, actual_location) != location:
        raise ValueError(
            f"namespace {namespace} belongs to {actual_location}, not to {location}"
        )


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str],
) -> None:
    """Register the Parquet files at ``path`` as the external table ``namespace.table`` and refresh it.

    For an existing partitioned table, add any new columns and sync its partitions.
    """
    create_namespace(spark, name.split(".")[0], path.rsplit("/", 1)[0])
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet {partition_clause} LOCATION :path",
        {"path": storage.qualify_path(spark, path)},
    )
    if partition_by:
        existing_columns = spark.table(name).columns
        if new_fields := [
            field for field in schema if field.name not in existing_columns
        ]:
            spark.sql(
                f"ALTER TABLE {name} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )
        spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)


def list_tables(spark: SparkSession, namespace: str) -> list[str]:
    """Return the sorted table names in a namespace, or an empty list if it does not exist."""
    if not spark.catalog.databaseExists(namespace):
        return []
    tables = spark.sql(f"SHOW TABLES IN {quoted(namespace)}").collect()
    return sorted(table.tableName for table in tables if not table.isTemporary)


def collect_statistics(spark: SparkSession, name: str, names: Sequence[str]) -> None:
    """Compute table and column statistics in one scan and store them in the catalog for the query planner."""
    spark.sql(
        f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR COLUMNS {', '.join(map(quoted, names))}"
    )


def get_analyzed_row_count(spark: SparkSession, name: str) -> int:
    """Return the row count recorded by ``collect_statistics``."""
    table_stats = dict(
        row[:2] for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
    ).get("Statistics", "")
    if not table_stats.endswith(" rows"):
        raise ValueError(f"no statistics were collected for {name}")
    return int(table_stats.split()[-2])


def read_table_statistics(
    spark: SparkSession, name: str, names: Sequence[str]
) -> DataFrame:
    """Return the statistics stored by ``collect_statistics``, one row per column, without rescanning the table.

    Min and max are numeric: days since the Unix epoch for dates, and wall-clock seconds since it for timestamps.
    """
    row_count = get_analyzed_row_count(spark, name)
    column_stats = (
        dict(spark.sql(f"DESCRIBE EXTENDED {name} {quoted(column)}").collect())
        for column in names
    )
    stats_df = create_small_df(
        spark,
        ([stats[field] for field in _COLUMN_STAT_FIELDS] for stats in column_stats),
        columns(**dict.fromkeys(_COLUMN_STAT_FIELDS, STRING)),
    )

    def parse_numeric_stat(stat_name: str) -> Column:
        raw_value = F.col(stat_name)
        data_type = F.col("data_type")
        return (
            F.when(data_type == "date", F.unix_date(raw_value.try_cast("date")))
            .when(
                data_type == "timestamp_ntz",
                to_micros(raw_value.try_cast("timestamp_ntz")) / SECOND,
            )
            .otherwise(raw_value.try_cast("double"))
            .alias(f"{stat_name}_value")
        )

    return stats_df.select(
        F.col("col_name").alias("column_name"),
        F.lit(row_count).cast("long").alias("row_count"),
        F.col("num_nulls").cast("long").alias("null_count"),
        parse_numeric_stat("min"),
        parse_numeric_stat("max"),
        F.col("distinct_count").cast("long").alias("distinct_estimate"),
    )
