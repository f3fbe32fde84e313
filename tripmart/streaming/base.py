"""Shared streaming components: the landing directory source, job base classes and batch-partitioned tables."""

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tripmart.functions.names import snake_case
from tripmart.operators.conform import normalize_columns
from tripmart.schemas import DELIVERY_SCHEMA, LONG, columns
from tripmart.scratch import scratch_scope
from tripmart.session import temporary_settings
from tripmart.sources import storage
from tripmart.sources.monthly import (
    as_delivery,
    get_undeclared_columns,
    with_file_month,
)
from tripmart.sources.tables import Table

# Column names in the current source files, where they differ from snake case.
_PUBLISHED_NAMES = {
    "vendor_id": "VendorID",
    "ratecode_id": "RatecodeID",
    "pu_location_id": "PULocationID",
    "do_location_id": "DOLocationID",
    "airport_fee": "Airport_fee",
}
PUBLISHED_SCHEMA = columns(
    **{
        _PUBLISHED_NAMES.get(field.name, field.name): field.dataType
        for field in DELIVERY_SCHEMA
    }
)


def infer_landing_schema(spark: SparkSession, landing_dir: str) -> StructType:
    """Return ``PUBLISHED_SCHEMA`` plus any extra columns found in ``landing_dir``, so that a stream drops none.

    Reads one Parquet footer per file, directory of part files, or set of part files from the same write. A stream
    has a single schema, so an extra column with conflicting types or spellings raises ``ValueError``.
    """
    entries = sorted(
        name
        for name in storage.list_child_names(spark, landing_dir)
        if not name.startswith(("_", "."))
    )
    extra_fields = {}
    for entry in {re.sub(r"^part-\d+-", "", name): name for name in entries}.values():
        reader = spark.read.schema(PUBLISHED_SCHEMA).option(
            "recursiveFileLookup", "true"
        )
        if not (part_files := reader.parquet(f"{landing_dir}/{entry}").inputFiles()):
            continue
        sample_df = spark.read.parquet(unquote(part_files[0]))
        extra_names = get_undeclared_columns(normalize_columns(sample_df).schema).names
        for field in (
            field for field in sample_df.schema if snake_case(field.name) in extra_names
        ):
            existing = extra_fields.setdefault(snake_case(field.name), field)
            if (existing.name.lower(), existing.dataType) != (
                field.name.lower(),
                field.dataType,
            ):
                raise ValueError(
                    f"{entry} has {field.simpleString()}, and an earlier file {existing.simpleString()}"
                )
    return StructType([*PUBLISHED_SCHEMA, *extra_fields.values()])


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType = PUBLISHED_SCHEMA,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving under ``landing_dir`` as a stream of deliveries with lineage columns.

    Each row's source month comes from the ``file_name`` column if it is set. Otherwise it comes from the
    name of the file or, for a part file, the name of its parent directory.
    """
    base_name = "_metadata.file_name"
    parent_dir = "split_part(_metadata.file_path, '/', -2)"
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source_df = (
        reader.parquet(landing_dir)
        .withColumn(
            "file_name",
            F.expr(
                f"coalesce(file_name, if({base_name} LIKE 'part-%', {parent_dir}, {base_name}))"
            ),
        )
        .withColumn(
            "source_file_url",
            F.expr(
                f"concat_ws('#', _metadata.file_path, nullif(file_name, {base_name}))"
            ),
        )
        .withColumn("revision", F.zeroifnull("revision"))
    )
    return with_file_month(as_delivery(source_df, keep=["source_file_url"]))


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``root``.

    A new instance with the same root resumes from the checkpoint. ``settings`` apply only to this
    query, since a query copies the session's settings when it starts.
    """

    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    @abstractmethod
    def writer(self, deliveries_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer with the job's transformations and sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self, deliveries_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query. Without a ``trigger_interval`` such as ``"5 minutes"``, process available data and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.writer(deliveries_df).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        with temporary_settings(deliveries_df.sparkSession, self.settings):
            return writer.trigger(**trigger).start()

    def catch_up(self, deliveries_df: DataFrame) -> None:
        """Process all available data, blocking until the query terminates."""
        self.start(deliveries_df).awaitTermination()


class ForeachBatchJob(StreamJob):
    """A ``foreachBatch`` job that keeps state in its own tables instead of the state store.

    A duplicate or reversal may arrive any number of months late, so no watermark could safely expire
    this state. Parquet stores it far more cheaply, supports pruning by month and column, and lets each
    batch be deduplicated on its own before anything is shuffled.
    """

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, because Spark replays the batch after a failure."""

    def writer(self, deliveries_df: DataFrame) -> DataStreamWriter:
        def apply_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.apply(batch_df, batch_id)

        # Column pruning does not work through foreachBatch, so drop the widest unused column here.
        return deliveries_df.drop("source_file_url").writeStream.foreachBatch(
            apply_with_cleanup
        )


class BatchPartitionedTable:
    """A table partitioned by ``batch_id``, so that a replayed batch overwrites its own rows."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._schema = schema
        self._table = Table(
            spark, path, columns(schema, batch_id=LONG), partition_by=["batch_id"]
        )

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Overwrite the batch's partition and return its rows, read back from storage."""
        partition = Table(
            self._table.spark, f"{self._table.path}/batch_id={batch_id}", self._schema
        )
        partition.replace(df)
        return partition.read()

    def before(self, batch_id: int) -> DataFrame:
        """Return the rows of all batches before ``batch_id``."""
        return self.numbered().where(F.col("batch_id") < batch_id).drop("batch_id")

    def read(self) -> DataFrame:
        """Return the rows of all batches."""
        return self.numbered().drop("batch_id")

    def numbered(self) -> DataFrame:
        """Return the rows of all batches, including the ``batch_id`` column."""
        return self._table.read()
