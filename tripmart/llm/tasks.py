"""Helpers for running the corpus operators' Python code on Spark in size-bounded Arrow batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmart.functions.names import quoted
from tripmart.llm.arrays import Ragged, lengths_to_offsets
from tripmart.scratch import materialize, new_scratch_path
from tripmart.session import temporary_settings
from tripmart.sources import storage

Columns = dict[str, object]

# Intermediate arrays are a few dozen times larger than the input text and are fastest when they fit in CPU cache.
SLICE_BYTES = 1 << 19

_LIBRARY_ARCHIVE = "tripmart-library.zip"
_COUNTS_PER_BLOCK = 1 << 14
_STAGE_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
}


def distribute_library(spark: SparkSession) -> None:
    """Ship the library to the executors via shared storage, once per application, so they can import it."""
    if any(path.endswith(_LIBRARY_ARCHIVE) for path in spark.sparkContext.listFiles):
        return
    package_dir = Path(__file__).resolve().parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = storage.qualify_path(
        spark, f"{new_scratch_path(spark, 'code')}/{_LIBRARY_ARCHIVE}"
    )
    file_system, location = storage.resolve(spark, path)
    stream = file_system.create(location, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(path)


def materialize_stage(df: DataFrame) -> DataFrame:
    """Materialize a corpus-sized DataFrame with zstd compression and shuffle file cleanup enabled.

    Materialize an aggregate before joining it back to its source rows. Otherwise the join reuses the
    aggregate's partitioning, and Spark cannot split a skewed key.
    """
    with temporary_settings(df.sparkSession, _STAGE_SPARK_CONF):
        return materialize(df)


def utf8_bytes(col_name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(quoted(col_name)).cast("binary"), F.lit(b""))


def row_key(id_col: str, text_col: str) -> Column:
    """Hash id and text into a 16-byte key that tolerates null or duplicate ids. Duplicate rows share a key."""
    id_bytes = F.coalesce(F.col(quoted(id_col)).cast("string"), F.lit("")).cast(
        "binary"
    )
    return F.unhex(F.md5(F.concat(id_bytes, F.lit(b"\0"), utf8_bytes(text_col))))


def iter_row_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices with at most ``max_bytes`` of text. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[Ragged, pa.RecordBatch]]:
    """Yield size-bounded slices of the binary ``text`` column, each paired with its source rows."""
    for batch in batches:
        for rows in iter_row_slices(batch["text"], max_bytes):
            yield Ragged.from_binary(batch["text"][rows]), batch[rows]


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema
    )


def with_batch_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    *inputs: Column,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed by ``func``, replacing existing columns with the same names.

    ``func`` receives slices of ``inputs``. The first input must be non-null binary and is passed as
    ``Ragged`` bytes; the rest are passed as Arrow arrays. No other column leaves the JVM.
    """
    distribute_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute(*arrays: pa.Array) -> pa.Array:
        texts, *others = arrays
        batches = [
            _to_record_batch(
                func(
                    Ragged.from_binary(texts[rows]), *(other[rows] for other in others)
                ),
                arrow_schema,
            )
            for rows in iter_row_slices(texts, max_bytes)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic, or Spark would inline it into filters on its output and evaluate it twice.
    batch_udf = F.arrow_udf(compute, spark_schema).asNondeterministic()
    result_col = f"result_{uuid.uuid4().hex}"
    new_columns = {name: F.col(result_col)[name] for name in spark_schema.names}
    return (
        df.withColumn(result_col, batch_udf(*inputs))
        .withColumns(new_columns)
        .drop(result_col)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a generator that yields dicts mapping column names to values."""
    distribute_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(cols, arrow_schema) for cols in func(batches)
        ),
        spark_schema,
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = 4 << 20,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, about ``max_bytes`` each, sorted by the long column ``key``.

    For millions of tiny groups this is far cheaper than one call per group. The caller must limit group size.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            group_starts = group_bounds(batch[key])[1:-1]
            rows_per_call = max(1, max_bytes * batch.num_rows // max(batch.nbytes, 1))
            offset = 0
            for boundary in group_starts[
                np.diff(group_starts // rows_per_call, append=-1) != 0
            ].tolist():
                yield func(pa.concat_batches([*pending, batch[offset:boundary]]))
                pending, offset = [], boundary
            pending.append(batch[offset:])
        if pending:
            yield func(pa.concat_batches(pending))

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


def group_bounds(keys: pa.Array) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    values = keys.to_numpy()
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def count_slots(
    df: DataFrame, get_slots: Callable[[Ragged, pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Build a histogram of length ``size`` of the slot indices that ``get_slots`` derives from the ``text`` column.

    Each task builds a partial histogram. These are summed by block across the cluster, so only the
    final histogram is collected to the driver, regardless of corpus size.
    """
    n_blocks = -(-size // _COUNTS_PER_BLOCK)
    schema = "block int, counts binary"

    def compress_blocks(histogram: np.ndarray) -> Columns:
        nonzero = np.flatnonzero(histogram.any(axis=1))
        return {
            "block": nonzero,
            "counts": [
                pa.compress(histogram[block], "zstd", asbytes=True) for block in nonzero
            ],
        }

    def sum_blocks(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        histogram = np.zeros((n_blocks, _COUNTS_PER_BLOCK), np.int64)
        for batch in batches:
            for block, counts in zip(
                batch["block"].to_pylist(), batch["counts"].to_pylist()
            ):
                histogram[block] += np.frombuffer(
                    pa.decompress(counts, histogram[block].nbytes, "zstd"), np.int64
                )
        return histogram

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        histogram = np.zeros((n_blocks, _COUNTS_PER_BLOCK), np.int64)
        for texts, rows in iter_text_slices(batches):
            np.add.at(histogram.reshape(-1), get_slots(texts, rows), 1)
        yield compress_blocks(histogram)

    partial_counts = map_batches(df, count_partition, schema).repartition("block")
    total_counts = map_batches(
        partial_counts, lambda batches: [compress_blocks(sum_blocks(batches))], schema
    )
    return sum_blocks(total_counts.toArrow().to_batches()).reshape(-1)[:size]
