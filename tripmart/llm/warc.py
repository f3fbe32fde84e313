"""Read and write web archives as a chunk table: one row per payload chunk, so no record is fully held in memory.

A row is keyed by ``record_id`` and ``chunk_no`` (zero-based) and holds its bytes in ``data``. It repeats
the record's header fields and the length of its stored payload, ``payload_bytes``. A record with no
payload has one empty chunk.

Tasks open archives through ``pyarrow.fs``, so they must be on a file system that it supports: a shared
mount, HDFS, S3, GCS or Azure.
"""

import gzip
import io
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import accumulate, chain, groupby, tee

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.names import quoted
from tripmart.llm.tasks import Columns, map_batches, materialize_stage, utf8_bytes
from tripmart.llm.warc_format import FIELDS, compress_record, read_chunks
from tripmart.scratch import release
from tripmart.sources import storage

CHUNK_BYTES = 1 << 20

_BASE32_DIGITS = string.ascii_uppercase + "234567"
_BATCH_BYTES = 4 << 20
_ROW_OVERHEAD = 1024
_WRITTEN_COLUMNS = [*FIELDS, "payload_bytes", "chunk_no", "data"]
_READ_SCHEMA = ", ".join(f"{column} string" for column in ["archive", *FIELDS]) + (
    ", payload_bytes long, chunk_no long, data binary, running_digest string, is_last boolean"
)


def build_page_records(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Build a chunk table with one record per page, using the UTF-8 HTML as the payload (empty if null).

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the
    response record, and the others become revisit records that refer to it and store no payload. A null id
    sorts lowest. Rows with the same id and payload are the same capture: each is written, with the same
    type and record id. A null URL is omitted from the header. Other columns are ignored.
    """
    captures = pages.select(
        F.col(quoted(id_col)), F.col(quoted(url_col)), utf8_bytes(html_col)
    ).toDF("id", "url", "payload")
    # SHA-1 has known collisions, so deduplicate payloads by SHA-256.
    captures = captures.withColumn("content", F.unhex(F.sha2("payload", 256)))
    captures = captures.withColumn(
        "record_id", _record_id(F.col("id"), F.col("content"))
    )

    hashes = materialize_stage(
        captures.where(F.length("payload") >= min_revisit_bytes).select(
            "id", "content", "record_id"
        )
    )
    originals = hashes.groupBy("content").agg(
        F.max("id").alias("original"), F.count("*").alias("copies")
    )
    revisits = materialize_stage(
        hashes.join(materialize_stage(originals.where("copies > 1")), "content")
        .where("NOT id <=> original")
        .select(
            "record_id",
            _record_id(F.col("original"), F.col("content")).alias("refers_to"),
        )
        .distinct()
    )

    is_response = F.col("refers_to").isNull()
    records = captures.join(revisits, "record_id", "left").withColumn(
        "sha1", F.sha1("payload")
    )
    records = records.select(
        F.when(is_response, "response").otherwise("revisit").alias("record_type"),
        "record_id",
        F.lit(
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ).alias("date"),
        "url",
        F.concat(F.lit("sha1:"), _sha1_in_base32(F.col("sha1"))).alias(
            "payload_digest"
        ),
        "refers_to",
        F.col("id").cast("string").alias("page_id"),
        F.when(is_response, F.col("payload")).otherwise(F.lit(b"")).alias("payload"),
    )
    return (
        records.withColumn("payload_bytes", F.length("payload").cast("long"))
        .withColumn(
            "chunk_no",
            F.expr(
                f"explode(sequence(0, greatest(payload_bytes - 1, 0) DIV {chunk_bytes}))"
            ),
        )
        .withColumn(
            "data",
            F.expr(
                f"substring(payload, int(chunk_no * {chunk_bytes}) + 1, {chunk_bytes})"
            ),
        )
        .select(*_WRITTEN_COLUMNS)
    )


def write_archives(
    chunks: DataFrame,
    output_dir: str,
    in_order: bool = False,
    max_file_bytes: int = 128 << 20,
    level: int = 4,
) -> DataFrame:
    """Stream a chunk table into ``.warc.gz`` files in a new or empty directory. Returns ``archive`` and ``records``.

    Chunks are first repartitioned and sorted by record, unless ``in_order`` indicates that each record's
    chunks are already consecutive, as in the direct output of ``build_page_records``. Tasks write hidden
    temporary files, and only those from the attempt that Spark accepts are renamed to their final paths.
    Another attempt may see the rows in a different order and split its files differently, so this commit
    step prevents an executor failure from dropping or duplicating records.

    Control characters in header fields are percent-encoded. Duplicate rows are all written if ``in_order``
    is set, and deduplicated otherwise. An empty table produces an empty directory.
    """
    spark = chunks.sparkSession
    if storage.list_child_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    file_system, location = storage.resolve(spark, output_dir)
    file_system.mkdirs(location)
    output_dir = storage.qualify_path(spark, output_dir)
    chunks = chunks.select(*_WRITTEN_COLUMNS)
    if not in_order:
        key_cols = ["record_id", "chunk_no"]
        chunks = (
            chunks.dropDuplicates(key_cols)
            .repartition("record_id")
            .sortWithinPartitions(*key_cols)
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return write_temp_archives(
            batches, output_dir, TaskContext.get().partitionId(), max_file_bytes, level
        )

    temp_files = materialize_stage(
        map_batches(
            chunks, write_partition, "draft string, archive string, records long"
        )
    )
    archives = materialize_stage(
        map_batches(temp_files, publish_drafts, "archive string, records long")
    )
    release(temp_files)
    return archives


def write_temp_archives(
    chunks: Iterable[pa.RecordBatch],
    output_dir: str,
    partition_id: int,
    max_file_bytes: int,
    level: int,
) -> Iterator[Columns]:
    """Write one task attempt's partition to hidden temporary archives.

    Yields each file's temporary path (``draft``), final path (``archive``) and record count (``records``).
    """
    file_system, base = _open_filesystem(output_dir)
    attempt_id = uuid.uuid4().hex
    records = _iter_records(row for batch in chunks for row in _iter_rows(batch))
    for file_no, first_record in enumerate(records):
        name = f"archive-{partition_id:05d}-{file_no:04d}.warc.gz"
        temp_name = f".{name}.{attempt_id}"
        with file_system.open_output_stream(
            f"{base}/{temp_name}", compression=None, buffer_size=CHUNK_BYTES
        ) as file:
            for record_count, record in enumerate(chain([first_record], records), 1):
                file.writelines(compress_record(record, level))
                if file.tell() >= max_file_bytes:
                    break
        yield {
            "draft": [f"{output_dir}/{temp_name}"],
            "archive": [f"{output_dir}/{name}"],
            "records": [record_count],
        }


def publish_drafts(drafts: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    """Rename temporary archives to their final paths. A retried task skips files it has already renamed."""
    for batch in drafts:
        for row in batch.to_pylist():
            (file_system, temp_path), (_, final_path) = _open_filesystem(
                row["draft"]
            ), _open_filesystem(row["archive"])
            if not file_system.get_file_info(final_path).is_file:
                file_system.move(temp_path, final_path)
        yield {"archive": batch["archive"], "records": batch["records"]}


def read_archives(
    spark: SparkSession, input_dir: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files in a directory into a chunk table, using bounded memory.

    Each row also has ``archive``, ``is_last`` and ``running_digest``, the SHA-1 of the payload up to
    the end of the chunk. The payload excludes HTTP headers. A corrupt file fails the job.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(input_dir)
    )

    def read_archive(archive: str) -> Iterator[dict]:
        file_system, path = _open_filesystem(archive)
        with file_system.open_input_stream(path, compression=None) as file:
            stream = io.BufferedReader(file)
            for chunk in read_chunks(
                gzip.GzipFile(fileobj=stream) if path.endswith(".gz") else stream,
                chunk_bytes,
            ):
                yield chunk | {"archive": archive}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        archives = (
            archive for batch in batches for archive in batch["path"].to_pylist()
        )
        return _batch_chunks(chain.from_iterable(map(read_archive, archives)))

    return map_batches(listing.select("path"), read_partition, _READ_SCHEMA)


def index_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record from ``read_archives``, resolving each revisit to its response record.

    ``payload_bytes`` and ``payload_digest`` (unprefixed base32) are computed from the bytes read, using the
    response's bytes for a revisit. ``intact`` indicates whether the header digest matches. ``refers_to`` is
    the response's ``page_id``. All four are null for a revisit whose response is missing from the input.
    """
    record_cols = ["archive", *FIELDS, "payload_bytes", "running_digest"]
    records = materialize_stage(chunks.where("is_last").select(*record_cols))
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = records.where(~is_revisit).select(
        "record_id", "page_id", "payload_bytes", "running_digest"
    )
    originals = materialize_stage(originals.dropDuplicates(["record_id"])).toDF(
        "refers_to", "holder", *originals.columns[2:]
    )
    revisits = (
        records.where(is_revisit)
        .drop("payload_bytes", "running_digest")
        .join(originals, "refers_to", "left")
    )
    return revisits.unionByName(
        records.where(~is_revisit), allowMissingColumns=True
    ).select(
        "archive",
        "record_id",
        "record_type",
        "page_id",
        "url",
        "payload_bytes",
        F.substring_index("running_digest", ":", -1).alias("payload_digest"),
        (F.col("running_digest") == F.col("payload_digest")).alias("intact"),
        F.col("holder").alias("refers_to"),
    )


def _record_id(page_id: Column, content_hash: Column) -> Column:
    """Build a name-based UUID, so revisits can reference their response and retried tasks write the same ids."""
    hex_digest = F.md5(F.concat_ws(":", page_id.cast("string"), F.hex(content_hash)))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _sha1_in_base32(hex_digest: Column) -> Column:
    """Convert a hex SHA-1 to base32. Every ten hex digits give eight base32 digits, which ``conv`` emits as 0 to V."""
    groups = [
        F.lpad(F.conv(F.substring(hex_digest, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    ]
    return F.translate(
        F.concat(*groups), (string.digits + string.ascii_uppercase)[:32], _BASE32_DIGITS
    )


def _open_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    rows_per_slice = max(1, _BATCH_BYTES * batch.num_rows // max(batch.nbytes, 1))
    for start in range(0, batch.num_rows, rows_per_slice):
        yield from batch.slice(start, rows_per_slice).to_pylist()


def _iter_records(chunks: Iterable[dict]) -> Iterator[Iterator[dict]]:
    """Group a stream of chunks into records, each starting at chunk 0, without buffering a record's chunks."""
    chunks, lookahead = tee(chunks)
    numbered = zip(
        accumulate(int(chunk["chunk_no"] == 0) for chunk in lookahead), chunks
    )
    for _, record in groupby(numbered, key=lambda pair: pair[0]):
        yield (chunk for _, chunk in record)


def _batch_chunks(chunks: Iterable[dict]) -> Iterator[Columns]:
    chunks = iter(chunks)
    for first_chunk in chunks:
        rows, size_bytes = [], 0
        for chunk in chain([first_chunk], chunks):
            rows.append(chunk)
            size_bytes += len(chunk["data"]) + _ROW_OVERHEAD
            if size_bytes >= _BATCH_BYTES:
                break
        yield {column: [row[column] for row in rows] for column in first_chunk}
