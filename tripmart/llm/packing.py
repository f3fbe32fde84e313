"""Pack tokenised documents into fixed-length training sequences with little padding and few document splits."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tripmart.functions.names import quoted
from tripmart.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from tripmart.llm.bpe import ENCODE_BYTES, broadcast_codec
from tripmart.llm.packing_plan import Slot, plan_slots
from tripmart.llm.tasks import (
    Columns,
    map_batches,
    materialize_stage,
    iter_text_slices,
    utf8_bytes,
)
from tripmart.session import create_small_df

_ID_BYTES = 4

# Most tokens are in full-window pieces, which skews the join on length. Batches of this size spread them across tasks.
_PIECES_PER_BATCH = 32


def pack_documents(
    docs: DataFrame,
    end_id: int,
    window: int = 2048,
    min_fill: float = 0.95,
    tokenizer_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise documents, append ``end_id`` to each, and pack all tokens into sequences of at most ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document's ``doc_tokens`` tokens,
    the token ``ids`` (in ``bpe.encode`` format), and ``sequence_id`` and ``offset``, both contiguous from 0.
    Long documents are split into full windows and a remainder. Only the histogram of piece lengths is
    collected, and the resulting packing plan is broadcast; both are bounded by ``window``. A remainder is
    split once more only if its sequence would otherwise be less than ``min_fill`` full.

    A null or empty text yields the single token ``end_id``. Duplicate rows are packed once per occurrence,
    null document ids are preserved, other columns are ignored, and empty input gives no rows. The placement
    of equal-length pieces depends on the input partitioning.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    texts = docs.select(
        F.col(quoted(id_col)).alias("doc_id"), utf8_bytes(text_col).alias("text")
    )
    pieces = materialize_stage(
        _split_and_index_pieces(texts, end_id, window, tokenizer_path)
    )

    # Pieces are indexed per partition and length. Cumulative counts convert these local indices to global ones.
    cumulative_window = Window.partitionBy("length").orderBy("part")
    counts = pieces.groupBy("length", "part").count()
    counts = materialize_stage(
        counts.withColumn(
            "before", F.sum("count").over(cumulative_window) - F.col("count")
        )
    )
    histogram = np.zeros(window + 1, np.int64)
    for length, count in counts.groupBy("length").sum("count").collect():
        histogram[length] = count
    schema = StructType([StructField(name, LongType()) for name in Slot._fields])
    slots = create_small_df(docs.sparkSession, plan_slots(histogram, min_fill), schema)

    salted_counts = counts.withColumn(
        "lot", F.expr(f"explode(sequence(0, (count - 1) DIV {_PIECES_PER_BATCH}))")
    )
    positioned_pieces = (
        pieces.withColumn("lot", F.expr(f"number DIV {_PIECES_PER_BATCH}"))
        .join(salted_counts.hint("shuffle_hash"), ["length", "part", "lot"])
        .join(F.broadcast(slots), "length")
        .withColumn("turn", F.expr("before + number - first_rank"))
        .where("turn >= 0 AND turn < n_pieces")
        .withColumn(
            "position",
            F.expr(
                f"position + (turn DIV per_window) * {window} + turn % per_window * length"
            ),
        )
        .withColumn("head", F.expr(f"least(length, {window} - position % {window})"))
    )
    return (
        positioned_pieces.selectExpr(
            "*", "stack(2, 0L, head, head, length - head) AS (skipped, taken)"
        )
        .where("taken > 0")
        .selectExpr(
            "doc_id",
            "start + skipped AS start",
            "taken AS length",
            f"substring(ids, int(skipped) * {_ID_BYTES} + 1, int(taken) * {_ID_BYTES}) AS ids",
            "doc_tokens",
            f"(position + skipped) DIV {window} AS sequence_id",
            f"(position + skipped) % {window} AS offset",
        )
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``n_tokens`` before padding, and the start ``offsets`` of its pieces.

    A sequence is padded to ``window`` with ``pad_id``, unless its length is already a power of two.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        window
    )
    ids = F.rpad(
        concatenated,
        (padded_length * _ID_BYTES).cast("int"),
        F.lit(pad_id.to_bytes(_ID_BYTES, "little")),
    )
    return grouped.select(
        "sequence_id",
        ids.alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
    )


def _split_and_index_pieces(
    texts: DataFrame, end_id: int, window: int, tokenizer_path: str | None
) -> DataFrame:
    """Split texts into pieces of at most ``window`` tokens, indexed by ``number`` per length and partition (``part``)."""
    codec = broadcast_codec(texts.sparkSession, tokenizer_path)

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        running_counts = np.zeros(window + 1, np.int64)
        for batch_texts, rows in iter_text_slices(batches, ENCODE_BYTES):
            ids = codec.value.encode(batch_texts)
            n_pieces = ids.lengths // window + 1
            doc_indices = np.repeat(np.arange(ids.n_rows), n_pieces)
            doc_tokens = ids.lengths[doc_indices] + 1
            starts = concat_ranges(0, n_pieces, window)
            lengths = np.minimum(doc_tokens - starts, window)
            batch_counts = np.bincount(lengths, minlength=window + 1)
            piece_indices = np.empty_like(lengths)
            piece_indices[np.argsort(lengths, kind="stable")] = concat_ranges(
                running_counts, batch_counts
            )
            running_counts += batch_counts
            yield {
                "doc_id": rows["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "ids": Ragged(
                    np.insert(ids.values, ids.offsets[1:], end_id),
                    lengths_to_offsets(lengths),
                ).to_binary(),
                "doc_tokens": doc_tokens,
                "part": np.full(len(doc_indices), TaskContext.get().partitionId()),
                "number": piece_indices,
            }

    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, part long, number long"
    return map_batches(texts, tokenize_and_split, schema)
