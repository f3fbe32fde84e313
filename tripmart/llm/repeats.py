"""Exact substring deduplication: remove every substring of a given length that repeats in the corpus.

A corpus-wide suffix array would be too large, and is not needed. Identical windows share an anchor,
so Spark drops excerpts with a unique anchor and groups the rest by anchor. Each task merges the
Burrows-Wheeler transforms of its shards and finds repeats from their common prefixes. Hashes only
select candidates for byte comparison, so the result is exact.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.names import quoted
from tripmart.llm.anchors import extract_excerpts
from tripmart.llm.arrays import Ragged, Runs
from tripmart.llm.bwt import find_repeated_windows
from tripmart.llm.tasks import (
    Columns,
    with_batch_columns,
    map_batches,
    map_groups,
    row_key,
    materialize_stage,
    iter_text_slices,
    utf8_bytes,
)
from tripmart.scratch import release

# Factor by which a window's range of candidate anchor positions shrinks each time its group is oversized.
_NARROWING_FACTOR = 16


def find_repeats(
    docs: DataFrame,
    length: int = 400,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_group: int = 1024,
) -> DataFrame:
    """Add ``spans``: the maximal byte ranges (``start``, ``stop``) covered by windows that occur more than once.

    A window is ``length`` consecutive UTF-8 bytes of one text. Occurrences may be anywhere in the corpus and
    may overlap, and all of them are marked. No task receives more than ``max_group`` excerpts per anchor;
    larger groups are split using longer anchors, which does not change the result.

    Null text is treated as empty and has no spans. Duplicate rows count as repeats of each other, and ids
    may be null or non-unique. All rows are preserved, and any existing ``spans`` column is replaced.
    """
    if not 2 <= length <= 1 << 20:
        raise ValueError("length must be between 2 bytes and 1 MiB")
    join_key = row_key(id_col, text_col)
    texts = docs.select(
        join_key.alias("row"),
        F.lit(0).cast("long").alias("start"),
        utf8_bytes(text_col).alias("text"),
    )
    span_dfs, materialized_dfs = [], []
    slack = length // 2
    while True:
        excerpts = _extract_shared_excerpts(texts, length, length - slack, max_group)
        materialized_dfs.append(excerpts)
        schema = "row binary, start long, stop long"
        span_dfs.append(
            map_groups(
                excerpts.where("NOT crowded"),
                "anchor",
                partial(_find_repeated_spans, length=length),
                schema,
            )
        )
        skewed_excerpts = excerpts.where("crowded")
        if skewed_excerpts.isEmpty():
            break
        duplicate_spans, texts = _deduplicate_excerpts(skewed_excerpts)
        materialized_dfs.append(texts)
        span_dfs.append(duplicate_spans)
        if not slack:
            break
        slack //= _NARROWING_FACTOR

    spans = materialize_stage(_merge_spans(reduce(DataFrame.unionByName, span_dfs)))
    release(*materialized_dfs)
    base_df = docs.drop("spans")
    joined_df = base_df.join(
        spans.hint("shuffle_hash").toDF("row of spans", "spans"),
        join_key == F.col("row of spans"),
        "left",
    )
    return joined_df.drop("row of spans").withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def with_kept_bytes(docs_with_spans: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``kept``, the bytes of the text outside its ``spans``. Span boundaries may split a UTF-8 character."""

    def remove_spans(texts: Ragged, spans: pa.Array) -> Columns:
        return {
            "kept": [
                b"".join(parts) for parts in _iter_segments_outside_spans(texts, spans)
            ]
        }

    return with_batch_columns(
        docs_with_spans,
        remove_spans,
        "kept binary",
        utf8_bytes(text_col),
        F.col("spans"),
    )


def remove_repeats(
    docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from each text, along with characters split by a span boundary.

    All rows and columns are preserved. Null text stays null, and fully repeated text becomes empty.
    """

    def remove_spans(texts: Ragged, spans: pa.Array) -> Columns:
        return {
            "rest": [
                "".join(str(part, "utf-8", "ignore") for part in parts)
                for parts in _iter_segments_outside_spans(texts, spans)
            ]
        }

    passthrough_struct = F.struct(
        *(F.col(quoted(name)) for name in docs.columns if name != text_col)
    )
    packed_df = docs.select(
        F.col(quoted(id_col)), F.col(quoted(text_col)), passthrough_struct
    ).toDF("doc_id", "text", "others")
    deduplicated_df = with_batch_columns(
        find_repeats(packed_df, length),
        remove_spans,
        "rest string",
        utf8_bytes("text"),
        F.col("spans"),
    )
    deduplicated_text = F.when(F.col("text").isNotNull(), F.col("rest"))
    output_columns = {name: F.col("others")[name] for name in docs.columns} | {
        text_col: deduplicated_text
    }
    return deduplicated_df.select(
        *(column.alias(name) for name, column in output_columns.items())
    )


def _extract_shared_excerpts(
    texts: DataFrame, length: int, anchor_length: int, max_group: int
) -> DataFrame:
    """Extract excerpts with a repeated anchor, flagged ``crowded`` if it occurs more than ``max_group`` times.

    In both the input and the output, ``text`` begins at byte offset ``start`` of the document keyed by ``row``.
    """

    def locate_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch_texts, rows in iter_text_slices(batches):
            batch_excerpts = extract_excerpts(batch_texts, length, anchor_length)
            row_indices = (
                np.searchsorted(batch_texts.offsets, batch_excerpts.starts, "right") - 1
            )
            yield {
                "row": rows["row"].take(row_indices),
                "start": rows["start"].take(row_indices),
                "anchor": batch_excerpts.hashes,
                "skip": batch_excerpts.starts - batch_texts.offsets[row_indices],
                "size": batch_excerpts.n_windows + length - 1,
                "offset": batch_excerpts.offsets,
            }

    texts = texts.select("row", "start", "text")
    locations = materialize_stage(
        map_batches(
            texts,
            locate_excerpts,
            "row binary, start long, anchor long, skip int, size int, offset int",
        )
    )
    shared_anchors = materialize_stage(
        locations.groupBy("anchor").count().where("count > 1")
    )
    location_struct = F.struct(
        "anchor",
        "skip",
        "size",
        "offset",
        (F.col("count") > max_group).alias("crowded"),
    )
    locations_by_text = materialize_stage(
        locations.join(shared_anchors, "anchor")
        .groupBy("row", "start")
        .agg(F.collect_set(location_struct).alias("marks"))
    )
    release(locations, shared_anchors)
    excerpts = materialize_stage(
        texts.join(locations_by_text.hint("shuffle_hash"), ["row", "start"])
        .select("row", "start", "text", F.inline("marks"))
        .selectExpr(
            "anchor",
            "crowded",
            "offset",
            "row",
            "start + skip AS start",
            "substring(text, skip + 1, size) AS text",
        )
    )
    release(locations_by_text)
    return excerpts


def _find_repeated_spans(excerpts: pa.RecordBatch, length: int) -> Columns:
    texts = Ragged.from_binary(excerpts["text"])
    runs = Runs.where(
        texts, find_repeated_windows(texts, excerpts["offset"].to_numpy(), length)
    )
    row_indices = runs.starts.owners()
    starts = (
        excerpts["start"].to_numpy()[row_indices]
        + runs.starts.values
        - texts.offsets[row_indices]
    )
    return {
        "row": excerpts["row"].take(row_indices),
        "start": starts,
        "stop": starts + runs.lengths + length - 1,
    }


def _deduplicate_excerpts(excerpts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the spans of excerpts with an exact duplicate, and one representative excerpt per distinct text."""
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    distinct_excerpts = excerpts.groupBy("text").agg(
        F.count("*").alias("copies"), F.min(F.struct("row", "start")).alias("at")
    )
    distinct_excerpts = materialize_stage(
        distinct_excerpts.select("at.*", "text", "copies", digest)
    )
    spans = excerpts.select(
        "row", "start", (F.col("start") + F.length("text")).alias("stop"), digest
    )
    return (
        spans.join(
            distinct_excerpts.where("copies > 1").select("digest"),
            "digest",
            "left_semi",
        ).drop("digest"),
        distinct_excerpts,
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window_spec = Window.partitionBy("row").orderBy("start")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy("row", "start")
        .agg(F.max("stop").alias("stop"))
        .withColumn("opens", F.col("start") > prev_max_stop)
        .withColumn("run", F.count_if("opens").over(window_spec))
        .groupBy("row", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
        .groupBy("row")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _iter_segments_outside_spans(
    texts: Ragged, spans: pa.Array
) -> Iterator[list[np.ndarray]]:
    for text, text_spans in zip(texts.rows(), spans.to_pylist()):
        boundaries = [
            0,
            *(span[field] for span in text_spans for field in ("start", "stop")),
            len(text),
        ]
        yield [
            text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
        ]
