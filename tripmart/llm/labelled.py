"""Filtering and deterministic, bounded sampling of labelled documents, and fold assignment for holdout sets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.tasks import materialize_stage
from tripmart.scratch import fits_broadcast


def assign_fold(doc_id: Column, n_folds: int) -> Column:
    """Return the CRC-32 of the id string modulo ``n_folds``, or null for a null id. Stable across runs and engines."""
    return F.crc32(doc_id.cast("string").cast("binary")) % n_folds


def filter_labelled_docs(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Semi-join ``docs`` to ``labels`` on ``doc_id``. Duplicate labels do not multiply rows, and null ids never match.

    The distinct ids are counted and broadcast if they fit. Otherwise a shuffle hash join gives the same result.
    """
    ids = materialize_stage(labels.select("doc_id").dropna().distinct())
    return docs.join(
        ids.hint("broadcast" if fits_broadcast(ids) else "shuffle_hash"),
        "doc_id",
        "left_semi",
    )


def with_sampled_labels(docs: DataFrame, labels: DataFrame, max_ids: int) -> DataFrame:
    """Sample up to ``max_ids`` labelled ids by hash and return their documents with a ``label`` column.

    Both DataFrames must have a ``doc_id``. Null ids and labels are skipped, and multiple labels for one id
    are averaged. The sample is broadcast to avoid shuffling the text.
    """
    mean_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    sample = mean_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_ids)
    return docs.drop("label").join(F.broadcast(sample), "doc_id")
