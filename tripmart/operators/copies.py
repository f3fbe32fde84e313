"""Duplicate detection and deduplication for rows and keys.

Duplicates are always counted by aggregation, never numbered in a window: map-side partial aggregation
collapses them before the shuffle, so even a row that repeats a billion times causes no skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.names import quoted
from tripmart.operators.conform import union_all
from tripmart.operators.crowding import measure_key_skew
from tripmart.scratch import materialize


def aggregate_by_key(df: DataFrame, key: Sequence[str], agg_expr: Column) -> DataFrame:
    """Compute ``agg_expr`` per key with bounded task sizes. Intended for keys that are mostly unique.

    Key skew is measured eagerly. Only skewed buckets are partially aggregated before the shuffle.
    """
    skew = measure_key_skew(df, key)
    unskewed_df = (
        df.where(~skew.crowded)
        .withColumn("_bucket", skew.bucket)
        .repartition(skew.tasks, "_bucket")
    )
    skewed_df = df.where(skew.crowded).withColumn("_bucket", skew.bucket)
    return union_all(
        part.groupBy("_bucket", *key).agg(agg_expr).drop("_bucket")
        for part in (unskewed_df, skewed_df)
    )


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``. Nulls compare as equal."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return one row with the total ``row_count`` and the number of ``duplicates`` beyond first occurrences."""
    return count_row_occurrences(df).selectExpr(
        "coalesce(sum(copies), 0) AS row_count",
        "coalesce(sum(copies - 1), 0) AS duplicates",
    )


def find_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return the duplicate rows: a row that occurs n times is returned n - 1 times."""
    duplicate_counts = aggregate_by_key(
        df, df.columns, F.expr("count(*) - 1 AS copies")
    )
    return repeat_rows(duplicate_counts, "copies")


def repeat_rows(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, and drop that column.

    Large counts are split into chunks and repartitioned, so no single task explodes all of a row's copies.
    """
    count = quoted(count_col)
    chunks = df.where(f"{count} > 0").selectExpr(
        "*", f"explode(sequence(0L, {count} - 1, {chunk}L)) AS _done"
    )
    return (
        chunks.repartition(*chunks.columns)
        .selectExpr(
            "*", f"explode(sequence(1L, least({count} - _done, {chunk}L))) AS _copy"
        )
        .drop(count_col, "_done", "_copy")
    )


def dedup_by_key(
    df: DataFrame, key: Sequence[str], prefer: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``prefer`` values.

    The remaining columns break ties, so the result does not depend on input order.
    """
    other_cols = [name for name in df.columns if name not in (*key, *prefer)]
    if not prefer and not other_cols:
        return df.distinct()
    deduped_df = aggregate_by_key(
        df, key, F.max(F.struct(*prefer, *other_cols)).alias("_best")
    )
    return deduped_df.select(*key, "_best.*").select(*df.columns)


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicated keys with their ``row_count``. Keys containing a null are ignored."""
    non_null_df = df.where(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in key))
    return (
        non_null_df.groupBy(*key)
        .agg(F.count("*").alias("row_count"))
        .where("row_count > 1")
    )


def filter_by_keys(agg_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join an aggregated DataFrame to keep only the rows whose key is in ``keys_df``.

    The keys are materialized first. If they are small enough to broadcast, Spark pushes the join below
    the aggregation, so unmatched rows are never shuffled. Otherwise the join runs after the aggregation,
    when duplicates are already collapsed and cannot skew a task.
    """
    return agg_df.join(materialize(keys_df), keys_df.columns, "left_semi").selectExpr(
        *map(quoted, agg_df.columns)
    )
