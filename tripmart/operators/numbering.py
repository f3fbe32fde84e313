"""Dense, deterministic surrogate keys, assigned in parallel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.names import quoted
from tripmart.operators.running import running_totals
from tripmart.scratch import materialize


def rank_ids(
    df: DataFrame, group_cols: Sequence[str], id_col: str, name: str
) -> DataFrame:
    """Rank each group's distinct 32-bit ids in ascending order from 1, with at most 65,536 per window partition."""
    block = F.shiftright(id_col, 16)
    ranked_df = running_totals(
        df.withColumn("_id", F.lit(1)), group_cols, id_col, block, ["_id"]
    )
    return ranked_df.withColumnRenamed("_id_through", name).drop("_id", "_id_total")


def number_rows(
    df: DataFrame, name: str, order: Sequence[str], tiebreak_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive surrogate keys from ``start``, sorted by the ``order`` columns.

    Spark range-partitions the rows into the session's number of shuffle partitions, splitting high-volume days
    as needed. Each task numbers its partition, offset by the row count of the preceding partitions. A hash
    of ``tiebreak_col`` distributes and orders only the rows that tie on every ``order`` column.
    The keys therefore depend only on the data, and the result is already clustered for writing.

    ``df`` is sampled before it is sorted, so it should be materialized.
    """
    sorted_df = df.orderBy(*order, F.xxhash64(quoted(tiebreak_col)))
    position_cols = {
        "_range": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    indexed_df = materialize(sorted_df.withColumns(position_cols))
    # The unpartitioned window is safe because it sees only one row per range partition.
    offsets = (
        indexed_df.groupBy("_range")
        .agg(F.count("*").alias("size"), F.min("_id").alias("first_id"))
        .selectExpr(
            "_range",
            f"{start}L + sum(size) OVER (ORDER BY _range) - size - first_id AS _shift",
        )
    )
    return indexed_df.join(materialize(offsets), "_range").select(
        *df.columns, F.expr("_id + _shift").alias(name)
    )


def number_presorted_rows(
    df: DataFrame,
    name: str,
    order: Sequence[str],
    tiebreak_col: str,
    run_col: str,
    start: int = 1,
) -> DataFrame:
    """Add keys like ``number_rows`` to rows read from sorted Parquet files, without shuffling them.

    Rows with the same file and ``run_col`` value form a run, which must be stored sorted by ``order``.
    A key is the row's position in its run plus the row count of the preceding runs, so ties keep their stored
    order. Falls back to ``number_rows`` if two runs overlap or ``df`` is missing a row from the middle of one.
    """
    run_key = ["_file", "_section"]
    indexed_df = df.selectExpr(
        "*",
        "_metadata.file_path AS _file",
        f"struct({quoted(run_col)}) AS _section",
        "_metadata.row_index AS _row",
    )

    def build_run_bound(agg_func: str) -> Column:
        return F.expr(
            f"struct({', '.join(f'{agg_func}({quoted(column)}, _row)' for column in order)})"
        )

    # The unpartitioned window is safe because it sees only one row per run.
    run_window = "OVER (ORDER BY lowest, highest, _file, first_row)"
    offsets = materialize(
        indexed_df.groupBy(*run_key)
        .agg(
            F.count("*").alias("size"),
            F.min("_row").alias("first_row"),
            F.max("_row").alias("last_row"),
            build_run_bound("min_by").alias("lowest"),
            build_run_bound("max_by").alias("highest"),
        )
        .selectExpr(
            *run_key,
            f"{start}L + sum(size) {run_window} - size - first_row AS _shift",
            f"last_row - first_row >= size OR lag(highest) {run_window} > lowest AS _broken",
        )
    )
    if not offsets.where("_broken").isEmpty():
        return number_rows(df, name, order, tiebreak_col, start)
    return indexed_df.join(offsets, run_key).select(
        *df.columns, F.expr("_row + _shift").alias(name)
    )
