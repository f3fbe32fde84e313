"""Distributed cumulative sums for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.names import quoted


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block: Column,
    weight_cols: Sequence[str],
) -> DataFrame:
    """Add a cumulative sum ``w_through`` and a group total ``w_total`` for each weight column ``w``.

    A plain window would sort an entire group in one task. Instead, ``block`` splits each group into
    ranges. Cumulative sums are computed per range, and the group-level window sees only one subtotal
    per range. ``order_col`` must be unique within a group, and ``block`` must be non-decreasing in it.
    """
    # A struct makes the join key null-safe. Its hash comes first to keep sorting cheap.
    ranged_df = df.withColumn(
        "_range", F.struct(*keys, block.alias("_block"))
    ).withColumn("_hash", F.xxhash64("_range"))
    range_keys = ["_hash", "_range"]

    group_window = (
        f"PARTITION BY {', '.join(f'_range.{quoted(key)}' for key in keys)}"
        if keys
        else ""
    )
    offsets_df = (
        ranged_df.groupBy(*range_keys)
        .agg(*(F.sum(weight).alias(weight) for weight in weight_cols))
        .selectExpr(
            *range_keys,
            *(
                f"sum({w}) OVER ({group_window} ORDER BY _range._block) - {w} AS {w}_before"
                for w in weight_cols
            ),
            *(f"sum({w}) OVER ({group_window}) AS {w}_total" for w in weight_cols),
        )
    )

    range_window = f"PARTITION BY _hash, _range ORDER BY {quoted(order_col)} ROWS UNBOUNDED PRECEDING"
    return (
        ranged_df.selectExpr(
            "*", *(f"sum({w}) OVER ({range_window}) AS {w}_within" for w in weight_cols)
        )
        # The window output already has the partitioning and ordering that a sort-merge join requires.
        .join(offsets_df.hint("merge"), range_keys).selectExpr(
            *map(quoted, df.columns),
            *(f"{w}_before + {w}_within AS {w}_through" for w in weight_cols),
            *(f"{w}_total" for w in weight_cols),
        )
    )
