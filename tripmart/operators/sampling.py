"""Stratified sampling with exact sample sizes."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.hashing import fingerprint
from tripmart.functions.names import quoted
from tripmart.scratch import materialize

_SLICE_BITS = 18


def stratified_sample(
    df: DataFrame,
    strata_cols: Sequence[str],
    id_cols: Sequence[str],
    fraction: Fraction,
    seed: int = 0,
) -> DataFrame:
    """Sample exactly k = ceil(fraction * n) of each stratum's n rows; add ``stratum_rows`` and ``weight`` (n / k).

    Selects the k rows with the lowest seeded hashes of ``id_cols``, so the sample is uniform and
    independent of input order. Row counts per slice of the hash range determine each stratum's cutoff.
    Only slices up to the cutoff are shuffled, and each is ranked independently.
    ``df`` is scanned twice.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"the fraction must be above 0 and at most 1, not {fraction}")
    # Only very small strata can need hashes beyond twice the fraction, so those hashes share one slice.
    last_slice = int(2 * fraction * 2**_SLICE_BITS) + 1
    sliced_df = df.withColumns(
        {"_stratum": F.struct(*strata_cols), "_draw": fingerprint(id_cols, seed)}
    ).withColumn(
        "_slice",
        F.expr(
            f"least(shiftright(_draw, {64 - _SLICE_BITS}) + {2 ** (_SLICE_BITS - 1)}, {last_slice})"
        ),
    )
    selected_slices_df = materialize(
        sliced_df.groupBy("_stratum", "_slice")
        .count()
        .selectExpr(
            "_stratum",
            "_slice",
            "sum(count) OVER (PARTITION BY _stratum ORDER BY _slice) - count AS _before",
            "sum(count) OVER (PARTITION BY _stratum) AS stratum_rows",
        )
        .selectExpr(
            "*",
            f"(stratum_rows * {fraction.numerator} - 1) div {fraction.denominator} + 1 AS _wanted",
        )
        .where("_before < _wanted")
    )
    cutoffs_df = materialize(
        selected_slices_df.groupBy("_stratum").agg(F.max("_slice").alias("_cut"))
    )
    order_by = ", ".join(map(quoted, ["_draw", *id_cols]))
    return (
        sliced_df.join(cutoffs_df, "_stratum")
        .where("_slice <= _cut")
        .join(selected_slices_df, ["_stratum", "_slice"])
        .selectExpr(
            "*",
            f"_before + row_number() OVER (PARTITION BY _stratum, _slice ORDER BY {order_by}) AS _place",
        )
        .where("_place <= _wanted")
        .select(*df.columns, "stratum_rows", F.expr("stratum_rows / _wanted AS weight"))
    )
