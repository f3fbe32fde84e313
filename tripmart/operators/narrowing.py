"""Compact encoding of small amounts to reduce shuffle size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripmart.functions.names import quoted


def repartition_in_cents(
    df: DataFrame, tasks: int, key: Sequence[str], amounts: Sequence[str]
) -> DataFrame:
    """Run ``repartitionByRange`` with the double columns ``amounts`` packed into an array of smallint cents.

    This helps for high-cardinality columns, whose eight-byte values compress poorly. Values that would not
    round-trip are shuffled unencoded. Nothing is rounded, but -0.0 becomes 0.0, as it does in a grouping key.
    """
    cents_exprs = (
        f"if(abs({name}) <= 327.67D, smallint(rint({name} * 100)), NULL)"
        for name in map(quoted, amounts)
    )

    def build_amount_exprs(sql_func: str) -> dict[str, str]:
        return {
            col: f"{sql_func}({quoted(col)}, _cents[{i}] / 100D) AS {quoted(col)}"
            for i, col in enumerate(amounts)
        }

    other_cols = (quoted(name) for name in df.columns if name not in amounts)
    return (
        df.selectExpr("*", f"array({', '.join(cents_exprs)}) AS _cents")
        .selectExpr(*other_cols, *build_amount_exprs("nullif").values(), "_cents")
        .repartitionByRange(tasks, *map(quoted, key))
        .selectExpr(
            *(
                {name: quoted(name) for name in df.columns}
                | build_amount_exprs("coalesce")
            ).values()
        )
    )
