"""Data profiling: row counts and missing values. NaN counts as missing; an empty string does not."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.names import quoted
from tripmart.operators.conform import nan_to_null, union_all


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def null_counts(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Return ``column_name``, ``row_count`` and ``null_count`` for each column, computed in a single pass."""
    columns = [quoted(name) for name in names or df.columns]
    totals = nan_to_null(df).selectExpr(
        "count(*) AS _rows",
        *(f"count_if({name} IS NULL) AS {name}" for name in columns),
    )
    return totals.unpivot("_rows", columns, "column_name", "null_count").selectExpr(
        "column_name", "_rows AS row_count", "null_count"
    )


def null_percentages(df: DataFrame) -> DataFrame:
    """Return each column's unrounded ``null_pct``, which is null for an empty table."""
    return null_counts(df).selectExpr(
        "column_name", "try_divide(100D * null_count, row_count) AS null_pct"
    )


def columns_with_nulls(df: DataFrame) -> DataFrame:
    """Return ``null_counts`` for the columns with at least one missing value."""
    return null_counts(df).where("null_count > 0")
