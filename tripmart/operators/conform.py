"""Schema drift handling: conform DataFrames to a declared schema."""

from collections import Counter
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StructField,
    StructType,
)

from tripmart.functions.names import quoted, snake_case

FLOAT_TYPES = (FloatType, DoubleType)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to snake case. Raise ``ValueError`` if a resulting name is empty or duplicated."""
    new_names = [snake_case(name) for name in df.columns]
    name_counts = Counter(new_names)
    invalid_names = [
        old
        for old, new in zip(df.columns, new_names)
        if not new or name_counts[new] > 1
    ]
    if invalid_names:
        raise ValueError(
            f"column names are empty or equal once normalised: {invalid_names}"
        )
    return df.toDF(*new_names)


def conform_to_schema(
    df: DataFrame, schema: StructType, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Select exactly the columns of ``schema``, matched by name and cast to their declared types.

    Missing columns are filled with their default, or null. NaN becomes null, and floats are rounded before
    an integer cast. A value that cannot be cast fails the job, regardless of ANSI mode.
    """
    missing_defaults = {
        name: F.lit(value)
        for name, value in (defaults or {}).items()
        if name not in df.columns
    }
    if missing_defaults:
        df = df.withColumns(missing_defaults)
    source_types = {field.name: field.dataType for field in df.schema}
    return df.selectExpr(
        *(
            f"{_build_cast_expr(field, source_types.get(field.name))} AS {quoted(field.name)}"
            for field in schema
        )
    )


def _build_cast_expr(field: StructField, source_type: DataType | None) -> str:
    target_type = field.dataType.simpleString()
    if source_type is None:
        return f"cast(NULL AS {target_type})"
    value = quoted(field.name)
    if isinstance(source_type, FLOAT_TYPES):
        value = f"nanvl({value}, NULL)"
        if isinstance(field.dataType, IntegralType):
            value = f"rint({value})"
    if source_type == field.dataType:
        return value
    error_expr = (
        f"raise_error('a value of {snake_case(field.name)} does not fit {target_type}')"
    )
    return f"coalesce(try_cast({value} AS {target_type}), if({value} IS NULL, NULL, {error_expr}))"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, so missing values have one representation."""
    return conform_to_schema(df, df.schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
