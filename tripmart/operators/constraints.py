"""Unique, not-null and foreign key constraints, which Parquet tables do not enforce.

The ``check_`` functions return a report; the ``require_`` functions raise on a violation.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, StringType

from tripmart.functions.bitsets import count_distinct_in_block, key_block
from tripmart.functions.names import quoted
from tripmart.operators.conform import union_all
from tripmart.operators.copies import (
    count_row_occurrences,
    filter_by_keys,
    repeated_keys,
)
from tripmart.operators.profile import null_counts


class ConstraintViolation(Exception):
    """Raised when a table violates a constraint that downstream consumers rely on."""


def check_unique(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Report the duplicated non-null values in each of the columns ``names``.

    ``row_count`` counts the rows with that ``key_value`` and ``distinct_rows`` the distinct ones
    among them: 1 means exact duplicates, more means conflicting records. Each key column is counted
    first, and full rows are compared only for duplicated keys.
    """
    return union_all(
        filter_by_keys(
            count_row_occurrences(df), repeated_keys(df, [name]).select(name)
        )
        .groupBy(F.lit(name).alias("column_name"), F.col(name).alias("key_value"))
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        for name in names
    )


def check_not_null(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return ``null_counts`` for the required columns, with a ``passed`` flag for each."""
    return null_counts(df, names).selectExpr("*", "null_count = 0 AS passed")


def check_foreign_keys(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Report referential integrity per foreign key. ``dimensions`` maps each key column to its dimension table.

    Both sides are aggregated to one row per key rather than joined. The fact table is scanned once, and
    duplicate dimension keys cannot inflate the counts.
    """
    fact_keys = fact.unpivot([], list(dimensions), "key_column", "key").selectExpr(
        "*", "1L AS facts", "false AS held"
    )
    dimension_keys = [
        dimension.select(
            F.lit(name).alias("key_column"),
            F.col(name).alias("key"),
            F.lit(True).alias("held"),
        )
        for name, dimension in dimensions.items()
    ]
    # One null key per column keeps its row in the report when both tables are empty.
    placeholder_keys = fact.sparkSession.range(1).select(
        F.explode(F.lit(list(dimensions))).alias("key_column")
    )
    return (
        union_all([fact_keys, *dimension_keys, placeholder_keys])
        .groupBy("key_column", "key")
        .agg(F.count("facts").alias("facts"), F.bool_or("held").alias("held"))
        .groupBy("key_column")
        .agg(
            F.expr("sum(if(key IS NULL, facts, 0)) AS null_rows"),
            F.expr("sum(if(key IS NOT NULL AND held, facts, 0)) AS matched_rows"),
            F.expr("sum(if(key IS NOT NULL AND NOT held, facts, 0)) AS orphan_rows"),
            F.expr("count_if(key IS NOT NULL AND NOT held) AS orphan_keys"),
            F.expr("count_if(key IS NOT NULL AND facts = 0) AS unused_keys"),
        )
        .selectExpr("*", "orphan_rows = 0 AS passed")
    )


def require_unique(df: DataFrame, key: Sequence[str], table: str) -> None:
    """Raise ``ConstraintViolation`` if two rows share the key."""
    if _may_have_duplicates(df.select(*key)):
        _require_no_violations(
            repeated_keys(df, key), f"{table} repeats a value of {', '.join(key)}"
        )


def require_not_null(df: DataFrame, names: Sequence[str], table: str) -> None:
    """Raise ``ConstraintViolation`` on a null in the columns. Valid tables need only Parquet footer reads."""
    null_rows = df.where(" OR ".join(f"{quoted(name)} IS NULL" for name in names))
    _require_no_violations(
        null_rows.select(*names), f"{table} has a null in a required column"
    )


def require_values_fit_type(
    df: DataFrame, names: Sequence[str], kind: DecimalType, table: str
) -> None:
    """Raise ``ConstraintViolation`` if a value overflows ``kind``. Valid tables need only Parquet footer reads."""
    limit = 10 ** (kind.precision - kind.scale)
    overflow_rows = df.where(
        " OR ".join(
            f"{quoted(name)} >= {limit} OR {quoted(name)} <= -{limit}" for name in names
        )
    )
    _require_no_violations(
        overflow_rows.select(*names),
        f"{table} cannot hold a value as {kind.simpleString()}",
    )


def require_foreign_keys(
    fact: DataFrame, dimensions: Mapping[str, DataFrame], table: str
) -> None:
    """Raise ``ConstraintViolation`` if a foreign key is null or missing from its dimension."""
    violations = check_foreign_keys(fact, dimensions).where(
        "null_rows + orphan_rows > 0"
    )
    _require_no_violations(violations, f"{table} has keys without a member")


def _may_have_duplicates(keys_df: DataFrame) -> bool:
    """Pre-check for duplicates with no false negatives, shuffling a single integer key as a bit and strings as hashes."""
    if len(keys_df.columns) == 1 and isinstance(
        keys_df.schema[0].dataType, IntegralType
    ):
        (name,) = keys_df.columns
        has_duplicates = F.count(quoted(name)) > count_distinct_in_block(name)
        return (
            not keys_df.groupBy(key_block(name))
            .agg(has_duplicates.alias("repeats"))
            .where("repeats")
            .isEmpty()
        )
    hashes = {
        field.name: F.xxhash64(quoted(field.name))
        for field in keys_df.schema
        if field.dataType == StringType()
    }
    return not repeated_keys(keys_df.withColumns(hashes), keys_df.columns).isEmpty()


def _require_no_violations(violations: DataFrame, message: str) -> None:
    count, example = violations.selectExpr(
        "count(*)", "min(to_json(struct(*)))"
    ).first()
    if count:
        raise ConstraintViolation(f"{message}: {count} found, such as {example}")
