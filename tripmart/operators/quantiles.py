"""Exact quantiles and median imputation.

Spark's exact percentiles hold every distinct value of a group in one buffer. These operators build a
histogram first and then locate the target rank with ``running_totals``, bucket by bucket.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from tripmart.functions.names import quoted
from tripmart.operators.conform import FLOAT_TYPES, nan_to_null
from tripmart.operators.running import running_totals

MEDIAN = Fraction(1, 2)

_STEPS_PER_RANGE = 100_000
_RANGES_PER_LOG_UNIT = 1024


def bucketize_value(value: Column, data_type: DataType) -> Column:
    """Map a value to a coarse, monotonically non-decreasing bucket number.

    For integer and decimal types, a bucket spans 100,000 of the type's smallest increments. For floats,
    it spans about 0.1% of the value.
    """
    if isinstance(data_type, FLOAT_TYPES):
        # The log magnitude of any finite, non-zero double lies between -750 and 750.
        magnitude = F.least(F.ln(F.abs(value)), F.lit(750.0)) + 750
        return F.floor(F.signum(value) * magnitude * _RANGES_PER_LOG_UNIT)
    scale = data_type.scale if isinstance(data_type, DecimalType) else 0
    return F.floor(value.cast("double") / (_STEPS_PER_RANGE / 10**scale))


def histogram(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Count the ``frequency`` of each value within each group."""
    return df.groupBy(*group_cols, value_col).agg(F.count("*").alias("frequency"))


def histogram_quantiles(
    histogram_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return ``value_count``, ``missing_count`` and one column per quantile for each group of a ``histogram``.

    Quantile q, where 0 <= q < 1, is the value at zero-based position floor(q * n) of the
    n sorted non-null values, or null if there are none.
    """
    quoted_col = quoted(value_col)
    weighted_df = histogram_df.selectExpr(
        "*", f"if({quoted_col} IS NULL, 0, frequency) AS present"
    )
    bucket = bucketize_value(F.col(quoted_col), histogram_df.schema[value_col].dataType)
    ranked_df = running_totals(weighted_df, group_cols, value_col, bucket, ["present"])

    predicates = {
        label: f"present_total * {q.numerator} div {q.denominator}"
        " BETWEEN present_through - present AND present_through - 1"
        for label, q in quantiles.items()
    }
    return (
        ranked_df.where(" OR ".join([f"{quoted_col} IS NULL", *predicates.values()]))
        .groupBy(*group_cols)
        .agg(
            F.expr("coalesce(max(present_total), 0) AS value_count"),
            F.expr("coalesce(sum(frequency - present), 0) AS missing_count"),
            *(
                F.expr(f"max({quoted_col}) FILTER (WHERE {pred})").alias(label)
                for label, pred in predicates.items()
            ),
        )
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute exact quantiles of ``value_col`` per group. See ``histogram_quantiles`` for the output."""
    return histogram_quantiles(
        histogram(df, group_cols, value_col), group_cols, value_col, quantiles
    )


def upper_median(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``value_count``, ``missing_count`` and ``median_value`` per numeric column.

    The upper median of 1, 2, 3, 4 is 3. Values are compared as doubles, and NaN counts as missing.
    """
    doubles_df = nan_to_null(
        df.select(*(F.col(quoted(name)).cast("double") for name in names))
    )
    values_df = doubles_df.select(
        F.posexplode(F.array(*map(quoted, names))).alias("position", "value")
    )
    medians = exact_quantiles(
        values_df, ["position"], "value", {"median_value": MEDIAN}
    )
    columns_df = df.sparkSession.range(1).select(
        F.posexplode(F.lit(list(names))).alias("position", "column_name")
    )
    return (
        columns_df.join(medians, "position", "left")
        .drop("position")
        .fillna(0, ["value_count", "missing_count"])
    )


def impute_median(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Fill the nulls and NaNs of each column with its upper median. A column without values stays null."""
    medians = upper_median(df, names).select("column_name", "median_value").collect()
    imputed_cols = {}
    for name, median in medians:
        value = F.col(quoted(name))
        data_type = df.schema[name].dataType
        non_nan_value = (
            F.when(~F.isnan(value), value)
            if isinstance(data_type, FLOAT_TYPES)
            else value
        )
        imputed_cols[name] = F.coalesce(non_nan_value, F.lit(median).cast(data_type))
    return df.withColumns(imputed_cols)
