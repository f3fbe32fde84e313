"""Column expressions for cleaning values. Range checks are applied before rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_to_int(value: Column) -> Column:
    """Round a non-null number to an integer, half to even. A plain cast would truncate 2.7 to 2."""
    return F.coalesce(
        F.rint(value).try_cast("int"), F.raise_error("a code does not fit int")
    )


def round_to_two_decimals(value: Column) -> Column:
    """Round a non-null number to ``decimal(20,2)``, half away from zero.

    Doubles are rounded from their decimal representation, so 1.005 becomes 1.01 even though its binary
    value is slightly lower. A value that overflows, including infinity, fails the job.
    """
    return F.coalesce(
        value.cast("decimal(20,2)"),
        F.raise_error("a measure does not fit decimal(20,2)"),
    )


def null_outside_range(value: Column, low: int = 1, high: int = 8) -> Column:
    """Round values between ``low`` and ``high`` inclusive to integers; return null otherwise."""
    return F.when(value.between(low, high), round_to_int(value))


def non_negative_measure(value: Column) -> Column:
    """Round non-negative values to two decimal places; return null otherwise."""
    return F.when(value >= 0, round_to_two_decimals(value))


def positive_id(value: Column) -> Column:
    """Keep positive integer ids; return null otherwise."""
    return F.when(value > 0, value)


def positive_code(value: Column) -> Column:
    """Round positive values of any numeric type to integer codes; return null otherwise."""
    return F.when(value > 0, round_to_int(value))


def default_code(value: Column, default: int) -> Column:
    """Return the value as an integer code, or ``default`` if it is null or non-positive."""
    return positive_code(value).otherwise(default)


def blank_to_null(text: Column) -> Column:
    """Trim spaces and convert empty strings to null. Tabs and case are preserved."""
    return F.nullif(F.trim(text), F.lit(""))


def clean_money(amount: Column) -> Column:
    """Round an amount to cents and replace null with 0. Negative amounts are allowed."""
    return F.when(amount != 0, round_to_two_decimals(amount)).otherwise(0)


def is_negative_money(amount: Column) -> Column:
    """Check whether ``clean_money`` is negative, skipping the costly decimal cast for non-negative inputs."""
    return F.when(amount < 0, round_to_two_decimals(amount) < 0).otherwise(False)
