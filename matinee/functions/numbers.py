"""Rounding and ratio helpers. Rounded values are cast to bigint so they print without decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, count, try_divide


def round_half_even(value: Column) -> Column:
    return bround(value).cast("bigint")


def round_half_up(value: Column) -> Column:
    return F.round(value).cast("bigint")


def exact_ratio(dividend: Column, divisor: Column) -> Column:
    """Divide two counts as decimals so rounding ties are exact. Return null for a zero divisor."""
    return try_divide(dividend.cast("decimal(19,0)"), divisor)


def rounded_percentage(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, rounded half up."""
    return round_half_up(exact_ratio(part, total) * 100)


def exact_mean(count_col: str) -> Column:
    """Aggregate a count column into its decimal mean, or null if there are no rows."""
    return exact_ratio(F.sum(count_col), count(count_col))
