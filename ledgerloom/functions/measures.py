"""Measures and calendar columns over rows that have ``line_item``, ``period`` and ``value``.

Missing values are always null, never zero.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.schema import STATEMENT_TYPE_BY_ITEM, NET_INCOME, REVENUE, TOTAL


def _as_double(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("double")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded ratio, or null if either operand is null or the denominator is 0.

    Operands are cast to double because decimal division would keep only six decimal places.
    """
    return F.try_divide(_as_double(numerator), _as_double(denominator))


def ratio_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build a sort key that is identical for equal ratios. The denominator must be positive.

    Floating-point division gives different results for 1 / 3 and 0.1 / 0.3, so this uses long
    division: the integer part followed by 24 decimal places, in groups of six.
    """
    digit_groups = []
    for _ in range(5):
        remainder = F.pmod(numerator, denominator)
        digit_groups.append(((numerator - remainder) / denominator).cast(TOTAL))
        numerator = remainder * 1_000_000
    return F.array(*digit_groups)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def log_abs(value: Column | str) -> Column:
    """Return the natural logarithm of the absolute value, or null for 0."""
    return F.log(F.abs(_as_double(value)))


def calendar_year() -> Column:
    """Return the period's calendar year, aliased as ``year``."""
    return F.year("period").alias("year")


def year_start() -> Column:
    """Return the period truncated to the start of its year, aliased as ``period_year``."""
    return F.trunc("period", "year").alias("period_year")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time between two timestamps, rounded down to whole seconds."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / 1_000_000)


def in_expected_statement(*line_items: str) -> Column:
    """Check whether a row is one of the given line items and has the expected statement type."""
    conditions = [
        (F.col("line_item") == item)
        & (F.col("statement_type") == STATEMENT_TYPE_BY_ITEM[item])
        for item in line_items
    ]
    return reduce(or_, conditions)


def sum_line_item(line_item: str, value: str = "value") -> Column:
    """Return the exact sum of one line item, or null if the group has no values for it."""
    return F.sum(F.when(F.col("line_item") == line_item, F.col(value)))


def net_margin() -> Column:
    """Compute net income divided by revenue as a ratio of sums, which is valid at any grain."""
    return ratio(sum_line_item(NET_INCOME), sum_line_item(REVENUE))


def margin_measures() -> list[Column]:
    """Return the ``revenue``, ``net_income`` and ``net_margin`` aggregate expressions."""
    return [
        sum_line_item(REVENUE).alias("revenue"),
        sum_line_item(NET_INCOME).alias("net_income"),
        net_margin().alias("net_margin"),
    ]
