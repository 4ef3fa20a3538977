"""Display formatting. Values are rounded half away from zero using exact decimal arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.schema import TOTAL

_TRILLION = 10**12


def _minus_if(condition: Column) -> Column:
    return F.when(condition, "-").otherwise("")


def _divide_half_up(dividend: Column, divisor: Column) -> Column:
    """Divide non-negative decimals and round half up to the nearest integer.

    Decimal division first rounds to six places, which can turn 0.4999999 into 0.5.
    Multiplying back is exact and detects this double rounding.
    """
    rounded = F.round(dividend / divisor)
    # Without the cast, Spark would drop the dividend's fractional part in the comparison.
    is_off_by_one = ((2 * rounded - 1) * divisor).cast(TOTAL) > 2 * dividend
    return rounded - is_off_by_one.cast("int")


def format_trillions(amount: Column) -> Column:
    """Format an amount in whole trillions, e.g. ``1,587 T`` or ``-90 T``. Exact zero is ``0``."""
    trillions = F.format_number(_divide_half_up(F.abs(amount), F.lit(_TRILLION)), 0)
    label = F.concat(_minus_if(amount < 0), trillions, F.lit(" T"))
    return F.when(amount == 0, "0").otherwise(label)


def format_percent(part: Column, whole: Column) -> Column:
    """Format a ratio as a percentage with one decimal, e.g. ``45.0%``; null if ``whole`` is 0."""
    tenths = _divide_half_up(F.abs(part) * 1000, F.abs(whole))
    is_negative = ((part < 0) != (whole < 0)) & (F.abs(part) * 2000 >= F.abs(whole))
    digits = (tenths / 10).cast("decimal(33,1)").cast("string")
    return F.when(whole != 0, F.concat(_minus_if(is_negative), digits, F.lit("%")))


def coverage_status(line_item: Column, missing_tickers: Column) -> Column:
    """Build the audit status label for a search result. A null ``line_item`` means no match."""
    joined_tickers = F.array_join(missing_tickers, "', '")
    return (
        F.when(line_item.isNull(), "NOT FOUND under this name in any company")
        .when(
            F.size(missing_tickers) > 0,
            F.concat(F.lit("MISSING for ['"), joined_tickers, F.lit("']")),
        )
        .otherwise("ALL companies")
    )
