"""Parse strings from raw files into dates and exact decimal amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.schema import AMOUNT_TYPE

# Tokens that mean "not reported", which is distinct from zero.
MISSING_VALUE_TOKENS = ("", "NaN")

_DATE_PREFIX = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_MANTISSA = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_PLAIN_NUMBER = rf"\A{_MANTISSA}\z"
_EXPONENT_NUMBER = rf"\A{_MANTISSA}[eE][+-]?[0-9]+\z"
# Spark's cast treats 0e+50 as an overflow and would expand 1e-999999999 digit by digit.
_EXPONENT_ZERO = r"\A[+-]?[0.]+[eE]|\A[^eE]{1,999}[eE]-0*[1-9][0-9]{4}"


def blank_to_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return F.when(text != "", text)


def has_valid_length(text: Column, max_length: int) -> Column:
    """Check whether the text has 1 to ``max_length`` characters. Never returns null."""
    return text.isNotNull() & (text != "") & (F.char_length(text) <= max_length)


def is_missing(value_text: Column) -> Column:
    """Check whether the text is null or a missing-value token. Never returns null."""
    return value_text.isNull() | value_text.isin(*MISSING_VALUE_TOKENS)


def parse_period(text: Column) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date, returning null if it is absent or invalid.

    A plain cast would also accept ``2025`` and ``2024-6-30``.
    """
    return F.when(text.rlike(_DATE_PREFIX), F.substring(text, 1, 10).try_cast("date"))


def parse_amount(text: Column) -> Column:
    """Parse plain or scientific notation, rounding half away from zero to six decimal places.

    Returns null for anything else, including spaces, thousands separators, ``inf`` and overflow.
    """
    amount = text.try_cast(AMOUNT_TYPE)
    scientific = F.when(
        text.rlike(_EXPONENT_ZERO), F.lit(0).cast(AMOUNT_TYPE)
    ).otherwise(amount)
    return F.when(text.rlike(_PLAIN_NUMBER), amount).when(
        text.rlike(_EXPONENT_NUMBER), scientific
    )
