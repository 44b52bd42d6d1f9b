"""Parsing of string-encoded counters, and arithmetic that handles nulls, division by zero and overflow."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Eighteen digits always fit in a 64-bit integer.
_COUNTER_PATTERN = r"\A[0-9]{1,18}\z"


def counter(text: Column) -> Column:
    """Parse a counter string as a bigint, returning null unless it is 1 to 18 ASCII digits."""
    return F.when(text.rlike(_COUNTER_PATTERN), text.try_cast("bigint"))


def is_invalid_counter(text: Column) -> Column:
    """Check whether a counter is malformed. Null counters are not considered invalid."""
    return text.isNotNull() & ~text.rlike(_COUNTER_PATTERN)


def counter_text_or_zero(text: Column) -> Column:
    """Default a null counter to ``'0'``. The API omits counters that the owner has hidden."""
    return F.coalesce(text, F.lit("0"))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def decimal_sum(column: str) -> Column:
    """Sum integers as exact decimals to avoid bigint overflow. Intended for totals used only in ratios."""
    return F.sum(F.col(column).cast("decimal(28,0)"))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is null or 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def mean_minutes(total_seconds: Column, count: Column) -> Column:
    """Return the mean duration in minutes to two decimal places, or null if the count is 0.

    Rounds half away from zero using integer arithmetic. In floating point, 51 seconds over ten
    videos is just under 0.085 minutes and would round to 0.08 instead of 0.09.
    """
    hundredths = F.call_function(
        "div", F.abs(total_seconds) * 10 + count * 3, F.nullifzero(count * 6)
    )
    return F.when(total_seconds < 0, -hundredths).otherwise(hundredths) / 100
