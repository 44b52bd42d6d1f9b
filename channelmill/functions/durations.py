"""Parsing of the API's ISO 8601 video durations, such as ``PT1H2M3S``.

Hours, minutes and seconds are each optional and are parsed in that order; trailing text is
ignored. Strings that do not start with ``PT``, such as durations with days, parse to null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DURATION_UNITS_PATTERN = r"\APT(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?"


def is_duration(text: Column) -> Column:
    """Check whether the string starts with the ``PT`` duration prefix."""
    return text.startswith("PT")


def _extract_units(text: Column) -> list[Column]:
    """Extract hours, minutes and seconds as strings, zero-padded to at least two digits."""
    unpadded_units = [
        F.regexp_replace(
            F.regexp_extract(text, _DURATION_UNITS_PATTERN, group), "^0+", ""
        )
        for group in (1, 2, 3)
    ]
    return [
        F.lpad(digits, F.greatest(F.length(digits), F.lit(2)), "0")
        for digits in unpadded_units
    ]


def format_duration(text: Column) -> Column:
    """Format a duration as ``HH:MM:SS``. Units do not carry over, so ``PT90M`` becomes ``00:90:00``."""
    return F.when(is_duration(text), F.concat_ws(":", *_extract_units(text)))


def duration_seconds(text: Column) -> Column:
    """Convert a duration to whole seconds, returning null on bigint overflow."""
    hours, minutes, seconds = (
        digits.try_cast("bigint") for digits in _extract_units(text)
    )
    total_minutes = F.try_add(F.try_multiply(hours, F.lit(60)), minutes)
    return F.when(
        is_duration(text), F.try_add(F.try_multiply(total_minutes, F.lit(60)), seconds)
    )
