"""Statistics counters arrive as decimal strings; these read them as integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = r"^[0-9]+\z"


def counter_value(text: Column) -> Column:
    """The counter as bigint; null or non-integer text gives null."""
    return text.try_cast("bigint")


def counter_rank(value: Column) -> Column:
    """The counter as the current-record rule orders it: null counts as -1."""
    return F.coalesce(value, F.lit(-1).cast("bigint"))


def is_digit_string(text: Column) -> Column:
    """True when the text is a non-empty string of decimal digits."""
    return text.rlike(DIGITS)
