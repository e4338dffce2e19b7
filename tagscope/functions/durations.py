"""ISO 8601 duration parsing as column expressions.

Two readings are offered.  ``duration_parts`` is the one the metrics use: it
reads the longest leading match of ``P[T[nH][nM][nS]]`` and ignores day parts
and fractions, so ``P1DT2H`` and ``P0D`` give 0 and ``PT1M1.5S`` gives 60.
``duration_seconds_with_days`` reads the full form, days and fractional
seconds included, and rejects anything that is not a whole valid duration.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading match: P, then optionally T with optional hours, minutes, seconds in that order.
LEADING_PATTERN = r"^P(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?"

# Whole match: P, optional days, optional T part with at least one of H, M, S.
FULL_PATTERN = (
    r"^P(?=[0-9]|T[0-9])(?:([0-9]+)D)?"
    r"(?:T(?=[0-9])(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?)?\z"
)


def _part(text: Column, pattern: str, group: int) -> Column:
    digits = F.regexp_extract(text, pattern, group)
    return F.when(digits == "", F.lit(0).cast("bigint")).otherwise(digits.try_cast("bigint"))


def duration_parts(text: Column) -> Column:
    """Struct of hours, minutes, seconds and total seconds (all bigint).

    Absent parts are 0.  Text that is null or does not start with an
    upper-case ``P`` gives nulls throughout.
    """
    hours = _part(text, LEADING_PATTERN, 1)
    minutes = _part(text, LEADING_PATTERN, 2)
    seconds = _part(text, LEADING_PATTERN, 3)
    total = F.try_add(
        F.try_add(F.try_multiply(hours, F.lit(3600)), F.try_multiply(minutes, F.lit(60))), seconds
    )
    valid = text.startswith("P")
    null = F.lit(None).cast("bigint")
    return F.struct(
        F.when(valid, hours).otherwise(null).alias("hours"),
        F.when(valid, minutes).otherwise(null).alias("minutes"),
        F.when(valid, seconds).otherwise(null).alias("seconds"),
        F.when(valid, total).otherwise(null).alias("duration"),
    )


def duration_seconds(text: Column) -> Column:
    """Total seconds of the leading ``P[T[nH][nM][nS]]`` match, as bigint."""
    return duration_parts(text)["duration"]


def duration_seconds_with_days(text: Column) -> Column:
    """Total seconds (double) of a complete ISO 8601 duration with days and fractions."""

    def grab(group: int) -> Column:
        part = F.regexp_extract(text, FULL_PATTERN, group)
        return F.when(part == "", F.lit(0.0)).otherwise(part.try_cast("double"))

    total = grab(1) * 86400.0 + grab(2) * 3600.0 + grab(3) * 60.0 + grab(4)
    return F.when(text.rlike(FULL_PATTERN), total).otherwise(F.lit(None).cast("double"))
