"""Text clean-up for tag words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_letters_lower(word: Column) -> Column:
    """Delete every character outside A-Z and a-z, then lowercase.

    Characters are deleted, not words: ``café`` gives ``caf``, ``C++`` gives
    ``c`` and ``python3`` gives ``python``.
    """
    return F.lower(F.regexp_replace(word, "[^A-Za-z]", ""))


def split_on_spaces(text: Column) -> Column:
    """Split on the single space character only; runs of spaces give empty words."""
    return F.split(text, " ", -1)
