"""Splitting separated text the way line-oriented log jobs expect it."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by a classic trim: every code point up to U+0020.
_TRIM = r"\A[\x00-\x20]+|[\x00-\x20]+\z"
# A text that is empty or made only of whitespace.
_BLANK = r"\A\p{javaWhitespace}*\z"


def java_trim(col: Column) -> Column:
    """Remove leading and trailing control characters and spaces."""
    return F.regexp_replace(col, _TRIM, "")


def is_blank(col: Column) -> Column:
    """True for NULL, empty and whitespace-only text."""
    return F.coalesce(col.rlike(_BLANK), F.lit(True))


def split_fields(col: Column, sep: str) -> Column:
    """Split on the literal separator ``sep``, dropping trailing empties.

    An empty text gives one empty field; a text made only of separators
    gives no field; empty fields before the last non-empty one are kept.
    """
    quoted = re.escape(sep)
    stripped = F.regexp_replace(col, f"(?:{quoted})+\\z", "")
    return (
        F.when(col == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted, -1))
    )
