"""Name and text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and line breaks stay."""
    return F.trim(c)


def normalize_name(c: Column) -> Column:
    """The join key for app names: lower-cased, then stripped of outer spaces."""
    return F.trim(F.lower(c))


def alnum_key(c: Column) -> Column:
    """Lower-cased name keeping only Unicode letters and digits.

    Used to link names that differ by punctuation or inner spacing
    (``Notes-Pro`` and ``notes pro``).
    """
    return F.regexp_replace(F.lower(c), r"[^\p{L}\p{Nd}]", "")
