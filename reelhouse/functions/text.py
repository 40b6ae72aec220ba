"""Text helpers for character limits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trimmed_length(value: Column) -> Column:
    """Length in Unicode characters after removing trailing blanks, as a varchar limit counts it."""
    return F.length(F.rtrim(value))


def cut_trailing_blanks(value: Column, limit: int) -> Column:
    """Cut trailing blanks beyond ``limit`` characters, the way a varchar column stores them."""
    return F.when(
        (F.length(value) > limit) & (trimmed_length(value) <= limit), F.substring(value, 1, limit)
    ).otherwise(value)
