"""Strict reading of ISO release dates.

A plain cast accepts text such as ``'2001'`` and ``to_date`` is lenient about
digit counts in some patterns, so validity is the shape check plus a calendar
check: four-digit year, two-digit month, two-digit day, and a real date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.schemas import RELEASE_DATE_PATTERN, RELEASE_DATE_SHAPE


def iso_date(text: Column) -> Column:
    """The text read as ``yyyy-MM-dd``; NULL when it is NULL or not a valid date of that shape."""
    return F.when(text.rlike(RELEASE_DATE_SHAPE), F.try_to_date(text, RELEASE_DATE_PATTERN))


def strict_iso_date(text: Column, what: str = "release_date") -> Column:
    """Like :func:`iso_date`, but text that is not a valid date fails the job; NULL stays NULL."""
    parsed = iso_date(text)
    return F.when(text.isNull(), F.lit(None).cast("date")).when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} is not a yyyy-MM-dd date: "), text))
    )
