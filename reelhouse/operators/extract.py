"""The privacy-safe extract of the sales source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.joins import dealt
from reelhouse.schemas import EXTRACT_COLUMNS


def privacy_projection(sales: DataFrame) -> DataFrame:
    """Only the six allowed columns, with the sale date renamed to ``source_timestamp``.

    The projection sits directly on the scan, so column pruning keeps
    ``email`` and ``quantity`` out of the Parquet read schema.
    """
    return sales.select(
        "poster_content",
        "price",
        "sales_rep",
        "promo_code",
        "cust_id",
        F.col("timestamp").alias("source_timestamp"),
    )


def distinct_extract(sales: DataFrame) -> DataFrame:
    """Distinct sales after the projection, so rows differing only in quantity or email collapse.

    Few sales are copies, so combining them before the shuffle too would only fill the
    memory of the tasks that scan. After it, a task holds a bounded number of sales, and
    copies of one sale pass through it as one row.
    """
    return dealt(privacy_projection(sales).select(*EXTRACT_COLUMNS), sales.count(), *EXTRACT_COLUMNS).distinct()


def distinct_posters(sales: DataFrame) -> DataFrame:
    """The distinct poster names sold, including one NULL when some poster is NULL."""
    return sales.select("poster_content").distinct()


def row_count(df: DataFrame) -> DataFrame:
    """One row with ``n``, the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("n"))
