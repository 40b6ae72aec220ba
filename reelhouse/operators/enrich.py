"""Enriching each distinct sale with the films its poster's starship appears in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.dates import strict_iso_date
from reelhouse.operators.joins import BROADCAST_ROWS, bounded_broadcast, join_dimension
from reelhouse.schemas import EXTRACT_COLUMNS


def film_pairs(pairs: DataFrame, lookup: DataFrame, lookup_rows: int | None = None) -> DataFrame:
    """Each ship and film URL pair with its film's title and release date text.

    The lookup holds exactly the pairs' URLs and fails on any missing
    document, so the outer join of the two is an inner join; the lookup has
    one row per film document and is broadcast after a size check.
    """
    return pairs.join(bounded_broadcast(lookup, known_rows=lookup_rows), "film_url", "inner").select(
        "film_url", "ship_names", "release_date", "film_name"
    )


def stage_sales(extract: DataFrame, films: DataFrame, max_rows: int = BROADCAST_ROWS, films_rows: int | None = None) -> DataFrame:
    """Each distinct sale once per film of its poster's ship; sales with no film keep NULL film columns.

    Every film pair belongs to a ship some sale names, so the outer join
    equals a left join from the sales. The pairs are a catalogue-sized
    dimension, joined without shuffling the sales on the poster;
    ``films_rows`` is its row count when already known. Like sales come one after
    another, which makes the stored stage and later shuffles of it smaller.
    """
    joined = join_dimension(
        extract,
        films,
        lambda f, d: f["poster_content"].eqNullSafe(d["ship_names"]),
        "left",
        max_rows=max_rows,
        fact_columns=list(EXTRACT_COLUMNS),
        dim_rows=films_rows,
    )
    return joined.select(
        "film_url",
        F.col("poster_content").alias("ship_names"),
        "release_date",
        "film_name",
        "price",
        "sales_rep",
        "promo_code",
        "cust_id",
        "source_timestamp",
    ).sortWithinPartitions("ship_names", "film_url", "sales_rep", "promo_code", "cust_id")


def relevant_sales(stage: DataFrame, keep_unmatched: bool = False) -> DataFrame:
    """The stage in the warehouse's names and types: the batch the merge loads.

    By default only rows with a film are kept. ``keep_unmatched`` keeps the
    sales with no film too, with NULL film_name, so that the merge's not-null
    rule rejects the load when any of them would be inserted.
    """
    rows = stage if keep_unmatched else stage.where(F.col("film_url").isNotNull())
    return rows.select(
        "film_name",
        strict_iso_date(F.col("release_date")).alias("date_filmed"),
        F.col("ship_names").alias("poster_content"),
        "price",
        "sales_rep",
        "promo_code",
        "cust_id",
        "source_timestamp",
    )


def unmatched_sales(extract: DataFrame, ships: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Distinct sales whose poster names no reached ship that lists a film, with the reason.

    ``reason`` is ``'no_ship'`` when no reached catalogue ship has the name,
    else ``'no_film'`` (the ship lists no film).
    """
    with_films = ships.where(F.size("films") > 0).select(F.col("name").alias("ship_name")).distinct()
    names = ships.select(F.col("name").alias("ship_name")).distinct().withColumn("known", F.lit(True))

    def same(f, d):
        return f["poster_content"].eqNullSafe(d["ship_name"])

    cols = list(EXTRACT_COLUMNS)
    rest = join_dimension(extract, with_films, same, "left_anti", max_rows=max_rows, fact_columns=cols)
    flagged = join_dimension(rest, names, same, "left", max_rows=max_rows, fact_columns=cols)
    return flagged.select(
        *cols, F.when(F.col("known"), F.lit("no_film")).otherwise(F.lit("no_ship")).alias("reason")
    )
