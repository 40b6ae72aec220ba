"""The catalogue side of an enrichment: sold ships, their film pairs and film documents.

These are dimension tables whose size follows the catalogue, not the sales,
so they are built once per run, stored in the checkpoint folder, and
broadcast into the joins with the sales.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.dates import iso_date
from reelhouse.operators.catalogue import (
    film_lookup,
    film_urls,
    ship_film_pairs,
    ship_listings,
    sold_ships,
    walk_pages,
)
from reelhouse.operators.enrich import film_pairs
from reelhouse.operators.joins import materialize
from reelhouse.operators.responses import latest_responses
from reelhouse.schemas import CATALOGUE_START_URL


class NoFilmFound(ValueError):
    """No sold poster's ship lists any film, so there is nothing to load."""


class InvalidReleaseDate(ValueError):
    """A needed film document has a release date that is not a yyyy-MM-dd date."""


@dataclass(frozen=True)
class Catalogue:
    walk: DataFrame  # reached pages, in order
    ships: DataFrame  # every listed ship of the reached pages
    sold: DataFrame  # listings whose name some sale names
    pairs: DataFrame  # ship and film URL pairs of the sold ships
    lookup: DataFrame  # each needed film URL with title and release date text
    films: DataFrame  # the pairs with their film's title and release date
    n_pairs: int  # rows of pairs and of films; bounds the lookup

    def film_dates(self) -> DataFrame:
        """Distinct (release_date, film_name) of the needed films, dates read as yyyy-MM-dd."""
        return self.lookup.select(iso_date(F.col("release_date")).alias("release_date"), "film_name").distinct()


def walk_catalogue(spark: SparkSession, page_log: DataFrame, start_url: str = CATALOGUE_START_URL) -> DataFrame:
    """The reached catalogue pages, stored for reuse."""
    return materialize(walk_pages(spark, latest_responses(page_log), start_url))


def sold_catalogue(
    spark: SparkSession, posters: DataFrame, page_log: DataFrame, start_url: str = CATALOGUE_START_URL
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Walk the pages and keep the listings some sale names: (walk, ships, sold)."""
    walk = walk_catalogue(spark, page_log, start_url)
    listings = walk.agg(F.coalesce(F.sum("n_ships"), F.lit(0)).alias("n")).first()["n"]
    ships = ship_listings(walk)
    sold = materialize(sold_ships(ships, posters, listings))
    return walk, ships, sold


def build_catalogue(
    spark: SparkSession,
    posters: DataFrame,
    page_log: DataFrame,
    doc_log: DataFrame,
    start_url: str = CATALOGUE_START_URL,
    validate_dates: bool = True,
) -> Catalogue:
    """Every catalogue-side table one load needs, validated before any sale is touched.

    Fails when a reached page or needed document is invalid, when no sold
    ship lists a film, or (with ``validate_dates``) when a needed release date
    is not a yyyy-MM-dd date.
    """
    walk, ships, sold = sold_catalogue(spark, posters, page_log, start_url)
    pairs = ship_film_pairs(sold)
    n_pairs = pairs.count()
    if n_pairs == 0:
        raise NoFilmFound("no sold poster's ship lists any film")
    lookup = materialize(film_lookup(film_urls(pairs), latest_responses(doc_log)))
    if validate_dates:
        bad = lookup.where(F.col("release_date").isNotNull() & iso_date(F.col("release_date")).isNull()).limit(1).collect()
        if bad:
            raise InvalidReleaseDate(f"release_date {bad[0]['release_date']!r} of {bad[0]['film_url']} is not yyyy-MM-dd")
    films = materialize(film_pairs(pairs, lookup, lookup_rows=n_pairs))
    return Catalogue(walk, ships, sold, pairs, lookup, films, n_pairs)
