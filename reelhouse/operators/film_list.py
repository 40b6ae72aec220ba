"""The older film list: one row per film title, with its release date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.dates import strict_iso_date
from reelhouse.operators.antijoin import null_aware_not_in
from reelhouse.operators.merge import _date, correct_film_date
from reelhouse.schemas import WAREHOUSE_COLUMNS, WAREHOUSE


class DuplicateFilm(ValueError):
    """Two added films share a title, or an added title is NULL."""


def not_in_single(films: DataFrame, register: DataFrame) -> DataFrame:
    """Films whose title is ``NOT IN`` the film list, with SQL's NULL rules."""
    return null_aware_not_in(films, register.select("film_name"), "film_name").select(*films.columns)


def upsert_films(register: DataFrame, films: DataFrame, load_date) -> DataFrame:
    """Add unseen film titles to the film list, then correct changed release dates.

    ``films`` holds film_url, film_name and release_date text, one row per
    film document (a dimension). Added rows carry the title, the date and
    ``load_date``; their other six columns stay NULL. The step fails before
    returning anything when two added rows share a title or an added title is
    NULL.
    """
    added = not_in_single(films, register)
    problem = (
        added.groupBy("film_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("film_name").isNull() | (F.col("n") > 1))
        .limit(1)
        .collect()
    )
    if problem:
        raise DuplicateFilm(f"film list would hold a repeated or NULL title: {problem[0]['film_name']!r}")
    new = added.select(
        *[
            (
                F.col("film_name")
                if c == "film_name"
                else strict_iso_date(F.col("release_date")).alias(c)
                if c == "date_filmed"
                else _date(load_date).alias(c)
                if c == "timestamp"
                else F.lit(None).cast(WAREHOUSE[c].dataType).alias(c)
            )
            for c in WAREHOUSE_COLUMNS
        ]
    )
    rows = register.select(*WAREHOUSE_COLUMNS).unionByName(new)
    dates = films.select(strict_iso_date(F.col("release_date")).alias("release_date"), "film_name")
    return correct_film_date(rows, dates, load_date)
