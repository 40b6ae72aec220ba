"""The older whole job: keep a list of the films that feature any sold starship.

It reads only the distinct poster names of the source, looks up each needed
film document once, adds unseen titles to the film list and corrects
release dates that changed, then publishes the new list as one version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from reelhouse import schemas
from reelhouse.operators.film_list import upsert_films
from reelhouse.plans.catalogue import build_catalogue
from reelhouse.plans.sales_by_film import today_utc
from reelhouse.sources.tables import read_fetch_log, read_sales
from reelhouse.sources.versioned import VersionedTable


def film_catalog_load(
    spark: SparkSession,
    sales_path: str,
    ship_pages_path: str,
    film_docs_path: str,
    register: VersionedTable,
    load_date: dt.date | None = None,
    start_url: str = schemas.CATALOGUE_START_URL,
) -> DataFrame:
    """Upsert the films of all sold starships into the film list and return the published list."""
    load_date = load_date or today_utc()
    # Only the poster names leave the source; the sold ones are made distinct after the
    # semi join with the catalogue's names.
    posters = read_sales(spark, sales_path).select("poster_content")
    catalogue = build_catalogue(
        spark, posters, read_fetch_log(spark, ship_pages_path), read_fetch_log(spark, film_docs_path), start_url
    )
    result = upsert_films(register.read_or_empty(), catalogue.lookup, load_date)
    register.publish(result)
    return register.read()
