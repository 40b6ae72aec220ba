"""Rebuilding the warehouse table from nothing by replaying the loads of past dates.

One load over all sales would not give the table that dated loads left: once a key is in
the table, later sales of that key only refresh it. So the loads are replayed in order.
The stage is built once, since a load sees the part of it that was known by its date. Each
load merges into the table of the one before, kept in a work folder of this run; readers
see the previous warehouse until the finished table is published in one step.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.operators.enrich import relevant_sales, stage_sales
from reelhouse.operators.extract import distinct_extract
from reelhouse.operators.joins import materialize
from reelhouse.operators.merge import warehouse_merge
from reelhouse.plans.catalogue import NoFilmFound, build_catalogue
from reelhouse.plans.sales_by_film import LoadTables
from reelhouse.sources import files
from reelhouse.sources.tables import empty, read_fetch_log, read_sales
from reelhouse.sources.versioned import VersionedTable


def known_by(batch: DataFrame, load_date: dt.date) -> DataFrame:
    """The batch rows of sales dated up to ``load_date`` or not dated at all."""
    return batch.where(F.col("source_timestamp").isNull() | (F.col("source_timestamp") <= F.lit(load_date)))


def warehouse_backfill(
    spark: SparkSession,
    tables: LoadTables,
    load_dates: Sequence[dt.date],
    start_url: str = schemas.CATALOGUE_START_URL,
) -> DataFrame:
    """Replay the loads of ``load_dates``, publish the table that the last one leaves, and return it.

    Dates ascend. A load takes the sales known by its date; the last one takes all. The
    stored warehouse is not read. If any load fails, or finds no film for its sales, nothing
    is published.
    """
    dates = list(load_dates)
    if not dates or dates != sorted(set(dates)):
        raise ValueError("load_dates must be ascending dates, one at least")
    sales = read_sales(spark, tables.sales)
    pages, docs = read_fetch_log(spark, tables.ship_pages), read_fetch_log(spark, tables.film_docs)
    catalogue = build_catalogue(spark, sales, pages, docs, start_url)
    staged = materialize(relevant_sales(stage_sales(distinct_extract(sales), catalogue.films, films_rows=catalogue.n_pairs)))

    work = VersionedTable(spark, f"{files.new_run_folder(spark, 'backfill')}/warehouse", schemas.WAREHOUSE)
    table = empty(spark, schemas.WAREHOUSE)
    for date in dates:
        last = date == dates[-1]
        batch = staged if last else known_by(staged, date)
        if batch.isEmpty():
            raise NoFilmFound(f"no sale known by {date} matches a film")
        merged = warehouse_merge(table, batch, date)
        if last:
            tables.warehouse.publish(merged)
        else:
            work.publish(merged)
            work.retire(keep=1)
            table = work.read()
    files.remove_own(spark, work.root)
    return tables.warehouse.read()
