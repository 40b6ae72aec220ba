"""Every query of the library as a function of (spark, data_dir).

``data_dir`` holds the tables as ``<name>.parquet``: poster_sales, ship_pages,
film_docs, film_sales_dw, film_register and quarantined_sales. Queries that write
(the loads, the staging and quarantine tables, the streams) write into a
fresh run folder under the session's shared checkpoint folder, so the input
folder is only read. Load queries use today's date in UTC as the load date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.operators import catalogue as cat
from reelhouse.operators import audience, checks, diagnostics, history, merge, summaries
from reelhouse.operators.enrich import relevant_sales as to_batch
from reelhouse.operators.enrich import stage_sales, unmatched_sales
from reelhouse.operators.extract import distinct_extract as extract_of
from reelhouse.operators.extract import distinct_posters, privacy_projection as project
from reelhouse.operators.extract import row_count as count_rows
from reelhouse.operators.film_list import not_in_single as films_not_listed
from reelhouse.operators.film_list import upsert_films as upsert
from reelhouse.operators.joins import materialize
from reelhouse.operators.responses import latest_responses as latest_of
from reelhouse.operators.responses import tagged_latest
from reelhouse.operators.segments import customer_segments as segment_customers
from reelhouse.plans.backfill import warehouse_backfill as run_backfill
from reelhouse.plans.catalogue import Catalogue, build_catalogue, sold_catalogue, walk_catalogue
from reelhouse.plans.erasure import erase_customers
from reelhouse.plans.film_catalog import film_catalog_load as run_film_catalog
from reelhouse.plans.key_repair import repair_keys
from reelhouse.plans.quarantine import quarantine_reload as run_quarantine_reload
from reelhouse.plans.sales_by_film import QUARANTINE, LoadTables, today_utc
from reelhouse.plans.sales_by_film import sales_by_film_load as run_sales_by_film
from reelhouse.sources import files
from reelhouse.sources.landing import ReplayTransport, land, land_catalogue
from reelhouse.sources.tables import read_fetch_log, read_film_register, read_quarantined, read_sales, read_warehouse
from reelhouse.sources.versioned import VersionedTable
from reelhouse.streaming import sales as streams

# Dates whose loads a rebuild of the warehouse replays: the ends of the years that the sales span.
BACKFILL_DATES = tuple(dt.date(year, 12, 31) for year in range(2019, 2023))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _sales(spark: SparkSession, d: str) -> DataFrame:
    return read_sales(spark, table_path(d, "poster_sales"))


def _dw(spark: SparkSession, d: str) -> DataFrame:
    return read_warehouse(spark, table_path(d, "film_sales_dw"))


def _pages(spark: SparkSession, d: str) -> DataFrame:
    return read_fetch_log(spark, table_path(d, "ship_pages"))


def _docs(spark: SparkSession, d: str) -> DataFrame:
    return read_fetch_log(spark, table_path(d, "film_docs"))


def _register(spark: SparkSession, d: str) -> DataFrame:
    return read_film_register(spark, table_path(d, "film_register"))


def _documents(spark: SparkSession, d: str) -> DataFrame:
    return cat.ok_documents(latest_of(_docs(spark, d)))


def _sold(spark: SparkSession, d: str):
    return sold_catalogue(spark, _sales(spark, d), _pages(spark, d))


def _catalogue(spark: SparkSession, d: str, validate_dates: bool = True) -> Catalogue:
    return build_catalogue(spark, _sales(spark, d), _pages(spark, d), _docs(spark, d), validate_dates=validate_dates)


def _stage(spark: SparkSession, d: str, stored: bool = False) -> tuple[DataFrame, Catalogue]:
    """The stage; ``stored`` keeps it in the checkpoint folder for queries that read it in several jobs."""
    catalogue = _catalogue(spark, d)
    stage = stage_sales(extract_of(_sales(spark, d)), catalogue.films, films_rows=catalogue.n_pairs)
    return (materialize(stage) if stored else stage), catalogue


def _batch(spark: SparkSession, d: str, stored: bool = True) -> tuple[DataFrame, Catalogue]:
    stage, catalogue = _stage(spark, d, stored)
    return to_batch(stage), catalogue


def _flagged(spark: SparkSession, d: str) -> tuple[DataFrame, DataFrame]:
    batch, catalogue = _batch(spark, d)
    return batch, merge.merge_flagged(_dw(spark, d), batch, today_utc(), film_dates=catalogue.film_dates())


def run_tables(spark: SparkSession, d: str, label: str) -> LoadTables:
    return LoadTables.under(
        spark,
        files.new_run_folder(spark, label),
        table_path(d, "poster_sales"),
        table_path(d, "ship_pages"),
        table_path(d, "film_docs"),
        warehouse_initial=table_path(d, "film_sales_dw"),
    )


# Summaries of the warehouse.


def film_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film and release date: rows, customers, posters, average price, sale date range."""
    return summaries.film_summary(_dw(spark, data_dir))


def poster_film_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per poster: films, customers, rows, price range and last sale."""
    return summaries.poster_film_summary(_dw(spark, data_dir))


def release_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year: films, rows, customers and average price."""
    return summaries.release_year_summary(_dw(spark, data_dir))


def release_date_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of a film's release year with the poster price."""
    return summaries.release_date_price_correlation(_dw(spark, data_dir))


def approx_customers_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per film, from a sketch."""
    return summaries.approx_customers_per_film(_dw(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th percentile price per film."""
    return summaries.approx_price_quantiles(_dw(spark, data_dir))


def related_posters(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each poster, the ten others that share most of its buyers, to recommend posters."""
    return audience.related_posters(_dw(spark, data_dir))


def customer_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per customer, posters they lack whose buyers overlap most with those of one they have."""
    return audience.customer_recommendations(_dw(spark, data_dir), k)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers grouped by the age of the films and the price of the posters they buy."""
    return segment_customers(_dw(spark, data_dir))


def quarantine_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales set aside per load and reason, to watch data quality over time."""
    return summaries.quarantine_trend(read_quarantined(spark, table_path(data_dir, "quarantined_sales")))


# Reports over one load.


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, inserted, re-dated, refreshed and final row counts of a load."""
    batch, flagged = _flagged(spark, data_dir)
    return materialize(merge.load_counts(batch, flagged))


def load_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows a load inserted, re-dated or refreshed."""
    _, flagged = _flagged(spark, data_dir)
    return materialize(merge.load_change_log(flagged))


# Data checks.


def check_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs whose final fetch response is an error."""
    return checks.check_responses(tagged_latest({"ship_pages": _pages(spark, data_dir), "film_docs": _docs(spark, data_dir)}))


def check_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row n = 0 when no sold poster matched any film."""
    _, _, sold = _sold(spark, data_dir)
    return checks.check_non_empty(cat.ship_film_pairs(sold))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales that the strict load mode would insert with a NULL film name."""
    stage, _ = _stage(spark, data_dir)
    return checks.check_not_null(stage, _dw(spark, data_dir))


def check_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values longer than their column's limit, in the warehouse and the film titles."""
    return checks.check_length(_dw(spark, data_dir), _documents(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film titles occurring more than once in the film list or the documents."""
    return checks.check_unique(_register(spark, data_dir), _documents(spark, data_dir))


def check_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reached catalogue pages out of page-number order."""
    return checks.check_page_links(walk_catalogue(spark, _pages(spark, data_dir)))


def check_json_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful fetches whose body is malformed or lacks a key the jobs read."""
    return checks.check_json_keys(_pages(spark, data_dir), _docs(spark, data_dir), _sales(spark, data_dir))


def check_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film documents whose release date is not a valid yyyy-MM-dd date."""
    return checks.check_release_dates(_documents(spark, data_dir))


# Diagnostics.


def parse_date_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each film document's release date read as yyyy-MM-dd."""
    return diagnostics.parse_date_pattern(_documents(spark, data_dir))


def null_key_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse rows with a NULL key column and how many batch rows each blocks."""
    batch, _ = _batch(spark, data_dir)
    return diagnostics.null_key_blockers(_dw(spark, data_dir), batch)


def duplicate_target_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse keys that several rows hold."""
    return diagnostics.duplicate_target_keys(_dw(spark, data_dir))


def version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch keys that arrive with more than one version."""
    batch, _ = _batch(spark, data_dir, stored=False)
    return diagnostics.version_conflicts(batch)


def film_date_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles whose documents carry more than one release date."""
    return diagnostics.film_date_conflicts(_documents(spark, data_dir))


def stale_film_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored release dates that the next load will correct."""
    catalogue = _catalogue(spark, data_dir, validate_dates=False)
    return diagnostics.stale_film_dates(_dw(spark, data_dir), catalogue.lookup)


def unmatched_poster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per poster the load sets aside: reason, distinct sales and customers."""
    walk = walk_catalogue(spark, _pages(spark, data_dir))
    return diagnostics.unmatched_poster_summary(unmatched_sales(extract_of(_sales(spark, data_dir)), cat.ship_listings(walk)))


def film_price_by_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release decade: rows, films, and the average, median and spread of poster price."""
    return summaries.film_price_by_release_decade(_dw(spark, data_dir))


def customer_release_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: films, posters and the span of release dates bought."""
    return summaries.customer_release_span(_dw(spark, data_dir))


def orphan_target_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse rows whose customer no longer has a sale of that poster."""
    return diagnostics.orphan_target_rows(_dw(spark, data_dir), _sales(spark, data_dir))


# Responses and the catalogue.


def latest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final response of each URL in both fetch logs."""
    return tagged_latest({"ship_pages": _pages(spark, data_dir), "film_docs": _docs(spark, data_dir)})


def paged_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue pages reached from the first page, in order."""
    return walk_catalogue(spark, _pages(spark, data_dir)).select("position", "url", "next_url", "n_ships")


def json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ship listed on a reached page."""
    return cat.ship_listings(walk_catalogue(spark, _pages(spark, data_dir)))


def semi_join_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue ships whose name a sale names."""
    _, _, sold = _sold(spark, data_dir)
    return sold


def unnest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold ships flattened into ship and film URL pairs."""
    _, _, sold = _sold(spark, data_dir)
    return cat.ship_film_pairs(sold)


def distinct_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each film URL of a sold ship once."""
    _, _, sold = _sold(spark, data_dir)
    return cat.film_urls(cat.ship_film_pairs(sold))


def url_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each needed film URL with its title and release date text."""
    return _catalogue(spark, data_dir, validate_dates=False).lookup


def outer_join_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ship and film URL pair with its film's title and release date."""
    return _catalogue(spark, data_dir, validate_dates=False).films


def outer_join_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stage: each distinct sale once per film of its poster's ship."""
    stage, _ = _stage(spark, data_dir)
    return stage


def relevant_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stage rows that have a film, in the warehouse's names and types."""
    batch, _ = _batch(spark, data_dir, stored=False)
    return batch


# The extract.


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole warehouse table with its declared schema."""
    return _dw(spark, data_dir)


def privacy_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales source with only the six allowed columns."""
    return project(_sales(spark, data_dir))


def distinct_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct sales after the projection."""
    return extract_of(_sales(spark, data_dir))


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct poster names sold."""
    return distinct_posters(_sales(spark, data_dir))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of rows of the sales source."""
    return count_rows(_sales(spark, data_dir))


# The merge and its steps.


def not_in_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch rows whose key is not yet in the warehouse, by NOT IN rules."""
    batch, _ = _batch(spark, data_dir)
    return merge.new_rows(_dw(spark, data_dir), batch)


def not_in_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films whose title is not yet in the film list, by NOT IN rules."""
    return films_not_listed(_catalogue(spark, data_dir, validate_dates=False).lookup, _register(spark, data_dir))


def changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse and batch rows of one key whose versions differ."""
    batch, _ = _batch(spark, data_dir)
    return merge.changed_rows(_dw(spark, data_dir), batch)


def insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse plus the unblocked batch rows."""
    batch, _ = _batch(spark, data_dir)
    return merge.insert_new(_dw(spark, data_dir), batch, today_utc())


def distinct_film_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch's distinct (release date, film) pairs."""
    batch, _ = _batch(spark, data_dir, stored=False)
    return merge.distinct_film_dates(batch)


def correct_film_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inserted warehouse with changed film dates corrected."""
    batch, _ = _batch(spark, data_dir)
    load_date = today_utc()
    inserted = merge.insert_new(_dw(spark, data_dir), batch, load_date)
    return merge.correct_film_date(inserted, merge.distinct_film_dates(batch), load_date)


def refresh_on_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The re-dated warehouse with changed versions refreshed."""
    batch, _ = _batch(spark, data_dir)
    load_date = today_utc()
    inserted = merge.insert_new(_dw(spark, data_dir), batch, load_date, versions=True)
    dated = merge.correct_film_date(inserted, merge.distinct_film_dates(batch), load_date)
    return merge.refresh_on_version(dated, batch, load_date)


def warehouse_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole incremental load of the batch into the warehouse."""
    batch, _ = _batch(spark, data_dir)
    return merge.warehouse_merge(_dw(spark, data_dir), batch, today_utc())


def upsert_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """The film list with unseen titles added and changed dates corrected."""
    lookup = _catalogue(spark, data_dir, validate_dates=False).lookup
    return upsert(_register(spark, data_dir), lookup, today_utc())


# Whole jobs and their tables.


def sales_by_film_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship load, published into a fresh copy of the warehouse's version folder."""
    return run_sales_by_film(spark, run_tables(spark, data_dir, "sales_by_film_load"))


def warehouse_backfill(spark: SparkSession, data_dir: str, load_dates: Sequence[dt.date] = BACKFILL_DATES) -> DataFrame:
    """The warehouse rebuilt from nothing by replaying the loads of several past dates."""
    return run_backfill(spark, run_tables(spark, data_dir, "warehouse_backfill"), load_dates)


def _quarantined(spark: SparkSession, d: str) -> VersionedTable:
    root = f"{files.new_run_folder(spark, 'quarantined_sales')}/quarantined_sales"
    return VersionedTable(spark, root, schemas.QUARANTINED, initial=table_path(d, "quarantined_sales"))


def quarantine_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse with the quarantined sales whose poster names a ship after all."""
    tables = run_tables(spark, data_dir, "quarantine_reload")
    return run_quarantine_reload(spark, tables, _quarantined(spark, data_dir), today_utc())


def warehouse_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse with one row per film, poster and customer; the other rows are kept apart."""
    tables = run_tables(spark, data_dir, "warehouse_key_repair")
    taken_out = VersionedTable(spark, f"{tables.warehouse.root}-taken-out", schemas.TAKEN_OUT)
    return repair_keys(tables.warehouse, taken_out)


def customer_erasure(spark: SparkSession, data_dir: str, cust_ids: Sequence[int] | None = None) -> DataFrame:
    """What the warehouse and the quarantine hold once customers are erased, by default those gone from the source."""
    tables, quarantined = run_tables(spark, data_dir, "customer_erasure"), _quarantined(spark, data_dir)
    erase_customers(tables, quarantined, None if cust_ids is None else spark.createDataFrame([(c,) for c in cust_ids], "cust_id long"))
    left = [
        tables.warehouse.read().withColumn("source_table", F.lit("film_sales_dw")),
        quarantined.read().withColumn("source_table", F.lit("quarantined_sales")),
    ]
    return left[0].unionByName(left[1], allowMissingColumns=True).select("source_table", *schemas.WAREHOUSE_COLUMNS, "load_date", "reason")


def warehouse_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each warehouse key with the period it held, from the warehouse and the source together."""
    table = VersionedTable(spark, f"{files.new_run_folder(spark, 'warehouse_history')}/film_sales_history", schemas.HISTORY)
    batch, _ = _batch(spark, data_dir)
    table.publish(history.version_history(_dw(spark, data_dir), batch))
    return table.read()


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film and poster, the customers that are missing, outdated or no longer in the source after a load."""
    batch, catalogue = _batch(spark, data_dir)
    warehouse = run_tables(spark, data_dir, "load_reconciliation").warehouse
    warehouse.publish(merge.warehouse_merge(warehouse.read(), batch, today_utc(), film_dates=catalogue.film_dates()))
    return history.load_reconciliation(warehouse.read(), batch)


def film_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older job: the film list after upserting every film of a sold starship."""
    register = VersionedTable(
        spark,
        f"{files.new_run_folder(spark, 'film_catalog_load')}/film_register",
        schemas.FILM_REGISTER,
        initial=table_path(data_dir, "film_register"),
    )
    return run_film_catalog(
        spark,
        table_path(data_dir, "poster_sales"),
        table_path(data_dir, "ship_pages"),
        table_path(data_dir, "film_docs"),
        register,
    )


def stage_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging table read back right after this run's stage replaced it."""
    stage_table = run_tables(spark, data_dir, "stage_overwrite").stage
    stage, _ = _stage(spark, data_dir)
    stage_table.publish(stage)
    return stage_table.read()


def publish_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged warehouse as a reader sees it after publishing it as a new version."""
    tables = run_tables(spark, data_dir, "publish_snapshot")
    batch, catalogue = _batch(spark, data_dir)
    merged = merge.warehouse_merge(tables.warehouse.read(), batch, today_utc(), film_dates=catalogue.film_dates())
    tables.warehouse.publish(merged)
    return tables.warehouse.read()


def unmatched_sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct sales that match no film, written to the quarantine table and read back."""
    table = VersionedTable(spark, f"{files.new_run_folder(spark, 'quarantine')}/unmatched_sales", QUARANTINE)
    walk = walk_catalogue(spark, _pages(spark, data_dir))
    table.publish(unmatched_sales(extract_of(_sales(spark, data_dir)), cat.ship_listings(walk)))
    return table.read()


# Streams.


def _sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.sales_stream(spark, table_path(data_dir, "poster_sales"))


def streaming_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct extract kept by a stream over the sales source, after all rows arrived."""
    run = files.new_run_folder(spark, "streaming_extract")
    streams.run_available(streams.streaming_extract(_sales_stream(spark, data_dir), f"{run}/extract", f"{run}/checkpoint"))
    return spark.read.schema(schemas.EXTRACT).parquet(f"{run}/extract")


def streaming_film_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sale counts per film URL from a stream over the sales source."""
    run = files.new_run_folder(spark, "streaming_film_counts")
    ships = cat.ship_listings(walk_catalogue(spark, _pages(spark, data_dir)))
    memberships = materialize(streams.film_memberships(ships))
    counts = VersionedTable(spark, f"{run}/film_counts", _counts_schema())
    query = streams.streaming_film_counts(_sales_stream(spark, data_dir), memberships, _documents(spark, data_dir), counts, f"{run}/checkpoint")
    streams.run_available(query)
    return counts.read()


def _counts_schema():
    from pyspark.sql import types as T

    return T.StructType(
        [
            T.StructField("film_url", T.StringType()),
            T.StructField("film_name", T.StringType()),
            T.StructField("n_sales", T.LongType()),
        ]
    )


def streaming_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse after a stream of sales was merged into it batch by batch."""
    tables = run_tables(spark, data_dir, "streaming_merge")
    catalogue = _catalogue(spark, data_dir)
    query = streams.streaming_merge(
        _sales_stream(spark, data_dir),
        catalogue.films,
        tables.warehouse,
        today_utc(),
        f"{tables.warehouse.root}-checkpoint",
        film_dates=catalogue.film_dates(),
        films_rows=catalogue.n_pairs,
    )
    streams.run_available(query)
    return tables.warehouse.read()


# Landing from a live or recorded service.


def catalogue_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the catalogue's pages wave by wave, answered from the recorded page log."""
    log_path = f"{files.new_run_folder(spark, 'catalogue_landing')}/ship_pages"
    return land_catalogue(spark, ReplayTransport(_pages(spark, data_dir)), log_path)


def film_doc_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each film document that sold ships need once, answered from the recorded document log."""
    _, _, sold = _sold(spark, data_dir)
    log_path = f"{files.new_run_folder(spark, 'film_doc_landing')}/film_docs"
    land(cat.film_urls(cat.ship_film_pairs(sold)).select(F.col("film_url").alias("url")), ReplayTransport(_docs(spark, data_dir)), log_path)
    return read_fetch_log(spark, log_path)
