"""The flagship job: extract sales, enrich them with films, and load them into the warehouse.

Stages, each a Spark job or part of one:

1. bootstrap: create missing tables, seed an empty source;
2. extract: the six allowed columns of the source, distinct (email and
   quantity never leave the scan);
3. catalogue: walk the landed pages, keep the ships some sale names, look up
   their film documents once each; all validated before use;
4. stage: each distinct sale once per film of its poster's ship, written to
   the staging table and read back, so the merge reads it from storage;
5. quarantine: the sales that match no film, written for audit;
6. merge: insert new keys, correct film dates, refresh versions, check the
   warehouse rules inline;
7. publish: write the merged table as a new version, mark it complete, drop
   the stage.

A failure anywhere before the mark leaves the previous version current.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse import schemas
from reelhouse.operators.enrich import relevant_sales, stage_sales
from reelhouse.operators.extract import distinct_extract
from reelhouse.operators.joins import join_dimension
from reelhouse.operators.merge import merge_flagged
from reelhouse.plans.catalogue import Catalogue, build_catalogue
from reelhouse.plans.source_tables import bootstrap_tables
from reelhouse.sources.tables import read_fetch_log, read_sales
from reelhouse.sources.versioned import VersionedTable

QUARANTINE = T.StructType([*schemas.EXTRACT.fields, T.StructField("reason", T.StringType())])


def today_utc() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


@dataclass(frozen=True)
class LoadTables:
    """Where one load reads and writes."""

    sales: str  # the sales source (a Parquet folder or file)
    ship_pages: str  # landed catalogue responses
    film_docs: str  # landed film document responses
    warehouse: VersionedTable
    stage: VersionedTable
    quarantine: VersionedTable

    @classmethod
    def under(cls, spark: SparkSession, root: str, sales: str, ship_pages: str, film_docs: str, warehouse_initial: str | None = None):
        """Tables of a load whose writable tables live under ``root``."""
        return cls(
            sales=sales,
            ship_pages=ship_pages,
            film_docs=film_docs,
            warehouse=VersionedTable(spark, f"{root}/film_sales_dw", schemas.WAREHOUSE, initial=warehouse_initial),
            stage=VersionedTable(spark, f"{root}/stage_films", schemas.STAGE),
            quarantine=VersionedTable(spark, f"{root}/unmatched_sales", QUARANTINE),
        )


def quarantine_rows(staged: DataFrame, ships: DataFrame) -> DataFrame:
    """Stage rows without a film, as extract rows with the reason they match no film."""
    names = ships.select(F.col("name").alias("ship_name")).distinct().withColumn("known", F.lit(True))
    unmatched = staged.where(F.col("film_url").isNull()).select(
        F.col("ship_names").alias("poster_content"), "price", "sales_rep", "promo_code", "cust_id", "source_timestamp"
    )
    flagged = join_dimension(unmatched, names, lambda f, d: f["poster_content"].eqNullSafe(d["ship_name"]), "left")
    return flagged.select(
        *schemas.EXTRACT_COLUMNS, F.when(F.col("known"), F.lit("no_film")).otherwise(F.lit("no_ship")).alias("reason")
    )


@dataclass
class LoadRun:
    """What one load produced, for reports over the same run."""

    catalogue: Catalogue
    batch: DataFrame
    flagged: DataFrame
    published: str | None = None


def prepare_load(
    spark: SparkSession,
    tables: LoadTables,
    load_date: dt.date,
    on_unmatched: str = "drop",
    start_url: str = schemas.CATALOGUE_START_URL,
) -> LoadRun:
    """Stages 2 to 6: build the catalogue, write the stage and quarantine, plan the merge."""
    if on_unmatched not in ("drop", "error"):
        raise ValueError("on_unmatched must be 'drop' or 'error'")
    sales = read_sales(spark, tables.sales)
    catalogue = build_catalogue(
        spark, sales, read_fetch_log(spark, tables.ship_pages), read_fetch_log(spark, tables.film_docs), start_url
    )
    tables.stage.publish(stage_sales(distinct_extract(sales), catalogue.films, films_rows=catalogue.n_pairs))
    staged = tables.stage.read()
    if on_unmatched == "drop":
        tables.quarantine.publish(quarantine_rows(staged, catalogue.ships))
    batch = relevant_sales(staged, keep_unmatched=on_unmatched == "error")
    flagged = merge_flagged(tables.warehouse.read_or_empty(), batch, load_date, film_dates=catalogue.film_dates())
    return LoadRun(catalogue, batch, flagged)


def sales_by_film_load(
    spark: SparkSession,
    tables: LoadTables,
    load_date: dt.date | None = None,
    on_unmatched: str = "drop",
    start_url: str = schemas.CATALOGUE_START_URL,
    seed_rows=None,
) -> DataFrame:
    """Run the whole load and return the warehouse as published.

    ``on_unmatched='drop'`` sets sales that match no film aside in the
    quarantine table; ``'error'`` keeps them in the batch, so the load fails
    if any would be inserted with a NULL film name. The stage is dropped only
    after the new version is published.
    """
    load_date = load_date or today_utc()
    bootstrap_tables(spark, tables.sales, tables.warehouse, seed_rows)
    run = prepare_load(spark, tables, load_date, on_unmatched, start_url)
    staged_version = tables.stage.current()
    run.published = tables.warehouse.publish(run.flagged.select(*schemas.WAREHOUSE_COLUMNS))
    tables.stage.drop()
    if staged_version is not None:
        tables.stage.remove_version(staged_version.path)
    return tables.warehouse.read()


def restart_load(
    spark: SparkSession,
    tables: LoadTables,
    load_date: dt.date,
    on_unmatched: str = "drop",
    start_url: str = schemas.CATALOGUE_START_URL,
) -> DataFrame:
    """Rerun a load that stopped or failed part way, with the stopped run's ``load_date``.

    Nothing the stopped run left behind is read: the warehouse is read from its
    last complete version, this run's stage is published over any leftover
    stage, and the new version takes a number after every leftover folder, so
    partly written folders stay invisible. The result equals one uninterrupted
    load from the last published version.
    """
    return sales_by_film_load(spark, tables, load_date, on_unmatched, start_url)
