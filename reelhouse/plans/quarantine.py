"""Loading quarantined sales whose poster names a ship after all, apart from case or outer blanks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.operators.catalogue import ship_listings
from reelhouse.operators.enrich import relevant_sales, stage_sales
from reelhouse.operators.joins import join_dimension, materialize
from reelhouse.operators.merge import insert_new, warehouse_rules
from reelhouse.plans.catalogue import NoFilmFound, build_catalogue, walk_catalogue
from reelhouse.plans.sales_by_film import LoadTables
from reelhouse.sources.tables import read_fetch_log
from reelhouse.sources.versioned import VersionedTable


def repair_names(rows: DataFrame, names: DataFrame) -> DataFrame:
    """``rows`` with ``ship_name``, the ship that ``poster_content`` means, and ``repaired``, whether there is one.

    A poster means the ship of exactly its name (NULL equals NULL). Otherwise it means the
    only one whose name equals it in lower case without outer spaces; where several ships
    do, the poster stays ambiguous and is not repaired. ``names`` has a column ``name`` and
    is a dimension: neither join shuffles the rows on the poster.
    """
    folded = F.lower(F.trim("name"))
    exact = materialize(names.select(F.col("name").alias("exact"), F.lit(True).alias("same")).distinct())
    alike = exact.select(F.col("exact").alias("name")).groupBy(folded.alias("folded")).agg(F.count("*").alias("n"), F.min("name").alias("near"))
    alike = materialize(alike.where("n = 1 and folded is not null").drop("n"))
    found = join_dimension(rows, exact, lambda r, d: r["poster_content"].eqNullSafe(d["exact"]), "left")
    found = join_dimension(found, alike, lambda r, d: F.lower(F.trim(r["poster_content"])) == d["folded"], "left")
    ship = F.when(F.col("same"), F.col("exact")).otherwise(F.col("near"))
    repaired = F.col("same").isNotNull() | F.col("near").isNotNull()
    return found.select(*rows.columns, ship.alias("ship_name"), repaired.alias("repaired"))


def quarantine_reload(
    spark: SparkSession,
    tables: LoadTables,
    quarantined: VersionedTable,
    load_date: dt.date,
    start_url: str = schemas.CATALOGUE_START_URL,
) -> DataFrame:
    """Insert the repaired sales of the newest quarantine load into the warehouse, and return it.

    The newest load holds all sales unmatched at that time. New keys are inserted, existing
    rows stay as they are, since quarantined versions may be older. Sales that reach the
    stage leave the quarantine; all others stay in it, those of earlier loads included. The
    warehouse is published first: if the run stops before the quarantine is, a rerun finds
    the keys present and inserts none twice. Without any repaired sale that has a film,
    neither table changes.
    """
    kept = quarantined.read()
    newest = kept.agg(F.max("load_date")).first()[0]
    pages, docs = read_fetch_log(spark, tables.ship_pages), read_fetch_log(spark, tables.film_docs)
    names = ship_listings(walk_catalogue(spark, pages, start_url)).select("name")
    rows = materialize(repair_names(kept.where(F.col("load_date") == F.lit(newest)), names))
    extract = rows.where("repaired").withColumn("poster_content", F.col("ship_name")).select(*schemas.EXTRACT_COLUMNS).distinct()
    try:
        catalogue = build_catalogue(spark, extract, pages, docs, start_url)
    except NoFilmFound:
        return tables.warehouse.read()
    batch = materialize(relevant_sales(stage_sales(extract, catalogue.films, films_rows=catalogue.n_pairs)))
    tables.warehouse.publish(warehouse_rules(insert_new(tables.warehouse.read(), batch, load_date)))

    loaded = catalogue.films.select(F.col("ship_names").alias("loaded")).distinct()
    held = join_dimension(
        rows, loaded, lambda r, d: r["repaired"] & r["ship_name"].eqNullSafe(d["loaded"]), "left_anti", dim_rows=catalogue.n_pairs
    )
    earlier = kept.where(F.col("load_date") < F.lit(newest))
    quarantined.publish(earlier.unionByName(held.select(*earlier.columns)))
    return tables.warehouse.read()
