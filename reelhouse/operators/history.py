"""The periods in which each version of a warehouse key held, and how a load compares with its source."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.joins import dealt
from reelhouse.schemas import WAREHOUSE_KEY

VERSIONED = (*WAREHOUSE_KEY, "source_timestamp", "price", "sales_rep", "promo_code")


def version_history(warehouse: DataFrame, batch: DataFrame) -> DataFrame:
    """One row per key and version date of the two tables together, with the period it held.

    ``valid_to`` is the key's next version date, NULL for its latest. Of rows that share key
    and date the one with the greatest price counts, then sales_rep, then promo_code, NULLs
    last. Rows without a whole key or a date are left out. One shuffle on the key serves the
    dates and the periods. Both tables are counted first and should be stored.
    """
    rows = warehouse.select(*VERSIONED).unionByName(batch.select(*VERSIONED)).dropna(subset=[*WAREHOUSE_KEY, "source_timestamp"])
    rows = dealt(rows, warehouse.count() + batch.count(), *WAREHOUSE_KEY)
    versions = rows.groupBy(*WAREHOUSE_KEY, F.col("source_timestamp").alias("valid_from")).agg(
        F.max(F.struct("price", "sales_rep", "promo_code")).alias("held")
    )
    later = Window.partitionBy(*WAREHOUSE_KEY).orderBy("valid_from")
    return versions.select(*WAREHOUSE_KEY, "valid_from", F.lead("valid_from").over(later).alias("valid_to"), "held.*")


def load_reconciliation(warehouse: DataFrame, batch: DataFrame) -> DataFrame:
    """Per film and poster of either table, the customers a load missed, left outdated or no longer finds.

    ``batch`` holds the source's sales per film. A customer is outdated when the warehouse
    has them, but not with their latest version in the source. One shuffle on film, poster and
    customer serves versions and customers; the tables are not joined, so NULL names need no
    care. Both tables are counted first and should be stored.
    """
    key = ["film_name", "poster_content"]

    def tagged(df: DataFrame, in_source: bool) -> DataFrame:
        sides = [F.lit(in_source).alias("in_source"), F.lit(not in_source).alias("in_warehouse")]
        return df.select(*key, "cust_id", F.col("source_timestamp").alias("version"), *sides)

    rows = dealt(tagged(warehouse, False).unionByName(tagged(batch, True)), warehouse.count() + batch.count(), *key, "cust_id")
    versions = rows.groupBy(*key, "cust_id", "version").agg(F.max("in_source").alias("in_source"), F.max("in_warehouse").alias("in_warehouse"))
    customers = versions.groupBy(*key, "cust_id").agg(
        F.max("in_source").alias("in_source"),
        F.max("in_warehouse").alias("in_warehouse"),
        F.max(F.when(F.col("in_source"), F.col("version"))).alias("latest"),
        F.max(F.when(F.col("in_source") & F.col("in_warehouse"), F.col("version"))).alias("latest_loaded"),
    )
    loaded = F.col("in_source") & F.col("in_warehouse")
    outdated = loaded & F.col("latest").isNotNull() & ~F.col("latest").eqNullSafe(F.col("latest_loaded"))
    named = F.col("cust_id").isNotNull()
    return customers.groupBy(*key).agg(
        F.count_if(named & F.col("in_source")).alias("n_source"),
        F.count_if(named & loaded).alias("n_loaded"),
        F.count_if(named & ~F.col("in_warehouse")).alias("n_missing"),
        F.count_if(named & outdated).alias("n_outdated"),
        F.count_if(named & ~F.col("in_source")).alias("n_surplus"),
    )
