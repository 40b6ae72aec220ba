"""Summaries of the warehouse, relating poster sales to when films were made.

All are single aggregations with partial aggregation before the shuffle.
Exact distinct counts use Spark's distinct aggregation; the approximate
reports use HyperLogLog++ and Greenwald-Khanna sketches, whose per-task
state is fixed in size however hot a film is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-customer sketch; 1% keeps estimates well inside 5%.
CUSTOMERS_RSD = 0.01

# Accuracy of the price quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def film_summary(dw: DataFrame) -> DataFrame:
    """Per film and release date: rows, customers, posters, average price and sale date range."""
    return dw.groupBy("film_name", "date_filmed").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.countDistinct("cust_id").cast("long").alias("n_customers"),
        F.countDistinct("poster_content").cast("long").alias("n_posters"),
        F.avg(F.col("price").cast("double")).alias("avg_price"),
        F.min("source_timestamp").alias("first_sale"),
        F.max("source_timestamp").alias("last_sale"),
    )


def poster_film_summary(dw: DataFrame) -> DataFrame:
    """Per poster: how many films and customers it has, its rows and price range, and its last sale."""
    return dw.groupBy("poster_content").agg(
        F.countDistinct("film_name").cast("long").alias("n_films"),
        F.countDistinct("cust_id").cast("long").alias("n_customers"),
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.max("source_timestamp").alias("last_sale"),
    )


def release_year_summary(dw: DataFrame) -> DataFrame:
    """Per release year: films, rows, customers and average price."""
    return (
        dw.where(F.col("date_filmed").isNotNull())
        .groupBy(F.year("date_filmed").cast("int").alias("release_year"))
        .agg(
            F.countDistinct("film_name").cast("long").alias("n_films"),
            F.count(F.lit(1)).cast("long").alias("n_rows"),
            F.countDistinct("cust_id").cast("long").alias("n_customers"),
            F.avg(F.col("price").cast("double")).alias("avg_price"),
        )
    )


def release_date_price_correlation(dw: DataFrame) -> DataFrame:
    """Pearson correlation of the release year with the price, over rows having both.

    NULL when fewer than two rows or either variable is constant.
    """
    rows = dw.where(F.col("date_filmed").isNotNull() & F.col("price").isNotNull()).select(
        F.year("date_filmed").cast("double").alias("x"), F.col("price").cast("double").alias("y")
    )
    agg = rows.agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        F.corr("x", "y").alias("r"),
    )
    ok = (F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return agg.select("n", F.when(ok, F.col("r")).alias("pearson_r"))


def approx_customers_per_film(dw: DataFrame, rsd: float = CUSTOMERS_RSD) -> DataFrame:
    """Per film, an estimate of its distinct non-NULL customers from a fixed-size sketch."""
    return dw.groupBy("film_name").agg(F.approx_count_distinct("cust_id", rsd).cast("long").alias("approx_customers"))


def approx_price_quantiles(dw: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per film with a price, the exact price count and approximate median and 90th percentile."""
    priced = dw.where(F.col("price").isNotNull()).select("film_name", F.col("price").cast("double").alias("p"))
    q = F.percentile_approx("p", [0.5, 0.9], accuracy)
    return (
        priced.groupBy("film_name")
        .agg(F.count(F.lit(1)).cast("long").alias("n_prices"), q.alias("q"))
        .select("film_name", "n_prices", F.col("q")[0].alias("median_price"), F.col("q")[1].alias("p90_price"))
    )


def customer_release_span(dw: DataFrame) -> DataFrame:
    """Per customer: films and posters bought and the span of their films' release dates.

    The span of release dates per buyer is the warehouse's view of the
    question it was built for: how purchases relate to when films were made.
    """
    return (
        dw.where(F.col("cust_id").isNotNull())
        .groupBy("cust_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_rows"),
            F.countDistinct("film_name").cast("long").alias("n_films"),
            F.countDistinct("poster_content").cast("long").alias("n_posters"),
            F.min("date_filmed").alias("first_release"),
            F.max("date_filmed").alias("last_release"),
        )
    )


def film_price_by_release_decade(dw: DataFrame) -> DataFrame:
    """Per release decade of the films: rows, films, and the average, median and spread of price.

    The decade is the release year rounded down to a multiple of ten. The
    median comes from the same fixed-size quantile sketch as the price
    quantiles, since a decade can hold a large share of all rows; counts,
    average and population standard deviation are exact. Rows without a
    release date are left out; rows without a price count as rows only.
    """
    price = F.col("price").cast("double")
    return (
        dw.where(F.col("date_filmed").isNotNull())
        .groupBy((F.floor(F.year("date_filmed") / 10) * 10).cast("int").alias("release_decade"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_rows"),
            F.countDistinct("film_name").cast("long").alias("n_films"),
            F.count(price).cast("long").alias("n_priced"),
            F.avg(price).alias("avg_price"),
            F.percentile_approx(price, 0.5, QUANTILE_ACCURACY).alias("approx_median_price"),
            F.stddev_pop(price).alias("stddev_price"),
        )
    )


def quarantine_trend(quarantined: DataFrame) -> DataFrame:
    """Per load date and reason: the distinct sales set aside. A restarted load may have written a sale twice."""
    return quarantined.distinct().groupBy("load_date", "reason").agg(F.count(F.lit(1)).alias("n_sales"))
