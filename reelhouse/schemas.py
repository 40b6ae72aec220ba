"""Declared schemas, column limits and fixed names of the poster warehouse.

Every table is read and written with these schemas, so a file whose columns
drift from them fails loudly instead of being converted silently.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(38, 18)

# The sales source: one row per recorded sale, no key.
SALES = T.StructType(
    [
        T.StructField("poster_content", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", PRICE),
        T.StructField("email", T.StringType()),
        T.StructField("sales_rep", T.StringType()),
        T.StructField("promo_code", T.StringType()),
        T.StructField("timestamp", T.DateType()),
        T.StructField("cust_id", T.LongType()),
    ]
)

# The warehouse table: one row per film, poster and customer (key not enforced).
WAREHOUSE = T.StructType(
    [
        T.StructField("film_name", T.StringType()),
        T.StructField("date_filmed", T.DateType()),
        T.StructField("poster_content", T.StringType()),
        T.StructField("price", PRICE),
        T.StructField("sales_rep", T.StringType()),
        T.StructField("promo_code", T.StringType()),
        T.StructField("timestamp", T.DateType()),
        T.StructField("cust_id", T.LongType()),
        T.StructField("source_timestamp", T.DateType()),
    ]
)

# The older film list has the warehouse's columns, keyed by film_name.
FILM_REGISTER = WAREHOUSE

# A landed HTTP fetch log: one row per fetch attempt.
FETCH_LOG = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

# The columns the extract may read from the sales source; email and quantity never leave it.
EXTRACT_COLUMNS = ("poster_content", "price", "sales_rep", "promo_code", "cust_id", "source_timestamp")

EXTRACT = T.StructType(
    [
        T.StructField("poster_content", T.StringType()),
        T.StructField("price", PRICE),
        T.StructField("sales_rep", T.StringType()),
        T.StructField("promo_code", T.StringType()),
        T.StructField("cust_id", T.LongType()),
        T.StructField("source_timestamp", T.DateType()),
    ]
)

# Sales that earlier loads set aside, one row per load and sale.
QUARANTINED = T.StructType([T.StructField("load_date", T.DateType()), *EXTRACT.fields, T.StructField("reason", T.StringType())])

# Rows that a repair of the warehouse's key took out.
TAKEN_OUT = T.StructType([*WAREHOUSE.fields, T.StructField("reason", T.StringType())])

# The history of the warehouse: one row per key and version, with the period it held.
HISTORY = T.StructType(
    [
        T.StructField("film_name", T.StringType()),
        T.StructField("poster_content", T.StringType()),
        T.StructField("cust_id", T.LongType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
        T.StructField("price", PRICE),
        T.StructField("sales_rep", T.StringType()),
        T.StructField("promo_code", T.StringType()),
    ]
)

# The stage: each distinct sale once per film of its poster's ship.
STAGE = T.StructType(
    [
        T.StructField("film_url", T.StringType()),
        T.StructField("ship_names", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("film_name", T.StringType()),
        T.StructField("price", PRICE),
        T.StructField("sales_rep", T.StringType()),
        T.StructField("promo_code", T.StringType()),
        T.StructField("cust_id", T.LongType()),
        T.StructField("source_timestamp", T.DateType()),
    ]
)

# The batch the merge loads: the warehouse's columns without the audit date.
BATCH_COLUMNS = (
    "film_name",
    "date_filmed",
    "poster_content",
    "price",
    "sales_rep",
    "promo_code",
    "cust_id",
    "source_timestamp",
)

WAREHOUSE_COLUMNS = tuple(f.name for f in WAREHOUSE.fields)

# The warehouse's logical key; nothing enforces it, so rows may repeat it.
WAREHOUSE_KEY = ("film_name", "poster_content", "cust_id")

# Character limits of the source columns (varchar lengths of the source table).
SALES_LIMITS = {"poster_content": 18, "email": 26, "sales_rep": 17, "promo_code": 5}

# Character limits of the warehouse columns (varchar lengths of the warehouse table).
WAREHOUSE_LIMITS = {"film_name": 200, "poster_content": 18, "sales_rep": 17, "promo_code": 5}

# Columns that may never hold NULL.
SALES_NOT_NULL = ("email",)
WAREHOUSE_NOT_NULL = ("film_name",)

# First page of the starship catalogue; the walk over its pages starts here.
CATALOGUE_START_URL = "https://starships.catalogue.test/api/starships/?page=1"

# Page URLs of the catalogue are this prefix followed by the page number.
CATALOGUE_PAGE_PREFIX = "https://starships.catalogue.test/api/starships/?page="

# Release dates are ISO text: four-digit year, two-digit month, two-digit day.
RELEASE_DATE_PATTERN = "yyyy-MM-dd"
RELEASE_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
