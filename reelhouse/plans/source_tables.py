"""Creating, seeding and appending to the sales source, under the source's column rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.functions.guards import first_failure
from reelhouse.functions.text import cut_trailing_blanks, trimmed_length
from reelhouse.sources import files
from reelhouse.sources.tables import empty, read_sales
from reelhouse.sources.versioned import VersionedTable

# One example sale used to seed an empty source when the caller gives no rows (made-up values).
EXAMPLE_SEED = [
    ("Y-wing", 2, Decimal("14.25"), "first@example.com", "desk@example.com", "shop", dt.date(2020, 3, 9), 1001)
]


class SourceRuleViolation(ValueError):
    """Rows break the source's NOT NULL or length rules; nothing was written."""


def source_rows(spark: SparkSession, rows) -> DataFrame:
    """Literal rows, by column position in the source's declared order, with excess trailing blanks cut."""
    df = rows if isinstance(rows, DataFrame) else spark.createDataFrame(list(rows), schemas.SALES)
    df = df.toDF(*[f.name for f in schemas.SALES.fields])
    return df.select(
        *[
            (cut_trailing_blanks(F.col(f.name), schemas.SALES_LIMITS[f.name]) if f.name in schemas.SALES_LIMITS else F.col(f.name))
            .cast(f.dataType)
            .alias(f.name)
            for f in schemas.SALES.fields
        ]
    )


def source_problems(df: DataFrame) -> DataFrame:
    """The rows of ``df`` that break a source rule, with the first broken rule."""
    rules = [(F.col(c).isNull(), f"{c} is NULL") for c in schemas.SALES_NOT_NULL]
    rules += [(trimmed_length(F.col(c)) > n, f"{c} longer than {n} characters") for c, n in schemas.SALES_LIMITS.items()]
    return df.withColumn("problem", first_failure(rules)).where(F.col("problem").isNotNull())


def append_rows(spark: SparkSession, table_path: str, rows) -> DataFrame:
    """Append literal rows to the source; a rule violation rejects the whole append.

    The rows are checked before anything is written. The append is one write job;
    a reader that lists the folder while it commits may see part of its files.
    """
    df = source_rows(spark, rows)
    bad = source_problems(df).limit(1).collect()
    if bad:
        raise SourceRuleViolation(f"append rejected: {bad[0]['problem']}")
    df.write.mode("append").parquet(table_path)
    return read_sales(spark, table_path)


def ensure_source(spark: SparkSession, table_path: str) -> None:
    """Create the source empty, with its declared schema, when it is missing."""
    if not files.exists(spark, table_path):
        empty(spark, schemas.SALES).write.mode("errorifexists").parquet(table_path)


def ensure_warehouse(warehouse: VersionedTable) -> None:
    """Publish an empty first version of the warehouse when it is missing."""
    if not warehouse.exists():
        warehouse.publish(empty(warehouse.spark, schemas.WAREHOUSE))


def bootstrap_tables(spark: SparkSession, sales_path: str, warehouse: VersionedTable, seed_rows=None) -> DataFrame:
    """Create missing tables and seed the source only when it has no rows; return the source.

    Existing rows are never touched, so running it twice equals running it once.
    """
    seed = source_rows(spark, EXAMPLE_SEED if seed_rows is None else seed_rows)
    bad = source_problems(seed).limit(1).collect()
    if bad:
        raise SourceRuleViolation(f"seed rejected: {bad[0]['problem']}")
    ensure_source(spark, sales_path)
    ensure_warehouse(warehouse)
    if read_sales(spark, sales_path).isEmpty():
        return append_rows(spark, sales_path, seed)
    return read_sales(spark, sales_path)
