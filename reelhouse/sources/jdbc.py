"""Extracting the sales source from a relational database in parallel splits.

Only the six allowed columns are named in the query sent to the database, so
emails and quantities never cross the connection. The read is split on a
numeric or date column into ranges; Spark's JDBC source gives the first
range the rows below the lower bound and the NULLs, and the last range the
rows above the upper bound, so every row is read exactly once however many
splits there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators.extract import distinct_extract

# The source columns the extract may select; the sale date is renamed after the read.
SELECTED = ("poster_content", "price", "sales_rep", "promo_code", "cust_id", '"timestamp"')


def source_query(table: str) -> str:
    """The sub-query sent to the database: only the allowed columns of ``table``."""
    return f"(SELECT {', '.join(SELECTED)} FROM {table}) allowed_columns"


def read_source_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str = "cust_id",
    num_partitions: int = 64,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """The distinct extract of a database sales table, read over ``num_partitions`` connections.

    ``bounds`` are the split column's lower and upper values; when omitted they
    are read with one small aggregate query.
    """
    if bounds is None:
        edges = spark.read.jdbc(
            url, f"(SELECT MIN({partition_column}) lo, MAX({partition_column}) hi FROM {table}) edges", properties=properties
        ).first()
        bounds = (edges["lo"] or 0, edges["hi"] or 0)
    lo, hi = bounds
    df = spark.read.jdbc(
        url,
        source_query(table),
        column=partition_column,
        lowerBound=lo,
        upperBound=max(hi, lo + 1),
        numPartitions=num_partitions,
        properties=properties,
    )
    return distinct_extract(df.withColumnRenamed("TIMESTAMP", "timestamp"))
