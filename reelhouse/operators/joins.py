"""Joins of a large fact table with a small dimension, safe against hot keys.

A sale table can hold a third of its rows under one poster. A shuffle join on
the poster would send all of them to one task, so the dimension side is
broadcast when its row count, checked at run time, is under a bound; beyond
the bound the fact rows are salted by a hash of their columns and the
dimension is replicated once per salt, which splits every hot key over
``salts`` tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.sources.files import new_run_folder, small_scans

# Dimension tables up to this many rows are broadcast to every task.
BROADCAST_ROWS = 500_000

# Rows that one task sorts or groups after a shuffle.
TASK_ROWS = 300_000

# Number of salts a hot key is split over when the dimension is too large to broadcast.
SALTS = 64


def materialize(df: DataFrame) -> DataFrame:
    """Store a reused intermediate table as Parquet in the shared workspace and cut its lineage."""
    path = new_run_folder(df.sparkSession, "stored")
    with small_scans(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt(df: DataFrame, rows: int, *columns: str) -> DataFrame:
    """``df``, of about ``rows`` rows, shuffled on ``columns`` into parts that a task can sort in memory."""
    return df.repartition(2 + rows // TASK_ROWS, *columns)


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS, known_rows: int | None = None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    ``known_rows`` is an upper bound on the rows already established (say, the
    count of the table ``df`` was derived from); without it ``df`` is counted,
    so it should be materialized first.
    """
    if known_rows is not None:
        return known_rows <= max_rows
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS, known_rows: int | None = None) -> DataFrame:
    """``df`` with a broadcast hint when its checked row count is under ``max_rows``."""
    return F.broadcast(df) if fits_broadcast(df, max_rows, known_rows) else df


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    condition: callable,
    how: str = "left",
    max_rows: int = BROADCAST_ROWS,
    salts: int = SALTS,
    fact_columns: Sequence[str] | None = None,
    dim_rows: int | None = None,
) -> DataFrame:
    """Join ``fact`` with ``dim`` on ``condition(fact, dim)`` without a hot-key shuffle.

    ``how`` is a join type that keeps fact rows on the left (inner, left,
    left_semi, left_anti). Under ``max_rows`` the dimension is broadcast;
    otherwise both sides are salted on the join. ``dim_rows`` is a known
    bound on the dimension's rows, which saves counting it.
    """
    if fits_broadcast(dim, max_rows, dim_rows):
        return fact.join(F.broadcast(dim), condition(fact, dim), how)
    cols = list(fact_columns or fact.columns)
    salted_fact = fact.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(salts)))
    salted_dim = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)).cast("array<long>")))
    cond: Column = condition(salted_fact, salted_dim) & (salted_fact["_salt"] == salted_dim["_salt"])
    joined = salted_fact.join(salted_dim, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined.drop("_salt")
    return joined.drop(salted_fact["_salt"]).drop(salted_dim["_salt"])
