"""Landed fetch logs reduced to the final response of each URL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_responses(log: DataFrame) -> DataFrame:
    """One row per URL: the attempt with the greatest number, with its status, body and fetch time.

    Rows equal in (url, attempt) are copies, so the greatest struct picks one
    of them; the aggregate is partial per task before the shuffle on url.
    """
    last = F.max(F.struct("attempt", "status", "body", "fetched_at")).alias("last")
    return log.groupBy("url").agg(last).select("url", "last.attempt", "last.status", "last.body", "last.fetched_at")


def tagged_latest(logs: dict[str, DataFrame]) -> DataFrame:
    """Final responses of several logs, each row tagged with its log's name as ``source_table``."""
    parts = [latest_responses(df).select(F.lit(name).alias("source_table"), "*") for name, df in logs.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def failed_responses(latest: DataFrame) -> DataFrame:
    """Final responses that are errors: no response at all, or a status other than 200."""
    return latest.where(F.col("status").isNull() | (F.col("status") != 200))
