"""Intermediate tables of one run, kept as Parquet in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.sources.files import new_run_folder


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once and read it back, so that later steps neither recompute it nor depend on an executor."""
    folder = new_run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def text_bytes(docs: DataFrame, column: str) -> int:
    """Bytes of text in a column, from which shard counts are derived; 0 for an empty table."""
    return docs.agg(F.sum(F.octet_length(column))).first()[0] or 0
