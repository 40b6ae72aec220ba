"""Exact duplicates among documents, found batch by batch against published snapshots.

A snapshot is immutable: one row per distinct text, and a static binary-fuse filter
per shard of digests. The distinct digests of a new batch are screened by the filters.
Only those that may be known join the snapshot; the batch's own duplicates are grouped
apart. Documents found equal by digest are then compared byte by byte.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.fuse_filter import build_filter, may_contain
from reelhouse.llm.storage import store

# Distinct digests per filter, about.
SHARD_KEYS = 1 << 19

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Snapshot(NamedTuple):
    """``groups(digest, shard, keep_id, size)`` and ``filters(shard, filter)`` over ``shards`` shards."""

    groups: DataFrame
    filters: DataFrame
    shards: int


def normalised(text: Column | str) -> Column:
    """Null as empty, and A-Z in lower case; all else stays."""
    return F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)


def _groups(digests: DataFrame, shards: int) -> DataFrame:
    shard = F.pmod(F.xxhash64("digest"), F.lit(shards)).alias("shard")
    return digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("size")).select("*", shard)


def _keys(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(x[:8] for x in table["digest"].to_pylist()), "<u8")


def _build(table: pa.Table) -> pa.Table:
    return pa.table({"shard": table["shard"][:1], "filter": pa.array([build_filter(np.unique(_keys(table)))], pa.binary())})


def publish_snapshot(digests: DataFrame, next_batch: int = 0) -> Snapshot:
    """Store the groups and filters of ``digests(doc_id, digest)``.

    A batch is screened shard by shard, so there are enough shards for a batch of
    ``next_batch`` rows too, however small the snapshot is.
    """
    shards = 1 + max(digests.count(), next_batch) // SHARD_KEYS
    groups = store(_groups(digests, shards), "snapshot")
    filters = groups.select("shard", "digest").groupBy("shard").applyInArrow(_build, "shard long, filter binary")
    return Snapshot(groups, store(filters, "filters"), shards)


def _screen(new: pa.Table, known: pa.Table) -> pa.Table:
    maybe = np.zeros(len(new), bool)
    for built in known["filter"].to_pylist():
        maybe |= may_contain(built, _keys(new))
    return new.append_column("maybe", pa.array(maybe))


def add_batch(digests: DataFrame, snapshot: Snapshot) -> DataFrame:
    """The groups, ``digest``, ``keep_id`` and ``size``, of a snapshot and a new batch together."""
    new = _groups(digests, snapshot.shards)
    screened = new.groupBy("shard").cogroup(snapshot.filters.groupBy("shard"))
    screened = store(screened.applyInArrow(_screen, "digest binary, keep_id long, size long, shard long, maybe boolean"), "screened")
    maybe = screened.where("maybe").select("digest", F.col("keep_id").alias("new_id"), F.col("size").alias("more"))
    joined = snapshot.groups.join(maybe, "digest", "full").select(
        "digest", F.greatest("keep_id", "new_id").alias("keep_id"), (F.coalesce("size", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("size")
    )
    return joined.union(screened.where("not maybe").select("digest", "keep_id", "size"))


def _checked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``rows`` again, after comparing each document's text with that of the one that stays."""
    texts = store(docs.select("doc_id", normalised("text").alias("text")).join(rows, "doc_id"), "copies")
    first = texts.where("doc_id = keep_id").select("keep_id", F.col("text").alias("kept_text"))
    differ = F.raise_error(F.lit("two different texts have the same SHA-256 digest")).cast("boolean")
    same = texts.join(first, "keep_id").where(F.when(F.col("text") == F.col("kept_text"), True).otherwise(differ))
    return same.select(*rows.columns)


def exact_duplicates(docs: DataFrame, id_column: str, text_column: str, arrived: Column | None = None) -> DataFrame:
    """Every document with the greatest id among those of equal text, which is the one that stays.

    Texts are equal when they are so with A-Z lower-cased; null counts as empty. Rows
    with ``arrived`` true are the new batch, the others the snapshot; the result does
    not depend on it. By default a hash of the id deals the documents in two. Ids are
    integers, one row each. Other columns are not read; an empty table gives an empty
    result. Different texts of equal SHA-256 stop the job.

    Returns ``doc_id``, ``digest``, ``keep_id`` and ``size``, the number of equal texts.
    """
    arrived = F.xxhash64(F.col(id_column).cast("long")) % 2 == 0 if arrived is None else arrived
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"), F.coalesce(arrived, F.lit(True)).alias("new"))
    digests = store(docs.select("doc_id", "new", F.unhex(F.sha2(normalised("text").cast("binary"), 256)).alias("digest")), "digests")
    batch = digests.where("new").drop("new")
    snapshot = publish_snapshot(digests.where("not new").drop("new"), batch.count())
    groups = add_batch(batch, snapshot)
    placed = store(digests.drop("new").join(groups, "digest").select("doc_id", "digest", "keep_id", "size"), "placed")
    return placed.where("size = 1").union(_checked(placed.where("size > 1"), docs))
