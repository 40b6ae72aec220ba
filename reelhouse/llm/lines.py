"""Removal of lines that many documents share.

Documents are dealt over buckets, and the distinct lines of a bucket over shards by hash,
with the number of the bucket's documents that hold them. Each shard holds a minimal perfect
hash over its lines that recur, which leads to compact arrays: a fingerprint, the
number of documents, and the document that keeps the line. The buckets
probe these arrays with their distinct lines, so no table of lines is joined.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.llm.storage import text_bytes
from reelhouse.llm.wordsets import mix

# Text per bucket of documents, and text whose lines go to one shard, in bytes.
BUCKET_BYTES = 12 << 20
SHARD_BYTES = 48 << 20

BLANK = "\t\n\v\f\r "

_KEY = np.dtype([("a", "<u8"), ("b", "<u8")])
_LINE = np.dtype([("a", "<u8"), ("b", "<u8"), ("n", "<i8"), ("keeper", "<i8")])


class LineIndex:
    """A minimal perfect hash from line keys to their places in the arrays."""

    def __init__(self, lines: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.fingerprint = np.zeros(len(lines), np.uint64)
        self.count = np.zeros(len(lines), np.int64)
        self.keeper = np.zeros(len(lines), np.int64)
        placed = 0
        while len(lines):
            at = self._slot(lines, len(self.levels), 2 * len(lines))
            taken = np.bincount(at, minlength=2 * len(lines)) == 1
            rank = placed - 1 + np.cumsum(taken)
            self.levels.append((taken, rank))
            alone = taken[at]
            place = rank[at[alone]]
            self.fingerprint[place], self.count[place], self.keeper[place] = (lines[alone][k] for k in ("a", "n", "keeper"))
            placed += len(place)
            lines = lines[~alone]

    @staticmethod
    def _slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys["a"] * np.uint64(2 * level + 1) + keys["b"]) % np.uint64(size)).astype(np.int64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, -1 for those that aren't indexed."""
        out = np.full(len(keys), -1)
        open_ = np.arange(len(keys))
        for level, (taken, rank) in enumerate(self.levels):
            at = self._slot(keys[open_], level, len(taken))
            out[open_[taken[at]]] = rank[at[taken[at]]]
            open_ = open_[~taken[at]]
        known = out >= 0
        known[known] = self.fingerprint[out[known]] == keys["a"][known]
        return np.where(known, out, -1)


def _digest(line: str, least: int) -> bytes | None:
    """The key of a line, None for those too short to count."""
    line = line.strip(BLANK)
    return blake2b(line.encode().lower(), digest_size=16).digest() if len(line) >= least else None


def _summed(lines: np.ndarray) -> np.ndarray:
    """One entry per key: counts added up, the greatest keeper."""
    if not len(lines):
        return lines
    lines = lines[np.lexsort((lines["b"], lines["a"]))]
    first = np.flatnonzero(np.append(True, (lines["a"][1:] != lines["a"][:-1]) | (lines["b"][1:] != lines["b"][:-1])))
    out = lines[first]
    out["n"] = np.add.reduceat(lines["n"], first)
    out["keeper"] = np.maximum.reduceat(lines["keeper"], first)
    return out


def _emit(least: int, shards: int):
    """One entry per distinct line of a bucket, so that a line of very many documents is sent once per bucket."""

    def run(table: pa.Table) -> pa.Table:
        digests, docs = [], []
        for doc, text in zip(table["doc_id"].to_pylist(), table["text"]):
            keys = {k for line in (text.as_py() or "").split("\n") if (k := _digest(line, least))}
            digests.extend(keys)
            docs.extend([doc] * len(keys))
        lines = np.zeros(len(docs), _LINE)
        keys = np.frombuffer(b"".join(digests), _KEY)
        lines["a"], lines["b"], lines["n"], lines["keeper"] = keys["a"], keys["b"], 1, docs
        lines = _summed(lines)
        shard = lines["b"] % np.uint64(shards)
        found = np.unique(shard)
        columns = {
            "shard": pa.array(found.astype(np.int64), pa.int64()),
            "bucket": pa.array([table["bucket"][0].as_py()] * len(found), pa.int64()),
            "lines": pa.array([lines[shard == s].tobytes() for s in found], pa.binary()),
        }
        return pa.table(columns)

    return run


def _probe(min_docs: int):
    """Index a shard's recurring lines and look up the lines of every bucket."""

    def run(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, _LINE) for x in table["lines"].to_pylist()]
        lines = _summed(np.concatenate(parts))
        index = LineIndex(lines[lines["n"] >= min_docs])
        buckets, found = [], []
        for bucket, part in zip(table["bucket"].to_pylist(), parts):
            place = index.places(part)
            part = part[place >= 0].copy()
            part["n"], part["keeper"] = index.count[place[place >= 0]], index.keeper[place[place >= 0]]
            if len(part):
                buckets.append(bucket)
                found.append(part.tobytes())
        return pa.table({"bucket": pa.array(buckets, pa.int64()), "lines": pa.array(found, pa.binary())})

    return run


def _rewrite(least: int):
    def run(docs: pa.Table, found: pa.Table) -> pa.Table:
        keeper = {}
        for part in found["lines"].to_pylist():
            lines = np.frombuffer(part, _LINE)
            keys = np.stack([lines["a"], lines["b"]], axis=1).tobytes()
            keeper.update((keys[16 * k : 16 * k + 16], doc) for k, doc in enumerate(lines["keeper"].tolist()))
        texts, before, dropped = [], [], []
        for doc, text in zip(docs["doc_id"].to_pylist(), docs["text"]):
            lines = (text.as_py() or "").split("\n")
            kept = [x for x in lines if keeper.get(_digest(x, least), doc) == doc]
            texts.append("\n".join(kept))
            before.append(len(lines))
            dropped.append(len(lines) - len(kept))
        counts = {"n_lines": pa.array(before, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())}
        return pa.table({"document": docs["document"], "text": pa.array(texts, pa.string()), **counts})

    return run


def drop_shared_lines(docs: DataFrame, id_column: str, text_column: str, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Texts without the lines that ``min_docs`` documents or more hold, but for one copy of each.

    Lines are compared without ASCII white space at their ends and with A-Z
    lower-cased; those of fewer than ``min_chars`` characters then always stay. The
    document with the greatest id keeps its lines. A null or empty text is one empty
    line. Ids are integers, one row each. An empty table gives an empty result.

    Returns ``document``, a struct of all columns but the text, ``text``, ``n_lines``
    before dropping, and ``n_dropped``.
    """
    size = text_bytes(docs, text_column)
    bucket = F.pmod(F.xxhash64(F.col(id_column).cast("long")), F.lit(1 + size // BUCKET_BYTES)).alias("bucket")
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_column]).alias("document")
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), bucket, F.col(text_column).alias("text"), rest)
    # All columns, as below, so that both steps read the same shuffled documents.
    lines = docs.groupBy("bucket").applyInArrow(
        _emit(min_chars, 1 + size // SHARD_BYTES), "shard long, bucket long, lines binary"
    )
    found = lines.groupBy("shard").applyInArrow(_probe(min_docs), "bucket long, lines binary")
    schema = T.StructType([docs.schema["document"], T.StructField("text", T.StringType())])
    schema = schema.add("n_lines", "long").add("n_dropped", "long")
    return docs.groupBy("bucket").cogroup(found.groupBy("bucket")).applyInArrow(_rewrite(min_chars), schema)
