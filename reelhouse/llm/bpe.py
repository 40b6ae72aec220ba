"""Byte-level BPE through a sentencepiece model written from a rank file.

A rank file lists byte sequences with their merge ranks. Each becomes a piece whose
bytes are mapped to one character each, scored by its negative rank, so that
sentencepiece merges in rank order. Identity normalisation leaves the text as it is.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Splits a text into pre-tokens; merges never cross them.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# First character that stands for a byte; the 256 from it are all letters of one kind.
FIRST = 0x4E00
# Pre-tokens whose ids a worker keeps.
KEPT = 1 << 17
# Characters from which a pre-token is too long, and too rare, to keep.
LONG = 40
# Ids sent to the JVM at once.
SENT = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """The byte sequences of a rank file with their ranks. Tasks get them from the driver and need no such file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol buffer field."""

    def varint(n: int) -> bytes:
        out = b""
        while n > 127:
            out, n = out + bytes([n & 127 | 128]), n >> 7
        return out + bytes([n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + np.float32(value).tobytes()
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def _mapped(data: bytes) -> str:
    return "".join([chr(FIRST + b) for b in data])


def build_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece model in which a token's id is its place in rank order plus one."""
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    pieces = [_field(1, _field(1, _mapped(t).encode()) + _field(2, -float(r))) for t, r in sorted(ranks.items(), key=lambda x: x[1])]
    trainer = _field(2, _field(3, 2) + _field(4, len(ranks) + 1) + b"".join(_field(n, 0xFFFFFFFFFFFFFFFF) for n in (41, 42, 43)))
    normaliser = _field(3, _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0))
    return unknown + b"".join(pieces) + trainer + normaliser


class Codec:
    """Encodes texts to ids and decodes ids to bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {r: t for t, r in ranks.items()}
        self.order = np.array(sorted(ranks.values()), "<u4")
        self.split = regex.compile(PATTERN)
        self.kept: dict[str, bytes] = {}

    @cached_property
    def model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=build_model(self.ranks))

    def _learn(self, words: list[str]) -> None:
        """Keep the ids of pre-tokens, all merged in one call."""
        data = [w.encode() for w in words]
        characters = (np.frombuffer(b"".join(data), np.uint8).astype("<u2") + FIRST).tobytes().decode("utf-16-le")
        pieces, end = [], 0
        for d in data:
            pieces.append(characters[end : end + len(d)])
            end += len(d)
        for word, d, ids in zip(words, data, self.model.encode(pieces, num_threads=1)):
            whole = self.ranks.get(d)
            self.kept[word] = self.order[[i - 1 for i in ids]].tobytes() if whole is None else whole.to_bytes(4, "little")

    def encode(self, text: str) -> bytes:
        """The ids as little-endian 32-bit integers."""
        words = self.split.findall(text)
        new = set(words).difference(self.kept)
        if len(self.kept) + len(new) > KEPT:
            self.kept.clear()
            new = set(words)
        if new:
            self._learn(list(new))
        ids = b"".join(map(self.kept.__getitem__, words))
        for word in new:
            if len(word) > LONG:
                del self.kept[word]
        return ids

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(1)
def _codec(ranks: tuple) -> Codec:
    return Codec(dict(ranks))


def _coded(ranks: dict[bytes, int], given: str, made: tuple[str, ...]):
    """Fills the columns ``made``, ``ids`` and ``decoded``, from the second column, ``text`` or ``ids``."""
    items = tuple(ranks.items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(items)
        for batch in batches:
            start, size, rows = 0, 0, []
            for row, value in enumerate(batch.column(1)):
                value = value.as_py()
                ids = codec.encode(value or "") if given == "text" else value or b""
                rows.append({"ids": ids, "decoded": codec.decode(ids) if "decoded" in made else None})
                size += len(ids)
                if size >= 4 * SENT or row == batch.num_rows - 1:
                    columns = [pa.array([r[name] for r in rows], pa.binary()) for name in made]
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(rows)), *columns], names=["id", *made])
                    start, size, rows = row + 1, 0, []
        codec.kept.clear()  # the worker lives on and may run other tasks

    return run


def encode(docs: DataFrame, id_column: str, text_column: str, ranks: dict[bytes, int], decoded: bool = False) -> DataFrame:
    """Every document's ``id`` with its token ``ids``, packed as little-endian 32-bit integers.

    With ``decoded``, the bytes that the ids decode to are another column, for checks
    of the round trip in the same task. Special tokens in a text are ordinary text.
    Null and empty texts have no ids. Other columns are not read; an empty table gives
    an empty result.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    made = ("ids", "decoded") if decoded else ("ids",)
    columns = "".join(f", {name} binary" for name in made)
    return docs.mapInArrow(_coded(ranks, "text", made), f"id {docs.schema['id'].dataType.simpleString()}{columns}")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The ``id`` of each row of ``encoded(id, ids)`` with the ``decoded`` bytes; an id outside the vocabulary is an error."""
    kind = encoded.schema["id"].dataType.simpleString()
    return encoded.select("id", "ids").mapInArrow(_coded(ranks, "ids", ("decoded",)), f"id {kind}, decoded binary")
