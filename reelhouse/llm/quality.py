"""A text quality classifier: kernel ridge regression on document statistics, calibrated to probabilities.

Random Fourier features approximate a Gaussian kernel over the statistics. Each
partition sums its part of the normal equations, so fitting reads the rows once and
the driver solves a system of fixed size. Isotonic regression on the scores' histogram
turns them into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.wordsets import buffers, words

STATISTICS = (
    "log_bytes", "log_words", "word_bytes", "distinct_words", "repeated_next", "top_word",
    "upper", "digits", "space", "lines", "sentence_marks", "exclamation", "bars", "symbols", "other_marks", "beyond_ascii",
)
FEATURES = 256
RIDGE = 1e-3
BINS = 1000
# Partitions that the sums of all others are brought to before the driver adds them.
SUMS = 32
# Rows whose words or features a task holds at once.
SLICE = 500

_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\f\v", b"\n", b".,;:?'\"()-", b"!", b"|", b"#$%&*@^~=<>{}[]\\+_", b"/`")
_CLASS = np.zeros(256, np.int64)
for _k, _members in enumerate(_CLASSES):
    _CLASS[list(_members)] = _k + 1
_CLASS[128:] = len(_CLASSES) + 1


class QualityModel(NamedTuple):
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    edges: np.ndarray
    chances: np.ndarray


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, SLICE) for batch in batches for at in range(0, batch.num_rows, SLICE))


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of ``STATISTICS`` per text; all are 0 for null and empty texts."""
    parts = [_statistics(texts.slice(at, SLICE)) for at in range(0, len(texts), SLICE)]
    return np.concatenate([np.zeros((0, len(STATISTICS))), *parts])


def _statistics(texts: pa.Array) -> np.ndarray:
    data, offsets = buffers(texts)
    hashes, at = words(texts)
    out = np.zeros((len(texts), len(STATISTICS)))
    for row in np.flatnonzero(np.diff(offsets)).tolist():
        size = offsets[row + 1] - offsets[row]
        shares = np.bincount(_CLASS[data[offsets[row] : offsets[row + 1]]], minlength=len(_CLASSES) + 2)[1:] / size
        own = hashes[at[row] : at[row + 1]]
        n = max(1, len(own))
        _, times = np.unique(own, return_counts=True)
        again = np.count_nonzero(own[1:] == own[:-1])
        out[row, :6] = np.log1p(size), np.log1p(n), np.log1p(size / n), len(times) / n, again / n, times.max(initial=0) / n
        out[row, 6:] = np.sqrt(shares)
    return out


def text_statistics(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Every document's ``id`` with the array of its ``STATISTICS``.

    A null text counts as empty, whose statistics are defined too. Other columns are not
    read; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = statistics(batch.column(1))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["id", "statistics"])

    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, statistics array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))


def _features(x: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    rng = np.random.default_rng(7)
    directions = rng.normal(size=(len(STATISTICS), FEATURES)) / np.sqrt(len(STATISTICS))
    shifts = rng.uniform(0, 2 * np.pi, FEATURES)
    z = np.cos((x - mean) / spread @ directions + shifts) * np.sqrt(2 / FEATURES)
    return np.hstack([z, np.ones((len(x), 1))])


def _summed(rows: DataFrame, part, length: int) -> np.ndarray:
    """The sum over all rows of ``part(statistics, labels)``, an array of ``length``, added up on the way to the driver."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length)
        for batch in _slices(batches):
            total += part(_matrix(batch.column(0)), batch.column(1).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length)
        for batch in batches:
            for x in batch.column(0):
                total += np.frombuffer(x.as_py())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

    found = rows.select("statistics", "label").mapInArrow(sums, "total binary").repartition(SUMS).mapInArrow(again, "total binary")
    return sum((np.frombuffer(r.total) for r in found.toLocalIterator()), np.zeros(length))


def _isotonic(good: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The non-decreasing rates closest to good / n, by pooling neighbours that are out of order."""
    blocks: list[list[float]] = []
    for g, k in zip(good, n):
        blocks.append([g, k, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            g, k, width = blocks.pop()
            blocks[-1] = [blocks[-1][0] + g, blocks[-1][1] + k, blocks[-1][2] + width]
    return np.concatenate([np.full(width, g / k) for g, k, width in blocks])


def fit_quality(rows: DataFrame) -> QualityModel:
    """Learn from ``rows(statistics, label)``, all of them; rows without a label are left out.

    With nothing to learn from, the model is undecided: it gives every text a chance of 0.5.
    """
    rows = rows.select("statistics", F.col("label").cast("double").alias("label")).dropna()
    m, d = len(STATISTICS), FEATURES + 1
    total = _summed(rows, lambda x, y: np.concatenate([[len(x)], x.sum(axis=0), (x * x).sum(axis=0)]), 2 * m + 1)
    if not total[0]:
        return QualityModel(np.zeros(m), np.ones(m), np.zeros(d), np.zeros(1), np.full(1, 0.5))
    mean = total[1 : m + 1] / total[0]
    spread = np.sqrt(np.maximum(total[m + 1 :] / total[0] - mean**2, 1e-6))

    def equations(x, y):
        z = _features(x, mean, spread)
        return np.concatenate([(z.T @ z).ravel(), z.T @ y])

    total = _summed(rows, equations, d * d + d)
    gram = total[: d * d].reshape(d, d)
    weights = np.linalg.solve(gram + RIDGE * max(1.0, gram[-1, -1]) / FEATURES * np.eye(d), total[d * d :])

    def histogram(x, y):
        place = np.clip((_features(x, mean, spread) @ weights + 0.5) / 2 * BINS, 0, BINS - 1).astype(int)
        return np.concatenate([np.bincount(place, minlength=BINS), np.bincount(place, y, minlength=BINS)])

    total = _summed(rows, histogram, 2 * BINS)
    used = np.flatnonzero(total[:BINS])
    return QualityModel(mean, spread, weights, (used + 0.5) / BINS * 2 - 0.5, _isotonic(total[BINS:][used], total[:BINS][used]))


def score_quality(rows: DataFrame, model: QualityModel) -> DataFrame:
    """Every row of ``rows(id, statistics)`` with the ``score``, the chance from 0 to 1 that its label is 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            raw = _features(_matrix(batch.column(1)), model.mean, model.spread) @ model.weights
            score = np.interp(raw, model.edges, model.chances)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], names=["id", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.select("id", "statistics").mapInArrow(run, f"id {kind}, score double")
