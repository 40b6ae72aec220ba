"""Language identification by the nearest of several centroids per language.

A text is a vector of byte trigrams of its letters, hashed to ``SLOTS`` places,
weighted by TF-IDF and normalised. Each language has up to ``CENTROIDS`` centroids,
found by clustering a sample of its texts by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.storage import store
from reelhouse.llm.wordsets import buffers

SLOTS = 4096
CENTROIDS = 4
# Texts per language that its centroids are clustered from, about; document frequencies come from all texts.
SAMPLE = 500
# A text is rejected below this share of the similarity that nearly all sampled texts reach.
REJECT = 0.5
UNKNOWN = "und"

# Texts turned into vectors at once.
_ROWS = 256
_LETTER = np.zeros(256, np.uint32)
_LETTER[65:91] = _LETTER[97:123] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray
    centroids: np.ndarray
    reach: np.ndarray


def _counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Trigram counts of the texts, ``_ROWS`` at a time."""
    for at in range(0, len(texts), _ROWS):
        data, offsets = buffers(texts.slice(at, _ROWS))
        out = np.zeros((len(offsets) - 1, SLOTS), np.float32)
        for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            for start in range(a, b, 1 << 20):
                x = _LETTER[data[start : min(b, start + (1 << 20) + 2)]]
                gram = (x[:-2] * np.uint32(961) + x[1:-1]) * np.uint32(31) + x[2:]
                gram = (gram[x[1:-1] > 0] * np.uint32(2654435761)) >> np.uint32(20)
                out[row] += np.bincount(gram, minlength=SLOTS)
        yield out


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    x = np.log1p(counts) * weights
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, n = np.zeros(SLOTS, np.int64), 0
    for batch in batches:
        for counts in _counts(batch.column(0)):
            total += (counts > 0).sum(axis=0)
            n += len(counts)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(SLOTS + 1)), pa.array(np.append(total, n))], names=["slot", "n"])


def _cluster(weights: np.ndarray):
    def run(table: pa.Table) -> pa.Table:
        order = np.argsort(table["place"].to_numpy(), kind="stable")
        texts = table["text"].combine_chunks().take(pa.array(order))
        x = np.concatenate([_vectors(c, weights) for c in _counts(texts)])
        x = x[np.linalg.norm(x, axis=1) > 0]
        if not len(x):
            x = np.zeros((1, SLOTS), np.float32)
        centres = x[:1]
        while len(centres) < min(CENTROIDS, len(x)):  # the text farthest from those chosen
            centres = np.concatenate([centres, x[[(x @ centres.T).max(axis=1).argmin()]]])
        for _ in range(10):
            nearest = (x @ centres.T).argmax(axis=1)
            sums = np.stack([x[nearest == k].sum(axis=0) if (nearest == k).any() else c for k, c in enumerate(centres)])
            centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        best = x @ centres.T
        reach = [float(np.quantile(best[best.argmax(axis=1) == k, k], 0.02)) if (best.argmax(axis=1) == k).any() else 0.0 for k in range(len(centres))]
        language = [table["lang"][0].as_py()] * len(centres)
        return pa.table({"lang": language, "centroid": pa.array([c.astype("<f4").tobytes() for c in centres], pa.binary()), "reach": reach})

    return run


def fit_languages(texts: DataFrame, text_column: str, language_column: str) -> LanguageModel:
    """Learn from labelled texts; rows without text or language are left out.

    Document frequencies count every row. Centroids come from about ``SAMPLE`` distinct
    texts per language, or all if there are fewer, chosen by a hash of the text, so that
    equal tables give equal models.
    """
    rows = texts.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).dropna()
    found = rows.select("text").mapInArrow(_frequencies, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    totals = {r.slot: r.n for r in found.collect()}
    seen = np.array([totals.get(k, 0) for k in range(SLOTS)], np.float64)
    weights = np.log((1 + totals.get(SLOTS, 0)) / (1 + seen)).astype(np.float32) + np.float32(0.1)

    rows = rows.withColumn("place", F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30))
    # Copies share a hash and count once, in the share and in the sample, or a group of them could be the whole sample.
    distinct = rows.select("lang", "place").distinct()
    shares = distinct.groupBy("lang").agg(F.least(F.lit(1.0), SAMPLE / F.count("*")).alias("share"))
    sample = rows.join(F.broadcast(shares), "lang").where("place < share")
    sample = store(sample.select("lang", "place", "text").dropDuplicates(["lang", "place"]), "sample")
    centroids = sample.groupBy("lang").applyInArrow(_cluster(weights), "lang string, centroid binary, reach double")
    centroids = centroids.orderBy("lang", "centroid").collect()
    return LanguageModel(
        [r.lang for r in centroids],
        weights,
        np.array([np.frombuffer(r.centroid, "<f4") for r in centroids]).reshape(-1, SLOTS),
        np.array([r.reach for r in centroids]),
    )


def _nearest(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, best, score = batch.column(1), [], []
            for counts in _counts(texts):
                near = _vectors(counts, model.weights) @ model.centroids.T
                best.append(near.argmax(axis=1))
                score.append(near.max(axis=1))
            if not best:
                continue
            best, score = np.concatenate(best), np.clip(np.concatenate(score).astype(float), 0, 1)
            written = np.array([any(map(str.isalpha, t.as_py() or "")) for t in texts])
            names = [model.languages[k] if ok else UNKNOWN for k, ok in zip(best, written)]
            far = ~written | (score < REJECT * model.reach[best])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names), pa.array(np.where(written, score, 0.0)), pa.array(far)],
                names=["id", "lang", "score", "rejected"],
            )

    return run


def identify_languages(docs: DataFrame, id_column: str, text_column: str, model: LanguageModel) -> DataFrame:
    """Every document's ``id`` with the nearest language, the cosine as ``score``, and whether it is too far.

    Texts that are null or hold no letter are ``und`` with score 0, and so are all texts if
    the model was given nothing to learn from. ``rejected`` marks
    them and texts unlike any learned language; callers decide what to do with those.
    Other columns are not read; an empty table gives an empty result.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    if not model.languages:
        return docs.select("id", F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(_nearest(model), f"id {kind}, lang string, score double, rejected boolean")


def held_out(id_column: str, folds: int, fold: int) -> Column:
    """True for the rows of one fold, by the CRC-32 of the id as text."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == fold
