"""Hard negatives: for an anchor and a similar item of its label, items of other labels almost as similar.

Similarities are inner products of integer vectors, so results are exact. The angles
between each row and a few reference directions are stored with it. By the triangle
inequality of angles they bound the angle between two rows, and with the norms their
score. Rows lie sorted by label and nearest reference in blocks, whose ranges of angles
and norms bound the scores of an anchor with the whole block:

1. The positives of an anchor are its best rows of the same label. A block whose upper
   bound is below the best ones found so far is skipped.
2. Each positive's score gives a window. Blocks of other labels whose bounds miss all
   windows of an anchor are skipped.

Only what is left is scored. Anchors are a stated query set: they are broadcast in slices
of bounded size, and each slice is compared with all rows where these lie. A task sends
the best few rows per anchor, so neither a frequent label nor repeated vectors gather
anywhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.storage import store

# Anchors broadcast at once, reference directions, and rows whose angles are bounded together.
SLICE = 20_000
DIRECTIONS = 12
BLOCK = 128

# Sampled rows among which the reference directions are chosen.
SAMPLED = 2_000

# Radians and relative score by which bounds are widened, far more than rounding can amount to.
_LOOSE = 1e-6

_ROWS = "id long, label int, vector array<double>, norm double, near int, angles array<double>"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists as the rows of a matrix; components that a shorter list lacks are 0."""
    at = column.offsets.to_numpy()
    flat = column.values.to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = np.diff(at)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = flat[at[0] : at[-1]]
    return out


def _angles(vectors: np.ndarray, norms: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angles to the unit vectors; a vector of zeros counts as at a right angle to all."""
    cosine = vectors @ directions.T / np.where(norms > 0, norms, 1)[:, None]
    return np.arccos(np.clip(cosine, -1, 1))


def _directions(sample: np.ndarray) -> np.ndarray:
    """Unit vectors of sampled rows that lie far apart."""
    norms = np.linalg.norm(sample, axis=1)
    unit = sample[norms > 0] / norms[norms > 0, None]
    if not len(unit):
        return np.eye(1, max(1, sample.shape[1]))
    chosen, closest = [0], unit @ unit[0]
    while len(chosen) < min(DIRECTIONS, len(unit)):
        chosen.append(int(closest.argmin()))
        closest = np.maximum(closest, unit @ unit[chosen[-1]])
    return unit[chosen]


def _measure(width: int, directions: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch["vector"], width)
            norms = np.linalg.norm(vectors, axis=1)
            angles = _angles(vectors, norms, directions)

            def lists(x):
                return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(x.ravel()))

            columns = [batch["id"], batch["label"], lists(vectors), pa.array(norms)]
            columns += [pa.array(angles.argmin(axis=1).astype(np.int32)), lists(angles)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "label", "vector", "norm", "near", "angles"])

    return run


class _Anchors:
    """Rows of one slice as matrices."""

    def __init__(self, rows: list):
        self.id = np.array([r["id"] for r in rows], np.int64)
        self.label = np.array([r["label"] for r in rows], np.int64)
        self.vector = np.array([r["vector"] for r in rows], np.float64)
        self.norm = np.array([r["norm"] for r in rows], np.float64)
        self.angles = np.array([r["angles"] for r in rows], np.float64)

    def bounds(self, who: np.ndarray, angles: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest score that the anchors can have with rows of these angles and norms."""
        own, low, high = self.angles[who], angles.min(axis=0), angles.max(axis=0)
        least = np.clip(np.maximum(low - own, own - high).max(axis=1) - _LOOSE, 0, np.pi)
        most = np.minimum(own + high, 2 * np.pi - own - low).min(axis=1) + _LOOSE
        top, bottom = np.cos(least), np.cos(np.clip(most, 0, np.pi))
        spread = self.norm[who] * norms.max() * (1 + _LOOSE)
        short = self.norm[who] * norms.min() * (1 - _LOOSE)
        return (
            np.where(bottom > 0, short, spread) * bottom - _LOOSE * (1 + spread),
            np.where(top > 0, spread, short) * top + _LOOSE * (1 + spread),
        )


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors: in floating point while every sum stays below 2 ** 53."""
    peak = np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * rows.shape[1]
    if peak < 1 << 53:
        return (anchors @ rows.T).astype(np.int64)
    if peak >= 1 << 63:
        raise OverflowError("the components are too large for scores of 64 bits")
    return anchors.astype(np.int64) @ rows.astype(np.int64).T


def _blocks(batch: pa.RecordBatch):
    """Rows of one label and nearest reference, in ascending order of their ids."""
    label, near = batch["label"].to_numpy(), batch["near"].to_numpy()
    ids = batch["id"].to_numpy()
    norms = batch["norm"].to_numpy()
    vectors = batch["vector"].flatten().to_numpy().reshape(len(ids), -1)
    angles = batch["angles"].flatten().to_numpy().reshape(len(ids), -1)
    order = np.lexsort((angles[np.arange(len(ids)), near], near, label))
    new = (np.diff(label[order], prepend=-1) != 0) | (np.diff(near[order], prepend=-1) != 0)
    new[0] = True
    cuts = [*np.flatnonzero(new).tolist(), len(ids)]
    for start, stop in zip(cuts[:-1], cuts[1:]):
        for at in range(start, stop, BLOCK):
            some = np.sort(order[at : min(at + BLOCK, stop)])
            some = some[np.argsort(ids[some], kind="stable")]
            yield label[some[0]], ids[some], vectors[some], angles[some], norms[some]


class _Best:
    """The first ``k`` rows per place, by descending score, then ascending id."""

    def __init__(self, places: int, k: int):
        self.k = k
        self.score = np.full((places, k), np.iinfo(np.int64).min)
        self.id = np.full((places, k), np.iinfo(np.int64).max)

    def offer(self, place: np.ndarray, score: np.ndarray, ids: np.ndarray, valid: np.ndarray) -> None:
        """Take in the valid scores of rows ``ids`` for the places, one line of ``score`` each."""
        some = valid & (score >= self.score[place, -1:])
        hit = some.any(axis=1)
        if not hit.any():
            return
        place, some = place[hit], some[hit]
        score = np.where(some, score[hit], np.iinfo(np.int64).min)
        key = np.where(some, ids, np.iinfo(np.int64).max)
        score = np.concatenate([self.score[place], score], axis=1)
        key = np.concatenate([self.id[place], key], axis=1)
        order = np.lexsort((key, -(score + 1)), axis=1)[:, : self.k]
        self.score[place] = np.take_along_axis(score, order, axis=1)
        self.id[place] = np.take_along_axis(key, order, axis=1)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        place, column = np.nonzero(self.id != np.iinfo(np.int64).max)
        return place, self.id[place, column], self.score[place, column]


def _positives(shared, k: int):
    """Per anchor, the best rows of its own label in the task's rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = shared.value
        best = _Best(len(anchors.id), k)
        for batch in (b for b in batches if b.num_rows):
            for label, ids, vectors, angles, norms in _blocks(batch):
                who = np.flatnonzero(anchors.label == label)
                if len(who):
                    who = who[anchors.bounds(who, angles, norms)[1] >= best.score[who, -1]]
                if len(who):
                    best.offer(who, _scores(anchors.vector[who], vectors), ids, anchors.id[who, None] != ids)
        place, ids, score = best.found()
        yield pa.RecordBatch.from_arrays([pa.array(anchors.id[place]), pa.array(ids), pa.array(score)], names=["anchor_id", "id", "score"])

    return run


def _negatives(shared, k: int, percent: int):
    """Per anchor and positive, the best rows of other labels whose scores lie in the positive's window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, place, positive, score = shared.value
        low = -(-percent * score // 100)  # the least whole score of at least ``percent`` of the positive's
        best = _Best(len(place), k)
        for batch in (b for b in batches if b.num_rows):
            for label, ids, vectors, angles, norms in _blocks(batch):
                least, most = anchors.bounds(np.arange(len(anchors.id)), angles, norms)
                floor = np.maximum(low, best.score[:, -1])
                asked = np.flatnonzero((anchors.label[place] != label) & (low <= score) & (most[place] >= floor) & (least[place] <= score))
                if not len(asked):
                    continue
                who, back = np.unique(place[asked], return_inverse=True)
                found = _scores(anchors.vector[who], vectors)[back]
                best.offer(asked, found, ids, (found >= low[asked, None]) & (found <= score[asked, None]))
        at, ids, found = best.found()
        columns = [anchors.id[place[at]], positive[at], score[at], ids, found]
        names = ["anchor_id", "positive_id", "positive_score", "id", "score"]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    return run


def _first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The first ``k`` rows per key over all tasks, numbered from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame,
    id_column: str,
    label_column: str,
    vector_column: str,
    is_anchor: Callable[[Column], Column],
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    scale: int = 256,
) -> DataFrame:
    """The best rows of other labels that score from ``percent`` of a positive's score up to all of it.

    ``is_anchor`` gives the condition on the id that picks the anchors. A component x
    counts as the whole number floor(``scale`` * x), and a score is the inner product. An
    anchor's positives are its best ``positives`` other rows of the same label. Better means
    a higher score, then a smaller id.

    Rows with a null label, a null vector, or a null or non-finite component take no part.
    Components that a shorter vector lacks count as 0. Ids are integers, one row each;
    repeated vectors are rows of their own. Other columns are not read. An empty table, or
    one without anchors, gives an empty result. Scores beyond 64 bits fail.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.
    """
    spark = rows.sparkSession
    whole = F.transform(F.col(vector_column).cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col(label_column).isNotNull() & F.col(vector_column).isNotNull() & finite)
    usable = usable.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("int").alias("label"), whole.alias("vector"))
    n, width = usable.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    width = max(1, width)
    sample = usable.where(F.pmod(F.xxhash64("id"), F.lit(max(1, n // SAMPLED))) == 0).select("vector").limit(2 * SAMPLED).collect()
    known = np.array([list(r["vector"]) + [0.0] * (width - len(r["vector"])) for r in sample]).reshape(-1, width)
    measured = usable.mapInArrow(_measure(width, _directions(known)), _ROWS)
    nearest = F.get("angles", "near")
    measured = store(measured.repartitionByRange("label", "near", nearest, "id").sortWithinPartitions("label", "near", nearest), "angles")

    asked = measured.where(is_anchor(F.col("id")))
    slices = -(-asked.count() // SLICE)
    out = []
    for part in range(slices):
        anchors = _Anchors(asked.where(F.pmod(F.xxhash64("id"), F.lit(slices)) == part).collect())
        shared = spark.sparkContext.broadcast(anchors)
        found = measured.mapInArrow(_positives(shared, positives), "anchor_id long, id long, score long")
        chosen = _first(found, ["anchor_id"], positives).collect()
        at = {key: k for k, key in enumerate(anchors.id.tolist())}
        place, positive, score = (np.array(x, np.int64) for x in ([at[r[0]] for r in chosen], [r[1] for r in chosen], [r[2] for r in chosen]))
        windows = spark.sparkContext.broadcast((anchors, place, positive, score))
        found = measured.mapInArrow(
            _negatives(windows, negatives, percent), "anchor_id long, positive_id long, positive_score long, id long, score long"
        )
        out.append(store(_first(found, ["anchor_id", "positive_id", "positive_score"], negatives), "negatives"))
    schema = "anchor_id long, positive_id long, positive_score long, id long, score long, rank int"
    return reduce(DataFrame.union, out, spark.createDataFrame([], schema)).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
