"""Hard negatives against a plain search over all pairs. All vectors are made up for the tests."""

import math
import random

import pytest

from reelhouse.llm import negatives
from reelhouse.llm.negatives import hard_negatives

ROWS = "key long, kind int, v array<float>, id string, score int"


def plain_search(rows, k=5):
    usable = [
        (key, kind, [math.floor(256 * x) for x in v])
        for key, kind, v in rows
        if kind is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = set()
    for anchor, label, a in (r for r in usable if r[0] % 10 == 0):
        scored = sorted((-sum(x * y for x, y in zip(a, v)), key, kind) for key, kind, v in usable if key != anchor)
        for best, positive, _ in [r for r in scored if r[2] == label][:k]:
            near = [r for r in scored if r[2] != label and 80 * -best <= 100 * -r[0] <= 100 * -best][:k]
            out |= {(anchor, positive, rank, key, -best, -score) for rank, (score, key, _) in enumerate(near, 1)}
    return out


def vectors(n, seed):
    """Clusters of vectors with copies, halves for exact ties, vectors of zeros, and rows that take no part."""
    pick = random.Random(seed)
    centres = [[pick.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = []
    for key in range(n):
        centre = pick.choice(centres)
        v = [round((c + pick.gauss(0, 0.4)) * 2) / 2 for c in centre]
        rows.append((key, pick.randrange(3), [1.0, 0.5, 0.0, 0.0, -0.5, 0.5] if key % 4 == 0 else v))
    odd = [None, [], [0.0] * 6, [1.0, None], [1.0, math.nan], [math.inf] * 6, [2.0, 1.0]]
    return rows + [(n + k, 1, v) for k, v in enumerate(odd)] + [(n + 10, None, [1.0] * 6)]


@pytest.mark.parametrize("slice_rows", [8, 20_000])
def test_pairs_equal_those_of_the_plain_search(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(negatives, "SLICE", slice_rows)
    rows = vectors(200, slice_rows)
    df = spark.createDataFrame([(*r, "clash", 0) for r in rows], ROWS).repartition(3)
    found = hard_negatives(df, "key", "kind", "v", lambda key: key % 10 == 0).collect()
    assert len(found) == len(set(found)) > 0
    assert {tuple(r) for r in found} == plain_search(rows)


def test_no_rows_give_no_pairs(spark):
    assert hard_negatives(spark.createDataFrame([], ROWS), "key", "kind", "v", lambda key: key % 10 == 0).collect() == []
