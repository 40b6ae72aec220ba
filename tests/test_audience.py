"""Similar posters and suggestions against plain versions, with buyers who have very many posters."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelhouse.operators.audience import baskets_of, customer_recommendations, related_posters, similar_posters

SALES = "poster_content string, cust_id long"


def sales():
    """Made-up sales: customers 0 to 2 have many posters, 3 has the same as 2, the others have a few."""
    pick = random.Random(5)
    names = [f"p{i}" for i in range(120)]
    owned = {0: names[:80], 1: names[50:110], 2: names[30:75], 3: names[30:75]}
    owned |= {c: pick.sample(names, pick.choice((1, 1, 2, 3, 9))) for c in range(4, 90)}
    return [(p, c) for c, posters in owned.items() for p in posters] + [("p1", None), (None, 5), ("p1", 0)]


def plain_lists(rows):
    buyers = defaultdict(set)
    for p, c in rows:
        if p is not None and c is not None:
            buyers[p].add(c)
    lists = {p: [(len(b & o) / len(b | o), len(b & o), q) for q, o in buyers.items() if q != p and b & o] for p, b in buyers.items()}
    return buyers, lists


@pytest.mark.parametrize("k", [1, 10])
def test_reports_equal_the_plain_ones(spark, k):
    rows = sales()
    dw = spark.createDataFrame(rows, SALES)
    buyers, lists = plain_lists(rows)
    expected = {(p, i + 1, q, n, s) for p, x in lists.items() for i, (s, n, q) in enumerate(sorted(x, key=lambda e: (-e[0], -e[1], e[2]))[:k])}
    assert sorted(map(tuple, related_posters(dw, k).collect())) == sorted(expected)

    expected = []
    for c in set().union(*buyers.values()):
        best = {}
        for p in (p for p, b in buyers.items() if c in b):
            for s, _, q in lists[p]:
                if c not in buyers[q]:
                    best[q] = min(best.get(q, (0, "")), (-s, p))
        first = sorted(best, key=lambda q: (best[q][0], -len(buyers[q]), q))[:k]
        expected += [(c, i + 1, q, -best[q][0], best[q][1]) for i, q in enumerate(first)]
    assert sorted(map(tuple, customer_recommendations(dw, k).collect())) == sorted(expected)


def test_pairs_do_not_grow_with_the_square_of_one_basket(spark):
    rows = [(f"p{i}", c) for i in range(400) for c in (0, 1 + i // 2)]
    pairs = similar_posters(*baskets_of(spark.createDataFrame(rows, SALES)), F.lit(10), 10)
    assert pairs.count() < 400 * 12
