"""Customer segments against the best grouping that exists. All rows are made up for the tests."""

import datetime as dt
import random
from decimal import Decimal
from itertools import product

import numpy as np
import pytest

from reelhouse import schemas
from reelhouse.operators import segments
from reelhouse.operators.segments import customer_segments


def purchase(cust, year, price):
    released = None if year is None else dt.date(year, 5, 1)
    return ("Film", released, "Ship", None if price is None else Decimal(price), None, None, dt.date(2021, 1, 1), cust, None)


def standardised(found):
    points = np.array([(r.avg_release_year, r.avg_price) for r in found])
    spread = points.std(axis=0)
    return (points - points.mean(axis=0)) / np.where(spread > 0, spread, 1)


def cost(points, groups):
    return sum(((points[groups == g] - points[groups == g].mean(axis=0)) ** 2).sum() for g in set(groups.tolist()))


@pytest.mark.parametrize("seed", range(2))
def test_cost_is_near_the_least_of_all_groupings(spark, seed):
    pick = random.Random(seed)
    rows = [purchase(c, pick.randrange(1970, 2020), pick.randrange(1, 90)) for c in range(9)]
    found = customer_segments(spark.createDataFrame(rows, schemas.WAREHOUSE), k=3).collect()
    points = standardised(found)
    least = min(cost(points, np.array(groups)) for groups in product(range(3), repeat=9))
    assert cost(points, np.array([r.segment for r in found])) <= 1.1 * least


@pytest.mark.parametrize("cells", [10, 20_000])
def test_known_groups_are_found_at_any_fineness(spark, monkeypatch, cells):
    monkeypatch.setattr(segments, "CELLS", cells)
    pick = random.Random(4)
    groups = [(1977, 10), (1977, 80), (2015, 10), (2015, 80), (1995, 45)]
    rows = []
    for cust in range(400):
        year, price = groups[cust % 5]
        rows += [purchase(cust, year + pick.randrange(-2, 3), price + pick.randrange(-3, 4)) for _ in range(pick.randrange(1, 4))]
    rows += [purchase(None, 1977, 1), purchase(900, None, 5), purchase(901, 1990, None)]
    found = customer_segments(spark.createDataFrame(rows, schemas.WAREHOUSE)).collect()
    assert sorted(r.cust_id for r in found) == list(range(400))
    assert len({(r.cust_id % 5, r.segment) for r in found}) == len({r.segment for r in found}) == 5


def test_few_and_no_customers(spark):
    same = [purchase(c, 1990, 5) for c in range(3)]
    assert {r.segment for r in customer_segments(spark.createDataFrame(same, schemas.WAREHOUSE)).collect()} == {1}
    assert customer_segments(spark.createDataFrame([], schemas.WAREHOUSE)).collect() == []
