"""Groups of customers by the age of the films and the price of the posters they buy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.joins import materialize

# Cells that summarise all customers for the choice of first centres, and tries of that choice.
CELLS = 20_000
TRIES = 24

# Centres that move less than this, in standard deviations, have settled.
SETTLED = 1e-3


def customer_means(warehouse: DataFrame) -> DataFrame:
    """Per customer, the mean release year and price over their rows that have both."""
    usable = warehouse.where(F.col("cust_id").isNotNull() & F.col("date_filmed").isNotNull() & F.col("price").isNotNull())
    return usable.groupBy("cust_id").agg(
        F.avg(F.year("date_filmed")).alias("avg_release_year"), F.avg(F.col("price").cast("double")).alias("avg_price")
    )


def _summary(points: DataFrame) -> np.ndarray:
    """Weight and mean of each cell of a grid over (x, y), as fine as ``CELLS`` cells allow."""
    width = 1 / 64
    while True:
        cells = points.groupBy(F.floor(F.col("x") / width), F.floor(F.col("y") / width))
        found = cells.agg(F.count("*").alias("n"), F.avg("x").alias("cx"), F.avg("y").alias("cy")).select("n", "cx", "cy")
        rows = found.limit(CELLS + 1).collect()
        if len(rows) <= CELLS:
            return np.array([tuple(r) for r in rows], float).reshape(-1, 3)
        width *= 2


def _first_centres(cells: np.ndarray, k: int) -> np.ndarray:
    """The best centres that several seeded tries find for the weighted cells."""
    weight, at = cells[:, 0], cells[:, 1:]
    rng = np.random.default_rng(0)
    best, least = at[:1], np.inf
    for _ in range(TRIES):
        centres = at[[rng.choice(len(at), p=weight / weight.sum())]]
        while len(centres) < k:
            far = ((at[:, None] - centres) ** 2).sum(axis=2).min(axis=1) * weight
            if far.sum() == 0:
                break
            centres = np.append(centres, at[[rng.choice(len(at), p=far / far.sum())]], axis=0)
        for _ in range(100):
            own = ((at[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            total = np.maximum(np.bincount(own, weight, len(centres)), 1e-300)
            moved = np.stack([np.bincount(own, weight * x, len(centres)) / total for x in at.T], axis=1)
            moved = np.where(np.bincount(own, minlength=len(centres))[:, None] > 0, moved, centres)
            still = np.abs(moved - centres).max() < SETTLED / 10
            centres = moved
            if still:
                break
        cost = (((at[:, None] - centres) ** 2).sum(axis=2).min(axis=1) * weight).sum()
        if cost < least:
            best, least = centres, cost
    return best


def _nearest(centres: np.ndarray) -> Column:
    """The number, from 1, of the centre nearest to (x, y)."""
    distance = [
        F.struct(((F.col("x") - float(a)) ** 2 + (F.col("y") - float(b)) ** 2).alias("d"), F.lit(n).alias("n"))
        for n, (a, b) in enumerate(centres, 1)
    ]
    return F.array_min(F.array(*distance))["n"]


def customer_segments(warehouse: DataFrame, k: int = 5) -> DataFrame:
    """Each customer with their mean release year, mean price and segment, a number from 1 to ``k``.

    Both means are standardised over all customers, and the segments keep the squared
    distances to their centres small. A summary of bounded size gives first centres, the
    best of several tries; these are then moved to the means of their customers, over all
    customers, until they settle. Fewer different customers than ``k`` give fewer
    segments. Segment numbers carry no meaning.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    means = materialize(customer_means(warehouse))
    both = ("avg_release_year", "avg_price")
    facts = means.agg(*[f(c) for c in both for f in (F.avg, F.stddev_pop)]).first()
    if facts[0] is None:
        return means.withColumn("segment", F.lit(1))
    points = means
    for name, column, centre, spread in zip("xy", both, facts[::2], facts[1::2]):
        points = points.withColumn(name, (F.col(column) - centre) / spread if spread else F.lit(0.0))
    centres = _first_centres(_summary(points), k)
    for _ in range(100):
        found = points.groupBy(_nearest(centres).alias("n")).agg(F.avg("x"), F.avg("y")).collect()
        moved = centres.copy()
        for n, x, y in found:
            moved[n - 1] = x, y
        still = np.abs(moved - centres).max() < SETTLED
        centres = moved
        if still:
            break
    return points.select("cust_id", *both, _nearest(centres).alias("segment"))
