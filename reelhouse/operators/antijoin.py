"""Anti joins with the NULL rules of SQL ``NOT IN``.

In ``(a, b, c) NOT IN (SELECT ...)`` a NULL is a wildcard: a right row blocks
a left row unless some column is non-NULL on both sides and differs. Spark
runs a multi-column ``NOT IN`` as a nested-loop join against the whole right
side, which does not scale. Here both sides are split by which key columns
are NULL (at most 2^k patterns, found with one small aggregate each). For a
pair of patterns the comparison reduces to an ordinary equi anti join on the
columns non-NULL in both; when no column is left, any right row of that
pattern blocks the whole left group. The bulk, rows without NULLs, takes one
equi anti join on all key columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.joins import materialize


def null_pattern(keys: Sequence[str]) -> Column:
    """A bit mask of which key columns are NULL (bit i for keys[i])."""
    return reduce(
        lambda acc, ik: acc + F.when(F.col(ik[1]).isNull(), F.lit(1 << ik[0])).otherwise(F.lit(0)),
        enumerate(keys),
        F.lit(0),
    )


def has_pattern(keys: Sequence[str], pattern: int) -> Column:
    """True for rows whose NULL pattern is ``pattern``, as IS NULL / IS NOT NULL per key.

    Written per column rather than as a comparison of :func:`null_pattern`, so
    the predicates reach the Parquet scan, where row groups without NULLs in a
    column are skipped for the patterns that need one.
    """
    return reduce(
        lambda acc, ik: acc & (F.col(ik[1]).isNull() if (pattern >> ik[0]) & 1 else F.col(ik[1]).isNotNull()),
        enumerate(keys),
        F.lit(True),
    )


def patterns_present(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """The NULL patterns occurring in ``df``: a bounded aggregate of at most 2^len(keys) rows."""
    return sorted(r[0] for r in df.select(null_pattern(keys).alias("p")).distinct().collect())


def null_aware_anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key tuple is ``NOT IN`` the key tuples of ``right``.

    Repeated left rows are kept; an empty right side blocks nothing. The right side is read
    once, for its distinct keys; these are stored, and every blocker table comes from them.
    """
    keys = list(keys)
    right = materialize(right.select(*keys).distinct())
    # Both sides' patterns in one bounded aggregate (at most 2 * 2^len(keys) rows).
    found = (
        left.select(F.lit(0).alias("side"), null_pattern(keys).alias("p"))
        .unionByName(right.select(F.lit(1).alias("side"), null_pattern(keys).alias("p")))
        .distinct()
        .collect()
    )
    left_patterns = sorted(r["p"] for r in found if r["side"] == 0)
    right_patterns = sorted(r["p"] for r in found if r["side"] == 1)
    blockers: dict[tuple[int, tuple[str, ...]], DataFrame] = {}
    parts = []
    for lp in left_patterns:
        part = left.where(has_pattern(keys, lp))
        blocked = False
        for rp in right_patterns:
            cols = tuple(k for i, k in enumerate(keys) if not (lp >> i) & 1 and not (rp >> i) & 1)
            if not cols:
                blocked = True
                break
            # One blocker table per (pattern, columns): branches that share it share its shuffle.
            # Adaptive execution broadcasts a blocker table when its measured size is
            # small (partial keys such as film and poster usually are) and otherwise
            # keeps the sort-merge join, splitting partitions that a hot key inflates.
            if (rp, cols) not in blockers:
                blocking = right.where(has_pattern(keys, rp)).select(*cols)
                whole = len(cols) + rp.bit_count() == len(keys)  # nothing but NULLs was left out
                blockers[(rp, cols)] = blocking if whole else blocking.distinct()
            part = part.join(blockers[(rp, cols)], list(cols), "left_anti")
        if not blocked:
            parts.append(part.select(*left.columns))
    if not parts:
        return left.where(F.lit(False))
    return reduce(DataFrame.unionByName, parts)


def null_aware_not_in(left: DataFrame, right: DataFrame, column: str) -> DataFrame:
    """Rows of ``left`` whose ``column`` is ``NOT IN`` ``right``'s ``column``, SQL NULL rules included.

    A NULL on the left is returned only when the right side is empty; a NULL
    on the right makes every comparison unknown, so nothing is returned.
    """
    return null_aware_anti_join(left, right, [column])
