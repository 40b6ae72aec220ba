"""Links between similar sets of one unit of work, found with a tree of signatures."""

from __future__ import annotations

import numpy as np

FANOUT = 8
# Widest signature in bits; sets over more common tokens fold theirs and are compared exactly.
WIDTH = 1 << 15
# Bytes of signatures compared at once.
CHUNK = 1 << 24


class _Level:
    """Nodes over consecutive sets: OR-combined bitmaps, size ranges and the least surplus of folded tokens."""

    def __init__(self, bits, low, high, surplus, spans):
        self.bits, self.low, self.high, self.surplus, self.spans = bits, low, high, surplus, spans

    def above(self) -> _Level:
        at = np.arange(0, len(self.low), FANOUT)
        return _Level(
            np.bitwise_or.reduceat(self.bits, at, axis=0),
            np.minimum.reduceat(self.low, at),
            np.maximum.reduceat(self.high, at),
            np.maximum.reduceat(self.surplus, at),
            self.spans[at],
        )


def _bitmaps(owner, token, n, width):
    out = np.zeros((n, width // 64), np.uint64)
    rows = max(1, CHUNK // width)
    for a in range(0, n, rows):
        lo, hi = np.searchsorted(owner, [a, a + rows])
        flat = np.zeros((min(rows, n - a), width), bool)
        flat[owner[lo:hi] - a, token[lo:hi]] = True
        out[a : a + rows] = np.packbits(flat, axis=1).view(np.uint64)
    return out


def link_sets(sets: list[np.ndarray], percent: int, probes: np.ndarray | None = None) -> np.ndarray:
    """A group number per set; sets of one group are joined by a chain of similar pairs.

    Two sets are similar when their intersection is at least ``percent`` of their
    union; empty sets are similar to none. ``probes`` marks sets compared with all others; pairs without one are
    then left out. A signature has one bit per token that two or more sets hold, so
    no node pair is left that can't hold enough common tokens, and pairs already
    joined by other links are skipped: a group of near copies costs no pair each.
    """
    n = len(sets)
    group = np.arange(n)
    sizes = np.array([len(s) for s in sets], np.int64)
    token = np.concatenate(sets) if n else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(n), sizes)
    _, token, seen = np.unique(token, return_inverse=True, return_counts=True)
    common = seen[token] > 1
    if not common.any():
        return group
    number = np.cumsum(seen > 1) - 1
    owner, token = owner[common], number[token[common]]
    exact = number[-1] + 1 <= WIDTH
    width = int(min(WIDTH, -(-(number[-1] + 1) // 64) * 64))

    # Similar sets come next to each other: by their least common token, then by size.
    least = np.full(n, number[-1] + 1)
    np.minimum.at(least, owner, token)
    order = np.lexsort((sizes, least))
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    owner = place[owner]
    by = np.argsort(owner, kind="stable")
    owner, token, sizes = owner[by], token[by], sizes[order]
    asked = None if probes is None else np.asarray(probes, bool)[order]
    bits = _bitmaps(owner, token % width, n, width)
    surplus = np.bincount(owner, minlength=n) - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    levels = [_Level(bits, sizes, sizes, surplus, np.arange(n))]
    while len(levels[-1].low) > FANOUT:
        levels.append(levels[-1].above())
    first = np.searchsorted(owner, np.arange(n + 1))

    def root(x):
        while group[x] != x:
            group[x] = group[group[x]]
            x = group[x]
        return x

    def flatten():
        while (up := group[group])[0] >= 0 and (up != group).any():
            group[:] = up

    def similar(i, j):
        """Of pairs of sets, those that are similar."""
        shared = np.bitwise_count(bits[i] & bits[j]).sum(axis=1, dtype=np.int64) + np.minimum(surplus[i], surplus[j])
        ok = (shared > 0) & ((100 + percent) * shared >= percent * (sizes[i] + sizes[j]))
        if asked is not None:
            ok &= asked[i] | asked[j]
        if exact:
            return i[ok], j[ok]
        keep = []
        for a, b in zip(i[ok].tolist(), j[ok].tolist()):
            if root(a) != root(b):
                both = np.intersect1d(token[first[a] : first[a + 1]], token[first[b] : first[b + 1]], assume_unique=True)
                if (100 + percent) * len(both) >= percent * (sizes[a] + sizes[b]):
                    keep.append((a, b))
                    group[root(b)] = root(a)
        return np.array(keep, np.int64).reshape(-1, 2).T

    def join(i, j):
        i, j = similar(i, j)
        for a, b in zip(i.tolist(), j.tolist()):
            if (x := root(a)) != (y := root(b)):
                group[max(x, y)] = min(x, y)
        if len(i):
            flatten()
        return len(i)

    rows = max(64, CHUNK // (width // 8))
    for a in range(0, n - 1, rows):  # neighbours first, and all against one: most near copies are joined by these
        i = np.arange(a, min(a + rows, n - 1))
        join(i, i + 1)
        join(np.zeros_like(i), i + 1)

    top = len(levels) - 1
    i, j = np.triu_indices(len(levels[top].low))
    stack = [(top, i, j)]
    while stack:
        at, i, j = stack.pop()
        if len(i) > rows:
            stack.append((at, i[rows:], j[rows:]))
            i, j = i[:rows], j[:rows]
        level = levels[at]
        lo = np.minimum.reduceat(group, level.spans)
        hi = np.maximum.reduceat(group, level.spans)
        apart = (lo[i] != hi[i]) | (lo[j] != hi[j]) | (lo[i] != lo[j])
        i, j = i[apart], j[apart]
        if not len(i):
            continue
        if at == 0:
            join(i, j)
            continue
        shared = np.bitwise_count(level.bits[i] & level.bits[j]).sum(axis=1, dtype=np.int64)
        shared += np.minimum(level.surplus[i], level.surplus[j])
        able = (100 + percent) * shared >= percent * (level.low[i] + level.low[j])
        able &= (100 * level.high[i] >= percent * level.low[j]) & (100 * level.high[j] >= percent * level.low[i])
        i, j = i[able], j[able]
        step = np.arange(FANOUT)
        x = np.repeat(i[:, None] * FANOUT + step, FANOUT, axis=1).ravel()
        y = np.tile(j[:, None] * FANOUT + step, FANOUT).ravel()
        below = len(levels[at - 1].low)
        ok = (x < below) & (y < below) & ((x < y) if at == 1 else (x <= y))
        stack.append((at - 1, x[ok], y[ok]))
    flatten()
    result = np.empty(n, np.int64)
    result[order] = order[group]
    return result
