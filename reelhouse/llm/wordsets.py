"""Hashed words and word shingles of many texts at once, with NumPy over Arrow buffers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Bytes hashed in one go; longer texts are cut at white space.
PIECE = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUE = mix(_LOWER.astype(np.uint64) + np.uint64(1))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = {"up": _powers(_BASE, PIECE + 1), "down": _powers(_INVERSE, PIECE + 1)}


def _cuts(data: np.ndarray, ends: np.ndarray):
    """Slices of about PIECE bytes that break neither a word nor, unless it is longer, a text."""
    start, n = 0, len(data)
    while start < n:
        stop = min(start + PIECE, n)
        if stop < n:
            at = int(np.searchsorted(ends, stop, "right")) - 1
            if at >= 0 and ends[at] > start:
                stop = int(ends[at])
            else:
                spaces = np.flatnonzero(_SPACE[data[start:stop]])
                if len(spaces):
                    stop = start + int(spaces[-1]) + 1
                else:
                    limit = int(ends[at + 1])
                    later = np.flatnonzero(_SPACE[data[stop:limit]])
                    stop = stop + int(later[0]) + 1 if len(later) else limit
        yield start, stop
        start = stop


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets between them; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, A-Z lower-cased, in text order, and the offsets of each text's words.

    Words are runs of anything but ASCII white space. Null and empty texts have none.
    """
    data, offsets = buffers(texts)
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for a, b in _cuts(data, offsets[1:]):
        part = data[a:b]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = ~_SPACE[part]
        edge = offsets[np.searchsorted(offsets, a) : np.searchsorted(offsets, b)] - a
        begins = inside[1:-1] & ~inside[:-2]
        begins[edge] = inside[1:-1][edge]
        first = np.flatnonzero(begins)
        closes = inside[1:-1] & ~inside[2:]
        closes[edge[edge > 0] - 1] = inside[1:-1][edge[edge > 0] - 1]
        last = np.flatnonzero(closes) + 1
        for key, base in (("up", _BASE), ("down", _INVERSE)):
            if len(_POWERS[key]) <= len(part):
                _POWERS[key] = _powers(base, len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_VALUE[part] * _POWERS["up"][: len(part)], out=total[1:])
        hashes.append(mix((total[last] - total[first]) * _POWERS["down"][first] + (last - first).astype(np.uint64)))
        starts.append(first + a)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``size`` words.

    A text of fewer words has one shingle, the whole text; one without words has none.
    """
    hashes, at = words(texts)
    n = len(hashes)
    rolled = np.zeros(max(0, n - size + 1), np.uint64)
    for k in range(size):
        rolled = rolled * _BASE + hashes[k : k + len(rolled)]
    rolled = mix(rolled)
    out = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(rolled[a : b - size + 1]))
        elif b > a:
            whole = np.uint64(b - a)
            for h in hashes[a:b].tolist():
                whole = np.uint64((int(whole) * int(_BASE) + h) & 0xFFFFFFFFFFFFFFFF)
            out.append(mix(np.array([whole])))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
