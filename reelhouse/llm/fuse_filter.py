"""Static binary-fuse filters: set membership in about nine bits a key, with no false negatives."""

from __future__ import annotations

import struct

import numpy as np

from reelhouse.llm.wordsets import mix


def _positions(keys: np.ndarray, seed: int, length: int, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Three places in consecutive segments for each key, and its fingerprint."""
    h = mix(keys + np.uint64(seed))
    first = ((h >> np.uint64(32)) * np.uint64(blocks * length) >> np.uint64(32)).astype(np.int64)
    mask = length - 1
    second = (first + length) ^ ((h >> np.uint64(18)).astype(np.int64) & mask)
    third = (first + 2 * length) ^ (h.astype(np.int64) & mask)
    return np.stack([first, second, third]), (h ^ (h >> np.uint64(32))).astype(np.uint8)


def build_filter(keys: np.ndarray) -> bytes:
    """A filter over distinct 64-bit keys."""
    n = len(keys)
    length = 1 << max(2, int(np.log(max(n, 2)) / np.log(3.33) + 2.25))
    room = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 2)))
    blocks = max(1, -(-int(room) // length) - 2)
    for seed in range(1, 1000):
        at, mark = _positions(keys, seed, length, blocks)
        cells = (blocks + 2) * length
        count = np.bincount(at.ravel(), minlength=cells)
        total = np.zeros(cells, np.int64)
        for row in at:
            np.add.at(total, row, np.arange(n))
        peeled = []
        cell = np.flatnonzero(count == 1)
        while len(cell):  # keys alone in a cell come off; those left may then be alone
            key, one = np.unique(total[cell], return_index=True)
            peeled.append((key, cell[one]))
            places = at[:, key]
            np.subtract.at(count, places, 1)
            np.subtract.at(total, places, np.broadcast_to(key, places.shape))
            cell = np.unique(places)
            cell = cell[count[cell] == 1]
        if sum(len(key) for key, _ in peeled) == n:
            marks = np.zeros(cells, np.uint8)
            for key, cell in reversed(peeled):
                marks[cell] = mark[key] ^ np.bitwise_xor.reduce(marks[at[:, key]], axis=0)
            return struct.pack("<qqqq", n, seed, length, blocks) + marks.tobytes()
        if seed % 10 == 0:
            blocks += 1
    raise ValueError("the keys are not distinct")


def may_contain(built: bytes, keys: np.ndarray) -> np.ndarray:
    """False for keys that are surely not in the filter; true for all of its keys and about one in 256 others."""
    n, seed, length, blocks = struct.unpack_from("<qqqq", built)
    at, mark = _positions(keys, seed, length, blocks)
    marks = np.frombuffer(built, np.uint8, offset=32)
    return (np.bitwise_xor.reduce(marks[at], axis=0) == mark) & (n > 0)
