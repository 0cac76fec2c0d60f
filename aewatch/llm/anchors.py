"""Sampled suffixes: positions that depend only on the bytes around them.

Of all suffixes of a text only those are indexed whose first ``PREFIX`` bytes have the
smallest hash in some stretch of ``LENGTH`` bytes. Every string of ``LENGTH`` bytes thus
holds an indexed suffix, at the same place wherever the string occurs.
"""

from __future__ import annotations

import numpy as np

LENGTH = 100
PREFIX = 40
REACH = LENGTH - PREFIX
# Bytes that are hashed at once; positions take 24 bits.
CHUNK_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_PLACE = np.uint64((1 << 24) - 1)
_VALUES = np.random.default_rng(100).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, size: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        known = np.full(max(size, CHUNK_BYTES), base, np.uint64)
        known[0] = 1
        known = _powers[base] = np.cumprod(known, dtype=np.uint64)
    return known[:size]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Hashes:
    """Hashes of any stretch of a byte array."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * _powers_of(_BASE, len(data)), out=self.sums[1:])
        self.undo = _powers_of(pow(_BASE, -1, 1 << 64), len(data) + 1)

    def of(self, start, end) -> np.ndarray:
        """Hash of ``data[start:end]`` for slices or arrays of positions."""
        return _mixed((self.sums[end] - self.sums[start]) * self.undo[start])


def anchor_positions(hashes: Hashes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(position, first, last) of the indexed suffixes of texts that end at ``ends``.

    The stretches of ``LENGTH`` bytes that start from ``first`` to ``last`` are
    those whose smallest hash is at ``position``.
    """
    size = len(hashes.sums) - 1
    none = np.zeros(0, np.int64)
    if size < LENGTH:
        return none, none, none
    count = size - PREFIX + 1
    at = np.arange(count, dtype=np.uint64)
    least = (hashes.of(slice(0, count), slice(PREFIX, size + 1)) & ~_PLACE) | at
    width, wanted = 1, REACH + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:len(least) - step], least[step:])
        width += step
    chosen = (least & _PLACE).astype(np.int64)
    inside = np.ones(len(chosen), bool)
    for end in ends[:-1]:
        inside[max(0, end - LENGTH + 1):end] = False
    start = np.flatnonzero(inside)
    chosen = chosen[start]
    new = np.flatnonzero(np.append(True, (chosen[1:] != chosen[:-1]) | (start[1:] != start[:-1] + 1)))
    if not len(chosen):
        return none, none, none
    return chosen[new], start[new], np.append(start[new[1:] - 1], start[-1])
