"""Core of circulant MinHash: shingle sets of texts and their signatures."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa

from salesyard.llm.words import SPACED, hash_column, mix

COORDINATES = 256
UNIVERSE_BITS = 20


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes. A text with fewer
    words than `size` has one shingle of all its words, or none without words."""
    words, at = hash_column(column, SPACED)
    factor = np.uint64(0x9E3779B97F4A7C15)
    total = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        total = total * factor + words[i : i + len(total)]
    total, sets = mix(total), []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(total[a : b - size + 1]))
        else:
            whole = np.zeros(1 if b > a else 0, np.uint64)
            for word in words[a:b]:
                whole = whole * factor + word
            sets.append(mix(whole + np.uint64(b - a)))
    return sets


class CirculantMinHash:
    """All coordinates of a signature from two permutations.

    The first permutation spreads shingles over a ring of 2 ** UNIVERSE_BITS places; the
    second numbers the places. Coordinate k is the least number that the set's places get
    when the second permutation is shifted by k places.
    """

    def __init__(self, seed: int = 1):
        ring = np.random.default_rng(seed).permutation(1 << UNIVERSE_BITS).astype(np.int32)
        self.shifted = np.lib.stride_tricks.sliding_window_view(np.append(ring, ring[: COORDINATES - 1]), COORDINATES)
        self.seed = np.uint64(2 * seed + 1)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        places = (mix(shingles * self.seed) >> np.uint64(64 - UNIVERSE_BITS)).astype(np.int64)
        least = np.full(COORDINATES, 1 << UNIVERSE_BITS, np.int32)
        for i in range(0, len(places), 1024):
            np.minimum(least, self.shifted[places[i : i + 1024]].min(axis=0), out=least)
        return least

    def bands(self, signature: np.ndarray, rows: int) -> np.ndarray:
        """One hash for each run of `rows` coordinates."""
        count = COORDINATES // rows
        runs = signature[: count * rows].reshape(count, rows).astype(np.uint64)
        total = np.arange(count, dtype=np.uint64)
        for column in runs.T:
            total = mix(total * np.uint64(0x9E3779B97F4A7C15) + column)
        return total.view(np.int64)


def rows_per_band(similarity: float, most_missed: float = 1e-4) -> int:
    """The longest bands with which at most that share of pairs at this similarity agree
    in no band."""
    fits = [r for r in range(1, 17) if (1 - similarity**r) ** (COORDINATES // r) <= most_missed]
    return max(fits, default=1)


def link_sets(sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Links that connect all sets which Jaccard similarities of at least `similarity`
    connect. A set that was reached is not compared with the ones reached before."""
    sizes = np.array([len(x) for x in sets])
    ends = np.cumsum(sizes)
    values, items = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(values), bool)
    open_items, open_owner = items, np.repeat(np.arange(len(sets)), sizes)
    waiting, queue, links = np.ones(len(sets), bool), [], []
    n_open = n_waiting = len(sets)
    while n_waiting or queue:
        if not queue:
            queue.append(int(waiting.argmax()))
            waiting[queue[0]] = False
            n_waiting -= 1
        if 2 * n_waiting < n_open:
            left = waiting[open_owner]
            open_items, open_owner, n_open = open_items[left], open_owner[left], n_waiting
        one = queue.pop()
        own = items[ends[one] - sizes[one] : ends[one]]
        marked[own] = True
        shared = np.bincount(open_owner, marked[open_items], len(sets))
        marked[own] = False
        near = np.flatnonzero(waiting & (shared >= similarity * (sizes + sizes[one] - shared) - 1e-9)).tolist()
        links += [(one, x) for x in near]
        waiting[near] = False
        n_waiting -= len(near)
        queue += near
    return links
