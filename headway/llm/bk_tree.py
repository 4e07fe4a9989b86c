"""BK-trees over 64-bit fingerprints, many at a time in flat arrays.

A BK-tree keeps each fingerprint below a parent, on the edge numbered with
their Hamming distance. By the triangle inequality, all fingerprints within
``radius`` of a query at distance d from a node lie on the edges d - radius to
d + radius. A forest holds one tree for each group of fingerprints; building
and searching move all of its items one level at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FRONTIER = 1 << 17


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int64)


def _firsts(order_keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], order_keys[1:] != order_keys[:-1]]))


class Forest:
    """One tree for each run of equal ``groups``; the fingerprints of a group must be distinct."""

    def __init__(self, groups: np.ndarray, prints: np.ndarray):
        n = len(prints)
        self.prints = prints
        first = _firsts(groups) if n else np.zeros(0, np.int64)
        self.root = np.repeat(first, np.diff(np.append(first, n)))
        parent, edge = np.full(n, -1), np.zeros(n, np.int64)
        above, loose = self.root.copy(), np.setdiff1d(np.arange(n), first, assume_unique=True)
        while len(loose):
            step = distance(prints[loose], prints[above[loose]])
            branch = above[loose] * 65 + step
            order = np.argsort(branch, kind="stable")
            starts = _firsts(branch[order])
            heads = loose[order[starts]]  # the first item on each new edge becomes the child there
            parent[heads], edge[heads] = above[heads], step[order[starts]]
            sizes = np.diff(np.append(starts, len(order)))
            rest = np.ones(len(order), bool)
            rest[starts] = False
            moved = loose[order]
            above[moved[rest]] = np.repeat(heads, sizes)[rest]
            loose = moved[rest]
        # children of a node stand together, sorted by edge
        key = parent * 65 + edge
        self.children = np.argsort(key, kind="stable")
        self.keys = key[self.children]

    def near(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs (item, other item of its group) within ``radius`` bits, in blocks of bounded size."""
        work = [(np.arange(len(self.prints)), self.root.copy())]
        while work:
            query, node = work.pop()
            if len(query) > FRONTIER:
                half = len(query) // 2
                work += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            apart = distance(self.prints[query], self.prints[node])
            hit = (apart <= radius) & (query < node)
            if hit.any():
                yield query[hit], node[hit]
            begin = np.searchsorted(self.keys, node * 65 + np.maximum(apart - radius, 1))
            end = np.searchsorted(self.keys, node * 65 + np.minimum(apart + radius, 64), side="right")
            counts = end - begin
            total = int(counts.sum())
            if total:
                ends = np.cumsum(counts)
                at = np.repeat(begin - ends + counts, counts) + np.arange(total)
                work.append((np.repeat(query, counts), self.children[at]))


def merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Joins the sets of every pair (a, b); ``parent`` points each item at the smallest item of its set."""
    while True:
        ra, rb = parent[a], parent[b]
        apart = ra != rb
        if not apart.any():
            return parent
        np.minimum.at(parent, np.maximum(ra, rb)[apart], np.minimum(ra, rb)[apart])
        while True:
            up = parent[parent]
            if (up == parent).all():
                break
            parent = up


def linked(groups: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """For each item, the first item of its group that a chain of links within ``radius`` bits reaches."""
    parent = np.arange(len(prints))
    for a, b in Forest(groups, prints).near(radius):
        parent = merge(parent, a, b)
    return parent
