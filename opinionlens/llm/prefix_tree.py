"""Jaccard join of sets in memory over a prefix tree.

Sets are ordered by hash and cut at fixed hashes into ``LEVELS`` parts. Sets that
begin with the same parts share a path, so their overlap with a probe is counted
once. Subtrees end where even full agreement of what remains could not suffice.
"""

from __future__ import annotations

import numpy as np

LEVELS = 8


def enough(common: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether 100 * intersection >= 80 * union, given the intersection and both sizes' sum."""
    return 9 * common >= 4 * sizes


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class PrefixTree:
    def __init__(self, elements: np.ndarray, bounds: np.ndarray):
        """``elements`` holds all sets, each sorted; set i is ``bounds[i] : bounds[i + 1]``."""
        n = len(bounds) - 1
        self.sizes = np.diff(bounds)
        distinct, self.codes = np.unique(elements, return_inverse=True)
        self.mark = np.zeros(len(distinct), dtype=np.int64)
        level = (elements >> np.uint64(61)).astype(np.int64)
        owner = np.repeat(np.arange(n), self.sizes)
        counts = np.bincount(owner * LEVELS + level, minlength=n * LEVELS).reshape(n, LEVELS)
        self.starts = bounds[:-1, None] + np.cumsum(counts, axis=1) - counts
        self.counts = counts
        self.left = self.sizes[:, None] - np.cumsum(counts, axis=1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((elements ^ np.uint64(0x5DEECE66D)) * np.uint64(0x9E3779B97F4A7C15))])
        self.bounds, self.levels = bounds, []
        node = np.zeros(n, dtype=np.uint64)
        for k in range(LEVELS):
            content = sums[self.starts[:, k] + counts[:, k]] - sums[self.starts[:, k]]
            _, first, found = np.unique(node * np.uint64(0xD1342543DE82EF95) + content + np.uint64(1), return_index=True,
                                        return_inverse=True)
            parent = self.levels[-1][1][first] if self.levels else np.zeros(len(first), np.int64)
            self.levels.append((first, found, parent))
            node = found.astype(np.uint64)

    def links(self, probe: int, targets: np.ndarray) -> np.ndarray:
        """Those of ``targets`` that are similar enough to the set ``probe``."""
        own = self.codes[self.bounds[probe] : self.bounds[probe + 1]]
        self.mark[own] = 1
        common = np.zeros(1, dtype=np.int64)
        sizes = self.sizes[probe] + self.sizes[targets]
        for k, (first, found, parent) in enumerate(self.levels):
            nodes = np.unique(found[targets])
            at = first[nodes]
            width = self.counts[at, k]
            seen = np.concatenate([[0], np.cumsum(self.mark[self.codes[_spans(self.starts[at, k], width)]])])
            ends = np.cumsum(width)
            shared = np.zeros(len(first), dtype=np.int64)
            shared[nodes] = common[parent[nodes]] + seen[ends] - seen[ends - width]
            common = shared
            reach = common[found[targets]] + np.minimum(self.left[targets, k], self.left[probe, k])
            keep = enough(reach, sizes)
            targets, sizes = targets[keep], sizes[keep]
            if not len(targets):
                break
        self.mark[own] = 0
        return targets


def linked_pairs(elements: np.ndarray, bounds: np.ndarray, side: np.ndarray) -> list[tuple[int, int]]:
    """Pairs that join the sets into the groups their links make.

    Compares all sets with each other or, if ``side`` holds both 0 and 1, those of
    side 0 with those of side 1. Sets already in one group are not compared again.
    """
    tree, n = PrefixTree(elements, bounds), len(bounds) - 1
    group, pairs, two = np.arange(n), [], side.min() != side.max()
    for probe in np.flatnonzero(side == 0) if two else range(n - 1):
        others = np.flatnonzero(side) if two else np.arange(probe + 1, n)
        others = others[group[others] != group[probe]]
        for other in tree.links(probe, others).tolist() if len(others) else ():
            if group[other] != group[probe]:
                pairs.append((int(probe), other))
                group[group == group[other]] = group[probe]
    return pairs
