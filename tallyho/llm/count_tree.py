"""A packed tree over group counts that finds sets with a large common part.

A set's hashes are dealt into groups and counted. Two sets cannot share more
than the sum over all groups of the smaller count, and the same holds for the
largest counts below two nodes, so whole nodes are ruled out at once.

Pairs that the tree leaves are tested with many more groups, of which only
whether the count is odd is kept: every group that is odd in one set alone has
an element that the other set lacks. Large sets would fill these groups evenly,
so they have about one group per element besides.
"""

from __future__ import annotations

import numpy as np

GROUPS = 64
LEAF = 32
FINE_GROUPS = 2048
PAIRS = 1 << 14


def group_counts(hashes: np.ndarray) -> np.ndarray:
    return np.bincount((hashes % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS).astype(np.uint32)


def odd_groups(hashes: np.ndarray, groups: int = FINE_GROUPS) -> np.ndarray:
    """One bit per fine group, set where its count is odd, as 32-bit numbers."""
    fine = np.bincount((hashes // np.uint64(GROUPS) % np.uint64(groups)).astype(np.int64), minlength=groups)
    return np.packbits((fine & 1).astype(np.uint8)).view("<u4")


def odd_groups_of_large(hashes: np.ndarray) -> np.ndarray:
    """The same for as many groups as the set has elements, rounded up to a power of two; nothing for small sets."""
    if len(hashes) <= FINE_GROUPS:
        return np.zeros(0, "<u4")
    return odd_groups(hashes, 1 << (len(hashes) - 1).bit_length())


def may_share(a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether the odd groups of each pair of rows allow the similarity."""
    differ = np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)
    return may_reach((sizes_a + sizes_b - differ) // 2, sizes_a, sizes_b, percent)


def large_may_share(a: np.ndarray, b: np.ndarray, size_a: int, size_b: int, percent: int) -> bool:
    """``may_share`` for two sets by ``odd_groups_of_large``; true where one of them has none."""
    if not len(a) or not len(b):
        return True
    while len(a) != len(b):
        a, b = (a, b) if len(a) > len(b) else (b, a)
        # Half as many groups: each is the union of one from either half.
        a = a[: len(a) // 2] ^ a[len(a) // 2 :]
    return bool(may_share(a[None], b[None], size_a, size_b, percent)[0])


def may_reach(shared: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether ``shared`` common elements make sets of sizes a and b similar enough."""
    return 100 * shared >= percent * (a + b - shared)


class CountTree:
    """Points packed by size into leaves, each with the largest counts and the smallest size in it."""

    def __init__(self, counts: np.ndarray) -> None:
        sizes = counts.sum(axis=1, dtype=np.int64)
        self.order = np.lexsort((counts.argmax(axis=1), sizes))
        self.points, self.sizes = counts[self.order].astype(np.int64), sizes[self.order]
        starts = np.arange(0, len(sizes), LEAF)
        self.bounds = np.append(starts, len(sizes))
        self.boxes = np.maximum.reduceat(self.points, starts, axis=0)
        self.least = self.sizes[starts]

    def pairs(self, other: CountTree, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of all points here and there whose counts allow the similarity."""
        here, there = [], []
        for k, box in enumerate(self.boxes):
            reach = may_reach(np.minimum(box, other.boxes).sum(axis=1), self.least[k], other.least, percent)
            mine = slice(self.bounds[k], self.bounds[k + 1])
            for leaf in np.flatnonzero(reach):
                its = slice(other.bounds[leaf], other.bounds[leaf + 1])
                shared = np.minimum(self.points[mine, None], other.points[None, its]).sum(axis=2)
                i, j = np.nonzero(may_reach(shared, self.sizes[mine, None], other.sizes[None, its], percent))
                here.append(self.order[mine][i])
                there.append(other.order[its][j])
        none = [np.zeros(0, np.int64)]
        return np.concatenate(here or none), np.concatenate(there or none)
