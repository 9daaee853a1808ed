"""Find the pairs of sets that may be similar enough, with a tree of bitmap signatures.

A set's signature has a bit per hashed element. A node of the tree holds the OR of
its members' signatures and the range of their sizes. Two nodes are traversed
together; a pair of nodes is dropped as soon as the largest overlap that any of
their members could have is too small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

WORDS = 16  # 64-bit words per signature
FAN_OUT = 8
#: Pairs looked at together; bounds the memory of a traversal.
STEP = 1 << 14


def signature(elements: np.ndarray) -> np.ndarray:
    """Bitmap of a set of 64-bit hashes."""
    bits = np.zeros(64 * WORDS, np.uint8)
    bits[(elements >> np.uint64(20)) % np.uint64(64 * WORDS)] = 1
    return np.packbits(bits).view(np.uint64)


@dataclass
class Level:
    """The nodes of one height; at height 0 they are the sets themselves."""

    bits: np.ndarray
    low: np.ndarray
    high: np.ndarray
    #: Elements that share a bit with another one of their set, at most.
    hidden: np.ndarray
    #: Range of the groups that members are in; pairs of one group are not wanted.
    first: np.ndarray
    last: np.ndarray

    def parents(self) -> Level:
        starts = np.arange(0, len(self.low), FAN_OUT)
        return Level(
            np.bitwise_or.reduceat(self.bits, starts),
            np.minimum.reduceat(self.low, starts),
            np.maximum.reduceat(self.high, starts),
            np.maximum.reduceat(self.hidden, starts),
            np.minimum.reduceat(self.first, starts),
            np.maximum.reduceat(self.last, starts),
        )

    def possible(self, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether members of nodes ``a`` and ``b`` could reach a Jaccard similarity."""
        near = (100 * self.high[a] >= percent * self.low[b]) & (100 * self.high[b] >= percent * self.low[a])
        near &= (self.first[a] != self.last[b]) | (self.last[a] != self.first[b])
        a, b = a[near], b[near]
        overlap = np.bitwise_count(self.bits[a] & self.bits[b]).sum(axis=1, dtype=np.int64)
        overlap += np.minimum(self.hidden[a], self.hidden[b])
        # |x & y| >= t |x | y|  is the same as  (1 + t) |x & y| >= t (|x| + |y|)
        near[near] = (100 + percent) * overlap >= percent * (self.low[a] + self.low[b])
        return near


def leaves(bits: np.ndarray, sizes: np.ndarray, groups: np.ndarray) -> Level:
    """The lowest level: the sets themselves."""
    sizes = sizes.astype(np.int64)
    return Level(bits, sizes, sizes, sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64), groups, groups)


def possible_pairs(
    bits: np.ndarray, sizes: np.ndarray, percent: int, groups: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of the sets whose similarity may reach ``percent``, each pair once.

    Pairs within one of ``groups`` are left out. Sets of a large group lie side by
    side in the tree, so whole nodes of them are passed over.
    """
    if groups is None:
        groups = np.arange(len(sizes))
    _, group, members = np.unique(groups, return_inverse=True, return_counts=True)
    order = np.lexsort((sizes, np.where(members[group] > FAN_OUT, group + 1, 0)))
    levels = [leaves(bits[order], sizes[order], group[order])]
    while len(levels[-1].low) > 1:
        levels.append(levels[-1].parents())
    zero = np.zeros(1, np.int64)
    waiting = [(len(levels) - 1, zero, zero)]
    while waiting:
        height, a, b = waiting.pop()
        keep = levels[height].possible(a, b, percent)
        a, b = a[keep], b[keep]
        if height == 0:
            if len(a):
                yield order[a], order[b]
            continue
        child = np.arange(FAN_OUT)
        a, b = np.broadcast_arrays((a * FAN_OUT)[:, None, None] + child[:, None], (b * FAN_OUT)[:, None, None] + child)
        a, b = a.ravel(), b.ravel()
        below = len(levels[height - 1].low)
        # A set is not compared with itself; a node is, as its members differ.
        real = (a < below) & (b < below) & ((a < b) if height == 1 else (a <= b))
        a, b = a[real], b[real]
        waiting += [(height - 1, a[i : i + STEP], b[i : i + STEP]) for i in range(0, len(a), STEP)]
