"""Count phrases of word ids within bounded memory.

A burst trie: shallow nodes follow the words of a phrase, and below them containers hold
the phrases with their counts. A container that grows too large bursts into a node with
smaller containers for the next word. When the whole trie is full, its largest subtrees
leave it as sorted runs, whose counts are added up later.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from linkrank.llm.words import mix

#: Children of a node: the next word's highest bits choose one.
FAN_BITS = 6
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

Run = tuple[np.ndarray, np.ndarray]


def phrase_hash(words: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of word ids; absent words at the end are 0."""
    out = np.zeros(len(words), dtype=np.uint64)
    for column in words.T:
        out = out * _FACTOR + column
    return mix(out)


def _summed(words: np.ndarray, counts: np.ndarray) -> Run:
    """Each phrase once, in order of its hash. Ones whose hashes collide stay apart."""
    hashes = phrase_hash(words)
    order = np.argsort(hashes, kind="stable")
    words, counts, hashes = words[order], counts[order], hashes[order]
    new = np.ones(len(words), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (words[1:] != words[:-1]).any(axis=1)
    starts = np.flatnonzero(new)
    return words[starts], np.add.reduceat(counts, starts) if len(starts) else counts


class _Container:
    """Phrases and counts as arrays; repeats are summed before it is measured."""

    def __init__(self, depth: int) -> None:
        self.depth, self.size = depth, 0
        self.words: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []

    def add(self, words: np.ndarray, counts: np.ndarray, burst: int) -> _Container | _Node:
        self.words.append(words)
        self.counts.append(counts)
        self.size += len(words)
        if self.size <= burst:
            return self
        (words, counts), = self.runs()
        self.words, self.counts, self.size = [words], [counts], len(words)
        if self.size <= burst // 2 or self.depth + 1 == words.shape[1]:
            return self
        return _Node(self.depth + 1).add(words, counts, burst)

    def runs(self) -> Iterator[Run]:
        yield _summed(np.concatenate(self.words), np.concatenate(self.counts))


class _Node:
    def __init__(self, depth: int) -> None:
        self.depth = depth
        self.children: dict[int, _Container | _Node] = {}

    @property
    def size(self) -> int:
        return sum(child.size for child in self.children.values())

    def add(self, words: np.ndarray, counts: np.ndarray, burst: int) -> _Node:
        slots = (words[:, self.depth] >> np.uint64(64 - FAN_BITS)).astype(np.int64)
        order = np.argsort(slots, kind="stable")
        bounds = np.searchsorted(slots[order], np.arange((1 << FAN_BITS) + 1))
        for slot in np.unique(slots).tolist():
            some = order[bounds[slot] : bounds[slot + 1]]
            child = self.children.get(slot) or _Container(self.depth)
            self.children[slot] = child.add(words[some], counts[some], burst)
        return self

    def runs(self) -> Iterator[Run]:
        for slot in sorted(self.children):
            yield from self.children[slot].runs()


class PhraseTrie:
    """Counts of phrases, each a row of unsigned word ids of one width.

    ``most``: phrases held at once. ``burst``: phrases in a container before it bursts.
    """

    def __init__(self, most: int = 1 << 21, burst: int = 1 << 17) -> None:
        self.most, self.burst, self.root = most, burst, _Node(0)
        self.waiting: list[np.ndarray] = []

    def add(self, words: np.ndarray) -> Iterator[Run]:
        """Count one more occurrence of each row; gives the runs that had to leave."""
        self.waiting.append(words)
        if sum(map(len, self.waiting)) >= self.most // 4:
            self._settle()
            while self.root.size > self.most:
                children = self.root.children
                yield from children.pop(max(children, key=lambda slot: children[slot].size)).runs()

    def _settle(self) -> None:
        if self.waiting:
            words = np.concatenate(self.waiting)
            self.waiting = []
            if len(words):
                self.root.add(*_summed(words, np.ones(len(words), dtype=np.int64)), self.burst)

    def rest(self) -> Iterator[Run]:
        """Everything still held."""
        self._settle()
        yield from self.root.runs()
        self.root = _Node(0)
