"""Words and word n-grams of many texts at once, as 64-bit hashes.

A word is a run of characters other than the six ASCII white-space characters.
Everything works on the UTF-8 bytes of a whole Arrow batch with numpy, so the
cost is a few nanoseconds per byte instead of a Python call per word.

Equal words always have equal hashes. Different ones collide with a chance of
about 2**-55 per pair, which is far below one expected collision between two
documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WHITE_SPACE = b" \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(WHITE_SPACE)] = False
_LETTERS = np.random.default_rng(20240229).integers(0, 2**64, 256, dtype=np.uint64)
_LOWER = _LETTERS.copy()
_LOWER[ord("A") : ord("Z") + 1] = _LETTERS[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C13  # odd, so that powers have inverses modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)

#: Bytes of text hashed at a time; bounds the scratch arrays to about 40 times this.
CHUNK_BYTES = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Tables:
    """Powers of the base and of its inverse, grown to the longest chunk seen."""

    up = _powers(_BASE, 1 << 16)
    down = _powers(_INVERSE, 1 << 16)

    @classmethod
    def grow(cls, n: int) -> None:
        if len(cls.up) < n:
            size = 1 << (n - 1).bit_length()
            cls.up, cls.down = _powers(_BASE, size), _powers(_INVERSE, size)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base, and of its inverse."""
    _Tables.grow(n)
    return _Tables.up[:n], _Tables.down[:n]


def _hash_bytes(joined: bytes, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """(word hashes, word start positions) of one run of bytes."""
    data = np.frombuffer(joined, dtype=np.uint8)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = _IS_WORD[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER if lower else _LETTERS)[data] * up[:-1], out=total[1:])
    raw = (total[ends] - total[starts]) * down[starts]
    return mix(raw + (ends - starts).astype(np.uint64)), starts


def hashed_documents(texts: list[str | None], lower: bool = False) -> Iterator[np.ndarray]:
    """The word hashes of each text, in order; null and empty texts give empty arrays.

    ``lower`` treats A-Z as a-z. Short texts are hashed together; a text longer
    than ``CHUNK_BYTES`` is hashed alone.
    """
    group: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if group and size + len(data) > CHUNK_BYTES:
            yield from _split(group, lower)
            group, size = [], 0
        group.append(data)
        size += len(data) + 1
    if group:
        yield from _split(group, lower)


def _split(group: list[bytes], lower: bool) -> list[np.ndarray]:
    hashes, starts = _hash_bytes(b"\n".join(group), lower)
    bounds = np.cumsum([len(x) + 1 for x in group])[:-1]
    return np.split(hashes, np.searchsorted(starts, bounds))


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the ``n``-word windows, one per start; empty with fewer than ``n`` words."""
    count = len(words) - n + 1
    if count < 1:
        return np.empty(0, dtype=np.uint64)
    out = np.zeros(count, dtype=np.uint64)
    for j in range(n):
        out = out * np.uint64(_BASE) + words[j : j + count]
    return mix(out)
