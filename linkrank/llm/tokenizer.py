"""Token ids of many texts, encoding each distinct word only once.

A byte-pair tokenizer never joins text across the point where white space or
punctuation follows a word, so the ids of a text are the ids of its pieces put together. The
``tokenizers`` library encodes each distinct piece; repeated ones come from a
table. On prose that is several times faster than encoding whole texts.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from pathlib import Path

import numpy as np

# The characters with the Unicode property White_Space.
_SPACE = "\t-\r \x85\xa0  -     　"
# Words part from the ASCII punctuation that follows them, where tokenizers part them too;
# apostrophes stay, as contractions can be tokens.
_LETTERS = "0-9A-Za-zÀ-ÖØ-öø-ɏ"
_PUNCTUATION = r"!-&(-/:-@\[-`{-~"
_PIECES = re.compile(f"[{_SPACE}]*+[{_LETTERS}]++(?=[{_PUNCTUATION}])|[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

#: Distinct pieces remembered before the table starts anew; bounds its memory.
MAX_PIECES = 1_000_000
#: New pieces that the library encodes in one call.
TOGETHER = 200


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Definition of a tokenizer file, to be sent to the executors; ``folder`` defaults to TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class PieceTokenizer:
    """Encodes texts to arrays of ids, as the library does without adding special tokens."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_str(definition)
        # The library first parts a text at its special tokens, so one of them can
        # stand between pieces that are encoded in one call.
        added = self._library.get_added_tokens_decoder()
        self._parting_id, token = max(added.items(), key=lambda item: item[0])
        self._parting = token.content
        self._forget()

    def _forget(self) -> None:
        self._place: dict[str, int] = {}
        self._starts = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _encode_each(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all pieces, number of ids of each)."""
        together = self._parting.join([*pieces, ""])
        if together.count(self._parting) == len(pieces):
            encoded = self._library.encode_batch_fast([together], add_special_tokens=False)[0]
            ids = np.array(encoded.ids, np.uint32)
            ends = np.flatnonzero(ids == self._parting_id)
            return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        found = [self._library.encode(piece, add_special_tokens=False).ids for piece in pieces]
        return np.array([i for ids in found for i in ids], np.uint32), np.array([len(ids) for ids in found])

    def _learn(self, pieces: list[str]) -> None:
        new = list(set(pieces).difference(self._place))
        if not new:
            return
        self._place.update(zip(new, range(len(self._place), len(self._place) + len(new))))
        found = [self._encode_each(new[i : i + TOGETHER]) for i in range(0, len(new), TOGETHER)]
        ends = self._starts[-1] + np.cumsum(np.concatenate([counts for _, counts in found]))
        self._starts = np.concatenate([self._starts, ends])
        self._ids = np.concatenate([self._ids, *[ids for ids, _ in found]])

    def encode(self, texts: list[str | None], end_id: int) -> list[np.ndarray]:
        """The ids of each text, followed by ``end_id``; a null text is empty."""
        if len(self._place) > MAX_PIECES:
            self._forget()
        split = [_PIECES.findall(text or "") for text in texts]
        self._learn([piece for pieces in split for piece in pieces])
        starts, ids = self._starts, self._ids
        out = []
        for pieces in split:
            places = np.fromiter(map(self._place.__getitem__, pieces), np.int64, len(pieces))
            first, count = starts[places], starts[places + 1] - starts[places]
            ends = np.cumsum(count)
            total = int(ends[-1]) if len(ends) else 0
            found = np.empty(total + 1, np.uint32)
            found[:total] = ids[np.arange(total) + np.repeat(first - ends + count, count)]
            found[total] = end_id
            out.append(found)
        return out


@lru_cache(maxsize=2)
def piece_tokenizer(definition: str) -> PieceTokenizer:
    """The tokenizer of this Python process for a definition."""
    return PieceTokenizer(definition)
