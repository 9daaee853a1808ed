"""Phrases against plain counting with Python's own strings; the texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from linkrank.llm import collocations as C
from linkrank.llm import phrase_trie
from linkrank.llm.phrase_trie import PhraseTrie

FIELDS = "doc_id long, text string, lang string, words string, n string"


def _expected(rows, least, longest, top, percent):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = [p for p in f if len(p) > 1 and f[p] >= least]
        inside = Counter()
        for p in found:
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i : i + size]] = max(inside[p[i : i + size]], f[p])
        scored = []
        for p in found:
            if inside[p] and 100 * inside[p] >= percent * f[p]:
                continue
            cuts = [(1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def _rows():
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdeéß漢", k=draw.randint(1, 4))) for _ in range(40)]
    phrases = [" ".join(draw.choices(words, k=draw.randint(2, 6))) for _ in range(12)]
    texts = []
    for _ in range(150):
        parts = draw.choices(words, k=draw.randint(0, 60)) + draw.choices(phrases, k=draw.randint(0, 6))
        draw.shuffle(parts)
        texts.append("".join(p + draw.choice([" ", " ", " ", "\t", ". ", ",", "\n", "  ", "\r"]) for p in parts))
    texts += [None, "", " ,\n. ", "aa aa aa aa aa aa " * 30, "The THE the the", words[0] * 3000]
    rows = [(i, t, draw.choice(["en", "de", None, "und"]), "x", "y") for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[3]]


@pytest.mark.parametrize("longest,percent", [(5, 100), (3, 60), (2, 100)])
def test_phrases_equal_plain_counting(spark, longest, percent):
    rows = _rows()
    docs = spark.createDataFrame(rows, FIELDS).repartition(4)
    got = sorted(map(tuple, C.collocations(docs, 8, longest, 50, percent).collect()))
    assert got and got == _expected(rows, 8, longest, 50, percent)


def test_no_documents_and_no_frequent_phrase(spark):
    assert C.collocations(spark.createDataFrame([], FIELDS)).count() == 0
    assert C.collocations(spark.createDataFrame([(1, "one text", "en", "", "")], FIELDS)).count() == 0


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(C, "CHUNK_BYTES", 20)
    text = b"one two, three four. " * 9 + b"a word without an end " * 5 + b"! last"
    parts = list(C._slices(text))
    split = lambda data: [p.split() for p in re.split(rb"[.,!]", data) if p.split()]
    assert [p for part in parts for p in split(part)] == split(text)


def test_trie_keeps_every_count_when_it_bursts_and_spills():
    draw = np.random.default_rng(4)
    ids = draw.integers(1, 2**64, 60, dtype=np.uint64)
    trie, want, got, early, burst = PhraseTrie(most=2000, burst=20), Counter(), Counter(), 0, False
    for _ in range(30):
        rows = ids[draw.integers(0, 60, (200, 3)) // draw.integers(1, 9, (200, 1))]
        want.update(map(tuple, rows.tolist()))
        for words, counts in trie.add(rows):
            early += 1
            got.update(dict(zip(map(tuple, words.tolist()), counts.tolist())))
        assert trie.root.size <= 2000
        burst |= any(isinstance(c, phrase_trie._Node) for c in trie.root.children.values())
    for words, counts in trie.rest():
        for row, n in zip(map(tuple, words.tolist()), counts.tolist()):
            got[row] += n
    assert early and burst and got == want
