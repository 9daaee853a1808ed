"""Queries over whole document and page tables against brute force in plain Python."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

from linkrank.llm import archives, mixing, packing, quality, repeated_spans, sharding, token_files, toxicity
from linkrank.llm import fingerprints
from linkrank.llm.tokenizer import read_tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    return {row.doc_id: row.text or "" for row in rows}


def _by_id(df):
    rows = df.collect()
    found = {row.doc_id: row for row in rows}
    assert len(found) == len(rows)
    return found


def _crc(ids: list[int]) -> int:
    return zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))


def test_mix_gives_each_source_its_target(spark, sf001, texts):
    rows = _by_id(mixing.document_mix(spark, sf001))
    assert {i: r.size for i, r in rows.items()} == {i: len(WORD.findall(t)) for i, t in texts.items()}
    sizes, taken, targets = Counter(), Counter(), {}
    for row in rows.values():
        assert 0 <= row.taken <= 2 * row.size
        sizes[row.source] += row.size
        taken[row.source] += row.taken
        targets[row.source] = row.target
    # Raise one common level until the targets use up all words to share out.
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    total, low, high = 1.5 * sum(sizes.values()), 0.0, 2.0 * sum(sizes.values())
    for _ in range(200):
        level = (low + high) / 2
        used = sum(min(2 * sizes[s], level * weights[s]) for s in sizes)
        low, high = (level, high) if used < total else (low, level)
    for source in sizes:
        assert targets[source] == pytest.approx(min(2 * sizes[source], high * weights[source]), rel=1e-6)
        assert abs(taken[source] - targets[source]) <= max(len(WORD.findall(t)) for t in texts.values())


def test_pages_keep_their_payloads(spark, sf001, tmp_path):
    table = spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url", "html")
    # Copies made up for the test, as pages rarely repeat.
    copies = table.where("page_id % 3 = 0").selectExpr("page_id + 1000000 as page_id", "url", "html")
    table.unionByName(copies).write.parquet(str(tmp_path / "pages.parquet"))
    payloads = {r.page_id: (r.html or "").encode() for r in table.unionByName(copies).collect()}
    first: dict[bytes, int] = {}
    for page_id in sorted(payloads):
        first.setdefault(payloads[page_id], page_id)
    rows = archives.archived_pages(spark, str(tmp_path)).collect()
    assert len(rows) == len(payloads)
    for row in rows:
        payload = payloads[row.page_id]
        original = first[payload] if len(payload) >= 100 else row.page_id
        revisit = original != row.page_id
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", original) if revisit else ("response", None))


def test_shards_hold_whole_groups_of_texts(spark, sf001, texts):
    rows = _by_id(sharding.document_shards(spark, sf001))
    sizes, slots, groups = Counter(), defaultdict(list), defaultdict(set)
    for doc_id, text in texts.items():
        row = rows[doc_id]
        data = text.encode()
        assert (row.size, row.text_crc32) == (len(data) + 8, zlib.crc32(data))
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
        groups[text].add(row.shard)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert all(len(found) == 1 for found in groups.values())
    largest = max(len(t.encode()) + 8 for t in texts.values())
    assert max(sizes.values()) - min(sizes[s] for s in range(24)) <= 2 * largest


def test_token_queries_match_the_library(spark, sf001, texts):
    from tokenizers import Tokenizer

    packer = Tokenizer.from_str(read_tokenizer("byte_bpe_50k.json"))
    ids = {i: packer.encode(t, add_special_tokens=False).ids + [0] for i, t in texts.items()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.packed_documents(spark, sf001).collect():
        assert row.ids_crc32 == _crc(ids[row.doc_id][row.start : row.start + row.length])
        assert row.doc_tokens == len(ids[row.doc_id])
        pieces[row.doc_id].append((row.start, row.length))
        sequences[row.sequence_id].append((row.offset, row.length))
    for parts, ends in ((pieces, {i: len(x) for i, x in ids.items()}), (sequences, None)):
        for name, found in parts.items():
            at = 0
            for start, length in sorted(found):
                assert start == at
                at += length
            assert at <= 1024 if ends is None else at == ends[name]
    assert pieces.keys() == ids.keys()

    writer, start = Tokenizer.from_str(read_tokenizer("word_bpe_49k.json")), 0
    rows = _by_id(token_files.tokenized_documents(spark, sf001))
    for doc_id in sorted(texts):
        wanted = writer.encode(texts[doc_id], add_special_tokens=False).ids + [2]
        assert rows[doc_id][1:] == (start, len(wanted), _crc(wanted))
        start += len(wanted)


def test_repeated_words_are_removed(spark, sf001, texts):
    first: dict[tuple, int] = {}
    words = {i: WORD.findall(texts[i]) for i in sorted(texts)}
    for doc_id, found in words.items():
        for i in range(len(found) - 12):
            first.setdefault(tuple(found[i : i + 13]), doc_id)
    rows = _by_id(repeated_spans.deduplicated_documents(spark, sf001))
    for doc_id, found in words.items():
        keep = [True] * len(found)
        for i in range(len(found) - 12):
            if first[tuple(found[i : i + 13])] < doc_id:
                keep[i : i + 13] = [False] * 13
        digest = hashlib.sha256(" ".join(w for w, k in zip(found, keep) if k).encode()).hexdigest()
        assert rows[doc_id][1:] == (len(found), keep.count(False), digest)


def test_spans_name_their_place_in_the_source(spark, sf001, texts):
    spans = repeated_spans.repeated_spans(spark.read.parquet(f"{sf001}/documents.parquet")).collect()
    assert spans
    for span in spans:
        words, source = WORD.findall(texts[span.doc_id]), WORD.findall(texts[span.source_id])
        repeated = words[span.start : span.end]
        assert span.source_id < span.doc_id
        assert source[span.source_start : span.source_start + len(repeated)] == repeated


def test_quality_measures(spark, sf001, texts):
    rows = _by_id(quality.document_quality(spark, sf001))
    for doc_id, text in texts.items():
        words, lines, covered = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)], set()
        triples = list(zip(words, words[1:], words[2:]))
        counts = Counter(triples)
        for i, triple in enumerate(triples):
            if counts[triple] > 1:
                covered |= {i, i + 1, i + 2}
        measures = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert rows[doc_id][1:6] == measures
        assert rows[doc_id].base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (rows[doc_id].kept and rows[doc_id].base_failed)


def test_fingerprint_query_edits_texts(spark, sf001, texts):
    rows, order = _by_id(fingerprints.document_fingerprints(spark, sf001)), sorted(texts)
    for doc_id, following in zip(order, order[1:] + order[:1]):
        text, cut = texts[doc_id], len(texts[doc_id]) // 4
        edited = text[: len(text) - cut] + texts[following][:cut]
        row = rows[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        assert row.fingerprint != row.edited_fingerprint or row.near_edited == 1


def test_toxicity_of_texts_held_out(spark, sf01):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    found = Counter()
    for row in toxicity.document_toxicity(spark, sf01).collect():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.7)
        if row.held_out and labels.get(row.doc_id) is not None:
            found[labels[row.doc_id], row.predicted] += 1
    assert found[1, 1] >= 0.5 * (found[1, 0] + found[1, 1])
    assert found[0, 1] <= 0.02 * (found[0, 0] + found[0, 1])
