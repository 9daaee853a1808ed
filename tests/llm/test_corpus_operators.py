"""Corpus operators against brute force, round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from linkrank.llm import archives, fingerprints, mixing, near_duplicates, packing, quality
from linkrank.llm import repeated_spans, sharding, token_files, toxicity
from linkrank.llm.tokenizer import PieceTokenizer, read_tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FIELDS = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string"


def _rows(count: int = 60) -> list[tuple]:
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 150))) for _ in range(count)]
    texts[5] = texts[4]
    texts[7] = texts[6] + " tail"
    texts[9] = "start " + " ".join(texts[8].split()[:40])
    texts[11:16] = [None, "", " \n\t ", "one", "Ünï çödé 漢字 " * 20]
    texts[16] = "again and again " * 3000
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), "x", "y") for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[3]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), FIELDS).repartition(3).persist()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], FIELDS)


def _words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def test_mix_reaches_its_targets(docs, nothing):
    mixed = mixing.mix(docs, [3, 1, 2])
    assert mixed.columns == docs.columns
    sizes, taken = Counter(), Counter()
    for row in docs.collect():
        sizes[row.source] += len(_words(row.text))
    for row in mixed.collect():
        taken[row.source] += len(_words(row.text))
    assert all(taken[s] <= 2 * sizes[s] for s in sizes)
    assert abs(sum(taken.values()) - 1.5 * sum(sizes.values())) <= 4 + 4
    assert mixing.mix(nothing, [1.0]).count() == 0


def test_mix_rounds_up_to_a_whole_repetition(spark):
    rows = [(0, "a " * 101, "a"), (1, "b " * 60, "b"), (2, "b " * 40, "b")]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), [3, 1])
    # Source a is full at 202 words, which leaves 99.5 to b.
    assert Counter(w for r in mixed.collect() for w in _words(r.text)) == {"a": 202, "b": 100}


def test_shards_are_even_and_gapless(docs, nothing):
    key = sharding.text_key(F.col("text"), F.col("doc_id"))
    sized = docs.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)) + 8).withColumn("key", key)
    rows = sharding.assign_shards(sized, 4).collect()
    assert len(rows) == docs.count()
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    empty = nothing.withColumn("size", F.lit(0)).withColumn("key", F.lit(0).cast("long"))
    assert sharding.assign_shards(empty, 4).count() == 0


def test_shards_keep_equal_texts_together(spark):
    texts = [f"text {i % 1000}" for i in range(2000)] + ["one large group"] * 600 + ["fits in a shard"] * 150
    table = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, size long")
    shards = {}
    for row in sharding.assign_shards(table.withColumn("key", sharding.text_key(F.col("text"), F.col("doc_id"))), 4).collect():
        shards.setdefault(row.text, set()).add(row.shard)
    assert len(shards.pop("one large group")) == 4
    assert all(len(found) == 1 for found in shards.values())


def test_archives_give_back_every_page(spark, tmp_path):
    big = "<p>WARC/1.1\r\n\r\nWARC-Type: response</p>" * 9
    pages = [(4, "http://a.example/ b", big), (2, None, big), (3, "u", "ab"), (1, "u", "ab"), (5, "u", None), (2, None, big)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives.write_archives(table, str(tmp_path / "warc"), records_per_file=2)
    records = archives.read_archives(spark, str(tmp_path / "warc"))
    got = sorted((r.page_id, bytes(r.payload).decode()) for r in archives.restore_payloads(records).collect())
    assert got == sorted((i, html or "") for i, _, html in pages)
    assert {(r.page_id, r.refers_to) for r in records.where("record_type = 'revisit'").collect()} == {(4, 2)}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_have_the_ids_of_whole_texts(name):
    from tokenizers import Tokenizer

    texts = [
        "a <|endoftext|>b", "  <|endoftext|>", "x<|startoftext|>  y", "", None, " \n\t ", "12 345\r\n\r\n  k",
        "Ünï 漢字  'S don't\x85x\u3000y \x1c z", "a\u200bb \ufeff e \u0301x", "  İ  lead  trail  ", "again " * 500,
        "foo.'s bar-baz_x don't. A²! é́. x'll; (a)b[c] \"q\"'re 12.5% foo!! .. <|endoftext|>.",
    ]
    definition = read_tokenizer(name)
    library = Tokenizer.from_str(definition)
    found = PieceTokenizer(definition).encode(texts, end_id=7)
    assert [x.tolist() for x in found] == [library.encode(t or "", add_special_tokens=False).ids + [7] for t in texts]


def test_packing_keeps_every_token(docs, nothing):
    definition = read_tokenizer("byte_bpe_50k.json")
    rows = packing.pack_documents(docs, definition).collect()
    from tokenizers import Tokenizer

    library, found, filled = Tokenizer.from_str(definition), Counter(), Counter()
    for row in docs.collect():
        found[(row.doc_id, tuple(library.encode(row.text or "", add_special_tokens=False).ids + [0]))] += 1
    pieces = sorted(rows, key=lambda r: (r.doc_id, r.start))
    for row in pieces:
        filled[row.sequence_id] += row.length
        assert zlib.crc32(b"".join(i.to_bytes(4, "little") for i in row.ids)) == row.ids_crc32
    assert max(filled.values()) <= 1024 and len(filled) < 1.1 * sum(filled.values()) / 1024 + 2
    single = {i for (i, _), n in found.items() if n == 1}
    for doc_id, ids in found:
        if doc_id in single:
            assert tuple(t for r in pieces if r.doc_id == doc_id for t in r.ids) == ids
    assert packing.pack_documents(nothing, definition).count() == 0


def test_token_files_round_trip(spark, docs, nothing, tmp_path):
    definition = read_tokenizer("word_bpe_49k.json")
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(definition)
    token_files.write_token_files(docs, definition, str(tmp_path / "ids"), end_id=2)
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    wanted = sorted(docs.select("doc_id", "text").collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in rows] == [r.doc_id for r in wanted]
    start = 0
    for row, doc in zip(rows, wanted):
        assert row.start == start
        assert row.ids == library.encode(doc.text or "", add_special_tokens=False).ids + [2]
        start += row.n_tokens
    token_files.write_token_files(nothing, definition, str(tmp_path / "none"), end_id=2)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def _groups_by_all_pairs(docs, n, percent):
    """Set size and smallest linked id of each document."""
    sets = {}
    for row in docs.collect():
        words = [w.lower() if w.isascii() else w for w in _words(row.text)]
        whole = {tuple(words)} if words else set()
        sets[row.doc_id] = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or whole
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80)])
def test_near_duplicates_match_brute_force(docs, nothing, n, percent):
    rows = near_duplicates.near_duplicate_groups(docs, n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == _groups_by_all_pairs(docs, n, percent)
    assert len(rows) == docs.count()
    assert near_duplicates.near_duplicate_groups(nothing, n, percent).count() == 0


def test_large_groups_of_near_copies_lose_no_link(spark, monkeypatch):
    """Near copies by the hundred, and texts that share much with them, in blocks of a few rows."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 6)
    draw = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    shared = draw.choices(words, k=120)
    texts = []
    for i in range(220):
        text = list(shared)
        # From one changed word to so many that a text is only linked to some others, or to none.
        for at in draw.sample(range(120), draw.choice([1, 1, 1, 2, 3, 4, 6]) if i < 160 else draw.randint(4, 9)):
            text[at] = draw.choice(words)
        texts.append(" ".join(text))
    texts += [" ".join(shared[:60] + draw.choices(words, k=60)) for _ in range(30)]
    draw.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).persist()
    wanted = _groups_by_all_pairs(docs, 5, 80)
    assert 40 < len({group for _, group in wanted.values()}) < 200
    rows = near_duplicates.near_duplicate_groups(docs, 5, 80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == wanted


def test_repeated_spans_match_brute_force(docs, nothing):
    texts = dict(sorted((r.doc_id, _words(r.text)) for r in docs.collect()))
    first: dict[tuple, int] = {}
    for doc_id, words in texts.items():
        for i in range(len(words) - 12):
            first.setdefault(tuple(words[i : i + 13]), doc_id)
    wanted = {}
    for doc_id, words in texts.items():
        keep = [True] * len(words)
        for i in range(len(words) - 12):
            if first[tuple(words[i : i + 13])] < doc_id:
                keep[i : i + 13] = [False] * 13
        wanted[doc_id] = [w for w, k in zip(words, keep) if k]
    got = {r.doc_id: _words(r.text) for r in repeated_spans.without_repeats(docs).collect()}
    assert got == {i: w for i, w in wanted.items() if w or not texts[i]}
    assert repeated_spans.without_repeats(nothing).count() == 0


def test_quality_measures_and_hosts(docs, nothing):
    for row in quality.judge(quality.save(quality.measure(docs), "measured")).collect():
        words = _words(row.text)
        triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts, covered = Counter(triples), set()
        for i, triple in enumerate(triples):
            if counts[triple] > 1:
                covered |= {i, i + 1, i + 2}
        found = row.measures
        assert (found.n_words, found.word_chars) == (len(words), sum(map(len, words)))
        assert found.n_repeat_words == len(covered)
        assert row.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (row.kept and row.base_failed)
    assert quality.keep_good(nothing).count() == 0


def test_hosts_are_rejected_by_their_rate_and_size(spark):
    good = lambda i: " ".join(f"w{i}x{j}" for j in range(60))
    rows = [(i, "short" if i % 10 == 0 else good(i), f"host{i % 7}") for i in range(700)]
    rows += [(1000 + i, good(i) if i % 50 == 0 else "short", "bad") for i in range(200)]
    # One failure and nothing else says little about a host, so its next text is not judged by it.
    rows += [(2000, good(1) + " #" * 9, "tiny")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id for r in quality.keep_good(table).collect()}
    assert kept == {i for i in range(700) if i % 10} | {2000}


def test_columns_with_working_names_are_kept(spark, docs):
    extra = ["measures", "base_failed", "kept", "bad", "Bad_host", "of", "own", "range", "part", "before"]
    given = docs.select("*", *[F.concat(F.lit(name), "doc_id").alias(name) for name in extra])
    good = quality.keep_good(given)
    assert good.columns == given.columns
    sized = given.withColumn("size", F.lit(9)).withColumn("key", sharding.text_key(F.col("text"), F.col("doc_id")))
    for table in (good, sharding.assign_shards(sized, 4)):
        rows = table.collect()
        assert rows and all(r[name] == f"{name}{r.doc_id}" for r in rows for name in extra)


def test_one_row_stays_of_each_group(spark):
    text = " ".join(f"w{i}" for i in range(80))
    other = " ".join(f"v{i}" for i in range(80))
    rows = [(1, text), (1, text), (2, text), (3, text + " end"), (None, other), (None, other), (4, None), (5, None)]
    kept = near_duplicates.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(1, text), (None, other), (4, None), (5, None)])


def test_fingerprints_follow_edits(docs, nothing):
    rows = fingerprints.compare_with_edits(docs).collect()
    assert len(rows) == docs.count()
    prints = {r.doc_id: r.fingerprint for r in rows}
    assert prints[4] == prints[5] and prints[11] == prints[12]
    long = [r for r in rows if r.n_chars > 300 and r.doc_id not in (4, 3, 6)]
    assert all(r.near_edited > r.near_next for r in long)
    assert fingerprints.compare_with_edits(nothing).count() == 0


def test_fingerprints_of_long_texts_use_every_kmer(monkeypatch):
    draw = random.Random(11)
    texts = ["".join(draw.choices("abcdefgh ", k=10_000)) for _ in range(30)]
    prints = [fingerprints.fingerprint(t) for t in texts]
    for kept in (0.8, 0.5):
        found = [fingerprints.likeness(p, fingerprints.fingerprint(t[: int(kept * len(t))])) for p, t in zip(prints, texts)]
        # Both smallest elements of the longer text must lie in the part that is kept.
        assert abs(sum(found) / len(found) - kept**2) < 0.05
    monkeypatch.setattr(fingerprints, "STRETCH", 101)
    assert all((fingerprints.fingerprint(t) == p).all() for t, p in zip(texts, prints))


def test_toxicity_learns_marked_words(spark):
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(300)]
    rows = []
    for i in range(600):
        text = draw.choices(words, k=40)
        toxic = int(i % 5 == 0)
        rows.append((i, " ".join(text + ["nastyword"] * toxic), toxic))
    rows += [(600, None, 0), (601, "", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.where("doc_id < 400 or doc_id >= 600"))
    scored = toxicity.score(table.where("doc_id >= 400"), model).collect()
    assert all((r.score >= 0.7) == bool(r.toxic) for r in scored)
    # However long, a text without any n-gram of the labelled ones gives no evidence.
    assert model.score("".join(draw.choices("0123456789", k=300_000))) == model.score("")
    assert toxicity.score(table.limit(0), toxicity.train(table.limit(0))).count() == 0


def test_pipeline_runs_on_odd_rows(spark, docs, nothing, tmp_path):
    for name, table in (("odd", docs), ("empty", nothing)):
        table.write.parquet(str(tmp_path / name / "documents.parquet"))
        packed = corpus_pipeline.run(spark, str(tmp_path / name))
        assert (packed.count() > 0) == (name == "odd")
