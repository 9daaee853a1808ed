"""Fingerprints of texts that stay alike under edits (Order MinHash).

A text is the set of its character k-mers, each numbered by how often it has
occurred before. For each of many hash functions the two smallest elements are
put in the order in which they stand in the text, and the pair is hashed to one
slot of the fingerprint. Two texts agree in a slot only if they share the
elements and their order, so the share of equal slots follows edit distance
more closely than a plain MinHash, which ignores order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.sharding import range_index
from linkrank.llm.words import mix

K = 8
SLOTS = 64
#: Elements ranked at a time; bounds the scratch arrays, whatever a text's length.
STRETCH = 4096

_random = np.random.default_rng(8128)
_FACTORS = _random.integers(0, 2**63, SLOTS, dtype=np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 2**63, SLOTS, dtype=np.uint64)[:, None]
_STEP = np.uint64(0x9E3779B97F4A7C13)


def _numbered_kmers(text: str) -> np.ndarray:
    """A hash per k-mer and occurrence, in text order; a shorter text is one k-mer."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    size = max(1, len(codes) - K + 1)
    kmers = np.full(size, len(codes) if len(codes) < K else K, np.uint64)
    for i in range(min(K, len(codes))):
        kmers = kmers * _STEP + codes[i : i + size]
    kmers = mix(kmers)
    order = np.argsort(kmers, kind="stable")
    ranked = kmers[order]
    first = np.ones(size, bool)
    first[1:] = ranked[1:] != ranked[:-1]
    places = np.arange(size)
    number = np.empty(size, np.uint64)
    number[order] = places - np.maximum.accumulate(np.where(first, places, 0))
    return mix(kmers + number * _STEP)


def _two_smallest(elements: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per slot, the places of the elements its hash function ranks first and second.

    A single element is both.
    """
    rows = np.arange(SLOTS)
    last = np.iinfo(np.uint64).max
    lowest, places = np.full((SLOTS, 2), last), np.zeros((SLOTS, 2), np.int64)
    for start in range(0, len(elements), STRETCH):
        ranks = elements[start : start + STRETCH] * _FACTORS
        ranks += _SHIFTS
        for _ in range(min(2, ranks.shape[1])):
            at = ranks.argmin(axis=1)
            lowest = np.column_stack([lowest, ranks[rows, at]])
            places = np.column_stack([places, start + at])
            ranks[rows, at] = last
        best = np.argsort(lowest, axis=1, kind="stable")[:, :2]
        lowest, places = np.take_along_axis(lowest, best, 1), np.take_along_axis(places, best, 1)
    return places[:, 0], places[:, 1]


def fingerprint(text: str) -> np.ndarray:
    """``SLOTS`` 16-bit values."""
    elements = _numbered_kmers(text)
    one, two = _two_smallest(elements)
    pair = mix(elements[np.minimum(one, two)] * _STEP + elements[np.maximum(one, two)])
    return (pair >> np.uint64(48)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal slots, from 0 to 1."""
    return float(np.mean(a == b))


def with_successor(docs: DataFrame, rows_per_range: int = 4000, most_ranges: int = 4096) -> DataFrame:
    """Sort ``doc_id`` and ``text`` into ranges that each end with the next range's first document.

    Adds ``range`` and ``guest``; the guest row closes its range and only serves
    as a successor. After the last range comes the first. Ranges are read as
    streams, so their size does not matter for memory.
    """
    count = docs.count()
    ranges = min(most_ranges, max(1, count // rows_per_range))
    quantiles = [i / ranges for i in range(1, ranges)]
    bounds = []
    if quantiles:
        row = docs.agg(F.percentile_approx("doc_id", quantiles, 10 * ranges)).first()
        bounds = sorted(set(row[0] or []))
    ranged = docs.select("doc_id", "text", range_index(F.col("doc_id"), bounds).alias("range"))
    firsts = sorted(ranged.groupBy("range").agg(F.min("doc_id")).collect())
    # Where a range's first document goes besides its own range.
    hosts = [None] * (len(bounds) + 1)
    smallest = [None] * (len(bounds) + 1)
    for i, (found, doc_id) in enumerate(firsts):
        hosts[found], smallest[found] = firsts[i - 1][0], doc_id
    place = lambda at, guest: F.struct(at.cast("int").alias("range"), F.lit(guest).alias("guest"))
    own = place(F.col("range"), False)
    of = lambda values, kind: F.get(F.array(*[F.lit(v) for v in values]).cast(f"array<{kind}>"), F.col("range"))
    is_first = F.col("doc_id") == of(smallest, "bigint")
    places = F.when(is_first, F.array(own, place(of(hosts, "int"), True))).otherwise(F.array(own))
    dealt = ranged.select("doc_id", "text", F.explode(places).alias("at")).select("doc_id", "text", "at.*")
    return dealt.repartition("range").sortWithinPartitions("range", "guest", "doc_id")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited copy whose last quarter comes from the next document.

    The next document is the one with the next larger ``doc_id``; after the last
    comes the first. Null texts are empty. Rows that repeat an id follow each
    other. Null ids come before all others, and without any id each document is
    compared within its own range.
    """
    fields = [
        ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
    ]
    schema = pa.schema(fields)

    def row(doc_id: int | None, text: str, own: np.ndarray, following: str, theirs: np.ndarray) -> dict:
        changed = len(text) // 4
        edited = text[: len(text) - changed] + following[:changed]
        after = fingerprint(edited)
        digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
        values = [doc_id, len(text), digest, own.tobytes().hex(), after.tobytes().hex()]
        return dict(zip(schema.names, [*values, likeness(own, after), likeness(own, theirs)]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the last document, until its successor is known
        for batch in batches:
            rows = []
            for doc_id, text, at, guest in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if guest and (waiting is None or waiting[0] != at):
                    continue
                text = text or ""
                own = fingerprint(text)
                if waiting is not None:
                    same = waiting[0] == at
                    rows.append(row(*waiting[1:], *((text, own) if same else waiting[2:])))
                waiting = None if guest else (at, doc_id, text, own)
            yield pa.RecordBatch.from_pylist(rows, schema)
        if waiting is not None:
            yield pa.RecordBatch.from_pylist([row(*waiting[1:], *waiting[2:])], schema)

    kinds = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
    kinds += "edited_fingerprint string, near_edited double, near_next double"
    return with_successor(docs).mapInArrow(compare, kinds)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how far an edit and the next document are from each."""
    return compare_with_edits(spark.read.parquet(f"{tables_dir}/documents.parquet"))
