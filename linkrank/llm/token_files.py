"""Token-id files compressed with a grammar (Re-Pair), readable document by document.

A shard holds consecutive documents in ascending id order. Frequent pairs of
neighbouring ids are replaced by a new symbol again and again; the shard stores
the rules, how many ids each symbol stands for, and what is left of the
sequence. No pair reaches over the end of a document, so any document is decoded
from its own symbols alone.

The shards are rows of Parquet files: Spark's writer commits them whole, on any
store.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.scratch import new_path, shuffles_dropped
from linkrank.llm.tokenizer import piece_tokenizer, read_tokenizer

#: Ids per shard, rounds of replacement, and how often a pair must occur to get a rule.
SHARD_IDS = 1 << 20
ROUNDS = 8
MIN_PAIRS = 24
RULES_PER_ROUND = 2000

_BUCKETS = np.uint64(1 << 20)


def _frequent_pairs(pairs: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(pairs to replace, positions that may hold one): the most frequent that cannot overlap."""
    # Counting in buckets first leaves few pairs to count exactly.
    buckets = ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)
    heavy = np.bincount(buckets[allowed], minlength=int(_BUCKETS)) >= MIN_PAIRS
    places = np.flatnonzero(heavy[buckets] & allowed)
    found, counts = np.unique(pairs[places], return_counts=True)
    order = np.argsort(-counts, kind="stable")
    order = order[counts[order] >= MIN_PAIRS][: 4 * RULES_PER_ROUND]
    lefts, rights, chosen = set(), set(), []
    for pair in found[order].tolist():
        left, right = pair >> 32, pair & 0xFFFFFFFF
        if left == right or left in rights or right in lefts:
            continue  # its places could overlap with each other or with those of a chosen pair
        lefts.add(left)
        rights.add(right)
        chosen.append(pair)
        if len(chosen) == RULES_PER_ROUND:
            break
    return np.array(sorted(chosen), np.uint64), places


def compress(ids: np.ndarray, lengths: np.ndarray) -> dict[str, np.ndarray]:
    """Grammar of the ids of consecutive documents with these ``lengths``."""
    symbols = ids.astype(np.uint64)
    last = np.zeros(len(ids), bool)  # the last symbol of a document starts no pair
    last[np.cumsum(lengths) - 1] = True
    base = int(ids.max()) + 1
    rules: list[np.ndarray] = []
    next_symbol = base
    for _ in range(ROUNDS):
        if len(symbols) < 2:
            break
        pairs = (symbols[:-1] << np.uint64(32)) | symbols[1:]
        chosen, places = _frequent_pairs(pairs, ~last[:-1])
        if not len(chosen):
            break
        rule = np.minimum(np.searchsorted(chosen, pairs[places]), len(chosen) - 1)
        hit = chosen[rule] == pairs[places]
        at, rule = places[hit], rule[hit]
        symbols[at] = next_symbol + rule.astype(np.uint64)
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        last[at] = last[at + 1]
        symbols, last = symbols[keep], last[keep]
        rules.append(chosen)
        next_symbol += len(chosen)
    flat = np.concatenate(rules) if rules else np.empty(0, np.uint64)
    left, right = (flat >> np.uint64(32)).astype(np.int64), (flat & np.uint64(0xFFFFFFFF)).astype(np.int64)
    sizes = np.ones(next_symbol, np.int64)
    for i in range(len(flat)):
        sizes[base + i] = sizes[left[i]] + sizes[right[i]]
    narrow = np.uint16 if next_symbol <= 1 << 16 else np.uint32
    return {
        "base": np.array([base]),
        "left": left.astype(narrow),
        "right": right.astype(narrow),
        "sizes": sizes[base:].astype(np.uint32),
        "symbols": symbols.astype(narrow),
        "ends": np.flatnonzero(last) + 1,
    }


class Grammar:
    """The rules of a shard, ready to expand any stretch of its symbols."""

    def __init__(self, base: int, left: np.ndarray, right: np.ndarray, sizes: np.ndarray):
        self.sizes = np.concatenate([np.ones(base, np.int64), sizes.astype(np.int64)])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.table = np.empty(int(self.sizes.sum()), np.uint32)
        self.table[:base] = np.arange(base)
        for i, (a, b) in enumerate(zip(left.tolist(), right.tolist())):
            at, middle = self.starts[base + i], self.starts[base + i] + self.sizes[a]
            self.table[at:middle] = self.table[self.starts[a] : self.starts[a] + self.sizes[a]]
            end = middle + self.sizes[b]
            self.table[middle:end] = self.table[self.starts[b] : self.starts[b] + self.sizes[b]]

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that ``symbols`` stand for."""
        symbols = symbols.astype(np.int64)
        count = self.sizes[symbols]
        ends = np.cumsum(count)
        return self.table[np.arange(count.sum()) + np.repeat(self.starts[symbols] - ends + count, count)]


_BINARY = ["left", "right", "sizes", "symbols"]
SHARD_FIELDS = (
    "shard long, n_ids long, base long, width int, left binary, right binary, sizes binary, "
    "symbols binary, doc_ids array<long>, ends array<long>"
)
_SHARD_SCHEMA = pa.schema(
    [("shard", pa.int64()), ("n_ids", pa.int64()), ("base", pa.int64()), ("width", pa.int32())]
    + [(name, pa.binary()) for name in _BINARY]
    + [("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64()))]
)


def _shard(number: int, doc_ids: list[int | None], encoded: list[np.ndarray]) -> pa.RecordBatch:
    ids = np.concatenate(encoded)
    found = compress(ids, np.array([len(x) for x in encoded]))
    row = {name: found[name].tobytes() for name in _BINARY}
    row |= {"shard": number, "n_ids": len(ids), "base": int(found["base"][0])}
    row |= {"width": found["symbols"].itemsize, "doc_ids": doc_ids, "ends": found["ends"].tolist()}
    return pa.RecordBatch.from_pylist([row], _SHARD_SCHEMA)


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int) -> None:
    """Write the ids of all texts to a new folder, in ascending ``doc_id`` order.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null text
    is empty and leaves the end id alone. Null ids come first. Repeated rows are
    written each. An empty table gives a folder without shards.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)  # a few MB, whatever the corpus

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Range partitions are numbered in the order of their ids, and so are the shards.
        number = TaskContext.get().partitionId() << 32
        doc_ids, encoded, held = [], [], 0
        for whole in batches:
            for batch in pa.Table.from_batches([whole]).to_batches(max_chunksize=500):
                found = piece_tokenizer(shared.value).encode(batch.column("text").to_pylist(), end_id)
                doc_ids += batch.column("doc_id").to_pylist()
                encoded += found
                held += sum(map(len, found))
                if held >= SHARD_IDS:
                    yield _shard(number, doc_ids, encoded)
                    number, doc_ids, encoded, held = number + 1, [], [], 0
        if doc_ids:
            yield _shard(number, doc_ids, encoded)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    with shuffles_dropped(spark):
        ordered.mapInArrow(encode, SHARD_FIELDS).write.parquet(path)


def _open(row: dict) -> tuple[Grammar, np.ndarray]:
    narrow = np.uint16 if row["width"] == 2 else np.uint32
    left, right, symbols = (np.frombuffer(row[name], narrow) for name in ("left", "right", "symbols"))
    return Grammar(row["base"], left, right, np.frombuffer(row["sizes"], np.uint32)), symbols


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document: its ids, their number and CRC-32, and the ids before it.

    The running total over shards has one row per million ids.
    """
    shards = spark.read.schema(SHARD_FIELDS).parquet(path)
    running = F.sum("n_ids").over(Window.orderBy("shard"))
    before = shards.select("shard", (running - F.col("n_ids")).alias("before"))
    fields = [("shard", pa.int64()), ("doc_id", pa.int64()), ("inside", pa.int64())]
    fields += [("n_tokens", pa.int64()), ("ids_crc32", pa.int64())] + [("ids", pa.list_(pa.int32()))] * with_ids
    schema = pa.schema(fields)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                grammar, symbols = _open(row)
                rows, inside, start = [], 0, 0
                for doc_id, end in zip(row["doc_ids"], row["ends"]):
                    ids = grammar.expand(symbols[start:end])
                    found = {"shard": row["shard"], "doc_id": doc_id, "inside": inside, "n_tokens": len(ids)}
                    found["ids_crc32"] = zlib.crc32(ids.tobytes())
                    rows.append(found | ({"ids": ids.astype(np.int32)} if with_ids else {}))
                    inside, start = inside + len(ids), end
                yield pa.RecordBatch.from_pylist(rows, schema)

    returned = "shard long, doc_id long, inside long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    documents = shards.mapInArrow(decode, returned)
    return documents.join(before, "shard").withColumn("start", F.col("before") + F.col("inside")).drop(
        "shard", "before", "inside"
    )


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and list what the files hold for each of them."""
    path = new_path(spark, "token-files")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    write_token_files(docs, read_tokenizer("word_bpe_49k.json"), path, end_id=2)
    return read_token_files(spark, path, with_ids=False).select("doc_id", "start", "n_tokens", "ids_crc32")
