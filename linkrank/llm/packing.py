"""Pack documents into training sequences of bounded length by first-fit decreasing.

Documents are dealt to random groups of bounded total size. Each group is
tokenised and packed by one task, so groups need nothing from each other. A
document longer than a sequence is cut into full sequences and a tail; the tails
are placed from longest to shortest, each in the first sequence with room. A
tournament tree over the free room of the sequences finds that one in
logarithmic time.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.tokenizer import piece_tokenizer, read_tokenizer

#: Bytes of text per group; a group's padding is about half a sequence in the end.
GROUP_BYTES = 8 << 20


class FirstFit:
    """Free room of ``bins`` equal bins, as a tree whose inner nodes hold the larger child."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(bins - 1, 0).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def place(self, length: int) -> int:
        """Put an item into the first bin with room for it; returns the bin."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < length:
                node += 1
        found = node - self.leaves
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return found


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset in the bin) of each item; no item may exceed ``capacity``."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    full = int(np.count_nonzero(lengths == capacity))
    bins[order[:full]] = np.arange(full)
    tree, filled = FirstFit(len(lengths) - full, capacity), [0] * (len(lengths) - full)
    for item in order[full:].tolist():
        length = int(lengths[item])
        found = tree.place(length)
        bins[item], offsets[item] = full + found, filled[found]
        filled[found] += length
    return bins, offsets


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 1024,
    end_id: int = 0,
    with_ids: bool = True,
    seed: int = 17,
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence and its token ids.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Every
    document is followed by ``end_id``, so null and empty texts give one piece of
    one id. Repeated rows are packed as separate documents. ``tokenizer`` is the
    definition that ``read_tokenizer`` returns.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, -(-size // GROUP_BYTES))
    shared = spark.sparkContext.broadcast(tokenizer)  # a few MB, whatever the corpus
    fields = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = pa.schema([(f, pa.int64()) for f in fields] + [("ids", pa.list_(pa.int32()))] * with_ids)

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        rows: list[tuple[int | None, int, int, int, int]] = []
        ids: list[np.ndarray] = []
        for batch in table.to_batches(max_chunksize=1000):
            encoded = piece_tokenizer(shared.value).encode(batch.column("text").to_pylist(), end_id)
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), encoded):
                for start in range(0, len(found), capacity):
                    piece = found[start : start + capacity]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(found)))
                    if with_ids:
                        ids.append(piece.astype(np.int32))
        columns = list(zip(*rows))
        bins, offsets = first_fit_decreasing(np.array(columns[2], np.int64), capacity)
        arrays = [pa.array(c, pa.int64()) for c in columns]
        arrays += [pa.array(bins + (key[0].as_py() << 32)), pa.array(offsets)]
        if with_ids:
            ends = np.cumsum([0] + [len(x) for x in ids]).astype(np.int32)
            arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))))
        return pa.table(arrays, schema=schema)

    group = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id"), F.crc32("text")), F.lit(groups))
    returned = ", ".join(f"{f} long" for f in fields) + ", ids array<int>" * with_ids
    rows = docs.select("doc_id", "text", group.alias("group"))
    return rows.groupBy("group").applyInArrow(pack, returned)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document goes in sequences of at most 1,024 tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(docs, read_tokenizer("byte_bpe_50k.json"), with_ids=False)
