"""Split a corpus into shards of nearly equal bytes with sampled splitters.

A sample of keys, drawn in proportion to size, gives quantile boundaries, and
every record goes to the range its key falls in. Ranges that turn out overfull
are subdivided. Neither parts records of one text; a text whose records overfill
a range has a range of its own. There are many more ranges than shards; they are
dealt to the shards from the largest to the smallest, each to the emptiest shard,
which evens out what single long documents do to a range. Only a text whose records
are larger than a shard is spread over several.

Only ids, keys and sizes are shuffled, never texts.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.columns import with_room_for
from linkrank.llm.scratch import save

#: Ranges per shard, and sampled keys per range.
RANGES_PER_SHARD = 32
SAMPLES_PER_RANGE = 16
#: Bits of a key that tell records of one text apart.
ID_BITS = (1 << 24) - 1


def text_key(text: Column, doc_id: Column) -> Column:
    """Sort key that keeps equal texts together, and can still part them by ``doc_id``."""
    return _text_part(F.xxhash64(text)).bitwiseOR(F.xxhash64(doc_id).bitwiseAND(F.lit(ID_BITS)))


def _text_part(key: Column) -> Column:
    return key.bitwiseAND(F.lit(~ID_BITS))


def range_index(key: Column, bounds: list[int]) -> Column:
    """Number of ``bounds`` (sorted) at or below ``key``, found by binary search."""
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    values = F.lit(bounds) if bounds else F.array().cast("array<bigint>")
    return F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda at, step: F.when(F.get(values, at + step - 1) <= key, at + step).otherwise(at),
    )


def splitters(records: DataFrame, ranges: int, total: int) -> list[int]:
    """Boundaries of ``ranges`` ranges of about equal bytes, none of them inside a text's keys.

    The sample has about ``ranges * SAMPLES_PER_RANGE`` keys whatever the table's
    size; a record is in it with a chance in proportion to its size.
    """
    uniform = F.shiftrightunsigned(F.xxhash64("key", F.lit("sample")), 11) / F.lit(float(1 << 53))
    chance = F.col("size") * F.lit(ranges * SAMPLES_PER_RANGE / max(total, 1))
    quantiles = [i / ranges for i in range(1, ranges)]
    row = records.where(uniform < chance).agg(F.percentile_approx(_text_part(F.col("key")), quantiles, 10 * ranges)).first()
    return sorted(set(row[0] or []))


def _deal(pieces: list, shards: int, own_from: int) -> list[tuple[int, int, int, int]]:
    """(range, part, shard, rows before it in the shard) for each measured piece.

    Ranges from ``own_from`` on hold one text each; their pieces stay together if they fit in a shard.
    """
    total = sum(piece["size"] for piece in pieces)
    by_range = {}
    for piece in pieces:
        by_range.setdefault(piece["range"], []).append(piece)
    units = []
    for index, found in by_range.items():
        whole = index >= own_from and sum(piece["size"] for piece in found) * shards <= total
        units += [found] if whole else [[piece] for piece in found]
    emptiest = [(0, shard, 0) for shard in range(shards)]
    dealt = []
    for unit in sorted(units, key=lambda u: (-sum(p["size"] for p in u), u[0]["range"], u[0]["part"])):
        size, shard, rows = heapq.heappop(emptiest)
        for piece in unit:
            dealt.append((piece["range"], piece["part"], shard, rows))
            size, rows = size + piece["size"], rows + piece["rows"]
        heapq.heappush(emptiest, (size, shard, rows))
    return dealt


def _table(spark: SparkSession, rows: list[tuple], fields: str) -> DataFrame:
    """A small table of whole numbers, built without Python workers."""
    names = [field.split()[0] for field in fields.split(", ")]
    values = F.lit(json.dumps([dict(zip(names, row)) for row in rows]))
    kind = ",".join(field.replace(" ", ":") for field in fields.split(", "))
    return spark.range(1).select(F.inline(F.from_json(values, f"array<struct<{kind}>>")))


def assign_shards(records: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` to records with ``doc_id``, ``size`` and a ``key`` as of ``text_key``.

    Slots count a shard's records from 0 without gaps. Columns of these names
    are replaced, all others kept. Records that agree in key and id share a range;
    their order among themselves is open. An empty table stays empty.
    """
    return with_room_for(("of", "own", "range", "part", "before"), records, lambda given: _assigned(given, shards))


def _assigned(records: DataFrame, shards: int) -> DataFrame:
    spark = records.sparkSession
    ranges = shards * RANGES_PER_SHARD
    total, rows = records.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    measures = [F.sum("size").alias("size"), F.count("*").alias("rows")]
    # A range of tiny records can hold few bytes and yet a large share of the rows.
    fair = [max(1, -(-total // ranges)), max(1, -(-rows // ranges))]
    text = _text_part(F.col("key"))
    overfull = (F.col("size") > 2 * fair[0]) | (F.col("rows") > 2 * fair[1])
    # Fewer than there are ranges, as each has more than two ranges' bytes or rows.
    large = [row[0] for row in records.groupBy(text.alias("of")).agg(*measures).where(overfull).collect()]
    own = _table(spark, [(of, ranges + i) for i, of in enumerate(sorted(large))], "of long, own int")
    usual = range_index(text, splitters(records, ranges, total))
    ranged = records.join(F.broadcast(own), text == F.col("of"), "left")
    ranged = ranged.withColumn("range", F.coalesce("own", usual)).drop("of", "own")
    parts = [1] * (ranges + len(large))
    for found in ranged.groupBy("range").agg(*measures).collect():
        load = max(found["size"] / fair[0], found["rows"] / fair[1])
        parts[found["range"]] = round(load) if load > 2 else 1
    together = F.when(F.col("range") < ranges, text).otherwise(F.col("key"))
    part = F.pmod(F.xxhash64(together, F.lit("part")), F.get(F.lit(parts), F.col("range")))
    pieces = save(ranged.withColumn("part", part.cast("int")), "pieces")
    dealt = _deal(pieces.groupBy("range", "part").agg(*measures).collect(), shards, ranges)
    # At most three pieces per range on average, so the table is safe to broadcast.
    places = _table(spark, dealt, "range int, part int, shard int, before long")
    order = Window.partitionBy("range", "part").orderBy("key", "doc_id")
    return (
        pieces.drop("shard", "slot")
        .join(F.broadcast(places), ["range", "part"])
        .withColumn("slot", F.col("before") + F.row_number().over(order) - 1)
        .drop("range", "part", "before")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all documents into 24 shards of nearly equal bytes.

    A record takes the bytes of its text and 8 for its id. Equal texts share a
    shard unless they are larger than one together.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    records = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        text_key(text, F.col("doc_id")).alias("key"),
    )
    return assign_shards(save(records, "records"), 24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
