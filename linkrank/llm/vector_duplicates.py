"""Link embeddings that point almost the same way, and group them.

1. **Near copies.** Vectors with one long sign signature that lie within a small angle of
   the first of them form a ball. Any two of its members are linked, so a ball of millions
   needs one comparison for each member, not for each pair.
2. **Candidates.** Several tables of random hyperplanes give each ball a short code; balls
   with equal codes meet. Codes grow with the logarithm of the table, and tables are added
   until a pair at the threshold meets with the probability asked for.
3. **Exact check.** Every pair that meets is compared by its cosine in double precision. Where
   the radius of a ball leaves the answer open, its members are compared one by one.
4. **Groups.** Links become connected components.

A bucket too large for a task is cut into blocks, and every pair of blocks is compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.components import components
from linkrank.llm.runs import run_bounds, whole_runs
from linkrank.llm.scratch import drop, save

#: Balls of the largest group that a bucket holds on average, and the most rows of one that a
#: task compares at once. Fuller buckets need fewer tables, each of which shuffles all balls.
BUCKET, BLOCK = 1024, 4096
#: Tables shuffled at a time; the disk holds that many copies of the vectors.
TABLES_AT_ONCE = 3
#: Share of the threshold's angle that a ball's radius may take.
RADIUS = 1 / 8

_CHUNK = 512
_FOUND = "row long, node long, other long, links long, open boolean"


def _units(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equally long vectors as rows of length 1, in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, initial=0, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


@lru_cache(maxsize=8)
def _planes(length: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, length]).standard_normal((length, count))


def _codes(tables: int, bits: int, seed: int):
    """A column of ``tables`` codes of ``bits`` signs for vectors, which may differ in length."""

    def codes(vectors: pa.Array) -> pa.Array:
        sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
        out = np.empty((len(vectors), tables), dtype=np.int64)
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            signs = _units(vectors.take(pa.array(at))) @ _planes(int(size), tables * bits, seed) >= 0
            out[at] = signs.reshape(len(at), tables, bits) @ (1 << np.arange(bits, dtype=np.int64))
        ends = np.arange(len(vectors) + 1, dtype=np.int32) * tables
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(out.ravel()))

    return F.arrow_udf(codes, "array<long>")


def _angles(a: pa.Array, b: pa.Array) -> pa.Array:
    """Angle between vectors of equal length, row by row; null without a second one."""
    out = np.full(len(a), np.nan)
    sizes = a.value_lengths().to_numpy(zero_copy_only=False)
    there = b.is_valid().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[there]):
        at = np.flatnonzero(there & (sizes == size))
        x, y = _units(a.take(pa.array(at))), _units(b.take(pa.array(at)))
        # The half chord is exact for tiny angles, where the cosine is not.
        out[at] = 2 * np.arcsin(np.minimum(1, np.sqrt(((x - y) ** 2).sum(axis=1)) / 2))
    return pa.array(out, mask=~there)


def _join(parent: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Join the trees of each pair in a forest; every node then points at its root."""
    while True:
        a, b = parent[i], parent[j]
        if (a == b).all():
            return parent
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent != parent[parent]).any():
            parent = parent[parent]


def _compare(cosine: float):
    """Compare the rows of each ``key``: side 2 with itself, sides 0 and 1 with each other.

    For each row: the number of vectors it is newly linked to, and its node's smallest
    partner by way of links found here. Open pairs, which the radii leave undecided, are
    given as they are. A pair that already met in an earlier table is passed over.
    """
    angle = math.acos(cosine)

    def pairs(run: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray, second: np.ndarray) -> Iterator[tuple]:
        within = first is second
        widest = math.cos(min(math.pi, angle + 2 * run["radius"].max())) - 1e-12
        for start in range(0, len(first), _CHUNK):
            some = first[start : start + _CHUNK]
            near = x[some] @ x[second].T
            i, j = np.nonzero(near >= min(widest, cosine))
            value = near[i, j]
            i, j = some[i], second[j]
            keep = (run["grp"][i] == run["grp"][j]) & ((i < j) if within else True)
            i, j, value = i[keep], j[keep], value[keep]
            table = run["at"][0]
            if table > 0:
                keep = ~(run["codes"][i, :table] == run["codes"][j, :table]).any(axis=1)
                i, j, value = i[keep], j[keep], value[keep]
            slack = run["radius"][i] + run["radius"][j]
            between = np.arccos(np.minimum(1, value))
            # Rounding may not decide for a ball, so both bounds keep a margin.
            sure = np.where(slack == 0, value >= cosine, between + slack < angle - 1e-9)
            maybe = (slack > 0) & ~sure & (between - slack < angle + 1e-9)
            yield i[sure], j[sure], i[maybe], j[maybe]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_runs(batches, "key"):
            bounds = run_bounds(rows.column("key").to_numpy())
            for start, end in zip(bounds[:-1], bounds[1:]):
                if end - start < 2:
                    continue
                part = rows.slice(start, end - start)
                names = ("row", "node", "grp", "at", "side", "size", "radius")
                run = {name: part.column(name).to_numpy() for name in names}
                lengths = part.column("vector").combine_chunks().value_lengths().to_numpy()
                # Lengths differ only where the keys of two buckets collide.
                pieces = [np.flatnonzero(lengths == length) for length in np.unique(lengths)]
                codes = part.column("codes").combine_chunks()
                run["codes"] = codes.flatten().to_numpy().reshape(len(part), -1)
                links, parent = np.zeros(len(part), dtype=np.int64), np.arange(len(part))
                for piece in pieces:
                    x = np.zeros((len(part), lengths[piece[0]]))
                    x[piece] = _units(part.column("vector").take(pa.array(piece)))
                    side = run["side"][piece]
                    both = piece[side == 2]
                    for first, second in ((both, both), (piece[side == 0], piece[side == 1])):
                        if not len(first) or not len(second):
                            continue
                        for i, j, open_i, open_j in pairs(run, x, first, second):
                            np.add.at(links, i, run["size"][j])
                            np.add.at(links, j, run["size"][i])
                            parent = _join(parent, i, j)
                            if len(open_i):
                                yield _found(run["row"][open_i], run["node"][open_i], run["node"][open_j], 0, True)
                hit = np.flatnonzero(links)
                if len(hit):
                    yield _found(run["row"][hit], run["node"][hit], run["node"][parent[hit]], links[hit], False)

    return compare


def _found(row: np.ndarray, node: np.ndarray, other: np.ndarray, links, is_open: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "row": row, "node": node, "other": other,
        "links": np.broadcast_to(np.asarray(links, dtype=np.int64), len(row)),
        "open": np.full(len(row), is_open),
    })


def _blocks(count: Column) -> Column:
    return F.ceil(count / BLOCK).cast("long")


def _meet(rows: DataFrame, cosine: float, name: str) -> DataFrame:
    """Compare rows of equal ``key``; the rows of one pair of blocks go to one task."""
    rows = rows.select("key", "row", "node", "grp", "at", "side", "size", "radius", "codes", "vector")
    dealt = rows.repartition("key").sortWithinPartitions("key")
    return save(dealt.mapInArrow(_compare(cosine), _FOUND), name)


def _own_block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("row"), blocks)


def _in_buckets(balls: DataFrame, first: int, last: int, cosine: float) -> DataFrame:
    """Compare balls that share a code in one of the tables ``first`` to ``last``."""
    spread = balls.select(
        "*", F.posexplode(F.slice("codes", first + 1, last - first)).alias("_at", "code")
    ).withColumn("at", F.col("_at") + F.lit(first)).withColumn("bucket", F.xxhash64("grp", "at", "code"))
    large = spread.groupBy("bucket").count().where(F.col("count") > BLOCK).select("bucket", _blocks(F.col("count")).alias("blocks"))
    spread = spread.join(large, "bucket", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = spread.withColumn("own", _own_block(F.col("blocks")))
    paired = own.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with"))
    low, high = F.least("own", "with"), F.greatest("own", "with")
    side = F.when(F.col("own") == F.col("with"), 2).when(F.col("own") < F.col("with"), 0).otherwise(1)
    return _meet(
        paired.withColumn("key", F.xxhash64("bucket", low, high)).withColumn("side", side), cosine, "vector-links"
    )


def _member_by_member(open_pairs: DataFrame, members: DataFrame, cosine: float) -> DataFrame:
    """Compare the members of two balls whose radii leave open which of them are linked."""
    sizes = members.groupBy("node").agg(_blocks(F.count("*")).alias("blocks"))
    pairs = open_pairs.select(F.col("node").alias("a"), F.col("other").alias("b"))
    for end in ("a", "b"):
        pairs = pairs.join(sizes.select(F.col("node").alias(end), F.col("blocks").alias(f"{end}_blocks")), end)
    sides = None
    for side, (end, other) in enumerate((("a", "b"), ("b", "a"))):
        rows = pairs.withColumnRenamed(end, "node").join(members, "node").withColumn("own", _own_block(F.col(f"{end}_blocks")))
        rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias("with"))
        ends, at = ("node", other), ("own", "with")
        key = F.xxhash64(*(ends if side == 0 else ends[::-1]), *(at if side == 0 else at[::-1]))
        rows = rows.select(
            key.alias("key"), "row", "node", "grp", F.lit(0).alias("at"), F.lit(side).alias("side"),
            F.lit(1).alias("size"), F.lit(0.0).alias("radius"), F.array(F.lit(0).cast("long")).alias("codes"), "vector",
        )
        sides = rows if sides is None else sides.unionByName(rows)
    return _meet(sides, cosine, "member-links")


def _into_balls(vectors: DataFrame, rows: int, angle: float) -> DataFrame:
    """Give each row its ball's ``node`` (the row of its centre) and its distance ``off`` from there."""
    bits = min(62, 8 + math.ceil(math.log2(rows + 1)))
    signed = save(vectors.withColumn("near", F.get(_codes(1, bits, seed=1)("vector"), 0)), "signed-vectors")
    centres = (
        signed.groupBy("grp", "near").agg(F.count("*").alias("many"), F.min("row").alias("centre"))
        .where("many > 1").join(signed.select(F.col("row").alias("centre"), F.col("vector").alias("middle")), "centre")
        .drop("many")
    )
    off = F.arrow_udf(_angles, "double")("vector", "middle")
    measured = signed.join(centres, ["grp", "near"], "left").withColumn("off", off)
    inside = F.coalesce(F.col("off") <= angle * RADIUS, F.lit(False))
    members = measured.select(
        "row", "grp", "vector",
        F.when(inside, F.col("centre")).otherwise(F.col("row")).alias("node"),
        F.when(inside & (F.col("row") != F.col("centre")), F.col("off")).otherwise(0.0).alias("off"),
    )
    members = save(members, "balls")
    drop(signed)
    return members


def link_vectors(vectors: DataFrame, cosine: float = 0.93, recall: float = 0.999) -> DataFrame:
    """Links and groups among ``vectors``: ``row`` (unique long), ``grp`` (long) and ``vector``.

    Only vectors of one ``grp`` are compared; all of a group have one length, and none is zero.
    Returns ``row``, ``links`` (other vectors with a cosine of ``cosine`` or more) and ``node``,
    equal for vectors that links connect. A pair at the very threshold is found with the
    probability ``recall``, a closer one almost surely; a found pair is never below it.
    Pass a saved table, as its rows are read more than once.
    """
    rows, angle = vectors.count(), math.acos(cosine)
    members = _into_balls(vectors, rows, angle)
    balls = members.groupBy("node").agg(F.count("*").alias("size"), F.max("off").alias("radius"))
    balls = balls.join(members.where("row = node").drop("off", "node"), balls.node == F.col("row")).drop("row")
    largest = members.where("row = node").groupBy("grp").count().agg(F.max("count")).first()[0] or 0
    bits = min(31, max(1, math.ceil(math.log2(largest / BUCKET + 1))))
    tables = math.ceil(math.log(1 - recall) / math.log(1 - (1 - angle / math.pi) ** bits))
    balls = save(balls.withColumn("row", F.col("node")).withColumn("codes", _codes(tables, bits, seed=2)("vector")), "centres")
    found = [
        _in_buckets(balls, first, min(tables, first + TABLES_AT_ONCE), cosine)
        for first in range(0, tables, TABLES_AT_ONCE)
    ]
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    single = _member_by_member(links.where("open"), members, cosine)
    edges = links.where("not open").unionByName(single).where("node <> other")
    groups = components(edges.select(F.col("node").alias("a"), F.col("other").alias("b")).distinct())
    by_ball = links.where("not open").groupBy("node").agg(F.sum("links").alias("of_ball"))
    by_row = single.groupBy("row").agg(F.sum("links").alias("of_row"))
    return (
        members.select("row", "node")
        .join(balls.select("node", "size"), "node")
        .join(by_ball, "node", "left").join(by_row, "row", "left").join(groups, "node", "left")
        .select(
            "row",
            (F.col("size") - 1 + F.coalesce("of_ball", F.lit(0)) + F.coalesce("of_row", F.lit(0))).alias("links"),
            F.coalesce("component", "node").alias("node"),
        )
    )


def _has_direction(vector: Column) -> Column:
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda c: c != 0), F.lit(False))


def linked_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links among the ``embeddings`` of each label, at a cosine of 0.93 or more.

    One row per input row: ``vec_id``, ``n_links`` (other rows linked to it directly),
    ``component_id`` (the smallest ``vec_id`` that links lead to, its own included) and
    ``kept`` (whether that is its own). Rows without a label, and vectors that are null, empty,
    zero or hold a null or non-finite entry, have no links and stay. Vectors of different
    lengths are never linked. Repeated rows count as separate vectors, so they are linked.
    """
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    table = save(
        table.select(
            F.monotonically_increasing_id().alias("row"), "vec_id",
            F.when(F.col("label").isNotNull() & _has_direction(F.col("embedding")), F.xxhash64("label", F.size("embedding"))).alias("grp"),
            F.col("embedding").alias("vector"),
        ),
        "vectors",
    )
    links = save(link_vectors(table.where("grp is not null").drop("vec_id")), "linked-vectors")
    rows = table.select("row", "vec_id").join(links, "row", "left")
    smallest = rows.where("links > 0").groupBy("node").agg(F.min("vec_id").alias("component_id"))
    return rows.join(smallest, "node", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
