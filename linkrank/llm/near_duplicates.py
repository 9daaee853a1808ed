"""Exact Jaccard join of documents on their word n-grams.

Two documents are linked when their sets of n-grams are similar enough. The join
finds every link between different sets, and returns the groups that links form.

1. Documents with equal sets form a class; one of them stands for it.
2. Sets that share one of a few min-hashes meet in a task with their texts, and
   signature trees there leave few pairs to compare. This settles nearly all
   links, whole groups of near copies included.
3. Similar sets always share an element of their prefixes (the first elements in
   one global order, enough of them that a pair without a common one is too
   different). Sets that share such an element, but did not meet in step 2 and are
   not in one group yet, go through signature trees again, on signatures alone,
   and the pairs left are compared exactly.

So no link is missed, and groups of copies never become all their pairs. Elements
that very many documents share come last in the global order, which keeps common
passages out of the prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.components import components
from linkrank.llm.joins import narrow_side
from linkrank.llm.runs import run_bounds, whole_runs
from linkrank.llm.scratch import drop, save
from linkrank.llm.signature_tree import FAN_OUT, leaves, possible_pairs, signature
from linkrank.llm.words import hashed_documents, ngrams

MEETINGS = 3
#: At most this many elements are put last for being common; they are broadcast.
MOST_COMMON = 100_000
#: Rows of one group that are compared in one task; larger groups are cut into blocks.
BLOCK = 5_000

#: Sets with more elements are also compared by histogram.
LARGE = 800

_FACTORS = np.random.default_rng(496).integers(0, 2**63, (MEETINGS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_DESCRIBED = {
    "doc_id": "long", "size": "long", "id1": "long", "id2": "long",
    "meetings": "array<long>", "lowest": "array<long>", "bits": "binary",
}


def shingle_sets(texts: list[str | None], n: int) -> Iterator[np.ndarray]:
    """The sorted distinct ``n``-grams of each text, A-Z in lower case.

    A text with fewer words has its whole word sequence as its only element; one
    without words has the empty set.
    """
    for words in hashed_documents(texts, lower=True):
        yield np.unique(ngrams(words, min(n, max(len(words), 1)))) + np.uint64(0 < len(words) < n)


def prefix_size(size: int, percent: int) -> int:
    """Elements of a set of which similar sets share one: all but the required overlap, and one."""
    return size - -(-percent * size // 100) + 1 if size else 0


def prefix(lowest: np.ndarray, size: int, percent: int, common: np.ndarray) -> np.ndarray | None:
    """The first elements of a set when sorted by hash with ``common`` ones last.

    ``lowest`` are the set's elements with the smallest hashes; None if they do not
    tell the prefix.
    """
    places = np.minimum(np.searchsorted(common, lowest), max(len(common) - 1, 0))
    last = common[places] == lowest if len(common) else np.zeros(len(lowest), bool)
    wanted, first = prefix_size(size, percent), lowest[~last]
    if len(first) < wanted and len(lowest) < size:
        return None
    return np.concatenate([first, lowest[last]])[:wanted]


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    """A column of lists of longs."""
    ends = np.cumsum([0] + [len(x) for x in arrays]).astype(np.int32)
    values = np.concatenate([*arrays, np.empty(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def histogram(elements: np.ndarray) -> bytes | None:
    """How many elements of a large set fall in each of 1,024 ranges; None for a small one.

    Signatures of large sets have nearly all bits set and rule out little; these do.
    """
    if len(elements) <= LARGE:
        return None
    counts = np.bincount((elements >> np.uint64(30)).astype(np.int64) % 1024, minlength=1024)
    return counts.astype(np.uint32).tobytes()


def _described(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document: set size, two hashes that identify the set, min-hashes, lowest elements, signature."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, meetings, lowest, bits = [], [], [], [], []
            for found in shingle_sets(batch.column("text").to_pylist(), n):
                sizes.append(len(found))
                ids.append((found.sum(dtype=np.uint64), (found * found).sum(dtype=np.uint64)))
                hashes = found * _FACTORS
                meetings.append((hashes ^ (hashes >> np.uint64(32))).min(axis=1, initial=np.iinfo(np.uint64).max))
                lowest.append(found[: 2 * prefix_size(len(found), percent) + 16])
                bits.append(signature(found).tobytes())
            ids = np.array(ids, np.uint64).reshape(-1, 2).view(np.int64)
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids[:, 0]), pa.array(ids[:, 1])]
            columns += [_lists(meetings), _lists(lowest), pa.array(bits, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=list(_DESCRIBED))

    return docs.select("doc_id", "text").mapInArrow(describe, ", ".join(map(" ".join, _DESCRIBED.items())))


def _prefixes(sets: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``doc_id`` and ``element`` for the prefix of each set.

    Elements in very many prefixes are put last. Only sets that are mostly made of
    such elements need their texts again.
    """
    spark = sets.sparkSession
    size = F.col("size")
    leading = size - F.ceil(size * percent / 100) + 1
    counted = save(sets.select(F.explode(F.slice("lowest", F.lit(1), leading.cast("int"))).alias("element")).groupBy("element").count(), "elements")
    total = counted.agg(F.sum("count")).first()[0] or 0
    common = counted.where(F.col("count") > max(200, total // MOST_COMMON)).select("element").toArrow()
    drop(counted)
    shared = spark.sparkContext.broadcast(np.sort(common.column(0).to_numpy().view(np.uint64)))

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lowest, sizes = batch.column("lowest"), batch.column("size").to_pylist()
            values, ends = lowest.flatten().to_numpy().view(np.uint64), np.cumsum(lowest.value_lengths().to_numpy())
            found = [prefix(x, size, percent, shared.value) for x, size in zip(np.split(values, ends[:-1]), sizes)]
            known = pa.array([x is not None for x in found])
            lists = _lists([values[:0] if x is None else x for x in found])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), known, lists], names=["doc_id", "known", "prefix"])

    def read_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column("text").to_pylist(), n)
            lists = _lists([prefix(x, len(x), percent, shared.value) for x in sets])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=["doc_id", "prefix"])

    ordered = save(sets.select("doc_id", "size", "lowest").mapInArrow(order, "doc_id long, known boolean, prefix array<long>"), "prefixes")
    unknown = narrow_side(ordered.where("not known").select("doc_id").distinct())
    unknown = docs.select("doc_id", "text").join(unknown, "doc_id")
    again = unknown.mapInArrow(read_again, "doc_id long, prefix array<long>")
    return ordered.where("known").select("doc_id", "prefix").unionByName(again)


def _meetings(keys: DataFrame) -> DataFrame:
    """``doc_id``, ``turn``, ``group`` and ``split`` for the rows of ``keys`` whose ``key`` others share.

    A key with more than ``BLOCK`` rows is split: each row goes to one block, and four
    rows go to all of them. Near copies are linked across blocks by way of those four,
    however many there are. What stays apart is left to the prefixes.
    """
    mixed = F.xxhash64("doc_id")
    four = F.array(F.min("doc_id"), F.max("doc_id"), F.min_by("doc_id", mixed), F.max_by("doc_id", mixed))
    sizes = keys.groupBy("key").agg(F.count("*").alias("rows"), four.alias("everywhere")).where("rows > 1")
    blocks = F.ceil(F.col("rows") / BLOCK).cast("int")
    own = F.pmod(mixed, blocks).cast("int")
    places = F.when(F.array_contains("everywhere", F.col("doc_id")), F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(own))
    met = keys.join(sizes, "key").select("doc_id", "turn", "key", "rows", own.alias("own"), F.explode(places).alias("place"))
    split = F.col("rows") > BLOCK
    group = F.when(split, F.xxhash64("key", "place")).otherwise(F.col("key"))
    return met.select("doc_id", "turn", group.alias("group"), (split & (F.col("own") == F.col("place"))).alias("split"))


def _by_element(rows: DataFrame, component: DataFrame) -> DataFrame:
    """``doc_id`` and ``group`` for sets that share an ``element`` and are not all in one component.

    An element of more than ``BLOCK`` rows is cut into blocks. Only pairs of different
    components have to meet there, so the rows of its largest component are not paired
    with each other: they go to the blocks of the other rows, which are few where
    near copies make an element common.
    """
    large = save(rows.groupBy("element").count().where(F.col("count") > BLOCK).select("element"), "large-elements")
    few = rows.join(large, "element", "left_anti").select("doc_id", F.col("element").alias("group"))
    if large.isEmpty():
        return few
    many = rows.join(large, "element").join(component, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    parts = many.groupBy("element", "component").count().groupBy("element").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"),
        F.max("count").alias("inside"), (F.sum("count") - F.max("count")).alias("outside"),
    )
    blocks = lambda count: F.ceil(F.col(count) / BLOCK).cast("int")
    all_of = lambda count: F.sequence(F.lit(0), blocks(count) - 1)
    own = lambda count: F.pmod(F.xxhash64("doc_id"), blocks(count)).cast("int")
    met = many.join(parts, "element")
    inside = met.where("component = main").select(
        "doc_id", "element", own("inside").alias("one"), F.explode(all_of("outside")).alias("other")
    )
    outside = met.where("component <> main").withColumn("own", own("outside"))
    across = outside.select("doc_id", "element", F.explode(all_of("inside")).alias("one"), F.col("own").alias("other"))
    # Rows of one outer block already met beside the largest component; two blocks are told apart by a negative number.
    pairs = outside.select("doc_id", "element", "own", F.explode(all_of("outside")).alias("with")).where("own <> with")
    pairs = pairs.select("doc_id", "element", (-1 - F.least("own", "with")).alias("one"), F.greatest("own", "with").alias("other"))
    dealt = inside.unionByName(across).unionByName(pairs)
    return few.unionByName(dealt.select("doc_id", F.xxhash64("element", "one", "other").alias("group")))


def _gathered(groups: DataFrame, described: DataFrame) -> DataFrame:
    """The rows of ``described`` for each group, sorted by group inside a task."""
    return described.join(narrow_side(groups), "doc_id").repartition("group").sortWithinPartitions("group")


class _Forest:
    """Groups of rows linked so far."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def roots(self) -> np.ndarray:
        """The root of every row."""
        found = np.array(self.parent)
        while (found != found[found]).any():
            found = found[found]
        return found

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have at least this Jaccard similarity."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


_EDGES = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _links_where_texts_meet(met: DataFrame, n: int, percent: int) -> DataFrame:
    """Links that connect what is similar within each group of ``doc_id`` and ``text``."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "group"):
            ids = table.column("doc_id").to_pylist()
            sets = list(shingle_sets(table.column("text").to_pylist(), n))
            bounds = run_bounds(table.column("group").to_numpy()).tolist()
            edges = []
            for start, end in zip(bounds, bounds[1:]):
                group, forest = sets[start:end], _Forest(end - start)
                bits, sizes = np.array([signature(x) for x in group]), np.array([len(x) for x in group])
                for left, right in possible_pairs(bits, sizes, percent):
                    roots = forest.roots()
                    apart = roots[left] != roots[right]
                    left, right = left[apart], right[apart]
                    for a, b in zip(left.tolist(), right.tolist()):
                        one, other = forest.root(a), forest.root(b)
                        if one != other and similar(group[a], group[b], percent):
                            forest.parent[one] = other
                            edges.append({"a": ids[start + a], "b": ids[start + b]})
            yield pa.RecordBatch.from_pylist(edges, _EDGES)

    return met.select("group", "doc_id", "text").mapInArrow(link, "a long, b long")


def _possible_in_groups(
    group: np.ndarray, bits: np.ndarray, sizes: np.ndarray, percent: int, component: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Possible pairs of different components inside each run of ``group``.

    Groups that fit in one node are compared at once.
    """
    bounds = run_bounds(group)
    lengths = np.diff(bounds)
    left = np.repeat(bounds[1:], lengths) - np.arange(len(group))  # rows to the end of the group
    small = np.repeat(lengths <= FAN_OUT, lengths)
    rows = leaves(bits, sizes, component)
    for step in range(1, FAN_OUT):
        a = np.flatnonzero(small & (left > step))
        keep = rows.possible(a, a + step, percent)
        yield a[keep], a[keep] + step
    for start, end in zip(bounds[:-1][lengths > FAN_OUT].tolist(), bounds[1:][lengths > FAN_OUT].tolist()):
        for a, b in possible_pairs(bits[start:end], sizes[start:end], percent, component[start:end]):
            yield a + start, b + start


def _pairs_left(met: DataFrame, percent: int) -> DataFrame:
    """Pairs that signatures can't rule out, of sets that never met and aren't in one group."""

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "group"):
            table = table.combine_chunks()
            column = lambda name: table.column(name).to_numpy()
            ids, sizes, component = column("doc_id"), column("size"), column("component")
            meetings = np.stack([column(f"meeting{i}") for i in range(MEETINGS)], axis=1)
            bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), np.uint64).reshape(len(ids), -1)
            group = column("group")
            for a, b in _possible_in_groups(group, bits, sizes, percent, component):
                new = (meetings[a] != meetings[b]).all(axis=1)
                a, b = a[new], b[new]
                large = (sizes[a] > LARGE) & (sizes[b] > LARGE)
                a, b = ids[a], ids[b]
                columns = [pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(large)]
                yield pa.RecordBatch.from_arrays(columns, names=["a", "b", "large"])

    return met.mapInArrow(pair, "a long, b long, large boolean").distinct()


def _pairs_by_histogram(pairs: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Drop pairs of large sets whose histograms overlap too little."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [histogram(x) for x in shingle_sets(batch.column("text").to_pylist(), n)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.binary())], names=["doc_id", "counts"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("counts_a"), batch.column("counts_b")):
                x, y = (np.frombuffer(c.as_buffer(), np.uint32).astype(np.int64) for c in (one, other))
                keep.append(bool((100 + percent) * np.minimum(x, y).sum() >= percent * (x.sum() + y.sum())))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    large = pairs.where("large")
    ends = save(large.select(F.col("a").alias("doc_id")).union(large.select("b")).distinct(), "large-ends")
    texts = docs.select("doc_id", "text").join(narrow_side(ends), "doc_id")
    counts = save(texts.mapInArrow(count, "doc_id long, counts binary").where("counts is not null").dropDuplicates(["doc_id"]), "histograms")
    side = lambda name: counts.select(F.col("doc_id").alias(name), F.col("counts").alias(f"counts_{name}"))
    kept = large.select("a", "b").join(side("a"), "a").join(side("b"), "b").mapInArrow(compare, "a long, b long")
    kept = save(pairs.where("not large").select("a", "b").unionByName(kept), "pairs")
    drop(ends, counts)
    return kept


def _compared(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs of documents that are similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (shingle_sets(batch.column(name).to_pylist(), n) for name in ("text_a", "text_b"))
            keep = pa.array([similar(x, y, percent) for x, y in zip(left, right)], pa.bool_())
            yield batch.select(["a", "b"]).filter(keep)

    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Documents are
    linked at ``percent`` Jaccard similarity of their ``n``-grams, and a component
    is named after its smallest id. Documents without words are linked with
    nothing. Rows that repeat an id count as one document if their texts agree; a
    row without an id gets a component only through documents with equal sets.
    """
    described = save(_described(docs, n, percent), "described")
    named = save(described.select("doc_id", "size", "id1", "id2"), "named-sets")
    filled = described.where("size > 0 and doc_id is not null")
    classes = save(filled.groupBy("id1", "id2").agg(F.min("doc_id").alias("first")), "classes")
    # One row for each different set.
    first = classes.select("id1", "id2", F.col("first").alias("doc_id"))
    sets = save(filled.join(first, ["id1", "id2", "doc_id"], "left_semi").dropDuplicates(["doc_id", "id1", "id2"]), "sets")
    drop(described)

    keys = sets.select("doc_id", F.posexplode("meetings").alias("turn", "key"))
    keys = save(keys.select("doc_id", "turn", F.xxhash64("turn", "key").alias("key")), "meetings")
    groups = save(_meetings(keys), "groups")
    links = save(_links_where_texts_meet(_gathered(groups.select("doc_id", "group"), docs.select("doc_id", "text")), n, percent), "links")
    # Sets of a split key only met those of their own block.
    blocks = groups.where("split").groupBy("doc_id").agg(
        *[F.max(F.when(F.col("turn") == i, F.col("group"))).alias(f"block{i}") for i in range(MEETINGS)]
    )
    blocks = save(blocks, "blocks")
    drop(keys, groups)
    grouped = components(links)

    component = grouped.withColumnRenamed("node", "doc_id")
    prefixes = _prefixes(sets, docs, n, percent).join(component, "doc_id", "left")
    elements = save(
        prefixes.select("doc_id", F.coalesce("component", "doc_id").alias("component"), F.explode("prefix").alias("element")),
        "elements",
    )
    grouped_sets = save(
        sets.join(component, "doc_id", "left").join(blocks, "doc_id", "left").select(
            "doc_id", "size", F.coalesce("component", "doc_id").alias("component"), "bits",
            *[F.coalesce(f"block{i}", F.col("meetings")[i]).alias(f"meeting{i}") for i in range(MEETINGS)],
        ),
        "grouped-sets",
    )
    drop(sets, blocks)
    shared = elements.groupBy("element").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    apart = save(elements.join(shared.where("low < high"), "element").select("doc_id", "element"), "apart")
    drop(elements)
    groups = save(_by_element(apart, component), "groups")
    drop(apart)
    possible = save(_pairs_left(_gathered(groups, grouped_sets), percent), "pairs")
    drop(groups, grouped_sets)
    pairs = _pairs_by_histogram(possible, docs, n, percent)
    drop(possible)
    if not pairs.isEmpty():
        ends = save(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "pair-ends")
        needed = save(docs.select("doc_id", "text").join(narrow_side(ends), "doc_id").dropDuplicates(["doc_id"]), "pair-texts")
        more = save(_compared(pairs, needed, n, percent), "links")
        drop(ends, needed)
        grouped = components(links.unionByName(more))

    names = classes.join(grouped.withColumnRenamed("node", "first"), "first", "left").select(
        "id1", "id2", F.coalesce("component", "first").alias("component_id")
    )
    return named.join(names, ["id1", "id2"], "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_of_each_group(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` whose id names their group.

    Of rows that agree in id and text one stays, also where the id is null. Documents
    without words are groups of their own.
    """
    groups = near_duplicate_groups(docs, n, percent)
    dropped = groups.where("component_id <> doc_id").select("doc_id").distinct()
    kept = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    repeated = save(docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    same_id = kept["doc_id"].eqNullSafe(repeated["doc_id"])
    once = kept.join(repeated, same_id, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, same_id, "left_anti").unionByName(once)


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked at 90% similarity of their 3-word shingles."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicate_groups(docs, n=3, percent=90)
