"""Fixed-iteration PageRank over a directed edge table.

The ranking follows these rules exactly (they differ from textbook PageRank):

* ``R0(u) = 1.0`` for every node ``u`` with an out-edge.
* ``S_k(v)`` is the sum of ``R_{k-1}(u) / deg(u)`` over edges ``(u, v)`` whose
  source ``u`` is ranked in ``R_{k-1}``.
* ``R_k(v) = S_k(v) * damping + 1 - damping``, evaluated left to right, and
  only for nodes whose sum has at least one term.  A node that receives
  nothing drops out of the vector; ranks are not normalised and a dead end's
  rank is never passed on.

With ``multigraph=False`` repeated edges are ignored (``E`` is a set); with
``multigraph=True`` every edge row carries its own share (``E`` is a bag).

Physical plan
-------------
The edge table is the large input and is arranged once:

1. The edges are held while they are counted per source. Their number sets the number of
   partitions, so that partitions keep their size as the graph grows.
2. Sources with more than a fair partition share of the edges are hot. Fewer than
   ``partitions`` sources can be, so their table has a proven size bound.
3. Edges of ordinary sources are hash-partitioned on ``src`` (and optionally persisted);
   edges of hot sources stay spread by their ``(src, dst)`` hash.
4. A per-source table holds the degree and the hot flag, also partitioned on ``src``.

Each iteration then needs one shuffle. The previous rank vector comes out of the
contribution sum hash-partitioned on the node, exactly as the edges and the degree table
are, so it meets both without an exchange. Hot sources' shares (at most ``partitions`` rows)
are broadcast to their spread-out edges. Contributions are summed with map-side partial
aggregation, which also absorbs hot targets, and that sum is the iteration's only shuffle.

Adaptive execution is off while a graph is in use: it may change the number of partitions of
a vector, and a checkpoint made under it forgets how it is partitioned. Either would cost a
second shuffle in the next step.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.sources import fs

DAMPING = 0.85
DEFAULT_ITERATIONS = 10

# Iterations between reliable checkpoints of the rank vector: bounds both the
# work a lost executor costs and the size of the plan Spark re-optimises.
DEFAULT_CHECKPOINT_EVERY = 2

# Distinct edges in a partition of the arranged graph: some 100 MB with names of usual length.
EDGES_PER_PARTITION = 2_000_000

# With fewer edges in a partition, starting its tasks takes longer than ranking them.
FEWEST_EDGES_PER_PARTITION = 250_000

# Marking the edges that lead onward costs about as much as two iterations.
MARK_FROM_ITERATIONS = 5

_HOT_SCHEMA = "src string"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_ADAPTIVE = "spark.sql.adaptive.enabled"

_STATE_DIR = re.compile(r"^iteration=(\d+)$")


@dataclass
class RankGraph:
    """Edges arranged for the iteration, plus the per-source table.

    ``edges``: ``src, dst`` (and ``weight`` for a multigraph) of ordinary
    sources, hash-partitioned on ``src``.
    ``hot_edges``: the same columns for hot sources, spread over all
    partitions; ``None`` when no source is hot.
    Both may have ``onward``: whether the target has out-edges itself.
    ``sources``: ``src, deg, hot``, one row per node with an out-edge,
    hash-partitioned on ``src``.

    Iterate in a ``with`` block: it keeps the session's shuffles at ``partitions``, so that
    ranks stay where the edges are, and releases the graph at its end.
    """

    edges: DataFrame
    sources: DataFrame
    multigraph: bool
    partitions: int
    hot_edges: DataFrame | None = None
    held: list[DataFrame] = field(default_factory=list)
    _settings: dict[str, str] = field(default_factory=dict)

    def initial_ranks(self) -> DataFrame:
        """``R0``: rank 1.0 for every node with an out-edge."""
        return self.sources.select(F.col("src").alias("node"), F.lit(1.0).alias("rank"))

    def onward(self) -> RankGraph:
        """The graph without edges into dead ends, if these are marked.

        A dead end passes nothing on, so only the last iteration needs its rank.
        """
        if "onward" not in self.edges.columns:
            return self
        hot = None if self.hot_edges is None else self.hot_edges.where("onward")
        return replace(self, edges=self.edges.where("onward"), hot_edges=hot)

    def release(self) -> None:
        """Drop the persisted graph.  Call after the last action that needs it."""
        for frame in self.held:
            frame.unpersist()
        self.held.clear()

    def __enter__(self) -> "RankGraph":
        conf = self.edges.sparkSession.conf
        for key, value in ((_SHUFFLE_PARTITIONS, str(self.partitions)), (_ADAPTIVE, "false")):
            self._settings[key] = conf.get(key)
            conf.set(key, value)
        return self

    def __exit__(self, *exc) -> None:
        for key, value in self._settings.items():
            self.edges.sparkSession.conf.set(key, value)
        self.release()


def prepare_graph(
    edges: DataFrame,
    *,
    multigraph: bool = False,
    grouped_dedup: bool = False,
    partitions: int | None = None,
    cache: bool = False,
    mark_onward: bool = False,
    storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK,
) -> RankGraph:
    """Arrange an edge table (``src``, ``dst``; null-free) for ranking.

    By default all edges are de-duplicated first and the distinct set is then
    shuffled to its source's partition.  ``grouped_dedup`` instead shuffles
    the raw edges once and drops repeated targets inside each source's
    partition group, saving one edge shuffle when repeats are rare.  Both ways
    give the same edge set.  A multigraph keeps repeats as a ``weight`` per
    distinct edge.  Edges of hot sources are never gathered on one partition.

    The prepared edges are held while their sources are counted, and the
    arranged tables are filled from that copy, so the input is read once.
    Sources with more than a fair partition share of the edges are hot.

    ``partitions`` is the number of edge partitions. By default there is one for every
    :data:`EDGES_PER_PARTITION` edges, and at least ``spark.sql.shuffle.partitions``. A graph
    too small to give each of these :data:`FEWEST_EDGES_PER_PARTITION` edges gets fewer, but
    one for each core.

    ``cache`` persists the arranged edges and the source table; release them
    with :meth:`RankGraph.release` (or a ``with`` block) after the result has
    been written.  A graph with hot sources is always held, because each of
    its iterations is cut from the plan.

    ``mark_onward`` marks edges whose target has out-edges itself. :func:`iterate` then leaves
    the others out until its last step.
    """
    pairs = edges.select("src", "dst")
    if grouped_dedup and not multigraph:
        staged = pairs
    elif multigraph:
        staged = pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))
    else:
        staged = pairs.distinct()
    return arrange(
        staged,
        {"deg": F.sum("weight") if multigraph else F.count(F.lit(1))},
        dedup=grouped_dedup and not multigraph, mark_onward=mark_onward,
        multigraph=multigraph, partitions=partitions, cache=cache, storage_level=storage_level,
    )


def arrange(
    staged: DataFrame,
    degrees: dict[str, Column],
    *,
    dedup: bool = False,
    mark_onward: bool = False,
    multigraph: bool = False,
    partitions: int | None = None,
    cache: bool = False,
    storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK,
) -> RankGraph:
    """Lay out an edge table by source; ``degrees`` are sums over the edges of one source.

    ``staged`` has ``src``, ``dst`` and any columns that the ranking needs on an edge. With
    ``dedup`` it may hold repeated rows. The other arguments are those of :func:`prepare_graph`.
    """
    staged = staged.persist(storage_level)
    n, hot = _hot_sources(staged.select("src"), partitions)

    if mark_onward:
        linking = staged.select(F.col("src").alias("dst")).distinct().withColumn("_links", F.lit(True))
        marked = staged.join(linking, "dst", "left").select(*staged.columns, F.col("_links").isNotNull().alias("onward"))
        marked = marked.persist(storage_level)
        marked.count()
        staged.unpersist()
        staged = marked
    if hot is None:
        cold_pairs, hot_pairs = staged, None
    else:
        tagged = staged.join(F.broadcast(hot.select("src", F.lit(True).alias("_hot"))), "src", "left")
        cold_pairs = tagged.where(F.col("_hot").isNull()).drop("_hot")
        # No more tasks than the other edges have, however finely the input was cut.
        hot_pairs = tagged.where(F.col("_hot")).drop("_hot").coalesce(n)

    cold, hot_edges = cold_pairs.repartition(n, "src"), hot_pairs
    if dedup:
        # Ordinary sources are already on one partition: drop repeats in place.
        cold = cold.dropDuplicates(["src", "dst"])
        hot_edges = None if hot_pairs is None else hot_pairs.distinct().coalesce(n)

    # With hot sources every iteration is cut from the plan (see `iterate`),
    # so the arranged edges are held; otherwise each cut would rebuild them.
    cache = cache or hot_edges is not None
    if cache:
        cold = cold.persist(storage_level)
        if hot_edges is not None:
            hot_edges = hot_edges.persist(storage_level)
    arranged = cold if hot_edges is None else cold.unionByName(hot_edges)
    sources = arranged.groupBy("src").agg(*[degree.alias(name) for name, degree in degrees.items()])
    if hot is None:
        sources = sources.withColumn("hot", F.lit(False))
    else:
        flags = F.broadcast(hot.select("src", F.lit(True).alias("_hot")))
        sources = sources.join(flags, "src", "left").select(
            "src", *degrees, F.coalesce(F.col("_hot"), F.lit(False)).alias("hot")
        )
    sources = sources.repartition(n, "src")
    graph = RankGraph(
        edges=cold, sources=sources, multigraph=multigraph, partitions=n, hot_edges=hot_edges
    )
    if cache:
        graph.sources = sources.persist(storage_level)
        graph.held = [x for x in (cold, hot_edges, graph.sources) if x is not None]
        # Fill the arranged tables from the staged copy, then let it go.
        for frame in graph.held:
            frame.count()
        staged.unpersist()
    else:
        graph.held = [staged]
    return graph


def _hot_sources(sources: DataFrame, partitions: int | None) -> tuple[int, DataFrame | None]:
    """The number of partitions, and the sources holding more than a fair share of the edge rows.

    Fewer than ``partitions`` sources can exceed it, so the table brought to the
    driver and broadcast has a proven size bound.  It is ``None`` when no source is hot.
    """
    spark = sources.sparkSession
    counts = sources.groupBy("src").agg(F.count(F.lit(1)).alias("rows"))
    total = sources.count()
    n = partitions or _partitions(spark, total)
    hot_rows = counts.where(F.col("rows") > math.ceil(total / n)).select("src").collect()
    return n, spark.createDataFrame(hot_rows, _HOT_SCHEMA) if hot_rows else None


def _partitions(spark: SparkSession, edges: int) -> int:
    useful = max(spark.sparkContext.defaultParallelism, math.ceil(edges / FEWEST_EDGES_PER_PARTITION))
    usual = min(int(spark.conf.get(_SHUFFLE_PARTITIONS)), useful)
    return max(usual, math.ceil(edges / EDGES_PER_PARTITION))


def along_edges(graph: RankGraph, shares: DataFrame) -> DataFrame:
    """Join ``shares``, at most one row per source (``src``, ``hot``, ...), to the edges.

    The edges stay where they are.
    """
    ordinary = shares.where(~F.col("hot")).drop("hot").hint("shuffle_hash")
    rows = ordinary.join(graph.edges, "src")
    if graph.hot_edges is None:
        return rows
    # At most `partitions` hot sources: a broadcast with a proven bound.
    hot = F.broadcast(shares.where(F.col("hot")).drop("hot"))
    return rows.unionByName(graph.hot_edges.join(hot, "src"))


def contributions(graph: RankGraph, ranks: DataFrame) -> DataFrame:
    """What each edge passes on in one iteration: ``src``, ``dst``, ``contribution``."""
    shares = (
        ranks.withColumnRenamed("node", "src")
        .join(graph.sources.hint("shuffle_hash"), "src")
        .select("src", "hot", (F.col("rank") / F.col("deg")).alias("share"))
    )
    value = F.col("share") * F.col("weight") if graph.multigraph else F.col("share")
    return along_edges(graph, shares).select("src", "dst", value.alias("contribution"))


def rank_step(graph: RankGraph, ranks: DataFrame, damping: float = DAMPING) -> DataFrame:
    """One iteration: ``R_k`` from ``R_{k-1}`` (columns ``node``, ``rank``)."""
    passed = contributions(graph, ranks)
    totals = passed.groupBy(F.col("dst").alias("node")).agg(F.sum("contribution").alias("total"))
    return damp(totals, damping).select("node", "rank")


def damp(totals: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Add ``rank = total * damping + 1 - damping``, evaluated left to right."""
    return totals.withColumn(
        "rank", F.col("total") * F.lit(damping) + F.lit(1.0) - F.lit(damping)
    )


def iterate(
    graph: RankGraph,
    iterations: int = DEFAULT_ITERATIONS,
    *,
    damping: float = DAMPING,
    state_dir: str | None = None,
    checkpoint_every: int | None = None,
    on_iteration: Callable[[int], None] | None = None,
) -> DataFrame:
    """Run ``iterations`` steps and return ``R_n`` (``node``, ``rank``).

    ``state_dir``: write each completed iteration's rank vector to
    ``state_dir/iteration=k`` and read it back.  A later call with the same
    folder resumes after the last complete iteration, so a stopped job skips
    or repeats nothing.  The written vectors also cut the lineage.

    ``checkpoint_every``: without a state folder, cut the lineage with a
    reliable checkpoint every so many iterations, so that a lost executor
    recomputes at most that many steps.  A graph with hot sources is cut
    after every iteration.

    ``on_iteration(k)`` is called after iteration ``k`` is complete
    (only when ranks are materialised: with ``state_dir`` or a checkpoint).
    """
    if iterations < 0:
        raise ValueError("iterations must be >= 0")
    spark = graph.edges.sparkSession
    start, ranks, onward = 0, graph.initial_ranks(), graph.onward()
    fs.scratch_root(spark)
    if state_dir is not None:
        _claim_state(graph, state_dir, damping)
        start, saved = _last_saved(spark, state_dir, iterations)
        if saved is not None:
            ranks = saved
    if graph.hot_edges is not None:
        # The hot branch reads the vector a second time: cut it every step.
        checkpoint_every = 1
    for k in range(start + 1, iterations + 1):
        whole = state_dir is not None or k == iterations
        ranks = rank_step(graph if whole else onward, ranks, damping)
        if state_dir is not None:
            path = f"{state_dir.rstrip('/')}/iteration={k:05d}"
            ranks.write.mode("overwrite").parquet(path)
            ranks = spark.read.parquet(path)
        elif checkpoint_every and k % checkpoint_every == 0 and k < iterations:
            ranks = ranks.checkpoint(eager=True)
        else:
            continue
        if on_iteration is not None:
            on_iteration(k)
    return ranks


def _claim_state(graph: RankGraph, state_dir: str, damping: float) -> None:
    """Tie a state folder to its graph and settings; fail if it holds another run's."""
    edges = graph.edges if graph.hot_edges is None else graph.edges.unionByName(graph.hot_edges)
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*edges.columns).cast("decimal(38,0)"))).first()
    run = f"edges={row[0]} hash={row[1]} damping={damping} multigraph={graph.multigraph}"
    spark, path = edges.sparkSession, f"{state_dir.rstrip('/')}/run"
    if fs.is_complete(spark, path):
        saved = spark.read.text(path).first()[0]
        if saved != run:
            raise ValueError(f"{state_dir} holds the ranks of another run ({saved}); this one is {run}")
    else:
        spark.createDataFrame([(run,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def _last_saved(
    spark: SparkSession, state_dir: str, iterations: int
) -> tuple[int, DataFrame | None]:
    done = []
    for name in fs.list_dirs(spark, state_dir):
        m = _STATE_DIR.match(name)
        if m and int(m.group(1)) <= iterations:
            path = f"{state_dir.rstrip('/')}/{name}"
            if fs.is_complete(spark, path):
                done.append((int(m.group(1)), path))
    if not done:
        return 0, None
    k, path = max(done)
    return k, spark.read.parquet(path)


def pagerank(
    edges: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    *,
    damping: float = DAMPING,
    multigraph: bool = False,
    grouped_dedup: bool = False,
    partitions: int | None = None,
    checkpoint_every: int | None = DEFAULT_CHECKPOINT_EVERY,
) -> DataFrame:
    """Rank the nodes of an edge table (``src``, ``dst``); returns ``node, rank``.

    The arranged graph is held for the iterations, the rank vector is
    checkpointed every ``checkpoint_every`` iterations and at the end, and the
    graph is released before returning: the result reads from the checkpoint
    and survives the loss of any executor.
    """
    with prepare_graph(
        edges, multigraph=multigraph, grouped_dedup=grouped_dedup, partitions=partitions, cache=True,
        mark_onward=iterations >= MARK_FROM_ITERATIONS,
    ) as graph:
        ranks = iterate(graph, iterations, damping=damping, checkpoint_every=checkpoint_every)
        return ranks.checkpoint(eager=True)
