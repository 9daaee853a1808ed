"""Streaming refreshes: ranks over all edges seen so far, and a running top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.operators.edges import edges_from_lines
from linkrank.operators.sorting import top_k, total_order
from linkrank.plans.pagerank import DEFAULT_ITERATIONS, pagerank
from linkrank.sources.csv import write_rank_csv
from linkrank.streaming import sinks
from linkrank.streaming.edges import start_query


def rank_refresh(
    lines: DataFrame,
    edge_store: str,
    published: str,
    checkpoint: str,
    iterations: int = DEFAULT_ITERATIONS,
    available_now: bool = False,
) -> StreamingQuery:
    """After each micro-batch, re-rank all edges seen so far and publish.

    Each batch's distinct edges are added to ``edge_store`` (one folder per
    batch, replaced if the batch is replayed); the ranking then runs over the
    whole store, since one new edge can move every rank, and replaces the
    ``node,rank`` CSV in ``published``.
    """

    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new_edges = edges_from_lines(batch).select("src", "dst").distinct()
        sinks.batch_writer(edge_store)(new_edges, batch_id)
        seen = sinks.read_batches(spark, edge_store).select("src", "dst")
        write_rank_csv(pagerank(seen, iterations), published)

    writer = lines.writeStream.foreachBatch(refresh)
    return start_query(writer, checkpoint, available_now)


def read_csv_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int = 1
) -> DataFrame:
    """A stream of CSV files with headers landing in ``folder`` (all text)."""
    return (
        spark.readStream.schema(schema)
        .options(header=True, multiLine=True, quote='"', escape='"')
        .option("maxFilesPerTrigger", files_per_batch)
        .csv(folder)
    )


def running_top_k(
    rows: DataFrame,
    keys: Sequence[str],
    state: str,
    checkpoint: str,
    k: int = 20,
    available_now: bool = False,
) -> StreamingQuery:
    """Keep the first ``k`` rows in ``keys`` order current as rows land.

    Each batch merges its own top ``k`` with the previous batch's result and
    writes the new top ``k`` to its own folder, so the state is ``k`` rows and
    a replayed batch recomputes from the same predecessor.  Read with
    :func:`read_top_k`.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        best = batch.orderBy(*total_order(batch, keys)).limit(k)
        previous = sinks.latest_batch(spark, state, before=batch_id)
        if previous is not None:
            best = best.unionByName(spark.read.parquet(previous))
        merged = best.orderBy(*total_order(best, keys)).limit(k)
        merged.write.mode("overwrite").parquet(sinks.batch_path(state, batch_id))

    writer = rows.writeStream.foreachBatch(merge)
    return start_query(writer, checkpoint, available_now)


def read_top_k(spark: SparkSession, state: str, keys: Sequence[str], k: int = 20) -> DataFrame:
    """The newest running top-k, with ``pos`` 1..k."""
    folder = sinks.latest_batch(spark, state)
    if folder is None:
        raise FileNotFoundError(f"no committed top-k under {state}")
    return top_k(spark.read.parquet(folder), keys, k).withColumn("pos", F.col("pos").cast("long"))
