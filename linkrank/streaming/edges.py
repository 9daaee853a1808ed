"""Structured Streaming over edge-list files as they land.

A landing folder receives whole files of lines (``file, line_no, value,
crawled_at``), here as Parquet.  Every query parses lines with the same
expressions as the batch jobs and keeps its progress in a checkpoint folder,
so a stopped query resumes where it left off without losing or doubling
input.  No watermark is set: no line is dropped as late, and a late file
still updates the earliest-seen times and its own crawl day.

State that must remember every edge ever seen (de-duplication) lives in the
state store; every query here starts with the RocksDB provider, which keeps
it off the JVM heap. Counts and earliest times keep no state: each batch
writes its own, and readers combine them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.functions.times import utc_day
from linkrank.operators.audit import line_audit
from linkrank.operators.edges import edges_from_lines
from linkrank.streaming import sinks

LINE_SCHEMA = "file string, line_no bigint, value string, crawled_at timestamp"

#: How a query keeps its state: on disk, in bounded memory, written as changes.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_landing(
    spark: SparkSession, folder: str, files_per_batch: int | None = None, schema: str = LINE_SCHEMA
) -> DataFrame:
    """A stream of the lines of files landing in ``folder``.

    Files are picked up whole. A micro-batch takes all files that landed since the one before,
    so a stream that keeps up handles each file as it arrives, and one that has fallen behind
    catches up without paying the fixed cost of a batch for every file. ``files_per_batch``
    sets a limit.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start_query(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a stream writer with its checkpoint; ``available_now`` drains and stops.

    The query takes :data:`STATE_STORE` with it; the session's own settings stay as they were.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    conf = SparkSession.active().conf
    before = {key: conf.get(key, None) for key in STATE_STORE}
    try:
        for key, value in STATE_STORE.items():
            conf.set(key, value)
        return writer.start()
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


def ingest_distinct_edges(
    lines: DataFrame, output: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Append each new distinct ``(src, dst)`` once to a Parquet table."""
    edges = edges_from_lines(lines).select("src", "dst").dropDuplicates(["src", "dst"])
    writer = edges.writeStream.format("parquet").option("path", output).outputMode("append")
    return start_query(writer, checkpoint, available_now)


def out_degree_updates(
    lines: DataFrame, output: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Keep each source's number of distinct targets current.

    Edges are de-duplicated in state; every batch then writes how many new
    targets its sources gained.  Read with
    ``read_latest(spark, output, ["src"])``, which adds them up.
    """
    write = sinks.upsert_writer(output, ["src"])

    def count_targets(batch: DataFrame, batch_id: int) -> None:
        gained = F.count(F.lit(1)).alias("out_degree", metadata=sinks.SUMMED)
        write(batch.groupBy("src").agg(gained), batch_id)

    new_edges = edges_from_lines(lines).select("src", "dst").dropDuplicates(["src", "dst"])
    return start_query(new_edges.writeStream.foreachBatch(count_targets), checkpoint, available_now)


def line_audit_updates(
    lines: DataFrame, output: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Emit each landed file's line-class counts once the file has arrived.

    Files land whole and a file is never split across micro-batches, so each
    batch audits its own files without any state.  Read with
    ``read_batches(spark, output)``.
    """

    def audit_batch(batch: DataFrame, batch_id: int) -> None:
        sinks.batch_writer(output)(line_audit(batch), batch_id)

    writer = lines.writeStream.foreachBatch(audit_batch)
    return start_query(writer, checkpoint, available_now)


def first_seen_updates(
    lines: DataFrame, output: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Keep each node's earliest crawl time over the edge lines naming it.

    Every batch writes the earliest times among its own lines.  Read with
    ``read_latest(spark, output, ["node"])``, which takes the smallest.
    """
    write = sinks.upsert_writer(output, ["node"])

    def earliest(batch: DataFrame, batch_id: int) -> None:
        ends = edges_from_lines(batch).select(
            F.explode(F.array("src", "dst")).alias("node"), "crawled_at"
        )
        first = F.min("crawled_at").alias("first_seen", metadata=sinks.SMALLEST)
        write(ends.groupBy("node").agg(first), batch_id)

    return start_query(lines.writeStream.foreachBatch(earliest), checkpoint, available_now)


def daily_edge_updates(
    lines: DataFrame, output: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Count edge lines per (UTC crawl day, edge); each line counts in its own day.

    Every batch writes the counts of its own lines.  Read with :func:`read_daily_counts`.
    """
    keys = ["day", "src", "dst"]
    write = sinks.upsert_writer(output, keys)

    def count_lines(batch: DataFrame, batch_id: int) -> None:
        edges = edges_from_lines(batch).select(utc_day("crawled_at").alias("day"), "src", "dst")
        write(edges.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines", metadata=sinks.SUMMED)), batch_id)

    return start_query(lines.writeStream.foreachBatch(count_lines), checkpoint, available_now)


def read_daily_counts(spark: SparkSession, output: str) -> DataFrame:
    """Per day: ``edge_lines`` and ``distinct_edges`` from :func:`daily_edge_updates`."""
    current = sinks.read_latest(spark, output, ["day", "src", "dst"])
    return current.groupBy("day").agg(
        F.sum("lines").alias("edge_lines"), F.count(F.lit(1)).alias("distinct_edges")
    )


def read_line_audit(spark: SparkSession, output: str) -> DataFrame:
    """The per-file audit rows written by :func:`line_audit_updates`."""
    return sinks.read_batches(spark, output).drop(sinks.BATCH)
