"""Idempotent micro-batch outputs for Structured Streaming.

Spark's file sink only appends.  Queries whose results change (running
counts, minima, a top-k) write each micro-batch's updated rows to their own
folder, ``batch=<id>``, replacing that folder if the batch is replayed after
a failure; readers take the newest row per key.  Together with the query's
checkpoint this gives exactly-once results without a table format.

Counts and minima need no earlier result to go on from: a batch can write those of its own
rows, with the column marked :data:`SUMMED` or :data:`SMALLEST`. Readers then combine the
column's values of all batches, and the query keeps no state for them.

From time to time the newest rows of all batches so far are written together, to
``full=<id>``.  Readers start from the last of these, so what they read does not grow with
the age of the stream.  Folders before it may be removed by whoever keeps the storage.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.sources import fs

BATCH, FULL = "batch", "full"

_COMBINE = "linkrank.combine"
#: Metadata of a column whose values are combined over the batches, not replaced by the newest.
SUMMED, SMALLEST = {_COMBINE: "sum"}, {_COMBINE: "min"}


def batch_path(path: str, batch_id: int, kind: str = BATCH) -> str:
    """The folder of one micro-batch's output."""
    return f"{path.rstrip('/')}/{kind}={batch_id:012d}"


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(path, batch_id))

    return write


def upsert_writer(path: str, keys: Sequence[str], full_every: int = 20) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for rows that replace earlier ones with the same ``keys``.

    Every ``full_every`` batches the newest rows of all keys are written together. Read with
    :func:`read_latest`.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(batch_path(path, batch_id))
        if (batch_id + 1) % full_every == 0:
            newest = read_latest(spark, path, keys, until=batch_id)
            newest.write.mode("overwrite").parquet(batch_path(path, batch_id, FULL))

    return write


def _complete(spark: SparkSession, path: str, kind: str) -> dict[int, str]:
    """Finished folders of one kind by batch id."""
    found = {}
    for name in fs.list_dirs(spark, path):
        folder = f"{path.rstrip('/')}/{name}"
        if name.startswith(f"{kind}=") and fs.is_complete(spark, folder):
            found[int(name.split("=", 1)[1])] = folder
    return found


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All committed batch outputs under ``path``, with their ``batch`` id."""
    if not fs.list_dirs(spark, path):
        if schema is None:
            raise FileNotFoundError(f"no batch output under {path}")
        return spark.createDataFrame([], f"{schema}, {BATCH} long")
    return spark.read.parquet(path).withColumn(BATCH, F.col(BATCH).cast("long"))


def read_latest(
    spark: SparkSession, path: str, keys: Sequence[str], schema: str | None = None, until: int | None = None
) -> DataFrame:
    """The newest row per key of an :func:`upsert_writer`'s output, up to batch ``until`` if given.

    Columns written as :data:`SUMMED` or :data:`SMALLEST` are combined over all batches instead.
    """
    batches = _complete(spark, path, BATCH)
    last = max(batches, default=-1) if until is None else until
    # A full table of the very last batch is only complete once nothing can replay it.
    full = {k: folder for k, folder in _complete(spark, path, FULL).items() if k < last}
    start = max(full, default=-1)
    later = [folder for k, folder in batches.items() if start < k <= last]
    if not later:
        if schema is None:
            raise FileNotFoundError(f"no batch output under {path}")
        return spark.createDataFrame([], schema)
    df = spark.read.option("basePath", path).parquet(*later).withColumn(BATCH, F.col(BATCH).cast("long"))
    combined = {f.name: f.metadata for f in df.schema if _COMBINE in f.metadata}
    if full:
        df = df.unionByName(spark.read.parquet(full[start]).withColumn(BATCH, F.lit(start).cast("long")))
    values = [c for c in df.columns if c not in keys and c != BATCH]
    replaced = [c for c in values if c not in combined]
    rows = [getattr(F, how[_COMBINE])(c).alias(c, metadata=how) for c, how in combined.items()]
    if replaced:
        rows.append(F.max_by(F.struct(*replaced), F.col(BATCH)).alias("_row"))
    latest = df.groupBy(*keys).agg(*rows)
    return latest.select(*keys, *[c if c in combined else F.col(f"_row.{c}").alias(c) for c in values])


def latest_batch(spark: SparkSession, path: str, before: int | None = None) -> str | None:
    """The folder of the newest committed batch (optionally older than ``before``)."""
    done = {k: folder for k, folder in _complete(spark, path, BATCH).items() if before is None or k < before}
    return done[max(done)] if done else None
