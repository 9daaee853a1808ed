"""Text edge-list files: one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(
    spark: SparkSession,
    path: str | list[str],
    partitions: int | None = None,
    with_file: bool = False,
) -> DataFrame:
    """Read a text file, a folder of them, or a list of paths: ``value`` per line.

    Lines are not trimmed or split; a blank line reads as ``''``.  Spark's
    line reader ends a line at ``\\n``, ``\\r`` or ``\\r\\n``.

    ``partitions`` spreads the lines evenly over that many partitions before
    any parsing (a round-robin shuffle, made deterministic by Spark's local
    sort before repartitioning), which evens out few large input files.
    ``with_file`` adds ``file``, the name of the file each line came from.
    """
    df = spark.read.text(path)
    if with_file:
        df = df.select("value", F.col("_metadata.file_name").alias("file"))
    if partitions:
        df = df.repartition(partitions)
    return df
