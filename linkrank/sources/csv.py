"""CSV tables: string columns named by a header, and rank output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# RFC 4180 quoting: a quote inside a quoted value is doubled.
_QUOTING = {"quote": '"', "escape": '"'}


def read_csv_table(
    spark: SparkSession,
    path: str,
    header: bool = True,
    multi_line: bool = True,
    schema: str | None = None,
) -> DataFrame:
    """Read CSV with every column a string, named by the header.

    No type inference: numbers and timestamps stay text.  Empty fields read
    as null; spaces inside and around values are kept.  ``multi_line`` allows
    quoted values that hold line breaks (each file is then read whole by one
    task, so write many moderate files rather than one huge one).
    """
    reader = spark.read.options(
        header=header,
        multiLine=multi_line,
        inferSchema=False,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_QUOTING,
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv_table(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    header: bool = False,
    keep_spaces: bool = False,
) -> None:
    """Write CSV part files into ``path``.

    Defaults follow a plain ``df.write.csv``: no header, and the write fails
    if the folder exists, leaving it untouched.  Spark's writer trims leading
    and trailing spaces from values unless ``keep_spaces`` is set.  Part files
    are numbered in partition order, so a sorted table reads back in order
    when its files are taken by name.
    """
    (
        df.write.mode(mode)
        .options(
            header=header,
            ignoreLeadingWhiteSpace=not keep_spaces,
            ignoreTrailingWhiteSpace=not keep_spaces,
            **_QUOTING,
        )
        .csv(path)
    )


def format_ranks(ranks: DataFrame) -> DataFrame:
    """``(node, rank)`` with ``rank`` as decimal text that reads back exactly.

    Spark renders large and small doubles in exponent form (``1.0E7``); the
    text always parses back to the same double.
    """
    return ranks.select("node", F.col("rank").cast("string").alias("rank"))


def write_rank_csv(ranks: DataFrame, path: str) -> None:
    """Write ``node,rank`` CSV with a header, replacing whatever ``path`` held."""
    format_ranks(ranks).write.mode("overwrite").options(header=True, **_QUOTING).csv(path)


def read_rank_csv(spark: SparkSession, path: str, as_double: bool = True) -> DataFrame:
    """Read rank output back: ``node`` and ``rank`` (parsed to double by default)."""
    df = spark.read.options(header=True, **_QUOTING).schema("node string, rank string").csv(path)
    if as_double:
        df = df.withColumn("rank", F.col("rank").cast("double"))
    return df
