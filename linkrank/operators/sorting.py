"""Global multi-key sorts, top-k, and row positions taken from physical order.

Sorting compares values as Spark does: strings by code point (so ``"10"``
sorts before ``"9"`` and ``" US"`` before ``"AR"``), nulls first.  A global
sort is a range exchange plus per-partition sorts; a top-k is a distributed
``TakeOrderedAndProject``, never a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bits of monotonically_increasing_id() that hold the row number in a partition.
_ROW_BITS = 33


def sort_order(keys: Sequence[str]) -> list[Column]:
    """Ascending order on ``keys``, nulls before any value."""
    return [F.col(k).asc_nulls_first() for k in keys]


def total_order(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """``keys`` first, then every other column: a repeatable order for ties.

    Rows equal on the keys may come in any order; breaking ties on the
    remaining columns (in table order, nulls first) makes every run, and any
    other engine sorting the same way, place them identically.
    """
    rest = [c for c in df.columns if c not in keys]
    return sort_order(list(keys) + rest)


def require_columns(df: DataFrame, keys: Sequence[str]) -> None:
    """Fail early, naming the columns, if any sort key is missing."""
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"sort key column(s) missing: {', '.join(missing)}")


def sort_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The whole table ordered on ``keys`` (range-partitioned, no single task).

    Ties on the keys are broken by the other columns (:func:`total_order`),
    and a row id comes last, so the range partitioner can split even a large
    group of identical rows across tasks instead of sending it to one.
    """
    require_columns(df, keys)
    tie = "_tie"
    order = total_order(df, keys)
    return (
        df.withColumn(tie, F.monotonically_increasing_id())
        .orderBy(*order, F.col(tie))
        .drop(tie)
    )


def pin(df: DataFrame) -> DataFrame:
    """Fix a DataFrame's partitions and row order with a reliable checkpoint.

    A sort's range boundaries come from sampling, so two evaluations may cut
    partitions differently; positions computed from partition sizes need one
    fixed copy.  The copy lives in the session's checkpoint folder and
    survives the loss of executors.
    """
    return df.checkpoint(eager=True)


def with_positions(pinned: DataFrame, name: str = "pos") -> DataFrame:
    """Add the 1-based position of every row in the table's physical order.

    Each row's position is the number of rows in the partitions before its own, plus its
    index there; the table of these numbers has one row per partition and is broadcast.
    ``pinned`` must come from :func:`pin` (or another source whose partitions are
    stable), e.g. ``with_positions(pin(sort_rows(df, keys)))``.
    """
    part, index = F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_index")
    rows = pinned.select("*", part, index)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = pinned.select(part).groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    in_part = F.col("_index") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    placed = rows.join(F.broadcast(starts), "_part").withColumn(name, F.col("_start") + in_part + F.lit(1))
    return placed.drop("_part", "_index", "_start")


def running_total(pinned: DataFrame, column: str, name: str) -> DataFrame:
    """Add the sum of ``column`` over all rows before each one in the table's physical order.

    ``pinned`` is as for :func:`with_positions`.
    """
    rows = pinned.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_index"))
    earlier = lambda order: order.rowsBetween(Window.unboundedPreceding, -1)
    sums = pinned.select(F.spark_partition_id().alias("_part"), column).groupBy("_part").agg(F.sum(column).alias("_sum"))
    starts = sums.select("_part", F.sum("_sum").over(earlier(Window.orderBy("_part"))).alias("_start"))
    inside = F.sum(column).over(earlier(Window.partitionBy("_part").orderBy("_index")))
    total = F.coalesce("_start", F.lit(0)) + F.coalesce(inside, F.lit(0))
    return rows.join(F.broadcast(starts), "_part").withColumn(name, total).drop("_part", "_index", "_start")


def top_k(df: DataFrame, keys: Sequence[str], k: int = 20, name: str = "pos") -> DataFrame:
    """The first ``k`` rows in ``keys`` order, with ``pos`` 1..k.

    Spark plans ``orderBy().limit()`` as a distributed top-k: each task keeps
    its best ``k`` rows and only those meet in one place.
    """
    require_columns(df, keys)
    order = total_order(df, keys)
    first = df.orderBy(*order).limit(k)
    return first.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))


def positions_in_file_order(df: DataFrame, name: str = "pos") -> DataFrame:
    """Position of each row when a folder's part files are read in name order.

    ``df`` must be a file scan whose files are each read whole, in order, by
    one task (as with multi-line CSV).  Rows are numbered inside each file,
    then files are offset by the sizes of the files before them; only one
    count per file reaches the driver.
    """
    spark = df.sparkSession
    tagged = df.withColumn("_file", F.col("_metadata.file_path")).withColumn(
        "_seq", F.monotonically_increasing_id()
    )
    numbered = tagged.withColumn(
        "_row", F.row_number().over(Window.partitionBy("_file").orderBy("_seq"))
    )
    sizes = sorted(
        (r["_file"].rsplit("/", 1)[-1], r["_file"], r["n"])
        for r in tagged.groupBy("_file").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    starts = [0] + list(accumulate(n for _, _, n in sizes))[:-1]
    offsets = spark.createDataFrame(
        [(path, start) for (_, path, _), start in zip(sizes, starts)],
        "_file string, _start long",
    )
    return (
        numbered.join(F.broadcast(offsets), "_file")
        .withColumn(name, F.col("_start") + F.col("_row"))
        .drop("_file", "_seq", "_row", "_start")
    )
