"""Joins that depend on measured sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few numbers that are safe to broadcast: some tens of megabytes.
MOST_BROADCAST = 1_000_000


def narrow_side(rows: DataFrame) -> DataFrame:
    """Broadcast a saved table of ids if it is small; a larger one is joined by shuffling.

    It saves shuffling whole texts to find a few of them.
    """
    return F.broadcast(rows) if rows.count() <= MOST_BROADCAST else rows


#: A key is common if it has more than this part of all rows.
COMMON = 1 / 1000


def join_counted(rows: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """Join saved ``rows`` with a saved table of one row per ``key`` that has their number, ``n``.

    At most a thousand keys can be common. They are broadcast, and their rows stay where
    they are, so that no task gets all rows of a common key. Other rows are shuffled.
    """
    common = F.col("n") > F.lit(rows.count() * COMMON)
    broadcast = F.broadcast(found.where(common).drop("n"))
    others = rows.join(broadcast.select(key), key, "left_anti").join(found.where(~common).drop("n"), key)
    return rows.join(broadcast, key).unionByName(others)
