"""Working columns next to those that a table already has."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame


def with_room_for(names: Collection[str], docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work(docs)``, where columns of ``docs`` with one of ``names`` have another name meanwhile."""
    away = {column: f"given_{column}" for column in docs.columns if column.lower() in names}
    return work(docs.withColumnsRenamed(away)).withColumnsRenamed({new: old for old, new in away.items()})
