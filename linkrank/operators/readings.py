"""Device readings: typed rows from an all-text export, and periods on one status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.times import reading_time

DECIMALS, WHOLE_NUMBERS = ("latitude", "longitude", "temp"), ("humidity", "battery_level", "co2_level")
#: What a sensor without a temperature reports.
NO_TEMPERATURE = -999.0


def _number(column: str, kind: str, pattern: str) -> Column:
    value = F.expr(f"try_cast(trim(`{column}`) AS {kind})")
    return F.when(F.trim(column).rlike(pattern), value)


def split_readings(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(typed readings, rows without a reading time)`` of an all-text export.

    ``timestamp`` becomes ``read_at`` (see :func:`~linkrank.functions.times.reading_time`),
    ``cca2`` is trimmed and upper-cased, and the measured columns become numbers, or null where
    their text is none. Other columns stay as they are. Readings that are equal in every
    column are kept once; rows without a reading time are all kept, unchanged.
    """
    changed = {"cca2": F.upper(F.trim("cca2"))}
    changed |= {c: _number(c, "DOUBLE", r"^-?[0-9]+(\.[0-9]+)?\z") for c in DECIMALS}
    changed |= {c: _number(c, "BIGINT", r"^-?[0-9]+\z") for c in WHOLE_NUMBERS}
    changed["temp"] = F.when(changed["temp"] != NO_TEMPERATURE, changed["temp"])
    time = reading_time("timestamp")
    kept = [changed.get(c, F.col(c)).alias(c) for c in rows.columns if c != "timestamp"]
    readings = rows.where(time.isNotNull()).select(*kept, time.alias("read_at")).distinct()
    return readings, rows.where(time.isNull())


def status_periods(rows: DataFrame, status: str = "red") -> DataFrame:
    """Longest runs of a device's successive reading times on ``status``.

    A device is on it at a time if any of its rows then says so. Rows without a status or a
    reading time are ignored. Returns ``device_id``, ``started_at``, ``last_<status>_at``,
    ``cleared_at`` (the next reading time, null if there is none) and ``times`` in the run.
    """
    read = rows.select("device_id", reading_time("timestamp").alias("at"), (F.col("status") == status).alias("on"))
    times = read.where("at is not null and on is not null").groupBy("device_id", "at").agg(F.max("on").alias("on"))
    order = Window.partitionBy("device_id").orderBy("at")
    marked = times.select(
        "*", F.lead("at").over(order).alias("next"),
        F.sum(F.when(F.col("on"), 0).otherwise(1)).over(order).alias("run"),  # other times so far: the same all through a run
    )
    return marked.where("on").groupBy("device_id", "run").agg(
        F.min("at").alias("started_at"), F.max("at").alias(f"last_{status}_at"),
        F.max_by("next", "at").alias("cleared_at"), F.count(F.lit(1)).alias("times"),
    ).drop("run")
