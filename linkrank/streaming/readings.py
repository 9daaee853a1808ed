"""Each device's latest reading, kept current as export files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.functions.times import reading_time
from linkrank.streaming import sinks
from linkrank.streaming.edges import start_query

#: Columns kept of a device's latest row, as text.
LATEST_COLUMNS = ("cca2", "temp", "humidity", "battery_level", "co2_level", "status")


def latest_reading_updates(
    rows: DataFrame, output: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Keep the latest whole row of every device, by the time it was read, not by arrival.

    The state holds one row per device, so late rows never replace newer ones and none is
    dropped as late. Rows without a reading time are ignored. All columns come from one row;
    its nulls stay. Read with :func:`read_latest_readings`.
    """
    reading = F.struct(reading_time("timestamp").alias("read_at"), *LATEST_COLUMNS)
    latest = (
        rows.select("device_id", reading.alias("reading")).where("reading.read_at is not null")
        .groupBy("device_id").agg(F.max("reading").alias("reading"))
    )
    writer = latest.writeStream.outputMode("update").foreachBatch(sinks.upsert_writer(output, ["device_id"]))
    return start_query(writer, checkpoint, available_now)


def read_latest_readings(spark: SparkSession, output: str) -> DataFrame:
    """``device_id``, ``read_at`` and the other columns of each device's latest reading."""
    return sinks.read_latest(spark, output, ["device_id"]).select("device_id", "reading.*")
