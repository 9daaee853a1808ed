"""Loading the input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WEB_LINES = "web_lines"
WIKI_LINES = "wiki_lines"
DEVICE_EXPORT = "device_export"

# The device export's columns, in file order; all are text.
EXPORT_COLUMNS = (
    "device_id", "device_name", "ip", "cca2", "cca3", "country", "latitude",
    "longitude", "temp", "humidity", "battery_level", "co2_level", "status",
    "note", "timestamp",
)
EXPORT_SCHEMA = ", ".join(f"{c} string" for c in EXPORT_COLUMNS)


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """Read ``tables_dir/name.parquet``, keeping only ``columns`` if given.

    Selecting early lets the Parquet scan read just those columns.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df
