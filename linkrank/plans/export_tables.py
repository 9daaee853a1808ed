"""Sorting and loading queries over the device export table, as ``(spark, tables_dir)`` functions.

``device_export`` holds every column as text, as a CSV reader without a
schema returns it.  Rows are ordered on ``cca2`` then ``timestamp`` compared
as strings by code point, nulls first; nothing is trimmed, cased or cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators.sorting import pin, sort_rows, top_k, with_positions
from linkrank.operators.readings import status_periods
from linkrank.plans.jobs import EXPORT_SORT_KEYS, PREVIEW_ROWS, load_readings
from linkrank.plans.tables import DEVICE_EXPORT, EXPORT_COLUMNS, read_table
from linkrank.sources import fs

_COLUMNS = ", ".join(EXPORT_COLUMNS)
# Ties on the keys are broken by the other columns, in table order.
_ORDER = ", ".join(
    f"{c} NULLS FIRST"
    for c in ["cca2", "timestamp"] + [c for c in EXPORT_COLUMNS if c not in ("cca2", "timestamp")]
)


def export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The device export, its 15 text columns in file order."""
    return read_table(spark, tables_dir, DEVICE_EXPORT, *EXPORT_COLUMNS)


def sort_multi_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole export in ``cca2, timestamp`` order, with ``pos`` 1..rows."""
    return with_positions(pin(sort_rows(export_rows(spark, tables_dir), EXPORT_SORT_KEYS)))


SORT_MULTI_KEY_SQL = (
    f"SELECT {_COLUMNS}, row_number() OVER (ORDER BY {_ORDER}) AS pos FROM device_export"
)


def sort_top_k(spark: SparkSession, tables_dir: str, k: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``k`` export rows in ``cca2, timestamp`` order, ``pos`` 1..k."""
    return top_k(export_rows(spark, tables_dir), EXPORT_SORT_KEYS, k)


SORT_TOP_K_SQL = (
    f"SELECT {_COLUMNS}, row_number() OVER (ORDER BY {_ORDER}) AS pos FROM device_export "
    f"ORDER BY pos LIMIT {PREVIEW_ROWS}"
)


def export_sort_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows the sort job shows: the first 20 in sort order."""
    return sort_top_k(spark, tables_dir, PREVIEW_ROWS)


EXPORT_SORT_PREVIEW_SQL = SORT_TOP_K_SQL


def device_readings_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the export into a typed table of distinct readings; rows without a time are set aside."""
    root = fs.output_folder(spark, "device-readings")
    return load_readings(export_rows(spark, tables_dir), f"{root}/readings", f"{root}/quarantine")


# A reading's time, as DuckDB states it.
READ_AT_SQL = (
    "CASE WHEN regexp_full_match(trim(timestamp, ' '), '[0-9]{13}') THEN make_timestamptz(trim(timestamp, ' ')::BIGINT * 1000) "
    "WHEN regexp_full_match(trim(timestamp, ' '), '[0-9]{10}') THEN make_timestamptz(trim(timestamp, ' ')::BIGINT * 1000000) "
    "WHEN regexp_full_match(trim(timestamp, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}Z') "
    "THEN try_cast(trim(timestamp, ' ') AS TIMESTAMPTZ) END"
)


def _number_sql(column: str, kind: str, pattern: str) -> str:
    text = f"trim({column}, ' ')"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS {kind}) END"


_DECIMAL, _WHOLE = "-?[0-9]+([.][0-9]+)?", "-?[0-9]+"
DEVICE_READINGS_LOAD_JOB_SQL = (
    "SELECT DISTINCT device_id, device_name, ip, upper(trim(cca2, ' ')) AS cca2, cca3, country, "
    + ", ".join(f"{_number_sql(c, 'DOUBLE', _DECIMAL)} AS {c}" for c in ("latitude", "longitude"))
    + f", nullif({_number_sql('temp', 'DOUBLE', _DECIMAL)}, -999) AS temp, "
    + ", ".join(f"{_number_sql(c, 'BIGINT', _WHOLE)} AS {c}" for c in ("humidity", "battery_level", "co2_level"))
    + f", status, note, {READ_AT_SQL} AS read_at FROM device_export WHERE {READ_AT_SQL} IS NOT NULL"
)


def device_red_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every period in which a device stayed on status red, to see which keep failing."""
    return status_periods(export_rows(spark, tables_dir), "red")


DEVICE_RED_PERIODS_SQL = (
    f"WITH r AS (SELECT device_id, status, {READ_AT_SQL} AS t FROM device_export WHERE status IS NOT NULL), "
    "t AS (SELECT device_id, t, bool_or(status = 'red') AS red FROM r WHERE t IS NOT NULL GROUP BY ALL), "
    "o AS (SELECT *, lead(t) OVER w AS next, row_number() OVER w - row_number() OVER (PARTITION BY device_id, red ORDER BY t) AS run "
    "FROM t WINDOW w AS (PARTITION BY device_id ORDER BY t)) "
    "SELECT device_id, min(t) AS started_at, max(t) AS last_red_at, arg_max_null(next, t) AS cleared_at, count(*) AS times "
    "FROM o WHERE red GROUP BY device_id, run"
)

#: Of devices' latest readings, what does not depend on which of several equally late rows is taken.
DEVICE_LATEST_TIME_SQL = f"SELECT device_id, max({READ_AT_SQL}) AS read_at FROM device_export GROUP BY 1 HAVING read_at IS NOT NULL"
