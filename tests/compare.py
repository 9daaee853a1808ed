"""Compare a Spark result with an expected-result query, as multisets."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ("web_lines", "wiki_lines", "device_export")


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')"
        )
    return con.execute(sql).df()


def _norm(v, digits):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if hasattr(v, "tolist") and not isinstance(v, str):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(sorted(_norm(x, digits) for x in v))
    if isinstance(v, (pd.Timestamp, datetime.datetime, datetime.date)):
        ts = pd.Timestamp(v)
        return (ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts).isoformat()
    return v


def rows(df: pd.DataFrame, columns, digits: int = 6):
    out = []
    for rec in df[list(columns)].itertuples(index=False):
        out.append(tuple(_norm(x if not (isinstance(x, float) and math.isnan(x)) else None, digits) for x in rec))
    return sorted(out, key=repr)


def assert_same(spark_df, expected: pd.DataFrame, digits: int = 6, columns=None):
    got = spark_df.toPandas()
    columns = list(columns or got.columns)
    assert list(got.columns)[: len(columns)] == columns or set(columns) <= set(got.columns)
    a, b = rows(got, columns, digits), rows(expected, columns, digits)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
