"""Comparing a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("observations", "feed_files", "route_responses", "zone_features", "weather_daily", "events")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _missing(v) -> bool:
    try:
        return v is None or v is pd.NaT or (not isinstance(v, (list, tuple, str)) and bool(pd.isna(v)))
    except (TypeError, ValueError):
        return False


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item"):
        return v.item()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    frame = frame[columns].astype(object)
    rows = [tuple(_norm(None if _missing(v) else v) for v in r) for r in frame.itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_df, sql: str, tables_dir: str, rel: float = 1e-9, abs_: float = 1e-9) -> int:
    """Assert equal multisets of rows; floats compared with a tolerance. Returns the row count."""
    columns = spark_df.columns
    got = _rows(spark_df.toPandas(), columns)
    cur = duck(tables_dir).execute(sql)
    names = [d[0] for d in cur.description]
    want_frame = pd.DataFrame.from_records(cur.fetchall(), columns=names)
    want = _rows(want_frame, columns)
    assert len(got) == len(want), f"{len(got)} rows, reference has {len(want)}"
    for g, w in zip(got, want):
        assert all(_close(a, b, rel, abs_) for a, b in zip(g, w)), f"row differs: {g} != {w}"
    return len(got)
