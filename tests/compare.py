"""Compare a Spark result with a DuckDB reference result, ignoring row order."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["tick_records", "feed_messages", "catalog_snapshots", "candle_archive"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_result(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _normal(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64()
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_normal(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(v) if v is not None else "") for v in row)


def assert_same(spark_df, sql: str, root: str, rel_tol: float = 1e-9, abs_tol: float = 1e-12,
                ignore: tuple[str, ...] = ()) -> None:
    got_pd = spark_df.toPandas()
    want_pd = duckdb_result(sql, root)
    assert list(got_pd.columns) == list(want_pd.columns), (list(got_pd.columns), list(want_pd.columns))
    cols = [c for c in got_pd.columns if c not in ignore]
    got = sorted(rows(got_pd, cols), key=_sort_key)
    want = sorted(rows(want_pd, cols), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from the reference"
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None or a is b, (c, g, w)
                if a is not None:
                    assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=abs_tol), (c, g, w)
            else:
                assert a == b, (c, g, w)
