"""Comparison of a Spark result with an equivalent DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ["volumetrics", "ngl_volumes", "field_codes", "market_prices", "report_archives", "search_responses",
          "scraped_articles", "news_extracts", "search_topics"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same(spark_df, con, sql, ordered=False, rel=1e-9):
    got_cols = spark_df.columns
    rel_ = con.sql(sql)
    want_cols = rel_.columns
    assert got_cols == want_cols, f"columns differ: {got_cols} vs {want_cols}"
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in rel_.fetchall()]
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        ok = all(_close(a, b, rel=rel) for a, b in zip(g, w))
        assert ok, f"row {i} differs:\n spark  {g}\n duckdb {w}"
