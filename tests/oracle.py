"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as _dt
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = [
    "raw_events", "server_logs", "region_revenue", "txn_feed", "rep_sales",
    "region_managers", "product_catalogue", "return_orders", "new_orders",
    "revenue_payments", "orders", "events",
]


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.9g}")
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, _dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df: DataFrame, columns: list[str] | None = None) -> Counter:
    cols = columns or df.columns
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def rows_of_sql(con: duckdb.DuckDBPyConnection, sql: str, columns: list[str] | None = None) -> Counter:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns] if columns else list(range(len(names)))
    return Counter(tuple(_norm(row[i]) for i in idx) for row in res.fetchall())


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, columns: list[str] | None = None) -> None:
    got = rows_of_spark(df, columns)
    want = rows_of_sql(con, sql, columns)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}"
    )
