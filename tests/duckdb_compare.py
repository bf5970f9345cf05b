"""Run a DuckDB statement over the raw tables and compare its rows with a Spark result."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ["payments", "users", "merchants", "currencies", "currency_rates", "refund_links", "users_history"]


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(source_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) + 0.0
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize() if v == v else v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_same_rows(spark_cols, spark_rows, duck_cols, duck_rows_, ordered=False):
    assert list(spark_cols) == list(duck_cols), (spark_cols, duck_cols)
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows_]
    assert len(a) == len(b), f"row counts differ: spark {len(a)}, duckdb {len(b)}"
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    for ra, rb in zip(a, b):
        for ca, va, vb in zip(spark_cols, ra, rb):
            if isinstance(va, float) and isinstance(vb, float):
                assert math.isclose(va, vb, rel_tol=1e-9, abs_tol=1e-9), (ca, ra, rb)
            else:
                assert va == vb, (ca, ra, rb)
