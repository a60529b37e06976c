"""Helpers: run SQL in DuckDB over a data folder and compare row bags."""

import datetime as dt
import math
import os

import duckdb

DATA_ROOT = os.environ["TEST_DATA_DIR"]

TABLES = ["green_trips", "green_trip_changes", "yellow_trips", "taxi_zones", "payment_types", "green_csv_lines"]


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.astimezone(dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return v
    if hasattr(v, "__float__") and not isinstance(v, str):
        return float(v)
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 2)) if not math.isnan(v) else (1, "nan"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return out


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_bag(spark_df, data_dir: str, sql: str, check_names: bool = True):
    names, expected = duck_rows(data_dir, sql)
    got = spark_df.collect()
    if check_names:
        assert [n.lower() for n in spark_df.columns] == [n.lower() for n in names]
    got_rows = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    exp_rows = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(got_rows) == len(exp_rows), f"{len(got_rows)} rows, expected {len(exp_rows)}"
    for g, e in zip(got_rows, exp_rows):
        assert len(g) == len(e)
        assert all(_same(x, y) for x, y in zip(g, e)), f"row differs:\n  got      {g}\n  expected {e}"
