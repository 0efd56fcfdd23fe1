"""Helpers to compare Spark results with DuckDB results."""

import datetime as dt
from decimal import Decimal

import duckdb

TABLES = ("accounts", "order_headers", "account_changes", "segment_ref", "report_schedule")


def duck(base: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v.to_integral_value() else v.normalize()
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, int):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]


def same_rows(a, b, ordered=False):
    if not ordered:
        a = sorted(a, key=key)
        b = sorted(b, key=key)
    return a == b


def diff(a, b, limit=5):
    sa, sb = set(a), set(b)
    return {"only_spark": sorted(sa - sb, key=key)[:limit], "only_duck": sorted(sb - sa, key=key)[:limit],
            "n_spark": len(a), "n_duck": len(b)}
