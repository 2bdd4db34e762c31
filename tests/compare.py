"""Order-insensitive comparison of Spark results with DuckDB results."""

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["person_records", "api_responses", "fetch_runs", "persons", "report_segments",
          "version_log", "versioned_persons"]


def duck(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df):
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql):
    rel = con.execute(sql)
    out = Counter()
    for r in rel.fetchall():
        out[tuple(_norm(x) for x in r)] += 1
    return out


def assert_same(spark_counter, duck_counter, limit=5):
    missing = duck_counter - spark_counter
    extra = spark_counter - duck_counter
    assert not missing and not extra, (
        f"{sum(missing.values())} rows only in DuckDB, e.g. {list(missing)[:limit]}; "
        f"{sum(extra.values())} rows only in Spark, e.g. {list(extra)[:limit]}")
