"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = (
    "uploads",
    "upload_changes",
    "load_log",
    "release_series",
    "freeze_dates",
    "accounts",
    "account_emails",
    "memberships",
    "manual_names",
)


def duck(root: str, files: dict[str, str] | None = None) -> duckdb.DuckDBPyConnection:
    """The tables below ``root`` as views; ``files`` names those that lie elsewhere."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = (files or {}).get(t, f"{root}/{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        return ("num", None if math.isnan(v) else round(v, 9))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, dict):
        return ("rec", tuple(_norm(x) for x in v.values()))
    if hasattr(v, "asDict"):
        return ("rec", tuple(_norm(x) for x in v))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return ("val", v)


def rows_of_spark(df) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def diff(spark_rows: list, duck_rows: list, limit: int = 5) -> str:
    """'' when equal; otherwise a short description of the first differences."""
    if spark_rows == duck_rows:
        return ""
    a, b = set(spark_rows), set(duck_rows)
    only_s = sorted(a - b, key=repr)[:limit]
    only_d = sorted(b - a, key=repr)[:limit]
    return f"spark {len(spark_rows)} rows, sql {len(duck_rows)} rows; only spark: {only_s}; only sql: {only_d}"
