"""Row-set comparison between a Spark result and a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb


def canon(v):
    """A comparable form of one value: decimals and floats to fixed places, times in UTC."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return f"{v:.6f}"
    if isinstance(v, float):
        return f"{v:.6f}"
    if isinstance(v, int):
        return f"{Decimal(v):.6f}"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "asDict"):
        return canon(v.asDict(recursive=True))
    return str(v)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table in `data_dir` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def spark_rows(df) -> list[tuple]:
    return [tuple(canon(x) for x in r) for r in df.collect()]


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duck(data_dir)
    try:
        return [tuple(canon(x) for x in r) for r in con.execute(sql).fetchall()]
    finally:
        con.close()


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"{len(a)} vs {len(b)} rows; only in spark: {only_a}; only in sql: {only_b}"


def assert_same(df, data_dir: str, sql: str, ordered: bool = False) -> None:
    """The Spark result and the SQL result hold the same rows (and order, if `ordered`)."""
    a = spark_rows(df)
    b = duck_rows(data_dir, sql)
    if ordered:
        assert a == b, diff(a, b)
    else:
        assert Counter(a) == Counter(b), diff(a, b)
