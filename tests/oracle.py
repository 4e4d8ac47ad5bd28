"""Run reference SQL on DuckDB over a table folder and compare rows as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("telemetry_messages", "vehicle_reference", "route_bounds", "vehicle_window_stats", "fleet_alerts")


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


_SPARK_TYPE = {
    "VARCHAR": "string", "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "FLOAT": "float",
    "TIMESTAMP WITH TIME ZONE": "timestamp", "BOOLEAN": "boolean", "BLOB": "binary",
}


def duckdb_types(sql: str, tables_dir: str) -> list[str]:
    """Spark simple type names of the SQL's result columns."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    out = []
    for t in con.sql(sql).types:
        name = str(t)
        if name.endswith("[]"):
            out.append(f"array<{_SPARK_TYPE.get(name[:-2], name[:-2])}>")
        else:
            out.append(_SPARK_TYPE.get(name, name))
    return out


def _norm(v, digits: int | None):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if digits is not None else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def normalize(rows, digits: int | None = None) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in (r if isinstance(r, tuple) else tuple(r))) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(left: list[tuple], right: list[tuple], digits: int | None = None) -> None:
    a, b = normalize(left, digits), normalize(right, digits)
    assert len(a) == len(b), f"row counts differ: {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first differing row:\n  spark  {x}\n  duckdb {y}"
