"""Helpers that compare Spark results with DuckDB reference SQL as multisets."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parents[1] / "hrlake" / "plans" / "sql"
TABLES = ["staff_records", "staff_feed_lines", "name_lists"]


def _norm(v):
    if isinstance(v, Decimal):
        return ("D", str(v.normalize()) if v == v.to_integral() else str(v))
    if isinstance(v, float):
        return ("F", repr(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("T", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("L", tuple(_norm(x) for x in v))
    return ("V", v)


def normalize(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def duckdb_rows(sql: str, source_dir: Path):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = normalize(spark_rows), normalize(duck_rows)
    if a == b:
        return ""
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark rows {len(a)} vs reference rows {len(b)}\nonly spark: {only_a}\nonly reference: {only_b}"
