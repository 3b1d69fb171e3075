"""Compare a Spark result with a DuckDB statement over the same Parquet tables, as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = [
    "trade_rows",
    "trade_csv_lines",
    "price_edges",
    "countries",
    "graph_nodes",
    "graph_edges",
    "lineitem",
    "orders",
    "customer",
    "supplier",
    "part",
    "nation",
]


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return format(value.quantize(decimal.Decimal("0.01")), "f")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def duck_bag(sql: str, tables_dir: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())


def spark_bag(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(_norm(v) for v in row) for row in df.collect())


def diff(df, sql: str, tables_dir: str, limit: int = 5) -> str:
    """Empty when equal; otherwise a short report of the differences."""
    s_cols, s = spark_bag(df)
    d_cols, d = duck_bag(sql, tables_dir)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} duckdb {d_cols}"
    if s == d:
        return ""
    only_s = list((s - d).items())[:limit]
    only_d = list((d - s).items())[:limit]
    return (
        f"spark rows {sum(s.values())}, duckdb rows {sum(d.values())}; "
        f"only in spark {only_s}; only in duckdb {only_d}"
    )
