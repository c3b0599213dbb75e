"""Row-set comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

EXPORT_TABLES = [
    "transaction_rows", "customer_rows", "cancellation_rows", "appointment_rows",
    "service_summary", "stylist_hours", "sheet_rows",
]


def data_dir(scale: str) -> str:
    """Folder of one scale's tables, below the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in EXPORT_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.6f}") for x in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def diff_rows(spark_rows, duck, tol: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between two row lists compared as multisets; empty when equal."""
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck), key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs reference {len(b)}")
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_close(x, y, tol) for x, y in zip(ra, rb)):
            problems.append(f"spark {ra} != reference {rb}")
            if len(problems) >= limit:
                break
    return problems


def compare(df, root: str, sql: str, tol: float = 1e-9) -> list[str]:
    """Compare a Spark DataFrame with the reference SQL run over the exports in ``root``."""
    cols, duck = duck_rows(root, sql)
    problems = []
    if list(df.columns) != cols:
        problems.append(f"columns differ: spark {df.columns} vs reference {cols}")
    rows = [tuple(r) for r in df.collect()]
    return problems + diff_rows(rows, duck, tol)
