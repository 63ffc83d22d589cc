"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "firmlens" / "plans" / "sql"


def duck(folder: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con


def sql_rows(folder: Path, name: str) -> tuple[list[str], list[tuple]]:
    con = duck(folder)
    cur = con.execute((SQL_DIR / f"{name}.sql").read_text())
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 4) if isinstance(x, float) else x)) for x in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    return a == b


def assert_same(spark_rows: list[tuple], expected_rows: list[tuple], rel: float = 1e-9, label: str = "") -> None:
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_key)
    assert len(left) == len(right), f"{label}: {len(left)} rows from Spark, {len(right)} from SQL"
    bad = [(a, b) for a, b in zip(left, right) if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b))]
    assert not bad, f"{label}: {len(bad)} rows differ, first: spark={bad[0][0]} sql={bad[0][1]}"
