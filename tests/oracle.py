"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ("trip_records", "trip_records_prior", "taxi_zones", "ingest_requests")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row: tuple) -> tuple:
    key = []
    for v in row:
        if v is None:
            key.append((0, 0))
        elif isinstance(v, float):
            key.append((1, float(f"{v:.9g}")))
        elif isinstance(v, (dt.datetime, dt.date)):
            key.append((1, v.isoformat()))
        else:
            key.append((1, v))
    return tuple(key)


def _same(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_rows_match(
    spark_df, data_dir: str, sql: str, ordered: bool = False, rel: float = 1e-9, abs_tol: float = 1e-9
) -> None:
    """Spark rows equal DuckDB rows as multisets (or in order), floats within tolerance."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    got = [tuple(_norm(v) for v in r) for r in got]
    assert len(got) == len(expected), (len(got), len(expected))
    if not ordered:
        got = sorted(got, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for i, (g, e) in enumerate(zip(got, expected, strict=True)):
        ok = all(_same(a, b, rel, abs_tol) for a, b in zip(g, e, strict=True))
        assert ok, f"row {i} differs:\n spark  {g}\n duckdb {e}"
