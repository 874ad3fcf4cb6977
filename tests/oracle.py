"""Compare a Spark result with an SQL statement run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "is_integer") and not isinstance(v, float) and type(v).__name__ == "Decimal":
        return float(v)
    return v


def _close(a, b, rel: float, abs_tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_matches(spark_df, con, sql: str, key: list[str], rel: float = 1e-9, abs_tol: float = 1e-9,
                   columns: list[str] | None = None) -> int:
    """Same rows by key and the same values in every compared column; returns the row count."""
    columns = columns or spark_df.columns
    got = {tuple(_norm(r[k]) for k in key): r for r in spark_df.select(*columns).collect()}
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = {}
    for row in cur.fetchall():
        rec = dict(zip(names, row))
        want[tuple(_norm(rec[k]) for k in key)] = rec
    missing = set(want) - set(got)
    extra = set(got) - set(want)
    assert not missing and not extra, f"missing {sorted(missing)[:5]} extra {sorted(extra)[:5]}"
    bad = []
    for k, rec in want.items():
        for c in columns:
            if c in key:
                continue
            if not _close(got[k][c], rec[c], rel, abs_tol):
                bad.append((k, c, got[k][c], rec[c]))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
    return len(want)
