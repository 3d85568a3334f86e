"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("tournament", "multiplier", "real_team", "player", "manager", "team", "contract",
          "matches", "maps", "performance", "feed_documents", "roster_requests")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value + 0.0
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_normal(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _normal(v)) for k, v in value.items()))
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime()
    return value


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(records: list[dict], columns: list[str]) -> list[tuple]:
    out = [tuple(_normal(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((v is None, str(type(v)),
                                            round(v, 6) if isinstance(v, float) else
                                            (v if v is not None else 0)) for v in t))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    columns = df.columns
    records = [r.asDict(recursive=True) for r in df.collect()]
    return columns, rows_of(records, columns)


def duck_rows(base: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duck(base)
    frame = con.execute(sql).fetchdf()
    records = frame.astype(object).where(frame.notna(), None).to_dict("records")
    return rows_of(records, columns)


def assert_same(df, base: str, sql: str) -> int:
    columns, got = spark_rows(df)
    want = duck_rows(base, sql, columns)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from the reference SQL"
    for g, w in zip(got, want):
        assert _close(g, w), f"first difference: spark {g} vs sql {w}"
    return len(got)


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    """Equal row lists, floats compared to a relative 1e-9."""
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
