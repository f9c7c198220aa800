"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("peptide_report", "run_design", "interaction_scores", "bait_panels")


def duckdb_rows(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if v is pd.NaT:
        return None
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, float(f"{v:.10g}")))
        elif v is None:
            out.append((0, 0))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> list[tuple]:
    rows = []
    for r in df.collect():
        rows.append(tuple(_norm(pd.Timestamp(v) if hasattr(v, "year") and not isinstance(v, str) else v) for v in r))
    return rows


def assert_same_rows(spark_df, expected: pd.DataFrame, columns: list[str] | None = None) -> None:
    columns = columns or spark_df.columns
    assert list(expected.columns) == list(columns), (list(expected.columns), columns)
    got = sorted(spark_rows(spark_df.select(*columns)), key=_key)
    want = sorted((tuple(_norm(v) for v in row) for row in expected.itertuples(index=False)), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), f"{g} != {w}"


def _same_field(a: str, b: str) -> bool:
    if a == b:
        return True
    try:
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    except ValueError:
        return False


def assert_same_lines(got: list[str], want: list[str]) -> None:
    """Tab-separated lines equal field by field, numbers within a relative 1e-9."""
    assert len(got) == len(want), f"{len(got)} lines, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        gf, wf = g.split("\t"), w.split("\t")
        assert len(gf) == len(wf) and all(_same_field(a, b) for a, b in zip(gf, wf)), f"line {i + 1}: {g!r} != {w!r}"
