"""Helpers comparing results with DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

RAW = ["wells", "production", "telemetry", "well_targets", "pump_sensors", "pump_failures",
       "deliveries"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in os.listdir(folder):
        if t.endswith(".parquet"):
            con.execute(f"CREATE VIEW {t[:-8]} AS SELECT * FROM read_parquet('{folder}/{t}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(actual: list, expected: list, ordered: bool = False, rel: float = 1e-9):
    """Rows equal as multisets (or in order), floats to a relative tolerance."""
    a = [tuple(r) for r in actual]
    e = [tuple(r) for r in expected]
    assert len(a) == len(e), f"{len(a)} rows != {len(e)} expected"
    if not ordered:
        a = sorted(a, key=lambda r: _key([_norm(x) for x in r]))
        e = sorted(e, key=lambda r: _key([_norm(x) for x in r]))
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (ra, re_)
                elif isinstance(y, (int, float)) and isinstance(x, (int, float)):
                    both_nan = isinstance(x, float) and isinstance(y, float) and math.isnan(x) and math.isnan(y)
                    assert both_nan or math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (ra, re_)
            else:
                assert x == y, (ra, re_)
