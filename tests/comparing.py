"""Helpers to run reference SQL and compare rows.

The folder holding sf0.001, sf0.01 and sf0.1 comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import math
import os

TABLES = ("observations", "city_stations", "daily_readings")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.001") -> str:
    return os.path.join(data_root(), name)


def duck(sql: str, folder: str, tables=TABLES):
    """Run reference SQL in DuckDB over the parquet tables of ``folder``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits + 3}e}")
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_equal(actual, expected, digits: int = 6, rel: float = 1e-9):
    """Compare two lists of tuples as multisets, floats within tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} rows"
    key = lambda r: tuple((x is None, str(type(x)) if x is None else "", _norm(x, 3) if isinstance(x, float) else str(_norm(x, digits))) for x in r)
    a = sorted(actual, key=key)
    e = sorted(expected, key=key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (ra, re_)
                elif math.isnan(x) or math.isnan(y):
                    assert math.isnan(x) and math.isnan(y), (ra, re_)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (ra, re_)
            else:
                assert _norm(x, digits) == _norm(y, digits), (ra, re_)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
