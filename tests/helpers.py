"""Comparison helpers: Spark results against DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

from squeezelab.plans.inputs import RawInputs

RAW_TABLES = (
    "underlyings", "category_links", "instruments", "price_bars", "fx_rates", "cpi_series", "cpi_releases", "product_docs",
    "basket_weights",
)


def duck(raw_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every raw table of `raw_dir` registered as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(raw_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_with_marts(spark, raw_dir: str) -> duckdb.DuckDBPyConnection:
    """As `duck`, with the pressure mart and the product dimension that the panels read.

    Those two come from their own jobs, which `test_mart_values.py` tests with rows computed by hand.
    """
    con = duck(raw_dir)
    inputs = RawInputs(spark, raw_dir)
    for name, df in (("mart_category_pressure", inputs.pressure()), ("dim_product", inputs.dim_product())):
        con.register(name, df.toArrow())
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (1, f"{v:.6e}") if isinstance(v, float) else (1, str(v)) for v in row
    )


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=_sort_key)


def spark_rows(df) -> list[tuple]:
    return rows_of([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list[tuple]:
    return rows_of(con.execute(sql).fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-9):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: width {len(a)} != {len(e)}"
        for j, (x, y) in enumerate(zip(a, e)):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol) or (
                    x is None and y is None
                ), f"row {i} col {j}: {x!r} != {y!r}\n  actual={a}\n  expected={e}"
            else:
                assert x == y, f"row {i} col {j}: {x!r} != {y!r}\n  actual={a}\n  expected={e}"
