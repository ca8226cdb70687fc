"""Result comparison for tests: Spark DataFrames against DuckDB reference SQL."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = [
    "meta_lines",
    "products",
    "reviews",
    "categories",
    "product_categories",
    "product_similar",
    "measure_changes",
]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables (``TEST_DATA_DIR``/``scale``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def normalise(v):
    """A hashable, engine-neutral form of one value."""
    if v is None:
        return None
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    if isinstance(v, dict):
        return tuple(normalise(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(normalise(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v
    if isinstance(v, datetime.date):
        return v
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((x is None, repr(type(x)), str(x)) for x in row)


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    """Run reference SQL with every table of ``root`` registered as a view."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = [tuple(normalise(v) for v in r) for r in rel.fetchall()]
    con.close()
    return cols, rows


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(normalise(v) for v in r) for r in df.collect()]


def diff(actual: list[tuple], expected: list[tuple], limit: int = 5) -> str | None:
    """None when the two multisets of rows match, else a short description."""
    if len(actual) != len(expected):
        return f"row count {len(actual)} != {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    bad = [(x, y) for x, y in zip(a, e) if not _close(x, y)]
    if not bad:
        return None
    return f"{len(bad)} rows differ, e.g. " + "; ".join(
        f"{x} != {y}" for x, y in bad[:limit]
    )
