"""Comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone

import duckdb

TABLES = ["order_details", "products", "product_subcategories", "landing_lines",
          "corpus_lines", "skip_patterns", "stream_folders"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_for(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    return tuple((0, "") if x is None else (1, repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got, want, rel=1e-9, columns=None):
    """Multiset equality of row tuples, with a relative tolerance on doubles."""
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g = sorted(got, key=_sort_key)
    w = sorted(want, key=_sort_key)
    for i, (a, b) in enumerate(zip(g, w)):
        assert len(a) == len(b), f"width differs at row {i}: {a} vs {b}"
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            raise AssertionError(f"row {i} differs ({columns}):\n got  {a}\n want {b}")


def assert_matches_sql(df, con, sql, rel=1e-9):
    want_cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert df.columns == want_cols, f"columns {df.columns} != {want_cols}"
    assert_same_rows(spark_rows(df), duck_rows(con, sql), rel, df.columns)
