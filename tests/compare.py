"""Order-insensitive comparison of Spark results with DuckDB statements."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["job_trace", "incoming_jobs", "scoring_requests", "form_requests", "frozen_manifest", "frozen_model"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9) if abs(v) < 1e6 else float(f"{v:.12g}")
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):  # Decimal
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_match(spark_rows, duck_rows, rel: float = 1e-9, abs_tol: float = 1e-12):
    """True when the two row lists hold the same rows (any order), floats
    equal within tolerance.  Returns (ok, message)."""
    if len(spark_rows) != len(duck_rows):
        return False, f"row counts differ: spark {len(spark_rows)} vs duckdb {len(duck_rows)}"
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            return False, f"widths differ: {ra} vs {rb}"
        for x, y in zip(ra, rb):
            if x is None or y is None:
                if x is not y:
                    return False, f"null mismatch: {ra} vs {rb}"
            elif isinstance(x, float) or isinstance(y, float):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"value mismatch: {ra} vs {rb}"
            elif x != y:
                return False, f"value mismatch: {ra} vs {rb}"
    return True, ""
