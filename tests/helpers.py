"""Comparing Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "measurements", "upload_lines", "requests", "model_versions", "known_answers",
    "documents", "orders", "embeddings", "customer",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    # Floats rounded for sorting only; values are compared with a tolerance.
    out = []
    for v in row:
        if isinstance(v, float):
            out.append(("f", round(v, 6)))
        elif v is None:
            out.append(("", ""))
        elif isinstance(v, tuple):
            out.append(("t", str(tuple(round(x, 6) if isinstance(x, float) else x for x in v))))
        else:
            out.append((type(v).__name__, str(v)))
    return out


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        if isinstance(a, float) and math.isinf(a) or isinstance(b, float) and math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def compare(spark_rows, reference_rows, rel: float = 1e-9) -> list[str]:
    """Problems found comparing two multisets of rows; empty when they agree."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in reference_rows), key=_key)
    if len(left) != len(right):
        lc, rc = Counter(map(str, left)), Counter(map(str, right))
        only_l = list((lc - rc).elements())[:3]
        only_r = list((rc - lc).elements())[:3]
        return [f"row count {len(left)} != {len(right)}; spark only {only_l}; reference only {only_r}"]
    problems = []
    for a, b in zip(left, right):
        if not _close(a, b, rel):
            problems.append(f"{a} != {b}")
            if len(problems) >= 3:
                break
    return problems
