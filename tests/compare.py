"""Multiset comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from railyard.sources.schemas import TABLE_NAMES


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6):.6f}"))
        else:
            out.append((1, str(v)))
    return out


def same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    if len(a) != len(e):
        return False, f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        if len(ra) != len(re_):
            return False, f"width {ra} vs {re_}"
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False, f"{ra} != {re_}"
                elif not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                    return False, f"{ra} != {re_}"
            elif x != y:
                return False, f"{ra} != {re_}"
    return True, ""
