"""Every report that has reference SQL returns the same rows as DuckDB running it.

Checked on the sf0.01 sample and on the odd sample (NULLs, repeated rows and
repeated keys).
"""

from __future__ import annotations

import os

import pytest

from railyard.plans import analyses, jobs, streams
from railyard.plans.sql import available, reference_sql
from tests.compare import duckdb_rows, same_rows


def _job(name):
    for module in (analyses, jobs, streams):
        if hasattr(module, name):
            return getattr(module, name)
    raise AssertionError(f"no job named {name}")


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, data_root, sample, name):
    data_dir = os.path.join(data_root, sample)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{sample} sample not present")
    df = _job(name)(spark, data_dir)
    actual = [tuple(r) for r in df.collect()]
    expected = duckdb_rows(data_dir, reference_sql(name))
    ok, why = same_rows(actual, expected)
    assert ok, f"{name} on {sample}: {why}"
