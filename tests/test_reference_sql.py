"""Every job that has reference SQL returns the same rows as DuckDB does.

Run on the smallest tables and on the odd copy (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import importlib
from importlib import resources

import pytest

from tests.oracle import assert_same_rows, duckdb_rows
from wardflow.plans.common import reference_sql
from wardflow.plans.loads import LoadRefused

MODULES = [importlib.import_module(f"wardflow.plans.{m}") for m in ("reports", "feeds", "corrections", "stored", "loads")]
NAMES = sorted(
    p.name[: -len(".sql")] for p in resources.files("wardflow.plans").joinpath("sql").iterdir() if p.name.endswith(".sql")
)


def job(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_small(spark, sf_small, name):
    assert_same_rows(job(name)(spark, sf_small), sf_small, reference_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_odd(spark, odd_dir, name):
    try:
        df = job(name)(spark, odd_dir)
    except LoadRefused:
        # A refused load returns no rows; its reference SQL must agree.
        assert duckdb_rows(odd_dir, reference_sql(name))[1] == []
        return
    assert_same_rows(df, odd_dir, reference_sql(name))
