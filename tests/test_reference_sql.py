"""Each query with reference SQL matches DuckDB's answer over the same tables."""

from __future__ import annotations

import pytest

from frostline.plans import jobs, oracle, queries
from frostline.streaming import runs
from tests.compare import assert_same_rows, duckdb_rows

ORDERED = {"vehicle_status_feed", "units_by_vaccine"}
STATEMENTS = oracle.oracle_statements()


def _query(name):
    for module in (queries, jobs, runs):
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    expected = duckdb_rows(STATEMENTS[name], data_dir)
    got = _query(name)(spark, data_dir)
    assert list(got.columns) == list(expected.columns)
    assert_same_rows(got, expected, ordered=name in ORDERED)
