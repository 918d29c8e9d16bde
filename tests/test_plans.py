"""Test query plans against their reference SQL on sample and edge-case data, and on empty input."""

import sys

import pytest

from tests.comparing import assert_matches_sql
from wickwork.operators.slicing import SLICE_ROWS_SETTING
from wickwork.plans import catalog

PLANS = catalog()
REFERENCE_QUERIES = {
    name: statement
    for name, plan in PLANS.items()
    if (statement := getattr(sys.modules[plan.__module__], f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(
        PLANS[name](spark, sample_dir), REFERENCE_QUERIES[name], sample_dir
    )


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_matches_sql_on_edge_case_tables_with_small_slices(
    spark, setting, awkward_dir, name
):
    setting(SLICE_ROWS_SETTING, 60)
    assert_matches_sql(
        PLANS[name](spark, awkward_dir), REFERENCE_QUERIES[name], awkward_dir
    )


@pytest.mark.parametrize("name", PLANS)
def test_returns_no_rows_on_empty_tables(spark, empty_dir, name):
    assert PLANS[name](spark, empty_dir).collect() == []
