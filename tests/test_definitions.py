"""Tests that every plan with reference SQL returns the same rows as that SQL."""

import pytest

from moodtide.plans.definitions import load_reference_sql
from moodtide.plans.saved import all_saved_runs
from tests.support import assert_rows_equal, connect_duckdb

PLANS = all_saved_runs()
PLANS_WITH_SQL = [name for name, plan in PLANS.items() if load_reference_sql(plan)]


def assert_matches_reference_sql(spark, name, data_dir, allow_empty=False):
    reference = connect_duckdb(data_dir).sql(load_reference_sql(PLANS[name]))
    result = PLANS[name](spark, data_dir)
    expected = reference.fetchall()
    assert expected or allow_empty
    assert result.columns == list(reference.columns)
    assert_rows_equal(result, expected)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_matches_reference_sql_on_sample_data(spark, sample, name):
    assert_matches_reference_sql(spark, name, sample)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_matches_reference_sql_on_edge_case_data(spark, awkward, name):
    assert_matches_reference_sql(spark, name, awkward)
