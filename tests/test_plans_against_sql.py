"""Check that every plan with a DuckDB reference query returns the same rows as that query."""

import importlib

import pytest

from taxolink.plans.catalogue import all_plans
from tests.support import assert_same_rows, run_sql

STATEMENTS = {
    name: statement
    for name, plan in all_plans().items()
    if (
        statement := vars(importlib.import_module(f"{plan.__module__}_sql")).get(
            name.upper()
        )
    )
}


@pytest.mark.parametrize("plan_name", STATEMENTS)
def test_plan_matches_reference_sql(plan_rows, tables_dir, plan_name):
    assert_same_rows(plan_rows, run_sql(tables_dir, STATEMENTS[plan_name]))
