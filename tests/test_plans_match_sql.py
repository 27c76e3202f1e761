"""Tests that each plan with a reference SQL query returns the same rows as that query run in DuckDB."""

import inspect
import pkgutil
from importlib import import_module

import pytest

from shelflens import plans
from tests.support import assert_same_rows, run_in_background, rows_of, run_duckdb_query


def _discover_plan_sql_pairs():
    for module_info in pkgutil.iter_modules(plans.__path__, "shelflens.plans."):
        if module_info.name.endswith("_sql"):
            sql_module = import_module(module_info.name)
            plan_module = import_module(module_info.name.removesuffix("_sql"))
            for name, plan in inspect.getmembers(plan_module, inspect.isfunction):
                if plan.__module__ == plan_module.__name__ and hasattr(
                    sql_module, name.upper()
                ):
                    yield pytest.param(plan, getattr(sql_module, name.upper()), id=name)


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir):
    def run_plan_and_sql(plan, statement, tables):
        data_dir = {"sample": sample_dir, "awkward": awkward_dir}[tables]
        return rows_of(plan(spark, data_dir)), run_duckdb_query(data_dir, statement)

    yield from run_in_background(request, run_plan_and_sql)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize(("plan", "statement"), list(_discover_plan_sql_pairs()))
def test_plan_matches_reference_sql(request, comparisons, plan, statement, tables):
    actual, expected = comparisons[request.node].result()
    assert expected
    assert_same_rows(actual, expected)
