"""Tests that plans with exact results match their DuckDB reference queries."""

import inspect
from importlib import import_module

import pytest

from callcast.plans.catalog import PLANS
from tests.compare import assert_matches_sql
from tests.made_up import LAST_LOAD

STATEMENTS = {
    name: statement
    for name, plan in PLANS.items()
    if (
        statement := getattr(
            import_module(f"{plan.__module__}_sql"), name.upper(), None
        )
    )
}


def test_feed_page_plan_writes_pages_to_fetch(spark, warehouse, awkward_dir):
    PLANS["feed_page_plan"](spark, awkward_dir, warehouse.namespace)
    expected_sql = (
        f"SELECT * FROM ({STATEMENTS['feed_page_plan']}) WHERE status != 'ok'"
    )
    assert_matches_sql(warehouse.read("pages_to_fetch"), awkward_dir, expected_sql)
