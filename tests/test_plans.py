"""Plan checks: no Python UDFs, and no window that puts a whole table into one partition."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from layerhouse.plans import queries

# Jobs that return a lazily planned DataFrame (loads, suites and streams run actions first).
PLANNED = [
    "silver_customers",
    "silver_products",
    "silver_sales",
    "silver_demographics",
    "silver_locations",
    "fact_sales",
    "sales_by_country",
    "sales_by_product_line",
    "report_customers",
    "report_sales_monthly",
    "sales_trend_monthly",
    "product_performance",
    "qs_customer_key",
    "qs_sales_consistency",
    "qs_layer_summary",
    "qg_orphan_detail",
    "qg_fact_profile",
    "qg_layer_summary",
    "approx_fact_profile",
    "extract_delivery_validation",
    "bronze_sales_from_extracts",
]
# The monthly trend windows over one row per month, which is bounded by the calendar.
GLOBAL_WINDOW_ALLOWED = {"sales_trend_monthly"}


def _top_level_groups(args: str) -> int:
    """Number of bracketed lists at the top level of a node's argument text."""
    depth, groups = 0, 0
    for ch in args:
        if ch in "[(":
            if depth == 0 and ch == "[":
                groups += 1
            depth += 1
        elif ch in "])":
            depth -= 1
    return groups


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PLANNED)
def test_plan_has_no_python_and_no_global_window(spark, sf0001, name):
    plan = _plan(getattr(queries, name)(spark, sf0001))
    assert "Python" not in plan and "EvalPython" not in plan, name
    windows = re.findall(r"\(\d+\) Window\s*\nInput \[[^\n]*\]\nArguments: (\[.*\])\n", plan)
    for args in windows:
        # [window expressions], [partition keys], [order]; the keys are left out when there are none.
        whole_table = _top_level_groups(args) < 3
        assert not whole_table or name in GLOBAL_WINDOW_ALLOWED, (name, args)


def test_window_check_sees_a_global_window(spark, sf0001):
    plan = _plan(queries.sales_trend_monthly(spark, sf0001))
    windows = re.findall(r"\(\d+\) Window\s*\nInput \[[^\n]*\]\nArguments: (\[.*\])\n", plan)
    assert windows and all(_top_level_groups(a) == 2 for a in windows)
    plan = _plan(queries.silver_customers(spark, sf0001))
    windows = re.findall(r"\(\d+\) Window\s*\nInput \[[^\n]*\]\nArguments: (\[.*\])\n", plan)
    assert windows and all(_top_level_groups(a) == 3 for a in windows)


def test_scans_are_pruned(spark, sf0001):
    plan = _plan(queries.qg_layer_summary(spark, sf0001))
    sales_schema = [line for line in plan.splitlines() if "ReadSchema" in line and "sls_" in line]
    assert sales_schema and all("sls_sales" not in line for line in sales_schema)
