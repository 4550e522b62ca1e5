"""Gold queries whose result depends on the open tie order of the keys, checked against pandas.

The dimensions and fact are built once; the brute-force versions run on the
same rows in pandas, so both sides see the same keys.
"""

from __future__ import annotations

import pandas as pd
import pytest

from layerhouse.plans import gold_checks as qg
from layerhouse.plans import reports
from layerhouse.plans.gold import GoldLayer, build_gold
from layerhouse.plans.silver import build_silver
from layerhouse.session import materialize
from layerhouse.sources import read_bronze


@pytest.fixture(scope="module")
def gold(spark, odd) -> GoldLayer:
    g = build_gold(build_silver(read_bronze(spark, odd)))
    return GoldLayer(g.dim_customer, g.dim_products, materialize(g.fact_sales), g.customer_rows, g.product_rows)


@pytest.fixture(scope="module")
def frames(gold):
    return gold.dim_customer.toPandas(), gold.dim_products.toPandas(), gold.fact_sales.toPandas()


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False):
        out.append(tuple(None if (isinstance(v, float) and pd.isna(v)) or v is pd.NaT else v for v in rec))
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def _spark_rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_report_customers(gold, frames):
    dc, _, fact = frames
    lines = fact[fact.customer_key.notna()].assign(order_date=lambda f: pd.to_datetime(f.order_date))
    per = lines.groupby("customer_key").agg(
        orders=("order_number", "nunique"),
        line_items=("order_number", "size"),
        total_quantity=("quantity", "sum"),
        total_sales=("sales_amount", "sum"),
        first_order_date=("order_date", "min"),
        last_order_date=("order_date", "max"),
    )
    want = dc[["customer_key", "customer_id", "customer_number", "country"]].merge(
        per, left_on="customer_key", right_index=True, how="left"
    )
    for c in ("orders", "line_items", "total_quantity", "total_sales"):
        want[c] = want[c].fillna(0).astype("int64")
    got = reports.report_customers(gold.fact_sales, gold.dim_customer).collect()
    got_map = {r.customer_key: tuple(r) for r in got}
    assert len(got) == len(want)
    for rec in want.itertuples(index=False):
        g = got_map[rec.customer_key]
        assert g[4:8] == (rec.orders, rec.line_items, rec.total_quantity, rec.total_sales)
        assert (g[8] is None) == pd.isna(rec.first_order_date)


def test_product_performance(gold, frames):
    _, dp, fact = frames
    per = fact[fact.product_key.notna()].groupby("product_key").agg(
        orders=("order_number", "nunique"), quantity_sold=("quantity", "sum"), total_sales=("sales_amount", "sum")
    )
    want = dp[["product_key", "category"]].merge(per, left_on="product_key", right_index=True, how="left").fillna(
        {"orders": 0, "quantity_sold": 0, "total_sales": 0}
    )
    want["cat"] = want.category.fillna("\0none")
    want["rank"] = want.groupby("cat").total_sales.rank(method="min", ascending=False).astype(int)
    got = {r.product_key: (r.orders, r.quantity_sold, r.total_sales, r.sales_rank) for r in
           reports.product_performance(gold.fact_sales, gold.dim_products).collect()}
    assert got == {
        int(r.product_key): (int(r.orders), int(r.quantity_sold), int(r.total_sales), int(r.rank))
        for r in want.itertuples(index=False)
    }


def test_orphans_and_required_fields(gold, frames):
    dc, dp, fact = frames
    no_p = ~fact.product_key.isin(set(dp.product_key))
    no_c = ~fact.customer_key.isin(set(dc.customer_key))
    detail = _spark_rows(qg.orphan_detail(gold))
    want = fact[no_p | no_c].assign(
        product_status=["ORPHANED_PRODUCT" if x else None for x in no_p[no_p | no_c]],
        customer_status=["ORPHANED_CUSTOMER" if x else None for x in no_c[no_p | no_c]],
    )[["order_number", "product_key", "customer_key", "product_status", "customer_status"]]
    assert len(detail) == len(want) > 0
    assert qg.orphan_products(gold).first()[0] == int(no_p.sum())
    assert qg.orphan_customers(gold).first()[0] == int(no_c.sum())
    summary = {r.object_name: r.orphaned_records for r in qg.layer_summary(gold).collect()}
    assert summary["fact_sales"] == int((no_p | no_c).sum())

    missing = dc[dc.first_name.isna() | dc.last_name.isna() | dc.customer_number.isna()]
    got = {r.customer_key: r.missing_field for r in qg.customer_required(gold.dim_customer).collect()}
    assert set(got) == set(missing.customer_key)
    for rec in missing.itertuples(index=False):
        first = next(f for f in ("first_name", "last_name", "customer_number") if pd.isna(getattr(rec, f)))
        assert got[rec.customer_key] == f"Missing {first}"
    costs = dp[dp.product_cost.isna() | (dp.product_cost < 0)]
    assert {r.product_key for r in qg.product_cost(gold.dim_products).collect()} == set(costs.product_key)
    missing_p = dp[dp.product_name.isna() | dp.category.isna() | dp.product_number.isna()]
    assert {r.product_key for r in qg.product_required(gold.dim_products).collect()} == set(missing_p.product_key)


def test_top_ten_profiles(gold, frames):
    dc, dp, _ = frames
    cases = (
        (dc, gold.dim_customer, qg.customer_id_top, "customer_id"),
        (dp, gold.dim_products, qg.product_id_top, "product_id"),
    )
    for frame, dim, check, col in cases:
        want = sorted(frame[col].value_counts(dropna=False).tolist(), reverse=True)[:10]
        got = [r.occurrence_count for r in check(dim).collect()]
        assert got == want, col


def test_approximate_profile_close_to_exact(gold):
    exact = qg.fact_profile(gold.fact_sales).first().asDict()
    approx = qg.fact_profile(gold.fact_sales, approximate=True).first().asDict()
    for k in ("unique_orders", "referenced_products", "referenced_customers"):
        assert abs(approx[k] - exact[k]) <= 0.05 * exact[k]
    for k in exact:
        if k not in ("unique_orders", "referenced_products", "referenced_customers"):
            assert approx[k] == exact[k]


def test_preview_rows_come_from_the_fact(gold, frames):
    _, _, fact = frames
    got = reports.preview(gold.fact_sales, 10).collect()
    assert len(got) == min(10, len(fact))
    keys = set(_rows(fact))
    assert all(tuple(r) in keys for r in got)


def test_gold_suite_matches_standalone_checks(spark, gold, scratch):
    import os

    from layerhouse.plans import loads
    from layerhouse.plans.warehouse import Warehouse

    rows = loads.gold_suite(Warehouse(spark, os.path.join(scratch, "wh-gold-suite")), gold)
    assert [r[0] for r in rows] == [f"QG{i}" for i in range(1, 24)]
    for (check_id, name, kind, run), (_, got_name, got_kind, violations, passed) in zip(qg.GOLD_CHECKS, rows):
        assert (name, kind) == (got_name, got_kind)
        result = run(gold)
        if kind == "rule":
            assert violations == result.count(), name
        elif kind == "count":
            assert violations == result.first()[0], name
        else:
            assert violations is None and passed is None
        if violations is not None:
            assert passed == (violations == 0)


def test_product_performance_split_path_matches(gold):
    plain = reports.product_performance(gold.fact_sales, gold.dim_products, split_hot_categories=False)
    split = reports.product_performance(gold.fact_sales, gold.dim_products, split_hot_categories=True)
    assert _spark_rows(plain) == _spark_rows(split)
