"""Gold queries give the same rows whether the dimensions are broadcast or joined by a shuffle."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from layerhouse.operators import lookup
from layerhouse.plans import cube, gold, loads, queries
from layerhouse.plans.gold import build_dim_customer, build_dim_products, build_fact_sales
from layerhouse.plans.silver import build_silver
from layerhouse.plans.warehouse import Warehouse
from layerhouse.sources import read_bronze
from tests.conftest import rows

QUERIES = [
    "fact_sales",
    "sales_by_country",
    "sales_by_product_line",
    "report_customers",
    "product_performance",
    "qg_orphan_products",
    "qg_layer_summary",
]


@pytest.mark.parametrize("name", QUERIES)
def test_same_rows_above_the_broadcast_limit(spark, sf0001, monkeypatch, name):
    query = getattr(queries, name)
    expected = rows(query(spark, sf0001))
    monkeypatch.setattr(lookup, "DEFAULT_BROADCAST_MAX_ROWS", 0)
    assert rows(query(spark, sf0001)) == expected


def test_dimension_questions_need_no_sales_table(spark, sf0001, tmp_path):
    for table in ("crm_cust_info", "crm_prd_info", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{sf0001}/{table}.parquet")
    for name in ("dim_customer", "dim_products", "dim_preview", "qg_customer_profile", "qg_product_profile"):
        assert getattr(queries, name)(spark, str(tmp_path)).count() > 0


def test_dim_preview_shows_rows_of_the_dimensions(spark, sf0001):
    shown = queries.dim_preview(spark, sf0001)
    for name in ("dim_customer", "dim_products"):
        dimension = getattr(queries, name)(spark, sf0001)
        ours = shown.where(shown.table_name == name).select(dimension.columns)
        assert ours.count() == 10
        assert ours.subtract(dimension).count() == 0


def test_one_pass_finds_the_hot_keys_of_all_lookups(spark):
    rows = [(7 if i % 3 else i, "x" if i % 4 else None, i) for i in range(4000)]
    df = spark.createDataFrame(rows, "a bigint, b string, c int").repartition(5)
    found = lookup.likely_hot_keys(df, ["a", "b"])
    assert 7 in found["a"] and "x" in found["b"] and None not in found["b"]
    assert len(found["a"]) <= lookup.shuffle_partitions(spark)


def test_fact_above_the_broadcast_limit_scans_the_sales_lines_twice(spark, sf0001, monkeypatch):
    silver = build_silver(read_bronze(spark, sf0001))
    customers = build_dim_customer(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    products = build_dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    passes = []
    real = lookup.likely_hot_keys
    monkeypatch.setattr(gold, "likely_hot_keys", lambda *args: passes.append(args) or real(*args))
    monkeypatch.setattr(lookup, "hot_keys", None)
    fact = build_fact_sales(silver["crm_sales_details"], products, customers, broadcast_max_rows=0)
    assert fact.count() > 0 and len(passes) == 1
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert plan.count("crm_sales_details.parquet") == 1


def test_quality_suite_looks_up_the_keys_of_the_sales_lines_once(spark, sf0001, monkeypatch, tmp_path):
    g = gold.build_gold(build_silver(read_bronze(spark, sf0001)))
    expected = loads.gold_suite(Warehouse(spark, str(tmp_path / "small")), g)
    monkeypatch.setattr(lookup, "DEFAULT_BROADCAST_MAX_ROWS", 0)
    monkeypatch.setattr(lookup, "hot_keys", None)
    g = gold.build_gold(build_silver(read_bronze(spark, sf0001)))
    wh = Warehouse(spark, str(tmp_path / "large"))
    assert loads.gold_suite(wh, g) == expected
    assert spark.read.parquet(wh.path("quality_gold", "fact_sales")).count() == g.fact_sales.count()


def _joins_by_shuffle(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("SortMergeJoin") + plan.count("ShuffledHashJoin")


def test_orphan_detail_shuffles_the_sales_lines_only_to_look_up_their_keys(spark, sf0001, monkeypatch):
    monkeypatch.setattr(lookup, "DEFAULT_BROADCAST_MAX_ROWS", 0)
    fact, detail = queries.fact_sales(spark, sf0001), queries.qg_orphan_detail(spark, sf0001)
    assert _joins_by_shuffle(detail) == _joins_by_shuffle(fact)


def test_layer_summary_shuffles_the_sales_lines_only_to_look_up_their_keys(spark, sf0001, monkeypatch):
    monkeypatch.setattr(lookup, "DEFAULT_BROADCAST_MAX_ROWS", 0)
    fact, summary = queries.fact_sales(spark, sf0001), queries.qg_layer_summary(spark, sf0001)
    assert _joins_by_shuffle(summary) == _joins_by_shuffle(fact)


@pytest.mark.parametrize("limit", [0, 2, 100])
def test_known_keys_are_flagged_whatever_the_size_of_the_dimension(spark, monkeypatch, limit):
    monkeypatch.setattr(lookup, "DEFAULT_BROADCAST_MAX_ROWS", limit)
    fact = spark.createDataFrame([(k, i) for i, k in enumerate([1, 1, 2, 3, 8, 8, 9, None, None])], "k bigint, line int")
    dimension = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "k bigint")
    flagged = lookup.flag_known_keys(fact, dimension, "k", "known", 5)
    assert rows(flagged) == rows(fact.selectExpr("k", "line", "if(k <= 4, true, null)"))


def test_keys_are_flagged_without_reading_the_sales_lines_first(spark, monkeypatch):
    monkeypatch.setattr(lookup, "DEFAULT_BROADCAST_MAX_ROWS", 10)
    dimension = spark.range(1, 201).select(F.col("id").alias("k"))
    keys = [-64, -1, 0, 1, 63, 64, 127, 128, 200, 201, 10**12, None]
    fact = spark.createDataFrame([(k,) for k in keys], "k bigint")
    flagged = lookup.flag_known_keys(fact, dimension, "k", "known", 200)
    assert rows(flagged) == rows(fact.selectExpr("k", "if(k between 1 and 200, true, null)"))
    unread = fact.select(F.raise_error(F.lit("read too early")).cast("bigint").alias("k"))
    assert lookup.flag_known_keys(unread, dimension, "k", "known", 200).columns == ["k", "known"]


def test_sales_cube_looks_up_countries_together_with_the_keys(spark, sf0001, monkeypatch):
    g = gold.build_gold(build_silver(read_bronze(spark, sf0001)))
    expected = rows(cube.sales_cube(g))
    # A layer read from published tables has no descriptions yet.
    assert rows(cube.sales_cube(replace(g, looked_up=None))) == expected
    monkeypatch.setattr(lookup, "DEFAULT_BROADCAST_MAX_ROWS", 0)
    monkeypatch.setattr(lookup, "hot_keys", None)
    assert rows(queries.sales_cube(spark, sf0001)) == expected


def test_sales_by_country_shuffles_the_sales_lines_only_to_look_up_their_keys(spark, sf0001, monkeypatch):
    monkeypatch.setattr(lookup, "DEFAULT_BROADCAST_MAX_ROWS", 0)
    fact, by_country = queries.fact_sales(spark, sf0001), queries.sales_by_country(spark, sf0001)
    assert _joins_by_shuffle(by_country) == _joins_by_shuffle(fact)


@pytest.mark.parametrize("name", ["report_sales_monthly", "sales_by_product_line"])
def test_sales_lines_are_not_sorted_to_look_up_their_keys(spark, sf0001, monkeypatch, name):
    expected = rows(getattr(queries, name)(spark, sf0001))
    monkeypatch.setattr(lookup, "DEFAULT_BROADCAST_MAX_ROWS", 0)
    report = getattr(queries, name)(spark, sf0001)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert rows(report) == expected
