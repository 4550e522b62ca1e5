"""Staged loads: reruns replace content, failures publish nothing and keep the old version."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from layerhouse.plans import loads
from layerhouse.plans.extract_loads import load_bronze
from layerhouse.plans.gold import build_gold
from layerhouse.plans.silver import build_silver
from layerhouse.plans.warehouse import Warehouse
from layerhouse.schemas import TABLE_ORDER
from layerhouse.sources import read_bronze, read_table


def _counts(wh, layer, tables):
    return {t: wh.table(layer, t).count() for t in tables}


def test_silver_rerun_replaces_and_failure_publishes_nothing(spark, sf0001, scratch):
    root = os.path.join(scratch, "wh-silver")
    bronze = read_bronze(spark, sf0001)
    first = loads.load_silver(Warehouse(spark, root), bronze)
    before = _counts(Warehouse(spark, root), "silver", TABLE_ORDER)
    assert before == {name: st.rows for name, st in first.staged.items()}
    loads.load_silver(Warehouse(spark, root), bronze)
    assert _counts(Warehouse(spark, root), "silver", TABLE_ORDER) == before

    broken = dict(bronze)
    broken["erp_loc_a101"] = bronze["erp_loc_a101"].withColumn(
        "cntry", F.when(F.col("cid").isNotNull(), F.raise_error(F.lit("made-up load failure")))
    )
    half = {t: df.limit(3) for t, df in bronze.items()}
    half["erp_loc_a101"] = broken["erp_loc_a101"]
    with pytest.raises(RuntimeError):
        loads.load_silver(Warehouse(spark, root), half)
    assert _counts(Warehouse(spark, root), "silver", TABLE_ORDER) == before
    log = Warehouse(spark, root).load_log()
    assert log.where(F.col("status") == "failed").count() >= 1


class FailingWarehouse(Warehouse):
    """A warehouse whose writes of one table fail, to test per-table isolation."""

    failing = "erp_loc_a101"

    def stage(self, df, layer, table, *args, **options):
        if table == self.failing:
            raise OSError("made-up storage failure")
        return super().stage(df, layer, table, *args, **options)


def test_bronze_failure_keeps_old_rows_and_loads_the_rest(spark, sf0001, scratch):
    root = os.path.join(scratch, "wh-bronze")
    lines = read_table(spark, sf0001, "extract_lines")
    good = load_bronze(Warehouse(spark, root), lines)
    assert set(good.staged) == set(TABLE_ORDER)
    before = _counts(Warehouse(spark, root), "bronze", TABLE_ORDER)
    failing = FailingWarehouse(spark, root)
    result = load_bronze(failing, lines.where(F.col("file_path").contains("site_000_0")))
    assert set(result.staged) == set(TABLE_ORDER) - {"erp_loc_a101"}
    status = {e.table_name: e.status for e in result.audit}
    assert status["erp_loc_a101"] == "failed"
    after = _counts(Warehouse(spark, root), "bronze", TABLE_ORDER)
    assert after["erp_loc_a101"] == before["erp_loc_a101"]
    # A rerun over the same lines gives the same tables.
    again = load_bronze(Warehouse(spark, root), lines)
    assert {t: st.rows for t, st in again.staged.items()} == before


def test_gold_keys_dense_and_fact_fan_out(spark, odd):
    silver = build_silver(read_bronze(spark, odd))
    gold = build_gold(silver)
    for df, key, n in (
        (gold.dim_customer, "customer_key", gold.customer_rows),
        (gold.dim_products, "product_key", gold.product_rows),
    ):
        keys = sorted(r[0] for r in df.select(key).collect())
        assert keys == list(range(1, n + 1))
    ids = Counter(r.customer_id for r in gold.dim_customer.collect() if r.customer_id is not None)
    numbers = Counter(r.product_number for r in gold.dim_products.collect() if r.product_number is not None)
    sales = silver["crm_sales_details"].select("sls_prd_key", "sls_cust_id").collect()
    expected = sum(max(1, numbers.get(p, 0)) * max(1, ids.get(c, 0)) for p, c in sales)
    assert gold.fact_sales.count() == expected
    by_id = sorted((r.customer_id is None, r.customer_id or 0, r.customer_key) for r in gold.dim_customer.collect())
    assert [k for _, _, k in by_id] == list(range(1, gold.customer_rows + 1))


def test_suite_counts_equal_check_rows(spark, sf0001, scratch):
    from layerhouse.plans.silver_checks import SILVER_CHECKS

    silver = build_silver(read_bronze(spark, sf0001))
    rows = loads.silver_suite(Warehouse(spark, os.path.join(scratch, "wh-suite")), silver)
    assert [r[0] for r in rows] == [f"QS{i}" for i in range(1, 21)]
    for (check_id, name, kind, run), (_, _, got_kind, violations, passed) in zip(SILVER_CHECKS, rows):
        assert kind == got_kind
        if kind == "rule":
            assert violations == run(silver, loads.DEFAULT_AS_OF).count()
            assert passed == (violations == 0)
        else:
            assert violations is None and passed is None


def test_refresh_audits_layers_and_files(spark, sf0001, scratch):
    from layerhouse.plans.extract_loads import load_bronze

    root = os.path.join(scratch, "wh-audit")
    wh = Warehouse(spark, root)
    result = load_bronze(wh, read_table(spark, sf0001, "extract_lines"))
    silver = {t: wh.read_staged(st) for t, st in result.staged.items()}
    loaded = loads.load_silver(wh, silver)
    loads.publish_gold(wh, loads.loaded_tables(wh, loaded))
    assert {r.namespace for r in spark.sql("SHOW NAMESPACES").collect()} >= {"bronze", "silver", "gold"}
    log = wh.load_log().where(F.col("run_id") == wh.run_id)
    layers = {r.layer: r for r in log.where(F.col("table_name") == "*").collect()}
    assert set(layers) == {"bronze", "silver", "gold"}
    assert all(r.elapsed_seconds >= 0 and r.status == "published" for r in layers.values())
    per_table = log.where(F.col("table_name") != "*").groupBy("layer").count().collect()
    assert {r.layer: r["count"] for r in per_table} == {"bronze": 6, "silver": 6, "gold": 3}
    files = wh.file_log().where(F.col("run_id") == wh.run_id)
    assert files.count() == result.report.count()
    assert files.where(F.col("status") == "loaded").count() == result.report.where(
        F.col("loaded_delivered_at").isNotNull()
    ).count()


def test_refresh_continues_on_old_rows_of_a_failed_bronze_table(spark, sf0001, scratch):
    from layerhouse.plans.extract_loads import bronze_tables_after, load_bronze

    root = os.path.join(scratch, "wh-continue")
    lines = read_table(spark, sf0001, "extract_lines")
    first = load_bronze(Warehouse(spark, root), lines)
    failing = FailingWarehouse(spark, root)
    second = load_bronze(failing, lines)
    tables = bronze_tables_after(failing, second)
    assert set(tables) == set(TABLE_ORDER)
    assert tables["erp_loc_a101"].count() == first.staged["erp_loc_a101"].rows
    loads.load_silver(Warehouse(spark, root), tables)


def test_full_refresh_and_append(spark, sf0001, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh-append"))
    cats = read_bronze(spark, sf0001, ["erp_px_cat_g1v2"])["erp_px_cat_g1v2"]
    st = wh.full_refresh(cats, "bronze", "erp_px_cat_g1v2")
    assert wh.table("bronze", "erp_px_cat_g1v2").count() == st.rows
    wh.append(cats.select("maintenance", "subcat", "cat", "id"), "bronze", "erp_px_cat_g1v2")
    table = wh.table("bronze", "erp_px_cat_g1v2")
    assert table.count() == 2 * st.rows
    assert Counter(tuple(r) for r in table.collect()) == Counter(
        {k: 2 * v for k, v in Counter(tuple(r) for r in cats.collect()).items()}
    )
    assert spark.table("bronze.erp_px_cat_g1v2").count() == 2 * st.rows
    assert wh.append(cats, "bronze", "erp_px_cat_g1v2", "2026-01") == st.rows
    assert wh.append(cats, "bronze", "erp_px_cat_g1v2", "2026-01") == 0
    assert wh.table("bronze", "erp_px_cat_g1v2").count() == 3 * st.rows


@pytest.mark.parametrize("failing_step", ["_commit", "_set_view"])
def test_failed_publishing_leaves_every_old_table(spark, sf0001, scratch, failing_step, monkeypatch):
    root = os.path.join(scratch, f"wh-publish{failing_step}")
    bronze = read_bronze(spark, sf0001)
    loads.load_silver(Warehouse(spark, root), bronze)
    before = _counts(Warehouse(spark, root), "silver", TABLE_ORDER)
    real, calls = getattr(Warehouse, failing_step), []

    def fails_once(self, *args):
        calls.append(args)
        if len(calls) == (1 if failing_step == "_commit" else 4):
            raise OSError("made-up failure while publishing")
        return real(self, *args)

    monkeypatch.setattr(Warehouse, failing_step, fails_once)
    with pytest.raises(OSError):
        loads.load_silver(Warehouse(spark, root), {t: df.limit(3) for t, df in bronze.items()})
    assert _counts(Warehouse(spark, root), "silver", TABLE_ORDER) == before
    assert {t: spark.table(f"silver.{t}").count() for t in TABLE_ORDER} == before
    # A new session has an empty catalog but finds the tables.
    assert _counts(Warehouse(spark.newSession(), root), "silver", TABLE_ORDER) == before


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fact_increments_add_up_to_the_fact(spark, data_root, scratch, folder):
    gold = build_gold(build_silver(read_bronze(spark, os.path.join(data_root, folder))))
    wh = Warehouse(spark, os.path.join(scratch, f"wh-increments-{folder}"))
    report = loads.load_fact_increments(wh, gold)
    fact = Counter(tuple(r) for r in gold.fact_sales.collect())
    assert Counter(tuple(r) for r in wh.table("gold", "fact_sales_by_year").collect()) == fact
    total, years = 0, []
    for year, rows, sales, rows_total in report:
        lines = [r for r in fact.elements() if (r[3].year if r[3] else None) == year]
        total += rows
        assert (rows, sales, rows_total) == (len(lines), sum(r[6] or 0 for r in lines), total)
        years.append((year is None, year or 0))
    assert years == sorted(years) and total == sum(fact.values())
