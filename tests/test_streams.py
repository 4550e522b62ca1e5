"""Streams end equal to their batch counterparts, also across restarts and split deliveries."""

from __future__ import annotations

import os
import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from layerhouse.plans import queries
from layerhouse.plans.extract_loads import bronze_from_extracts
from layerhouse.plans.gold import build_dim_customer, build_dim_products, build_gold
from layerhouse.plans.silver import build_silver, repair_sales
from layerhouse.sources import read_bronze, read_table
from layerhouse.streaming import (
    DailySales,
    compact_daily_sales,
    daily_sales_result,
    start_daily_sales,
    stream_table,
)
from layerhouse.streaming.extracts import (
    BronzeSalesFeed,
    bronze_sales_table,
    start_bronze_sales_feed,
    stream_lines,
)
from layerhouse.streaming.sales import fact_table, start_sales_to_fact


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _split_table(src: str, dest_dir: str, name: str, parts: int) -> list[str]:
    """Writes ``src`` as ``parts`` files of ``<dest_dir>/<name>.parquet/`` and returns their paths."""
    table = pq.read_table(src)
    folder = os.path.join(dest_dir, f"{name}.parquet")
    os.makedirs(folder)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _batch_daily(spark, sales):
    repaired = repair_sales(sales)
    return repaired.groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.count(F.lit(1)).alias("line_items"),
        F.count_distinct("sls_ord_num").alias("orders"),
        F.sum("sls_quantity").alias("total_quantity"),
        F.sum("sls_sales").alias("total_sales"),
    )


def test_daily_sales_restart_counts_each_line_once(spark, sf0001, scratch):
    staging = os.path.join(scratch, "daily-src")
    incoming = os.path.join(scratch, "daily-in")
    os.makedirs(incoming)
    parts = _split_table(os.path.join(sf0001, "crm_sales_details.parquet"), staging, "crm_sales_details", 3)
    folder = os.path.join(incoming, "crm_sales_details.parquet")
    os.makedirs(folder)
    target = DailySales(os.path.join(scratch, "daily-state"))
    for i, part in enumerate(parts):
        shutil.copy(part, folder)
        # A new query over the same checkpoint each time: a restart after every file.
        start_daily_sales(stream_table(spark, incoming, "crm_sales_details"), target).awaitTermination()
        if i == 1:
            assert compact_daily_sales(spark, target) is not None
    start_daily_sales(stream_table(spark, incoming, "crm_sales_details"), target).awaitTermination()
    sales = read_bronze(spark, sf0001, ["crm_sales_details"])["crm_sales_details"]
    assert _bag(daily_sales_result(spark, target)) == _bag(_batch_daily(spark, sales))


def test_fact_stream_equals_batch_fact(spark, odd, scratch):
    silver = build_silver(read_bronze(spark, odd))
    gold = build_gold(silver)
    customers = build_dim_customer(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    products = build_dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    root = os.path.join(scratch, "fact-stream")
    raw = stream_table(spark, odd, "crm_sales_details")
    start_sales_to_fact(raw, products, customers, f"{root}/out", f"{root}/ck").awaitTermination()
    start_sales_to_fact(raw, products, customers, f"{root}/out", f"{root}/ck").awaitTermination()
    streamed = fact_table(spark, f"{root}/out")
    cols = ["order_number", "order_date", "shipping_date", "due_date", "sales_amount", "quantity", "price"]
    assert _bag(streamed.select(*cols)) == _bag(gold.fact_sales.select(*cols))
    assert streamed.count() == gold.fact_sales.count()


def test_extract_stream_with_split_deliveries(spark, odd, scratch):
    src = os.path.join(scratch, "lines-src")
    incoming = os.path.join(scratch, "lines-in")
    os.makedirs(incoming)
    parts = _split_table(os.path.join(odd, "extract_lines.parquet"), src, "extract_lines", 4)
    folder = os.path.join(incoming, "extract_lines.parquet")
    os.makedirs(folder)
    feed = BronzeSalesFeed(os.path.join(scratch, "feed"))
    for part in parts:
        shutil.copy(part, folder)
        start_bronze_sales_feed(stream_lines(spark, incoming), feed).awaitTermination()
    lines = read_table(spark, odd, "extract_lines")
    want = _bag(bronze_from_extracts(lines, "crm_sales_details"))
    assert _bag(bronze_sales_table(spark, feed)) == want
    assert _bag(queries.stream_extracts_to_bronze_sales(spark, odd)) == want


def test_extract_stream_waits_for_missing_lines(spark, scratch):
    from datetime import datetime

    import pyarrow as pa

    # Made-up sales extract deliveries for the test.
    header = "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"
    path = "site/crm/sales_details.csv"
    old, new = datetime(2026, 1, 1), datetime(2026, 2, 1)
    batches = [
        [(path, old, 1, header), (path, old, 2, "SO1,P1,1,2024-01-01,,,10,1,10")],
        [(path, new, 1, header), (path, new, 3, "SO3,P3,3,2024-01-03,,,30,1,30")],  # line 2 still missing
        [(path, new, 2, "SO2,P2,2,2024-01-02,,,20,1,20")],
    ]
    folder = os.path.join(scratch, "gap-in", "extract_lines.parquet")
    os.makedirs(folder)
    feed = BronzeSalesFeed(os.path.join(scratch, "gap-feed"))
    seen = []
    for i, rows in enumerate(batches):
        table = pa.table(
            {
                "file_path": [r[0] for r in rows],
                "delivered_at": pa.array([r[1] for r in rows], pa.timestamp("us")),
                "line_no": pa.array([r[2] for r in rows], pa.int32()),
                "line": [r[3] for r in rows],
            }
        )
        pq.write_table(table, os.path.join(folder, f"part-{i}.parquet"))
        start_bronze_sales_feed(stream_lines(spark, os.path.dirname(folder)), feed).awaitTermination()
        seen.append(sorted(r.sls_ord_num for r in bronze_sales_table(spark, feed).collect()))
    assert seen == [["SO1"], ["SO1"], ["SO2", "SO3"]]


@pytest.mark.parametrize("job", ["stream_daily_sales", "stream_sales_to_fact"])
def test_a_second_run_reads_new_files_only(spark, sf0001, tmp_path, job):
    from layerhouse.schemas import TABLE_ORDER

    folder = str(tmp_path)
    tables = read_bronze(spark, sf0001)
    for name in TABLE_ORDER:
        rows = tables[name].limit(50) if name == "crm_sales_details" else tables[name]
        rows.write.parquet(f"{folder}/{name}.parquet")
    spark.conf.set("spark.layerhouse.streams.dir", f"{folder}/streams")
    try:
        getattr(queries, job)(spark, folder).collect()
        tables["crm_sales_details"].limit(7).write.mode("append").parquet(f"{folder}/crm_sales_details.parquet")
        found = getattr(queries, job)(spark, folder)
    finally:
        spark.conf.unset("spark.layerhouse.streams.dir")
    batch = {"stream_daily_sales": "partials", "stream_sales_to_fact": "fact_sales"}[job]
    batches = spark.read.parquet(f"{folder}/streams/*/{batch}/batch_id=*").inputFiles()
    assert {f.split("batch_id=")[1][0] for f in batches} == {"0", "1"}
    if job == "stream_daily_sales":
        assert found.agg({"line_items": "sum"}).first()[0] == 57
        second = spark.read.parquet(*[f for f in batches if "batch_id=1" in f])
        assert second.agg({"lines": "sum"}).first()[0] == 7
    else:
        assert sorted(map(str, found.collect())) == sorted(map(str, queries.fact_sales(spark, folder).collect()))
