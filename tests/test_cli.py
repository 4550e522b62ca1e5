"""The command-line entry runs a job and writes its result."""

from __future__ import annotations

import os

from layerhouse.__main__ import jobs, main


def test_cli_lists_jobs_and_writes_result(spark, sf0001, scratch):
    names = jobs()
    assert {"sales_by_country", "gold_quality_suite", "load_silver"} <= set(names)
    out = os.path.join(scratch, "cli-out")
    main(["gold_row_counts", sf0001, "--output", out])
    got = {r.table_name: r.row_count for r in spark.read.parquet(out).collect()}
    assert set(got) == {"dim_customer", "dim_products", "fact_sales"}
