"""Key register, upkeep of the published fact and the data catalog."""

from __future__ import annotations

import os

from layerhouse.plans import queries
from layerhouse.plans.catalog import data_catalog
from layerhouse.plans.key_register import register_keys
from layerhouse.plans.maintenance import maintain_fact
from layerhouse.plans.warehouse import Warehouse
from layerhouse.schemas import BRONZE_COLUMNS, FACT_SALES_COLUMNS


def test_keys_once_given_stay(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh-register"))
    loads = [[5, 3, 3], [3, 4, None], [1, None, 5], [], [None]]
    given = {}
    for ids in loads:
        rows = spark.createDataFrame([(i, "x") for i in ids], "id bigint, note string")
        new = sorted(set(ids) - given.keys(), key=lambda i: (i is None, i))
        given |= {i: n for n, i in enumerate(new, len(given) + 1)}
        assert register_keys(wh, "keys", rows, "id", "key") == len(new)
        assert register_keys(wh, "keys", rows, "id", "key") == 0
        assert {r.id: r.key for r in wh.table("gold", "keys").collect()} == given


def test_fact_keeps_its_rows_in_fewer_files(spark, odd, scratch):
    fact = queries.fact_sales(spark, odd)
    stages = maintain_fact(Warehouse(spark, os.path.join(scratch, "wh-upkeep")), fact).collect()
    lines = fact.select("sales_amount").collect()
    assert [r.stage for r in stages] == ["appended", "compacted", "cleaned"]
    assert {r[1:3] for r in stages} == {(len(lines), sum(r[0] or 0 for r in lines))}
    appended, compacted, cleaned = (r.files_read for r in stages)
    assert appended > compacted == cleaned == stages[2].files_stored < stages[1].files_stored
    empty = maintain_fact(Warehouse(spark, os.path.join(scratch, "wh-upkeep-empty")), fact.limit(0)).collect()
    assert [r[1:3] for r in empty] == [(0, None)] * 3


def test_catalog_lists_what_a_new_session_reads(spark, sf0001, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh-catalog"))
    queries._refresh_from_extracts(spark, sf0001, queries.DEFAULT_AS_OF, wh)
    spark.sql("DROP VIEW gold.fact_sales")
    rows = data_catalog(wh).collect()
    tables = {}
    for r in sorted(rows, key=lambda r: r.position):
        tables.setdefault((r.layer, r.table_name), []).append((r.column_name, r.data_type))
        assert r.description and r.description != "No description"
        assert r.row_count == wh.table(r.layer, r.table_name).count()
    assert len(tables) == 15
    assert all(tables["bronze", t] == columns for t, columns in BRONZE_COLUMNS.items())
    assert [c for c, _ in tables["gold", "fact_sales"]] == FACT_SALES_COLUMNS
