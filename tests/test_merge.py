"""Merges, compaction and cleaning of published tables against plain dictionaries and bags."""

from __future__ import annotations

import os
import random
from collections import Counter

from pyspark.sql import functions as F

from layerhouse.operators.ranges import range_number
from layerhouse.plans.merge import KeyedTable
from layerhouse.plans.warehouse import Warehouse


def test_range_number_is_bisection(spark):
    starts = [-5, 0, 3, 10, 11]
    values = [None, -9, -5, -4, 0, 2, 3, 10, 12, 99]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    found = {r.v: r.n for r in df.select("v", range_number(F.col("v"), starts, "bigint").alias("n")).collect()}
    assert found == {v: sum(s <= v for s in starts) if v is not None else 0 for v in values}
    words = spark.createDataFrame([("a",), ("b,\"",), ("é",)], "v string")
    assert [r.n for r in words.select(range_number(F.col("v"), ['b,"', "z"], "string").alias("n")).collect()] == [0, 1, 2]


def _merge(wh, rows, file_rows):
    table = KeyedTable(wh, "silver", "things", "id")
    changes = wh.spark.createDataFrame(rows, "id bigint, name string, _deleted boolean").cache()
    files = table.merge(changes, file_rows)
    wh.publish(files, table.version.at)
    return {st.path for st in table.version.files}, {st.path for st in files}


def test_merges_rewrite_only_files_with_changed_keys(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh-merge"))
    wh.full_refresh(spark.createDataFrame([], "id bigint, name string"), "silver", "things")
    expected = {None: "no id"} | {i: f"first {i}" for i in range(0, 200, 2)}
    _merge(wh, [(k, v, False) for k, v in expected.items()], 25)
    pick = random.Random(4)
    for step in range(3):
        low = 60 * step
        changed = {k: (f"step {step}", pick.random() < 0.3) for k in pick.sample(range(low, low + 40), 12)}
        before, after = _merge(wh, [(k, n, d) for k, (n, d) in changed.items()], 25)
        for k, (name, deleted) in changed.items():
            expected.pop(k, None)
            if not deleted:
                expected[k] = name
        assert before & after, "files outside the changed range stay"
        assert before - after, "files with changed keys are replaced"
        rows = [tuple(r) for r in wh.table("silver", "things").collect()]
        assert len(rows) == len(expected) and dict(rows) == expected
        assert Counter(map(tuple, spark.table("silver.things").collect())) == Counter(rows)
    before, after = _merge(wh, [(None, "changed", False)], 25)
    assert len(before - after) == 1
    _merge(wh, [(k, None, True) for k in expected], 25)
    assert wh.table("silver", "things").count() == 0


def test_compaction_keeps_rows_and_increments(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh-compact"))
    for month in range(5):
        wh.append(spark.range(month * 10, month * 10 + 10), "gold", "months", f"month {month}")
    before = wh.version("gold", "months")
    late = Warehouse(spark, wh.root)
    real = wh.publish

    def append_first(*args):
        late.append(spark.range(50, 60), "gold", "months", "month 5")
        real(*args)

    # An increment that arrives while files are joined must not be lost.
    wh.publish = append_first
    assert wh.compact("gold", "months", 1000) == 5
    assert sorted(r.id for r in wh.table("gold", "months").collect()) == list(range(60))
    assert len(wh.version("gold", "months").files) == 2 < len(before.files)
    assert wh.append(spark.range(10), "gold", "months", "month 0") == 0
    assert wh.remove_old_files("gold", "months", 3600) == 0
    assert wh.remove_old_files("gold", "months") == 5
    assert not any(os.path.exists(st.path) for st in before.files)
    assert wh.table("gold", "months").count() == 60
