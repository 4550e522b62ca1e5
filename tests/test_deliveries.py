"""Jobs over successive deliveries against plain-Python versions."""

from __future__ import annotations

import datetime
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from layerhouse.plans.deliveries import delivery_changes, merge_customer_deliveries, restate_sales
from layerhouse.plans.warehouse import Warehouse
from tests.brute_csv import parse_line, target_of

CODES = {"cst_marital_status": {"S": "Single", "M": "Married"}, "cst_gndr": {"F": "Female", "M": "Male"}}


def _made_up_lines(spark):
    """Invented deliveries of two customer and two sales files: re-sent, empty, bad and shrinking ones, with ties."""
    pick, rows = random.Random(7), []
    for number in range(14):
        path = pick.choice(["a/cust_info.csv", "b/cust_info.csv", "a/sales_details.csv", "b/sales_details.csv"])
        at = datetime.datetime(2026, 1, 1 + number // 2, 5, 0, 0, number % 2)
        data = []
        for _ in range(pick.choice([0, 3, 8, 8])):
            day = pick.choice(["", "2025-01-01", "20250102", "2025-02-03"])
            if "cust" in path:
                who = pick.choice(["", "1", " 2", "3", "4"])
                data.append(f'{who},K{who},{pick.choice(["Al ", "Bo", ""])},"Z, ""z""",{pick.choice("smX")},F,{day}')
            else:
                data.append(f"SO1,P,1,{day},,,{pick.choice(['', '5', '-3', '12'])},{pick.choice(['2', ''])},6")
        if number in (5, 9):
            data.append("one field only")
        rows += [(path, at, i, line) for i, line in enumerate(["header", *data], 1)]
    rows += [(p, at + datetime.timedelta(days=30), i, line) for p, at, i, line in rows if at == rows[-1][1]]
    return spark.createDataFrame(rows, "file_path string, delivered_at timestamp_ntz, line_no int, line string")


def _lines(spark, data_root, source):
    if source == "made up":
        return _made_up_lines(spark)
    return spark.read.parquet(os.path.join(data_root, source, "extract_lines.parquet"))


def _deliveries(lines):
    """(time, path) -> typed records with line numbers, valid deliveries only, in order."""
    found = defaultdict(list)
    for r in sorted({(r.delivered_at, r.file_path, r.line_no, r.line) for r in lines.collect()}):
        records = found[r[:2]]
        if r[2] > 1:
            records.append((r[2], parse_line(target_of(r[1]), r[3])))
        elif target_of(r[1]) is None:
            records.append((1, None))
    return {k: v for k, v in found.items() if all(record is not None for _, record in v)}


def _changes(deliveries):
    last = {}
    for (at, path), records in deliveries.items():
        new = Counter(tuple(None if v is None else str(v) for v in record) for _, record in records)
        if path in last:
            before, old = last[path]
            for record in old.keys() | new.keys():
                if old[record] != new[record]:
                    in_old, in_new = (any(r[0] == record[0] for r in bag) for bag in (old, new))
                    change = "added" if not in_old else "changed" if in_new else "removed"
                    yield path, at, before, list(record), change, old[record], new[record]
        last[path] = at, new


def _customers(deliveries):
    held, table = {}, {}
    for (at, path), records in deliveries.items():
        if not path.endswith("cust_info.csv"):
            continue
        held[path] = records
        best = {}
        for file, rows in held.items():
            for line_no, r in rows:
                rank = (r[6] is None, r[6] or datetime.date.min, line_no, file)
                best[r[0]] = max(best.get(r[0], (rank, r)), (rank, r), key=lambda b: b[0])
        silver = {}
        for key, (_, r) in best.items():
            codes = (CODES[c].get((v or "").strip(" ").upper(), "n/a") for c, v in zip(CODES, r[4:6]))
            silver[key] = (r[1], *(v if v is None else v.strip(" ") for v in r[2:4]), *codes, r[6])
        table = {k: table[k] if k in table and table[k][0] == v else (v, at.date()) for k, v in silver.items()}
    return [(k, *v, day) for k, (v, day) in table.items()]


def _repaired(r):
    sales, quantity, price = r[6:9]
    expected = None if quantity is None or price is None else quantity * abs(price)
    if sales is None or sales <= 0 or (expected is not None and sales != expected):
        return expected or 0
    return sales


def _restatements(deliveries):
    held = {}

    def report():
        months = defaultdict(lambda: (0, 0))
        for records in held.values():
            for _, r in records:
                month = r[3] and r[3].replace(day=1)
                lines, sales = months[month]
                months[month] = lines + 1, sales + _repaired(r)
        return months

    for (at, path), records in deliveries.items():
        if path.endswith("sales_details.csv"):
            before = report()
            held[path] = records
            after = report()
            for month in before.keys() | after.keys():
                if before[month] != after[month]:
                    (lines, sales), (new_lines, new_sales) = before[month], after[month]
                    yield path, at, month, lines, new_lines, sales, new_sales


def _same(df, expected):
    assert sorted(map(str, map(tuple, df.collect()))) == sorted(map(str, expected))


@pytest.mark.parametrize("source", ["made up", "odd"])
def test_every_job_equals_its_plain_version(spark, data_root, scratch, source):
    lines = _lines(spark, data_root, source)
    deliveries = _deliveries(lines)
    _same(delivery_changes(lines), _changes(deliveries))
    wh = Warehouse(spark, os.path.join(scratch, f"wh-deliveries-{source}"))
    _same(merge_customer_deliveries(wh, lines), _customers(deliveries))
    _same(restate_sales(wh, lines), _restatements(deliveries))


def test_later_deliveries_go_on_from_the_stored_tables(spark, scratch):
    lines = _made_up_lines(spark)
    wh = Warehouse(spark, os.path.join(scratch, "wh-later"))
    early = lines.where(F.col("delivered_at") < F.lit("2026-01-04").cast("timestamp_ntz"))
    merge_customer_deliveries(wh, early)
    restate_sales(wh, early)
    deliveries = _deliveries(lines)
    _same(merge_customer_deliveries(wh, lines), _customers(deliveries))
    _same(restate_sales(wh, lines), _restatements(deliveries))
    files = {st.path for st in wh.version("silver", "crm_cust_info_merged").files}
    _same(merge_customer_deliveries(wh, lines), _customers(deliveries))
    _same(restate_sales(wh, lines), _restatements(deliveries))
    assert {st.path for st in wh.version("silver", "crm_cust_info_merged").files} == files


def test_no_lines(spark, scratch):
    lines = _made_up_lines(spark).limit(0)
    wh = Warehouse(spark, os.path.join(scratch, "wh-no-lines"))
    assert delivery_changes(lines).count() == merge_customer_deliveries(wh, lines).count() == restate_sales(wh, lines).count() == 0
