"""Extract validation and bronze parsing against a plain-Python reading of the same rules."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from layerhouse.plans.extract_loads import bronze_from_extracts
from layerhouse.schemas import BRONZE_COLUMNS, TABLE_ORDER
from layerhouse.sources.extracts import bad_lines, validate_deliveries
from tests.brute_csv import parse_line, target_of

LINE_SCHEMA = "file_path string, delivered_at timestamp, line_no int, line string"
T0, T1, T2 = datetime(2025, 12, 1, 8), datetime(2026, 1, 1, 8), datetime(2026, 2, 1, 8)

# Deliveries of made-up extract files, with well-formed and malformed lines.
HANDMADE = [
    ("a/erp/LOC_A101.csv", T1, ["cid,cntry", "CU-1,DE", 'CU-2,""', "CU-3,", '"CU-4","a,b"', 'CU-5," x "']),
    ("a/erp/LOC_A101.csv", T2, ["cid,cntry", "CU-1,US", 'CU-2,"un"closed']),  # bad: stray quote
    ("a/erp/LOC_A101.csv", T0, ["cid,cntry", "CU-9,FR"]),  # valid, arrives late, stamped earliest
    ("a/crm/prd_info.csv", T1, [
        "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt",
        " 7 ,AB-CD-X,name, -3 ,R ,20200102,",
        '8,AB-CD-Y,"q""uote",,"",2020-02-29,2021-01-01',
    ]),
    ("a/crm/prd_info.csv", T2, [
        "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt",
        "9,AB-CD-Z,n,1,R,2021-02-30,",  # impossible date
    ]),
    ("b/crm/prd_info.csv", T1, [
        "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt",
        "10,AB-CD-W,n,2147483648,R,2020-01-01,",  # cost out of int range
        "11,AB-CD-V,n,1,R,2020-01-01",  # a field short
    ]),
    ("b/erp/CUST_AZ12.csv", T1, ["cid,bdate,gen", "NASCU1,1970-01-01,F,spare", "CU2,19700101,"]),
    ("b/erp/CUST_AZ12.csv", T2, ["cid,bdate,gen"]),  # header only: valid and empty
]


def _frame(spark, deliveries):
    rows = [(p, t, i + 1, line) for p, t, lines in deliveries for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def _expected(rows):
    """Validation and bronze tables computed line by line in Python."""
    per = defaultdict(list)
    for path, ts, no, line in rows:
        per[(path, ts)].append((no, line))
    validation = {}
    for (path, ts), lines in per.items():
        data = [(no, line) for no, line in lines if no > 1]
        bad = [no for no, line in data if parse_line(target_of(path), line) is None]
        validation[(path, ts)] = (len(data), len(bad), min(bad) if bad else None, not bad)
    current = {}
    for (path, ts), (_, nbad, _, ok) in validation.items():
        if ok and (path not in current or ts > current[path]):
            current[path] = ts
    tables = defaultdict(Counter)
    for (path, ts), lines in per.items():
        if current.get(path) == ts:
            for no, line in lines:
                if no > 1:
                    tables[target_of(path)][parse_line(target_of(path), line)] += 1
    return validation, tables


def _check(spark, lines_df, rows):
    validation, tables = _expected(rows)
    got = {
        (r.file_path, r.delivered_at): (r.data_lines, r.bad_lines, r.first_bad_line, r.valid)
        for r in validate_deliveries(lines_df).collect()
    }
    assert got == validation
    bad = Counter((r.file_path, r.delivered_at, r.line_no) for r in bad_lines(lines_df).collect())
    assert sum(bad.values()) == sum(v[1] for v in validation.values())
    for table in TABLE_ORDER:
        got_rows = Counter(tuple(r) for r in bronze_from_extracts(lines_df, table).collect())
        assert got_rows == tables.get(table, Counter()), table


def test_handmade_deliveries(spark):
    df = _frame(spark, HANDMADE)
    rows = [tuple(r) for r in df.collect()]
    _check(spark, df, rows)
    loc = {r.cid: r.cntry for r in bronze_from_extracts(df, "erp_loc_a101").collect()}
    # T2 is invalid and T0 is older, so T1 stays current.
    assert loc == {"CU-1": "DE", "CU-2": "", "CU-3": None, "CU-4": "a,b", "CU-5": " x "}
    prd = {r.prd_id: tuple(r) for r in bronze_from_extracts(df, "crm_prd_info").collect()}
    assert prd[7][3] == -3 and str(prd[7][5]) == "2020-01-02" and prd[8][2] == 'q"uote' and prd[8][4] == ""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_delivered_tables(spark, data_root, folder):
    df = spark.read.parquet(os.path.join(data_root, folder, "extract_lines.parquet"))
    rows = [tuple(r) for r in df.select("file_path", "delivered_at", "line_no", "line").collect()]
    _check(spark, df, rows)


def test_random_lines_agree_with_plain_python(spark):
    import random

    from pyspark.sql import functions as F

    from layerhouse.sources.extracts import classified_lines, parse_records

    # Made-up lines for the test, mostly malformed on purpose.
    rnd = random.Random(23)
    alphabet = ['"', ",", " ", "-", "0", "1", "9", "2020", "01", "12", "31", "x", '""']
    paths = {"p/erp/CUST_AZ12.csv": "erp_cust_az12", "p/crm/prd_info.csv": "crm_prd_info"}
    # Valid and invalid spellings per column type.
    variants = {
        "bigint": ["7", " 7 ", "-3", "", '""', "abc", "12.5", '"8"', "99999999999999999999"],
        "int": ["7", " 7 ", "-3", "", '""', "abc", "2147483648", '"8"'],
        "date": ["2020-01-31", "20200131", "", "2020-02-30", "2019-13-01", " 2020-01-31", '"2020-01-31"'],
        "string": ["a", " b ", "", '""', '"x,y"', '"q""uote"', 'un"quoted', '"open'],
    }
    rows = []
    for i in range(3000):
        path = rnd.choice(list(paths))
        if rnd.random() < 0.5:
            n = rnd.randint(0, 24)
            line = "".join(rnd.choice(alphabet) for _ in range(n))
        else:
            kinds = [kind for _, kind in BRONZE_COLUMNS[paths[path]]]
            if rnd.random() < 0.1:
                kinds = kinds[:-1] if rnd.random() < 0.5 else [*kinds, "string"]
            line = ",".join(rnd.choice(variants[k]) if rnd.random() < 0.5 else variants[k][0] for k in kinds)
        rows.append((path, datetime(2026, 1, 1), i + 2, line))
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    flags = {r.line_no: r.bad for r in classified_lines(df).collect()}
    for path, _, no, line in rows:
        assert flags[no] == (parse_line(paths[path], line) is None), line
    for path, table in paths.items():
        good = classified_lines(df).where(~F.col("bad") & (F.col("target_table") == table))
        got = Counter(tuple(r) for r in parse_records(good, table).collect())
        want = Counter(parse_line(table, l) for p, _, _, l in rows if p == path and parse_line(table, l) is not None)
        assert got == want, table
