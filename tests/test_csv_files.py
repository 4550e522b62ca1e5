"""Landing CSV files read with the same rules as delivered lines."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date

import pytest

from layerhouse.plans.extract_loads import land_folder, load_bronze_files, load_landed
from layerhouse.plans.loads import refresh_from_landing
from layerhouse.plans.warehouse import Warehouse
from layerhouse.sources.csv_files import read_extract, rejected_files
from tests.brute_csv import parse_line

# Made-up landing file lines for the test, some deliberately malformed.
HEADER = "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt"
GOOD = [
    " 7 ,AB-CD-X,name, -3 ,R ,20200102,",
    '8,AB-CD-Y,"q""uote, with comma",,"",2020-02-29,2021-01-01',
    "9,AB-CD-Z, spaced ,1,,2021-01-01,",
]
BAD = ["10,AB-CD-W,n,abc,R,2020-01-01,", "11,AB-CD-V,n,1,R,2020-01-01"]


def _write(folder: str, name: str, lines: list[str]) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_read_extract_matches_line_rules(spark, scratch):
    folder = os.path.join(scratch, "landing-good")
    _write(folder, "prd_info.csv", [HEADER, *GOOD])
    got = read_extract(spark, folder, "crm_prd_info")
    assert rejected_files(got).count() == 0
    rows = Counter(tuple(r) for r in got.drop("_source_file", "_bad").collect())
    assert rows == Counter(parse_line("crm_prd_info", line) for line in GOOD)
    by_id = {r.prd_id: r for r in got.collect()}
    assert by_id[8].prd_line == "" and by_id[8].prd_cost is None and by_id[7].prd_start_dt == date(2020, 1, 2)
    assert by_id[9].prd_nm == " spaced "


def test_bad_file_keeps_published_table(spark, scratch):
    root = os.path.join(scratch, "wh-files")
    good = os.path.join(scratch, "landing-a")
    bad = os.path.join(scratch, "landing-b")
    _write(good, "prd_info.csv", [HEADER, *GOOD])
    _write(bad, "prd_info.csv", [HEADER, *GOOD, *BAD])
    _write(bad, "LOC_A101.csv", ["cid,cntry", "CU-1,DE"])
    wh = Warehouse(spark, root)
    first = load_bronze_files(wh, {"crm_prd_info": good})
    assert [e.status for e in first] == ["published"]
    second = load_bronze_files(
        Warehouse(spark, root), {"crm_prd_info": bad, "erp_loc_a101": os.path.join(bad, "LOC_A101.csv")}
    )
    assert {e.table_name: e.status for e in second} == {"crm_prd_info": "failed", "erp_loc_a101": "published"}
    assert Warehouse(spark, root).table("bronze", "crm_prd_info").count() == len(GOOD)
    assert Warehouse(spark, root).table("bronze", "erp_loc_a101").count() == 1


def test_split_files_follow_the_line_rules(spark, scratch):
    import random

    from layerhouse.schemas import BRONZE_COLUMNS

    # Made-up landing lines for the test, many of them malformed on purpose.
    rnd = random.Random(31)
    variants = {
        "bigint": ["7", " 7 ", "-3", "", '""', "abc", '"8"'],
        "int": ["7", " 7 ", "-3", "", '""', "abc", "2147483648", '"8"'],
        "date": ["2020-01-31", "20200131", "", "2020-02-30", " 2020-01-31", '"2020-01-31"'],
        "string": ["a", " b ", "", '""', '"x,y"', '"q""uote"', 'un"quoted', '"open', 'a"b"c'],
    }
    kinds = [kind for _, kind in BRONZE_COLUMNS["crm_prd_info"]]
    folder = os.path.join(scratch, "landing-split")
    expected = []
    for f in range(3):
        lines = [",".join(rnd.choice(variants[k]) for k in kinds) for _ in range(150)]
        _write(folder, f"prd_info_{f}.csv", [HEADER, *lines])
        expected += lines
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        got = read_extract(spark, folder, "crm_prd_info").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == len(expected)
    assert sum(r["_bad"] for r in got) == sum(parse_line("crm_prd_info", line) is None for line in expected)
    good = Counter(tuple(r)[:7] for r in got if not r["_bad"])
    assert good == Counter(p for p in (parse_line("crm_prd_info", line) for line in expected) if p is not None)


def test_landing_folders_refresh_the_warehouse(spark, scratch):
    # Made-up landing files: the second folder has one good and one bad file, and leaves the rest alone.
    samples = {
        "crm/cust_info.csv": "1,CU1,Ann,Lee,S,F,2024-01-01",
        "crm/prd_info.csv": GOOD[0],
        "crm/sales_details.csv": "SO1,X,1,2024-01-01,2024-01-02,2024-01-03,10,1,10",
        "erp/CUST_AZ12.csv": "NASCU1,2030-05-05,F",
        "erp/LOC_A101.csv": "CU-1,DE",
        "erp/PX_CAT_G1V2.csv": "AB_CD,a,b,Yes",
    }
    first, second = os.path.join(scratch, "land 1+", "day"), os.path.join(scratch, "land 2+", "day")
    for name, line in samples.items():
        _write(os.path.join(first, os.path.dirname(name)), os.path.basename(name), ["header", line])
    _write(os.path.join(second, "crm"), "prd_info.csv", ["header", *GOOD])
    _write(os.path.join(second, "erp"), "LOC_A101.csv", ["header", "CU-1,DE", "CU-2,US,one field too many"])
    wh = Warehouse(spark, os.path.join(scratch, "wh-landing"))
    refresh_from_landing(wh, [first], date(2031, 1, 1))
    assert wh.table("silver", "erp_cust_az12").first().bdate == date(2030, 5, 5)
    again = Warehouse(spark, wh.root)
    found = {(r.layer, r.table_name): tuple(r)[2:] for r in refresh_from_landing(again, [first, second]).collect()}
    assert again.table("silver", "erp_cust_az12").first().bdate is None
    assert found["bronze", "crm_prd_info"] == (3, 2, 0) and found["bronze", "erp_loc_a101"] == (1, 1, 1)
    assert found["bronze", "crm_cust_info"] == (1, 1, 0) and found["gold", "fact_sales"] == (1, None, None)


def test_stopped_landing_loads_are_repeated(spark, scratch, monkeypatch):
    # Made-up landing files; the bad line is the fourth.
    folder = os.path.join(scratch, "land-again")
    _write(os.path.join(folder, "erp"), "LOC_A101.csv", ["header", "CU-1,DE", "CU-2,US", "CU-3,US,one field too many", "CU-4,US"])
    _write(os.path.join(folder, "site [1]"), "LOC_A101.csv", ["header", *[f"CU-{i},DE" for i in range(500)]])
    wh = Warehouse(spark, os.path.join(scratch, "wh-land-again"))
    real = Warehouse._commit

    def stopped(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(Warehouse, "_commit", stopped)
    with pytest.raises(KeyboardInterrupt):
        land_folder(wh, folder)
    monkeypatch.setattr(Warehouse, "_commit", real)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        assert land_folder(Warehouse(spark, wh.root), folder) == 2
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert land_folder(wh, folder) == 0
    verdicts = {r.file_path: (r.data_lines, r.first_bad_line) for r in wh.table("landing", "files").collect()}
    assert verdicts == {"erp/LOC_A101.csv": (4, 4), "site [1]/LOC_A101.csv": (500, None)}
    numbers = wh.table("landing", "lines").where("file_path like 'site%'").orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in numbers[1:]] == [(i + 2, f"CU-{i},DE") for i in range(500)]
    # A file that is new in a known folder, and one that has changed, are loaded.
    _write(os.path.join(folder, "more"), "LOC_A101.csv", ["header", "CU-9,US"])
    _write(os.path.join(folder, "erp"), "LOC_A101.csv", ["header", "CU-1,DE"])
    assert land_folder(wh, folder) == 2
    assert load_landed(wh).staged["erp_loc_a101"].rows == 502
