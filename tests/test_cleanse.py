"""Column rules of the silver layer on small hand-built rows, odd values included."""

from __future__ import annotations

from datetime import date

from layerhouse.plans.silver import (
    clean_customers,
    clean_demographics,
    clean_locations,
    clean_products,
    repair_sales,
)
from layerhouse.schemas import bronze_schema

# (sales, quantity, price) -> (repaired sales, repaired price)
SALES_REPAIRS = [
    ((50, 2, 25), (50, 25)),  # clean
    ((None, 2, 25), (50, 25)),  # missing amount
    ((0, 2, 25), (50, 25)),  # zero amount
    ((-50, 2, 25), (50, 25)),  # negative amount
    ((40, 2, 25), (50, 25)),  # wrong amount
    ((50, 2, None), (50, 25)),  # unknown comparison keeps the amount
    ((50, 2, -25), (50, 25)),  # negative price
    ((40, 2, -25), (50, 20)),  # price comes from the raw amount
    ((50, 2, 0), (0, 25)),  # zero price wipes a good amount
    ((None, 2, None), (None, None)),  # beyond repair
    ((None, 2, -25), (50, None)),  # price is lost
    ((-7, 2, None), (None, -3)),  # division truncates toward zero
    ((7, 2, None), (7, 3)),  # integer division
    ((50, 0, None), (50, None)),  # no division by zero
    ((50, None, 25), (50, 25)),  # quantity is never repaired
    ((50, -2, 25), (-50, 25)),  # negative quantity
]


def test_sales_repair_rules(spark):
    raw = [
        (f"SO{i}", "P1", 1, None, None, None, s, q, p)
        for i, ((s, q, p), _) in enumerate(SALES_REPAIRS)
    ]
    df = spark.createDataFrame(raw, bronze_schema("crm_sales_details"))
    out = {r.sls_ord_num: (r.sls_sales, r.sls_price) for r in repair_sales(df).collect()}
    for i, (_, expected) in enumerate(SALES_REPAIRS):
        assert out[f"SO{i}"] == expected, SALES_REPAIRS[i]


def test_customers_latest_record_and_codes(spark):
    rows = [
        (1, "K1", " Ann ", "Lee\t", " s ", "f", date(2024, 1, 1)),
        (1, "K1", "Old", "Row", "M", "M", date(2023, 1, 1)),
        (2, "K2", "Bo", None, "Single", None, date(2024, 2, 1)),
        (2, "K2", "Undated", "Row", "m", " M", None),  # NULL date counts as newest
        (None, "N1", "a", "b", "X", "", date(2020, 1, 1)),
        (None, "N2", "a", "b", None, "x", date(2021, 1, 1)),
        (None, "N3", "a", "b", "", "F", date(2022, 1, 1)),
    ]
    df = spark.createDataFrame(rows, bronze_schema("crm_cust_info"))
    out = clean_customers(df).collect()
    by_id = {r.cst_id: r for r in out}
    assert len(out) == 3  # ids 1, 2 and one NULL-id survivor
    assert by_id[1].cst_firstname == "Ann" and by_id[1].cst_lastname == "Lee\t"
    assert (by_id[1].cst_marital_status, by_id[1].cst_gndr) == ("Single", "Female")
    assert by_id[2].cst_firstname == "Undated"
    assert (by_id[2].cst_marital_status, by_id[2].cst_gndr) == ("Married", "Male")
    assert by_id[None].cst_create_date is None or by_id[None].cst_key == "N3"


def test_products_split_and_validity(spark):
    rows = [
        (1, "AB-CD-XY-12", "n1", None, "R ", date(2020, 1, 1), date(2000, 1, 1)),
        (2, "AB-CD-XY-12", "n2", 5, "m", date(2020, 3, 1), None),
        (3, "EF-GH-Z", " n3", -4, None, date(2021, 1, 1), None),
        (4, "EF-GH-Z", "n4", 1, "x", date(2021, 1, 1), None),  # shares a start date
        (5, "IJ-KL-W", "n5", 1, "T", date(2022, 1, 1), None),
        (6, "IJ-KL-W", "n6", 1, "S ", None, None),  # NULL start sorts last
        (7, "AB-CD", "n7", 1, " s", date(2019, 1, 1), None),  # too short for a number
        (8, "MN-OP-W", "n8", 1, "T", date(2022, 1, 1), None),  # same number, other prefix
    ]
    out = {r.prd_id: r for r in clean_products(spark.createDataFrame(rows, bronze_schema("crm_prd_info"))).collect()}
    assert (out[1].cat_id, out[1].prd_key, out[1].prd_cost, out[1].prd_line) == ("AB_CD", "XY-12", 0, "Road")
    assert out[1].prd_end_dt == date(2020, 2, 29) and out[2].prd_end_dt is None
    assert out[2].prd_line == "Mountain" and out[3].prd_line == "n/a" and out[3].prd_cost == -4
    assert sorted([out[3].prd_end_dt, out[4].prd_end_dt], key=str) == sorted([date(2020, 12, 31), None], key=str)
    assert out[5].prd_end_dt is None and out[6].prd_end_dt is None
    assert (out[7].cat_id, out[7].prd_key, out[7].prd_line) == ("AB_CD", "", "Other Sales")
    assert out[8].prd_key == out[5].prd_key == "W"


def test_demographics_and_locations(spark):
    demo = spark.createDataFrame(
        [
            ("NASK1", date(2026, 1, 1), " female "),
            ("nasK1", date(2026, 1, 2), "m"),
            ("NASNAS1", date(1900, 1, 1), "X"),
            ("K2", None, "M\r"),
            ("K3", date(1990, 5, 5), None),
        ],
        bronze_schema("erp_cust_az12"),
    )
    out = [tuple(r) for r in clean_demographics(demo, date(2026, 1, 1)).collect()]
    assert out == [
        ("K1", date(2026, 1, 1), "Female"),
        ("nasK1", None, "Male"),
        ("NAS1", date(1900, 1, 1), "n/a"),
        ("K2", None, "n/a"),
        ("K3", date(1990, 5, 5), "n/a"),
    ]
    loc = spark.createDataFrame(
        [("K-0-1", " DE"), ("K2", "de"), ("K3", "USA"), ("K4", " "), ("K5", None), ("K6", " Peru "), ("K7", "\tUS")],
        bronze_schema("erp_loc_a101"),
    )
    out = [tuple(r) for r in clean_locations(loc).collect()]
    assert out == [
        ("K01", "Germany"),
        ("K2", "de"),
        ("K3", "United States"),
        ("K4", "n/a"),
        ("K5", "n/a"),
        ("K6", "Peru"),
        ("K7", "\tUS"),
    ]
