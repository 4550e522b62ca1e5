"""Bronze -> silver: deduplicate, standardize and repair the six source tables.

Each function is a pure ``DataFrame -> DataFrame`` transformation.  Only
customers (latest record per id) and products (validity windows per raw key)
shuffle; the other four are single projections.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerhouse.functions import (
    decode_codes,
    fill_default,
    merge_synonyms,
    normalize_open_domain,
    null_future_dates,
    remove_separator,
    repair_amount,
    repair_unit_price,
    split_category_id,
    split_product_number,
    strip_prefix,
    strip_spaces,
)
from layerhouse.operators import derive_validity_end, keep_latest
from layerhouse.operators.ordered import has_hot_key, lead_within

# Date used for "future" checks unless a run passes its own.
DEFAULT_AS_OF = date(2026, 1, 1)

# Code tables applied to trimmed, upper-cased source codes.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
GENDER_CODES = {"F": "Female", "M": "Male"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# ERP gender spellings (trimmed, upper-cased) per label.
GENDER_SPELLINGS = {"Female": ["F", "FEMALE"], "Male": ["M", "MALE"]}
# ERP country codes (trimmed, case-sensitive) per country name.
COUNTRY_ALIASES = {"Germany": ["DE"], "United States": ["US", "USA"]}
# ERP customer ids may carry this prefix in front of the CRM customer number.
ERP_ID_PREFIX = "NAS"


def clean_customers(crm_cust_info: DataFrame) -> DataFrame:
    """Latest record per ``cst_id`` (NULL date newest), names trimmed, codes decoded."""
    return keep_latest(crm_cust_info, ["cst_id"], "cst_create_date").select("cst_id", *customer_columns())


def customer_columns(place: str = "") -> list[Column]:
    """The silver columns of a customer record other than its id; ``place`` is a prefix such as ``record.``."""
    return [
        F.col(f"{place}cst_key").alias("cst_key"),
        strip_spaces(f"{place}cst_firstname").alias("cst_firstname"),
        strip_spaces(f"{place}cst_lastname").alias("cst_lastname"),
        decode_codes(f"{place}cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        decode_codes(f"{place}cst_gndr", GENDER_CODES).alias("cst_gndr"),
        F.col(f"{place}cst_create_date").alias("cst_create_date"),
    ]


def product_versions(crm_prd_info: DataFrame, split_hot_keys: bool | None = None) -> DataFrame:
    """The raw product versions with ``prd_end_dt`` derived from the next version of the same ``prd_key``.

    When a raw key may hold more than one partition's share of the versions (checked with an exact count unless
    ``split_hot_keys`` says), the next start is found with the distributed :func:`lead_within` instead of one
    window task per key.
    """
    if split_hot_keys is None:
        split_hot_keys = has_hot_key(crm_prd_info, ["prd_key"])
    if split_hot_keys:
        order = [F.col("prd_start_dt").asc_nulls_last(), F.col("prd_id").asc_nulls_last()]
        raw = lead_within(crm_prd_info, ["prd_key"], order, "prd_start_dt", "_next_start")
        end = F.date_sub(F.col("_next_start"), 1)
    else:
        raw = crm_prd_info
        end = derive_validity_end(["prd_key"], "prd_start_dt", tiebreak=["prd_id"])
    return raw.select(*[c for c in crm_prd_info.columns if c != "prd_end_dt"], end.alias("prd_end_dt"))


def clean_products(crm_prd_info: DataFrame, split_hot_keys: bool | None = None) -> DataFrame:
    """Splits the product key, defaults costs, decodes lines and derives validity ends (see :func:`product_versions`)."""
    return product_versions(crm_prd_info, split_hot_keys).select(
        F.col("prd_id"),
        split_category_id("prd_key").alias("cat_id"),
        split_product_number("prd_key").alias("prd_key"),
        F.col("prd_nm"),
        fill_default("prd_cost", 0).cast("int").alias("prd_cost"),
        decode_codes("prd_line", PRODUCT_LINES).alias("prd_line"),
        F.col("prd_start_dt"),
        F.col("prd_end_dt"),
    )


def repair_sales(crm_sales_details: DataFrame) -> DataFrame:
    """Repairs amounts and unit prices from the raw values; every line is kept."""
    return crm_sales_details.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        "sls_order_dt",
        "sls_ship_dt",
        "sls_due_dt",
        repair_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        F.col("sls_quantity"),
        repair_unit_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
    )


def clean_demographics(erp_cust_az12: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Strips the ERP id prefix, nulls birth dates after ``as_of`` and merges gender spellings."""
    return erp_cust_az12.select(
        strip_prefix("cid", ERP_ID_PREFIX).alias("cid"),
        null_future_dates("bdate", as_of).alias("bdate"),
        merge_synonyms("gen", GENDER_SPELLINGS).alias("gen"),
    )


def clean_locations(erp_loc_a101: DataFrame) -> DataFrame:
    """Removes dashes from customer ids and maps country codes to names."""
    return erp_loc_a101.select(
        remove_separator("cid", "-").alias("cid"),
        normalize_open_domain("cntry", COUNTRY_ALIASES).alias("cntry"),
    )


def copy_categories(erp_px_cat_g1v2: DataFrame) -> DataFrame:
    """Categories pass through unchanged."""
    return erp_px_cat_g1v2.select("id", "cat", "subcat", "maintenance")


def build_silver(bronze: dict[str, DataFrame], as_of: date = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """All six silver tables, keyed by table name, from the six bronze tables."""
    return {
        "crm_cust_info": clean_customers(bronze["crm_cust_info"]),
        "crm_prd_info": clean_products(bronze["crm_prd_info"]),
        "crm_sales_details": repair_sales(bronze["crm_sales_details"]),
        "erp_cust_az12": clean_demographics(bronze["erp_cust_az12"], as_of),
        "erp_loc_a101": clean_locations(bronze["erp_loc_a101"]),
        "erp_px_cat_g1v2": copy_categories(bronze["erp_px_cat_g1v2"]),
    }
