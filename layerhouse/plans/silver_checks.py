"""Quality checks on the silver layer.

Each check takes the silver table(s) it inspects and returns a DataFrame.
Rules return every violating row (no display cap); profiles return
distributions or one-row summaries.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.functions.numeric import rounded_mean
from layerhouse.operators.quality import (
    RowRule,
    count_where,
    outputs,
    repeated_values,
    rule_rows,
    untrimmed,
    value_counts,
)
from layerhouse.plans.silver import DEFAULT_AS_OF
from layerhouse.schemas import SILVER_KEYS, TABLE_ORDER

# Birth dates before this day are implausible.
EARLIEST_PLAUSIBLE_BIRTHDATE = date(1924, 1, 1)


def customer_key(customers: DataFrame) -> DataFrame:
    """Rule: NULL or repeated ``cst_id``."""
    return repeated_values(customers, "cst_id", "duplicate_count", include_null=True)


def customer_spaces_rule() -> RowRule:
    return RowRule(
        "qs_customer_spaces",
        untrimmed(["cst_key"]),
        outputs("cst_key", ("key_length", F.length("cst_key").cast("int"))),
    )


def customer_spaces(customers: DataFrame) -> DataFrame:
    """Rule: customer numbers with leading or trailing spaces, with their length."""
    return rule_rows(customers, customer_spaces_rule())


def marital_values(customers: DataFrame) -> DataFrame:
    """Profile: rows per marital status."""
    return value_counts(customers, ["cst_marital_status"], "value_count")


def product_key(products: DataFrame) -> DataFrame:
    """Rule: NULL or repeated ``prd_id``."""
    return repeated_values(products, "prd_id", "duplicate_count", include_null=True)


def product_spaces_rule() -> RowRule:
    return RowRule(
        "qs_product_spaces",
        untrimmed(["prd_nm"]),
        outputs("prd_nm", ("name_length", F.length("prd_nm").cast("int"))),
    )


def product_spaces(products: DataFrame) -> DataFrame:
    """Rule: product names with leading or trailing spaces, with their length."""
    return rule_rows(products, product_spaces_rule())


def product_cost_rule() -> RowRule:
    cost = F.col("prd_cost")
    return RowRule("qs_product_cost", (cost < 0) | cost.isNull(), outputs("prd_id", "prd_nm", "prd_cost"))


def product_cost(products: DataFrame) -> DataFrame:
    """Rule: negative or missing cost."""
    return rule_rows(products, product_cost_rule())


def product_line_values(products: DataFrame) -> DataFrame:
    """Profile: rows per product line."""
    return value_counts(products, ["prd_line"], "value_count")


def product_dates_rule() -> RowRule:
    return RowRule(
        "qs_product_dates",
        F.col("prd_end_dt") < F.col("prd_start_dt"),
        outputs("prd_id", "prd_nm", "prd_start_dt", "prd_end_dt"),
    )


def product_dates(products: DataFrame) -> DataFrame:
    """Rule: derived end date before the start date."""
    return rule_rows(products, product_dates_rule())


def sales_dates_rule() -> RowRule:
    order = F.col("sls_order_dt")
    return RowRule(
        "qs_sales_dates",
        (order > F.col("sls_ship_dt")) | (order > F.col("sls_due_dt")),
        outputs("sls_ord_num", "sls_order_dt", "sls_ship_dt", "sls_due_dt"),
    )


def sales_dates(sales: DataFrame) -> DataFrame:
    """Rule: ordered after shipping or after the due date."""
    return rule_rows(sales, sales_dates_rule())


def sales_consistency_rule() -> RowRule:
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    product = q.cast("bigint") * p.cast("bigint")
    bad = (
        (s.cast("bigint") != product)
        | s.isNull() | q.isNull() | p.isNull()
        | (s <= 0) | (q <= 0) | (p <= 0)
    )
    return RowRule(
        "qs_sales_consistency",
        bad,
        outputs(
            "sls_ord_num",
            "sls_quantity",
            "sls_price",
            ("calculated_sales", product.cast("decimal(15,2)")),
            "sls_sales",
            ("difference", (s.cast("bigint") - product).cast("decimal(38,2)")),
        ),
    )


def sales_consistency(sales: DataFrame) -> DataFrame:
    """Rule: amount is not quantity times price, or a value is missing or not positive."""
    return rule_rows(sales, sales_consistency_rule()).orderBy(F.col("sls_ord_num").asc_nulls_last())


def sales_profile(sales: DataFrame) -> DataFrame:
    """Profile: missing and non-positive counts and the amount range and mean (one row)."""
    s = F.col("sls_sales")
    return sales.agg(
        F.count(F.lit(1)).alias("total_records"),
        count_where(s.isNull()).alias("null_sales"),
        count_where(F.col("sls_quantity").isNull()).alias("null_quantity"),
        count_where(F.col("sls_price").isNull()).alias("null_price"),
        count_where(s <= 0).alias("zero_or_negative_sales"),
        F.min(s).cast("int").alias("min_sales"),
        F.max(s).cast("int").alias("max_sales"),
        rounded_mean(F.sum(s), F.count(s), 2).alias("avg_sales"),
    )


def birthdate_range_rule(as_of: date = DEFAULT_AS_OF) -> RowRule:
    b = F.col("bdate")
    return RowRule(
        "qs_birthdate_range",
        (b < F.lit(EARLIEST_PLAUSIBLE_BIRTHDATE)) | (b > F.lit(as_of)),
        outputs(
            "cid",
            "bdate",
            ("birth_year", F.year(b).cast("int")),
            ("approximate_age", (F.lit(as_of.year) - F.year(b)).cast("int")),
        ),
    )


def birthdate_range(demographics: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Rule: birth dates before 1924 or after ``as_of``, with birth year and age in years."""
    return rule_rows(demographics, birthdate_range_rule(as_of))


def gender_values(demographics: DataFrame) -> DataFrame:
    """Profile: rows per gender."""
    return value_counts(demographics, ["gen"], "value_count")


def birthdate_profile(demographics: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Profile of known birth dates: count, range and mean age in calendar years (one row)."""
    b = F.col("bdate")
    age = F.lit(as_of.year) - F.year(b)
    known = demographics.where(b.isNotNull())
    return known.agg(
        F.count(F.lit(1)).alias("total_records"),
        count_where(b.isNull()).alias("null_birthdates"),
        F.min(b).alias("oldest_birthdate"),
        F.max(b).alias("most_recent_birthdate"),
        rounded_mean(F.sum(age), F.count(age), 1).alias("avg_age"),
    )


def country_values(locations: DataFrame) -> DataFrame:
    """Profile: rows per country."""
    return value_counts(locations, ["cntry"], "location_count")


def country_missing(locations: DataFrame) -> DataFrame:
    """Profile: rows, unknown (``n/a``) and NULL countries (one row)."""
    c = F.col("cntry")
    return locations.agg(
        F.count(F.lit(1)).alias("total_records"),
        count_where(c == F.lit("n/a")).alias("n_a_count"),
        count_where(c.isNull()).alias("null_count"),
    )


def category_spaces_rule() -> RowRule:
    return RowRule(
        "qs_category_spaces",
        untrimmed(["cat", "subcat", "maintenance"]),
        outputs("id", "cat", "subcat", "maintenance"),
    )


def category_spaces(categories: DataFrame) -> DataFrame:
    """Rule: category, subcategory or maintenance with leading or trailing spaces."""
    return rule_rows(categories, category_spaces_rule())


def maintenance_values(categories: DataFrame) -> DataFrame:
    """Profile: rows per maintenance value."""
    return value_counts(categories, ["maintenance"], "category_count")


def category_profile(categories: DataFrame) -> DataFrame:
    """Profile: rows and distinct categories, subcategories and maintenance values (one row)."""
    return categories.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("cat").alias("unique_categories"),
        F.count_distinct("subcat").alias("unique_subcategories"),
        F.count_distinct("maintenance").alias("unique_maintenance_values"),
    )


def layer_summary(silver: dict[str, DataFrame]) -> DataFrame:
    """Profile: rows and distinct primary keys of each silver table."""
    parts = [
        silver[name].agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(SILVER_KEYS[name]).alias("unique_primary_keys"),
        ).select(F.lit(name).alias("table_name"), "row_count", "unique_primary_keys")
        for name in TABLE_ORDER
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Row rules of the suite by the silver table they read; a suite checks each table in one pass.
def silver_row_rules(as_of: date = DEFAULT_AS_OF) -> dict[str, list[RowRule]]:
    return {
        "crm_cust_info": [customer_spaces_rule()],
        "crm_prd_info": [product_spaces_rule(), product_cost_rule(), product_dates_rule()],
        "crm_sales_details": [sales_dates_rule(), sales_consistency_rule()],
        "erp_cust_az12": [birthdate_range_rule(as_of)],
        "erp_px_cat_g1v2": [category_spaces_rule()],
    }


# Check id, name, kind and how to run it on the silver tables, in suite order.
SILVER_CHECKS = [
    ("QS1", "qs_customer_key", "rule", lambda s, a: customer_key(s["crm_cust_info"])),
    ("QS2", "qs_customer_spaces", "rule", lambda s, a: customer_spaces(s["crm_cust_info"])),
    ("QS3", "qs_marital_values", "profile", lambda s, a: marital_values(s["crm_cust_info"])),
    ("QS4", "qs_product_key", "rule", lambda s, a: product_key(s["crm_prd_info"])),
    ("QS5", "qs_product_spaces", "rule", lambda s, a: product_spaces(s["crm_prd_info"])),
    ("QS6", "qs_product_cost", "rule", lambda s, a: product_cost(s["crm_prd_info"])),
    ("QS7", "qs_product_line_values", "profile", lambda s, a: product_line_values(s["crm_prd_info"])),
    ("QS8", "qs_product_dates", "rule", lambda s, a: product_dates(s["crm_prd_info"])),
    ("QS9", "qs_sales_dates", "rule", lambda s, a: sales_dates(s["crm_sales_details"])),
    ("QS10", "qs_sales_consistency", "rule", lambda s, a: sales_consistency(s["crm_sales_details"])),
    ("QS11", "qs_sales_profile", "profile", lambda s, a: sales_profile(s["crm_sales_details"])),
    ("QS12", "qs_birthdate_range", "rule", lambda s, a: birthdate_range(s["erp_cust_az12"], a)),
    ("QS13", "qs_gender_values", "profile", lambda s, a: gender_values(s["erp_cust_az12"])),
    ("QS14", "qs_birthdate_profile", "profile", lambda s, a: birthdate_profile(s["erp_cust_az12"], a)),
    ("QS15", "qs_country_values", "profile", lambda s, a: country_values(s["erp_loc_a101"])),
    ("QS16", "qs_country_missing", "profile", lambda s, a: country_missing(s["erp_loc_a101"])),
    ("QS17", "qs_category_spaces", "rule", lambda s, a: category_spaces(s["erp_px_cat_g1v2"])),
    ("QS18", "qs_maintenance_values", "profile", lambda s, a: maintenance_values(s["erp_px_cat_g1v2"])),
    ("QS19", "qs_category_profile", "profile", lambda s, a: category_profile(s["erp_px_cat_g1v2"])),
    ("QS20", "qs_layer_summary", "profile", lambda s, a: layer_summary(s)),
]
