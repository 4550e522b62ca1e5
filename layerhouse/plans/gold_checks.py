"""Quality checks on the gold star schema.

Referential checks test the fact's keys against the dimensions' key sets with
:func:`layerhouse.operators.lookup.flag_known_keys`, which broadcasts a key set only
when its exact size is small and otherwise packs the keys into far fewer rows.
A NULL key never matches, so it counts as an orphan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.functions.numeric import as_money, rounded_mean
from layerhouse.operators.lookup import flag_known_keys
from layerhouse.operators.quality import (
    RowRule,
    any_null,
    count_where,
    first_missing,
    most_frequent,
    outputs,
    repeated_values,
    rule_rows,
    value_counts,
)
from layerhouse.plans.gold import GoldLayer

# Amount and quantity times price may differ by at most this much.
AMOUNT_TOLERANCE = 0.01


def customer_key(dim: DataFrame) -> DataFrame:
    """Rule: repeated customer surrogate keys."""
    return repeated_values(dim, "customer_key", "duplicate_count", include_null=False)


def customer_id_top(dim: DataFrame) -> DataFrame:
    """Profile: the ten most frequent customer ids (counts above 1 reveal ERP fan-out)."""
    return most_frequent(dim, "customer_id", "occurrence_count", 10)


def customer_required_rule() -> RowRule:
    fields = ["first_name", "last_name", "customer_number"]
    return RowRule(
        "qg_customer_required",
        any_null(fields),
        outputs("customer_key", "customer_id", ("missing_field", first_missing(fields))),
    )


def customer_required(dim: DataFrame) -> DataFrame:
    """Rule: customers missing first name, last name or number, naming the first missing."""
    return rule_rows(dim, customer_required_rule())


def gender_values(dim: DataFrame) -> DataFrame:
    """Profile: customers per gender."""
    return value_counts(dim, ["gender"], "customer_count")


def marital_values(dim: DataFrame) -> DataFrame:
    """Profile: customers per marital status."""
    return value_counts(dim, ["marital_status"], "customer_count")


def country_values(dim: DataFrame) -> DataFrame:
    """Profile: customers per country, largest first."""
    return value_counts(dim, ["country"], "customer_count", largest_first=True)


def customer_profile(dim: DataFrame) -> DataFrame:
    """Profile: rows, distinct ids and keys, missing birthdays and countries (one row)."""
    country = F.col("country")
    return dim.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_distinct("customer_id").alias("unique_customer_ids"),
        F.count_distinct("customer_key").alias("unique_customer_keys"),
        count_where(F.col("birthday").isNull()).alias("null_birthdates"),
        count_where(country.isNull() | (country == F.lit("n/a"))).alias("missing_country"),
    )


def product_key(dim: DataFrame) -> DataFrame:
    """Rule: repeated product surrogate keys."""
    return repeated_values(dim, "product_key", "duplicate_count", include_null=False)


def product_id_top(dim: DataFrame) -> DataFrame:
    """Profile: the ten most frequent product ids."""
    return most_frequent(dim, "product_id", "occurrence_count", 10)


def product_required_rule() -> RowRule:
    fields = ["product_name", "category", "product_number"]
    return RowRule(
        "qg_product_required",
        any_null(fields),
        outputs("product_key", "product_id", ("missing_field", first_missing(fields))),
    )


def product_required(dim: DataFrame) -> DataFrame:
    """Rule: products missing name, category or number, naming the first missing."""
    return rule_rows(dim, product_required_rule())


def product_cost_rule() -> RowRule:
    cost = F.col("product_cost")
    return RowRule(
        "qg_product_cost", (cost < 0) | cost.isNull(), outputs("product_key", "product_name", "product_cost")
    )


def product_cost(dim: DataFrame) -> DataFrame:
    """Rule: negative or missing product cost."""
    return rule_rows(dim, product_cost_rule())


def product_line_values(dim: DataFrame) -> DataFrame:
    """Profile: products per product line."""
    return value_counts(dim, ["product_line"], "product_count")


def category_values(dim: DataFrame) -> DataFrame:
    """Profile: products per (category, subcategory)."""
    return value_counts(dim, ["category", "subcategory"], "product_count")


def product_profile(dim: DataFrame) -> DataFrame:
    """Profile: rows, distinct ids and keys, cost range and mean, missing categories (one row)."""
    cost = F.col("product_cost")
    category = F.col("category")
    return dim.agg(
        F.count(F.lit(1)).alias("total_products"),
        F.count_distinct("product_id").alias("unique_product_ids"),
        F.count_distinct("product_key").alias("unique_product_keys"),
        as_money(F.min(cost)).alias("min_cost"),
        rounded_mean(F.sum(cost), F.count(cost), 2).alias("avg_cost"),
        as_money(F.max(cost)).alias("max_cost"),
        count_where(category.isNull() | (category == F.lit("n/a"))).alias("missing_category"),
    )


def product_number_unique(dim: DataFrame) -> DataFrame:
    """Rule: product numbers held by more than one dimension row (they multiply sales lines)."""
    return repeated_values(dim, "product_number", "duplicate_count", include_null=False)


def with_dimension_flags(gold: GoldLayer) -> DataFrame:
    """The fact with ``_has_product`` and ``_has_customer``: whether each key exists in its dimension."""
    flagged = flag_known_keys(gold.fact_sales, gold.dim_products, "product_key", "_has_product", gold.product_rows)
    return flag_known_keys(flagged, gold.dim_customer, "customer_key", "_has_customer", gold.customer_rows)


def orphan_products(gold: GoldLayer) -> DataFrame:
    """Count: fact lines whose product key matches no product (NULL keys included)."""
    keys = gold.fact_sales.select("product_key")
    flagged = flag_known_keys(keys, gold.dim_products, "product_key", "_has_product", gold.product_rows)
    return flagged.agg(count_where(F.col("_has_product").isNull()).alias("orphaned_product_records"))


def orphan_customers(gold: GoldLayer) -> DataFrame:
    """Count: fact lines whose customer key matches no customer (NULL keys included)."""
    keys = gold.fact_sales.select("customer_key")
    flagged = flag_known_keys(keys, gold.dim_customer, "customer_key", "_has_customer", gold.customer_rows)
    return flagged.agg(count_where(F.col("_has_customer").isNull()).alias("orphaned_customer_records"))


def orphan_detail_rule() -> RowRule:
    """Over the fact with dimension flags (:func:`with_dimension_flags`)."""
    no_product = F.col("_has_product").isNull()
    no_customer = F.col("_has_customer").isNull()
    return RowRule(
        "qg_orphan_detail",
        no_product | no_customer,
        outputs(
            "order_number",
            "product_key",
            "customer_key",
            ("product_status", F.when(no_product, F.lit("ORPHANED_PRODUCT"))),
            ("customer_status", F.when(no_customer, F.lit("ORPHANED_CUSTOMER"))),
        ),
    )


def orphan_detail(gold: GoldLayer) -> DataFrame:
    """Rule: fact lines missing either dimension, marking which side is missing."""
    return rule_rows(with_dimension_flags(gold), orphan_detail_rule())


def orphan_products_rule() -> RowRule:
    """Over the fact with dimension flags; its count is ``orphaned_product_records``."""
    return RowRule(
        "qg_orphan_products", F.col("_has_product").isNull(), outputs("order_number", "product_key")
    )


def orphan_customers_rule() -> RowRule:
    """Over the fact with dimension flags; its count is ``orphaned_customer_records``."""
    return RowRule(
        "qg_orphan_customers", F.col("_has_customer").isNull(), outputs("order_number", "customer_key")
    )


def sales_amounts_rule() -> RowRule:
    s = F.col("sales_amount")
    return RowRule(
        "qg_sales_amounts",
        s.isNull() | (s <= 0) | (F.col("quantity") <= 0) | (F.col("price") <= 0),
        outputs("order_number", "quantity", "price", "sales_amount"),
    )


def sales_amounts(fact: DataFrame) -> DataFrame:
    """Rule: missing or non-positive amount, or non-positive quantity or price."""
    return rule_rows(fact, sales_amounts_rule())


def sales_dates_rule() -> RowRule:
    o, s, d = F.col("order_date"), F.col("shipping_date"), F.col("due_date")
    return RowRule(
        "qg_sales_dates",
        (o > s) | (o > d) | (s > d),
        outputs("order_number", "order_date", "shipping_date", "due_date"),
    )


def sales_dates(fact: DataFrame) -> DataFrame:
    """Rule: order, shipping and due dates out of sequence."""
    return rule_rows(fact, sales_dates_rule())


REQUIRED_FACT_FIELDS = ["order_number", "product_key", "customer_key", "order_date", "sales_amount", "quantity"]


def sales_required_rule() -> RowRule:
    """Lines missing a required field; its count is ``missing_field_count``."""
    return RowRule("qg_sales_required", any_null(REQUIRED_FACT_FIELDS), outputs(*REQUIRED_FACT_FIELDS))


def sales_required(fact: DataFrame) -> DataFrame:
    """Count: lines missing order number, a key, order date, amount or quantity."""
    return fact.agg(count_where(sales_required_rule().flag).alias("missing_field_count"))


def sales_consistency_rule() -> RowRule:
    product = F.col("quantity").cast("bigint") * F.col("price").cast("bigint")
    variance = F.col("sales_amount").cast("bigint") - product
    return RowRule(
        "qg_sales_consistency",
        F.abs(variance) > F.lit(AMOUNT_TOLERANCE),
        outputs(
            "order_number",
            "quantity",
            "price",
            ("calculated_amount", product.cast("decimal(15,2)")),
            "sales_amount",
            ("variance", variance.cast("decimal(38,2)")),
        ),
    )


def sales_consistency(fact: DataFrame) -> DataFrame:
    """Rule: amount more than one cent away from quantity times price (NULLs never flag)."""
    return rule_rows(fact, sales_consistency_rule())


def fact_profile(fact: DataFrame, approximate: bool = False) -> DataFrame:
    """Profile: lines, distinct orders/products/customers, amount statistics, order date range.

    With ``approximate`` the three distinct counts use HyperLogLog++ sketches
    (1% relative standard deviation), which merge map-side instead of
    shuffling every distinct value.
    """
    def distinct(c: str):
        if approximate:
            return F.approx_count_distinct(c, 0.01)
        return F.count_distinct(c)

    s = F.col("sales_amount")
    return fact.agg(
        F.count(F.lit(1)).alias("total_line_items"),
        distinct("order_number").alias("unique_orders"),
        distinct("product_key").alias("referenced_products"),
        distinct("customer_key").alias("referenced_customers"),
        as_money(F.min(s)).alias("min_sales"),
        rounded_mean(F.sum(s), F.count(s), 2).alias("avg_sales"),
        as_money(F.max(s)).alias("max_sales"),
        as_money(F.sum(s)).alias("total_sales"),
        F.min("order_date").alias("earliest_order"),
        F.max("order_date").alias("latest_order"),
    )


def layer_summary(gold: GoldLayer) -> DataFrame:
    """Profile: rows per gold relation and fact lines orphaned on either side (counted once)."""
    flagged = with_dimension_flags(gold)
    fact_row = flagged.agg(
        F.count(F.lit(1)).alias("record_count"),
        count_where(F.col("_has_product").isNull() | F.col("_has_customer").isNull()).alias(
            "orphaned_records"
        ),
    ).select(
        F.lit("fact_sales").alias("object_name"),
        F.lit("FACT").alias("object_type"),
        "record_count",
        "orphaned_records",
    )
    dims = [
        df.agg(F.count(F.lit(1)).alias("record_count")).select(
            F.lit(name).alias("object_name"),
            F.lit("DIMENSION").alias("object_type"),
            "record_count",
            F.lit(0).cast("bigint").alias("orphaned_records"),
        )
        for name, df in (("dim_customer", gold.dim_customer), ("dim_products", gold.dim_products))
    ]
    return dims[0].unionByName(dims[1]).unionByName(fact_row)


# Row rules of the suite by the relation they read ("fact" is the fact with dimension flags);
# a suite checks each relation in one pass.
def gold_row_rules() -> dict[str, list[RowRule]]:
    return {
        "dim_customer": [customer_required_rule()],
        "dim_products": [product_required_rule(), product_cost_rule()],
        "fact": [
            orphan_products_rule(),
            orphan_customers_rule(),
            orphan_detail_rule(),
            sales_amounts_rule(),
            sales_dates_rule(),
            sales_required_rule(),
            sales_consistency_rule(),
        ],
    }


# Count checks of the suite: the rule whose flagged rows they count, and the count's column name.
GOLD_COUNT_COLUMNS = {
    "qg_orphan_products": "orphaned_product_records",
    "qg_orphan_customers": "orphaned_customer_records",
    "qg_sales_required": "missing_field_count",
}


# Check id, name, kind and how to run it on the gold layer, in suite order.
GOLD_CHECKS = [
    ("QG1", "qg_customer_key", "rule", lambda g: customer_key(g.dim_customer)),
    ("QG2", "qg_customer_id_top", "profile", lambda g: customer_id_top(g.dim_customer)),
    ("QG3", "qg_customer_required", "rule", lambda g: customer_required(g.dim_customer)),
    ("QG4", "qg_gender_values", "profile", lambda g: gender_values(g.dim_customer)),
    ("QG5", "qg_marital_values", "profile", lambda g: marital_values(g.dim_customer)),
    ("QG6", "qg_country_values", "profile", lambda g: country_values(g.dim_customer)),
    ("QG7", "qg_customer_profile", "profile", lambda g: customer_profile(g.dim_customer)),
    ("QG8", "qg_product_key", "rule", lambda g: product_key(g.dim_products)),
    ("QG9", "qg_product_id_top", "profile", lambda g: product_id_top(g.dim_products)),
    ("QG10", "qg_product_required", "rule", lambda g: product_required(g.dim_products)),
    ("QG11", "qg_product_cost", "rule", lambda g: product_cost(g.dim_products)),
    ("QG12", "qg_product_line_values", "profile", lambda g: product_line_values(g.dim_products)),
    ("QG13", "qg_category_values", "profile", lambda g: category_values(g.dim_products)),
    ("QG14", "qg_product_profile", "profile", lambda g: product_profile(g.dim_products)),
    ("QG15", "qg_orphan_products", "count", orphan_products),
    ("QG16", "qg_orphan_customers", "count", orphan_customers),
    ("QG17", "qg_orphan_detail", "rule", orphan_detail),
    ("QG18", "qg_sales_amounts", "rule", lambda g: sales_amounts(g.fact_sales)),
    ("QG19", "qg_sales_dates", "rule", lambda g: sales_dates(g.fact_sales)),
    ("QG20", "qg_sales_required", "count", lambda g: sales_required(g.fact_sales)),
    ("QG21", "qg_sales_consistency", "rule", lambda g: sales_consistency(g.fact_sales)),
    ("QG22", "qg_fact_profile", "profile", lambda g: fact_profile(g.fact_sales)),
    ("QG23", "qg_layer_summary", "profile", layer_summary),
]
