"""Silver -> gold: a star schema of two dimensions and the sales fact.

Dimensions get dense surrogate keys (see ``operators.keys``) and are
checkpointed, so the fact and every check read the same keys.  The fact looks
keys up with ``operators.lookup``, which broadcasts a dimension only when its
exact row count is small and otherwise salts hot keys in a shuffled join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.functions import prefer_source
from layerhouse.operators import KeyedFrame, add_surrogate_key, current_rows, lookup, lookup_keys
from layerhouse.operators.lookup import left_join_on_key, likely_hot_keys
from layerhouse.plans.warehouse import run_concurrently
from layerhouse.schemas import FACT_SALES_COLUMNS


#: What reports break sales down by, per key of the dimension that holds it.
DESCRIPTIONS = {"customer_key": ["country"], "product_key": ["product_line"]}


@dataclass(frozen=True)
class GoldLayer:
    """The three gold relations and the dimensions' row counts.

    ``looked_up`` has the columns of ``fact_sales`` and :data:`DESCRIPTIONS`, found in the same lookup as the keys.
    """

    dim_customer: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame
    customer_rows: int
    product_rows: int
    looked_up: DataFrame | None = None

    def described_sales(self) -> DataFrame:
        """The fact with each line's country and product line, NULL if its customer or product is unknown."""
        if self.looked_up is not None:
            return self.looked_up
        sides = {"customer_key": (self.dim_customer, self.customer_rows), "product_key": (self.dim_products, self.product_rows)}
        fact = self.fact_sales
        for key, (dim, rows) in sides.items():
            fact = lookup_keys(fact, dim, key, key, DESCRIPTIONS[key], rows)
        return fact


def build_dim_customer(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> KeyedFrame:
    """CRM customers enriched with ERP demographics and location; keyed by customer id.

    Every ERP match multiplies the customer row; a missing location gives a
    NULL country.  Keys follow ``customer_id`` ascending, NULL last.
    """
    d = demographics.select(F.col("cid").alias("_d_cid"), "bdate", "gen")
    loc = locations.select(F.col("cid").alias("_l_cid"), "cntry")
    joined = left_join_on_key(customers, d, "cst_key", "_d_cid", also=[(loc, "_l_cid")])
    rows = joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_source("cst_gndr", "gen").alias("gender"),
        F.col("bdate").alias("birthday"),
        F.col("cst_create_date").alias("create_date"),
    )
    return add_surrogate_key(rows, "customer_key", [F.col("customer_id").asc_nulls_last()])


def build_dim_products(products: DataFrame, categories: DataFrame) -> KeyedFrame:
    """Current product versions with category details; keyed by start date, then number."""
    k = categories.select(F.col("id").alias("_k_id"), "cat", "subcat", "maintenance")
    current = current_rows(products, "prd_end_dt")
    joined = left_join_on_key(current, k, "cat_id", "_k_id")
    rows = joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("product_cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )
    return add_surrogate_key(
        rows,
        "product_key",
        [F.col("start_date").asc_nulls_last(), F.col("product_number").asc_nulls_last()],
    )


def build_fact_sales(
    sales: DataFrame,
    dim_products: KeyedFrame,
    dim_customer: KeyedFrame,
    broadcast_max_rows: int | None = None,
) -> DataFrame:
    """One row per repaired sales line and dimension match, with both surrogate keys."""
    return _look_up_sales(sales, dim_products, dim_customer, broadcast_max_rows).select(*FACT_SALES_COLUMNS)


def _look_up_sales(
    sales: DataFrame, dim_products: KeyedFrame, dim_customer: KeyedFrame, broadcast_max_rows: int | None = None
) -> DataFrame:
    """The fact with :data:`DESCRIPTIONS`; those that a query does not use are not moved.

    If a dimension is too large to be broadcast, one pass over the sales lines finds the hot keys of all such lookups.
    """
    limit = lookup.DEFAULT_BROADCAST_MAX_ROWS if broadcast_max_rows is None else broadcast_max_rows
    sides = {"sls_prd_key": dim_products, "sls_cust_id": dim_customer}
    large = [key for key, dim in sides.items() if dim.rows > limit]
    hot = likely_hot_keys(sales, large) if large else {}
    with_product = lookup_keys(
        sales,
        dim_products.df,
        "sls_prd_key",
        "product_number",
        ["product_key", *DESCRIPTIONS["product_key"]],
        dim_products.rows,
        broadcast_max_rows,
        hot=hot.get("sls_prd_key"),
    )
    with_customer = lookup_keys(
        with_product,
        dim_customer.df,
        "sls_cust_id",
        "customer_id",
        ["customer_key", *DESCRIPTIONS["customer_key"]],
        dim_customer.rows,
        broadcast_max_rows,
        hot=hot.get("sls_cust_id"),
        spread_by=sales.columns,
    )
    return with_customer.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("product_key"),
        F.col("customer_key"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *[name for names in DESCRIPTIONS.values() for name in names],
    )


def build_gold(silver: dict[str, DataFrame]) -> GoldLayer:
    """Both dimensions (checkpointed, keyed; built side by side) and the lazily evaluated fact."""
    customers, products = run_concurrently(
        [
            lambda: build_dim_customer(
                silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]
            ),
            lambda: build_dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"]),
        ]
    )
    for built in (customers, products):
        if isinstance(built, Exception):
            raise built
    looked_up = _look_up_sales(silver["crm_sales_details"], products, customers)
    fact = looked_up.select(*FACT_SALES_COLUMNS)
    return GoldLayer(customers.df, products.df, fact, customers.rows, products.rows, looked_up)
