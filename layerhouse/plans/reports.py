"""Sales reports on the gold star schema.

All reports aggregate before they sort; sorts run only over the aggregated
rows.  Distinct order counts are planned by Catalyst as a two-level
aggregation keyed by (group, order number) first, so a hot customer or
country is split by order number before the final per-group merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerhouse.functions.numeric import as_money, rounded_mean
from layerhouse.operators.lookup import lookup_keys
from layerhouse.operators.ordered import has_hot_key, rank_within


def with_attributes(
    fact: DataFrame, dim: DataFrame, key: str, columns: list[str], dim_rows: int | None
) -> DataFrame:
    """Fact rows that match a dimension row on ``key``, with that row's ``columns``.

    The dimension is broadcast when its known row count is small; otherwise
    the join is shuffled with hot keys salted (see ``operators.lookup``).  A fact
    that got the columns when its keys were looked up is not joined again.
    """
    if set(columns) <= set(fact.columns):
        return fact.where(F.col(key).isNotNull())
    return lookup_keys(fact, dim, key, key, columns, dim_rows, how="inner")


def sales_by_country(
    fact: DataFrame, dim_customer: DataFrame, dim_rows: int | None = None
) -> DataFrame:
    """Orders, line items, sales and mean unit price per customer country.

    Fact lines without a matching customer drop out; sales are summed and the
    mean price rounded half away from zero to two decimals.
    """
    joined = with_attributes(fact, dim_customer, "customer_key", ["country"], dim_rows)
    agg = joined.groupBy("country").agg(
        F.count_distinct("order_number").alias("total_orders"),
        F.count("order_number").alias("total_line_items"),
        F.sum("sales_amount").alias("_sales"),
        F.sum("price").alias("_price_sum"),
        F.count("price").alias("_price_n"),
    )
    return agg.select(
        "country",
        "total_orders",
        "total_line_items",
        as_money(F.col("_sales")).alias("total_sales"),
        rounded_mean(F.col("_price_sum"), F.col("_price_n"), 2).alias("avg_price"),
    ).orderBy(F.col("total_sales").desc_nulls_first(), F.col("country").asc_nulls_last())


def sales_by_product_line(
    fact: DataFrame, dim_products: DataFrame, dim_rows: int | None = None
) -> DataFrame:
    """Orders, quantity and sales per (product line, category); unmatched lines drop out."""
    joined = with_attributes(
        fact, dim_products, "product_key", ["product_line", "category"], dim_rows
    )
    agg = joined.groupBy("product_line", "category").agg(
        F.count_distinct("order_number").alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
        as_money(F.sum("sales_amount")).alias("total_sales"),
    )
    return agg.orderBy(
        F.col("total_sales").desc_nulls_first(),
        F.col("product_line").asc_nulls_last(),
        F.col("category").asc_nulls_last(),
    )


def gold_row_counts(dim_customer: DataFrame, dim_products: DataFrame, fact: DataFrame) -> DataFrame:
    """Row counts of the three gold relations, repeated rows counted."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in (
            ("dim_customer", dim_customer),
            ("dim_products", dim_products),
            ("fact_sales", fact),
        )
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows, for a quick look; only as many partitions as needed are read."""
    return df.limit(n)


def preview_gold(dim_customer: DataFrame, dim_products: DataFrame, fact: DataFrame, n: int = 10):
    """Any ``n`` rows of each gold relation, by name."""
    return {
        "dim_customer": preview(dim_customer, n),
        "dim_products": preview(dim_products, n),
        "fact_sales": preview(fact, n),
    }


def _per_key_sales(fact: DataFrame, key: str) -> DataFrame:
    return fact.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count_distinct("order_number").alias("orders"),
        F.count(F.lit(1)).alias("line_items"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("sales_amount").alias("total_sales"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def report_customers(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """One row per customer row: orders, lines, quantity, sales and first/last order date.

    The fact is aggregated per customer key before it meets the dimension, so
    the join is between two relations of at most one row per key.
    """
    per = _per_key_sales(fact, "customer_key")
    joined = dim_customer.select("customer_key", "customer_id", "customer_number", "country").join(
        per, "customer_key", "left"
    )
    return joined.select(
        "customer_key",
        "customer_id",
        "customer_number",
        "country",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("line_items", F.lit(0)).cast("bigint").alias("line_items"),
        F.coalesce("total_quantity", F.lit(0)).cast("bigint").alias("total_quantity"),
        F.coalesce("total_sales", F.lit(0)).cast("bigint").alias("total_sales"),
        "first_order_date",
        "last_order_date",
    )


def report_sales_monthly(fact: DataFrame) -> DataFrame:
    """Orders, lines, quantity, sales and customers per calendar month of the order date."""
    month = F.trunc("order_date", "month").alias("order_month")
    agg = fact.groupBy(month).agg(
        F.count_distinct("order_number").alias("total_orders"),
        F.count(F.lit(1)).alias("line_items"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("sales_amount").cast("bigint").alias("total_sales"),
        F.count_distinct("customer_key").alias("customers"),
    )
    return agg.orderBy(F.col("order_month").asc_nulls_last())


def sales_trend_monthly(fact: DataFrame) -> DataFrame:
    """Monthly sales with the running total and the change from the previous month.

    The window runs over the monthly aggregate, one row per month, so its
    single partition holds only as many rows as there are months.
    """
    monthly = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("order_month"))
        .agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("bigint").alias("total_sales"))
    )
    w = Window.orderBy("order_month")
    return monthly.select(
        "order_month",
        "total_sales",
        F.sum("total_sales").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias(
            "running_total"
        ),
        (F.col("total_sales") - F.lag("total_sales").over(w)).cast("bigint").alias(
            "change_from_prior"
        ),
    ).orderBy("order_month")


def product_performance(
    fact: DataFrame, dim_products: DataFrame, split_hot_categories: bool | None = None
) -> DataFrame:
    """Orders, quantity and sales per product, ranked by sales within its category.

    ``sales_rank`` is 1 plus the number of products of the same category
    (NULL being one category) with strictly higher sales.  When a category
    holds more than one partition's share of the products (checked unless
    ``split_hot_categories`` says), the rank is computed with the distributed
    :func:`rank_within` instead of one window task per category.
    """
    per = fact.where(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        F.count_distinct("order_number").alias("orders"),
        F.sum("quantity").alias("quantity_sold"),
        F.sum("sales_amount").alias("total_sales"),
    )
    joined = dim_products.select(
        "product_key", "product_number", "product_name", "category"
    ).join(per, "product_key", "left")
    filled = joined.select(
        "product_key",
        "product_number",
        "product_name",
        "category",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("quantity_sold", F.lit(0)).cast("bigint").alias("quantity_sold"),
        F.coalesce("total_sales", F.lit(0)).cast("bigint").alias("total_sales"),
    )
    if split_hot_categories is None:
        split_hot_categories = has_hot_key(dim_products, ["category"])
    if split_hot_categories:
        return rank_within(filled, ["category"], "total_sales", "sales_rank")
    w = Window.partitionBy("category").orderBy(F.col("total_sales").desc())
    return filled.withColumn("sales_rank", F.rank().over(w).cast("int"))
