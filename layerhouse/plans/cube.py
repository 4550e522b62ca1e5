"""Sales by country, product line and year with every subtotal.

Distinct orders and customers do not add up from one level to the next.  Instead of copying each fact line for every
level, the lines of an order are reduced to the set of places (country, product line, year) it touches.  The order then counts
once in each different place of each level.  The same is done for customers.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerhouse.plans.gold import GoldLayer

#: Attribute and the column that tells whether a row is broken down by it.
LEVELS = {"country": "by_country", "product_line": "by_product_line", "order_year": "by_year"}


def _levels(place: Column) -> Column:
    """All eight levels of one place, each with the attributes that it leaves out set to NULL."""
    def level(selected: tuple[bool, ...]) -> Column:
        flags = [F.lit(s).alias(flag) for s, flag in zip(selected, LEVELS.values(), strict=True)]
        values = [F.when(F.lit(s), place[name]).alias(name) for s, name in zip(selected, LEVELS, strict=True)]
        return F.struct(*flags, *values)

    return F.array(*[level(selected) for selected in product([False, True], repeat=len(LEVELS))])


def _distinct(lines: DataFrame, key: str, name: str) -> DataFrame:
    """How many values of ``key`` each level's rows have; a key's set of places is bounded by the attributes' values."""
    places = lines.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set("place").alias("places"))
    levels = F.array_distinct(F.flatten(F.transform("places", _levels)))
    return places.select(F.explode(levels).alias("level")).groupBy("level").agg(F.count(F.lit(1)).alias(name))


def sales_cube(gold: GoldLayer) -> DataFrame:
    """Orders, customers, lines, quantity and sales for each selection of country, product line and year.

    ``by_country``, ``by_product_line`` and ``by_year`` tell which are selected; the others are NULL.  Lines without a
    customer, product or date count under NULL.
    """
    place = F.struct("country", "product_line", F.year("order_date").alias("order_year"))
    lines = gold.described_sales().withColumn("place", place)
    sums = (
        lines.groupBy("place")
        .agg(F.count(F.lit(1)).alias("line_items"), F.sum("quantity").alias("quantity"), F.sum("sales_amount").alias("sales"))
        .select("*", F.explode(_levels(F.col("place"))).alias("level"))
        .groupBy("level")
        .agg(
            F.sum("line_items").alias("line_items"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("sales").alias("total_sales"),
        )
    )
    parts = [sums, _distinct(lines, "order_number", "total_orders"), _distinct(lines, "customer_key", "customers")]
    together = parts[0].unionByName(parts[1], True).unionByName(parts[2], True)
    measures = ["total_orders", "customers", "line_items", "total_quantity", "total_sales"]
    found = together.groupBy("level").agg(*[F.max(m).alias(m) for m in measures])
    return found.select(
        *[f"level.{c}" for c in (*LEVELS.values(), *LEVELS)], *[F.coalesce(m, F.lit(0)).alias(m) for m in measures[:2]], *measures[2:]
    )
