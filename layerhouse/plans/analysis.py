"""Customer and product analyses over the silver layer.

Every analysis first reduces the sales lines to one row per (customer, month), (order,
product) or (product, day), with partial aggregation before the shuffle.  A customer or
product that holds a large part of all lines is therefore small before anything is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerhouse.functions import decode_codes, split_product_number
from layerhouse.operators.ordered import rank_within
from layerhouse.plans.silver import GENDER_CODES


def customer_retention(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month of first order and months since then: how many of its customers ordered again.

    Lines without an order date, and customer ids that ``customers`` does not have, are left out.
    A customer's set of months is bounded by the calendar.
    """
    months = (
        sales.where("sls_order_dt is not null and sls_cust_id is not null")
        .groupBy("sls_cust_id")
        .agg(F.collect_set(F.trunc("sls_order_dt", "month")).alias("months"))
        .join(customers.select(F.col("cst_id").alias("sls_cust_id")), "sls_cust_id", "left_semi")
        .select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    )
    since = F.months_between("month", "cohort_month").cast("int")
    counts = months.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("customers"))
    # One row per cohort and month is left, so a cohort's window is small.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("customers") / F.col("cohort_size"))


def _latest_customer_rows(crm_cust_info: DataFrame) -> DataFrame:
    """``cst_key`` and ``cst_gndr`` of every row with its id's latest date (NULL is latest), ties included."""
    dated = crm_cust_info.select(
        "cst_id",
        "cst_key",
        "cst_gndr",
        F.struct(F.col("cst_create_date").isNull().alias("missing"), "cst_create_date").alias("_date"),
    ).distinct()
    latest = dated.groupBy(F.col("cst_id").alias("_id")).agg(F.max("_date").alias("_latest"))
    same = F.col("cst_id").eqNullSafe(F.col("_id")) & F.col("_date").eqNullSafe(F.col("_latest"))
    return dated.join(latest, same, "left_semi")


def customer_sources(crm_cust_info: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Per customer number: which sources know it, and whether CRM and ERP contradict each other's gender.

    ``demographics`` and ``locations`` are the silver tables.  All three sources meet in one aggregation.
    """
    crm = _latest_customer_rows(crm_cust_info)
    sides = [
        crm.select(
            F.col("cst_key").alias("customer_number"), F.lit("crm").alias("source"),
            decode_codes("cst_gndr", GENDER_CODES).alias("gender"),
        ),
        demographics.select(F.col("cid").alias("customer_number"), F.lit("demographics").alias("source"), F.col("gen").alias("gender")),
        locations.select(F.col("cid").alias("customer_number"), F.lit("locations").alias("source"), F.lit(None).cast("string").alias("gender")),
    ]
    rows = sides[0].unionByName(sides[1]).unionByName(sides[2]).where("customer_number is not null")

    def says(source: str, gender: str):
        return F.coalesce(F.bool_or((F.col("source") == source) & (F.col("gender") == gender)), F.lit(False))

    conflict = (says("crm", "Female") & says("demographics", "Male")) | (
        says("crm", "Male") & says("demographics", "Female")
    )
    return rows.groupBy("customer_number").agg(
        *[F.bool_or(F.col("source") == s).alias(f"in_{s}") for s in ("crm", "demographics", "locations")],
        conflict.alias("gender_conflict"),
    )


def bought_together(sales: DataFrame, products: DataFrame, companions: int = 5) -> DataFrame:
    """For every product number the ``companions`` others that share most orders with it.

    ``products`` is the silver table.  Each pair is counted once, from its smaller number, and turned
    round after counting.  The work grows with the pairs of different products in an order.
    """
    numbers = products.select(F.col("prd_key").alias("product"))
    baskets = (
        sales.select(F.col("sls_ord_num").alias("order"), F.col("sls_prd_key").alias("product"))
        .where("order is not null")
        .distinct()
        .join(numbers, "product", "left_semi")
    )
    other = baskets.select("order", F.col("product").alias("companion"))
    pairs = (
        baskets.join(other, "order").where("product < companion").groupBy("product", "companion").agg(F.count(F.lit(1)).alias("orders_together"))
    )
    turned = pairs.select(F.col("companion").alias("product"), F.col("product").alias("companion"), "orders_together")
    best = Window.partitionBy("product").orderBy(F.desc("orders_together"), "companion")
    top = pairs.unionByName(turned).withColumn("companion_rank", F.row_number().over(best)).where(F.col("companion_rank") <= companions)
    orders = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("product_orders"))
    return top.join(orders, "product").select(
        F.col("product").alias("product_number"),
        F.col("companion").alias("companion_number"),
        "companion_rank",
        "orders_together",
        "product_orders",
        (F.col("orders_together") / F.col("product_orders")).alias("share"),
    )


def margin_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, cost and margin per category, each line costed with the product version of its order date.

    Takes the silver tables.  A version is valid from its start to the next start of the same product
    number; of several with one start the highest id counts.  Lines are summed per product and day
    before they meet the versions.
    """
    costed = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    daily = sales.groupBy("sls_prd_key", "sls_order_dt").agg(
        F.count_if(costed).alias("costed"),
        F.count_if(~costed).alias("uncosted"),
        F.sum(F.when(costed, F.col("sls_sales"))).alias("sales"),
        F.sum(F.when(costed, F.col("sls_quantity"))).alias("quantity"),
    )
    starts = (
        products.where("prd_start_dt is not null")
        .groupBy("prd_key", "prd_start_dt")
        .agg(F.max_by(F.struct("cat_id", "prd_cost"), "prd_id").alias("version"))
    )
    following = F.lead("prd_start_dt").over(Window.partitionBy("prd_key").orderBy("prd_start_dt"))
    versions = starts.select("prd_key", "prd_start_dt", following.alias("next_start"), "version.*")
    valid = F.expr(
        "sls_prd_key = prd_key and sls_order_dt >= prd_start_dt and (next_start is null or sls_order_dt < next_start)"
    )
    matched = daily.join(versions, valid, "left")
    has_version = F.col("prd_key").isNotNull()

    def total(value):
        return F.coalesce(F.sum(F.when(has_version, value)), F.lit(0)).cast("bigint")

    return (
        matched.groupBy(F.col("cat_id").alias("category_id"))
        .agg(
            total(F.col("costed")).alias("costed_lines"),
            F.sum(F.col("uncosted") + F.when(has_version, 0).otherwise(F.col("costed"))).alias("uncosted_lines"),
            total(F.col("sales")).alias("total_sales"),
            total(F.col("quantity") * F.col("prd_cost")).alias("total_cost"),
        )
        .withColumn("margin", F.col("total_sales") - F.col("total_cost"))
    )


def _known_buyers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Dated sales lines whose customer id ``customers`` has."""
    known = customers.select(F.col("cst_id").alias("sls_cust_id"))
    return sales.where("sls_order_dt is not null").join(known, "sls_cust_id", "left_semi")


def active_customers(sales: DataFrame, customers: DataFrame, days: int = 90) -> DataFrame:
    """For every day from the first to the last order: the different customers with an order in the last ``days`` days.

    An order keeps its customer active for ``days`` days.  Periods that meet are merged for each customer; a day's number is
    then the sum of all periods begun and ended until then, so no day is joined to orders.
    """
    dates = (
        sales.where("sls_order_dt is not null and sls_cust_id is not null")
        .groupBy("sls_cust_id")
        .agg(F.array_sort(F.collect_set("sls_order_dt")).alias("dates"))
        .join(customers.select(F.col("cst_id").alias("sls_cust_id")), "sls_cust_id", "left_semi")
    )
    apart = F.lit(days)
    begins = F.filter("dates", lambda d, i: (i == 0) | (F.datediff(d, F.get("dates", i - 1)) > apart))
    ends = F.filter("dates", lambda d, i: (i == F.size("dates") - 1) | (F.datediff(F.get("dates", i + 1), d) > apart))
    changes = F.concat(
        F.transform(begins, lambda d: F.struct(d.alias("day"), F.lit(1).alias("change"))),
        F.transform(ends, lambda d: F.struct(F.date_add(d, days).alias("day"), F.lit(-1).alias("change"))),
    )
    per_day = dates.select(F.explode(changes).alias("c")).groupBy("c.day").agg(F.sum("c.change").alias("change"))
    # From here on there is one row per calendar day at most.
    calendar = per_day.agg(F.min("day").alias("first"), F.date_sub(F.max("day"), days).alias("last"))
    every = calendar.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("day"))
    running = F.sum(F.coalesce("change", F.lit(0))).over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return every.join(per_day, "day", "left").select("day", running.cast("bigint").alias("active_customers"))


def rfm_scores(silver_sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Scores from 1 to 5 for each customer's last order, number of orders and sales, among all buying customers.

    A score is 1 plus the whole part of five times the share of customers with a lower value.
    """
    lines = _known_buyers(silver_sales, customers)
    orders = (
        lines.groupBy("sls_cust_id", "sls_ord_num")
        .agg(F.max("sls_order_dt").alias("last"), F.sum("sls_sales").alias("sales"))
        .groupBy(F.col("sls_cust_id").alias("customer_id"))
        .agg(
            F.max("last").alias("last_order_date"),
            F.count("sls_ord_num").alias("orders"),
            F.coalesce(F.sum("sales"), F.lit(0)).alias("total_sales"),
        )
    )
    scored = orders.select("*", F.lit(True).alias("_all"))
    values = {"recency_score": F.unix_date("last_order_date"), "frequency_score": F.col("orders"), "value_score": F.col("total_sales")}
    for score, value in values.items():
        # Ranks count higher values, so the lower ones are counted on the negated value.
        ranked = rank_within(scored.withColumn("_negated", -value), ["_all"], "_negated", "_rank")
        scored = ranked.withColumn(score, F.col("_rank") - 1).drop("_negated", "_rank")
    total = scored.groupBy("_all").agg(F.count(F.lit(1)).alias("_customers"))
    share = [(1 + F.floor(5 * F.col(s) / F.col("_customers"))).cast("int").alias(s) for s in values]
    return scored.join(F.broadcast(total), "_all").select("customer_id", "last_order_date", "orders", "total_sales", *share)


def version_overlaps(versions: DataFrame) -> DataFrame:
    """Pairs of versions of one product number, under different raw keys, that are valid on the same day.

    ``versions`` has the raw ``prd_key`` and the derived ``prd_end_dt``.  Versions meet in the calendar years that they are
    valid in, and a pair is taken in the year in which its later version starts.
    """
    valid = versions.where("prd_start_dt is not null and (prd_end_dt is null or prd_end_dt >= prd_start_dt)").select(
        split_product_number("prd_key").alias("product_number"), "prd_key", "prd_start_dt", "prd_end_dt"
    )
    # No pair starts after the last start, so versions without end need no later years.
    last = F.lit(valid.agg(F.max(F.year("prd_start_dt"))).first()[0])
    years = F.sequence(F.year("prd_start_dt"), F.least(F.year("prd_end_dt"), last))
    first = valid.withColumn("year", F.explode(years)).alias("a")
    second = first.alias("b")
    starts = F.greatest("a.prd_start_dt", "b.prd_start_dt")
    ends = F.least("a.prd_end_dt", "b.prd_end_dt")
    pairs = first.join(
        second,
        (F.col("a.product_number") == F.col("b.product_number"))
        & (F.col("a.year") == F.col("b.year"))
        & (F.col("a.prd_key") < F.col("b.prd_key"))
        & (F.year(starts) == F.col("a.year"))
        & (ends.isNull() | (starts <= ends)),
    )
    return pairs.select(
        "a.product_number",
        F.col("a.prd_key").alias("first_key"),
        F.col("b.prd_key").alias("second_key"),
        starts.alias("valid_from"),
        ends.alias("valid_to"),
    )


def near_customer_numbers(crm_cust_info: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer numbers without a partner in an ERP source, beside that source's own that are one character away.

    ``demographics`` and ``locations`` are the silver tables.  Two numbers differ in one place if they are equal without the
    character there, and one has a character more if it equals the other without it.  So numbers are joined on
    such shortened forms, and no number is compared with all others.
    """
    crm = _latest_customer_rows(crm_cust_info).select(F.col("cst_key").alias("number"), F.lit(True).alias("in_crm"))
    sources = {"demographics": demographics, "locations": locations}
    known = crm.withColumn("source", F.explode(F.array(*[F.lit(s) for s in sources])))
    for source, table in sources.items():
        known = known.unionByName(
            table.select(F.col("cid").alias("number"), F.lit(False).alias("in_crm"), F.lit(source).alias("source"))
        )
    alone = (
        known.where("number is not null")
        .groupBy("source", "number")
        .agg(F.min("in_crm").alias("only_crm"), F.max("in_crm").alias("in_crm"))
        .where("only_crm = in_crm")
    )
    number = F.col("number")
    places = F.when(F.length(number) > 0, F.sequence(F.lit(1), F.length(number))).otherwise(F.array())

    def without(place):
        return F.concat(F.substring(number, F.lit(1), place - 1), F.substring(number, place + 1, F.length(number)))

    def forms(side: DataFrame, name: str, whole: int, shorter: int) -> DataFrame:
        """Rows to join on: ``place`` is where a character is left out; 0 and -1 stand for any place on one side only."""
        replaced = F.transform(places, lambda p: F.struct(p.alias("place"), without(p).alias("form")))
        removed = F.transform(F.array_distinct(F.transform(places, without)), lambda f: F.struct(F.lit(shorter).alias("place"), f.alias("form")))
        itself = F.array(F.struct(F.lit(whole).alias("place"), number.alias("form")))
        return side.select("source", number.alias(name), F.explode(F.concat(replaced, removed, itself)).alias("key")).select(
            "source", name, "key.*"
        )

    left = forms(alone.where("in_crm"), "crm_number", 0, -1)
    right = forms(alone.where("not in_crm"), "erp_number", -1, 0)
    pairs = left.join(right, ["source", "place", "form"]).select("source", "crm_number", "erp_number")
    candidates = F.count(F.lit(1)).over(Window.partitionBy("source", "erp_number"))
    return pairs.withColumn("candidates", candidates)
