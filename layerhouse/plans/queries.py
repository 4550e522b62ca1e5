"""One job per published query: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds the bronze tables as ``<name>.parquet``.  Jobs build the
layers they need from there; nothing is read from anywhere else.
"""

from __future__ import annotations

import hashlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerhouse.plans import analysis, catalog, cube, deliveries, extract_loads, key_register, loads, maintenance
from layerhouse.plans import gold_checks as qg
from layerhouse.plans import reports
from layerhouse.plans import silver_checks as qs
from layerhouse.plans import gold as gold_plan
from layerhouse.plans.gold import GoldLayer
from layerhouse.plans.silver import (
    DEFAULT_AS_OF,
    build_silver,
    clean_customers,
    clean_demographics,
    clean_locations,
    clean_products,
    copy_categories,
    product_versions,
    repair_sales,
)
from layerhouse.plans.extract_loads import bronze_from_extracts
from layerhouse.plans.warehouse import Warehouse
from layerhouse.operators.heavy import heavy_hitters
from layerhouse.session import checkpoint_dir, warehouse_root
from layerhouse.streaming import (
    BronzeSalesFeed,
    DailySales,
    daily_sales_result,
    start_bronze_sales_feed,
    start_daily_sales,
    start_sales_to_fact,
    stream_table,
)
from layerhouse.streaming.extracts import bronze_sales_table, stream_lines
from layerhouse.streaming.sales import fact_table
from layerhouse.streaming.sessions import SessionFeed, start_user_sessions, stream_events, user_sessions
from layerhouse.sources import read_bronze, read_table
from layerhouse.sources.extracts import bad_lines, validate_deliveries
from layerhouse.sources.files import source_generation


def _bronze(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_bronze(spark, source_dir, [name])[name]


def silver_layer(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The six silver tables built from the bronze tables in ``source_dir``."""
    return build_silver(read_bronze(spark, source_dir), DEFAULT_AS_OF)


def gold_layer(spark: SparkSession, source_dir: str) -> GoldLayer:
    """The gold star schema built from the bronze tables in ``source_dir``."""
    return gold_plan.build_gold(silver_layer(spark, source_dir))


# Silver tables.


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest record per customer id with trimmed names and decoded marital status and gender."""
    return clean_customers(_bronze(spark, source_dir, "crm_cust_info"))


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions with category id and number split out, default costs, decoded lines and validity ends."""
    return clean_products(_bronze(spark, source_dir, "crm_prd_info"))


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines with amounts and unit prices repaired from quantity and price; every line kept."""
    return repair_sales(_bronze(spark, source_dir, "crm_sales_details"))


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP demographics with the id prefix removed, future birth dates nulled and genders merged."""
    return clean_demographics(_bronze(spark, source_dir, "erp_cust_az12"), DEFAULT_AS_OF)


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP locations with dashes removed from ids and country codes mapped to names."""
    return clean_locations(_bronze(spark, source_dir, "erp_loc_a101"))


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP product categories, unchanged."""
    return copy_categories(_bronze(spark, source_dir, "erp_px_cat_g1v2"))


# Gold relations and reports.


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension: CRM customers with ERP demographics and location, dense keys by id."""
    return gold_plan.build_dim_customer(
        silver_customers(spark, source_dir),
        silver_demographics(spark, source_dir),
        silver_locations(spark, source_dir),
    ).df


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension: current versions with category details, dense keys by start date and number."""
    return gold_plan.build_dim_products(
        silver_products(spark, source_dir), silver_categories(spark, source_dir)
    ).df


def dim_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten rows of each dimension, for a quick look; the other dimension's columns are NULL."""
    customers, products = dim_customer(spark, source_dir), dim_products(spark, source_dir)
    shown = reports.preview(customers, 10).select(F.lit("dim_customer").alias("table_name"), "*")
    return shown.unionByName(
        reports.preview(products, 10).select(F.lit("dim_products").alias("table_name"), "*"),
        allowMissingColumns=True,
    )


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact: repaired lines with product and customer surrogate keys."""
    return gold_layer(spark, source_dir).fact_sales


def sales_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, lines, sales and mean price per customer country."""
    g = gold_layer(spark, source_dir)
    return reports.sales_by_country(g.looked_up, g.dim_customer, g.customer_rows)


def sales_by_product_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, quantity and sales per product line and category."""
    g = gold_layer(spark, source_dir)
    return reports.sales_by_product_line(g.fact_sales, g.dim_products, g.product_rows)


def gold_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the three gold relations."""
    g = gold_layer(spark, source_dir)
    return reports.gold_row_counts(g.dim_customer, g.dim_products, g.fact_sales)


def gold_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten fact rows for a quick look."""
    return reports.preview(gold_layer(spark, source_dir).fact_sales, 10)


def report_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: orders, lines, quantity, sales and first and last order date."""
    g = gold_layer(spark, source_dir)
    return reports.report_customers(g.fact_sales, g.dim_customer)


def report_sales_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, lines, quantity, sales and customers per calendar month."""
    return reports.report_sales_monthly(gold_layer(spark, source_dir).fact_sales)


def sales_trend_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales with running total and change from the previous month."""
    return reports.sales_trend_monthly(gold_layer(spark, source_dir).fact_sales)


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, quantity and sales per product, ranked within its category."""
    g = gold_layer(spark, source_dir)
    return reports.product_performance(g.fact_sales, g.dim_products)


def customer_retention_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers of each first-order month order again in later months."""
    return analysis.customer_retention(
        _bronze(spark, source_dir, "crm_sales_details"), _bronze(spark, source_dir, "crm_cust_info")
    )


def customer_source_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which sources know each customer number, and where CRM and ERP genders conflict."""
    return analysis.customer_sources(
        _bronze(spark, source_dir, "crm_cust_info"),
        silver_demographics(spark, source_dir),
        silver_locations(spark, source_dir),
    )


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five products most often bought in the same order with each product."""
    return analysis.bought_together(_bronze(spark, source_dir, "crm_sales_details"), silver_products(spark, source_dir))


def sales_margin_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, cost and margin per category, at the cost of the version valid on the order date."""
    return analysis.margin_by_category(silver_sales(spark, source_dir), silver_products(spark, source_dir))


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, customers, quantity and sales by country, product line and year, with every subtotal."""
    return cube.sales_cube(gold_layer(spark, source_dir))


def active_customers_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers ordered within the last 90 days, for every day."""
    return analysis.active_customers(
        _bronze(spark, source_dir, "crm_sales_details"), _bronze(spark, source_dir, "crm_cust_info")
    )


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every buying customer's scores for recency, frequency and value."""
    return analysis.rfm_scores(silver_sales(spark, source_dir), _bronze(spark, source_dir, "crm_cust_info"))


def product_version_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products that are valid under two product keys on the same day."""
    return analysis.version_overlaps(product_versions(_bronze(spark, source_dir, "crm_prd_info")))


def customer_number_near_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links between CRM and ERP customers that may be lost because their numbers differ by one character."""
    return analysis.near_customer_numbers(
        _bronze(spark, source_dir, "crm_cust_info"),
        silver_demographics(spark, source_dir),
        silver_locations(spark, source_dir),
    )


def approx_fact_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact profile with sketch-based distinct counts, for speed at scale."""
    return qg.fact_profile(gold_layer(spark, source_dir).fact_sales, approximate=True)


# Silver quality checks.


def qs_customer_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule: NULL or repeated customer ids in silver customers."""
    return qs.customer_key(silver_customers(spark, source_dir))


def qs_customer_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule: silver customer numbers with leading or trailing spaces."""
    return qs.customer_spaces(silver_customers(spark, source_dir))


def qs_marital_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile: silver marital status values."""
    return qs.marital_values(silver_customers(spark, source_dir))


def qs_product_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule: NULL or repeated product version ids."""
    return qs.product_key(silver_products(spark, source_dir))


def qs_product_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule: product names with leading or trailing spaces."""
    return qs.product_spaces(silver_products(spark, source_dir))


def qs_product_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule: product versions with a negative or missing cost."""
    return qs.product_cost(silver_products(spark, source_dir))


def qs_product_line_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile: silver product line values."""
    return qs.product_line_values(silver_products(spark, source_dir))


def qs_product_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule: product versions whose derived end precedes their start."""
    return qs.product_dates(silver_products(spark, source_dir))


def qs_sales_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule: silver sales lines ordered after shipping or due date."""
    return qs.sales_dates(silver_sales(spark, source_dir))


def qs_sales_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule: silver sales lines whose amount is not quantity times price, or with missing or non-positive values."""
    return qs.sales_consistency(silver_sales(spark, source_dir))


def qs_sales_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile: missing and non-positive sales values and the amount range and mean."""
    return qs.sales_profile(silver_sales(spark, source_dir))


def qs_birthdate_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule: implausible birth dates, with birth year and age."""
    return qs.birthdate_range(silver_demographics(spark, source_dir), DEFAULT_AS_OF)


def qs_gender_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile: silver gender values."""
    return qs.gender_values(silver_demographics(spark, source_dir))


def qs_birthdate_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile: count, range and mean age of known birth dates."""
    return qs.birthdate_profile(silver_demographics(spark, source_dir), DEFAULT_AS_OF)


def qs_country_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile: silver country values."""
    return qs.country_values(silver_locations(spark, source_dir))


def qs_country_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile: locations with unknown or missing country."""
    return qs.country_missing(silver_locations(spark, source_dir))


def qs_category_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule: categories with leading or trailing spaces."""
    return qs.category_spaces(silver_categories(spark, source_dir))


def qs_maintenance_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile: maintenance flag values."""
    return qs.maintenance_values(silver_categories(spark, source_dir))


def qs_category_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile: distinct categories, subcategories and maintenance values."""
    return qs.category_profile(silver_categories(spark, source_dir))


def qs_layer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile: rows and distinct primary keys of the six silver tables."""
    return qs.layer_summary(silver_layer(spark, source_dir))


# Gold quality checks.


def _customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_customer(spark, source_dir)


def _products(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_products(spark, source_dir)


def qg_customer_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule: repeated customer surrogate keys."""
    return qg.customer_key(_customers(spark, source_dir))


def qg_customer_id_top(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile: the ten most frequent customer ids (fan-out from ERP matches)."""
    return qg.customer_id_top(_customers(spark, source_dir))


def qg_customer_required(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule: customers missing first name, last name or number."""
    return qg.customer_required(_customers(spark, source_dir))


def qg_gender_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile: customers per gender."""
    return qg.gender_values(_customers(spark, source_dir))


def qg_marital_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile: customers per marital status."""
    return qg.marital_values(_customers(spark, source_dir))


def qg_country_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile: customers per country, largest first."""
    return qg.country_values(_customers(spark, source_dir))


def qg_customer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile: rows, distinct ids and keys, missing birthdays and countries."""
    return qg.customer_profile(_customers(spark, source_dir))


def qg_product_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule: repeated product surrogate keys."""
    return qg.product_key(_products(spark, source_dir))


def qg_product_id_top(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile: the ten most frequent product ids."""
    return qg.product_id_top(_products(spark, source_dir))


def qg_product_required(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule: products missing name, category or number."""
    return qg.product_required(_products(spark, source_dir))


def qg_product_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule: products with a negative or missing cost."""
    return qg.product_cost(_products(spark, source_dir))


def qg_product_line_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile: products per product line."""
    return qg.product_line_values(_products(spark, source_dir))


def qg_category_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile: products per category and subcategory."""
    return qg.category_values(_products(spark, source_dir))


def qg_product_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile: rows, distinct ids and keys, cost range and mean, missing categories."""
    return qg.product_profile(_products(spark, source_dir))


def qg_product_number_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule: product numbers held by several products, which multiply sales lines."""
    return qg.product_number_unique(_products(spark, source_dir))


def qg_orphan_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count: fact lines whose product key matches no product."""
    return qg.orphan_products(gold_layer(spark, source_dir))


def qg_orphan_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count: fact lines whose customer key matches no customer."""
    return qg.orphan_customers(gold_layer(spark, source_dir))


def qg_orphan_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule: fact lines missing either dimension, marked by side."""
    return qg.orphan_detail(gold_layer(spark, source_dir))


def qg_sales_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule: fact lines with a missing or non-positive amount, quantity or price."""
    return qg.sales_amounts(fact_sales(spark, source_dir))


def qg_sales_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule: fact lines with order, shipping and due dates out of sequence."""
    return qg.sales_dates(fact_sales(spark, source_dir))


def qg_sales_required(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count: fact lines missing a required field."""
    return qg.sales_required(fact_sales(spark, source_dir))


def qg_sales_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule: fact lines whose amount is more than a cent from quantity times price."""
    return qg.sales_consistency(fact_sales(spark, source_dir))


def qg_fact_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile: lines, distinct orders, products and customers, amounts and order dates."""
    return qg.fact_profile(fact_sales(spark, source_dir))


def qg_layer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile: rows per gold relation and orphaned fact lines."""
    return qg.layer_summary(gold_layer(spark, source_dir))


# Extract deliveries and bronze loads.


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "extract_lines").select(
        "file_path", "delivered_at", "line_no", "line"
    )


def extract_delivery_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivered extract file: data and bad line counts and whether it can be loaded."""
    return validate_deliveries(_lines(spark, source_dir))


def quarantine_extract_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bad lines, written to the quarantine side table and read back from it."""
    wh = Warehouse(spark)
    st = wh.stage(bad_lines(_lines(spark, source_dir)), "quarantine", "extract_lines")
    wh.publish([st])
    return wh.read_staged(st)


def _bronze_from_extracts(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return bronze_from_extracts(_lines(spark, source_dir), table)


def bronze_customers_from_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM customers from the latest valid delivery of each customer extract file."""
    return _bronze_from_extracts(spark, source_dir, "crm_cust_info")


def bronze_products_from_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM product versions from the latest valid delivery of each product extract file."""
    return _bronze_from_extracts(spark, source_dir, "crm_prd_info")


def bronze_sales_from_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM sales lines from the latest valid delivery of each sales extract file."""
    return _bronze_from_extracts(spark, source_dir, "crm_sales_details")


def bronze_demographics_from_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP demographics from the latest valid delivery of each demographics extract file."""
    return _bronze_from_extracts(spark, source_dir, "erp_cust_az12")


def bronze_locations_from_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP locations from the latest valid delivery of each location extract file."""
    return _bronze_from_extracts(spark, source_dir, "erp_loc_a101")


def bronze_categories_from_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP categories from the latest valid delivery of each category extract file."""
    return _bronze_from_extracts(spark, source_dir, "erp_px_cat_g1v2")


def load_bronze_from_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refreshes the six bronze tables from the extracts; reports the delivery loaded per file."""
    return extract_loads.load_bronze(Warehouse(spark), _lines(spark, source_dir)).report


def extract_delivery_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records that each valid delivery of an extract file adds, removes or changes."""
    return deliveries.delivery_changes(_lines(spark, source_dir))


def customers_merge_from_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer table after all customer deliveries were merged into it, each customer with its load date."""
    return deliveries.merge_customer_deliveries(Warehouse(spark), _lines(spark, source_dir), restart=True)


def sales_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """The months that each sales delivery restates, with lines and sales before and after it."""
    return deliveries.restate_sales(Warehouse(spark), _lines(spark, source_dir), restart=True)


# Layer loads and suites.


def load_silver(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Writes and publishes the six silver tables as one unit; reports rows written per table."""
    load = loads.load_silver(Warehouse(spark), read_bronze(spark, source_dir), as_of)
    return spark.createDataFrame(loads.row_counts(load), "table_name string, rows_written bigint")


def build_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes and publishes the star schema together; reports its row counts."""
    wh = Warehouse(spark)
    _, gold = loads.publish_gold(wh, silver_layer(spark, source_dir))
    return reports.gold_row_counts(gold.dim_customer, gold.dim_products, gold.fact_sales)


def fact_sales_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads the published fact in yearly increments that only append; reports rows and sales per increment."""
    report = loads.load_fact_increments(Warehouse(spark), gold_layer(spark, source_dir))
    columns = "order_year int, rows_appended bigint, sales_appended bigint, rows_total bigint"
    return spark.createDataFrame(report, columns)


def customer_keys_across_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """The register of customer keys after one load per year; a key once given never changes."""
    return key_register.register_customers_by_year(Warehouse(spark), _bronze(spark, source_dir, "crm_cust_info"))


def published_fact_maintenance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, sales and files of the published fact after monthly appends, after joining small files and after cleaning."""
    wh = Warehouse(spark)
    wh.root = f"{warehouse_root(spark)}/maintenance/{wh.run_id}"
    return maintenance.maintain_fact(wh, fact_sales(spark, source_dir))


def warehouse_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refreshes the warehouse from the extracts and lists every column of its tables, as a new session reads them."""
    wh = Warehouse(spark, f"{warehouse_root(spark)}/catalog")
    _refresh_from_extracts(spark, source_dir, DEFAULT_AS_OF, wh)
    return catalog.data_catalog(wh)


def silver_quality_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs the twenty silver checks, stores their rows and reports pass or fail."""
    rows = loads.silver_suite(Warehouse(spark), silver_layer(spark, source_dir), DEFAULT_AS_OF)
    return spark.createDataFrame(rows, loads.SUITE_SCHEMA)


def gold_quality_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs the twenty-three gold checks, stores their rows and reports pass or fail."""
    rows = loads.gold_suite(Warehouse(spark), gold_layer(spark, source_dir))
    return spark.createDataFrame(rows, loads.SUITE_SCHEMA)


def _refresh_from_extracts(
    spark: SparkSession, source_dir: str, as_of: date, wh: Warehouse | None = None
) -> tuple[Warehouse, GoldLayer]:
    """Extracts -> bronze -> silver -> gold, each layer built from the tables that the one before wrote."""
    wh = wh or Warehouse(spark)
    bronze = extract_loads.load_bronze(wh, _lines(spark, source_dir))
    silver = loads.load_silver(wh, extract_loads.bronze_tables_after(wh, bronze), as_of)
    return wh, loads.publish_gold(wh, loads.loaded_tables(wh, silver))[1]


def warehouse_refresh_from_extracts(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Refreshes and publishes every layer from the extracts, then summarises gold."""
    return qg.layer_summary(_refresh_from_extracts(spark, source_dir, as_of)[1])


def refresh_from_landing(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Takes in one folder of landing CSV files and refreshes every layer; reports rows and files per table."""
    return loads.refresh_from_landing(Warehouse(spark), [source_dir], as_of)


def approx_heavy_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids holding at least one percent of all sales lines."""
    sales = _bronze(spark, source_dir, "crm_sales_details").select("sls_cust_id")
    return heavy_hitters(sales, "sls_cust_id", 0.01, "line_count")


# Streams, each run to the end of its input.  A further run with the same source goes on where the last one
# ended and reads new files only.


def _stream_root(spark: SparkSession, name: str, source_dir: str, table: str, version: object = "") -> str:
    """The folder of a stream's progress and rows: one per source folder and ``version``.

    If a file of the source ``table`` is gone or has changed since the last run, the stream starts afresh in a new folder.
    It lies in the folder that the setting ``spark.layerhouse.streams.dir`` names, which makes a stream outlast the
    application, or else in the application's checkpoint folder.
    """
    base = spark.conf.get("spark.layerhouse.streams.dir", None) or f"{checkpoint_dir(spark)}/layerhouse-streams"
    source, base = source_dir.rstrip("/"), base.rstrip("/")
    memory = hashlib.sha256(source.encode()).hexdigest()[:16]
    generation = source_generation(spark, f"{source}/{table}.parquet", f"{base}/{name}-{memory}-files")
    place = hashlib.sha256(f"{source}\n{version}\n{generation}".encode()).hexdigest()[:16]
    return f"{base}/{name}-{place}"


def _content_hash(df: DataFrame) -> int | None:
    """A number that changes with the rows of ``df``, whatever their order."""
    return df.agg(F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()[0]


def stream_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sales totals kept by a stream over the sales lines."""
    target = DailySales(_stream_root(spark, "daily_sales", source_dir, "crm_sales_details"))
    query = start_daily_sales(stream_table(spark, source_dir, "crm_sales_details"), target)
    query.awaitTermination()
    return daily_sales_result(spark, target)


def stream_sales_to_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows appended by a stream that keys arriving sales lines against the dimensions."""
    silver = silver_layer(spark, source_dir)
    customers = gold_plan.build_dim_customer(
        silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]
    )
    products = gold_plan.build_dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    # Changed dimensions have other keys, so the fact is then keyed again from the start.
    keys = (_content_hash(products.df), _content_hash(customers.df))
    root = _stream_root(spark, "sales_to_fact", source_dir, "crm_sales_details", keys)
    query = start_sales_to_fact(
        stream_table(spark, source_dir, "crm_sales_details"),
        products,
        customers,
        f"{root}/fact_sales",
        f"{root}/checkpoint",
    )
    query.awaitTermination()
    return fact_table(spark, f"{root}/fact_sales")


def stream_extracts_to_bronze_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bronze sales table kept by a stream over delivered extract lines."""
    feed = BronzeSalesFeed(_stream_root(spark, "bronze_sales", source_dir, "extract_lines"))
    query = start_bronze_sales_feed(stream_lines(spark, source_dir), feed)
    query.awaitTermination()
    return bronze_sales_table(spark, feed)


def stream_user_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's sessions, kept by a stream over the events; late events count as if they had come on time."""
    feed = SessionFeed(_stream_root(spark, "user_sessions", source_dir, "events"))
    start_user_sessions(stream_events(spark, source_dir), feed).awaitTermination()
    return user_sessions(spark, feed)


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs the warehouse refresh from the extracts and returns that run's load audit.

    One row per layer and table: status, rows written, start, end and elapsed
    seconds (and the error of a failed table).
    """
    wh, _ = _refresh_from_extracts(spark, source_dir, DEFAULT_AS_OF)
    log = wh.load_log()
    return log.where(log["run_id"] == wh.run_id)
