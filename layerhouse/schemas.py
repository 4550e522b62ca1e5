"""Table schemas of the warehouse layers.

Bronze tables hold the source extracts as typed rows; silver tables keep the
same columns (products gain ``cat_id``); gold is a star schema of two
dimensions and one fact.  All columns are nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column name and type of each bronze table, in file (positional) order.
BRONZE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "crm_cust_info": [
        ("cst_id", "bigint"),
        ("cst_key", "string"),
        ("cst_firstname", "string"),
        ("cst_lastname", "string"),
        ("cst_marital_status", "string"),
        ("cst_gndr", "string"),
        ("cst_create_date", "date"),
    ],
    "crm_prd_info": [
        ("prd_id", "bigint"),
        ("prd_key", "string"),
        ("prd_nm", "string"),
        ("prd_cost", "int"),
        ("prd_line", "string"),
        ("prd_start_dt", "date"),
        ("prd_end_dt", "date"),
    ],
    "crm_sales_details": [
        ("sls_ord_num", "string"),
        ("sls_prd_key", "string"),
        ("sls_cust_id", "bigint"),
        ("sls_order_dt", "date"),
        ("sls_ship_dt", "date"),
        ("sls_due_dt", "date"),
        ("sls_sales", "int"),
        ("sls_quantity", "int"),
        ("sls_price", "int"),
    ],
    "erp_cust_az12": [("cid", "string"), ("bdate", "date"), ("gen", "string")],
    "erp_loc_a101": [("cid", "string"), ("cntry", "string")],
    "erp_px_cat_g1v2": [
        ("id", "string"),
        ("cat", "string"),
        ("subcat", "string"),
        ("maintenance", "string"),
    ],
}

# The six bronze/silver tables in load order: three CRM tables, then three ERP tables.
TABLE_ORDER: list[str] = list(BRONZE_COLUMNS)

# Extract file name -> bronze table it loads.
EXTRACT_FILES: dict[str, str] = {
    "cust_info.csv": "crm_cust_info",
    "prd_info.csv": "crm_prd_info",
    "sales_details.csv": "crm_sales_details",
    "CUST_AZ12.csv": "erp_cust_az12",
    "LOC_A101.csv": "erp_loc_a101",
    "PX_CAT_G1V2.csv": "erp_px_cat_g1v2",
}

# Primary key column of each silver table, as the layer summary counts it.
SILVER_KEYS: dict[str, str] = {
    "crm_cust_info": "cst_id",
    "crm_prd_info": "prd_id",
    "crm_sales_details": "sls_ord_num",
    "erp_cust_az12": "cid",
    "erp_loc_a101": "cid",
    "erp_px_cat_g1v2": "id",
}

DIM_CUSTOMER_COLUMNS = [
    "customer_key", "customer_id", "customer_number", "first_name", "last_name",
    "country", "marital_status", "gender", "birthday", "create_date",
]
DIM_PRODUCTS_COLUMNS = [
    "product_key", "product_id", "product_number", "product_name", "category_id",
    "category", "subcategory", "maintenance", "product_cost", "product_line", "start_date",
]
FACT_SALES_COLUMNS = [
    "order_number", "product_key", "customer_key", "order_date", "shipping_date",
    "due_date", "sales_amount", "quantity", "price",
]

_SIMPLE_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "date": T.DateType(),
    "string": T.StringType(),
}


def bronze_schema(table: str) -> T.StructType:
    """The ``StructType`` of a bronze table, every field nullable."""
    return T.StructType(
        [T.StructField(name, _SIMPLE_TYPES[kind], True) for name, kind in BRONZE_COLUMNS[table]]
    )


def ddl(columns: list[tuple[str, str]]) -> str:
    """A DDL string such as ``"a bigint, b string"``."""
    return ", ".join(f"{name} {kind}" for name, kind in columns)
