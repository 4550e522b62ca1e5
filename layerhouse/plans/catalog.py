"""The data catalog: every column of the published tables, as a new session sees them by their SQL names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from layerhouse.plans.warehouse import Warehouse, run_concurrently

#: What each column holds.
DESCRIPTIONS = {
    "cst_id": "Customer id in the CRM",
    "cst_key": "Customer number, which links a customer to the ERP",
    "cst_firstname": "First name",
    "cst_lastname": "Last name",
    "cst_marital_status": "Marital status: a source code in bronze, Single, Married or n/a in silver",
    "cst_gndr": "Gender in the CRM: a source code in bronze, Female, Male or n/a in silver",
    "cst_create_date": "Day on which the CRM record was created",
    "prd_id": "Id of a product version",
    "prd_key": "Product key with category prefix in bronze, product number in silver",
    "cat_id": "Category id, taken from the product key",
    "prd_nm": "Product name",
    "prd_cost": "Cost of one piece in whole units",
    "prd_line": "Product line: a source code in bronze, its name in silver",
    "prd_start_dt": "First day on which the version is valid",
    "prd_end_dt": "Last day on which the version is valid; NULL for the current one in silver",
    "sls_ord_num": "Order number; an order has one or more lines",
    "sls_prd_key": "Product number of the sold product",
    "sls_cust_id": "CRM id of the buying customer",
    "sls_order_dt": "Order date",
    "sls_ship_dt": "Shipping date",
    "sls_due_dt": "Date on which payment is due",
    "sls_sales": "Line amount in whole units, repaired in silver",
    "sls_quantity": "Pieces sold",
    "sls_price": "Price of one piece in whole units, repaired in silver",
    "cid": "Customer number in the ERP, written as in the CRM from silver on",
    "bdate": "Birth date; dates in the future are NULL in silver",
    "gen": "Gender in the ERP: free spelling in bronze, Female, Male or n/a in silver",
    "cntry": "Country: code or name in bronze, name or n/a in silver",
    "id": "Category id",
    "cat": "Category",
    "subcat": "Subcategory",
    "maintenance": "Whether the products need maintenance: Yes or No",
    "customer_key": "Surrogate key of the customer",
    "customer_id": "Customer id in the CRM",
    "customer_number": "Customer number shared by CRM and ERP",
    "first_name": "First name",
    "last_name": "Last name",
    "country": "Country of residence",
    "marital_status": "Single, Married or n/a",
    "gender": "Female, Male or n/a; the CRM's value where it has one, else the ERP's",
    "birthday": "Birth date",
    "create_date": "Day on which the customer was created in the CRM",
    "product_key": "Surrogate key of the product",
    "product_id": "Id of the current product version",
    "product_number": "Product number",
    "product_name": "Product name",
    "category_id": "Category id",
    "category": "Category",
    "subcategory": "Subcategory",
    "product_cost": "Cost of one piece in whole units",
    "product_line": "Product line",
    "start_date": "First day of the current version",
    "order_number": "Order number; an order has one or more lines",
    "order_date": "Order date",
    "shipping_date": "Shipping date",
    "due_date": "Date on which payment is due",
    "sales_amount": "Line amount in whole units",
    "quantity": "Pieces sold",
    "price": "Price of one piece in whole units",
}
#: Technical columns, which the catalog leaves out.
TECHNICAL_PREFIX = "dwh_"
_SCHEMA = (
    "layer string, table_name string, column_name string, position int, data_type string, row_count bigint, description string"
)


def data_catalog(wh: Warehouse) -> DataFrame:
    """Registers all published tables in a new session and lists their columns, with the rows counted by SQL name."""
    session = wh.spark.newSession()
    tables = Warehouse(session, wh.root).register_views()

    def describe(layer: str, table: str) -> list[tuple]:
        df = session.table(f"{layer}.{table}")
        rows = df.count()
        columns = [(name, kind) for name, kind in df.dtypes if not name.startswith(TECHNICAL_PREFIX)]
        return [
            (layer, table, name, position, kind, rows, DESCRIPTIONS.get(name, "No description"))
            for position, (name, kind) in enumerate(columns, 1)
        ]

    found = run_concurrently([lambda t=t: describe(*t) for t in tables])
    for result in found:
        if isinstance(result, Exception):
            raise result
    return wh.spark.createDataFrame([row for rows in found for row in rows], _SCHEMA)
