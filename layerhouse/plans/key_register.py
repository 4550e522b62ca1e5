"""Surrogate keys that stay: a stored register that numbers only what it does not know yet.

Keys given by :func:`~layerhouse.operators.keys.add_surrogate_key` follow the sort order and shift when rows are added.
A register keeps every key once given, so stored facts stay valid while dimensions grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.operators.keys import add_surrogate_key
from layerhouse.plans.warehouse import Warehouse
from layerhouse.session import materialize

CUSTOMER_KEYS = "customer_keys"


def register_keys(wh: Warehouse, table: str, rows: DataFrame, id_column: str, key_column: str) -> int:
    """Gives every ``id_column`` of ``rows`` that ``gold.<table>`` lacks the next whole number; returns how many are new.

    New ids are numbered in ascending order, NULL last; repeated ones count once, with the least of their other columns.
    Known ids keep their keys, so a repeated load adds nothing.  One load may run at a time.
    """
    others = [c for c in rows.columns if c != id_column]
    wanted = rows.groupBy(id_column).agg(*[F.min(c).alias(c) for c in others])
    version = wh.version("gold", table)
    if version.files:
        known = wh.read_files(version.files).select(F.col(id_column).alias("_known"))
        wanted = wanted.join(known, F.col(id_column).eqNullSafe(F.col("_known")), "left_anti")
    new = add_surrogate_key(wanted, key_column, [F.asc_nulls_last(id_column)])
    if new.rows or not version.files:
        given = sum(st.rows for st in version.files)
        keyed = new.df.select(id_column, (F.col(key_column) + given).alias(key_column), *others)
        wh.append(keyed, "gold", table)
    return new.rows


def register_customers_by_year(wh: Warehouse, crm_cust_info: DataFrame) -> DataFrame:
    """Registers customers year by year of their creation, those without a date last; returns the register.

    Starts an empty register.  Each load is run twice, as after a stop.
    """
    customers = materialize(
        crm_cust_info.select(F.col("cst_id").alias("customer_id"), F.year("cst_create_date").alias("load_year")).distinct()
    )
    wh.full_refresh(
        wh.spark.createDataFrame([], "customer_id bigint, customer_key bigint, load_year int"), "gold", CUSTOMER_KEYS
    )
    # One row per calendar year.
    years = customers.select("load_year").distinct().orderBy(F.asc_nulls_last("load_year")).collect()
    for (year,) in years:
        load = customers.where(F.col("load_year").eqNullSafe(F.lit(year)))
        for _ in range(2):
            register_keys(wh, CUSTOMER_KEYS, load, "customer_id", "customer_key")
    return wh.table("gold", CUSTOMER_KEYS)
