"""Upkeep of published tables: appends by month, joining their small files, removing old versions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.plans.warehouse import Warehouse

FACT_BY_MONTH = "fact_sales_by_month"


def append_fact_by_month(wh: Warehouse, fact: DataFrame, table: str = FACT_BY_MONTH) -> None:
    """Appends the sales fact to an empty published table, one increment per month of the order date, undated lines last.

    The fact is computed and written once, partitioned by month.  An increment then only publishes its month's files.
    """
    wh.publish([wh.stage(fact.limit(0), "gold", table, "empty")])
    month = F.coalesce(F.date_format("order_date", "yyyy-MM"), F.lit("undated"))
    prepared = wh.stage(fact.withColumn("order_month", month), "gold", table, "prepared", partition_by="order_month")
    months = wh.spark.read.parquet(prepared.path).groupBy(F.col("order_month").cast("string")).count() if prepared.rows else None
    # One row per calendar month.
    counts = sorted(months.collect()) if months else []
    parts = [replace(prepared, path=f"{prepared.path}/order_month={m}", rows=n, increment=f"month {m}") for m, n in counts]
    if parts:
        wh.append_files(parts)


def files_read(wh: Warehouse, layer: str, table: str) -> int:
    """The data files that a reader of the whole table reads."""
    return len(wh.table(layer, table).inputFiles())


def files_stored(wh: Warehouse, layer: str, table: str) -> int:
    """All data files kept for the table, those of earlier versions included."""
    files = wh.spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    return files.load(f"{wh.root}/{layer}/{table}").select("path").count()


def maintain_fact(wh: Warehouse, fact: DataFrame, table: str = FACT_BY_MONTH) -> DataFrame:
    """Appends the fact by month, joins the small files and removes old ones; reports rows, sales and files after each step."""
    report = []

    def measure(stage: str) -> None:
        rows, sales = wh.table("gold", table).agg(F.count(F.lit(1)), F.sum("sales_amount")).first()
        report.append((stage, rows, sales, files_read(wh, "gold", table), files_stored(wh, "gold", table)))

    append_fact_by_month(wh, fact, table)
    measure("appended")
    wh.compact("gold", table)
    measure("compacted")
    wh.remove_old_files("gold", table)
    measure("cleaned")
    columns = "stage string, row_count bigint, total_sales bigint, files_read bigint, files_stored bigint"
    return wh.spark.createDataFrame(report, columns)
