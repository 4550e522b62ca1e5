"""Typed readers for bronze tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerhouse.schemas import BRONZE_COLUMNS, TABLE_ORDER, bronze_schema


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Reads ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_bronze(
    spark: SparkSession, source_dir: str, tables: Iterable[str] = TABLE_ORDER
) -> dict[str, DataFrame]:
    """The bronze tables from ``source_dir``, read with the declared bronze schemas.

    Declaring the schema spares a footer read per file for schema inference
    and fixes the column order; the casts are no-ops for files written with
    the bronze types.
    """
    out = {}
    for name in tables:
        path = f"{source_dir.rstrip('/')}/{name}.parquet"
        df = spark.read.schema(bronze_schema(name)).parquet(path)
        out[name] = df.select(*[F.col(c).cast(t).alias(c) for c, t in BRONZE_COLUMNS[name]])
    return out


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table or view by name, e.g. ``gold.fact_sales``."""
    return spark.table(name)
