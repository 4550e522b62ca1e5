"""Which data files a source holds, to tell new, changed and vanished ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layerhouse.session import read_if_present


def data_files(spark: SparkSession, source: str) -> DataFrame:
    """``path``, ``size`` and ``modified_at`` of the files at ``source``, without reading them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
    return files.selectExpr("path", "length AS size", "modificationTime AS modified_at")


def source_generation(spark: SparkSession, source: str, memory: str) -> int:
    """How often ``source`` was replaced since ``memory`` (a folder for this function's notes) was first used.

    Added files leave the number as it is.  It rises when a file that was there before is gone or has changed.
    """
    now = data_files(spark, source)
    seen = read_if_present(spark, memory)
    generation = 0
    if seen is not None:
        generation = seen.agg({"generation": "max"}).first()[0] or 0
        before = seen.where(seen["generation"] == generation).drop("generation")
        if before.join(now, before.columns, "left_anti").isEmpty():
            now = now.join(before, before.columns, "left_anti")
        else:
            generation += 1
    now.selectExpr("*", f"{generation} AS generation").write.mode("append").parquet(memory)
    return generation
