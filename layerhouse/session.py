"""Session-level helpers: the shared checkpoint folder and the warehouse root.

Both are read from the session so that a cluster's shared storage is used.  A
checkpoint folder is only created here when the session runs in local mode and
names none (as in tests); on a cluster an unset ``spark.checkpoint.dir`` is an
error, never a silent fallback to machine-local disk.
"""

from __future__ import annotations

import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set from ``spark.checkpoint.dir`` when needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="layerhouse-checkpoints-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` to the reliable checkpoint folder and returns it with its lineage cut.

    Used where later steps must see exactly the same rows and partitions again
    (dense keys) or where a result is reused by several jobs.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def read_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet files below ``path``, or None if nothing was ever written there."""
    reader = spark.read.option("recursiveFileLookup", "true") if schema else spark.read
    try:
        return (reader.schema(schema) if schema else reader).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def warehouse_root(spark: SparkSession) -> str:
    """Default storage root for published layers: ``<spark.sql.warehouse.dir>/layerhouse``."""
    base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/layerhouse"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size range partitioning and salting."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200
