"""Sales lines as a stream: running daily totals and the sales fact.

Daily totals need distinct order counts, which a streaming aggregation cannot
keep exactly without holding every order number of a day in one state entry.
Instead each micro-batch writes its partial aggregate per (order date, order
number) to ``<root>/partials/batch_id=<n>``, overwriting that folder if the
batch is replayed after a restart.  The totals are a batch aggregation over
those partials, so they are exact, never count a line twice and include late
lines for old dates.

The fact stream keys each micro-batch against the dimensions with the same
lookups as the batch fact (broadcast under a proven row count, else salted)
and writes it to its own batch folder, so a replayed batch overwrites itself
and the output holds every line exactly once across restarts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from layerhouse.operators.keys import KeyedFrame
from layerhouse.plans.gold import build_fact_sales
from layerhouse.plans.silver import repair_sales
from layerhouse.schemas import FACT_SALES_COLUMNS, bronze_schema
from layerhouse.session import read_if_present


def stream_table(
    spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming read of the bronze table ``<source_dir>/<name>.parquet`` (a file or a folder).

    The path is given as a glob so that a table stored as one file streams as
    well as a table stored as a folder of files.
    """
    reader = spark.readStream.schema(bronze_schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{name}.parque[t]")


@dataclass(frozen=True)
class DailySales:
    """Where a daily-sales stream keeps its progress and its per-batch partial aggregates."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def partials(self) -> str:
        return f"{self.root}/partials"

    @property
    def snapshots(self) -> str:
        return f"{self.root}/snapshots"


def _write_partials(target: DailySales):
    def write(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("sls_order_dt", "sls_ord_num").agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("sls_quantity").alias("quantity"),
            F.count("sls_quantity").alias("quantity_values"),
            F.sum("sls_sales").alias("sales"),
            F.count("sls_sales").alias("sales_values"),
        )
        partial.write.mode("overwrite").parquet(f"{target.partials}/batch_id={batch_id}")

    return write


def start_daily_sales(
    raw_sales: DataFrame, target: DailySales, available_now: bool = True
) -> StreamingQuery:
    """Starts the stream that repairs lines and records per-batch partial aggregates."""
    writer = (
        repair_sales(raw_sales)
        .writeStream.foreachBatch(_write_partials(target))
        .option("checkpointLocation", target.checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


_PARTIAL_SUMS = ["lines", "quantity", "quantity_values", "sales", "sales_values"]


def _merge_per_order(df: DataFrame) -> DataFrame:
    return df.groupBy("sls_order_dt", "sls_ord_num").agg(
        *[F.sum(c).alias(c) for c in _PARTIAL_SUMS]
    )


def _snapshot_batch(spark: SparkSession, target: DailySales) -> int | None:
    """Highest batch folded into a written snapshot, if any."""
    snapshots = read_if_present(spark, target.snapshots)
    return None if snapshots is None else snapshots.agg(F.max("upto")).first()[0]


def _per_order(spark: SparkSession, target: DailySales) -> DataFrame:
    """Per (order date, order number) sums over every recorded batch.

    Reads the newest snapshot and only the partials written after it.
    """
    partials = spark.read.parquet(target.partials)
    upto = _snapshot_batch(spark, target)
    if upto is None:
        return _merge_per_order(partials.drop("batch_id"))
    snapshot = spark.read.parquet(target.snapshots).where(F.col("upto") == upto).drop("upto")
    newer = partials.where(F.col("batch_id") > upto).drop("batch_id")
    return _merge_per_order(snapshot.unionByName(newer))


def compact_daily_sales(spark: SparkSession, target: DailySales) -> int | None:
    """Folds every recorded batch into a new snapshot ``snapshots/upto=<n>``; returns ``n``.

    Earlier snapshots and partials stay in place (readers already running keep
    their files); later reads start from the newest snapshot.  Run it between
    triggers or alongside the stream: a batch committed meanwhile has a higher
    id and is read from its partials.
    """
    ids = spark.read.parquet(target.partials).agg(F.max("batch_id")).first()[0]
    if ids is None:
        return None
    upto = int(ids)
    partials = spark.read.parquet(target.partials)
    previous = _snapshot_batch(spark, target)
    if previous is not None:
        merged = _merge_per_order(
            spark.read.parquet(target.snapshots).where(F.col("upto") == previous).drop("upto")
            .unionByName(
                partials.where((F.col("batch_id") > previous) & (F.col("batch_id") <= upto)).drop("batch_id")
            )
        )
    else:
        merged = _merge_per_order(partials.where(F.col("batch_id") <= upto).drop("batch_id"))
    merged.write.mode("overwrite").parquet(f"{target.snapshots}/upto={upto}")
    return upto


def daily_sales_result(spark: SparkSession, target: DailySales) -> DataFrame:
    """Totals per order date over every batch recorded so far (NULL dates form one row)."""
    per_order = _per_order(spark, target)
    daily = per_order.groupBy("sls_order_dt").agg(
        F.sum("lines").alias("line_items"),
        F.count("sls_ord_num").alias("orders"),
        F.sum("quantity").alias("_quantity"),
        F.sum("quantity_values").alias("_quantity_values"),
        F.sum("sales").alias("_sales"),
        F.sum("sales_values").alias("_sales_values"),
    )
    return daily.select(
        F.col("sls_order_dt").alias("order_date"),
        F.col("line_items").cast("bigint"),
        F.col("orders").cast("bigint"),
        F.when(F.col("_quantity_values") > 0, F.col("_quantity")).cast("bigint").alias("total_quantity"),
        F.when(F.col("_sales_values") > 0, F.col("_sales")).cast("bigint").alias("total_sales"),
    )


def _write_fact_batch(dim_products: KeyedFrame, dim_customer: KeyedFrame, output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        facts = build_fact_sales(repair_sales(batch), dim_products, dim_customer)
        facts.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return write


def start_sales_to_fact(
    raw_sales: DataFrame,
    dim_products: KeyedFrame,
    dim_customer: KeyedFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the stream that appends fact rows under ``output/batch_id=<n>``.

    Each micro-batch is keyed exactly as the batch fact is built
    (``plans.gold.build_fact_sales``): a dimension is broadcast only under its
    row limit, otherwise the join is shuffled with the batch's hot keys salted.
    A replayed batch overwrites its own folder, so the table holds every line
    once.  Read it with :func:`fact_table`.
    """
    writer = (
        raw_sales.writeStream.foreachBatch(_write_fact_batch(dim_products, dim_customer, output))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def fact_table(spark: SparkSession, output: str) -> DataFrame:
    """The fact rows appended so far by :func:`start_sales_to_fact`."""
    return spark.read.parquet(output).select(*FACT_SALES_COLUMNS)
