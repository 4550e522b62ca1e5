"""Delivered sales extract lines as a stream, maintaining the bronze sales table.

A delivery's lines may arrive over several micro-batches, and a delivery may
arrive late, stamped earlier than the one in place.  Each micro-batch ``n``:

1. stores its sales-file lines under ``lines/batch_id=n`` and sets its bad
   lines aside in ``quarantine/batch_id=n``;
2. re-validates only the deliveries that received lines, over all their stored
   lines, and records their status under ``deliveries/batch_id=n``; a delivery
   counts as loadable only when it is valid and its line numbers run from 1
   without a gap (a gap means lines are still on their way);
3. records each touched path's current delivery (the latest valid
   ``delivered_at`` by the newest status of each of its deliveries, or none)
   under ``current/batch_id=n``;
4. parses those current deliveries into ``records/batch_id=n``.

Every write overwrites its batch folder, so replaying a batch after a restart
changes nothing.  The table is the records of each path's most recent
``current`` entry: only a newer valid delivery replaces a path's rows, and
untouched paths are never rewritten.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from layerhouse.schemas import BRONZE_COLUMNS
from layerhouse.session import materialize
from layerhouse.sources.extracts import (
    bad_lines,
    delivery_stats,
    parse_records,
    target_table,
)

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


@dataclass(frozen=True)
class BronzeSalesFeed:
    """Folders of one extract-to-bronze stream."""

    root: str
    table: str = "crm_sales_details"
    # Touched paths of a micro-batch are broadcast into the semi-join below this count.
    broadcast_max_paths: int = 1_000_000

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"


def stream_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """A streaming read of ``<source_dir>/extract_lines.parquet`` (a file or a folder)."""
    return spark.readStream.schema(LINE_SCHEMA).parquet(
        f"{source_dir.rstrip('/')}/extract_lines.parque[t]"
    )


def _latest_per(df: DataFrame, keys: list[str]) -> DataFrame:
    """The row with the highest ``batch_id`` per ``keys``."""
    newest = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("batch_id").desc()))
    return df.withColumn("_newest", newest).where(F.col("_newest") == 1).drop("_newest")


def _small(df: DataFrame, limit: int) -> DataFrame:
    """``df`` checkpointed, marked for broadcast when it has at most ``limit`` rows."""
    fixed = materialize(df)
    return F.broadcast(fixed) if fixed.count() <= limit else fixed


def _apply_batch(feed: BronzeSalesFeed):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        mine = batch.where(target_table(F.col("file_path")) == F.lit(feed.table))
        mine.write.mode("overwrite").parquet(f"{feed.folder('lines')}/batch_id={batch_id}")
        bad_lines(mine).write.mode("overwrite").parquet(
            f"{feed.folder('quarantine')}/batch_id={batch_id}"
        )
        stored = spark.read.schema(LINE_SCHEMA).parquet(feed.folder("lines")).select(
            "file_path", "delivered_at", "line_no", "line"
        )
        # 1. Re-validate only the deliveries that received lines in this batch.
        touched = _small(mine.select("file_path", "delivered_at").distinct(), feed.broadcast_max_paths)
        stats = delivery_stats(stored.join(touched, ["file_path", "delivered_at"], "left_semi"))
        # Lines are numbered from 1 without gaps, so a gap means lines are still on their way.
        complete = (F.col("first_line_no") == 1) & (F.col("last_line_no") == F.col("lines"))
        status = stats.select(
            "file_path", "delivered_at", ((F.col("bad_lines") == 0) & complete).alias("valid")
        )
        status.write.mode("overwrite").parquet(f"{feed.folder('deliveries')}/batch_id={batch_id}")
        # 2. New current delivery of each touched path, from the latest status of all its deliveries.
        paths = touched.select("file_path").distinct()
        deliveries = spark.read.parquet(feed.folder("deliveries")).where(
            F.col("batch_id") <= batch_id
        ).join(paths, "file_path", "left_semi")
        current = (
            _latest_per(deliveries, ["file_path", "delivered_at"])
            .groupBy("file_path")
            .agg(F.max(F.when(F.col("valid"), F.col("delivered_at"))).alias("loaded_delivered_at"))
        )
        current.write.mode("overwrite").parquet(f"{feed.folder('current')}/batch_id={batch_id}")
        # 3. Parse the records of those current deliveries.
        chosen = current.where(F.col("loaded_delivered_at").isNotNull()).select(
            "file_path", F.col("loaded_delivered_at").alias("delivered_at")
        )
        data = stored.where(F.col("line_no") > 1).join(
            _small(chosen, feed.broadcast_max_paths), ["file_path", "delivered_at"], "left_semi"
        )
        parse_records(data, feed.table, keep_source=True).write.mode("overwrite").parquet(
            f"{feed.folder('records')}/batch_id={batch_id}"
        )

    return apply


def start_bronze_sales_feed(
    lines: DataFrame, feed: BronzeSalesFeed, available_now: bool = True
) -> StreamingQuery:
    """Starts the stream that keeps the bronze sales table up to date."""
    writer = lines.writeStream.foreachBatch(_apply_batch(feed)).option(
        "checkpointLocation", feed.folder("checkpoint")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def bronze_sales_table(spark: SparkSession, feed: BronzeSalesFeed) -> DataFrame:
    """The maintained table: each path's records from its most recently recorded current delivery."""
    current = spark.read.parquet(feed.folder("current"))
    latest = _latest_per(current, ["file_path"]).where(F.col("loaded_delivered_at").isNotNull())
    chosen = latest.select(
        "file_path", F.col("loaded_delivered_at").alias("delivered_at"), "batch_id"
    )
    records = spark.read.parquet(feed.folder("records"))
    kept = records.join(chosen, ["file_path", "delivered_at", "batch_id"], "left_semi")
    return kept.select(*[name for name, _ in BRONZE_COLUMNS[feed.table]])


def quarantined(spark: SparkSession, feed: BronzeSalesFeed) -> DataFrame:
    """Bad lines set aside so far (a line re-sent in several batches appears once per batch)."""
    return spark.read.parquet(feed.folder("quarantine"))
