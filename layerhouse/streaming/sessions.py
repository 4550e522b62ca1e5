"""User sessions from a stream of events that may arrive in any order.

Each micro-batch is reduced to its own sessions and written to a folder of its own, which a replay overwrites.  Sessions of
different batches that overlap or lie within the gap of each other belong together, so they are joined when the
result is read.  A late event can thereby open, lengthen or join sessions, and no watermark drops it.  Within a
batch Spark merges a user's events before they are shuffled, so a very active user sends few rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

EVENT_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"
GAP_MINUTES = 30
_MERGE_EARLY = "spark.sql.sessionWindow.merge.sessions.in.local.partition"


@dataclass(frozen=True)
class SessionFeed:
    """Where a session stream keeps its progress, each batch's sessions, and the events set aside."""

    root: str
    gap_minutes: int = GAP_MINUTES

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"


def stream_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """A streaming read of ``<source_dir>/events.parquet`` (a file or a folder)."""
    return spark.readStream.schema(EVENT_SCHEMA).parquet(f"{source_dir.rstrip('/')}/events.parque[t]")


def _write_batch(feed: SessionFeed):
    gap = f"{feed.gap_minutes} minutes"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.sparkSession.conf.set(_MERGE_EARLY, "true")
        known = F.col("user_id").isNotNull() & F.col("ts").isNotNull()
        batch.where(~known).write.mode("overwrite").parquet(f"{feed.folder('set_aside')}/batch_id={batch_id}")
        sessions = (
            batch.where(known)
            .groupBy("user_id", F.session_window("ts", gap).alias("session"))
            .agg(F.count(F.lit(1)).alias("event_count"))
        )
        # A window ends one gap after its last event.
        last = F.col("session.end") - F.expr(f"INTERVAL {feed.gap_minutes} MINUTES")
        sessions.select(
            "user_id", F.col("session.start").alias("session_start"), last.alias("session_end"), "event_count"
        ).write.mode("overwrite").parquet(f"{feed.folder('sessions')}/batch_id={batch_id}")

    return write


def start_user_sessions(events: DataFrame, feed: SessionFeed, available_now: bool = True) -> StreamingQuery:
    """Starts the stream that records every batch's sessions."""
    writer = events.writeStream.foreachBatch(_write_batch(feed)).option("checkpointLocation", feed.folder("checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def user_sessions(spark: SparkSession, feed: SessionFeed) -> DataFrame:
    """All sessions so far: ``user_id``, first and last event time, and number of events.

    A user's rows are already sessions, so their number is bounded by time and not by events.
    """
    schema = "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, event_count bigint"
    parts = spark.read.schema(schema).parquet(feed.folder("sessions")).select("user_id", "session_start", "session_end", "event_count")
    in_order = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    so_far = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = so_far.isNull() | (F.col("session_start") > so_far + F.expr(f"INTERVAL {feed.gap_minutes} MINUTES"))
    numbered = parts.withColumn("_opens", apart.cast("int")).withColumn(
        "_number", F.sum("_opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    )
    return (
        numbered.groupBy("user_id", "_number")
        .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("event_count").alias("event_count"))
        .drop("_number")
    )
