"""Structured Streaming versions of the sales loads.

Each stream keeps its progress in a checkpoint folder and writes through
idempotent, batch-numbered outputs, so a restart after a failure neither loses
nor repeats a micro-batch.  No stream drops late rows: there is no watermark,
because every order date must keep counting however late its lines arrive.
"""

from layerhouse.streaming.sales import (
    DailySales,
    compact_daily_sales,
    daily_sales_result,
    start_daily_sales,
    start_sales_to_fact,
    stream_table,
)
from layerhouse.streaming.extracts import BronzeSalesFeed, start_bronze_sales_feed

__all__ = [
    "BronzeSalesFeed",
    "DailySales",
    "compact_daily_sales",
    "daily_sales_result",
    "start_bronze_sales_feed",
    "start_daily_sales",
    "start_sales_to_fact",
    "stream_table",
]
