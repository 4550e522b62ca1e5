"""The session stream against plain Python, with events in any order and a restart after every file."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from layerhouse.plans import queries
from layerhouse.streaming.sessions import SessionFeed, start_user_sessions, stream_events, user_sessions


def _sessions(events):
    times = defaultdict(list)
    for user, ts in events:
        if user is not None and ts is not None:
            times[user].append(ts)
    for user, found in times.items():
        found.sort()
        start = count = 0
        for i, ts in enumerate(found):
            count += 1
            if i + 1 == len(found) or found[i + 1] - ts > timedelta(minutes=30):
                yield user, found[start], ts, count
                start, count = i + 1, 0


def test_late_events_join_sessions(spark, tmp_path):
    # Made-up events: minutes that are often exactly 30 apart, one microsecond off, repeated or missing.
    pick = random.Random(2)
    events = [
        (
            pick.choice([1, 1, 1, 2, None]),
            pick.choice([None] + 9 * [datetime(2026, 1, 1) + timedelta(minutes=15 * pick.randrange(60), microseconds=pick.choice([0, 0, 1]))]),
        )
        for _ in range(90)
    ]
    folder = tmp_path / "events.parquet"
    folder.mkdir()
    feed = SessionFeed(str(tmp_path / "feed"))
    for part in range(3):
        rows = events[part::3]
        columns = {"user_id": pa.array([u for u, _ in rows], pa.int64()), "ts": pa.array([t for _, t in rows], pa.timestamp("us"))}
        pq.write_table(pa.table(columns), folder / f"part-{part}.parquet")
        start_user_sessions(stream_events(spark, str(tmp_path)), feed).awaitTermination()
    found = [tuple(r) for r in user_sessions(spark, feed).collect()]
    assert sorted(found) == sorted(_sessions(events))
    aside = spark.read.parquet(feed.folder("set_aside")).count()
    assert aside + sum(r[3] for r in found) == len(events)


def test_sessions_of_stored_events(spark, odd):
    events = spark.read.parquet(os.path.join(odd, "events.parquet")).select("user_id", "ts").collect()
    found = queries.stream_user_sessions(spark, odd).collect()
    assert sorted(map(tuple, found)) == sorted(_sessions(map(tuple, events)))


@pytest.mark.parametrize("same_name", [True, False])
def test_replaced_source_is_read_afresh(spark, sf0001, tmp_path, same_name):
    sales = pq.read_table(os.path.join(sf0001, "crm_sales_details.parquet"))
    folder = tmp_path / "crm_sales_details.parquet"
    folder.mkdir()
    pq.write_table(sales.slice(0, 50), folder / "part-a.parquet")

    def lines():
        return sum(r.line_items for r in queries.stream_daily_sales(spark, str(tmp_path)).collect())

    assert lines() == 50
    (folder / "part-a.parquet").unlink()
    pq.write_table(sales.slice(50, 20), folder / ("part-a.parquet" if same_name else "part-b.parquet"))
    assert lines() == 20
    pq.write_table(sales.slice(70, 5), folder / "part-c.parquet")
    assert lines() == 25 == lines()
