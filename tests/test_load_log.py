"""Loads that end at the same time keep all their log entries."""

from __future__ import annotations

from layerhouse.plans.warehouse import AuditEntry, Warehouse, now, run_concurrently


def test_concurrent_records_are_all_kept(spark, scratch):
    root = f"{scratch}/shared-log"

    def record(i):
        entry = AuditEntry("silver", f"table_{i}", "published", i, now(), now())
        return lambda: Warehouse(spark, root).record([entry])

    outcomes = run_concurrently([record(i) for i in range(16)], max_workers=4)
    assert outcomes == [None] * 16
    log = Warehouse(spark, root).load_log()
    assert sorted(r.table_name for r in log.collect()) == sorted(f"table_{i}" for i in range(16))
