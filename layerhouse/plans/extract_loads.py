"""Bronze loads from delivered CSV extracts.

Validation runs once over all delivered lines and is checkpointed (one row per
delivery).  Each bronze table then takes the records of its paths' current
deliveries; a full load selects those lines in one pass and checkpoints them,
so the six typed parses never rescan every delivered line.

The per-path choice is a table of one row per file path.  It is broadcast
into the semi-join only when its exact row count is under
``broadcast_max_rows``; otherwise the join is shuffled on (path, delivery)
and adaptive execution splits a skewed delivery.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.plans.warehouse import (
    AuditEntry,
    StagedTable,
    Warehouse,
    layer_entry,
    now,
    run_concurrently,
)
from layerhouse.schemas import TABLE_ORDER
from layerhouse.session import materialize
from layerhouse.sources.csv_files import landing_files, landing_lines, read_extract, rejected_files
from layerhouse.sources.extracts import (
    current_deliveries,
    current_lines,
    parse_records,
    records_of_current,
    target_table,
    validate_deliveries,
)

DEFAULT_BROADCAST_MAX_ROWS = 1_000_000
#: Rejected files that an error names.
NAMED_FILES = 20


@dataclass
class ExtractPlan:
    """Validation per delivery and the current delivery per file path, both checkpointed."""

    validation: DataFrame
    current: DataFrame
    paths: int


def plan_extracts(lines: DataFrame, validation: DataFrame | None = None) -> ExtractPlan:
    """Validates every delivery, unless that is done, and picks each path's current one (both checkpointed)."""
    validation = materialize(validate_deliveries(lines) if validation is None else validation)
    current = materialize(current_deliveries(validation))
    return ExtractPlan(validation, current, current.count())


def bronze_from_extracts(
    lines: DataFrame,
    table: str,
    plan: ExtractPlan | None = None,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """The bronze ``table``: records of the latest valid delivery of each of its files."""
    plan = plan or plan_extracts(lines)
    current = plan.current
    if plan.paths <= broadcast_max_rows:
        current = F.broadcast(current)
    return records_of_current(lines, current, table)


@dataclass
class BronzeLoad:
    """Per-path report (one row per file path, checkpointed), audit entries and staged tables."""

    report: DataFrame
    audit: list[AuditEntry]
    staged: dict[str, StagedTable]


def load_bronze(
    wh: Warehouse,
    lines: DataFrame,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
    validation: DataFrame | None = None,
) -> BronzeLoad:
    """Refreshes the six bronze tables from the extracts, each on its own.

    A table whose write fails keeps its published rows and the others still
    load; every table's outcome and elapsed time goes to the load audit.  The
    result reports, per file path, the delivery loaded, its rows and the
    number of rejected deliveries.  ``validation`` is what ``validate_deliveries`` gives for
    ``lines``, if that is known already.
    """
    plan = plan_extracts(lines, validation)
    current = F.broadcast(plan.current) if plan.paths <= broadcast_max_rows else plan.current
    # The current deliveries' lines, selected in one pass over all lines and stored by table: each load reads its own.
    targets = current_lines(lines, current).withColumn("_target", target_table(F.col("file_path")))
    stored = wh.stage(targets, "landing", "current_lines", partition_by="_target")
    chosen = wh.spark.read.schema(targets.schema).parquet(stored.path)

    def load(table: str):
        def task():
            started = now()
            try:
                records = parse_records(chosen.where(F.col("_target") == F.lit(table)), table)
                st = wh.stage(records, "bronze", table)
            except Exception as exc:
                return None, AuditEntry("bronze", table, "failed", None, started, now(), str(exc))
            return st, AuditEntry("bronze", table, "published", st.rows, started, now())

        return task

    wh.create_namespaces()
    results = run_concurrently([load(table) for table in TABLE_ORDER])
    staged: dict[str, StagedTable] = {}
    audit: list[AuditEntry] = []
    for table, (st, entry) in zip(TABLE_ORDER, results):
        if st is not None:
            try:
                wh.publish([st])
                staged[table] = st
            except Exception as exc:
                entry.status, entry.error = "failed", str(exc)
        audit.append(entry)
    wh.remove_old_files("landing", "current_lines")
    wh.record([*audit, layer_entry("bronze", audit)])
    wh.record_files(_file_audit(plan.current, audit))
    return BronzeLoad(plan.current, audit, staged)


def _file_audit(current: DataFrame, audit: list[AuditEntry]) -> DataFrame:
    """Per file path: the delivery loaded, rows, rejected deliveries, and its table's status and time.

    The per-table outcomes (six rows) are joined onto the per-path report on
    the executors; nothing per path passes through the driver.
    """
    spark = current.sparkSession
    tables = spark.createDataFrame(
        [(e.table_name, e.status, e.started_at, e.finished_at, e.elapsed_seconds, e.error) for e in audit],
        "target_table string, status string, started_at timestamp, finished_at timestamp, "
        "elapsed_seconds double, error string",
    )
    joined = current.join(F.broadcast(tables), "target_table", "left")
    status = (
        F.when(F.col("status") != F.lit("published"), F.coalesce(F.col("status"), F.lit("skipped")))
        .when(F.col("loaded_delivered_at").isNull(), F.lit("no valid delivery"))
        .otherwise(F.lit("loaded"))
    )
    return joined.select(
        "file_path",
        "target_table",
        status.alias("status"),
        "loaded_delivered_at",
        "rows_loaded",
        "rejected_deliveries",
        "started_at",
        "finished_at",
        "elapsed_seconds",
        "error",
    )


def load_bronze_files(wh: Warehouse, sources: dict[str, str]) -> list[AuditEntry]:
    """Refreshes bronze tables from landing CSV files, ``sources`` mapping table -> path.

    A table whose files hold any bad row is not replaced (its published rows
    stay) and the others still load.  Returns the audit entries, which are
    also appended to the load log.
    """

    def load(table: str, path: str):
        def task():
            started = now()
            try:
                extract = materialize(read_extract(wh.spark, path, table))
                rejected = rejected_files(extract)
                count = rejected.count()
                if count:
                    some = [r["_source_file"] for r in rejected.orderBy("_source_file").limit(NAMED_FILES).collect()]
                    raise ValueError(f"bad rows in {count} file(s): {', '.join(some)}{' ...' if count > len(some) else ''}")
                st = wh.stage(extract.drop("_source_file", "_bad"), "bronze", table)
            except Exception as exc:
                return None, AuditEntry("bronze", table, "failed", None, started, now(), str(exc))
            return st, AuditEntry("bronze", table, "published", st.rows, started, now())

        return task

    names = [t for t in TABLE_ORDER if t in sources]
    results = run_concurrently([load(t, sources[t]) for t in names])
    audit = []
    for st, entry in results:
        if st is not None:
            wh.publish([st])
        audit.append(entry)
    wh.record(audit)
    return audit


def bronze_tables_after(wh: Warehouse, load: BronzeLoad) -> dict[str, DataFrame]:
    """The bronze tables to build silver from after ``load``.

    A table written by this load is read from its new version; a table whose
    write failed keeps its previously published rows.  A table with neither
    stops the refresh.
    """
    tables = {}
    published = {} if len(load.staged) == len(TABLE_ORDER) else wh.tables("bronze")
    for name in TABLE_ORDER:
        if name in load.staged:
            tables[name] = wh.read_staged(load.staged[name])
        elif name in published:
            tables[name] = published[name]
        else:
            raise RuntimeError(f"bronze table {name} failed to load and has no earlier version")
    return tables


def land_folder(wh: Warehouse, folder: str) -> int:
    """Takes in the new files of a folder of landing CSV files: stores their lines and verdicts; returns the number of files.

    Each file is one delivery, stamped with the time of this call.  A file that was taken in before and has kept its size
    and time adds nothing.  Lines and verdicts are published together, so a load that was stopped is simply repeated.
    """
    found = landing_files(wh.spark, folder).withColumn("folder", F.lit(folder.rstrip("/")))
    landed = wh.version("landing", "files")
    if landed.files:
        identity = ["folder", "file_path", "fingerprint"]
        found = found.join(wh.read_files(landed.files).select(*identity), identity, "left_anti")
    new = materialize(found)
    # As many names as Spark itself keeps for a table of these files.
    names = [r.name for r in new.select(F.explode("data_files").alias("name")).collect()]
    if not names:
        return 0
    arrived = landing_lines(wh.spark, folder, names).withColumn("delivered_at", F.lit(now()))
    part = f"files-{uuid.uuid4().hex}"
    stored = wh.stage(arrived.select("file_path", "delivered_at", "line_no", "line"), "landing", "lines", part)
    verdicts = validate_deliveries(wh.read_staged(stored)).join(new.drop("data_files"), "file_path")
    files = wh.stage(verdicts, "landing", "files", part)
    wh.append_files([replace(st, increment=part) for st in (stored, files)])
    return files.rows


def load_landed(wh: Warehouse) -> BronzeLoad:
    """Refreshes bronze from the landed files: each path holds the rows of its latest good file."""
    landed = wh.tables("landing")
    return load_bronze(wh, landed["lines"], validation=landed["files"])
