"""Durable storage of the layers: staged writes, published in one step, with a load audit.

A table is never overwritten in place.  Each load writes new files under
``<root>/<layer>/<table>/run=<run id>``.  Publishing adds one small file to
``<root>/_versions/<layer>`` that names the new files of all tables of the load, so
readers see all of them or none, and a new session finds them without a catalog.
An increment adds files to a table in the same way and leaves earlier ones alone.  A new version of a table may
also keep some of its files: merges (``plans.merge``) replace only files with changed rows, and ``compact`` only small ones.

For SQL, each published table is also a view ``<layer>.<table>``.  Views are replaced one after
another just before the version file is written; if anything fails they are set back.  A program
that needs tables of one load together reads them with :meth:`Warehouse.tables`.

Rows written are counted from the written files' footers.  Every load appends its per-table outcome (rows,
start, end, elapsed seconds, status, error) to ``<root>/_audit/load_log``.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerhouse.session import read_if_present, warehouse_root

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("elapsed_seconds", T.DoubleType()),
        T.StructField("error", T.StringType()),
    ]
)

VERSION_SCHEMA = (
    "published_at bigint, run_id string, tables array<struct<name: string, path: string, schema: string, "
    "rows: bigint, increment: string, low: string, contains: array<string>, covers: bigint>>"
)


#: Rows that a file should hold when small ones are joined or large ones split.
FILE_ROWS = 5_000_000


@dataclass(frozen=True)
class StagedTable:
    """Files of a table, written but not necessarily published.

    ``increment`` names files that are to be added to the table rather than replace it.  ``low`` is the smallest key in them, as JSON, if the table is kept in key order.  ``contains`` names increments
    whose rows they hold since they were merged or joined.
    """

    layer: str
    table: str
    path: str
    schema: T.StructType
    rows: int
    seconds: float
    increment: str | None = None
    low: str | None = None
    contains: tuple[str, ...] = ()


@dataclass(frozen=True)
class TableVersion:
    """The files of a table at one moment, the increments they hold, and when the newest was published."""

    files: list[StagedTable]
    increments: frozenset[str]
    at: int


@dataclass
class AuditEntry:
    """One table's (or, with table name ``*``, one layer's) outcome in a load."""

    layer: str
    table_name: str
    status: str
    rows_written: int | None
    started_at: datetime
    finished_at: datetime
    error: str | None = None

    @property
    def elapsed_seconds(self) -> float:
        return (self.finished_at - self.started_at).total_seconds()


@dataclass
class Warehouse:
    """Versioned, catalog-registered storage under ``root`` (default: the session's warehouse)."""

    spark: SparkSession
    root: str | None = None
    run_id: str = field(
        default_factory=lambda: datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
        + "-"
        + uuid.uuid4().hex[:8]
    )

    def __post_init__(self) -> None:
        if self.root is None:
            self.root = warehouse_root(self.spark)
        self.root = self.root.rstrip("/")
        self._written: dict[str, tuple[tuple[str, str], float]] = {}

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}/run={self.run_id}"

    def stage(
        self, df: DataFrame, layer: str, table: str, part: str | None = None, partition_by: str | None = None
    ) -> StagedTable:
        """Writes ``df`` as new files of ``layer.table`` and counts the rows written.

        The count comes from the written files' Parquet footers, so it is exact
        even when tasks were retried after a lost executor.  Several writes of one table in
        a run need different ``part`` names.  The column ``partition_by`` only decides which folder a row goes to.
        """
        started = time.monotonic()
        path = self.path(layer, table) + (f"/{part}" if part else "")
        df.write.mode("errorifexists").parquet(path, partitionBy=partition_by)
        self._written[path] = (layer, table), time.time()
        schema = df.drop(partition_by).schema if partition_by else df.schema
        rows = self.spark.read.schema(schema).parquet(path).count()
        return StagedTable(layer, table, path, schema, rows, time.monotonic() - started)

    def create_namespaces(self, layers: Iterable[str] = ("bronze", "silver", "gold")) -> None:
        """Creates the layer namespaces in the session catalog if they do not exist."""
        for layer in layers:
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {layer}")

    def publish(self, staged: Iterable[StagedTable], covers: int | None = None) -> None:
        """Replaces all ``staged`` tables (of one layer) by their new versions, in one step.

        A table may come as several sets of files.  If they were made from an earlier version, ``covers`` is that version's
        ``at``: increments published since then stay in the table.
        """
        staged = list(staged)
        if staged:
            parts: dict[str, list[StagedTable]] = {}
            for st in staged:
                parts.setdefault(st.table, []).append(st)
            self._switch(staged, parts, covers)

    def _switch(self, staged: list[StagedTable], parts: dict[str, list[StagedTable]], covers: int | None = None) -> None:
        """Points the views at ``parts``, then writes the version file; on failure the views go back."""
        (layer,) = {st.layer for st in staged}
        self.create_namespaces([layer])
        try:
            for table, files in parts.items():
                self._set_view(layer, table, files)
            self._commit(layer, staged, covers)
        except Exception:
            before = self.versions(layer)
            for table in parts:
                self._set_view(layer, table, before[table].files if table in before else [])
            raise

    def _set_view(self, layer: str, table: str, files: list[StagedTable]) -> None:
        """One scan over all files, named by a pattern, so that the view stays simple after many increments."""
        if not files:
            self.spark.sql(f"DROP VIEW IF EXISTS {layer}.{table}")
            return
        folder, *paths = (re.sub(r"([\\{}\[\]*?,])", r"\\\1", p) for p in (self.root, *(st.path for st in files)))
        inside = [path.removeprefix(f"{folder}/") for path in paths]
        pattern = f"{folder}/{inside[0] if len(inside) == 1 else '{' + ','.join(inside) + '}'}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {layer}.{table} AS SELECT * FROM parquet.`{pattern.replace('`', '``')}`")

    def register_views(self, layers: Iterable[str] = ("bronze", "silver", "gold")) -> list[tuple[str, str]]:
        """Makes every published table readable as ``layer.table`` in this session; returns their names."""
        names = []
        for layer in layers:
            self.create_namespaces([layer])
            for table, version in self.versions(layer).items():
                self._set_view(layer, table, version.files)
                names.append((layer, table))
        return names

    def _commit(self, layer: str, staged: list[StagedTable], covers: int | None) -> None:
        tables = [
            (st.table, st.path, st.schema.json(), st.rows, st.increment, st.low, list(st.contains), covers) for st in staged
        ]
        version = self.spark.createDataFrame([(time.time_ns(), self.run_id, tables)], VERSION_SCHEMA)
        version.coalesce(1).write.parquet(f"{self.root}/_versions/{layer}/{self.run_id}-{uuid.uuid4().hex}")

    def _live_rows(self, layer: str) -> list:
        """The version entries in force: each table's last replacement and the increments that it does not cover.

        Older versions are dropped on the executors, so what is returned does not grow with the number of loads.
        """
        log = read_if_present(self.spark, f"{self.root}/_versions/{layer}", VERSION_SCHEMA)
        if log is None:
            return []
        entries = log.select(F.struct("published_at", "run_id").alias("at"), F.explode("tables").alias("t"))
        replaces = F.col("t.increment").isNull()
        covered = F.struct("at", F.coalesce("t.covers", "at.published_at").alias("covers"))
        last = F.max(F.when(replaces, covered)).over(Window.partitionBy("t.name"))
        in_force = F.when(replaces, F.col("at") == F.col("last.at")).otherwise(
            F.col("last").isNull() | (F.col("at.published_at") > F.col("last.covers"))
        )
        return entries.withColumn("last", last).where(in_force).select("at", "t.*").orderBy("at").collect()

    def versions(self, layer: str) -> dict[str, TableVersion]:
        """Every published table; an increment that was published twice counts once."""
        found: dict[str, dict[str, StagedTable]] = {}
        increments: dict[str, set[str]] = {}
        newest: dict[str, int] = {}
        for r in self._live_rows(layer):
            schema = T.StructType.fromJson(json.loads(r.schema))
            contains = tuple(r.contains or ())
            files = StagedTable(layer, r.name, r.path, schema, r.rows, 0.0, low=r.low, contains=contains)
            if r.increment not in increments.setdefault(r.name, set()):
                found.setdefault(r.name, {})[r.path] = files
            increments[r.name].update(contains, [r.increment] if r.increment else [])
            newest[r.name] = r.at.published_at
        return {
            table: TableVersion(list(files.values()), frozenset(increments[table]), newest[table])
            for table, files in found.items()
        }

    def version(self, layer: str, table: str) -> TableVersion:
        """The published version of ``layer.table``; one without files if there is none."""
        return self.versions(layer).get(table, TableVersion([], frozenset(), 0))

    def read_files(self, files: Sequence[StagedTable]) -> DataFrame:
        """The rows of one or more sets of files of a table."""
        return self.spark.read.schema(files[0].schema).parquet(*[st.path for st in files])

    def tables(self, layer: str) -> dict[str, DataFrame]:
        """All published tables of ``layer``, as they were at one moment."""
        return {table: self.read_files(version.files) for table, version in self.versions(layer).items()}

    def table(self, layer: str, table: str) -> DataFrame:
        """The published version of ``layer.table``."""
        return self.tables(layer)[table]

    def has_table(self, layer: str, table: str) -> bool:
        """Whether ``layer.table`` has a published version."""
        return table in self.versions(layer)

    def full_refresh(self, df: DataFrame, layer: str, table: str) -> StagedTable:
        """Replaces ``layer.table`` with ``df``: a new version is written, then published.

        If the write fails, the published version stays as it was.
        """
        st = self.stage(df, layer, table)
        self.publish([st])
        return st

    def append(self, df: DataFrame, layer: str, table: str, increment: str | None = None) -> int:
        """Adds ``df`` to ``layer.table`` (created if missing), matching columns by name; returns the rows added.

        Earlier rows are not written again.  An ``increment`` that the table already has adds nothing, so a
        load that was stopped can simply be repeated.
        """
        version = self.version(layer, table)
        if increment in version.increments:
            return 0
        name = uuid.uuid4().hex
        columns = version.files[0].schema.names if version.files else df.columns
        staged = self.stage(df.select(*columns), layer, table, f"part-{name}")
        return self.append_files([replace(staged, increment=increment or name)])

    def append_files(self, staged: Sequence[StagedTable]) -> int:
        """Adds files that are already written to their tables (of one layer), in one step; returns the rows added.

        Each has the name of its ``increment``; those that their table already has are left out.
        """
        before = self.versions(staged[0].layer)
        new = [st for st in staged if st.table not in before or st.increment not in before[st.table].increments]
        if new:
            parts = {st.table: list(before[st.table].files) if st.table in before else [] for st in new}
            for st in new:
                parts[st.table].append(st)
            self._switch(new, parts)
        return sum(st.rows for st in new)

    def compact(self, layer: str, table: str, file_rows: int = FILE_ROWS) -> int:
        """Joins all sets of files with fewer than ``file_rows`` rows into files of about that size; returns how many it joined.

        Larger ones, and tables kept in key order, stay as they are.  Readers find the table complete at any time, and
        increments appended meanwhile are kept.
        """
        version = self.version(layer, table)
        small = [st for st in version.files if st.rows < file_rows and st.low is None]
        if len(small) < 2:
            return 0
        count = -(-sum(st.rows for st in small) // file_rows) or 1
        joined = self.stage(self.read_files(small).coalesce(count), layer, table, f"joined-{uuid.uuid4().hex}")
        joined = replace(joined, contains=tuple(sorted(version.increments)))
        self.publish([joined, *(st for st in version.files if st not in small)], version.at)
        return len(small)

    def remove_old_files(self, layer: str, table: str, min_age_seconds: float = 0) -> int:
        """Deletes files of ``layer.table`` that no longer belong to it, if they were written that long ago.

        Only files that this object wrote are deleted.  Returns the number of folders removed.
        """
        in_use = [f"{st.path}/" for st in self.version(layer, table).files]
        old = [
            path
            for path, (owner, written) in self._written.items()
            if owner == (layer, table)
            and time.time() - written >= min_age_seconds
            and not any(used.startswith(f"{path}/") for used in in_use)
        ]
        for path in old:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
            del self._written[path]
        return len(old)

    def read_staged(self, st: StagedTable) -> DataFrame:
        """The rows of a staged version, with its schema."""
        return self.spark.read.schema(st.schema).parquet(st.path)

    def record(self, entries: Iterable[AuditEntry]) -> None:
        """Appends audit entries to the load log."""
        rows = [
            (
                self.run_id,
                e.layer,
                e.table_name,
                e.status,
                e.rows_written,
                e.started_at,
                e.finished_at,
                e.elapsed_seconds,
                e.error,
            )
            for e in entries
        ]
        if rows:
            log = self.spark.createDataFrame(rows, AUDIT_SCHEMA)
            log.coalesce(1).write.parquet(self._log_folder("load_log"))

    def load_log(self) -> DataFrame:
        """Every audit entry recorded under this root."""
        log = self.spark.read.option("recursiveFileLookup", "true").schema(AUDIT_SCHEMA)
        return log.parquet(f"{self.root}/_audit/load_log")

    def record_files(self, files: DataFrame) -> None:
        """Appends per-file audit rows (a DataFrame, written by the executors) to the file log."""
        files.withColumn("run_id", F.lit(self.run_id)).write.parquet(self._log_folder("file_log"))

    def file_log(self) -> DataFrame:
        """Every per-file audit row recorded under this root."""
        log = self.spark.read.option("recursiveFileLookup", "true")
        return log.parquet(f"{self.root}/_audit/file_log")

    def _log_folder(self, log: str) -> str:
        """A new folder per write: loads that end at the same time must not share temporary files."""
        return f"{self.root}/_audit/{log}/{self.run_id}-{uuid.uuid4().hex}"


def now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def run_concurrently(tasks: Sequence[Callable[[], object]], max_workers: int = 8) -> list:
    """Runs independent Spark actions from several threads; returns each result or its exception.

    Spark schedules jobs submitted from different threads side by side, so
    many small writes (check results, small tables) share the cluster instead
    of queueing one after another.
    """

    def guarded(task):
        try:
            return task()
        except Exception as exc:
            return exc

    if not tasks:
        return []
    with ThreadPoolExecutor(max_workers=max(1, min(max_workers, len(tasks)))) as pool:
        return list(pool.map(guarded, tasks))


def layer_entry(layer: str, entries: Sequence[AuditEntry]) -> AuditEntry:
    """A layer-level audit entry (table name ``*``) spanning the given table entries."""
    failed = [e for e in entries if e.status == "failed"]
    rows = sum(e.rows_written or 0 for e in entries)
    return AuditEntry(
        layer,
        "*",
        "failed" if failed else "published",
        rows,
        min(e.started_at for e in entries),
        max(e.finished_at for e in entries),
        f"{len(failed)} table(s) failed" if failed else None,
    )
