"""Merge changed rows into a published table, rewriting only the files they belong to.

A table kept in key order consists of files whose key ranges do not overlap; the version list names each
file's smallest key.  A changed key therefore belongs to exactly one file, which is found without reading
the table.  The other files pass into the next version as they are.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerhouse.operators.ranges import range_number
from layerhouse.plans.warehouse import FILE_ROWS, StagedTable, TableVersion, Warehouse

#: Column of a table of changes that tells whether the row with this key goes.
DELETED = "_deleted"


class KeyedTable:
    """One version of ``layer.table``, which has at most one row per value of ``key`` (NULL is a value)."""

    def __init__(self, wh: Warehouse, layer: str, table: str, key: str, version: TableVersion | None = None) -> None:
        self.wh, self.layer, self.table, self.key = wh, layer, table, key
        self.version = version or wh.version(layer, table)
        files = self.version.files
        if not files:
            raise ValueError(f"{layer}.{table} is not published")
        self.schema = files[0].schema
        self.kind = self.schema[key].dataType.simpleString()
        # Without key ranges for all files, the whole table counts as one range.
        ordered = all(st.low is not None for st in files)
        lows = [json.loads(st.low) if ordered else None for st in files]
        in_order = sorted(zip(lows, files, strict=True), key=lambda f: (f[0] is not None, f[0]) if ordered else 0)
        self.ranges = [[st] for _, st in in_order] if ordered else [files]
        self.starts = [low for low, _ in in_order[1:]] if ordered else []

    def range_of(self, key: Column) -> Column:
        """The number of the range that ``key`` belongs to."""
        return range_number(key, self.starts, self.kind)

    def read(self, numbers: set[int]) -> DataFrame:
        """The rows of some ranges, from their files only."""
        files = [st for number in sorted(numbers) for st in self.ranges[number]]
        return self.wh.read_files(files) if files else self.wh.spark.createDataFrame([], self.schema)

    def ranges_with(self, keys: DataFrame) -> dict[int, int]:
        """How many rows of ``keys`` fall into each range that has any."""
        found = keys.groupBy(self.range_of(F.col(self.key)).alias("range")).agg(F.count(F.lit(1)).alias("rows"))
        return {r["range"]: r["rows"] for r in found.collect()}

    def merge(self, changes: DataFrame, file_rows: int = FILE_ROWS) -> list[StagedTable]:
        """The files of the next version, to be published by the caller; those without changed keys are the old ones.

        ``changes`` has the table's columns and ``_deleted``, and one row per changed key.  It is read
        several times, so it should be stored.  Files grow to about ``file_rows`` rows and then split.
        """
        changed = self.ranges_with(changes)
        if not changed:
            return self.version.files
        key = F.col(self.key)
        new_keys = changes.select(key.alias("_changed"))
        old = self.read(set(changed))
        rows = old.join(new_keys, key.eqNullSafe(F.col("_changed")), "left_anti").unionByName(
            changes.where(~F.col(DELETED)).drop(DELETED)
        )
        size = sum(changed.values()) + sum(st.rows for number in changed for st in self.ranges[number])
        written = self._write(rows.withColumn("_range", self.range_of(key)), -(-size // file_rows))
        kept = [st for number, files in enumerate(self.ranges) if number not in changed for st in files]
        return [*kept, *written] or [self.wh.stage(rows.limit(0), self.layer, self.table, uuid.uuid4().hex)]

    def _write(self, rows: DataFrame, count: int) -> list[StagedTable]:
        """Writes rows in key order into files that do not reach across ranges, and finds each file's smallest key."""
        order = [F.col("_range"), F.asc_nulls_first(self.key)]
        ordered = rows.repartitionByRange(count, *order).sortWithinPartitions(*order)
        part = f"merge-{uuid.uuid4().hex}"
        folder = self.wh.stage(ordered, self.layer, self.table, part, partition_by="_range")
        files = (
            self.wh.spark.read.schema(self.schema)
            .parquet(folder.path)
            .groupBy(F.col("_metadata.file_path").alias("path"))
            .agg(F.count(F.lit(1)).alias("rows"), F.min(self.key).alias("low"), F.count_if(F.col(self.key).isNull()).alias("nulls"))
        )
        return [
            replace(
                folder,
                path=folder.path + unquote(r.path).rpartition(part)[2],
                rows=r.rows,
                low=json.dumps(None if r.nulls else r.low, default=str),
            )
            for r in files.collect()
        ]


def with_increment(files: list[StagedTable], version: TableVersion, increment: str) -> list[StagedTable]:
    """``files`` marked as holding all increments of ``version`` and one more."""
    first, *rest = (replace(st, contains=()) for st in files)
    return [replace(first, contains=tuple(sorted(version.increments | {increment}))), *rest]
