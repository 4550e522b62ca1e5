"""Resharding of a stored table to new shard capacities with the fewest bytes moved.

Every file of the table is one old shard; sorted by name, file *i* is the old content of
shard *i*.  Which bytes go where is a minimum-cost flow from old shard sizes to new
capacities, where a byte costs nothing on its own shard and one elsewhere.  The flow is
cut into blocks, consecutive rows of a file that go to one shard.  Only files that
lose rows are written again; the others stay in place as part of their shard.

The driver holds one number per file and one entry per block (at most files plus shards),
never rows.  Texts are read where they lie and written straight to their shard without a
shuffle, as a block is consecutive in its file.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerhouse.session import checkpoint_dir, materialize

ROW_OVERHEAD = 16
ROWS_PER_GROUP = 4096


@dataclass(frozen=True)
class Block:
    """Bytes ``start`` to ``end`` of old shard ``source`` that go to new shard ``target``."""

    source: int
    target: int
    start: int
    end: int


def cheapest_transfers(sizes: Sequence[int], capacities: Sequence[int]) -> list[Block]:
    """The minimum-cost flow from old shards of ``sizes`` bytes to new shards of ``capacities`` bytes.

    Staying costs 0 a byte and moving costs 1, whatever the two shards, so the cost is the
    number of bytes that leave.  At most ``min(size, capacity)`` can stay on each shard; the flow
    fills these free arcs first, and all that is left has the same cost on any arc.  It is
    sent in shard order, which gives the fewest blocks.  Capacities must hold all bytes.
    """
    if sum(capacities) < sum(sizes):
        raise ValueError("the new shards cannot hold all bytes")
    blocks: list[Block] = []
    room = list(capacities)
    surplus: list[tuple[int, int, int]] = []
    for i, size in enumerate(sizes):
        stays = min(size, room[i]) if i < len(room) else 0
        if stays:
            blocks.append(Block(i, i, 0, stays))
            room[i] -= stays
        if size > stays:
            surplus.append((i, stays, size))
    target = 0
    for source, start, end in surplus:
        while start < end:
            while not room[target]:
                target += 1
            sent = min(end - start, room[target])
            blocks.append(Block(source, target, start, start + sent))
            room[target] -= sent
            start += sent
    return blocks


def even_capacities(total: int, shards: int) -> list[int]:
    """``total`` bytes over ``shards`` shards, at most one byte apart."""
    return [total * (i + 1) // shards - total * i // shards for i in range(shards)]


def plan_blocks(rows: DataFrame, shards: int) -> DataFrame:
    """Row ranges per file and shard: ``_file``, ``_first``, ``_last``, ``_rows``, ``_bytes``, ``_shard``, ``_slot``.

    ``rows`` has ``_file``, ``_index`` (position in the file) and ``_size``.  A row goes where the
    middle of its bytes goes.  ``_slot`` is the place of the block's first row in its shard.
    """
    spark = rows.sparkSession
    rows = materialize(rows.withColumn("_group", F.expr(f"_index div {ROWS_PER_GROUP}")))
    groups = rows.groupBy("_file", "_group").agg(F.sum("_size").alias("_bytes"))
    # One row per file: the driver already holds the list of files to plan a scan.
    files = groups.groupBy("_file").agg(F.sum("_bytes").alias("bytes")).orderBy("_file").collect()
    sizes = [r.bytes for r in files]
    blocks = cheapest_transfers(sizes, even_capacities(sum(sizes), shards))
    flow = spark.createDataFrame(
        [(files[b.source]._file, b.target, b.start, b.end) for b in blocks],
        "_file string, _shard int, _from bigint, _to bigint",
    )
    before = "sum({}) over (partition by _file{} order by {} rows between unbounded preceding and 1 preceding)"
    groups = groups.select(
        "_file", "_group", F.expr(f"coalesce({before.format('_bytes', '', '_group')}, 0)").alias("_base")
    )
    offset = F.expr(f"coalesce({before.format('_size', ', _group', '_index')}, 0)")
    middle = F.expr("_base + _within + _size div 2")
    placed = (
        rows.withColumn("_within", offset)
        .join(groups, ["_file", "_group"])
        .withColumn("_middle", middle)
        .join(F.broadcast(flow), "_file")
        .where("_middle >= _from and _middle < _to")
    )
    cuts = (
        placed.groupBy("_file", "_shard")
        .agg(
            F.min("_index").alias("_first"),
            F.max("_index").alias("_last"),
            F.count(F.lit(1)).alias("_rows"),
            F.sum("_size").alias("_bytes"),
        )
        .withColumn("_slot", F.expr(f"coalesce({before.format('_rows', '', '_file').replace('_file order', '_shard order')}, 0)"))
    )
    return spark.createDataFrame(cuts.collect(), cuts.schema)


def reshard(spark: SparkSession, path: str, shards: int, text_column: str = "text") -> DataFrame:
    """Puts the Parquet table at ``path`` into ``shards`` shards of nearly equal bytes.

    A row counts as the UTF-8 bytes of its text (NULL: none) plus 16.  Returns all rows with their
    columns, ``shard`` and ``slot`` (0, 1, ... in each shard), read from the new files and from those
    old files that lose nothing.  The new files are written below the session's checkpoint
    folder, one subfolder per shard.  Columns of the table that are called ``shard`` or ``slot``
    give way.  Rows that repeat are rows of their own; an empty table gives an empty result.
    """
    stored = spark.read.parquet(path).drop("shard", "slot")
    # Columns go by number until the result, as the table may use any of the names below.
    numbered = [f"c{at}" for at in range(len(stored.columns))]
    table = stored.select(
        *[F.col(f"`{name}`").alias(number) for name, number in zip(stored.columns, numbered, strict=True)],
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_index"),
    )
    text = numbered[stored.columns.index(text_column)]
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + ROW_OVERHEAD
    cuts = plan_blocks(table.select("_file", "_index", size.alias("_size")), shards)
    ranges = F.broadcast(cuts.select("_file", "_first", "_last", "_shard", "_slot"))
    placed = (
        table.join(ranges, "_file")
        .where("_index between _first and _last")
        .select("_file", *numbered, F.expr("_slot + _index - _first").alias("slot"), F.col("_shard").alias("shard"))
    )

    def named(rows: DataFrame) -> DataFrame:
        return rows.drop("_file").toDF(*stored.columns, "slot", "shard")

    whole = [r._file for r in cuts.groupBy("_file").agg(F.count(F.lit(1)).alias("n")).where("n = 1").collect()]
    target = f"{checkpoint_dir(spark)}/shards-{uuid.uuid4().hex}"
    moved = placed.where(~F.col("_file").isin(whole)) if whole else placed
    named(moved).write.partitionBy("shard").parquet(target)
    written = spark.read.schema(named(placed).schema).parquet(target)
    return written.unionByName(named(placed.where(F.col("_file").isin(whole)))) if whole else written
