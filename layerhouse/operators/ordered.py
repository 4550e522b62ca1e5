"""``lead`` within groups, without sending a hot group to one task.

A window ``lead(value) over (partition by keys order by ...)`` sorts each group
in one task.  When a group may be too large for that, :func:`lead_within`
range-partitions the rows on (keys, order, row hash), so a hot group spreads
over several partitions, and numbers them with ``monotonically_increasing_id``
(partition index in the upper bits).  Within each (group, partition) chunk
the next value comes from a window over that chunk; the last row of a chunk
takes the first value of the group's next chunk, found from one row per
chunk.  The numbered rows are checkpointed so every step sees the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerhouse.session import materialize, shuffle_partitions

_POSITION_BITS = 33


def lead_within(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    value: str,
    out: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Adds ``out``: ``value`` of the next row of the same ``keys`` group in ``order_by`` order.

    NULL for the last row of a group.  Rows equal on ``order_by`` are ordered
    by a row hash, i.e. in no particular order.
    """
    n = num_partitions or shuffle_partitions(df.sparkSession)
    spread = F.xxhash64(*[F.col(c) for c in df.columns]).asc()
    key_cols = [F.col(k).asc_nulls_last() for k in keys]
    numbered = materialize(
        df.repartitionByRange(n, *key_cols, *order_by, spread)
        .sortWithinPartitions(*key_cols, *order_by, spread)
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    chunk = F.shiftright(F.col("_pos"), _POSITION_BITS)
    with_chunk = numbered.withColumn("_chunk", chunk)
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy("_pos")
    local = with_chunk.select(
        "*",
        F.lead(F.col(value)).over(in_chunk).alias("_local_next"),
        F.lead(F.col("_pos")).over(in_chunk).isNull().alias("_chunk_last"),
    )
    firsts = with_chunk.groupBy(*keys, "_chunk").agg(F.min_by(F.col(value), F.col("_pos")).alias("_first"))
    next_first = firsts.select(
        *keys,
        "_chunk",
        F.lead("_first").over(Window.partitionBy(*keys).orderBy("_chunk")).alias("_next_chunk_first"),
        F.lead("_chunk").over(Window.partitionBy(*keys).orderBy("_chunk")).isNotNull().alias("_has_next"),
    )
    cond = local["_chunk"] == next_first["_chunk"]
    for k in keys:
        cond = cond & local[k].eqNullSafe(next_first[k])
    joined = local.join(next_first, cond, "left")
    result = F.when(F.col("_chunk_last") & F.col("_has_next"), F.col("_next_chunk_first")).otherwise(
        F.col("_local_next")
    )
    return joined.select(*[local[c] for c in df.columns], result.alias(out))


# A group smaller than this is sorted by one task without trouble, however it compares to the rest.
HOT_GROUP_MIN_ROWS = 1_000_000


def has_hot_key(
    df: DataFrame,
    keys: Sequence[str],
    num_partitions: int | None = None,
    min_rows: int = HOT_GROUP_MIN_ROWS,
) -> bool:
    """Whether some ``keys`` group (NULL included) is too big for one task.

    Too big means more than one partition's share of the rows and more than
    ``min_rows`` rows.  One exact aggregation (partial before its shuffle)
    returns a single row: the largest group and the total.  Meant for
    dimension-sized inputs; for a fact,
    :func:`layerhouse.operators.lookup.hot_keys` avoids shuffling every
    distinct key.
    """
    n = num_partitions or shuffle_partitions(df.sparkSession)
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    largest, total = sizes.agg(F.max("_n"), F.sum("_n")).first()
    return bool(total) and largest > max(total / n, min_rows)


def rank_within(
    df: DataFrame, keys: Sequence[str], value: str, out: str, num_partitions: int | None = None
) -> DataFrame:
    """Adds ``out``: 1 plus the number of rows of the same ``keys`` group with a higher ``value``.

    This is ``rank() over (partition by keys order by value desc)`` (NULL
    values last) computed without one task per group: rows are counted per
    (group, value), those counts are range-partitioned on (group, value
    descending) and summed cumulatively per (group, partition) chunk, and each
    chunk adds the totals of the group's earlier chunks (one row per chunk).
    The result is joined back on (group, value).
    """
    n = num_partitions or shuffle_partitions(df.sparkSession)
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    key_cols = [F.col(k).asc_nulls_last() for k in keys]
    order = F.col(value).desc_nulls_last()
    numbered = materialize(
        counts.repartitionByRange(n, *key_cols, order)
        .sortWithinPartitions(*key_cols, order)
        .withColumn("_pos", F.monotonically_increasing_id())
    ).withColumn("_chunk", F.shiftright(F.col("_pos"), _POSITION_BITS))
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy("_pos").rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = numbered.withColumn("_before", F.coalesce(F.sum("_n").over(in_chunk), F.lit(0)))
    chunk_totals = numbered.groupBy(*keys, "_chunk").agg(F.sum("_n").alias("_chunk_rows"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunk_totals.select(
        *keys, "_chunk", F.coalesce(F.sum("_chunk_rows").over(earlier), F.lit(0)).alias("_offset")
    )
    cond = local["_chunk"] == offsets["_chunk"]
    for k in keys:
        cond = cond & local[k].eqNullSafe(offsets[k])
    ranks = local.join(offsets, cond, "inner").select(
        *[local[k] for k in keys],
        local[value],
        (offsets["_offset"] + local["_before"] + 1).cast("int").alias(out),
    )
    match = None
    for c in [*keys, value]:
        one = df[c].eqNullSafe(ranks[c])
        match = one if match is None else match & one
    return df.join(ranks, match, "inner").select(*[df[c] for c in df.columns], ranks[out])
