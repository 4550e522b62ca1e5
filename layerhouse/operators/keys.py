"""Dense surrogate keys 1..N in a global sort order, without a single-partition window.

``row_number() over (order by ...)`` moves every row into one task.  Instead the
rows are range-partitioned on the sort order, sorted within each partition and
numbered with ``monotonically_increasing_id`` (partition index in the upper
bits, position in the partition in the lower 33 bits).  The numbered rows are
checkpointed so the partition counts and the final keys see the same rows; the
per-partition counts (one row per partition, so their size is bounded by the
partition count) give each partition its offset.  A hash of the whole row is
added to the range key, so a hot sort value is still spread over several
partitions; the order among rows equal on the sort columns is left open.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerhouse.session import materialize, shuffle_partitions

_POSITION_BITS = 33


@dataclass(frozen=True)
class KeyedFrame:
    """A DataFrame with a dense key column and its exact row count."""

    df: DataFrame
    rows: int


def add_surrogate_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column],
    num_partitions: int | None = None,
) -> KeyedFrame:
    """Adds ``key`` = 1..N following ``order_by`` (sort-order columns, e.g. ``asc_nulls_last``).

    The key is the first column of the result.  The result is checkpointed, so
    it is cheap to reuse and its row count is known.
    """
    spark = df.sparkSession
    n = num_partitions or shuffle_partitions(spark)
    spread = F.xxhash64(*[F.col(c) for c in df.columns]).asc()
    numbered = materialize(
        df.repartitionByRange(n, *order_by, spread)
        .sortWithinPartitions(*order_by, spread)
        .withColumn("_row_id", F.monotonically_increasing_id())
    )
    part = F.shiftright(F.col("_row_id"), _POSITION_BITS)
    counts = dict(
        numbered.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    top = max(counts, default=-1)
    sizes = [counts.get(i, 0) for i in range(top + 1)]
    offsets = [0, *accumulate(sizes)][:-1] if sizes else []
    total = sum(sizes)
    if offsets:
        offset = F.element_at(F.array(*[F.lit(o) for o in offsets]), (part + 1).cast("int"))
    else:
        offset = F.lit(0)
    position = F.col("_row_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    keyed = numbered.select(
        (offset + position + 1).cast("bigint").alias(key),
        *[F.col(c) for c in df.columns],
    )
    return KeyedFrame(keyed, total)
