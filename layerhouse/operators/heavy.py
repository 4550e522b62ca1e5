"""Heavy hitters: keys that hold at least a given share of all rows.

Candidates come from Spark's one-pass frequent-items sketch
(``DataFrame.stat.freqItems``, Karp-Schenker-Papadimitriou), which keeps at
most ``1 / support`` counters per partition and returns every key above the
support, possibly with false positives.  The candidates (at most
``1 / support`` of them, so a bounded broadcast) are then counted exactly in a
semi-joined aggregation, so the reported counts are exact and no false
positive survives the share threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(
    df: DataFrame, key: str, min_share: float = 0.01, count_name: str = "line_count"
) -> DataFrame:
    """Keys with at least ``min_share`` of all rows (NULL keys ignored), largest first.

    Returns ``key``, ``count_name`` and ``share`` (count / all rows, NULL keys
    included in the total).
    """
    total = df.count()
    support = min_share / 2
    keyed = df.where(F.col(key).isNotNull())
    sketch = keyed.stat.freqItems([key], support)
    candidates = sketch.select(F.explode(F.col(f"{key}_freqItems")).alias(key))
    counted = (
        keyed.join(F.broadcast(candidates), key, "left_semi")
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_name))
    )
    threshold = min_share * total
    return (
        counted.where(F.col(count_name) >= F.lit(threshold))
        .select(
            key,
            F.col(count_name).cast("bigint").alias(count_name),
            (F.col(count_name) / F.lit(float(total) if total else None)).cast("double").alias("share"),
        )
        .orderBy(F.col(count_name).desc(), F.col(key).asc())
    )
