"""Keep the newest row per business key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys: Sequence[str], newest_by: str) -> DataFrame:
    """One row per key: the one with the latest ``newest_by``, a NULL value counting as newest.

    NULL keys form one group, so one such row survives.  Ties on ``newest_by``
    are broken on the remaining columns (ascending, NULL last) so the result is
    repeatable.  Catalyst turns ``row_number() == 1`` into a group limit that
    runs before the shuffle as well, so a hot key is cut to one row per input
    partition before it is exchanged.
    """
    rest = [c for c in df.columns if c not in keys and c != newest_by]
    order = [F.col(newest_by).desc_nulls_first()] + [F.col(c).asc_nulls_last() for c in rest]
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("_latest_rank", F.row_number().over(w))
        .where(F.col("_latest_rank") == 1)
        .drop("_latest_rank")
    )
