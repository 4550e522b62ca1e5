"""Validity ranges of versioned rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def derive_validity_end(
    partition_by: Sequence[str], start: str, tiebreak: Sequence[str] = ()
) -> Column:
    """The day before the next version's start within ``partition_by``; NULL for the last one.

    Versions are ordered by ``start`` ascending with NULL last, then by
    ``tiebreak``.  The returned column is meant for a ``select`` over the raw
    row, so it partitions by the raw key even when the same select renames or
    rewrites that key.
    """
    order = [F.col(start).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tiebreak]
    w = Window.partitionBy(*partition_by).orderBy(*order)
    return F.date_sub(F.lead(F.col(start)).over(w), 1)


def current_rows(df: DataFrame, end: str) -> DataFrame:
    """Versions whose validity end is NULL, i.e. the current ones."""
    return df.where(F.col(end).isNull())
