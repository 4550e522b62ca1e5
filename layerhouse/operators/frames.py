"""DataFrame-level forms of the column rules, for use outside the sales warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.functions import split_category_id, split_product_number, strip_spaces
from layerhouse.operators.history import derive_validity_end


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with leading and trailing spaces stripped from ``columns`` (tabs and CR stay)."""
    wanted = set(columns)
    return df.select(*[strip_spaces(c).alias(c) if c in wanted else F.col(c) for c in df.columns])


def split_composite_key(
    df: DataFrame, key: str, prefix_name: str, rest_name: str, width: int = 5
) -> DataFrame:
    """Adds the ``width``-character prefix of ``key`` (``-`` as ``_``) and the part after it.

    The part after the prefix starts two characters later, past the separator.
    """
    return df.select(
        "*",
        split_category_id(key, width).alias(prefix_name),
        split_product_number(key, width + 2).alias(rest_name),
    )


def derive_validity(
    df: DataFrame, keys: Sequence[str], start: str, end: str, tiebreak: Sequence[str] = ()
) -> DataFrame:
    """Adds ``end``: the day before the next version's ``start`` per ``keys``, NULL for the last."""
    return df.select("*", derive_validity_end(keys, start, tiebreak).alias(end))
