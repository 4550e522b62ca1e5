"""Helpers for tables of whole texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Letters outside A-Z that have a lower-case form, and code points this Java version does not know yet.
_OTHER_CAPITAL = r"[\p{IsUppercase}\p{Lt}\p{Cn}&&[^A-Z]]"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character left as it is.

    ``lower`` would also change accented capitals, so a text that has any is cut
    around them and only the parts between are lower-cased.
    """
    parts = F.regexp_extract_all(text, F.lit(f"{_OTHER_CAPITAL}+|[^{_OTHER_CAPITAL}]+"), F.lit(0))
    joined = F.array_join(
        F.transform(parts, lambda s: F.when(s.rlike(_OTHER_CAPITAL), s).otherwise(F.lower(s))), ""
    )
    return F.when(text.rlike(_OTHER_CAPITAL), joined).otherwise(F.lower(text))


def without_ids(docs: DataFrame, ids: DataFrame, id_column: str) -> DataFrame:
    """``docs`` without the rows whose id is in ``ids`` (one column); rows with a NULL id stay."""
    return docs.join(ids.toDF(id_column), id_column, "left_anti")
