"""Find the range that a value falls into."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def range_number(value: Column, starts: Sequence, kind: str) -> Column:
    """How many of the ascending ``starts`` are at or below ``value``; 0 for NULL.

    ``kind`` is their Spark type.  The search halves the list at each step, so thousands of ranges cost a dozen
    comparisons a row and no join.
    """
    if not starts:
        return F.lit(0)
    bounds = F.from_json(F.lit(json.dumps([str(s) for s in starts])), "array<string>").cast(f"array<{kind}>")
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(len(starts).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda found, step: F.when(F.get(bounds, found + step - 1) <= value, found + step).otherwise(found),
    )
