"""Exact decimal results for aggregates over whole numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_mean(total: Column, count: Column, places: int) -> Column:
    """``total / count`` rounded half away from zero to ``places`` decimals, exactly.

    ``total`` is an integral sum and ``count`` the number of values summed.
    The quotient is formed with integer arithmetic on ``decimal(38,0)``, so
    there is no intermediate rounding (as an ``avg`` over a fixed-scale decimal
    would do).  NULL when ``count`` is 0.
    """
    scale = 10**places
    t = total.cast("decimal(38,0)")
    c = count.cast("decimal(38,0)")
    doubled = F.abs(t) * F.lit(2 * scale) + c
    quotient = F.call_function("div", doubled, F.nullif(c, F.lit(0)) * F.lit(2))
    signed = F.when(t < 0, -quotient).otherwise(quotient).cast("decimal(38,0)")
    return (signed / F.lit(scale)).cast(f"decimal(38,{places})")


def as_money(c: Column) -> Column:
    """A whole-number value as ``decimal(38,2)``."""
    return c.cast("decimal(38,2)")
