"""Families of data-quality checks.

Every check returns a DataFrame.  A *rule* passes when it returns no rows, a
*count* passes when its single value is 0, and a *profile* is for review.
The functions here are generic over column names; the warehouse's concrete
checks (``plans.silver_checks`` and ``plans.gold_checks``) are built from them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerhouse.functions import strip_spaces


def repeated_values(
    df: DataFrame, key: str, count_name: str = "duplicate_count", include_null: bool = True
) -> DataFrame:
    """Values of ``key`` held by more than one row, plus NULL if any row has it (when asked).

    Partial aggregation runs before the shuffle, so a hot value costs one row
    per input partition.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    flagged = F.col(count_name) > 1
    if include_null:
        flagged = flagged | F.col(key).isNull()
    else:
        flagged = flagged & F.col(key).isNotNull()
    return counts.where(flagged)


def most_frequent(df: DataFrame, key: str, count_name: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent values of ``key`` (NULL is a value), most frequent first."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return counts.orderBy(F.col(count_name).desc(), F.col(key).asc_nulls_last()).limit(n)


def untrimmed(checked: Sequence[str]) -> Column:
    """True where any ``checked`` column has leading or trailing spaces (NULL never flags)."""
    cond = None
    for c in checked:
        one = F.coalesce(F.col(c) != strip_spaces(c), F.lit(False))
        cond = one if cond is None else cond | one
    return cond


def value_counts(
    df: DataFrame, columns: Sequence[str], count_name: str, largest_first: bool = False
) -> DataFrame:
    """Rows per distinct combination of ``columns``, by value (NULL last) or largest first."""
    counts = df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name))
    if largest_first:
        order = [F.col(count_name).desc()] + [F.col(c).asc_nulls_last() for c in columns]
    else:
        order = [F.col(c).asc_nulls_last() for c in columns]
    return counts.orderBy(*order)


def first_missing(fields: Sequence[str], prefix: str = "Missing ") -> Column:
    """``'Missing <field>'`` for the first NULL field in ``fields``; NULL when none is missing."""
    out = None
    for f in fields:
        out = (F.when if out is None else out.when)(F.col(f).isNull(), F.lit(prefix + f))
    return out


def any_null(fields: Sequence[str]) -> Column:
    """True where any of ``fields`` is NULL."""
    cond = None
    for f in fields:
        cond = F.col(f).isNull() if cond is None else cond | F.col(f).isNull()
    return cond


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (0 on empty input)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


@dataclass(frozen=True)
class RowRule:
    """A rule that flags single rows: a condition and the named columns it reports.

    Rules evaluated together on one table must give the same expression to a
    shared output name.
    """

    name: str
    flag: Column
    columns: tuple[tuple[str, Column], ...]

    @property
    def output_names(self) -> list[str]:
        return [name for name, _ in self.columns]


def outputs(*columns: str | tuple[str, Column]) -> tuple[tuple[str, Column], ...]:
    """Rule output columns: plain names pass through, ``(name, expression)`` pairs are computed."""
    return tuple((c, F.col(c)) if isinstance(c, str) else c for c in columns)


def rule_rows(df: DataFrame, rule: RowRule) -> DataFrame:
    """The rows of ``df`` that ``rule`` flags, with its columns."""
    return df.where(F.coalesce(rule.flag, F.lit(False))).select(
        *[expr.alias(name) for name, expr in rule.columns]
    )


def flag_column(rule: RowRule) -> str:
    return f"_violates_{rule.name}"


def flagged_rows(df: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """One pass over ``df`` for several row rules.

    Keeps every row that violates at least one rule, with the union of the
    rules' columns and one boolean column per rule (:func:`flag_column`).  A
    rule's rows are then ``flagged.where(flag).select(rule.output_names)``.
    """
    named: dict[str, Column] = {}
    for rule in rules:
        for name, expr in rule.columns:
            named.setdefault(name, expr)
    flags = [F.coalesce(r.flag, F.lit(False)) for r in rules]
    any_flag = flags[0]
    for f in flags[1:]:
        any_flag = any_flag | f
    return df.where(any_flag).select(
        *[expr.alias(name) for name, expr in named.items()],
        *[f.alias(flag_column(r)) for f, r in zip(flags, rules)],
    )


def rule_counts(flagged: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """One row with each rule's number of flagged rows, named after the rule."""
    return flagged.agg(*[F.count_if(F.col(flag_column(r))).alias(r.name) for r in rules])
