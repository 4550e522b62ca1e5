"""Cleansing expressions.

Every function takes and returns ``Column`` objects and compiles to built-in
Catalyst expressions, so they stay inside whole-stage code generation.  Where a
rule reads several raw columns (the sales repairs), callers must evaluate all
outputs in one ``select`` over the raw row: a repaired value must never feed
another repair.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

UNKNOWN = "n/a"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: ColumnOrName) -> Column:
    """Removes leading and trailing spaces (U+0020) only; tabs and CR stay."""
    return F.trim(_col(c))


def decode_codes(c: ColumnOrName, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Trims and upper-cases a code, then looks it up; anything else (NULL too) is ``default``."""
    key = F.upper(strip_spaces(c))
    out = None
    for code, label in mapping.items():
        out = (F.when if out is None else out.when)(key == F.lit(code), F.lit(label))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def merge_synonyms(
    c: ColumnOrName, groups: Mapping[str, Sequence[str]], default: str = UNKNOWN
) -> Column:
    """Like :func:`decode_codes`, with several accepted spellings per label."""
    key = F.upper(strip_spaces(c))
    out = None
    for label, spellings in groups.items():
        out = (F.when if out is None else out.when)(key.isin(list(spellings)), F.lit(label))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def normalize_open_domain(
    c: ColumnOrName, aliases: Mapping[str, Sequence[str]], blank: str = UNKNOWN
) -> Column:
    """Maps trimmed aliases to names, case-sensitively; other values pass through trimmed.

    NULL and blank values become ``blank``.
    """
    raw = _col(c)
    t = strip_spaces(raw)
    out = F.when(raw.isNull() | (t == F.lit("")), F.lit(blank))
    for name, spellings in aliases.items():
        out = out.when(t.isin(list(spellings)), F.lit(name))
    return out.otherwise(t)


def split_category_id(key: ColumnOrName, width: int = 5) -> Column:
    """Characters 1..width of a composite product key, with ``-`` turned into ``_``."""
    return F.replace(F.substring(_col(key), 1, width), F.lit("-"), F.lit("_"))


def split_product_number(key: ColumnOrName, start: int = 7) -> Column:
    """The product key from character ``start`` to the end; empty when shorter."""
    return F.substring(_col(key), start, 2147483647)


def fill_default(c: ColumnOrName, value) -> Column:
    """NULL becomes ``value``; everything else, negatives included, is kept."""
    return F.coalesce(_col(c), F.lit(value))


def int_div(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Integer division truncating toward zero (SQL ``div``); NULL when ``b`` is 0 or NULL."""
    return F.call_function("div", _col(a), F.nullif(_col(b), F.lit(0)))


def repair_amount(amount: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """Line amount: ``qty * |price|`` when the raw amount is NULL, not positive or inconsistent.

    A comparison with a NULL operand is unknown and keeps the raw amount.
    """
    s, q, p = _col(amount), _col(qty), _col(price)
    expected = q * F.abs(p)
    return F.when(s.isNull() | (s <= 0) | (s != expected), expected).otherwise(s).cast("int")


def repair_unit_price(amount: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """Unit price: kept when positive, else the *raw* amount divided by quantity, truncated."""
    s, q, p = _col(amount), _col(qty), _col(price)
    return F.when(p.isNull() | (p <= 0), int_div(s, q)).otherwise(p).cast("int")


def strip_prefix(c: ColumnOrName, prefix: str) -> Column:
    """Removes one leading, case-sensitive ``prefix``."""
    x = _col(c)
    return F.when(x.startswith(prefix), F.substring(x, len(prefix) + 1, 2147483647)).otherwise(x)


def null_future_dates(c: ColumnOrName, as_of: date | str) -> Column:
    """Dates after ``as_of`` become NULL; old dates are kept."""
    x = _col(c)
    return F.when(x > F.lit(as_of).cast("date"), F.lit(None)).otherwise(x)


def remove_separator(c: ColumnOrName, sep: str = "-") -> Column:
    """Deletes every occurrence of ``sep``."""
    return F.replace(_col(c), F.lit(sep), F.lit(""))


def prefer_source(master: ColumnOrName, fallback: ColumnOrName, unknown: str = UNKNOWN) -> Column:
    """The master value unless it is ``unknown`` or NULL, then the fallback, then ``unknown``."""
    return F.coalesce(F.nullif(_col(master), F.lit(unknown)), _col(fallback), F.lit(unknown))
