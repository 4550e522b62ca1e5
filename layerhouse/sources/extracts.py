"""Delivered CSV extracts, stored one row per physical line, to typed bronze rows.

Input rows are ``(file_path, delivered_at, line_no, line)``; a *delivery* is
one ``(file_path, delivered_at)`` and its target table follows from the file
name.  Line 1 is a header and is skipped unread.  A data line is *good* when it
is one CSV record (comma separated, ``"`` quotes and escapes) with exactly as
many fields as the target has columns, and every field converts:

* an unquoted empty field is NULL, a quoted empty field the empty string;
* an integer field, trimmed of spaces, is an optional ``-`` and digits within
  the column's range;
* a date field is a real calendar date written ``YYYY-MM-DD`` or ``YYYYMMDD``;
* a string field always converts and keeps its spaces.

Everything is expressed with built-in column functions (regular-expression
split, ``try_cast``), so parsing runs inside generated code on the executors.
A delivery with any bad line is invalid as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerhouse.schemas import BRONZE_COLUMNS, EXTRACT_FILES

# One well-formed field: quoted with doubled inner quotes, or unquoted without quotes.  Possessive
# repetition keeps the match from recursing, whatever the field's length.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_INTEGER = r"^-?[0-9]+\z"
_DASHED_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_COMPACT_DATE = r"^[0-9]{8}\z"


def target_table(file_path: Column) -> Column:
    """The bronze table a file loads, from the file name; NULL for unknown files."""
    name = F.regexp_extract(file_path, "([^/]+)$", 1)
    out = None
    for file_name, table in EXTRACT_FILES.items():
        out = (F.when if out is None else out.when)(name == F.lit(file_name), F.lit(table))
    return out


def fields(line: Column) -> Column:
    """The raw (still quoted) fields of a CSV line, as an array; NULL if a field is malformed."""
    led = F.concat(F.lit(","), line)
    found = F.regexp_extract_all(led, F.lit(f",({_FIELD})"), F.lit(1))
    return F.when(led.rlike(rf"^(?:,{_FIELD})*+\z"), found)


def _is_quoted(raw: Column) -> Column:
    return raw.startswith('"')


def field_value(raw: Column) -> Column:
    """The value of one raw field: unquoted, ``""`` unescaped; an unquoted empty field is NULL."""
    inner = raw.substr(F.lit(2), F.length(raw) - F.lit(2))
    return (
        F.when(_is_quoted(raw), F.regexp_replace(inner, '""', '"'))
        .when(raw == F.lit(""), F.lit(None).cast("string"))
        .otherwise(raw)
    )


def _date_text(value: Column) -> Column:
    compact = F.concat_ws(
        "-", F.substring(value, 1, 4), F.substring(value, 5, 2), F.substring(value, 7, 2)
    )
    return (
        F.when(value.rlike(_DASHED_DATE), value)
        .when(value.rlike(_COMPACT_DATE), compact)
    )


def typed_value(raw: Column, kind: str) -> Column:
    """The typed value of one raw field (NULL where it does not convert)."""
    value = field_value(raw)
    if kind in ("int", "bigint"):
        text = F.trim(value)
        return F.when(text.rlike(_INTEGER), text.try_cast(kind)).cast(kind)
    if kind == "date":
        return _date_text(value).try_cast("date")
    return value


def field_ok(raw: Column, kind: Column) -> Column:
    """Whether one raw field converts to ``kind`` (NULL counts as converting).

    ``kind`` is a string column (``int``, ``bigint``, ``date`` or ``string``),
    so one compact expression serves every column of every target table.
    """
    value = field_value(raw)
    return (
        F.when(kind == F.lit("string"), F.lit(True))
        .when(value.isNull(), F.lit(True))
        .when(kind == F.lit("date"), typed_value(raw, "date").isNotNull())
        .when(kind == F.lit("int"), typed_value(raw, "int").isNotNull())
        .otherwise(typed_value(raw, "bigint").isNotNull())
    )


def column_kinds(target: Column) -> Column:
    """The column types of the target table, in file order, as an array; NULL for unknown targets."""
    out = None
    for table, columns in BRONZE_COLUMNS.items():
        kinds = F.array(*[F.lit(kind) for _, kind in columns])
        out = (F.when if out is None else out.when)(target == F.lit(table), kinds)
    return out


def line_ok(parts: Column, target: Column) -> Column:
    """Whether split fields are a good record of their target table (never NULL).

    The field count must match exactly; then every (field, kind) pair must
    pass :func:`field_ok`.
    """
    kinds = column_kinds(target)
    checks = F.zip_with(parts, kinds, field_ok)
    ok = (F.size(parts) == F.size(kinds)) & F.forall(checks, lambda x: x)
    return F.coalesce(ok, F.lit(False))


def classified_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``target_table``, ``is_data`` (after the header) and ``bad``.

    The line is split once into a column that the per-field checks share;
    header lines are never split or checked.
    """
    split = lines.select(
        "*",
        target_table(F.col("file_path")).alias("target_table"),
        (F.col("line_no") > 1).alias("is_data"),
        F.when(F.col("line_no") > 1, fields(F.col("line"))).alias("_fields"),
    )
    bad = F.when(F.col("is_data"), ~line_ok(F.col("_fields"), F.col("target_table"))).otherwise(
        F.lit(False)
    )
    return split.withColumn("bad", bad).drop("_fields")


def delivery_stats(lines: DataFrame) -> DataFrame:
    """Per delivery: all lines, data lines, bad lines, first bad line and the line-number range.

    One aggregation over all lines, partial before the shuffle, so a very
    large delivery costs one row per input partition.
    """
    return classified_lines(lines).groupBy("file_path", "delivered_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("is_data")).alias("data_lines"),
        F.count_if(F.col("bad")).alias("bad_lines"),
        F.min(F.when(F.col("bad"), F.col("line_no"))).alias("first_bad_line"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )


def validate_deliveries(lines: DataFrame) -> DataFrame:
    """One row per delivery: data and bad line counts, first bad line and whether it is valid.

    Header-only deliveries are valid with 0 data lines.
    """
    stats = delivery_stats(lines)
    return stats.select(
        "file_path",
        "delivered_at",
        target_table(F.col("file_path")).alias("target_table"),
        F.col("data_lines").cast("bigint").alias("data_lines"),
        F.col("bad_lines").cast("bigint").alias("bad_lines"),
        F.col("first_bad_line").cast("int").alias("first_bad_line"),
        (F.col("bad_lines") == 0).alias("valid"),
    )


def bad_lines(lines: DataFrame) -> DataFrame:
    """Every bad data line with its location and target, exactly as delivered."""
    return classified_lines(lines).where(F.col("bad")).select(
        "file_path", "delivered_at", "line_no", "line", "target_table"
    )


def current_deliveries(validation: DataFrame) -> DataFrame:
    """Per file path: the latest valid delivery, its data lines and the rejected deliveries.

    A path without a valid delivery has NULL ``loaded_delivered_at`` and 0
    ``rows_loaded``; an invalid or earlier-stamped delivery never wins.
    """
    valid_at = F.when(F.col("valid"), F.col("delivered_at"))
    per_path = validation.groupBy("file_path", "target_table").agg(
        F.max(valid_at).alias("loaded_delivered_at"),
        F.count_if(~F.col("valid")).alias("rejected_deliveries"),
        F.max_by(F.when(F.col("valid"), F.col("data_lines")), valid_at).alias("_rows"),
    )
    return per_path.select(
        "file_path",
        "target_table",
        "loaded_delivered_at",
        F.coalesce("_rows", F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.col("rejected_deliveries").cast("bigint").alias("rejected_deliveries"),
    )


def parse_records(lines: DataFrame, table: str, keep_source: bool = False) -> DataFrame:
    """Typed records of ``table`` from data lines (callers pass only good lines)."""
    split = lines.select("*", fields(F.col("line")).alias("_fields"))
    parts = F.col("_fields")
    cols = [
        typed_value(F.get(parts, i), kind).alias(name)
        for i, (name, kind) in enumerate(BRONZE_COLUMNS[table])
    ]
    source = [F.col("file_path"), F.col("delivered_at"), F.col("line_no")] if keep_source else []
    return split.select(*cols, *source)


def current_lines(lines: DataFrame, current: DataFrame, table: str | None = None) -> DataFrame:
    """Data lines of each path's current delivery (of one target ``table``, or of all).

    ``current`` has one row per file path (see :func:`current_deliveries`);
    it is broadcast as a semi-join filter when the caller marks it so.
    """
    chosen = current.where(F.col("loaded_delivered_at").isNotNull())
    if table is not None:
        chosen = chosen.where(F.col("target_table") == F.lit(table))
    chosen = chosen.select("file_path", F.col("loaded_delivered_at").alias("delivered_at"))
    return lines.where(F.col("line_no") > 1).join(chosen, ["file_path", "delivered_at"], "left_semi")


def records_of_current(
    lines: DataFrame, current: DataFrame, table: str, keep_source: bool = False
) -> DataFrame:
    """The typed records of ``table`` from each path's current delivery."""
    return parse_records(current_lines(lines, current, table), table, keep_source)
