"""Typed reads of CSV extract files from a landing folder, under the delivered-line rules.

Files are read as text lines (Spark splits large files across tasks as usual).
Each file's first line is its header: the first line of the file's first block,
found with one row per file, which is broadcast into an anti-join when there
are at most ``broadcast_max_files`` files.  Every other line is checked and
typed with exactly the rules of delivered lines (``sources.extracts``):
comma separated, ``"`` quotes and escapes, positional binding to the target
table's columns, an unquoted empty field is NULL and a quoted empty field the
empty string, integers may carry spaces around them, dates are ``YYYY-MM-DD``
or ``YYYYMMDD``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerhouse.schemas import BRONZE_COLUMNS
from layerhouse.session import materialize
from layerhouse.sources.extracts import fields, line_ok, typed_value

DEFAULT_BROADCAST_MAX_FILES = 1_000_000


def read_extract(
    spark: SparkSession, path: str, table: str, broadcast_max_files: int = DEFAULT_BROADCAST_MAX_FILES
) -> DataFrame:
    """Data lines of the CSV files at ``path`` typed as ``table``, with ``_source_file`` and ``_bad``.

    ``_bad`` marks a line that is not a good record of ``table``; callers
    decide whether one bad line rejects the file.  ``path`` is a file, a
    folder or a glob.
    """
    lines = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    headers = (
        lines.where(F.col("_block") == 0)
        .groupBy("_source_file")
        .agg(F.min("_pos").alias("_pos"))
    )
    if headers.count() <= broadcast_max_files:
        headers = F.broadcast(headers)
    data = lines.join(headers, ["_source_file", "_pos"], "left_anti").select(
        "line", "_source_file", fields(F.col("line")).alias("_fields")
    )
    parts = F.col("_fields")
    typed = [
        typed_value(F.get(parts, i), kind).alias(name)
        for i, (name, kind) in enumerate(BRONZE_COLUMNS[table])
    ]
    return data.select(*typed, "_source_file", (~line_ok(parts, F.lit(table))).alias("_bad"))


def rejected_files(extract: DataFrame) -> DataFrame:
    """Files of a :func:`read_extract` result with at least one bad line, with their bad-line count."""
    return (
        extract.groupBy("_source_file")
        .agg(F.count_if(F.col("_bad")).alias("bad_rows"))
        .where(F.col("bad_rows") > 0)
    )


def _landed_name(folder: str) -> Column:
    """The path of a file below ``folder`` up to ``.csv``: a folder with such a name, as Spark writes it, is one file."""
    inside = urlsplit(folder).path.rstrip("/")
    # Paths come URL-encoded, and Spark's own folder names are encoded once more.
    name = F.col("_metadata.file_path")
    for _ in range(2):
        name = F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)
    return F.regexp_extract(name, rf"(?s)\Q{inside}\E/+(.+?\.csv)", 1)


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV files below ``folder``: ``file_path``, the data files in it, and a ``fingerprint`` of their names, sizes and times."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    parts = F.array_sort(F.collect_list(F.struct("path", "length", "modificationTime")))
    return (
        files.groupBy(_landed_name(folder).alias("file_path"))
        .agg(parts.alias("parts"))
        .where("file_path <> ''")
        .select("file_path", F.col("parts.path").alias("data_files"), F.sha2(F.to_json("parts"), 256).alias("fingerprint"))
    )


def landing_lines(
    spark: SparkSession, folder: str, data_files: Sequence[str], broadcast_max_blocks: int = DEFAULT_BROADCAST_MAX_FILES
) -> DataFrame:
    """The lines of some data files below ``folder`` as ``file_path``, ``line_no`` (from 1) and ``line``.

    Lines end in a line feed.  Large files are read in blocks by several tasks.  A line's number is its place in its block plus
    the lines of the blocks before, which are counted first: one row per block, broadcast unless there are very many.
    """
    escaped = [re.sub(r"([\\{}\[\]*?])", r"\\\1", path) for path in data_files]
    lines = spark.read.text(escaped, lineSep="\n").select(
        _landed_name(folder).alias("file_path"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    before = Window.partitionBy("file_path").orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = materialize(
        lines.groupBy("file_path", "_file", "_block")
        .agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_lines"))
        .withColumn("_before", F.coalesce(F.sum("_lines").over(before), F.lit(0)))
        .select("_file", "_block", "_first", "_before")
    )
    if blocks.count() <= broadcast_max_blocks:
        blocks = F.broadcast(blocks)
    number = F.col("_before") + F.col("_pos") - F.col("_first") + 1
    return lines.join(blocks, ["_file", "_block"]).select("file_path", number.cast("int").alias("line_no"), "line")
