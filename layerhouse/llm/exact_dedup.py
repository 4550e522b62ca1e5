"""Exact duplicates found by comparing lists of chunk identifiers instead of texts.

Each text is cut into content-defined chunks: a chunk ends at the first line or
sentence end after a minimum length, so the same passage gives the same chunks
wherever it stands.  A chunk gets a 64-bit identifier and its SHA-256 digest.  One
aggregation over all chunks verifies that every identifier stands for one digest;
if any does not, the digests themselves serve as identifiers.  Two texts are equal
when their ordered identifier lists are equal, so what is shuffled is the list,
about two bytes per hundred characters, and never the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerhouse.llm.text import ascii_lower, without_ids
from layerhouse.session import materialize

MIN_CHUNK, MAX_CHUNK = 1024, 8192


def content_chunks(text: Column, smallest: int = MIN_CHUNK, largest: int = MAX_CHUNK) -> Column:
    """``text`` as an array of chunks that give the text again when joined; empty for an empty text."""
    end = r"(?:\n|[.!?] )"
    return F.regexp_extract_all(
        text, F.lit(f"(?s).{{{smallest},{largest}}}?{end}|.{{1,{largest}}}"), F.lit(0)
    )


def chunk_recipes(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_id: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """One row per document: ``doc_id``, ``text_sha256`` and ``chunks`` (identifier and digest, in order)."""
    normal = docs.select(
        F.col(id_column).alias("doc_id"),
        F.coalesce(ascii_lower(F.col(text_column)), F.lit("")).alias("_text"),
    )
    return normal.select(
        "doc_id",
        F.sha2(F.col("_text"), 256).alias("text_sha256"),
        F.transform(
            content_chunks(F.col("_text")),
            lambda c: F.struct(chunk_id(c).alias("id"), F.unhex(F.sha2(c, 256)).alias("digest")),
        ).alias("chunks"),
    )


def exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_id: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Groups documents whose texts are equal after lower-casing A-Z, and keeps one of each group.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest id of the group),
    ``group_size``, ``kept`` and ``text_sha256``.  A NULL text counts as empty, and all empty
    texts form one group.  A NULL id sorts below every other.  Of rows that repeat an id and
    its text exactly one is kept.  Other columns of ``docs`` are ignored; an empty table gives
    an empty result.  ``chunk_id`` is the 64-bit chunk hash.
    """
    recipes = materialize(
        chunk_recipes(docs, id_column, text_column, chunk_id).withColumn(
            "_row", F.monotonically_increasing_id()
        )
    )
    ambiguous = (
        recipes.select(F.explode("chunks").alias("c"))
        .groupBy("c.id")
        .agg(F.min("c.digest").alias("low"), F.max("c.digest").alias("high"))
        .where("low <> high")
    )
    identifier = "id" if ambiguous.isEmpty() else "digest"
    listed = recipes.select(
        "doc_id", "text_sha256", "_row", F.col(f"chunks.{identifier}").alias("recipe")
    )
    groups = (
        listed.groupBy("recipe")
        .agg(F.max(F.struct("doc_id", "_row")).alias("keep"), F.count(F.lit(1)).alias("size"))
        .where("size > 1")
        .select(F.col("recipe").alias("group_recipe"), "keep", "size")
    )
    # The hash beside the list makes Spark shuffle both sides for the join, so that it can split a
    # group that holds a large part of all rows.
    same = (F.xxhash64("recipe") == F.xxhash64("group_recipe")) & (
        F.col("recipe") == F.col("group_recipe")
    )
    return listed.join(groups, same, "left").select(
        "doc_id",
        F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep._row") == F.col("_row"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the documents that repeat another's text.

    Rows are told apart by their id: rows that repeat a kept id all stay, and rows with a NULL
    id always stay.
    """
    groups = exact_duplicates(docs, id_column, text_column)
    dropped = groups.where(~F.col("kept") & ~F.col("doc_id").eqNullSafe(F.col("keep_id")))
    return without_ids(docs, dropped.select("doc_id"), id_column)
