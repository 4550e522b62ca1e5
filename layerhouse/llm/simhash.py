"""Near-duplicates by SimHash, with pigeonring filtering of candidates.

A fingerprint is cut into equal segments in a ring.  If two fingerprints differ in at most
``k`` of 64 bits, then from some segment on, every chain of 1, 2, ... consecutive segments
differs in no more bits than its share of ``k`` (the pigeonring principle, stronger
than the pigeonhole principle, which looks at one segment only).  The longest chain whose
share is below 2 bits is the join key: one side brings its bits as they are, the other
also every variant with one bit changed.  Longer chains are checked next, and the chain
around the whole ring is the full Hamming check.

Copies are joined once, as one fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerhouse.llm.components import connected_components
from layerhouse.llm.text import without_ids
from layerhouse.session import materialize

BITS = 64
_SHINGLES_AT_ONCE = 1 << 18


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of the text's word shingles, as an unsigned number; 0 for a text without words.

    A-Z count as a-z.  Words end at ASCII white space.  A bit is set if it is set in more than half
    the shingle hashes.  A text with fewer words than a shingle is one shingle.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - size + 1], ends[size - 1 :]
    total = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), _SHINGLES_AT_ONCE):
        part = slice(at, at + _SHINGLES_AT_ONCE)
        hashes = np.array(
            [
                xxhash.xxh64_intdigest(joined[a:b], 42)
                for a, b in zip(starts[part].tolist(), ends[part].tolist(), strict=True)
            ],
            "<u8",
        )
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * total > len(starts), bitorder="little").tobytes(), "little")


def simhash_fingerprints(
    docs: DataFrame, shingle_words: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed long with the 64 bits) of every row; NULL texts count as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py() or "", shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    chosen = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(compute, f"doc_id {id_type}, fingerprint bigint")


def _turned(bits: Column, by: Column) -> Column:
    """``bits`` with segment ``by`` first: a rotation to the right."""
    return F.call_function("shiftrightunsigned", bits, by).bitwiseOR(
        F.call_function("shiftleft", bits, F.lit(BITS) - by)
    )


def _low_bits(bits: Column, count: int) -> Column:
    return bits if count == BITS else bits.bitwiseAND(F.lit((1 << count) - 1))


def near_fingerprints(fingerprints: DataFrame, max_distance: int = 3, segments: int = 4) -> DataFrame:
    """All pairs ``a < b`` of different values in ``fingerprint`` that differ in at most ``max_distance`` bits.

    ``fingerprints`` holds each value once.  More segments give longer join keys, for larger tables.
    """
    if BITS % segments or not 0 < max_distance < segments:
        raise ValueError("segments must divide 64 and be more than max_distance")
    width = BITS // segments
    budgets = [max_distance * chain // segments for chain in range(1, segments + 1)]
    exact = width * budgets.count(0)
    keyed = width * sum(b < 2 for b in budgets)
    start = F.explode(F.array(*[F.lit(i * width) for i in range(segments)])).alias("start")
    turned = fingerprints.select("fingerprint", start).select(
        "fingerprint", "start", _turned(F.col("fingerprint"), F.col("start")).alias("ring")
    )
    key = _low_bits(F.col("ring"), keyed)
    left = turned.select(F.col("fingerprint").alias("a"), "start", F.col("ring").alias("ring_a"), key.alias("key"))
    changes = [0, *(1 << bit for bit in range(exact, keyed))]
    changes = [c - (1 << BITS) if c >> (BITS - 1) else c for c in changes]
    change = F.explode(F.array(*[F.lit(c).cast("bigint") for c in changes])).alias("change")
    right = turned.select("fingerprint", "start", "ring", change).select(
        F.col("fingerprint").alias("b"), "start", F.col("ring").alias("ring_b"), key.bitwiseXOR(F.col("change")).alias("key")
    )
    differing = F.col("ring_a").bitwiseXOR(F.col("ring_b"))
    within = F.col("a") < F.col("b")
    for chain, budget in enumerate(budgets, 1):
        within &= F.bit_count(_low_bits(differing, chain * width)) <= budget
    return left.join(right, ["start", "key"]).where(within).select("a", "b").distinct()


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Groups documents that are linked by fingerprints at most ``max_distance`` bits apart.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id that can be reached over links.  Texts without words
    have fingerprint 0, which is linked like any other.  A NULL id gets a group like any
    other row but never names one, unless the group has no other id; rows that repeat an id
    are rows of their own.  Other columns of ``docs`` are ignored.
    """
    marked = materialize(simhash_fingerprints(docs, shingle_words, id_column, text_column))
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    linked = materialize(
        connected_components(near_fingerprints(distinct.select("fingerprint"), max_distance))
        .withColumnRenamed("node", "fingerprint")
        .join(distinct, "fingerprint")
    )
    named = linked.join(linked.groupBy("component").agg(F.min("first_id").alias("low_id")), "component")
    named = materialize(
        distinct.join(named.select("fingerprint", "low_id"), "fingerprint", "left").select(
            F.col("fingerprint").alias("_print"), F.coalesce("low_id", "first_id").alias("component_id")
        )
    )
    return marked.join(named, F.col("fingerprint") == F.col("_print")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest id.

    Rows are told apart by their id: rows that repeat a kept id all stay, and rows with a NULL id
    always stay.
    """
    groups = simhash_groups(docs, shingle_words, max_distance, id_column, text_column)
    dropped = groups.where("doc_id <> component_id").select("doc_id")
    return without_ids(docs, dropped, id_column)
