"""Ranked search: the best documents of the whole corpus for every query item, with exact integer scores.

A first pass counts, for the terms of the items, the documents that hold them.  The second pass puts each
block of documents into a K2-treap: a quadtree over the grid of terms and documents that stores only
cells with something in them, each with the largest weight below it.  An item follows the rows of its terms
down the tree for all terms at once.  The sum of its terms' cells bounds the score of every document of a
range, so ranges are opened best first, and the search ends when no range can reach the item's
worst result so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

RESULTS = 20
#: Documents of one tree at most, and cells after which a tree is closed.
BLOCK_DOCUMENTS, BLOCK_CELLS = 1 << 14, 2_000_000
#: Ranges opened in one step.
RANGES = 512
#: Characters of query items searched in one pass over the documents.
PASS_CHARACTERS = 5_000_000

#: Lower-cases A-Z and turns every ASCII character that is no letter or digit into a space.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_CHILDREN_BELOW = np.array([m.bit_count() for m in range(16)], np.int32)


def terms_of(text: str) -> list[bytes]:
    """The terms of ``text``: runs of letters, digits and characters outside ASCII, with A-Z lower-cased."""
    return text.encode().translate(_TERM_BYTES).split()


def term_weight(documents: int, frequency: int) -> int:
    """The weight of a term that ``frequency`` of all ``documents`` hold, in thousandths."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * frequency + 1)))


@dataclass(frozen=True)
class Cells:
    """Non-empty cells of the grid of documents and terms, ordered by document, and each document's number of terms."""

    lengths: np.ndarray
    documents: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def find_cells(texts: Sequence[str | None], rows: dict[bytes, int]) -> Cells:
    """The cells of ``texts`` in the rows of the known terms."""
    lengths, found, counts = [], [], []
    for text in texts:
        words = terms_of(text or "")
        known = np.fromiter(map(rows.get, words, repeat(-1)), np.int64, len(words))
        terms, times = np.unique(known[known >= 0], return_counts=True)
        lengths.append(len(words))
        found.append(terms)
        counts.append(times)
    documents = np.repeat(np.arange(len(found)), [len(t) for t in found])
    none = [np.zeros(0, np.int64)]
    return Cells(np.array(lengths, np.int64), documents, np.concatenate(found or none), np.concatenate(counts or none))


def _spread_bits(numbers: np.ndarray) -> np.ndarray:
    """``numbers`` below 2**32 with a zero bit put before each of their bits."""
    numbers = numbers.astype(np.int64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        numbers = (numbers | numbers << shift) & mask
    return numbers


class GridTreap:
    """Quadtree over a grid of terms (rows) and documents (columns) with the largest weight below each cell.

    Cells lie level by level behind each other.  Of each, ``children`` has one bit per quarter
    that is not empty (upper left, upper right, lower left, lower right) and ``first`` the place of
    the first of them.  Place 0 is an empty cell.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, weights: np.ndarray) -> None:
        """Takes one or more cells, no two in the same place."""
        self.depth = max(1, int(max(rows.max(), columns.max())).bit_length())
        places = _spread_bits(rows) << 1 | _spread_bits(columns)
        order = np.argsort(places)
        places, largest = places[order], weights[order]
        levels = [(np.zeros(len(places), np.uint8), largest)]
        for _ in range(self.depth):
            quarter, places = np.left_shift(1, places & 3).astype(np.uint8), places >> 2
            starts = np.flatnonzero(np.diff(places, prepend=-1))
            places, largest = places[starts], np.maximum.reduceat(largest, starts)
            levels.append((np.bitwise_or.reduceat(quarter, starts), largest))
        levels.append((np.zeros(1, np.uint8), np.zeros(1, np.int64)))
        self.children = np.concatenate([c for c, _ in reversed(levels)])
        self.largest = np.concatenate([m for _, m in reversed(levels)])
        below = _CHILDREN_BELOW[self.children]
        self.first = (np.cumsum(below) - below + 2).astype(np.int32)

    def halve(self, cells: np.ndarray, rows: np.ndarray, level: int) -> np.ndarray:
        """The cells of both halves of some document ranges: first all left, then all right halves.

        ``cells`` has one row per term in ``rows`` and one column per range.
        """
        upper_or_lower = (2 * (rows >> (self.depth - 1 - level) & 1))[:, None]
        children = self.children[cells]
        left = children >> upper_or_lower & 1
        right = children >> (upper_or_lower + 1) & 1
        at = self.first[cells] + _CHILDREN_BELOW[children & ((1 << upper_or_lower) - 1)]
        return np.concatenate([at * left, (at + left) * right], axis=1)

    def search(self, rows: np.ndarray, weights: np.ndarray, least: int, results: int, tie_order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``results`` best documents with a score of ``least`` or more, as columns and scores.

        A document's score is the sum of its cells in ``rows`` times ``weights``.  Of equal
        scores the one with the smaller ``tie_order`` is better.
        """
        best, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        start = np.ones((len(rows), 1), np.int32)
        # The count keeps entries of equal bounds from being compared by their arrays.
        queue, count = [(-int(weights.sum() * self.largest[1]), 0, 0, np.zeros(1, np.int64), start)], 0
        while queue and -queue[0][0] >= least:
            _, _, level, ranges, cells = heappop(queue)
            cells = self.halve(cells, rows, level)
            ranges = np.concatenate([2 * ranges, 2 * ranges + 1])
            bounds = weights @ self.largest[cells]
            order = np.flatnonzero(bounds >= least)
            if level + 1 == self.depth:
                best, scores = np.concatenate([best, ranges[order]]), np.concatenate([scores, bounds[order]])
                order = np.lexsort((tie_order[best], -scores))[:results]
                best, scores = best[order], scores[order]
                if len(best) == results:
                    least = max(least, int(scores[-1]))
                continue
            order = order[np.argsort(-bounds[order])]
            for at in range(0, len(order), RANGES):
                part = order[at : at + RANGES]
                count += 1
                heappush(queue, (-int(bounds[part[0]]), count, level + 1, ranges[part], cells[:, part]))
        return best, scores


@dataclass(frozen=True)
class Queries:
    """Query items as rows of the grid: of each its terms' rows, and their weights times their repeats."""

    rows: dict[bytes, int]
    items: list[tuple[np.ndarray, np.ndarray]]
    documents: int
    terms: int

    def weights(self, cells: Cells) -> np.ndarray:
        """What one occurrence-weighted cell adds to a score, before the term's own weight."""
        length = 75 + 25 * cells.lengths * self.documents // max(1, self.terms)
        return 1_000_000_000 * cells.counts // (1000 * cells.counts + 12 * length[cells.documents])


class BestDocuments:
    """The best documents of each item so far, from one tree after the other."""

    def __init__(self, queries: Queries, results: int, id_type: pa.DataType) -> None:
        self.queries, self.results = queries, results
        self.scores = [np.zeros(0, np.int64)] * len(queries.items)
        self.ids = [pa.array([], id_type)] * len(queries.items)

    def add(self, ids: pa.Array, cells: Cells) -> None:
        """Searches a block of documents for all items."""
        if not len(cells.terms):
            return
        tree = GridTreap(cells.terms, cells.documents, self.queries.weights(cells))
        by_id = np.zeros(1 << tree.depth, np.int64)
        by_id[pc.sort_indices(ids, null_placement="at_start").to_numpy()] = np.arange(len(ids))
        for item, (rows, weights) in enumerate(self.queries.items):
            known = self.scores[item]
            least = max(1, int(known[-1])) if len(known) == self.results else 1
            found, scores = tree.search(rows, weights, least, self.results, by_id)
            if len(found):
                scores = np.concatenate([known, scores])
                merged = pa.concat_arrays([self.ids[item], ids.take(pa.array(found))])
                ties = np.empty(len(merged), np.int64)
                ties[pc.sort_indices(merged, null_placement="at_start").to_numpy()] = np.arange(len(merged))
                order = np.lexsort((ties, -scores))[: self.results]
                self.scores[item], self.ids[item] = scores[order], merged.take(pa.array(order))

    def rows(self) -> pa.RecordBatch:
        item = np.repeat(np.arange(len(self.ids)), [len(i) for i in self.ids])
        return pa.RecordBatch.from_arrays(
            [pa.array(item), pa.concat_arrays(self.ids), pa.array(np.concatenate(self.scores))], ["item", "doc_id", "score"]
        )


def _blocks(batches: Iterator[pa.RecordBatch], rows: dict[bytes, int]) -> Iterator[tuple[pa.Array, Cells]]:
    """Document ids and cells of the documents of a task, block by block."""
    ids: list[pa.Array] = []
    parts: list[Cells] = []

    def block() -> tuple[pa.Array, Cells]:
        starts = np.cumsum([0] + [len(p.lengths) for p in parts])
        documents = np.concatenate([p.documents + s for p, s in zip(parts, starts, strict=False)])
        whole = (np.concatenate([getattr(p, name) for p in parts]) for name in ("lengths", "terms", "counts"))
        lengths, terms, counts = whole
        return pa.concat_arrays(ids), Cells(lengths, documents, terms, counts)

    for batch in batches:
        for at in range(0, len(batch), 1024):
            part = batch.slice(at, 1024)
            ids.append(part.column(0))
            parts.append(find_cells(part.column(1).to_pylist(), rows))
            if sum(map(len, ids)) > BLOCK_DOCUMENTS - 1024 or sum(len(p.terms) for p in parts) > BLOCK_CELLS:
                yield block()
                ids, parts = [], []
    if ids:
        yield block()


def _count_terms(docs: DataFrame, rows: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and for each of ``rows`` the documents that hold it."""
    sent = docs.sparkSession.sparkContext.broadcast(rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(sent.value) + 2, np.int64)
        for _, cells in _blocks(batches, sent.value):
            totals[2:] += np.bincount(cells.terms, minlength=len(sent.value))
            totals[:2] += np.count_nonzero(cells.lengths), cells.lengths.sum()
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals[at])], ["at", "n"])

    totals = np.zeros(len(rows) + 2, np.int64)
    for at, n in docs.mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n")).collect():
        totals[at] = n
    return int(totals[0]), int(totals[1]), totals[2:]


def _search_pass(docs: DataFrame, ids: list, texts: list[str], results: int, schema: str, item_type: pa.DataType) -> DataFrame:
    """The best documents of each task for some items, which must fit into a worker's memory."""
    counted = [Counter(terms_of(text)) for text in texts]
    rows = {term: row for row, term in enumerate(dict.fromkeys(t for terms in counted for t in terms))}
    documents, terms, frequency = _count_terms(docs, rows)
    weight = np.array([term_weight(documents, int(n)) for n in frequency], np.int64)
    items = []
    for found in counted:
        own = np.array([rows[t] for t in found], np.int64)
        own, times = own[frequency[own] > 0], np.array([*found.values()], np.int64)[frequency[own] > 0]
        items.append((own, weight[own] * times))
    sent = docs.sparkSession.sparkContext.broadcast((Queries(rows, items, documents, terms), ids))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, item_ids = sent.value
        best = None
        for doc_ids, cells in _blocks(batches, queries.rows):
            best = best or BestDocuments(queries, results, doc_ids.type)
            best.add(doc_ids, cells)
        if best and item_ids:
            found = best.rows()
            item_id = pa.array(item_ids, item_type).take(found.column(0))
            yield pa.RecordBatch.from_arrays([*found.columns, item_id], ["item", "doc_id", "score", "item_id"])

    return docs.mapInArrow(search, schema)


def best_documents(
    docs: DataFrame,
    items: DataFrame,
    results: int = RESULTS,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    pass_characters: int = PASS_CHARACTERS,
) -> DataFrame:
    """The ``results`` documents with the highest scores for each row of ``items``: ``item_id``, ``rank``, ``doc_id``, ``score``.

    A score sums the item's terms, repeats included: rarer terms count more, further occurrences in a document
    count less, and so do those in longer documents.  Only scores above 0 are listed, and equal ones by
    ascending ``doc_id`` (NULL first).  NULL and empty texts are found by nothing and find nothing.  Repeated rows
    are ranked one by one, and repeated items have a list each.  Other columns are ignored.
    Items of more than ``pass_characters`` in all are searched in several passes over ``docs``.
    """
    wanted = items.select(F.col(item_id_column).alias("id"), F.col(item_text_column).alias("text")).where("text is not null")
    chosen = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    passes = (wanted.agg(F.sum(F.length("text"))).first()[0] or 0) // pass_characters + 1
    wanted = wanted.withColumn("pass", F.pmod(F.xxhash64("id", "text"), F.lit(passes)))
    item_type = wanted.schema["id"].dataType
    schema = f"item long, doc_id {chosen.schema['doc_id'].dataType.simpleString()}, score long, item_id {item_type.simpleString()}"
    # Each task has a list per item; lists are first merged in groups of tasks, so that no item's lists all meet in one task.
    order = [F.desc("score"), F.asc_nulls_first("doc_id")]
    found = None
    for at in range(passes):
        rows = wanted.where(F.col("pass") == at).collect()
        lists = _search_pass(chosen, [r.id for r in rows], [r.text for r in rows], results, schema, to_arrow_type(item_type))
        lists = lists.withColumn("group", F.spark_partition_id() % 64)
        for keys in (["item", "group"], ["item"]):
            window = Window.partitionBy(*keys).orderBy(*order)
            lists = lists.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= results)
        lists = lists.select("item_id", "rank", "doc_id", "score")
        found = found.unionAll(lists) if found else lists
    return found
