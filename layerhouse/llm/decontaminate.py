"""Benchmark items in training texts: BM25 search with every passage as a query, then an overlap check.

The benchmark is the index, the corpus is the stream of queries.  Term weights are BM25 weights
divided by the item's score with itself, so a passage that holds a whole item scores 1
for it whatever the item's length, and one threshold serves all items.  Passages overlap
by half and are twice as long as the longest item, so every item lies whole in one of them.

The search is block-max WAND: items lie in blocks with a largest weight per term, and only
blocks whose sum of largest weights reaches the threshold are scored.  Every passage and item above the threshold is then verified by
five-word shingles: at least 80% of the question's and of the answer's must be in the passage.  One changed
word breaks five shingles, so an item also counts if 80% of its words stand in order in one stretch,
among them more than half of the question's and of the answer's.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from layerhouse.llm.text import without_ids
from layerhouse.session import materialize

SHINGLE_WORDS = 5
K1, B = 1.2, 0.75
BLOCK_ITEMS = 4
#: Characters of benchmark text that one index holds; a larger benchmark is searched in several parts.
INDEX_CHARACTERS = 50_000_000

_WORD = re.compile(r"\w+")
_SENTENCE_END = re.compile(r"[.!?]\s+|\n+")


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def question_and_answer(text: str) -> tuple[str, str]:
    """``text`` cut before its last sentence or line that has words; a single sentence is all question."""
    ends = [m.end() for m in _SENTENCE_END.finditer(text)]
    for end in reversed(ends):
        if _WORD.search(text, end) and _WORD.search(text[:end]):
            return text[:end], text[end:]
    return text, ""


def overlap_share(part: Sequence[str], passage: Sequence[str]) -> float:
    """Share of ``part``'s five-word shingles that are in ``passage``; fewer words are one shingle."""
    size = min(SHINGLE_WORDS, len(part))
    inside = {tuple(passage[i : i + size]) for i in range(len(passage) - size + 1)}
    wanted = [tuple(part[i : i + size]) for i in range(len(part) - size + 1)]
    return sum(w in inside for w in wanted) / len(wanted)


def edited_share(parts: Sequence[Sequence[str]], passage: Sequence[str], least: float) -> float:
    """Share of the item's words that stand in order in one stretch of ``passage``, or 0 if that is below ``least``.

    It is also 0 where half of a part's words or more are missing: a question with another answer is not the item.
    """
    item = [word for part in parts for word in part]
    needed = least * len(item) - 1e-9
    there = set(passage)
    if sum(word in there for word in item) < needed:
        return 0.0
    places: dict[str, list[int]] = {}
    for at, word in enumerate(item):
        places.setdefault(word, []).append(at)
    starts = Counter(at - place for at, word in enumerate(passage) for place in places.get(word, ()))
    slack = math.ceil((1 - least) * len(item))
    tried: set[int] = set()
    best = 0.0
    for start, same in starts.most_common():
        if same * (slack + 1) < needed:
            break  # Words left out or put in spread a copy over at most this many starts.
        if start // (slack + 1) in tried:
            continue
        tried.add(start // (slack + 1))
        stretch = passage[max(0, start - slack) : max(0, start + len(item) + slack)]
        blocks = SequenceMatcher(None, item, stretch, autojunk=False).get_matching_blocks()
        kept = [at for a, _, size in blocks for at in range(a, a + size)]
        first = sum(at < len(parts[0]) for at in kept)
        counts = [first, len(kept) - first][: len(parts)]
        if len(kept) >= needed and all(2 * n > len(part) for n, part in zip(counts, parts, strict=True)):
            best = max(best, len(kept) / len(item))
    return best


@dataclass
class BenchmarkStatistics:
    """What BM25 weights and passages need to know of all items; ``frequency`` is the number of items per term."""

    items: int
    words: int
    longest: int
    frequency: dict[str, int]


@dataclass
class BenchmarkIndex:
    """Inverted index of benchmark items in blocks, for relative BM25 scores from 0 to 1.

    An index of a part of the benchmark is given the ``statistics`` of the whole, for the terms of its part.
    """

    ids: list[int]
    texts: list[str]
    threshold: float = 0.5
    statistics: BenchmarkStatistics | None = None
    terms: dict[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        items = [(len(w), i, t, w) for i, t in zip(self.ids, self.texts, strict=True) if (w := words_of(t))]
        items.sort(key=lambda item: item[0])
        self.ids = [i for _, i, _, _ in items]
        self.parts = [[w for p in question_and_answer(t) if (w := words_of(p))] for _, _, t, _ in items]
        whole = self.statistics or BenchmarkStatistics(
            len(items),
            sum(n for n, *_ in items),
            max((n for n, *_ in items), default=0),
            Counter(t for *_, w in items for t in set(w)),
        )
        self.longest, frequency = whole.longest, whole.frequency
        mean = whole.words / max(1, whole.items)
        self.terms = {t: k for k, t in enumerate(frequency)}
        postings: list[list[tuple[int, float]]] = [[] for _ in self.terms]
        for at, (n, _, _, words) in enumerate(items):
            weight = {
                t: math.log(1 + (whole.items - frequency[t] + 0.5) / (frequency[t] + 0.5))
                * c * (K1 + 1) / (c + K1 * (1 - B + B * n / mean))
                for t, c in Counter(words).items()
            }
            own = sum(weight.values())
            for t, w in weight.items():
                postings[self.terms[t]].append((at, w / own))
        # Per term: items and weights, and the blocks they are in with the largest weight of each.
        self.items = [np.array([at for at, _ in p]) for p in postings]
        self.weights = [np.array([w for _, w in p]) for p in postings]
        starts = [np.unique(i // BLOCK_ITEMS, return_index=True) for i in self.items]
        self.blocks = [blocks for blocks, _ in starts]
        self.block_max = [np.maximum.reduceat(w, at) for w, (_, at) in zip(self.weights, starts, strict=True)]

    def search(self, found: Collection[int]) -> list[tuple[int, float]]:
        """All items that reach the threshold for a passage with the terms ``found``, by block-max WAND."""
        if not found:
            return []
        bounds = np.bincount(
            np.concatenate([self.blocks[k] for k in found]), np.concatenate([self.block_max[k] for k in found])
        )
        reached = bounds >= self.threshold - 1e-9
        if not reached.any():
            return []
        items = np.concatenate([self.items[k] for k in found])
        weights = np.concatenate([self.weights[k] for k in found])
        inside = reached[items // BLOCK_ITEMS]
        scores = np.bincount(items[inside], weights[inside])
        return [(at, float(scores[at])) for at in np.nonzero(scores >= self.threshold - 1e-9)[0].tolist()]

    def leaks(self, text: str, overlap: float) -> list[tuple[int, float, float]]:
        """Items in ``text`` as (id, best score, overlap), where question and answer both overlap enough or few words differ."""
        words = words_of(text)
        if not words or not self.ids:
            return []
        step = self.longest
        halves = [{*map(self.terms.get, words[at : at + step])} - {None} for at in range(0, len(words), step)]
        best: dict[int, tuple[float, float]] = {}
        for at, (first, second) in enumerate(zip_longest(halves, halves[1:], fillvalue=frozenset())):
            passage = words[at * step : (at + 2) * step]
            for item, score in self.search(first | second):
                share = min(overlap_share(part, passage) for part in self.parts[item])
                if share < overlap:
                    share = edited_share(self.parts[item], passage, overlap)
                if share >= overlap:
                    best[item] = max(best.get(item, (0.0, 0.0)), (score, share))
        return [(self.ids[item], score, share) for item, (score, share) in sorted(best.items())]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.5,
    overlap: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    index_characters: int = INDEX_CHARACTERS,
) -> DataFrame:
    """Benchmark items found in the texts of ``docs``: ``doc_id``, ``item_id``, ``score`` and ``overlap``.

    One row per document row and item; documents without an item give no row.  ``threshold`` is the
    least BM25 score as a share of the item's own, ``overlap`` the least share of the question's and of
    the answer's shingles, or else of the item's words in order.  NULL texts and texts without words hold nothing and are in nothing.  Ids
    may be NULL or repeat; other columns are ignored.  Each worker holds an index of at most
    ``index_characters`` of benchmark text (or of one item, if that is longer); a larger
    benchmark is searched in several passes over ``docs``.
    """
    items = benchmark.select(F.col(item_id_column).alias("id"), F.col(item_text_column).alias("text")).where(
        "text is not null"
    )
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = total // index_characters + 1
    chosen = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    schema = (
        f"doc_id {chosen.schema['doc_id'].dataType.simpleString()},"
        f" item_id {items.schema['id'].dataType.simpleString()}, score double, overlap double"
    )
    items = items.withColumn("part", F.pmod(F.xxhash64("id", "text"), F.lit(passes)))
    statistics = _statistics_by_part(items, passes) if passes > 1 else [None]
    found = None
    for part, whole in enumerate(statistics):
        rows = items.where(F.col("part") == part).collect()
        id_type = to_arrow_type(items.schema["id"].dataType)
        leaks = _search_part(chosen, [r.id for r in rows], [r.text for r in rows], id_type, threshold, overlap, schema, whole)
        found = found.unionAll(leaks) if found else leaks
    return found


def _statistics_by_part(items: DataFrame, parts: int) -> Iterator[BenchmarkStatistics]:
    """The statistics of all ``items`` for each part, with the frequencies of the part's terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [words_of(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(map(len, words), pa.int64()),
                    pa.array([list(set(w)) for w in words], pa.list_(pa.string())),
                ],
                ["part", "words", "terms"],
            )

    counted = items.select("part", "text").mapInArrow(count, "part long, words long, terms array<string>").where("words > 0")
    items_, words, longest = counted.agg(F.count("*"), F.sum("words"), F.max("words")).first()
    terms = counted.select("part", F.explode("terms").alias("term")).groupBy("term")
    frequency = materialize(terms.agg(F.count("*").alias("n"), F.collect_set("part").alias("parts")))
    for part in range(parts):
        rows = frequency.where(F.array_contains("parts", F.lit(part).cast("long"))).collect()
        yield BenchmarkStatistics(items_, words or 0, longest or 0, {r.term: r.n for r in rows})


def _search_part(
    docs: DataFrame,
    ids: list,
    texts: list[str],
    id_type: pa.DataType,
    threshold: float,
    overlap: float,
    schema: str,
    whole: BenchmarkStatistics | None,
) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast((ids, texts, threshold, whole))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = BenchmarkIndex(*sent.value)
        for batch in batches:
            rows = [
                (at, *leak)
                for at, text in enumerate(batch.column(1))
                if text.is_valid
                for leak in index.leaks(text.as_py(), overlap)
            ]
            at, items, scores, shares = zip(*rows, strict=True) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(at, pa.int64())),
                    pa.array(items, id_type),
                    pa.array(scores, pa.float64()),
                    pa.array(shares, pa.float64()),
                ],
                ["doc_id", "item_id", "score", "overlap"],
            )

    return docs.mapInArrow(search, schema)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows with a NULL id always stay."""
    dropped = find_leaks(docs, benchmark, id_column=id_column, text_column=text_column)
    return without_ids(docs, dropped.select("doc_id"), id_column)
