"""Ranked search against a plain-Python version that scores every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from layerhouse.llm import lexical_search
from layerhouse.llm.lexical_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def _ranked(docs, items, results):
    """Every list of ``best_documents`` as (item, rank, document, score), by scoring all documents."""
    counted = [(i, c, sum(c.values())) for i, c in ((i, _terms(t)) for i, t in docs) if c]
    total = sum(n for *_, n in counted)
    having = Counter(t for _, c, _ in counted for t in c)
    for item, text in items:
        scores = []
        for doc, found, n in counted:
            length = 75 + 25 * n * len(counted) // total
            score = sum(
                times
                * math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * having[t] + 1)))
                * (10**9 * found[t] // (1000 * found[t] + 12 * length))
                for t, times in _terms(text).items()
                if t in found
            )
            if score:
                scores.append((-score, doc is not None, doc))
        best = sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:results]
        yield from ((item, rank, doc, -score) for rank, (score, _, doc) in enumerate(best, 1))


def _same(spark, docs, items, **options):
    made = spark.createDataFrame([(i, t, "other") for i, t in docs], "doc_id bigint, text string, score string")
    asked = spark.createDataFrame([(t, i, 0) for i, t in items], "text string, item_id int, rank int")
    found = Counter(map(tuple, best_documents(made.repartition(5), asked, **options).collect()))
    assert found == Counter(_ranked(docs, items, options.get("results", 20)))


@pytest.mark.parametrize("small_blocks", [False, True])
def test_random_documents(spark, monkeypatch, small_blocks):
    if small_blocks:
        # Workers get the module as it is now, so each of them builds many trees and opens few ranges at a time.
        monkeypatch.setattr(lexical_search, "BLOCK_CELLS", 500)
        monkeypatch.setattr(lexical_search, "RANGES", 4)
    pick = random.Random(7)
    words = ["the", "The", "of", "ÉTÉ", "été", "x1", "don't", "a_b", "中文", *(f"w{n}" for n in range(300))]
    weights = [1 / (n + 1) for n in range(len(words))]
    docs = [(i, " ".join(pick.choices(words, weights, k=pick.randrange(60)))) for i in range(2500)]
    docs += [(3000 + i, docs[7][1]) for i in range(60)]
    items = [(i, ", ".join(pick.choices(words, weights, k=pick.randrange(1, 25)))) for i in range(30)]
    _same(spark, docs, items)
    _same(spark, docs, items, results=3, pass_characters=400)


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "-- !"), (4, "Apple pie"), (4, "Apple pie"), (None, "apple tart"), (5, "pear " * 500_000)]
    items = [(1, "apple"), (1, "apple"), (None, "PEAR pear"), (2, None), (3, ""), (4, "plum")]
    _same(spark, docs, items)
    _same(spark, [], items)
    _same(spark, docs, [])
