"""Token counts against the tokenizer library."""

from __future__ import annotations

import json
import random

import pytest
from tokenizers import Tokenizer

from layerhouse.llm.queries import VOCABULARY_FILE, tokenizer_model
from layerhouse.llm.token_counts import PairMerges, TokenCounter, count_tokens

#: Pieces of made-up texts: words, white space of every kind, other scripts, signs, an added token and a part of one.
PIECES = (
    ["a", "b", "the", "aaaa", " ", "  ", "\n", "\t", "\x00", "\x85", " ", " ", "'s", "'LL", "12", "²", "_", "--"]
    + ["é", "é", "ß", "中文", "डि", "힣", "\U0001f600", "‍", "﻿", "\U00031350", "Ᲊ"]
    + ["<|endoftext|>", "<|endof"]
)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_model(VOCABULARY_FILE))


def _lengths(library: Tokenizer, texts: list[str]) -> list[int]:
    return [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_random_texts_have_as_many_tokens_as_the_library_gives(library):
    pick = random.Random(5)
    texts = ["".join(pick.choices(PIECES, k=pick.randrange(30))) for _ in range(5000)]
    with open(tokenizer_model(VOCABULARY_FILE), encoding="utf-8") as file:
        counter = TokenCounter(PairMerges(file.read()))
    assert counter.count(texts) == _lengths(library, texts)
    assert counter.count([]) == []


def test_rows_with_nulls_repeats_and_very_long_texts(spark, library):
    texts = {1: None, 2: "", 3: "x" * 3_000_000, 4: "word 中 " * 500_000, None: "no id", 5: " a" * 512, 6: " a" * 513}
    rows = [(i, t, "other") for i, t in texts.items()] + [(2, "", "again")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string")
    found = count_tokens(docs, tokenizer_model(VOCABULARY_FILE)).collect()
    tokens = _lengths(library, [t or "" for _, t, _ in rows])
    expected = [(i, len((t or "").encode()), n, n > 512) for (i, t, _), n in zip(rows, tokens, strict=True)]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert count_tokens(docs.limit(0), tokenizer_model(VOCABULARY_FILE)).count() == 0


def test_merges_out_of_order_are_refused():
    with open(tokenizer_model(VOCABULARY_FILE), encoding="utf-8") as file:
        content = json.load(file)
    content["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="before one that makes its parts"):
        PairMerges(json.dumps(content))
