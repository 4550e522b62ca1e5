"""Token counts of whole texts under a byte-level byte-pair vocabulary, without building the tokens.

A text is cut into pre-tokens (words with their leading space, numbers, punctuation, white space).
The pre-tokens of a batch that are not known yet lie behind each other in one ragged numpy array of
symbols.  Each round finds every sequence's neighbours of lowest rank and merges them in
all sequences at once; sequences without a pair to merge drop out with their number of
symbols.  A text then has as many tokens as its pre-tokens have symbols.

Merging all places of a pair at once equals merging them one by one, as long as a merge
never has a lower rank than the merges that made its parts; the vocabulary is checked for that.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

#: The pre-tokens of byte-level vocabularies: contractions, words, numbers, other signs, white space.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
TOKEN_LIMIT = 512

_NONE = np.iinfo(np.int32).max
#: Pre-tokens that a worker remembers before it starts afresh, and the longest such pre-token.
_KEPT, _KEPT_LENGTH = 600_000, 64
#: Characters of text that a worker cuts into pre-tokens at a time.
_AT_ONCE = 4_000_000


def _byte_names() -> list[str]:
    """The character that stands for each byte in a vocabulary: itself if it is visible, else one from 256 on."""
    visible = [33 <= b <= 126 or 161 <= b <= 172 or b >= 174 for b in range(256)]
    hidden = iter(range(256, 512))
    return [chr(b) if seen else chr(next(hidden)) for b, seen in enumerate(visible)]


def _recent_letters() -> frozenset[str]:
    """Letters and digits newer than this Python's character table, on which libraries may differ."""
    unknown = "".join(
        c for c in map(chr, range(0x80, sys.maxunicode + 1)) if unicodedata.category(c) == "Cn"
    )
    return frozenset(regex.findall(r"[\p{L}\p{N}]", unknown))


class PairMerges:
    """The merges of a byte-level vocabulary as sorted arrays; a pair of symbols is one 64-bit key."""

    def __init__(self, vocabulary: str) -> None:
        """``vocabulary`` is the content of a tokenizer's JSON file."""
        content = json.loads(vocabulary)
        model, cut = content["model"], content["pre_tokenizer"] or {}
        plain = not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        if (
            model["type"] != "BPE"
            or not plain
            or content["normalizer"]
            or cut.get("type") != "ByteLevel"
            or cut.get("add_prefix_space")
            or not cut.get("use_regex", True)
        ):
            raise ValueError("only plain byte-level byte-pair vocabularies are supported")
        added = content["added_tokens"]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("added tokens that take in their surroundings are not supported")
        self.added = [t["content"] for t in added]
        ids = model["vocab"]
        self.symbols = np.array([ids[name] for name in _byte_names()], np.int64)
        made_by: dict[int, int] = {}
        keys, made = [], []
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            keys.append(ids[left] << 32 | ids[right])
            made.append(ids[left + right])
            made_by[made[-1]] = rank
        if any(max(made_by.get(k >> 32, -1), made_by.get(k & 0xFFFFFFFF, -1)) >= r for r, k in enumerate(keys)):
            raise ValueError("a merge comes before one that makes its parts")
        order = np.argsort(np.array(keys, np.int64), kind="stable")
        self.keys, self.key_ranks = np.array(keys, np.int64)[order], order.astype(np.int32)
        self.made = np.array(made, np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of neighbours, or the largest number where they never merge."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.key_ranks[at], _NONE)

    def count_symbols(self, words: Sequence[bytes]) -> np.ndarray:
        """How many symbols are left of each of the non-empty ``words`` when nothing more can be merged."""
        counts = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.symbols[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), counts)
        rank = np.full(len(symbols), _NONE, np.int32)
        inside = np.flatnonzero(owner[:-1] == owner[1:])
        rank[inside] = self.ranks(symbols[inside], symbols[inside + 1])
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(starts, append=len(owner))
            least = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            live = least < _NONE
            if not live.all():
                symbols, owner, rank, least = symbols[live], owner[live], rank[live], least[live]
                if not len(symbols):
                    break
            merged = np.flatnonzero(rank == least)
            # In a row of equal symbols the pairs overlap: only every second one of them merges.
            run = np.flatnonzero(np.diff(merged, prepend=-2) != 1)
            offset = np.arange(len(merged)) - np.repeat(run, np.diff(run, append=len(merged)))
            merged = merged[offset % 2 == 0]
            symbols[merged] = self.made[rank[merged]]
            np.subtract.at(counts, owner[merged], 1)
            kept = np.ones(len(symbols), bool)
            kept[merged + 1] = False
            symbols, owner, rank = symbols[kept], owner[kept], rank[kept]
            # Only the pairs on both sides of a new symbol have another rank now.
            new = merged - np.arange(len(merged))
            changed = np.concatenate([new, new[new > 0] - 1])
            after = np.minimum(changed + 1, len(symbols) - 1)
            same = (owner[changed] == owner[after]) & (changed != after)
            rank[changed] = np.where(same, self.ranks(symbols[changed], symbols[after]), _NONE)
        return counts


class TokenCounter(dict):
    """Counts the tokens of texts; as a mapping, the number of symbols of pre-tokens seen before."""

    def __init__(self, merges: PairMerges) -> None:
        super().__init__()
        self.merges = merges
        self.pre_token = regex.compile(PRE_TOKEN)
        self.recent = _recent_letters()
        self.library = pre_tokenizers.ByteLevel(add_prefix_space=False)
        longest_first = sorted(merges.added, key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, longest_first)) or r"(?!)")

    def pre_tokens(self, text: str) -> list[str]:
        """The pre-tokens of ``text``; where the newest letters occur, as the tokenizer library cuts them."""
        if text.isascii() or self.recent.isdisjoint(text):
            return self.pre_token.findall(text)
        return [text[a:b] for _, (a, b) in self.library.pre_tokenize_str(text)]

    def count(self, texts: Sequence[str]) -> list[int]:
        """The number of tokens of each text; the string of an added token counts as that one token."""
        totals: list[int] = []
        start = size = 0
        for at, text in enumerate(texts):
            size += len(text)
            if size >= _AT_ONCE or at == len(texts) - 1:
                totals += self._count(texts[start : at + 1])
                start, size = at + 1, 0
        return totals

    def _count(self, texts: Sequence[str]) -> list[int]:
        parts = [self.added.split(text) for text in texts]
        words = [[w for part in split for w in self.pre_tokens(part)] for split in parts]
        if len(self) > _KEPT:
            self.clear()
        new = list({w for found in words for w in found}.difference(self))
        counts = dict(zip(new, self.merges.count_symbols([w.encode() for w in new]).tolist(), strict=True))
        self.update(counts)
        totals = [len(split) - 1 + sum(map(self.__getitem__, found)) for split, found in zip(parts, words, strict=True)]
        for word in new:
            if len(word) > _KEPT_LENGTH:
                del self[word]
        return totals


def count_tokens(
    docs: DataFrame,
    vocabulary_path: str,
    limit: int = TOKEN_LIMIT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The length of every whole text: ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit``, without a shuffle.

    ``n_tokens`` is what the tokenizer library gives for the vocabulary without begin and end tokens;
    ``over_limit`` tells whether it is above ``limit``.  NULL and empty texts have no tokens.  Ids may be
    NULL or repeat, and each row is counted on its own; other columns are ignored.  The vocabulary
    file is read where the job is started; workers get its merges, about 24 bytes each.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(PairMerges(file.read()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(sent.value)
        for batch in batches:
            tokens = counter.count([t.as_py() or "" for t in batch.column(1)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    text = F.col(text_column)
    chosen = docs.select(
        F.col(id_column).alias("doc_id"),
        text.alias("text"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
    )
    id_type = chosen.schema["doc_id"].dataType.simpleString()
    counted = chosen.mapInArrow(count, f"doc_id {id_type}, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
