"""Text quality without hand-made labels: weak labellers, their estimated accuracy, and a hashed linear scorer.

Simple heuristics vote good, bad or nothing on every document.  They overlap and err, so
expectation-maximisation estimates how often each is right from how they agree, over the vote
counts of all documents.  The estimate gives each vote pattern a probability of
being good.  These probabilities label a bounded sample, on which a logistic
scorer over hashed character trigrams and text statistics is trained.  It scores every
document, also where no heuristic has an opinion.

The number of vote patterns is bounded by the number of labellers, and the sample by
``SAMPLE_DOCUMENTS``; all else stays distributed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerhouse.session import materialize

#: Documents the scorer is trained on, half of them likely good and half likely bad.
SAMPLE_DOCUMENTS = 4000
BUCKETS = 1 << 12
_STATISTICS = 7
_BINS = 16
FEATURES = BUCKETS + _STATISTICS * _BINS
_BYTES_AT_ONCE = 1 << 22
#: Clean characters and words that every text is credited with, so that few of its own say little.
_PRIOR_BYTES, _PRIOR_WORDS = 200, 30


def statistics(text: str) -> np.ndarray:
    """Shares from 0 to 1 that tell prose from junk; zeros for a text without words.

    In order: characters that are no letters, digits or spaces; capitals among characters; words
    that repeat the word before; words without a letter or digit; one minus distinct words
    per word, for a text of few words only; words ending in two or more marks; digits.
    """
    words = text.split()
    if not words:
        return np.zeros(_STATISTICS)
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    counts = np.bincount(data, minlength=256)
    letters_low, capitals, digits = counts[97:123].sum(), counts[65:91].sum(), counts[48:58].sum()
    spaces = counts[9:14].sum() + counts[32]
    other = counts[:128].sum() - letters_low - capitals - digits - spaces
    size, length = len(data) + _PRIOR_BYTES, len(words) + _PRIOR_WORDS
    marked = sum(len(w) > 2 and not (w[-1].isalnum() or w[-2].isalnum()) for w in words)
    return np.array(
        [
            other / size,
            capitals / size,
            sum(map(str.__eq__, words, words[1:])) / length,
            sum(not any(map(str.isalnum, w)) for w in words if len(w) < 4) / length,
            max(0.0, 1 - (len(set(words)) + _PRIOR_WORDS) / (min(len(words), 50) + _PRIOR_WORDS)),
            marked / length,
            digits / size,
        ]
    )


#: Per labeller: statistic, votes good up to, votes bad from.
LABELLERS = ((0, 0.05, 0.10), (1, 0.05, 0.25), (2, 0.03, 0.15), (3, 0.02, 0.08), (4, 0.20, 0.45), (5, 0.05, 0.20))


def votes(shares: np.ndarray) -> str:
    """One character per labeller: ``+`` good, ``-`` bad, ``0`` no opinion."""
    return "".join("+" if shares[s] <= good else "-" if shares[s] >= bad else "0" for s, good, bad in LABELLERS)


def estimate_posteriors(counts: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """The probability of being good for every vote pattern, by expectation-maximisation.

    ``counts`` has the number of documents of each pattern.  The model is one true class per document and,
    per labeller and class, the chances of its three votes.  It starts from the majority vote.
    """
    if not counts:
        return {}
    patterns = list(counts)
    n = np.array([counts[p] for p in patterns], float)
    vote = np.array([["+0-".index(v) for v in p] for p in patterns])
    one_hot = np.eye(3)[vote]  # pattern, labeller, vote
    good = np.clip((1 + (1 - vote).mean(1)) / 2, 0.05, 0.95)
    good[(vote == 2).any(1)] = 0.2
    for _ in range(rounds):
        classes = np.stack([good, 1 - good]) * n
        chances = np.einsum("cp,plv->clv", classes, one_hot) + 0.1
        chances /= chances.sum(2, keepdims=True)
        prior = (classes.sum(1) + 1) / (n.sum() + 2)
        logs = np.log(prior)[:, None] + np.einsum("clv,plv->cp", np.log(chances), one_hot)
        updated = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
        if np.abs(updated - good).max() < 1e-6:
            break
        good = updated
    return dict(zip(patterns, good.tolist(), strict=True))


def hashed_features(text: str) -> np.ndarray:
    """Shares of hashed character trigrams, and one mark per statistic for the bin it is in."""
    features = np.zeros(FEATURES, np.float32)
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    if len(data) > 2:
        trigrams = np.zeros(BUCKETS, np.int64)
        for at in range(0, len(data) - 2, _BYTES_AT_ONCE):
            part = data[at : at + _BYTES_AT_ONCE + 2].astype(np.uint32)
            code = (part[:-2] | part[1:-1] << 8 | part[2:] << 16) * np.uint32(2654435761)
            trigrams += np.bincount(code >> 20, minlength=BUCKETS)
        features[:BUCKETS] = np.sqrt(trigrams / (len(data) - 2))
    bins = np.minimum(np.sqrt(statistics(text)) * _BINS, _BINS - 1).astype(int)
    features[BUCKETS + np.arange(_STATISTICS) * _BINS + bins] = 0.3
    return features


@dataclass(frozen=True)
class QualityModel:
    """Posteriors of the vote patterns, and the weights of the linear scorer (None if there was nothing to train it on)."""

    posteriors: dict[str, float]
    weights: np.ndarray | None
    bias: float

    def score(self, text: str) -> float:
        """The probability that ``text`` is good; an empty text has the score of no evidence."""
        if self.weights is None:
            return self.posteriors.get(votes(statistics(text)), 0.5)
        return float(1 / (1 + np.exp(-(hashed_features(text) @ self.weights + self.bias))))


def fit_scorer(features: np.ndarray, targets: np.ndarray, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic scorer for soft ``targets``, by accelerated gradient steps."""
    weights, bias = np.zeros(features.shape[1], np.float32), 0.0
    look, look_bias = weights, bias
    for step in range(steps):
        error = 1 / (1 + np.exp(-(features @ look + look_bias))) - targets
        new = look - 2.0 * (features.T @ error / len(targets) + 1e-5 * look)
        new_bias = look_bias - 2.0 * float(error.mean())
        speed = step / (step + 3)
        look, look_bias = new + speed * (new - weights), new_bias + speed * (new_bias - bias)
        weights, bias = new, new_bias
    return weights.astype(np.float32), bias


def _texts_with_votes(docs: DataFrame, text_column: str) -> DataFrame:
    @F.pandas_udf(T.StringType())
    def vote(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: votes(statistics(t or "")))

    return docs.select(F.col(text_column).alias("text")).withColumn("votes", vote("text"))


def fit_quality_model(docs: DataFrame, text_column: str = "text", sample: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """Estimates the labellers over all of ``docs`` and trains the scorer on at most ``sample`` of them.

    The sample takes the documents with the smallest text hashes, evenly from likely good and
    likely bad ones.  If one kind is missing, documents score by the posteriors of their votes.
    """
    voted = _texts_with_votes(docs, text_column).select("votes", F.xxhash64("text").alias("order"))
    voted = materialize(voted)
    counts = {r.votes: r["count"] for r in voted.groupBy("votes").count().collect()}
    posteriors = estimate_posteriors(counts)
    likely = {True: [p for p, x in posteriors.items() if x > 0.5], False: [p for p, x in posteriors.items() if x <= 0.5]}
    if not likely[True] or not likely[False]:
        return QualityModel(posteriors, None, 0.0)
    chosen = {
        r.order: posteriors[r.votes]
        for patterns in likely.values()
        for r in voted.where(F.col("votes").isin(patterns)).distinct().orderBy("order").limit(sample // 2).collect()
    }

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [hashed_features(t.as_py() or "").tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made, pa.binary())], ["order", "features"])

    rows = (
        docs.select(F.xxhash64(text_column).alias("order"), F.col(text_column).alias("text"))
        .where(F.col("order").isin(list(chosen)))
        .mapInArrow(featurise, "order bigint, features binary")
        .dropDuplicates(["order"])
        .collect()
    )
    rows.sort()
    features = np.stack([np.frombuffer(r.features, np.float32) for r in rows])
    weights, bias = fit_scorer(features, np.array([chosen[r.order] for r in rows], np.float32))
    return QualityModel(posteriors, weights, bias)


def quality_score(model: QualityModel, text: str | Column) -> Column:
    """The model's probability that a text is good; NULL counts as empty."""
    sent = model

    @F.pandas_udf(T.DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sent.score(t or "")).astype("float64")

    return score(text)


def classify_quality(
    docs: DataFrame, threshold: float = 0.5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id``, ``score`` and ``kept`` (score at or above ``threshold``) for every row of ``docs``.

    NULL and empty texts give no reason to reject and are kept or not by the scorer's bias.
    Ids may be NULL or repeat; other columns are ignored; an empty table gives an empty result.
    """
    model = fit_quality_model(docs, text_column)
    return docs.select(
        F.col(id_column).alias("doc_id"), quality_score(model, F.col(text_column)).alias("score")
    ).withColumn("kept", F.col("score") >= threshold)


def keep_good(docs: DataFrame, threshold: float = 0.5, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is good, with all their columns."""
    model = fit_quality_model(docs, text_column)
    return docs.where(quality_score(model, F.col(text_column)) >= threshold)
