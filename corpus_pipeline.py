"""Turns raw documents into training tokens: quality, exact copies, near-copies, benchmark leaks, piece ids.

``run(spark, folder)`` takes the folder that holds ``documents.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from layerhouse.llm.decontaminate import drop_leaks
from layerhouse.llm.exact_dedup import drop_exact_duplicates
from layerhouse.llm.quality import keep_good
from layerhouse.llm.queries import tokenizer_model
from layerhouse.llm.sentencepiece_fst import encode_documents
from layerhouse.llm.simhash import drop_near_duplicates
from layerhouse.session import checkpoint_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies: three-word shingles, fingerprints at most 3 bits apart."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document that is left."""
    return encode_documents(docs, tokenizer_model())


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("SimHash near-dedup", dissimilar_documents),
    ("benchmark decontamination", clean_documents),
    ("SentencePiece encoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's rows are stored in the checkpoint folder for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    target = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for at, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{at}")
        docs = spark.read.parquet(f"{target}/{at}")
    return docs
