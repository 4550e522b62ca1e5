"""Jobs over the stored tables, one function each: ``(spark, folder of <table>.parquet) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerhouse.llm.decontaminate import find_leaks
from layerhouse.llm.exact_dedup import exact_duplicates
from layerhouse.llm.lexical_search import best_documents
from layerhouse.llm.manifest import build_manifest, row_digest
from layerhouse.llm.personal_data import find_personal_data
from layerhouse.llm.quality import classify_quality
from layerhouse.llm.reshard import ROW_OVERHEAD, reshard
from layerhouse.llm.secret_scan import find_secrets
from layerhouse.llm.sentencepiece_fst import encode_documents
from layerhouse.llm.simhash import simhash_groups
from layerhouse.llm.token_counts import count_tokens
from layerhouse.llm.url_filter import UrlRule, judge_urls

SHARDS = 40
URL_RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
TOKENIZER_FILE = "piece_bpe_32k.model"
VOCABULARY_FILE = "byte_bpe_50k.json"


def tokenizer_model(file: str = TOKENIZER_FILE) -> str:
    """Path of a tokenizer file, by default the SentencePiece model, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_duplicates(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its place in 40 shards of nearly equal bytes."""
    placed = reshard(spark, f"{folder}/documents.parquet", SHARDS)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the secrets in its text."""
    return find_secrets(_table(spark, folder, "documents"))


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and its group of near-duplicates."""
    return simhash_groups(_table(spark, folder, "documents"), shingle_words=3, max_distance=3)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, with a check that they decode to its text."""
    return encode_documents(_table(spark, folder, "documents"), tokenizer_model())


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in a document, one row per document and item."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality score and whether it is kept."""
    return classify_quality(_table(spark, folder, "documents"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the personal data in its text."""
    return find_personal_data(_table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with the verdict on its URL."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of tokens under the byte-level vocabulary."""
    return count_tokens(_table(spark, folder, "documents"), tokenizer_model(VOCABULARY_FILE))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that rank highest for each benchmark item."""
    return best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof in the manifest of all documents, tried on texts of which half have lost their line breaks."""
    changed = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(2)) == 0
    text = F.when(changed, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    before = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    docs = _table(spark, folder, "documents")
    claimed = {"claimed": row_digest(*before, text)}
    return build_manifest(docs, row_digest(*before, F.col("text")), "source", "doc_id", claimed).check("claimed")
