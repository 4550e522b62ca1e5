"""The corpus pipeline on stored documents with planted copies, benchmark items and odd rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run


def _store(documents, benchmark, folder):
    documents.write.parquet(f"{folder}/documents.parquet")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    return [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark")]


def test_planted_documents(spark, tables, tmp_path):
    documents, benchmark = tables
    clean = run(spark, _store(documents, benchmark, tmp_path / "plain"))
    long_ones = clean.where("n_ids > 500").orderBy("doc_id").limit(3)
    a, b, c = [r.doc_id for r in long_ones.collect()]
    texts = {r.doc_id: r.text for r in documents.where(F.col("doc_id").isin(a, b, c)).collect()}
    item = benchmark.orderBy("item_id").first().text
    # Copies and odd rows made up for the test; ids from 1,000,000 on are free.
    planted = {
        1_000_001: texts[a].upper() if texts[a].isascii() else texts[a],
        1_000_002: texts[b] + " end",
        1_000_003: f"{texts[c][:2000]} {item} {texts[c][2000:]}",
        1_000_004: None,
        1_000_005: "",
        1_000_006: " \n\t ",
    }
    added = spark.createDataFrame(list(planted.items()), "doc_id bigint, text string")
    # Further columns have names that the operators use themselves.
    more = documents.unionByName(added, allowMissingColumns=True)
    for name in ("kept", "score", "fingerprint", "component_id", "item_id", "ids", "_dropped_id", "_row"):
        more = more.withColumn(name, F.lit("x"))
    found = run(spark, _store(more, benchmark, tmp_path / "more"))
    ids = [r.doc_id for r in found.select("doc_id").collect()]
    assert len(ids) == len(set(ids))
    # Of exact copies the largest id stays, of near-copies the smallest.
    assert 1_000_001 in ids and a not in ids
    assert b in ids and 1_000_002 not in ids
    assert 1_000_003 not in ids
    assert sum(i in ids for i in (1_000_004, 1_000_005, 1_000_006)) <= 1
    assert found.where("not exact").isEmpty()


def test_empty_tables(spark, tables, tmp_path):
    documents, benchmark = tables
    folder = _store(documents.limit(0), benchmark.limit(0), tmp_path / "empty")
    assert run(spark, folder).count() == 0


def test_stages_keep_the_columns_and_odd_rows_do_not_stop_them(spark, tables, tmp_path):
    documents, benchmark = tables
    nothing = spark.range(5).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in documents.schema])
    folder = _store(nothing, benchmark, tmp_path / "nulls")
    for name, stage in STAGES[:-1]:
        kept = stage(spark, nothing, folder)
        assert kept.columns == documents.columns, name
        assert kept.count() == 5, name
