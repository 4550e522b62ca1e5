"""The manifest against a plain-Python tree."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from layerhouse.llm import manifest
from layerhouse.llm.manifest import build_manifest, row_digest


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*values):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _climb(digests):
    """The root over ``digests``, and each one's siblings on the way up as (before, after) per level."""
    paths, below = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(i, min(i + 3, len(digests))) for i in range(0, len(digests), 3)]
        for run in runs:
            for at in run:
                for leaf in below[at]:
                    paths[leaf].append(([digests[i] for i in run if i < at], [digests[i] for i in run if i > at]))
        digests = [_hash(*(digests[i] for i in run)) for run in runs]
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
    return (digests or [None])[0], paths


def _checked(rows):
    """What ``check`` returns for rows of (id, source, text, claimed text)."""
    groups = {}
    for i, source, text, claimed in rows:
        groups.setdefault(source, []).append((i is not None, i, _leaf(i, source, text), _leaf(i, source, claimed)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [_climb([leaf for *_, leaf, _ in sorted(groups[g], key=lambda r: (r[0], r[1] or 0, r[2]))]) for g in names]
    root, above = _climb([subroot for subroot, _ in trees])
    for name, (subroot, paths), upper in zip(names, trees, above, strict=True):
        for (_, i, leaf, claimed), path in zip(sorted(groups[name], key=lambda r: (r[0], r[1] or 0, r[2])), paths, strict=True):
            siblings, folded = [], claimed
            for before, after in path + upper:
                siblings += before + after
                folded = _hash(*before, folded, *after)
            yield i, leaf, subroot, root, _hash(*siblings), folded, folded == root


def _same(spark, rows):
    docs = spark.createDataFrame([(*r, "other") for r in rows], "doc_id bigint, source string, text string, new string, root string")
    made = build_manifest(
        docs.repartition(3),
        row_digest(F.col("doc_id"), F.col("source"), F.col("text")),
        "source",
        "doc_id",
        {"new": row_digest(F.col("doc_id"), F.col("source"), F.col("new"))},
    )
    assert sorted(map(str, map(tuple, made.check("new").collect()))) == sorted(map(str, _checked(rows)))


@pytest.mark.parametrize("block", [4, 4096])
def test_groups_of_many_sizes(spark, monkeypatch, block):
    monkeypatch.setattr(manifest, "BLOCK", block)
    pick = random.Random(3)
    sizes = {None: 2, "": 1, "a": 30, "Z": 3, "é": 9, "zz": 10, "page": 82, "pages": 250, "\U0001f600": 4, "￮": 1}
    rows = [(pick.randrange(10**6), g, f"{n}\n", pick.choice([f"{n}\n", f"{n}"])) for g, size in sizes.items() for n in range(size)]
    # NULL ids and texts, repeated rows and a repeated id.
    rows += [(None, "a", None, None), (None, None, "x", "y"), (5, "b", "same", "same"), (5, "b", "same", "same"), (5, "b", "t", "t")]
    _same(spark, rows)


def test_small_tables(spark):
    _same(spark, [])
    _same(spark, [(1, "a", "only", "only")])
    _same(spark, [(1, "a", "long " * 300_000, "long"), (2, "a", "", None)])
    _same(spark, [(1, "a", "x", "x"), (2, "b", "x", "y")])


def test_many_groups(spark):
    _same(spark, [(i, f"group {i % 90}", f"{i}", f"{i % 95}") for i in range(100)])
