"""Operators checked against brute-force versions on small built rows."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from layerhouse.functions.numeric import rounded_mean
from layerhouse.operators import add_surrogate_key, keep_latest
from layerhouse.operators.heavy import heavy_hitters
from layerhouse.operators.lookup import lookup_keys


def test_surrogate_keys_are_dense_and_ordered(spark):
    rnd = random.Random(7)
    # A hot value (a third of the rows), NULLs and exact repeats.
    ids = [rnd.randint(0, 50) for _ in range(600)] + [7] * 300 + [None] * 40
    data = [(i, f"v{rnd.randint(0, 3)}") for i in ids]
    df = spark.createDataFrame(data, "id long, v string").repartition(5)
    for parts in (1, 3, 16):
        keyed = add_surrogate_key(df, "k", [F.col("id").asc_nulls_last()], num_partitions=parts)
        got = keyed.df.collect()
        assert keyed.rows == len(data)
        assert sorted(r.k for r in got) == list(range(1, len(data) + 1))
        ordered = [r.id for r in sorted(got, key=lambda r: r.k)]
        expected = sorted(ids, key=lambda x: (x is None, x if x is not None else 0))
        assert ordered == expected
        assert Counter((r.id, r.v) for r in got) == Counter(data)


def test_keep_latest_null_newest_and_null_keys(spark):
    data = [(1, None), (1, "2024-01-01"), (2, "2024-01-01"), (2, "2024-02-01"), (None, "2020-01-01"), (None, None)]
    df = spark.createDataFrame(data, "k long, d string").withColumn("d", F.col("d").cast("date"))
    out = {r.k: r.d for r in keep_latest(df, ["k"], "d").collect()}
    assert len(out) == 3
    assert out[1] is None and str(out[2]) == "2024-02-01" and out[None] is None


def test_salted_lookup_equals_broadcast_lookup(spark):
    rnd = random.Random(3)
    fact = [(i, rnd.choice([1, 1, 1, 2, 3, 4, None, 99])) for i in range(2000)]
    dim = [(1, 100), (2, 200), (2, 201), (3, 300), (4, 400)]  # key 2 matches twice
    f = spark.createDataFrame(fact, "line long, cust long")
    d = spark.createDataFrame(dim, "cust_id long, cust_key long")
    small = lookup_keys(f, d, "cust", "cust_id", ["cust_key"], lookup_rows=len(dim))
    salted = lookup_keys(
        f, d, "cust", "cust_id", ["cust_key"], lookup_rows=len(dim), broadcast_max_rows=0, salt_buckets=5
    )
    expected = Counter()
    for line, cust in fact:
        matches = [k for c, k in dim if c == cust]
        for k in matches or [None]:
            expected[(line, cust, k)] += 1
    assert Counter(tuple(r) for r in small.collect()) == expected
    assert Counter(tuple(r) for r in salted.collect()) == expected


def test_heavy_hitters_match_exact_counts(spark):
    rnd = random.Random(11)
    keys = [1] * 300 + [2] * 40 + [3] * 12 + [None] * 50 + [rnd.randint(10, 4000) for _ in range(3600)]
    df = spark.createDataFrame([(k,) for k in keys], "c long")
    got = {r.c: r.line_count for r in heavy_hitters(df, "c", 0.01).collect()}
    counts = Counter(k for k in keys if k is not None)
    n = len(keys)
    assert {k for k, v in counts.items() if v >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.005 * n and got[k] == counts[k] for k in got)


def test_rounded_mean_half_away_from_zero(spark):
    cases = [(5, 2, 0, "3"), (-5, 2, 0, "-3"), (1, 8, 2, "0.13"), (-1, 8, 2, "-0.13"), (2, 3, 1, "0.7")]
    df = spark.createDataFrame([(t, c) for t, c, _, _ in cases], "t long, c long")
    for (t, c, places, want), row in zip(cases, df.collect()):
        got = spark.range(1).select(rounded_mean(F.lit(t), F.lit(c), places).alias("m")).first().m
        assert str(got) == want, (t, c, places)
    assert spark.range(1).select(rounded_mean(F.lit(1), F.lit(0), 2).alias("m")).first().m is None


def test_frame_forms(spark):
    from datetime import date

    from layerhouse.operators import derive_validity, split_composite_key, trim_columns

    df = spark.createDataFrame(
        [("AB-CD-XY-1", " a\t", date(2020, 1, 1)), ("AB-CD-XY-1", "b ", date(2020, 3, 1)), ("AB-CD", None, None)],
        "k string, s string, d date",
    )
    out = derive_validity(split_composite_key(trim_columns(df, ["s"]), "k", "cat", "num"), ["k"], "d", "end")
    got = sorted((tuple(r) for r in out.collect()), key=str)
    assert got == sorted(
        [
            ("AB-CD-XY-1", "a\t", date(2020, 1, 1), "AB_CD", "XY-1", date(2020, 2, 29)),
            ("AB-CD-XY-1", "b", date(2020, 3, 1), "AB_CD", "XY-1", None),
            ("AB-CD", None, None, "AB_CD", "", None),
        ],
        key=str,
    )


def test_left_join_on_key_spreads_nulls_and_matches_plain_join(spark):
    from layerhouse.operators.lookup import left_join_on_key

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = spark.createDataFrame(
            [(1, "a"), (2, "b"), (None, "c"), (None, "c"), (3, None), (4, "d")], "k long, v string"
        )
        right = spark.createDataFrame([(1, "x"), (1, "y"), (3, "z"), (None, "n")], "rk long, w string")
        got = Counter(tuple(r) for r in left_join_on_key(left, right, "k", "rk").collect())
        want = Counter(tuple(r) for r in left.join(right, left.k == right.rk, "left").collect())
        assert got == want
        assert got[(None, "c", None, None)] == 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_left_join_on_key_shuffles_the_rows_once_for_several_tables(spark):
    from layerhouse.operators.lookup import left_join_on_key

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (None, "c"), (3, None)], "k long, v string")
        first = spark.createDataFrame([(1, "x"), (1, "y"), (3, "z"), (None, "n")], "rk long, w string")
        second = spark.createDataFrame([(1, 5), (2, 6), (2, 7), (None, 8)], "sk long, n int")
        joined = left_join_on_key(left, first, "k", "rk", also=[(second, "sk")])
        want = left.join(first, left.k == first.rk, "left").join(second, left.k == second.sk, "left")
        assert Counter(tuple(r) for r in joined.collect()) == Counter(tuple(r) for r in want.collect())
        again = left_join_on_key(left, first, "k", "rk", also=[(second, "sk")])
        assert again._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 3
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_salted_inner_lookup_equals_broadcast(spark):
    rnd = random.Random(5)
    fact = [(i, rnd.choice([7, 7, 7, 7, 8, 9, None, 42])) for i in range(1500)]
    dim = [(7, "de"), (8, "fr"), (9, None), (9, "us")]
    f = spark.createDataFrame(fact, "line long, k long")
    d = spark.createDataFrame(dim, "k long, country string")
    small = lookup_keys(f, d, "k", "k", ["country"], lookup_rows=len(dim), how="inner")
    salted = lookup_keys(
        f, d, "k", "k", ["country"], lookup_rows=None, broadcast_max_rows=0, salt_buckets=4, how="inner"
    )
    expected = Counter((line, k, c) for line, k in fact for dk, c in dim if dk == k)
    assert Counter(tuple(r) for r in small.collect()) == expected
    assert Counter(tuple(r) for r in salted.collect()) == expected


def test_lead_within_equals_window_with_a_hot_group(spark):
    from pyspark.sql import Window

    from layerhouse.operators.ordered import has_hot_key, lead_within

    rnd = random.Random(1)
    rows = [
        ("hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", "c", None]), rnd.choice([None, *range(30)]), i)
        for i in range(1500)
    ]
    df = spark.createDataFrame(rows, "k string, s int, id long")
    order = [F.col("s").asc_nulls_last(), F.col("id").asc_nulls_last()]
    got = lead_within(df, ["k"], order, "s", "nxt", num_partitions=6)
    want = df.withColumn("nxt", F.lead("s").over(Window.partitionBy("k").orderBy(*order)))
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())
    assert has_hot_key(df, ["k"], min_rows=100)
    assert not has_hot_key(df, ["k"])  # the hot group is still small enough for one task
    assert not has_hot_key(spark.range(2000).withColumnRenamed("id", "k"), ["k"], 8, min_rows=100)


def test_products_with_hot_key_match_plain_window(spark, odd):
    import os

    from layerhouse.plans.silver import clean_products
    from layerhouse.sources import read_bronze

    products = read_bronze(spark, odd, ["crm_prd_info"])["crm_prd_info"]
    plain = Counter(tuple(r) for r in clean_products(products, split_hot_keys=False).collect())
    split = Counter(tuple(r) for r in clean_products(products, split_hot_keys=True).collect())
    assert plain == split
    assert os.path.isdir(odd)


def test_rank_within_equals_window_rank(spark):
    from pyspark.sql import Window

    from layerhouse.operators.ordered import rank_within

    rnd = random.Random(9)
    rows = [
        (i, "hot" if rnd.random() < 0.5 else rnd.choice(["a", "b", None]), rnd.choice([None, *range(40)]))
        for i in range(1200)
    ]
    df = spark.createDataFrame(rows, "id long, g string, v long")
    got = rank_within(df, ["g"], "v", "r", num_partitions=5)
    want = df.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())).cast("int"))
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())
