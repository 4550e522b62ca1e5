"""Property tests on generated rows: keys, deduplication and row-preserving repairs."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from layerhouse.operators import add_surrogate_key, keep_latest
from layerhouse.plans.silver import repair_sales
from layerhouse.schemas import bronze_schema

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

ids = st.one_of(st.none(), st.integers(min_value=-3, max_value=6))
small_ints = st.one_of(st.none(), st.integers(min_value=-5, max_value=50))


@SETTINGS
@given(values=st.lists(st.tuples(ids, st.sampled_from(["a", "b", None])), max_size=60), parts=st.integers(1, 9))
def test_keys_dense_in_order_for_any_partitioning(spark, values, parts):
    df = spark.createDataFrame(values, "id long, v string")
    keyed = add_surrogate_key(df, "k", [F.col("id").asc_nulls_last()], num_partitions=parts)
    got = keyed.df.collect()
    assert keyed.rows == len(values)
    assert sorted(r.k for r in got) == list(range(1, len(values) + 1))
    in_key_order = [r.id for r in sorted(got, key=lambda r: r.k)]
    assert in_key_order == sorted((r[0] for r in values), key=lambda x: (x is None, x or 0))


@SETTINGS
@given(values=st.lists(st.tuples(ids, st.one_of(st.none(), st.integers(0, 4)), st.sampled_from(["x", "y"])), max_size=40))
def test_keep_latest_is_idempotent_and_one_per_key(spark, values):
    df = spark.createDataFrame(values, "k long, d int, v string")
    once = keep_latest(df, ["k"], "d")
    twice = keep_latest(once, ["k"], "d")
    got = Counter(tuple(r) for r in once.collect())
    assert got == Counter(tuple(r) for r in twice.collect())
    assert sorted(Counter(r[0] for r in got.elements()).values()) == [1] * len({v[0] for v in values})


@SETTINGS
@given(values=st.lists(st.tuples(small_ints, small_ints, small_ints), max_size=40))
def test_sales_repair_keeps_every_line(spark, values):
    rows = [("SO1", "P", 1, None, None, None, s, q, p) for s, q, p in values]
    df = spark.createDataFrame(rows, bronze_schema("crm_sales_details"))
    out = repair_sales(df).collect()
    assert len(out) == len(values)
    for (s, q, p), r in zip(values, out):
        assert r.sls_quantity == q
        if p is not None and p > 0:
            assert r.sls_price == p
