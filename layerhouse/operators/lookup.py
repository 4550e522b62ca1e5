"""Swap a fact's business keys for dimension surrogate keys.

A left join keeps every fact row: a miss gives a NULL key, several matches
multiply the row.  The lookup side is broadcast only when its exact row count
(known from the checkpointed dimension) is under ``broadcast_max_rows``; an
unknown row count never broadcasts.
Beyond that the join is shuffled, and keys that hold more than one
partition's share of the fact rows (proposed by a frequent-items sketch and
counted exactly) are salted: their fact rows are spread over
``salt_buckets`` buckets and their dimension rows copied into every bucket, so
no reducer receives a whole hot key.  Fact rows with a NULL key never match
and are spread the same way.  The fact rows are not sorted for this join, so a
task's memory depends on its share of the dimension and not of the fact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.session import materialize, shuffle_partitions

DEFAULT_BROADCAST_MAX_ROWS = 2_000_000


def lookup_keys(
    fact: DataFrame,
    lookup: DataFrame,
    fact_key: str,
    lookup_key: str,
    values: Sequence[str],
    lookup_rows: int | None,
    broadcast_max_rows: int | None = None,
    salt_buckets: int | None = None,
    how: str = "left",
    hot: Sequence | None = None,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Joins ``lookup[values]`` onto ``fact`` where ``fact[fact_key] == lookup[lookup_key]``.

    ``how`` is ``"left"`` (keep unmatched fact rows with NULL values) or
    ``"inner"`` (drop them).  ``hot`` names the keys to salt, if they are known (see :func:`likely_hot_keys`).
    Their rows are spread by the columns ``spread_by`` (default: all).
    """
    if broadcast_max_rows is None:
        broadcast_max_rows = DEFAULT_BROADCAST_MAX_ROWS
    if how not in ("left", "inner"):
        raise ValueError(f"unsupported join type {how!r}")
    side = lookup.select(F.col(lookup_key).alias("_lookup_key"), *values).where(
        F.col("_lookup_key").isNotNull()
    )
    if lookup_rows is not None and lookup_rows <= broadcast_max_rows:
        joined = fact.join(F.broadcast(side), F.col(fact_key) == F.col("_lookup_key"), how)
        return joined.drop("_lookup_key")
    return _salted_join(fact, side, fact_key, values, salt_buckets, how, hot, spread_by)


def flag_known_keys(fact: DataFrame, lookup: DataFrame, key: str, flag: str, lookup_rows: int | None) -> DataFrame:
    """Adds ``flag`` to ``fact``: True where ``lookup`` has the row's integer ``key``, NULL where it has not or the key is NULL.

    If ``lookup`` is too large to be broadcast, its keys are packed into one row per 64 consecutive numbers.  Surrogate
    keys are dense, so that is a 64th of the rows.  If even those are too many, the different keys of ``fact`` are compared
    with ``lookup``, and the rows are flagged by the keys that it lacks, which are few as a rule.
    """
    if lookup_rows is not None and lookup_rows <= DEFAULT_BROADCAST_MAX_ROWS:
        return lookup_keys(fact, lookup.select(key, F.lit(True).alias(flag)), key, key, [flag], lookup_rows)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col(key).bitwiseAND(F.lit(63)).cast("int"))
    block = F.shiftright(F.col(key), 6).alias("_block")
    packed = materialize(lookup.where(F.col(key).isNotNull()).groupBy(block).agg(F.bit_or(bit).alias("_known_bits")))
    blocks = packed.count()
    if blocks <= DEFAULT_BROADCAST_MAX_ROWS:
        marked = lookup_keys(fact.select("*", block), packed, "_block", "_block", ["_known_bits"], blocks)
        return marked.select(*fact.columns, F.when(F.col("_known_bits").bitwiseAND(bit) != 0, F.lit(True)).alias(flag))
    used = fact.select(F.col(key).alias("_used_key")).where(F.col("_used_key").isNotNull()).distinct()
    known = lookup.select(F.col(key).alias("_known_key"))
    lacking = materialize(
        used.join(known, F.col("_used_key") == F.col("_known_key"), "left_anti").withColumn("_lacking", F.lit(True))
    )
    marked = lookup_keys(fact, lacking, key, "_used_key", ["_lacking"], lacking.count())
    found = F.when(F.col(key).isNotNull() & F.col("_lacking").isNull(), F.lit(True))
    return marked.select(*fact.columns, found.alias(flag))


def hot_keys(df: DataFrame, key: str, min_share: float) -> list:
    """Values of ``key`` held by more than ``min_share`` of the rows (NULL never counts).

    Spark's frequent-items sketch (one pass, at most ``1 / min_share``
    counters per partition) proposes candidates, possibly with false
    positives; one more pass counts the candidates exactly, grouping every
    other row together, so at most ``1 / min_share + 1`` rows reach the
    driver.
    """
    sketch = df.where(F.col(key).isNotNull()).stat.freqItems([key], min_share)
    found = sketch.first()
    candidates = [v for v in (found[0] if found else []) if v is not None]
    if not candidates:
        return []
    grouped = (
        df.groupBy(F.when(F.col(key).isin(candidates), F.col(key)).alias("_candidate"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .collect()
    )
    total = sum(r["_rows"] for r in grouped)
    return [
        r["_candidate"]
        for r in grouped
        if r["_candidate"] is not None and r["_rows"] > min_share * total
    ]


def likely_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[str, list]:
    """For each of ``keys``, all values that may hold more than one partition's share of the rows, found in one pass.

    The frequent-items sketch misses none but may name others as well, at most as many as there are partitions.
    Salting those too only copies a few more dimension rows, which costs less than counting them in another pass.
    """
    share = max(1e-4, 1.0 / shuffle_partitions(df.sparkSession))
    found = df.stat.freqItems(list(keys), share).first()
    return {key: [v for v in (found[i] if found else None) or [] if v is not None] for i, key in enumerate(keys)}


def _salted_join(
    fact: DataFrame,
    side: DataFrame,
    fact_key: str,
    values: Sequence[str],
    buckets: int | None,
    how: str,
    hot: Sequence | None = None,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    spark = fact.sparkSession
    parts = shuffle_partitions(spark)
    buckets = buckets or parts
    if hot is None:
        hot = hot_keys(fact, fact_key, max(1e-4, 1.0 / parts))
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by or fact.columns]), F.lit(buckets))
    is_hot = F.col(fact_key).isin(hot) if hot else F.lit(False)
    salted_fact = fact.withColumn(
        "_salt", F.when(is_hot | F.col(fact_key).isNull(), spread).otherwise(F.lit(0))
    )
    side_hot = F.col("_lookup_key").isin(hot) if hot else F.lit(False)
    # The fact may have been built from this very dimension, so the looked-up columns get new names.
    renamed = [F.col(v).alias(f"_looked_up_{i}") for i, v in enumerate(values)]
    salted_side = side.select("_lookup_key", *renamed).withColumn(
        "_side_salt",
        F.explode(
            F.when(side_hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
        ),
    )
    cond = (F.col(fact_key) == F.col("_lookup_key")) & (F.col("_salt") == F.col("_side_salt"))
    looked_up = [F.col(f"_looked_up_{i}").alias(v) for i, v in enumerate(values)]
    # Hashing a task's share of the dimension takes far less memory than sorting its share of the fact.
    return salted_fact.join(salted_side.hint("shuffle_hash"), cond, how).select(*fact.columns, *looked_up)


def left_join_on_key(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    spread: int | None = None,
    also: Sequence[tuple[DataFrame, str]] = (),
) -> DataFrame:
    """``left`` left-joined to ``right`` on one key, with NULL-key rows spread over reducers.

    A NULL key never matches, but in a shuffled join every NULL-key row would
    hash to the same reducer.  The join runs on (key is NULL, key or a row hash)
    instead: a NULL-key row carries its hash in ``spread`` buckets and a flag
    that no right-hand row has, so it still matches nothing while the rows are
    spread evenly.  One pass, no union.

    ``also`` names further tables and their keys to join on the same ``left_key``; ``left`` is shuffled once for all.
    """
    n = spread or shuffle_partitions(left.sparkSession)
    key = F.col(left_key)
    key_type = left.schema[left_key].dataType
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(n)).cast(key_type)
    joined = left.select("*", key.isNull().alias("_key_missing"), F.coalesce(key, bucket).alias("_join_key"))
    for table, table_key in [(right, right_key), *also]:
        keyed = table.where(F.col(table_key).isNotNull()).select(
            "*", F.lit(False).alias("_r_key_missing"), F.col(table_key).alias("_r_join_key")
        )
        cond = (F.col("_key_missing") == F.col("_r_key_missing")) & (F.col("_join_key") == F.col("_r_join_key"))
        joined = joined.join(keyed, cond, "left").drop("_r_key_missing", "_r_join_key")
    return joined.drop("_key_missing", "_join_key")
