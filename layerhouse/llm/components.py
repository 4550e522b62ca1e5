"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.session import materialize


def _join_minimum(edges: DataFrame, minimum: DataFrame) -> DataFrame:
    """``edges`` with the smallest neighbour of ``a``.

    The hash beside the node makes Spark shuffle both sides for the join, so that it can split a
    node with very many edges.
    """
    minimum = minimum.select(F.col("a").alias("_a"), "low")
    return edges.join(minimum, (F.xxhash64("a") == F.xxhash64("_a")) & (F.col("a") == F.col("_a")))


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node in ``edges`` (columns ``a`` and ``b``): ``node`` and ``component``.

    ``component`` is the smallest node of the component.  Edges have no direction and may repeat;
    they must not be NULL.  Each round ties every node to smaller ones it can reach in two steps,
    until all edges point at their component; the number of rounds grows with the logarithm of
    the number of nodes.  Rounds are written to the checkpoint folder.
    """
    edges = materialize(edges.where("a <> b").select("a", "b").distinct())
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        seen = state
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = _join_minimum(both, low).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = _join_minimum(large, low).where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = materialize(small.union(low.select("a", "low")).where("a <> b").distinct())
