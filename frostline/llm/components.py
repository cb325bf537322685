"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from frostline.session import materialize


def _signature(edges: DataFrame):
    return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def _star(pairs: DataFrame, keep) -> DataFrame:
    """Link the neighbours of each ``a`` to the smallest node around it."""
    low = pairs.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    linked = pairs.join(low, "a").filter(keep).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return linked.unionByName(low.select("a", F.col("low").alias("b"))).filter("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: columns ``node``, ``root``.

    ``edges`` has columns ``a`` and ``b`` of one orderable type; nodes without
    an edge to another node do not appear. Each pass hooks the larger
    neighbours of every node, then the smaller ones, onto the smallest, until
    all components are stars. Passes grow with the logarithm of the size and
    are checkpointed, so neither lineage nor any group is held in one place.
    """
    edges = materialize(edges.select("a", "b").filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _signature(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both, F.col("b") > F.col("a"))
        edges = materialize(_star(large, F.lit(True)))
        after = _signature(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
