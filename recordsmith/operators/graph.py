"""Groups of nodes that are connected by links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsmith.session import staged


def components(edges: DataFrame) -> DataFrame:
    """(a, b) for every linked node a that isn't the smallest of its group, b being the smallest node that can be reached from it.

    Links are merged in turns: a node's larger neighbours, then its smaller ones,
    are linked to the smallest it knows. Only smallest values are gathered for a
    node, however many links it has.
    """
    edges = staged(_ordered(edges.select("a", "b")))
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = _ordered(larger)
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = staged(_ordered(smaller.union(least.select("a", F.col("least").alias("b")))))
    return edges


def _ordered(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
