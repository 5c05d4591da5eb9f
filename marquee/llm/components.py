"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import cut_lineage


def _larger_first(links: DataFrame, a: str, b: str) -> DataFrame:
    return links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that has a link; a component is named by its smallest node.

    Alternates two steps that keep the components and shrink their depth.
    First every node points its larger neighbours to its smallest neighbour,
    then its smaller ones and itself.  The rounds grow with the logarithm of
    the longest chain.  Neighbours are combined with ``min`` before they are
    shuffled, so a node with very many links is no heavy task.  Links to
    oneself and repeated links are allowed; no links give no rows.
    """
    links = cut_lineage(_larger_first(links, a, b))
    before, now = None, _state(links)
    while now != before:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        outer = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        smallest = outer.groupBy("a").agg(F.min("b").alias("m"))
        inner = outer.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = cut_lineage(_larger_first(inner.unionByName(smallest.withColumnRenamed("m", "b")), "a", "b"))
        before, now = now, _state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
