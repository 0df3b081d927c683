"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classwatch.sources.sinks import publish


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) of every linked node that isn't the smallest of its component.

    Nodes are hung on their smallest neighbour, first the larger ones and then the
    smaller ones, until nothing moves; this takes about log(n) steps even for long
    chains. Each step is written to the shared work folder, so that a lost executor
    repeats one step at most. Loops, repeated edges and nulls are ignored.
    """
    spark = edges.sparkSession

    def settle(links: DataFrame) -> tuple[DataFrame, tuple]:
        links = publish(spark, links.where("a > b").distinct(), "components")
        return links, tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    links, now = settle(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")))
    before = None
    while now != before:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        hung = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = hung.groupBy("a").agg(F.min("b").alias("low"))
        pairs = F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
        before = now
        links, now = settle(hung.join(low, "a").select(pairs.alias("link")).select("link.*"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
