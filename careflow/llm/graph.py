"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of links (a, b), two longs; the component is its smallest node.

    Nodes are hung below ever smaller neighbours, alternating between larger and smaller ones, until each
    component is a star. Every round shuffles links only and writes them to the shared folder.
    """
    canonical = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = stored(links.where("a <> b").select(*canonical).distinct(), "links")
    before = None
    while (state := links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = (links.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m")), F.struct(F.col("b").alias("a"), F.col("m")))).alias("x"))
            .where("x.a <> x.m").select("x.a", F.col("x.m").alias("b")).distinct())
        links = stored(links, "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
