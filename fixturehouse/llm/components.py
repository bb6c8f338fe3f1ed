"""Connected components of a graph that is kept in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturehouse.llm.batches import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected ``links`` (a, b), with the
    smallest node as component. Alternates two steps until nothing changes: nodes
    hand the smallest neighbour to their larger neighbours, then to their smaller
    ones. Hubs are no problem: minima are combined before the shuffle."""
    edges, before = stored(links.select("a", "b").filter("a <> b").distinct()), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        down = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(down.union(least.select("a", F.col("m").alias("b"))).filter("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = now
