"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classledger.llm.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every node with an edge; ``edges`` has long ``a`` and ``b``.

    Each step links the neighbours of a node to the smallest of them, first the
    larger neighbours, then the smaller ones, until every component is a star
    around its smallest id. Steps are written tables, minima are pre-aggregated,
    and only two totals reach the driver.
    """
    edges = stage(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("m"))
        larger = both.filter("b > a").join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.filter("a != b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), "m")
        smaller = larger.join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stage(smaller.filter("a != b").unionByName(least.select(F.col("node").alias("a"), F.col("m").alias("b"))).distinct(), "edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
