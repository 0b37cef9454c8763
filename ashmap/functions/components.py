"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ashmap.session import drop_copy, write_copy


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """node and root (the smallest node it is connected with) of every node that has a link.

    ``links`` has long columns a and b; direction, repeats and self-links don't matter. Alternates
    two steps until nothing changes: each node passes its smallest neighbour to its larger
    neighbours, then to its smaller ones. Links never outnumber those of the step before by more
    than the nodes, and a round's result is written, so a lost executor costs one round at most.
    """
    edges, path = write_copy(spark, links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        old = path
        edges, path = write_copy(spark, small)
        drop_copy(spark, old)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.groupBy("a").agg(F.min("b").alias("root")).withColumnRenamed("a", "node")
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
