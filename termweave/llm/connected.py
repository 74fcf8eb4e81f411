"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.llm.tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node it is connected to.

    Returns (node, root). Links may repeat, run in either direction or join a
    node to itself. Every step rewires links towards smaller nodes with one
    partial aggregation and one join, so no neighbourhood is ever gathered in
    one place; the number of steps grows with the logarithm of the longest path.
    """
    a, b = links.columns
    edges = materialize(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                        .where("node != root").distinct())
    before = None
    while (now := tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())) != before:
        before = now
        # Large-star: larger neighbours of a node move to its smallest neighbour.
        both = edges.union(edges.select("root", "node")).toDF("centre", "other")
        lowest = both.groupBy("centre").agg(F.min("other").alias("low")).withColumn("low", F.least("low", "centre"))
        large = (both.where("other > centre").join(lowest, "centre")
                 .select(F.col("other").alias("node"), F.col("low").alias("root")).distinct())
        # Small-star: a node and its smaller neighbours move to the smallest of them.
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        edges = materialize(large.join(lowest, "node")
                            .select(F.explode(F.array(F.struct("root", "low"), F.struct(F.col("node").alias("root"), "low"))))
                            .select(F.col("col.root").alias("node"), F.col("col.low").alias("root"))
                            .where("node != root").distinct())
    return edges.union(edges.select("root", "root").distinct())
