"""Connected components of an edge list, by joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of `edges` (a, b): columns node, component.

    Each step links all larger neighbours of a node to its smallest neighbour, then all
    smaller ones; the number of steps grows with the logarithm of the longest path.
    Edge lists stay in reliable checkpoints, the given one included: each step reads its list several times, and a list
    that depends on the order of rows would hold other edges each time.  A hub's edges are never gathered in one row.
    """
    edges = edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high <> low").distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "next")
        least = both.groupBy("node").agg(F.min("next").alias("least")).withColumn("least", F.least("node", "least"))
        large = both.where("next > node").join(least, "node").select(F.col("next").alias("high"), F.col("least").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").select(F.explode(F.array(
            F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")),
        )).alias("edge")).select("edge.*").where("high <> low").distinct()
        edges = small.checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = now
