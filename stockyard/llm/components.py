"""Connected components of large graphs."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.tables import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (a, b: long).

    Alternates two steps until nothing changes: every node connects its larger neighbours,
    then its smaller ones, to the smallest node it knows. The number of rounds grows with
    the logarithm of the graph. Each round is a table on shared storage, joined by a plain
    join that may split nodes with very many neighbours.
    """
    def star(pairs: DataFrame, large: bool) -> DataFrame:
        sides = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else pairs
        least = materialise(sides.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m")), "components-min")
        joined = sides.join(least, "a")
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) if large else (
            joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b"))))
        return materialise(moved.where("a != b").distinct(), "components")

    current = materialise(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    mark = None
    while True:
        current = star(star(current, True), False)
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
