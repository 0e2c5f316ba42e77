"""Connected components of a large edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.session import fresh_dir


def components(edges: DataFrame) -> DataFrame:
    """node and component: the smallest node reachable from each node of edges (a, b).

    Rounds of small and large stars: every node points its larger neighbours, then itself, at the
    smallest neighbour it knows, until nothing changes. The rounds grow with the logarithm of a
    component's length. Each round is written to the shared work folder, so lost executors cost one
    round at most. Edges with a null end are ignored.
    """
    spark = edges.sparkSession
    folder = fresh_dir(spark, "components")
    edges = (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a IS NOT NULL AND b IS NOT NULL AND a > b").distinct())
    before = None
    turn = 0
    while True:
        edges.write.parquet(f"{folder}/{turn}")
        edges = spark.read.parquet(f"{folder}/{turn}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before, turn = state, turn + 1
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _stars(both, F.col("a") < F.col("b"))
        edges = _stars(edges, F.lit(True))
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionAll(edges.select("b", "b")).distinct())


def _stars(edges: DataFrame, moved) -> DataFrame:
    """Point the neighbours b of each a for which ``moved`` holds, and a itself, at a's smallest neighbour."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("to"))
    pairs = edges.join(least, "a")
    return (pairs.where(moved).select(F.col("b").alias("a"), F.col("to").alias("b"))
            .unionAll(least.select("a", F.col("to").alias("b"))).where("a > b").distinct())
