"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import new_run_dir


def connected_components(edges: DataFrame, max_rounds: int = 50) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node with an edge.

    ``edges`` has two columns of comparable ids. Alternates two steps until nothing changes:
    each node hands its larger neighbours to its smallest one, then its smaller ones. Every step
    is an aggregate and a join on the node, so a node with very many links is split like any
    skewed join key. The edges and each round are written to the shared folder.
    """
    spark, base = edges.sparkSession, new_run_dir(edges.sparkSession, "components")
    a, b = edges.columns
    (edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
     .where("u <> v").distinct().write.parquet(f"{base}/edges"))
    edges = spark.read.parquet(f"{base}/edges")
    seen = None
    for step in range(max_rounds):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        path = f"{base}/{step}"
        small.unionByName(lowest.withColumnRenamed("m", "v")).distinct().write.parquet(path)
        edges = spark.read.parquet(path)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            return (edges.unionByName(edges.select(F.col("v").alias("u"), "v")).distinct()
                    .select(F.col("u").alias("node"), F.col("v").alias("component")))
        seen = now
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
