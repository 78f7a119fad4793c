"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerflow.plans.tables import durable


EDGES = 50_000  # of a graph for each task, about


def _smallest(pairs: DataFrame) -> DataFrame:
    """Per u, the smallest v (m)."""
    return pairs.groupBy("u").agg(F.min("v").alias("m"))


def _large_star(edges: DataFrame, tasks: int) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).coalesce(tasks)
    m = _smallest(both).select("u", F.least("u", "m").alias("m"))
    larger = both.where(F.col("v") > F.col("u"))
    return larger.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).coalesce(tasks).distinct()


def _small_star(edges: DataFrame, tasks: int) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    m = _smallest(edges)
    hung = edges.join(m, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return hung.union(m.select("u", F.col("m").alias("v"))).coalesce(tasks).distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component): for every id that has an edge, the smallest id it can reach.

    Large-star and small-star steps alternate until each component is a star around its
    smallest id, so the number of rounds grows with the logarithm of the longest path.  A
    node with very many edges costs no more than its edges: minima are combined before the
    shuffle, and adaptive execution splits its side of the join.  The tasks of a round grow
    with the edges, so that a small graph isn't written as many tiny files.  Edges with a
    null end and edges from an id to itself are ignored.
    """
    spark = edges.sparkSession
    now = durable(spark, edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    mark = None
    while True:
        found = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == mark or not found[0]:
            return now.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                now.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
        mark = found
        tasks = -(-found[0] // EDGES)
        now = durable(spark, _small_star(_large_star(now, tasks), tasks).coalesce(tasks))
