"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import new_run_dir, write_and_reload


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node: ``node``, ``component``.

    ``edges`` has the columns ``a`` and ``b``. In turn, every node points its
    larger and then its smaller neighbours at the smallest one it knows, until
    all edges are stars. Nodes without an edge have no row.
    """
    spark = edges.sparkSession
    edges = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = write_and_reload(edges.distinct(), new_run_dir(spark, "edges"))
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        edges = _contract(edges.union(edges.select("b", "a")), "b > a")
        edges = _contract(edges, "true").distinct()
        edges = write_and_reload(edges, new_run_dir(spark, "edges"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def _contract(edges: DataFrame, moved: str) -> DataFrame:
    """Point each ``a`` and those of its neighbours ``b`` that are ``moved`` at the smallest node it knows."""
    edges = write_and_reload(edges, new_run_dir(edges.sparkSession, "edges"))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")).withColumnRenamed("a", "node")
    # A node's own edge comes with the one to its smallest neighbour.
    both = F.when(F.expr(moved) & (F.col("b") != F.col("least")), F.array("b", "a")).otherwise(F.array("a"))
    return edges.join(least, F.col("a") == F.col("node")).select(F.explode(both).alias("a"), F.col("least").alias("b")).filter("a != b")
