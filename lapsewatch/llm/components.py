"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.sources.locations import ensure_checkpoint_dir


def components(edges: DataFrame) -> DataFrame:
    """The smallest vertex reachable from every vertex that has an edge.

    ``edges`` has bigint columns ``a`` and ``b``; direction, repeats and loops
    don't matter.  Returns ``vertex`` and ``component``, one row per vertex.
    Every round moves each vertex's edges to its smallest neighbour, first
    those to larger vertices, then those to smaller ones, until each component
    is a star around its smallest vertex.  That takes about as many rounds as
    the logarithm of the longest path.  A vertex with very many edges is only
    ever reduced to its minimum, never gathered.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    now = (edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
           .distinct().checkpoint())
    before = None
    while (state := _state(now)) != before:
        before = state
        now = _to_smallest(now, larger=True)
        now = _to_smallest(now, larger=False).checkpoint()
    centres = now.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("vertex"), F.col("b").alias("component")).union(centres)


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of each vertex to the smallest of them and the vertex itself."""
    if larger:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")).withColumnRenamed("a", "v")
        moved = edges.join(least, edges.b == least.v).select("a", F.col("m").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "v")
        joined = edges.join(least, edges.a == least.v)
        moved = joined.select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
    return moved.filter("a > b").distinct()
