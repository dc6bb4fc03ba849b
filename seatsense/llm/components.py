"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatsense.llm.storage import stored


def _least(edges: DataFrame) -> DataFrame:
    """Edges with the least neighbour of ``u`` (or ``u`` itself); hot vertices are reduced map-side first."""
    least = edges.groupBy(F.col("u").alias("of")).agg(F.min("v").alias("m")).select("of", F.least("of", "m").alias("m"))
    return edges.join(least, F.col("u") == F.col("of")).select("u", "v", "m")


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (least id reachable) of every vertex in ``edges`` (columns ``a``, ``b``).

    Alternating star operations: each vertex hands its larger neighbours, then its smaller ones, to
    the least of them, until every component is a star around its least vertex. The number
    of edges never grows, and each round is written to the shared folder.
    """
    stars = stored(edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    seen = None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _least(both).where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _least(stored(large, "edges"))
        handed = small.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(small.select("u", F.col("m").alias("v")))
        stars = stored(handed.where(F.col("u") != F.col("v")).distinct(), "edges")
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            return stars.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
                stars.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
        seen = now
