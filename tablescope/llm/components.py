"""Connected components of an edge table, by alternating star contractions.

Every round joins the edges with each vertex's smallest neighbour and hangs
its other neighbours on that one, first for the larger and then for the
smaller neighbours, until every edge leads from a vertex straight to the
smallest vertex of its component.  The number of rounds grows with the
logarithm of the number of vertices, also for long chains.  Nothing is
collected: a vertex with very many neighbours is one key of a join, which
Spark may split, never one row or one list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.sources.tables import materialize


def _hang(neighbours: DataFrame, larger: bool) -> DataFrame:
    """Connect each vertex's larger (or smaller) neighbours, and for the
    smaller ones the vertex itself, with the smallest of the neighbourhood."""
    least = neighbours.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    joined = neighbours.join(least, "u")
    if larger:
        return joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    others = joined.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return others.unionByName(least.select("u", F.col("m").alias("v")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every vertex of ``edges`` (two columns of one orderable type) to
    the smallest vertex it is connected with.

    Returns ``(vertex, component)``, one row per vertex that has an edge to
    another one.  Edges with NULL and loops are ignored; repeated edges and
    either direction count once.
    """
    a, b = edges.columns
    pairs = edges.where(F.col(a) != F.col(b))
    stars = materialize(pairs.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "component_edges")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    before = state(stars)
    while before[0]:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        stars = _hang(_hang(both, larger=True).distinct(), larger=False).distinct()
        stars = materialize(stars, "component_edges")
        after = state(stars)
        if after == before:
            break
        before = after
    return stars.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
