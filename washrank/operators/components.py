"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from washrank.workspace import materialize


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Tie every neighbour ``b`` of ``a`` to the smallest node around ``a``."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return edges.join(smallest, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of
    ``edges`` (columns ``a`` and ``b``, in any direction).

    Alternates two steps until nothing changes: larger neighbours are tied to
    the smallest node around them, then smaller ones.  The diameter shrinks
    geometrically, no step gathers a node's neighbours in one place, and each
    round is stored, so a lost executor costs at most one round.
    """
    tied = F.struct(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now = materialize(edges.filter("a <> b").select(tied.alias("e")).select("e.*").distinct())
    before = None
    while True:
        # Every neighbour above a node moves to the smallest node around it.
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).filter("b > a AND b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Then a node and all below it move to the smallest below it.
        small = _to_smallest(large)
        moved = small.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).filter("a <> b")
        now = materialize(moved.distinct())
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
