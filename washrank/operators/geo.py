"""Nearest-neighbour search within a distance, without all-pairs joins.

Positions become points on the unit sphere.  Two positions within ``d``
metres are within chord ``c = 2 sin(d / 2R)`` of each other, so cutting 3-D
space into cubes of side ``c`` puts every such pair in the same or an
adjacent cube.  Repeated targets are collapsed first; each query point
looks at its 27 surrounding cubes through an equi-join on the cube key, and
the nearest target is chosen with ``min_by``.  The work per point is bounded
by the targets within about ``2d`` of it, not by the table size, and there
is no special case at the date line or the poles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_008.8


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    la, lo = F.radians(lat), F.radians(lon)
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def valid_position(lat: Column, lon: Column) -> Column:
    """Known, in range and not the (0, 0) placeholder."""
    return (
        lat.isNotNull() & lon.isNotNull() & (F.abs(lat) <= 90) & (F.abs(lon) <= 180)
        & ~((lat == 0) & (lon == 0))
    )


def unswapped(df: DataFrame) -> DataFrame:
    """``df`` with ``lat`` and ``lon`` exchanged where that brings a position
    nearer to the median one: such rows were typed in the wrong order."""
    known = df.filter(valid_position(F.col("lat"), F.col("lon")))
    middle = known.agg(F.percentile_approx("lat", 0.5), F.percentile_approx("lon", 0.5)).first()
    lat, lon = (F.lit(m).cast("double") for m in middle)
    as_typed = F.abs(F.col("lat") - lat) + F.abs(F.col("lon") - lon)
    exchanged = F.abs(F.col("lon") - lat) + F.abs(F.col("lat") - lon)
    wrong = exchanged < as_typed
    return df.withColumns(
        {"lat": F.when(wrong, F.col("lon")).otherwise(F.col("lat")), "lon": F.when(wrong, F.col("lat")).otherwise(F.col("lon"))}
    )


def placed_in(df: DataFrame, lat: tuple[float, float], lon: tuple[float, float]) -> DataFrame:
    """The rows of ``df`` whose position lies within the given limits, with
    ``lat`` and ``lon`` exchanged where only that brings it there."""

    def inside(a: str, b: str) -> Column:
        return F.col(a).between(*lat) & F.col(b).between(*lon)

    straight = inside("lat", "lon")
    found = df.filter(straight | inside("lon", "lat"))
    return found.withColumns(
        {"lat": F.when(straight, F.col("lat")).otherwise(F.col("lon")), "lon": F.when(straight, F.col("lon")).otherwise(F.col("lat"))}
    )


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius_m) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _cube(x: Column, y: Column, z: Column, side: float) -> list[Column]:
    return [F.floor(v / F.lit(side)).cast("long") for v in (x, y, z)]


def nearest_within(
    points: DataFrame,
    targets: DataFrame,
    max_m: float,
    point_id: str,
    target_id: str,
    lat: str = "lat",
    lon: str = "lon",
    radius_m: float = EARTH_RADIUS_M,
) -> DataFrame:
    """For each point with a valid position, the nearest target within
    ``max_m`` metres (ties to the smaller target id): ``point_id``,
    ``target_id`` and ``distance_m``.  Points with no target in reach are
    absent."""
    side = 2 * math.sin(max_m / (2 * radius_m))
    t = targets.filter(valid_position(F.col(lat), F.col(lon))).select(
        F.col(target_id).alias("_tid"), F.col(lat).alias("_tlat"), F.col(lon).alias("_tlon")
    ).distinct()
    tx, ty, tz = unit_vector(F.col("_tlat"), F.col("_tlon"))
    t = t.select("*", *[c.alias(n) for c, n in zip(_cube(tx, ty, tz, side), ("_cx", "_cy", "_cz"))])
    p = points.filter(valid_position(F.col(lat), F.col(lon))).select(
        F.col(point_id).alias("_pid"), F.col(lat).alias("_plat"), F.col(lon).alias("_plon")
    )
    px, py, pz = unit_vector(F.col("_plat"), F.col("_plon"))
    base = _cube(px, py, pz, side)
    offsets = F.array(*[F.array(F.lit(a), F.lit(b), F.lit(c)) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)])
    around = p.select("*", *[b.alias(n) for b, n in zip(base, ("_bx", "_by", "_bz"))]).withColumn("_o", F.explode(offsets))
    around = around.select(
        "_pid", "_plat", "_plon",
        (F.col("_bx") + F.col("_o")[0]).alias("_cx"),
        (F.col("_by") + F.col("_o")[1]).alias("_cy"),
        (F.col("_bz") + F.col("_o")[2]).alias("_cz"),
    )
    pairs = around.join(t, on=["_cx", "_cy", "_cz"], how="inner")
    dist = haversine_m(F.col("_plat"), F.col("_plon"), F.col("_tlat"), F.col("_tlon"), radius_m)
    close = pairs.withColumn("distance_m", dist).filter(F.col("distance_m") <= F.lit(max_m))
    best = close.groupBy("_pid").agg(F.min_by(F.struct("distance_m", "_tid"), F.struct("distance_m", "_tid")).alias("_b"))
    return best.select(
        F.col("_pid").alias(point_id), F.col("_b._tid").alias(target_id), F.col("_b.distance_m").alias("distance_m")
    )
