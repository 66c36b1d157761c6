"""Operational views around the priority: crew activity, fault cost,
linking of rows the identifiers could not link, and geographic clusters of
high-priority poles for crews."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from washrank.config import DEFAULT, Settings
from washrank.functions.temporal import period_start
from washrank.operators.geo import nearest_within, unit_vector, unswapped, valid_position


def crew_monthly_washes(washes_linked: DataFrame) -> DataFrame:
    """Per raw crew name and calendar month of the wash: washes, washes
    linked to a register pole, and distinct poles."""
    return washes_linked.groupBy(F.col("crew"), period_start("month", F.col("washed_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_washes"),
        F.count("asset_id").alias("n_linked"),
        F.count_distinct("asset_id").alias("n_poles"),
    )


def fault_risk_cost(risk: DataFrame, cost_per_weight: float = 1000.0) -> DataFrame:
    """Fault risk in money: the time-decayed severity sum (a critical fault
    weighs three low ones, older faults less) times the cost of one unit of
    weight."""
    return risk.select(
        "asset_id",
        "n_low_faults",
        "n_critical_faults",
        "decayed_sum",
        "risk_score",
        (F.col("decayed_sum") * F.lit(float(cost_per_weight))).alias("expected_cost"),
    )


def register_rows_nearby(register: DataFrame, max_m: float = 30.0) -> DataFrame:
    """Register rows without a usable identifier but with a position,
    linked to the nearest identified pole within ``max_m`` metres.  Exchanged
    latitudes and longitudes are put right first."""
    raw = [c for c in ("code", "alt_code", "district", "grid", "asset_type", "lat", "lon", "installed_at") if c in register.columns]
    keyed = unswapped(register.withColumn("_row", F.xxhash64(*[F.col(c) for c in raw])))
    orphans = keyed.filter(~F.col("has_id")).select("_row", "code", "alt_code", "district", "lat", "lon")
    poles = keyed.filter(F.col("has_id")).select(F.col("resolved_id").alias("asset_id"), "lat", "lon")
    near = nearest_within(orphans, poles, max_m, point_id="_row", target_id="asset_id")
    return orphans.join(near, on="_row", how="inner").select(
        F.lit("poles").alias("source_table"), "code", "alt_code", "district", "lat", "lon", "asset_id", "distance_m"
    )


def events_nearby(unmatched: DataFrame, positions: DataFrame, register: DataFrame, max_m: float = 30.0) -> DataFrame:
    """Unmatched event rows linked to the nearest register pole within
    ``max_m`` metres of where the work was done.  Of several ``positions`` of
    one report the southernmost counts; reports without a position or a pole in
    reach are absent."""
    taken = positions.filter(valid_position(F.col("lat"), F.col("lon"))).groupBy(F.col("report_id").alias("event_id"))
    taken = taken.agg(F.min(F.struct("lat", "lon")).alias("_p")).select("event_id", "_p.lat", "_p.lon")
    done = unmatched.join(taken, on="event_id")
    poles = unswapped(register).filter(F.col("has_id")).select(F.col("resolved_id").alias("asset_id"), "lat", "lon")
    near = nearest_within(done, poles, max_m, point_id="event_id", target_id="asset_id")
    return done.join(near, on="event_id").select("source_table", "event_id", "resolved_id", "lat", "lon", "asset_id", "distance_m")


DIGIT_RUN = r"(\p{Nd}{5,})"


def code_fragment(col: str) -> F.Column:
    """The first run of five or more digits of an identifier, else NULL."""
    return F.nullif(F.regexp_extract(F.col(col), DIGIT_RUN, 1), F.lit(""))


def _district_key(col: F.Column) -> F.Column:
    return F.lower(F.trim(col))


def _crew_key(col: F.Column) -> F.Column:
    """The number of a crew, however its name is spelled (``G3``, `` g3``,
    ``Grupo 3``, ``G-3``); names without a number as they are."""
    return F.coalesce(F.nullif(F.regexp_extract(col, r"(\d+)\s*$", 1), F.lit("")), col)


def fragment_links(unmatched: DataFrame, register: DataFrame, crews: DataFrame | None) -> DataFrame:
    """Unmatched event identifiers linked to register poles sharing their
    digit fragment, within the home district of the wash crew when known.

    Register keys are first aggregated per (district, fragment) and per
    fragment, so each event row meets one summary row per block and the
    join never pairs every row of a block.  A link is made only when the
    block holds exactly one pole; ``n_candidates`` tells how many there
    were."""
    poles = register.filter(F.col("has_id")).select(
        F.col("resolved_id").alias("asset_id"), _district_key(F.col("district")).alias("_district"),
        code_fragment("resolved_id").alias("fragment"),
    ).filter(F.col("fragment").isNotNull()).distinct()
    by_district = poles.filter(F.col("_district").isNotNull()).groupBy("_district", "fragment").agg(
        F.count_distinct("asset_id").alias("_n_d"), F.min("asset_id").alias("_pole_d")
    )
    by_fragment = poles.groupBy("fragment").agg(F.count_distinct("asset_id").alias("_n_f"), F.min("asset_id").alias("_pole_f"))
    rows = unmatched.filter(F.col("has_id")).withColumn("fragment", code_fragment("resolved_id")).filter(F.col("fragment").isNotNull())
    if crews is not None and "crew" in rows.columns:
        home = crews.select(_crew_key(F.col("crew")).alias("_crew"), _district_key(F.col("district")).alias("_district"))
        rows = rows.withColumn("_crew", _crew_key(F.col("crew"))).join(home, on="_crew", how="left")
    else:
        rows = rows.withColumn("_district", F.lit(None).cast("string"))
    joined = rows.join(by_district, on=["_district", "fragment"], how="left").join(by_fragment, on="fragment", how="left")
    use_district = F.col("_district").isNotNull()
    n = F.coalesce(F.when(use_district, F.col("_n_d")).otherwise(F.col("_n_f")), F.lit(0)).cast("long")
    pole = F.when(use_district, F.col("_pole_d")).otherwise(F.col("_pole_f"))
    return joined.select(
        "source_table", "event_id", "resolved_id", "fragment", F.col("_district").alias("district"),
        n.alias("n_candidates"), F.when(n == 1, pole).alias("asset_id"),
    )


def priority_clusters(target: DataFrame, register: DataFrame, n_clusters: int, min_priority: int = 8, seed: int = 42) -> DataFrame:
    """Poles with an observed priority of at least ``min_priority`` and a
    valid position, grouped into ``n_clusters`` geographic clusters with
    k-means on their points on the unit sphere."""
    position = unswapped(register).filter(F.col("has_id") & valid_position(F.col("lat"), F.col("lon"))).groupBy(
        F.col("resolved_id").alias("asset_id")
    ).agg(F.min(F.struct("lat", "lon")).alias("_p"))
    hot = target.filter(F.col("target_priority") >= F.lit(min_priority)).select("asset_id", "target_score", "target_priority")
    pts = hot.join(position, on="asset_id", how="inner").select("*", F.col("_p.lat").alias("lat"), F.col("_p.lon").alias("lon")).drop("_p")
    x, y, z = unit_vector(F.col("lat"), F.col("lon"))
    pts = pts.withColumn("_x", x).withColumn("_y", y).withColumn("_z", z)
    vec = VectorAssembler(inputCols=["_x", "_y", "_z"], outputCol="_v").transform(pts)
    columns = ["asset_id", "lat", "lon", "target_score", "target_priority"]
    if vec.isEmpty():
        # k-means cannot fit zero points: no high-priority pole, no cluster.
        return vec.select(*columns, F.lit(None).cast("int").alias("cluster"))
    k = max(1, int(n_clusters))
    model = KMeans(k=k, seed=seed, featuresCol="_v", predictionCol="cluster").fit(vec)
    return model.transform(vec).select(*columns, F.col("cluster").cast("int"))
