"""Per-pole signals: inspection ages, soiling rate, fault risk and the
observed priority target.

Most functions take ``at``, the name of a date column: then everything is worked
out once for each of its values, as known at that date
(:mod:`washrank.plans.snapshots`).

The expensive steps are one as-of join (inspections against washes) and a
handful of per-pole aggregations, all of which Spark runs as partial then
final hash aggregations.  Global ranks and quantile bins use the exact,
range-partitioned order index of :mod:`washrank.operators.ordering`; the
per-pole tables they read more than once are checkpointed first.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from washrank.config import DEFAULT, Settings
from washrank.functions.levels import dirt_score, level_is, severity_weight
from washrank.functions.numeric import quantise
from washrank.functions.temporal import elapsed_days, ntz_literal, recency_weight
from washrank.operators.asof import asof_latest
from washrank.operators.ordering import COUNT, SortKey, bin_by_edges, order_index, quantile_edges_at
from washrank.plans import linking
from washrank.workspace import materialize


@dataclass
class Linked:
    """The input tables with their register keys, sharing one bridge."""

    tables: Mapping[str, DataFrame]
    bridge: DataFrame
    settings: Settings = DEFAULT
    _register: DataFrame | None = None
    _washes: DataFrame | None = None
    #: Tables that were linked and stored before; they are read, not linked again.
    stored: Mapping[str, DataFrame] | None = None

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame], settings: Settings = DEFAULT) -> "Linked":
        """Link ``tables``.  The register is cleaned and checkpointed once: the
        key bridge, to which every log joins, is drawn from what was stored."""
        register = materialize(linking.linked(tables, "poles", rules=settings.ids))
        return cls(tables, materialize(linking.stored_bridge(register)), settings, register)

    def wash_times(self) -> DataFrame:
        """(asset_id, washed_at) of every linked, dated wash row,
        checkpointed: the as-of join reads it twice and the wash debt once
        more, and recomputing it would clean every identifier again."""
        if self._washes is None:
            washes = self.table("washes").filter(F.col("asset_id").isNotNull() & F.col("washed_at").isNotNull())
            self._washes = materialize(washes.select("asset_id", "washed_at"))
        return self._washes

    def table(self, name: str, unique: bool = False) -> DataFrame:
        if name == "poles":
            return self.register()
        if self.stored:
            return linking.unique_events(self.stored[name], name) if unique else self.stored[name]
        return linking.linked(self.tables, name, self.bridge, unique=unique, rules=self.settings.ids)

    def register(self) -> DataFrame:
        """The register with cleaned identifiers, checkpointed once: it is
        register-sized, read by several steps, and later filters on its
        derived columns then read stored values instead of re-deriving the
        cleaning cascade."""
        return self.stored["poles"] if self.stored else self._register

    def install_dates(self) -> DataFrame:
        return linking.pole_install_dates(self.register())


def per_pole(at: str | None = None) -> list[str]:
    """What identifies a pole: its key, and the date when there are several."""
    return [at, "asset_id"] if at else ["asset_id"]


# ---- inspection ages ---------------------------------------------------------

def _inspections(lk: Linked) -> DataFrame:
    """Linked inspections, narrowed and checkpointed: the as-of join reads
    them twice."""
    return materialize(lk.table("inspections").select("inspection_id", "asset_id", "inspected_at", "dirt_level"))


def latest_prior_wash(lk: Linked) -> DataFrame:
    """Each inspection with the latest wash of its pole at or before it."""
    return prior_wash(_inspections(lk), lk.wash_times())


def prior_wash(inspections: DataFrame, washes: DataFrame) -> DataFrame:
    """Linked inspections with ``prior_wash_at`` from linked washes."""
    return asof_latest(inspections, washes, key="asset_id", left_time="inspected_at", right_time="washed_at", out="prior_wash_at")


def inspection_ages(lk: Linked) -> DataFrame:
    """Days since the reset of each inspection: the latest prior wash, else
    the pole's latest installation date (which may be later than the
    inspection, giving negative days), else none; with the provenance."""
    return ages_of(_inspections(lk), lk.wash_times(), lk.install_dates(), lk.settings)


def ages_of(inspections: DataFrame, washes: DataFrame, installs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Inspection ages from already linked inspections
    (inspection_id, asset_id, inspected_at, dirt_level), washes
    (asset_id, washed_at) and installation dates (asset_id, installed_at)."""
    prior = prior_wash(inspections, washes)
    # A hash table of the dates, so that no task sorts all inspections of a busy pole.
    installed = installs.select("asset_id", "installed_at").hint("shuffle_hash")
    return ages_since_reset(prior.join(installed, on="asset_id", how="left"), settings)


def ages_since_reset(joined: DataFrame, settings: Settings = DEFAULT, at: str | None = None) -> DataFrame:
    """Inspection ages from inspections with ``prior_wash_at`` and ``installed_at``."""
    s = settings.scoring
    reset_at = F.coalesce(F.col("prior_wash_at"), F.col("installed_at"))
    source = (
        F.when(F.col("prior_wash_at").isNotNull(), F.lit(s.source_wash))
        .when(F.col("installed_at").isNotNull(), F.lit(s.source_install))
        .otherwise(F.lit(s.source_none))
    )
    return joined.select(
        "inspection_id",
        *per_pole(at),
        F.col("inspected_at").cast("timestamp_ntz").alias("inspected_at"),
        "dirt_level",
        reset_at.cast("timestamp_ntz").alias("reset_at"),
        elapsed_days(reset_at, F.col("inspected_at")).alias("days_since_reset"),
        source.alias("reset_source"),
    )


def usable_inspections(ages: DataFrame, settings: Settings = DEFAULT, at: str | None = None) -> DataFrame:
    """Inspections with a known pole, a known age and a recognised dirt level."""
    scored = ages.withColumn("dirt_score", dirt_score(F.col("dirt_level"), settings.scoring))
    return scored.filter(
        F.col("asset_id").isNotNull() & F.col("days_since_reset").isNotNull() & F.col("dirt_score").isNotNull()
    ).select("inspection_id", *per_pole(at), "days_since_reset", "dirt_score")


def soiling_rate(usable: DataFrame, at: str | None = None) -> DataFrame:
    """Per pole: least-squares slope (with intercept) of dirt score on days
    since reset, pooled over all wash cycles; NULL unless the days take two
    distinct values; negative slopes become 0.  Plus count, mean and maximum
    dirt score and the maximum age.

    The slope is snapped to 12 decimals so that flat poles tie at 0 and
    equal slopes rank equal whatever the summation order.
    """
    x, y = F.col("days_since_reset").cast("double"), F.col("dirt_score")
    agg = usable.groupBy(*per_pole(at)).agg(
        F.regr_slope(y, x).alias("_slope"),
        F.min("days_since_reset").alias("_xmin"),
        F.max("days_since_reset").alias("max_days_since_reset"),
        F.count(F.lit(1)).alias("n_inspections"),
        F.avg("dirt_score").alias("dirt_mean"),
        F.max("dirt_score").alias("dirt_max"),
    )
    raw = F.when(F.col("max_days_since_reset") > F.col("_xmin"), F.col("_slope"))
    slope = quantise(F.when(raw < 0, F.lit(0.0)).otherwise(raw))
    return agg.select(
        *per_pole(at),
        slope.alias("slope"),
        F.col("n_inspections").cast("long"),
        "dirt_mean",
        "dirt_max",
        F.col("max_days_since_reset").cast("long"),
    )


# ---- faults --------------------------------------------------------------------

def fault_recency(faults: DataFrame, settings: Settings = DEFAULT, at: str | None = None) -> DataFrame:
    """Faults with ``days`` to the scoring date, ``recency`` and ``decayed``
    (severity weight times recency); NULL for undated faults."""
    s = settings.scoring
    days = elapsed_days(F.col("fault_at"), F.col(at) if at else ntz_literal(settings.as_of))
    return (
        faults.withColumn("days", days)
        .withColumn("recency", recency_weight(F.col("days"), s.decay_days))
        .withColumn("weight", severity_weight(F.col("fault_level"), s))
        .withColumn("decayed", F.col("weight") * F.col("recency"))
    )


def fault_counts(faults_linked: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per pole with a fault: all fault rows, and those whose level
    lower-cased (not stripped) is the low or the critical word."""
    s = settings.scoring
    return (
        faults_linked.filter(F.col("asset_id").isNotNull())
        .groupBy("asset_id")
        .agg(
            F.count(F.lit(1)).alias("n_faults"),
            F.count_if(level_is(F.col("fault_level"), s.low_level)).alias("n_low_faults"),
            F.count_if(level_is(F.col("fault_level"), s.critical_level)).alias("n_critical_faults"),
        )
    )


#: A value on more than one in so many rows is frequent; no table has more
#: frequent values than this.
FREQUENT = 1000


def percentile_of(df: DataFrame, value: str, out: str, at: str | None = None) -> DataFrame:
    """``df`` with ``out``: the average-rank percentile of ``value`` among its
    non-NULL values (``df`` should be materialized: it is read more than once).

    A few values may hold most rows and would meet in one task of the join
    back.  Their percentiles are told to every task; the others are joined.
    """
    keys = [at, value] if at else [value]
    idx = order_index(df.select(*keys).filter(F.col(value).isNotNull()), [SortKey(k) for k in keys])
    pct = idx.percentile(at).withColumnRenamed("pct", out)
    frequent = F.col(COUNT) * FREQUENT > idx.total
    told = df.join(F.broadcast(pct.filter(frequent).drop(COUNT)), on=keys, how="left")
    settled = F.col(value).isNull() | F.col(out).isNotNull()
    rest = told.filter(~settled).drop(out).join(pct.filter(~frequent).drop(COUNT), on=keys, how="left")
    return told.filter(settled).unionByName(rest).select(*df.columns, out)


def fault_risk(faults_linked: DataFrame, settings: Settings = DEFAULT, at: str | None = None) -> DataFrame:
    """Per pole with a fault: counts, the sum of time-decayed severities
    (undated faults add 0) and ``risk_score``, the percentile of that sum
    among these poles; all 0 when no sum is positive."""
    s = settings.scoring
    rec = fault_recency(faults_linked.filter(F.col("asset_id").isNotNull()), settings, at)
    sums = rec.groupBy(*per_pole(at)).agg(
        F.count_if(level_is(F.col("fault_level"), s.low_level)).alias("n_low_faults"),
        F.count_if(level_is(F.col("fault_level"), s.critical_level)).alias("n_critical_faults"),
        F.coalesce(F.sum("decayed"), F.lit(0.0)).alias("decayed_sum"),
    )
    sums = materialize(sums.withColumn("_q", quantise(F.col("decayed_sum"))))
    ranked = percentile_of(sums, "_q", "risk_score", at)
    return ranked.select(
        *per_pole(at),
        F.col("n_low_faults").cast("long"),
        F.col("n_critical_faults").cast("long"),
        "decayed_sum",
        F.when(_has_positive(sums, "_q", at), F.col("risk_score")).otherwise(F.lit(0.0)).alias("risk_score"),
    )


def _has_positive(df: DataFrame, value: str, at: str | None) -> Column:
    """Whether any ``value`` is above 0, for each date of ``at``."""
    above = df.filter(F.col(value) > 0)
    if not at:
        return F.lit(not above.isEmpty())
    return F.col(at).isin([ntz_literal(row[0]) for row in above.select(at).distinct().collect()])


# ---- target ----------------------------------------------------------------------

def rate_percentile(soiling: DataFrame, at: str | None = None) -> DataFrame:
    """Soiling rows with ``rate_score``, the percentile of the slope among
    non-NULL slopes."""
    return percentile_of(soiling, "slope", "rate_score", at)


def quantile_bins(df: DataFrame, value: str, out: str, n_bins: int = 10, at: str | None = None) -> DataFrame:
    """``df`` with ``out``: the 1-based quantile bin of ``value`` (edges at
    0, 1/n, ..., 1 with linear interpolation; repeated edges kept once)."""
    keys = [at, value] if at else [value]
    idx = order_index(df.select(*keys).filter(F.col(value).isNotNull()), [SortKey(k) for k in keys])
    edges = quantile_edges_at(idx, n_bins, at)
    if not at:
        return df.withColumn(out, bin_by_edges(F.col(value), edges[None]))
    bins = F.lit(None).cast("long")
    for date, own in edges.items():
        bins = F.when(F.col(at) == ntz_literal(date), bin_by_edges(F.col(value), own)).otherwise(bins)
    return df.withColumn(out, bins)


def priority_target(soiling: DataFrame, risk: DataFrame, settings: Settings = DEFAULT, at: str | None = None) -> DataFrame:
    """Per pole with a usable inspection: soiling columns, fault columns (0
    when none), ``rate_score``, the blended ``target_score`` and its decile
    ``target_priority``.  Poles with faults but no usable inspection drop
    out here; see :func:`fault_risk_all_poles`.  ``soiling`` should be
    materialized: the rank reads it twice."""
    s = settings.scoring
    rated = rate_percentile(soiling, at)
    faults = risk.select(*per_pole(at), "n_low_faults", "n_critical_faults", "risk_score")
    joined = rated.join(faults, on=per_pole(at), how="left")
    filled = joined.fillna({"n_low_faults": 0, "n_critical_faults": 0, "risk_score": 0.0})
    target = F.lit(s.rate_weight) * F.coalesce(F.col("rate_score"), F.lit(0.0)) + F.lit(s.risk_weight) * F.coalesce(
        F.col("risk_score"), F.lit(0.0)
    )
    scored = materialize(filled.withColumn("target_score", target))
    binned = quantile_bins(scored, "target_score", "target_priority", s.n_bins, at)
    return binned.select(
        *per_pole(at), "slope", "n_inspections", "dirt_mean", "max_days_since_reset", "n_low_faults", "n_critical_faults",
        "risk_score", "rate_score", "target_score", "target_priority",
    )


def approx_deciles(df: DataFrame, value: str, n_bins: int = 10, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantile edges of the non-NULL ``value``: one row per
    ``k`` = 0..``n_bins`` with ``edge`` near rank k / n_bins x (n - 1).

    One aggregation pass: each task folds its rows into a Greenwald-Khanna
    sketch and only the sketches are merged, so no global sort or rank is
    needed.  ``accuracy`` bounds the rank error at n / ``accuracy``.  The
    end edges are the exact minimum and maximum, computed in the same pass;
    the sketch edges are monotone, so the edges never decrease with k."""
    probs = [k / n_bins for k in range(n_bins + 1)]
    v = F.col(value).cast("double")
    stats = df.filter(v.isNotNull()).agg(
        F.percentile_approx(v, probs, accuracy).alias("_edges"), F.min(v).alias("_lo"), F.max(v).alias("_hi")
    )
    exploded = stats.select("_lo", "_hi", F.posexplode("_edges").alias("k", "_edge"))
    edge = (
        F.when(F.col("k") == 0, F.col("_lo"))
        .when(F.col("k") == n_bins, F.col("_hi"))
        .otherwise(F.greatest(F.least(F.col("_edge"), F.col("_hi")), F.col("_lo")))
    )
    return exploded.select(F.col("k").cast("int"), edge.alias("edge"))


@dataclass
class Signals:
    ages: DataFrame
    soiling: DataFrame
    risk: DataFrame
    target: DataFrame


def build_signals(lk: Linked) -> Signals:
    """Inspection ages, soiling rate, fault risk and the priority target."""
    ages = inspection_ages(lk)
    soiling = materialize(soiling_rate(usable_inspections(ages, lk.settings)))
    risk = fault_risk(lk.table("faults"), lk.settings)
    target = priority_target(soiling, risk, lk.settings)
    return Signals(ages, soiling, risk, target)


def fault_risk_all_poles(lk: Linked, risk: DataFrame, soiling: DataFrame) -> DataFrame:
    """Fault columns for every register key (0 where none) and whether the
    pole has a usable inspection."""
    keys = lk.bridge.select("asset_id")
    has = soiling.select("asset_id").withColumn("has_usable_inspection", F.lit(True))
    out = keys.join(risk, on="asset_id", how="left").join(has, on="asset_id", how="left")
    return out.select(
        "asset_id",
        F.coalesce("n_low_faults", F.lit(0)).cast("long").alias("n_low_faults"),
        F.coalesce("n_critical_faults", F.lit(0)).cast("long").alias("n_critical_faults"),
        F.coalesce("decayed_sum", F.lit(0.0)).alias("decayed_sum"),
        F.coalesce("risk_score", F.lit(0.0)).alias("risk_score"),
        F.coalesce("has_usable_inspection", F.lit(False)).alias("has_usable_inspection"),
    )


def current_wash_debt(lk: Linked) -> DataFrame:
    """Per register key: the latest wash not after the scoring date and the
    whole days from it, else from the installation, to the scoring date."""
    as_of = ntz_literal(lk.settings.as_of)
    last = (
        lk.wash_times()
        .filter(F.col("washed_at") <= as_of)
        .groupBy("asset_id")
        .agg(F.max("washed_at").cast("timestamp_ntz").alias("last_wash_at"))
    )
    installs = lk.install_dates().select("asset_id", "installed_at")
    out = lk.bridge.select("asset_id").join(last, on="asset_id", how="left").join(installs, on="asset_id", how="left")
    start = F.coalesce(F.col("last_wash_at"), F.col("installed_at"))
    source = F.when(F.col("last_wash_at").isNotNull(), F.lit("lavado")).when(F.col("installed_at").isNotNull(), F.lit("instalacion"))
    return out.select("asset_id", "last_wash_at", elapsed_days(start, as_of).alias("debt_days"), source.alias("debt_source"))


def fault_wash_age(lk: Linked) -> DataFrame:
    """Each fault, once per fault id, with the latest wash of its pole at or
    before it, the whole days since, and the fault's severity weight."""
    faults = materialize(lk.table("faults", unique=True).select("fault_id", "asset_id", "fault_at", "fault_level"))
    prior = asof_latest(faults, lk.wash_times(), key="asset_id", left_time="fault_at", right_time="washed_at", out="last_wash_at")
    return prior.select(
        "fault_id",
        "asset_id",
        F.col("last_wash_at").cast("timestamp_ntz").alias("last_wash_at"),
        elapsed_days(F.col("last_wash_at"), F.col("fault_at")).alias("days_since_wash"),
        severity_weight(F.col("fault_level"), lk.settings.scoring).alias("weight"),
    )
