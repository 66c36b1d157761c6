"""Each pole's history cut at its washes.

One pole may hold a large share of all washes, so its cycles are never gathered
in one place: an event finds its cycle through the as-of join, which works on
single days of a pole, and so does each cycle the one before it, which tells
that one where it ends.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from washrank.functions.levels import dirt_score
from washrank.functions.temporal import elapsed_days, ntz_literal
from washrank.operators.asof import asof_latest
from washrank.plans.signals import Linked
from washrank.workspace import materialize

CYCLE = ["asset_id", "started_at"]


def with_ends(starts: DataFrame) -> DataFrame:
    """``starts`` (distinct ``asset_id`` and ``started_at``) with ``ended_at``,
    the pole's next start, NULL for its last."""
    # The latest start a microsecond earlier is the one that ends here.
    before = starts.select("asset_id", F.col("started_at").alias("ended_at"))
    before = before.withColumn("_just_before", F.col("ended_at") - F.make_dt_interval(secs=F.lit(0.000001)))
    previous = asof_latest(before, starts, "asset_id", "_just_before", "started_at", "started_at")
    ends = previous.filter("started_at IS NOT NULL").select(*CYCLE, "ended_at")
    return starts.join(ends, CYCLE, "left")


def in_cycles(events: DataFrame, starts: DataFrame, time: str) -> DataFrame:
    """``events`` with the latest ``started_at`` of their pole at or before
    ``time``; events before any start are left out."""
    return asof_latest(events, starts, "asset_id", time, "started_at", "started_at").filter("started_at IS NOT NULL")


def cycle_starts(lk: Linked) -> DataFrame:
    """Every distinct wash time of a pole, and its installation when that comes
    before all washes: ``asset_id``, ``started_at``, ``start_source``."""
    scoring = lk.settings.scoring
    washes = lk.wash_times().distinct().select("asset_id", F.col("washed_at").alias("started_at"))
    first = washes.groupBy("asset_id").agg(F.min("started_at").alias("_first"))
    installed = lk.install_dates().filter("installed_at IS NOT NULL").join(first, "asset_id", "left")
    installed = installed.filter("_first IS NULL OR installed_at < _first").select("asset_id", F.col("installed_at").alias("started_at"))
    return washes.withColumn("start_source", F.lit("lavado")).unionByName(installed.withColumn("start_source", F.lit("instalacion")))


def wash_cycles(lk: Linked) -> DataFrame:
    """One row per cycle: when it began and ended, how fast the pole got dirty in
    it (least-squares slope of the dirt score on whole days, 0 when negative,
    NULL without two distinct ages), the first day it was found as dirty as the
    second-worst level, and its faults.  Cycles without any event stay."""
    starts = materialize(cycle_starts(lk))
    dirty = dict(lk.settings.scoring.dirt_scale)["alto"]
    age, score = F.col("age"), F.col("score")

    def events(name: str, *columns: str) -> DataFrame:
        return materialize(lk.table(name, unique=True).filter("asset_id IS NOT NULL").select("asset_id", *columns))

    seen = in_cycles(events("inspections", "inspected_at", "dirt_level"), starts, "inspected_at")
    seen = seen.withColumn("score", dirt_score(F.col("dirt_level"), lk.settings.scoring)).filter(score.isNotNull())
    seen = seen.withColumn("age", elapsed_days(F.col("started_at"), F.col("inspected_at")))
    rates = seen.groupBy(*CYCLE).agg(
        F.count(F.lit(1)).alias("n_inspections"),
        F.when(F.min(age) < F.max(age), F.greatest(F.regr_slope(score, age.cast("double")), F.lit(0.0))).alias("slope"),
        F.min(F.when(score >= dirty, age)).alias("days_to_dirty"),
    )
    failed = in_cycles(events("faults", "fault_at"), starts, "fault_at").groupBy(*CYCLE).agg(F.count(F.lit(1)).alias("n_faults"))
    cycles = with_ends(starts).join(rates, CYCLE, "left").join(failed, CYCLE, "left")
    return cycles.select(
        *CYCLE, "start_source", "ended_at",
        F.coalesce("n_inspections", F.lit(0)).cast("long").alias("n_inspections"), "slope", "days_to_dirty",
        F.coalesce("n_faults", F.lit(0)).cast("long").alias("n_faults"),
    )


def fault_free_after_wash(lk: Linked, until: dt.datetime | None = None) -> DataFrame:
    """Per pole type, the share of washes still without a fault after so many
    days (product-limit estimate).

    A spell runs from a wash to the pole's first fault, else to its next wash or
    ``until`` (by default the scoring date), where it counts as fault-free so
    far.  One row per type and length at which a spell ended in a fault.
    """
    end = ntz_literal(until or lk.settings.as_of)
    starts = lk.wash_times().filter(F.col("washed_at") < end).distinct()
    starts = materialize(starts.select("asset_id", F.col("washed_at").alias("started_at")))
    faults = lk.table("faults").filter(F.col("asset_id").isNotNull() & (F.col("fault_at") < end)).select("asset_id", "fault_at")
    failed = in_cycles(materialize(faults), starts, "fault_at").groupBy(*CYCLE).agg(F.min("fault_at").alias("failed_at"))
    kinds = lk.register().filter("has_id").groupBy("asset_id").agg(F.min("asset_type").alias("asset_type"))
    spells = with_ends(starts).join(failed, CYCLE, "left").join(kinds, "asset_id", "left")
    days = elapsed_days(F.col("started_at"), F.coalesce("failed_at", "ended_at", end)).alias("days")
    # From here on the table has a row per type and day, whatever the number of spells.
    lengths = spells.groupBy("asset_type", days).agg(F.count(F.lit(1)).alias("n"), F.count("failed_at").alias("n_faulted"))
    longest_first = Window.partitionBy("asset_type").orderBy(F.desc("days"))
    at_risk = lengths.withColumn("n_at_risk", F.sum("n").over(longest_first)).filter("n_faulted > 0")
    shortest_first = Window.partitionBy("asset_type").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    kept = F.product(1 - F.col("n_faulted") / F.col("n_at_risk")).over(shortest_first)
    return at_risk.select("asset_type", "days", "n_at_risk", "n_faulted", kept.alias("fault_free"))
