"""Winning back event rows that name no pole of the register.

Ways of matching are tried one after the other, surest first, and each sees
only the rows that the ones before it left open.  Every round's links are stored
before the next begins, so a lost executor costs one round at most, and a count
per log tells what each round was worth.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from washrank.operators.geo import nearest_within, placed_in
from washrank.operators.spelling import one_edit_apart
from washrank.plans.linking import listed_aliases
from washrank.plans.signals import Linked
from washrank.sources.sinks import write_table
from washrank.workspace import materialize

EVENT = ["source_table", "event_id"]

#: A way of matching: its name, and a function from open event rows to links
#: (``source_table``, ``event_id``, ``asset_id``, ``distance_m``), one at most
#: for each row.
Round = tuple[str, Callable[[DataFrame], DataFrame]]


def by_alias(aliases: DataFrame, lk: Linked) -> Round:
    """The one register key that the alias list gives for an identifier.  Codes
    outside the register don't count; an alias of several poles links none."""
    known = listed_aliases(aliases, lk.settings.ids).join(lk.bridge.select("asset_id"), "asset_id", "left_semi")
    single = known.groupBy(F.col("alias_id").alias("resolved_id")).agg(
        F.min("asset_id").alias("asset_id"), F.count_distinct("asset_id").alias("_n")
    )

    def match(rows: DataFrame) -> DataFrame:
        found = rows.filter("resolved_id IS NOT NULL").join(single.filter("_n = 1"), "resolved_id")
        return found.withColumn("distance_m", F.lit(None).cast("double"))

    return "alias", match


def by_position(positions: DataFrame, lk: Linked) -> Round:
    """The register key nearest to where the report was made, within reach.  A
    key stands at every usable position of its register rows."""
    area = lk.settings.area
    poles = placed_in(lk.register().filter("has_id"), area.lat, area.lon).select("asset_id", "lat", "lon")
    taken = placed_in(positions, area.lat, area.lon).select(F.col("report_id").alias("event_id"), "lat", "lon")

    def match(rows: DataFrame) -> DataFrame:
        placed = materialize(rows.select(EVENT).join(taken, "event_id"))
        near = nearest_within(placed, poles, area.reach_m, "event_id", "asset_id", radius_m=area.earth_radius_m)
        return placed.join(near, "event_id")

    return "posicion", match


def near_spellings(unmatched: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per distinct identifier of ``unmatched``: its rows (``n_events``), how
    many register keys are one typing error away (``n_near``), and that key as
    ``asset_id`` when it is the only one, for several are ambiguous."""
    typed = unmatched.filter("resolved_id IS NOT NULL").groupBy("resolved_id").agg(F.count(F.lit(1)).alias("n_events"))
    typed = materialize(typed)
    near = one_edit_apart(typed.select("resolved_id"), bridge.select("asset_id")).groupBy("resolved_id").agg(
        F.count(F.lit(1)).alias("n_near"), F.min("asset_id").alias("_nearest")
    )
    n_near = F.coalesce("n_near", F.lit(0)).cast("long")
    return typed.join(near, "resolved_id", "left").select(
        "resolved_id", "n_events", n_near.alias("n_near"), F.when(n_near == 1, F.col("_nearest")).alias("asset_id")
    )


def match_in_rounds(unmatched: DataFrame, rounds: Sequence[Round]) -> DataFrame:
    """Every row of ``unmatched`` (one per event) with ``asset_id``,
    ``link_method`` and ``distance_m`` of the first round that links it; all
    three are NULL where none does."""
    still_open = unmatched
    found = []
    for method, match in rounds:
        links = match(still_open).select(*EVENT, "asset_id", F.lit(method).alias("link_method"), "distance_m")
        found.append(materialize(links))
        still_open = still_open.join(found[-1], EVENT, "left_anti")
    return unmatched.join(reduce(DataFrame.unionByName, found), EVENT, "left")


def recovery_report(matched: DataFrame) -> DataFrame:
    """Per log and way of matching, how many rows it linked; the rows that stay
    unmatched have a NULL ``link_method``."""
    return matched.groupBy("source_table", "link_method").agg(F.count(F.lit(1)).alias("n_rows"))


def recover_to(unmatched: DataFrame, rounds: Sequence[Round], dest: str) -> DataFrame:
    """Match in rounds, write ``{dest}/events`` and ``{dest}/report`` and return
    the events read back."""
    write_table(match_in_rounds(unmatched, rounds), f"{dest}/events")
    events = unmatched.sparkSession.read.parquet(f"{dest}/events")
    write_table(recovery_report(events), f"{dest}/report")
    return events
