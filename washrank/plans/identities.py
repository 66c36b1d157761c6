"""All identifiers that mean one physical pole, drawn from every table.

A row with two identifiers says that both name one pole, and so does an entry of
the alias list.  Chains of such rows tie identifiers into groups.  A group with
several register keys is either one pole registered more than once, or a mistake
that tied two poles together; the keys' positions tell which.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from washrank.config import REGISTER, IdRules
from washrank.operators.components import connected_components
from washrank.operators.geo import placed_in
from washrank.plans.linking import clean_id_column
from washrank.plans.signals import Linked
from washrank.workspace import materialize

#: Positions of one pole differ by less than this, in degrees.
SAME_PLACE = 0.0003


def identifier_pairs(tables: Mapping[str, DataFrame], columns: Mapping[str, tuple[str, str]], rules: IdRules) -> DataFrame:
    """Distinct cleaned pairs (``a``, ``b``) of the two identifier columns that
    ``columns`` names for each table; a row with one identifier pairs it with
    itself.  Raw pairs are made distinct first, so each is cleaned once."""
    raw = [tables[name].select(F.col(a).alias("a"), F.col(b).alias("b")).distinct() for name, (a, b) in columns.items()]
    cleaned = clean_id_column(clean_id_column(reduce(DataFrame.unionByName, raw).distinct(), "a", rules), "b", rules)
    a, b = F.coalesce("a_clean", "b_clean"), F.coalesce("b_clean", "a_clean")
    # Stored before the filter, which would otherwise clean everything once more.
    return materialize(cleaned.select(a.alias("a"), b.alias("b")).distinct()).filter("a IS NOT NULL")


def unify_identities(pairs: DataFrame, lk: Linked) -> DataFrame:
    """One row per identifier of ``pairs``: its group (``group_id``, the smallest
    identifier), how many register keys the group has, whether these lie apart
    (``conflict``) and the register key to use.  Without conflict that is the
    group's smallest key; with one, each key stands for itself only and other
    identifiers link to nothing."""
    every = pairs.select(F.explode(F.array("a", "b")).alias("identifier")).distinct()
    tied = connected_components(pairs).select(F.col("node").alias("identifier"), F.col("component").alias("group_id"))
    grouped = every.join(tied, "identifier", "left").withColumn("group_id", F.coalesce("group_id", "identifier"))
    area = lk.settings.area
    places = placed_in(lk.register().filter("has_id"), area.lat, area.lon).groupBy("asset_id").agg(
        *[f(c).alias(f"{f.__name__}_{c}") for c in ("lat", "lon") for f in (F.min, F.max)]
    )
    keys = lk.bridge.select("asset_id").join(places, "asset_id", "left").withColumn("identifier", F.col("asset_id"))
    members = materialize(grouped.join(keys, "identifier", "left"))
    apart = F.lit(False)
    for c in ("lat", "lon"):
        apart = apart | (F.max(f"max_{c}") - F.min(f"min_{c}") > SAME_PLACE)
    unplaced = F.count("asset_id") > F.count("min_lat")
    groups = members.groupBy("group_id").agg(
        F.count("asset_id").alias("n_register"),
        ((F.count("asset_id") >= 2) & (F.coalesce(apart, F.lit(False)) | unplaced)).alias("conflict"),
        F.min("asset_id").alias("_smallest"),
    )
    return members.join(groups, "group_id").select(
        "identifier", "group_id", "n_register", "conflict",
        F.when(F.col("conflict"), F.col("asset_id")).otherwise(F.col("_smallest")).alias("asset_id"),
    )


def links_gained(lk: Linked, identities: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Per event log, the rows that link to a pole by their own identifier and
    those that do so by its group."""
    known = identities.filter("asset_id IS NOT NULL").select(F.col("identifier").alias("resolved_id"), F.lit(True).alias("_known"))
    parts = []
    for name in names:
        if name == REGISTER:
            continue
        # Counted per identifier first, so that a frequent one is a single row of the join.
        rows = lk.table(name).groupBy("resolved_id").agg(F.count("asset_id").alias("before"), F.count(F.lit(1)).alias("n"))
        after = F.sum(F.when(F.col("_known"), F.col("n")).otherwise(F.lit(0)))
        joined = rows.join(known, "resolved_id", "left")
        parts.append(joined.agg(F.sum("n").alias("n_rows"), F.sum("before").alias("linked_before"), after.alias("linked_after")).withColumn("table_name", F.lit(name)))
    return reduce(DataFrame.unionByName, parts)
