"""Named jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding ``poles``,
``washes``, ``inspections`` and ``faults`` (``{folder}/{name}.parquet``)
and returns a DataFrame.  They use the default :class:`Settings`: scoring
date 2025-07-01, 120 poles a day for 30 days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from washrank.config import TABLES, Settings, TableDef
from washrank.functions import identifiers as ids
from washrank.functions import levels
from washrank.functions.temporal import ntz_literal
from washrank.plans import cycles, features, history, identities, linking, model, operations, planning, quality, recovery, signals, snapshots
from washrank.sources.sinks import write_table
from washrank.sources.tables import read_inputs, read_table
from washrank.sources.tables import validate_inputs as validate_inputs_report
from washrank.workspace import fresh_dir, materialize

_ALL = ("poles", "washes", "inspections", "faults")

#: Session setting: spread each input over so many partitions after its scan.
SCAN_PARTITIONS = "spark.washrank.scan.partitions"

#: The four tables and the repair orders, which name their poles in columns of their own.
WITH_REPAIRS = TABLES + (TableDef("repairs", ("pole_ref", "plate", "old_ref"), "repair_id", "repaired_at"),)


def _tables(spark: SparkSession, folder: str, names=_ALL):
    spread = spark.conf.get(SCAN_PARTITIONS, None)
    return read_inputs(spark, folder, names, partitions=int(spread) if spread else None)


def _raw_codes(tables) -> DataFrame:
    """Every raw value of the identifier columns of the given tables."""
    parts = []
    for name, df in tables.items():
        for c in ("code", "alt_code"):
            if c in df.columns:
                parts.append(df.select(F.col(c).alias("raw_code")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _normalized_values(tables) -> DataFrame:
    return (
        _raw_codes(tables)
        .filter(F.col("raw_code").isNotNull())
        .distinct()
        .select(ids.normalize_id(F.col("raw_code")).alias("normalized"))
        .filter(F.col("normalized").isNotNull())
        .distinct()
    )


# ---- identifiers -----------------------------------------------------------

def normalize_code(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw identifier of the four tables and its normalized text."""
    raw = _raw_codes(_tables(spark, folder)).filter(F.col("raw_code").isNotNull()).distinct()
    return raw.select("raw_code", ids.normalize_id(F.col("raw_code")).alias("normalized"))


def repair_ocr_digits(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct normalized wash-log identifier with every look-alike
    letter replaced by its digit."""
    norm = _normalized_values(_tables(spark, folder, ("washes",)))
    return norm.select("normalized", ids.repair_ocr(F.col("normalized")).alias("repaired"))


def match_code_format(spark: SparkSession, folder: str) -> DataFrame:
    """First specific and first generic format of each normalized identifier."""
    norm = _normalized_values(_tables(spark, folder))
    return norm.select(
        "normalized",
        ids.specific_format(F.col("normalized")).alias("specific_format"),
        ids.generic_format(F.col("normalized")).alias("generic_format"),
    )


def repair_numeric_code(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers that become nine digits once every look-alike is repaired."""
    norm = _normalized_values(_tables(spark, folder))
    value, _ = ids.repair_numeric(F.col("normalized"))
    return norm.select("normalized", value.alias("repaired_id"))


def repair_mixed_code(spark: SparkSession, folder: str) -> DataFrame:
    """Six-character identifiers repaired in their digit positions only."""
    norm = _normalized_values(_tables(spark, folder)).filter(F.length("normalized") == 6)
    value, label = ids.repair_mixed(F.col("normalized"))
    return norm.select("normalized", value.alias("repaired_id"), label.alias("repaired_format"))


def classify_code(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw identifier (NULL once) with its canonical value and
    format label."""
    raw = _raw_codes(_tables(spark, folder)).distinct()
    cleaned = linking.clean_id_column(raw, "raw_code")
    return cleaned.select("raw_code", F.col("raw_code_clean").alias("clean_id"), F.col("raw_code_format").alias("id_format"))


def clean_register_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every register row with the cleaned value and label of both
    identifier columns."""
    poles = _tables(spark, folder, ("poles",))["poles"]
    out = linking.clean_id_column(linking.clean_id_column(poles, "code"), "alt_code")
    return out.select("code", "alt_code", "code_clean", "code_format", "alt_code_clean", "alt_code_format")


def resolve_event_ids(spark: SparkSession, folder: str) -> DataFrame:
    """One resolved identifier per wash, with the column that supplied it."""
    washes = linking.unique_events(_tables(spark, folder, ("washes",))["washes"], "washes")
    out = linking.resolve_table(washes, "washes")
    return out.select("wash_id", "resolved_id", "id_source", "id_format")


# ---- linking -----------------------------------------------------------------

def canonical_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The key bridge of the register."""
    return linking.bridge_of(_tables(spark, folder, ("poles",)))


def attach_asset_id(spark: SparkSession, folder: str) -> DataFrame:
    """Every fault, once per fault id, with the register key it refers to."""
    t = _tables(spark, folder, ("poles", "faults"))
    return linking.linked(t, "faults", unique=True).select("fault_id", "resolved_id", "asset_id")


def unmatched_events(spark: SparkSession, folder: str) -> DataFrame:
    """Event rows of the three logs that link to no pole."""
    return linking.unmatched_events(_tables(spark, folder)).drop("has_id")


def pole_install_dates(spark: SparkSession, folder: str) -> DataFrame:
    """One installation date per register key."""
    return linking.pole_install_dates(linking.register_resolved(_tables(spark, folder, ("poles",))))


def duplicate_register_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Register identifiers held by more than one register row."""
    return linking.duplicate_register_ids(linking.register_resolved(_tables(spark, folder, ("poles",))))


# ---- consolidation and quality ----------------------------------------------

def _keyed(spark: SparkSession, folder: str):
    return linking.consolidate(_tables(spark, folder))


def consolidate_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the register and the three logs with its cleaned
    identifier and register key.  Validates the inputs first, writes the
    keyed tables and the quality reports under a fresh folder of the shared
    work area, and returns the stacked rows read back from that output."""
    from washrank.plans.run import consolidate_to

    dest = fresh_dir(spark, "consolidate")
    keyed = consolidate_to(spark, _tables(spark, folder), dest)
    return linking.consolidated_rows(keyed)


def validate_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Presence, row count and identifier columns of the four input tables."""
    tables = {}
    for name in _ALL:
        try:
            tables[name] = read_table(spark, f"{folder}/{name}.parquet", name)
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            tables[name] = None
    return validate_inputs_report(spark, tables)


def dominant_id_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per table, the candidate column that supplied identifiers most often."""
    return quality.dominant_id_source(_keyed(spark, folder))


def id_format_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per table, rows per format label of its dominant identifier column."""
    return quality.id_format_report(_keyed(spark, folder))


def id_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per table, rows, rows without identifier and distinct identifiers."""
    return quality.id_profile(_keyed(spark, folder))


def approx_distinct_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Per table, an approximate count of distinct identifiers."""
    return quality.approx_distinct_ids(_keyed(spark, folder))


def match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per table, rows that link to no pole of the register."""
    return quality.match_rate(_keyed(spark, folder))


def unmatched_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Per log, up to fifteen smallest distinct unmatched identifiers."""
    return quality.unmatched_sample(linking.unmatched_events(_tables(spark, folder)))


# ---- signals -----------------------------------------------------------------

def _linked(spark: SparkSession, folder: str, names=_ALL) -> signals.Linked:
    return signals.Linked.of(_tables(spark, folder, names))


def dirt_score(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct inspection dirt level (NULL once) and its 0-1 score."""
    insp = _tables(spark, folder, ("inspections",))["inspections"]
    return insp.select("dirt_level").distinct().select("dirt_level", levels.dirt_score(F.col("dirt_level")).alias("dirt_score"))


def fault_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct fault level (NULL once) and its severity weight."""
    faults = _tables(spark, folder, ("faults",))["faults"]
    return faults.select("fault_level").distinct().select("fault_level", levels.severity_weight(F.col("fault_level")).alias("weight"))


def fault_recency_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Time-decayed severity of each fault as of the scoring date."""
    faults = linking.unique_events(_tables(spark, folder, ("faults",))["faults"], "faults")
    return signals.fault_recency(faults).select("fault_id", "days", "recency", "decayed")


def latest_prior_wash(spark: SparkSession, folder: str) -> DataFrame:
    """Each inspection with the latest wash of its pole at or before it."""
    out = signals.latest_prior_wash(_linked(spark, folder, ("poles", "washes", "inspections")))
    return out.select("inspection_id", "asset_id", F.col("prior_wash_at").cast("timestamp_ntz").alias("reset_at"))


def inspection_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Days since the last wash, or installation, of every inspection."""
    return signals.inspection_ages(_linked(spark, folder, ("poles", "washes", "inspections")))


def usable_inspections(spark: SparkSession, folder: str) -> DataFrame:
    """Inspections that can feed the soiling regression."""
    return signals.usable_inspections(signals.inspection_ages(_linked(spark, folder, ("poles", "washes", "inspections"))))


def soiling_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per pole, soiling slope and inspection statistics."""
    lk = _linked(spark, folder, ("poles", "washes", "inspections"))
    return signals.soiling_rate(signals.usable_inspections(signals.inspection_ages(lk)))


def rate_percentile(spark: SparkSession, folder: str) -> DataFrame:
    """Per pole, the percentile of its soiling slope."""
    lk = _linked(spark, folder, ("poles", "washes", "inspections"))
    soil = materialize(signals.soiling_rate(signals.usable_inspections(signals.inspection_ages(lk))))
    return signals.rate_percentile(soil).select("asset_id", "slope", "rate_score")


def fault_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per pole, all, low and critical fault rows."""
    lk = _linked(spark, folder, ("poles", "faults"))
    return signals.fault_counts(lk.table("faults"))


def fault_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Per pole, fault counts, decayed severity sum and risk percentile."""
    lk = _linked(spark, folder, ("poles", "faults"))
    return signals.fault_risk(lk.table("faults"))


def priority_target(spark: SparkSession, folder: str) -> DataFrame:
    """Per inspected pole, the observed priority score and its decile."""
    return signals.build_signals(_linked(spark, folder)).target


def approx_priority_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate decile edges (k = 0..10) of the observed priority score."""
    return signals.approx_deciles(priority_target(spark, folder), "target_score")


#: The cutoffs of the backtest: each has a whole year of follow-up.
BACKTEST_CUTOFFS = tuple(dt.datetime(year, 1, 1) for year in (2022, 2023, 2024, 2025))


def backtest_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Per past cutoff and priority as known then, how many poles failed in
    the year after it and how dirty they were found."""
    return snapshots.backtest_priority(_linked(spark, folder), BACKTEST_CUTOFFS)


#: The first of each month of the year of the scoring date.
MONTHLY_REFRESHES = tuple(dt.datetime(2025, month, 1) for month in range(1, 13))


def priority_history(spark: SparkSession, folder: str) -> DataFrame:
    """Dated history of every pole's priority, refreshed each month from what
    was logged by then."""
    monthly = materialize(snapshots.priority_at(_linked(spark, folder), MONTHLY_REFRESHES).select("as_of", "asset_id", "target_priority"))
    dest = fresh_dir(spark, "priority-history")
    for refresh in MONTHLY_REFRESHES:
        history.add_refresh(spark, dest, monthly.filter(F.col("as_of") == ntz_literal(refresh)), refresh)
    return history.read_history(spark, dest)


def wash_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Each pole's history cut at its washes: how fast it got dirty and how
    often it failed each time."""
    return cycles.wash_cycles(_linked(spark, folder))


def fault_free_after_wash(spark: SparkSession, folder: str) -> DataFrame:
    """Per pole type, the share of washes still without a fault by day."""
    return cycles.fault_free_after_wash(_linked(spark, folder, ("poles", "washes", "faults")))


def fault_risk_all_poles(spark: SparkSession, folder: str) -> DataFrame:
    """Fault risk for every register key."""
    lk = _linked(spark, folder)
    sig = signals.build_signals(lk)
    return signals.fault_risk_all_poles(lk, sig.risk, sig.soiling)


def current_wash_debt(spark: SparkSession, folder: str) -> DataFrame:
    """Per register key, days since its latest wash or installation."""
    return signals.current_wash_debt(_linked(spark, folder, ("poles", "washes")))


def fault_wash_age(spark: SparkSession, folder: str) -> DataFrame:
    """Per fault, days since the pole's latest earlier wash."""
    return signals.fault_wash_age(_linked(spark, folder, ("poles", "washes", "faults")))


# ---- features, model, plan ---------------------------------------------------

_TRAINED: dict = {}


def _features_of(spark: SparkSession, folder: str):
    lk = _linked(spark, folder)
    sig = signals.build_signals(lk)
    feats = materialize(features.build_features(lk.register(), sig.target))
    return lk, sig, feats


def _state_of(spark: SparkSession, folder: str) -> tuple:
    """A fingerprint of the names, sizes and times of the input files."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    state = F.struct(F.count(F.lit(1)), F.sum(file.cast("decimal(38,0)")))
    return tuple(spark.read.parquet(f"{folder}/{name}.parquet").agg(state).first()[0] for name in _ALL)


def _trained(spark: SparkSession, folder: str):
    """Features and the model trained on them, kept for the life of the
    SparkContext so that the jobs that read one model fit it once.  Changed
    input files mean a new model."""
    key = (spark.sparkContext.applicationId, folder, _state_of(spark, folder))
    if key not in _TRAINED:
        lk, sig, feats = _features_of(spark, folder)
        _TRAINED[key] = (sig, feats, model.train(feats))
    return _TRAINED[key]


def impute_slope(spark: SparkSession, folder: str) -> DataFrame:
    """Every register row with its slope filled by group and overall means."""
    lk = _linked(spark, folder)
    sig = signals.build_signals(lk)
    out = features.impute_slope(lk.register(), sig.target)
    return out.select("asset_id", "district", "asset_type", "slope", "slope_imputed", "slope_imputed_global")


def build_features(spark: SparkSession, folder: str) -> DataFrame:
    """One model feature row per register row."""
    return _features_of(spark, folder)[2]


def label_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows with and without an observed target."""
    return features.label_coverage(_features_of(spark, folder)[2])


def district_target_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per district and pole type, labeled rows and how high the target runs."""
    return features.district_target_summary(_features_of(spark, folder)[2])


def baseline_mae(spark: SparkSession, folder: str) -> DataFrame:
    """Error of always predicting the mean observed target."""
    feats = _features_of(spark, folder)[2]
    value = model.baseline_mae(model.labeled_rows(feats))
    return spark.createDataFrame([(value,)], "mae_baseline double")


def encode_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows encoded as the learner's input vectors."""
    return model.encode_features(_features_of(spark, folder)[2])


def assign_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Labeled feature rows dealt into five seeded folds."""
    feats = _features_of(spark, folder)[2]
    return model.assign_folds(model.labeled_rows(feats)).select("asset_id", "fold")


def train_priority_model(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated error of the boosted-tree priority model and the
    mean baseline; the fitted model is saved under the shared work area."""
    _, _, trained = _trained(spark, folder)
    trained.model.save(spark, fresh_dir(spark, "model"))
    return trained.summary(spark)


def fold_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out error of each cross-validation fold."""
    return _trained(spark, folder)[2].folds(spark)


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Split counts per feature of the final model."""
    trained = _trained(spark, folder)[2]
    return model.feature_importance(spark, trained.model, fresh_dir(spark, "model"), trained.rules)


def score_all_poles(spark: SparkSession, folder: str) -> DataFrame:
    """Final score, its source and the 1-10 priority of every register row."""
    _, feats, trained = _trained(spark, folder)
    return model.score(feats, trained.model).select("asset_id", "predicted_score", "final_score", "score_source", "priority")


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    _, feats, trained = _trained(spark, folder)
    return model.score(feats, trained.model)


def wash_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Which poles to wash on which day, 120 a day for 30 days."""
    return planning.wash_plan(_scores(spark, folder))


def plan_from_target(spark: SparkSession, folder: str) -> DataFrame:
    """Capacity plan over poles with an observed priority, without a model."""
    return planning.plan_from_target(signals.build_signals(_linked(spark, folder)).target)


def plan_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How much of the scored register the plan covers."""
    scores = _scores(spark, folder)
    return planning.plan_coverage(planning.wash_plan(scores), scores)


def full_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every register row ranked by final score, with context columns."""
    return planning.full_ranking(_scores(spark, folder))


def plan_by_crew(spark: SparkSession, folder: str) -> DataFrame:
    """The wash plan split across the active crews, home districts first."""
    return planning.plan_by_crew(full_ranking(spark, folder), read_table(spark, f"{folder}/crews.parquet", "crews"))


def link_defined_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The four tables and the repair orders linked to the register, each
    written with its original columns."""
    from washrank.plans.run import consolidate_to

    tables = _tables(spark, folder, _ALL + ("repairs",))
    keyed = consolidate_to(spark, tables, fresh_dir(spark, "defined-tables"), Settings(tables=WITH_REPAIRS))
    return linking.consolidated_rows(keyed, WITH_REPAIRS)


def run_wash_priority(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job, written under a fresh folder of the shared work area;
    returns its one-row summary."""
    from washrank.plans.run import run_wash_priority as run

    return run(spark, _tables(spark, folder), fresh_dir(spark, "run"))


# ---- streams and incremental runs ----------------------------------------------

def stream_link_events(spark: SparkSession, folder: str) -> DataFrame:
    """The fault log read as a stream, each row linked to its register key."""
    from washrank.streaming.jobs import link_fault_stream

    bridge = materialize(linking.bridge_of(_tables(spark, folder, ("poles",))))
    return link_fault_stream(spark, f"{folder}/faults.parquet", bridge, fresh_dir(spark, "fault-stream"))


def stream_fault_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-pole fault counts over the fault log read as a stream."""
    from washrank.streaming.jobs import fault_count_stream

    bridge = materialize(linking.bridge_of(_tables(spark, folder, ("poles",))))
    return fault_count_stream(spark, f"{folder}/faults.parquet", bridge, fresh_dir(spark, "fault-counts"))


def stream_inspection_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Inspection ages while inspections and washes arrive as streams."""
    from washrank.streaming.jobs import inspection_age_stream

    poles = _tables(spark, folder, ("poles",))["poles"]
    return inspection_age_stream(
        spark, f"{folder}/inspections.parquet", f"{folder}/washes.parquet", poles, fresh_dir(spark, "age-stream")
    )


def incremental_link_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Event rows linked in yearly windows of log time with a progress log;
    a rerun on the same destination resumes after the last window."""
    from washrank.streaming.incremental import refresh_links

    return refresh_links(spark, _tables(spark, folder), fresh_dir(spark, "link-refresh"))


def upsert_keyed_washes(spark: SparkSession, folder: str) -> DataFrame:
    """Washes logged before 2022-07-01 written as a keyed table, then the
    later ones merged in by wash id."""
    from washrank.streaming.incremental import merge_keyed

    t = _tables(spark, folder, ("poles", "washes"))
    keyed = linking.linked(t, "washes").select(*t["washes"].columns, "asset_id")
    cut = ntz_literal(dt.datetime(2022, 7, 1))
    dest = fresh_dir(spark, "keyed-washes")
    merge_keyed(spark, keyed.filter(F.col("logged_at") < cut), "wash_id", dest)
    return merge_keyed(spark, keyed.filter(F.col("logged_at") >= cut), "wash_id", dest)


# ---- operations ----------------------------------------------------------------

def crew_monthly_washes(spark: SparkSession, folder: str) -> DataFrame:
    """Washes per crew and month, and how many link to a register pole."""
    washes = _linked(spark, folder, ("poles", "washes")).table("washes", unique=True)
    return operations.crew_monthly_washes(washes)


def fault_risk_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Each pole's fault risk expressed as an expected cost."""
    lk = _linked(spark, folder, ("poles", "faults"))
    return operations.fault_risk_cost(signals.fault_risk(lk.table("faults")))


def link_register_nearby(spark: SparkSession, folder: str) -> DataFrame:
    """Register rows without a usable identifier linked to the nearest
    identified pole within 30 metres."""
    lk = _linked(spark, folder, ("poles",))
    return operations.register_rows_nearby(lk.register())


def _unmatched_reports(lk: signals.Linked) -> DataFrame:
    """One row per report of any log that names no register pole."""
    parts = []
    for name, eid in (("washes", "wash_id"), ("inspections", "inspection_id"), ("faults", "fault_id")):
        df = lk.table(name, unique=True).filter(F.col("asset_id").isNull())
        crew = F.col("crew") if "crew" in df.columns else F.lit(None).cast("string")
        parts.append(df.select(F.lit(name).alias("source_table"), F.col(eid).alias("event_id"), "resolved_id", "has_id", crew.alias("crew")))
    return materialize(parts[0].unionByName(parts[1]).unionByName(parts[2]))


def link_unmatched_nearby(spark: SparkSession, folder: str) -> DataFrame:
    """Unmatched event rows linked to the register pole nearest to the phone
    position of the report, within 30 metres."""
    lk = _linked(spark, folder)
    positions = read_table(spark, f"{folder}/positions.parquet", "positions")
    return operations.events_nearby(_unmatched_reports(lk), positions, lk.register())


def link_by_code_fragment(spark: SparkSession, folder: str) -> DataFrame:
    """Unmatched event identifiers linked to the one register pole that
    shares their digit fragment, within the wash crew's home district."""
    crews = read_table(spark, f"{folder}/crews.parquet", "crews")
    lk = _linked(spark, folder)
    return operations.fragment_links(_unmatched_reports(lk), lk.register(), crews)


def alias_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """The key bridge extended with the hand-kept alias list and the legacy
    identifiers that register rows declare, each with its status."""
    lk = _linked(spark, folder, ("poles",))
    listed = linking.listed_aliases(read_table(spark, f"{folder}/aliases.parquet", "aliases"))
    return linking.alias_bridge(lk.bridge, listed.unionByName(linking.legacy_aliases(lk.register())))


def recover_unmatched_events(spark: SparkSession, folder: str) -> DataFrame:
    """Unmatched event rows won back by the hand-kept alias list, then by the
    position of the report, with a report of what each of the two links."""
    lk = _linked(spark, folder)
    unmatched = _unmatched_reports(lk).select("source_table", "event_id", "resolved_id")
    extra = {name: read_table(spark, f"{folder}/{name}.parquet", name) for name in ("aliases", "positions")}
    rounds = [recovery.by_alias(extra["aliases"], lk), recovery.by_position(extra["positions"], lk)]
    dest = fresh_dir(spark, "recovered")
    return recovery.recover_to(unmatched, rounds, dest)


def match_near_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Each identifier of unmatched events with the one register key that is
    one typing error away."""
    lk = _linked(spark, folder)
    return recovery.near_spellings(_unmatched_reports(lk), lk.bridge)


def unify_pole_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Every identifier of any table with the group of identifiers that mean one
    pole; also writes how many rows per log link before and after."""
    lk = _linked(spark, folder)
    tables = {**lk.tables, **_tables(spark, folder, ("repairs", "aliases"))}
    columns = {name: ("code", "alt_code") for name in _ALL} | {"repairs": ("pole_ref", "old_ref"), "aliases": ("alias", "code")}
    pairs = identities.identifier_pairs(tables, columns, lk.settings.ids)
    dest = fresh_dir(spark, "identities")
    write_table(identities.unify_identities(pairs, lk), f"{dest}/identifiers")
    unified = spark.read.parquet(f"{dest}/identifiers")
    write_table(identities.links_gained(lk, unified, _ALL), f"{dest}/report")
    return unified


def priority_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """High observed-priority poles grouped into one geographic cluster per
    active crew."""
    lk = _linked(spark, folder)
    target = signals.build_signals(lk).target
    crews = read_table(spark, f"{folder}/crews.parquet", "crews")
    n = crews.filter(F.col("active")).count()
    return operations.priority_clusters(target, lk.register(), n)
