"""End-to-end runs that write their results.

``consolidate_to`` validates the inputs, links every table and writes the
keyed tables and the quality reports.  ``run_wash_priority`` runs the whole
job from the four raw tables to the ranking, the plan, the model, its
metrics and the feature importance, written under one destination that it
replaces.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from washrank.config import DEFAULT, REGISTER, Settings
from washrank.plans import linking, quality
from washrank.sources.sinks import write_table
from washrank.sources.tables import check_inputs, known_tables, validate_inputs

log = logging.getLogger(__name__)


def consolidate_to(spark: SparkSession, tables: Mapping[str, DataFrame], dest: str, settings: Settings = DEFAULT) -> dict[str, DataFrame]:
    """Validate, link and write ``{dest}/keyed/{table}`` (original columns
    plus cleaned identifiers and ``asset_id``) and the reports
    ``{dest}/reports/{validation,id_formats,id_sources,id_profile,match_rate,unmatched_sample}``.

    Returns the keyed tables read back from the written output, so later
    steps start from files rather than from the whole lineage.
    """
    tables = known_tables(tables, settings.tables)
    check_inputs(tables, settings.tables)
    write_table(validate_inputs(spark, tables, settings.tables), f"{dest}/reports/validation")
    keyed = linking.consolidate(tables, settings.ids, settings.tables)
    written = {}
    for name, df in keyed.items():
        path = f"{dest}/keyed/{name}"
        write_table(df, path)
        written[name] = spark.read.parquet(path)
    write_table(quality.id_format_report(written, settings.tables), f"{dest}/reports/id_formats")
    write_table(quality.dominant_id_source(written, settings.tables), f"{dest}/reports/id_sources")
    write_table(quality.id_profile(written, settings.tables), f"{dest}/reports/id_profile")
    rates = quality.match_rate(written, settings.tables)
    write_table(rates, f"{dest}/reports/match_rate")
    unmatched = [
        written[t.name].filter("asset_id IS NULL").selectExpr(f"'{t.name}' AS source_table", "resolved_id", "has_id")
        for t in settings.tables
        if t.name in written and t.name != REGISTER
    ]
    if unmatched:
        stacked = unmatched[0]
        for u in unmatched[1:]:
            stacked = stacked.unionByName(u)
        write_table(quality.unmatched_sample(stacked), f"{dest}/reports/unmatched_sample")
    for row in spark.read.parquet(f"{dest}/reports/match_rate").collect():
        if row["table_name"] != REGISTER and row["unmatched_pct"] > 10.0:
            log.warning("%s: %.1f%% of rows link to no pole; investigate the identifiers", row["table_name"], row["unmatched_pct"])
    return written


def run_wash_priority(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    dest: str,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Four raw tables to ranking, plan, model, metrics and importance.

    Writes ``{dest}/consolidated``, ``{dest}/ranking``, ``{dest}/plan``,
    ``{dest}/importance``, ``{dest}/metrics`` and the model under
    ``{dest}/model``, replacing whatever was there, and returns a one-row
    summary read back from the written outputs.  A repeat run on the same
    inputs gives the same rows.
    """
    from pyspark.sql import functions as F

    from washrank.plans import features, model, planning, signals
    from washrank.workspace import materialize

    keyed = consolidate_to(spark, tables, f"{dest}/consolidated", settings)
    lk = signals.Linked(tables, materialize(linking.stored_bridge(keyed[REGISTER])), settings, stored=keyed)
    sig = signals.build_signals(lk)
    feats = materialize(features.build_features(lk.register(), sig.target, settings))
    coverage = features.label_coverage(feats, settings).first()
    if coverage["low_labels"]:
        log.warning("only %d labeled rows: fewer than %d", coverage["labeled"], settings.model.min_labeled)
    trained = model.train(feats, settings)
    write_table(trained.summary(spark), f"{dest}/metrics")
    write_table(trained.folds(spark), f"{dest}/fold_errors")
    write_table(model.feature_importance(spark, trained.model, f"{dest}/model", trained.rules), f"{dest}/importance")
    scores = model.score(feats, trained.model, settings)
    write_table(planning.full_ranking(scores), f"{dest}/ranking")
    write_table(planning.wash_plan(scores, settings.plan), f"{dest}/plan")
    ranking = spark.read.parquet(f"{dest}/ranking")
    plan = spark.read.parquet(f"{dest}/plan")
    metrics = spark.read.parquet(f"{dest}/metrics").first()
    ranked_rows = ranking.count()
    planned = plan.agg(F.count(F.lit(1)).alias("n"), F.max("plan_day").alias("days")).first()
    row = (
        ranked_rows,
        planned["n"],
        planned["days"],
        int(coverage["labeled"]),
        int(coverage["unlabeled"]),
        metrics["mae_mean"] if metrics else None,
        metrics["mae_baseline"] if metrics else None,
    )
    schema = (
        "ranked_rows long, planned_rows long, plan_days long, labeled long, unlabeled long, "
        "mae_mean double, mae_baseline double"
    )
    return spark.createDataFrame([row], schema)


def summarize_tables(spark: SparkSession, dest: str) -> DataFrame:
    """One row per table of a finished :func:`consolidate_to`, drawn from the
    reports that it wrote."""
    reports = [spark.read.parquet(f"{dest}/reports/{name}") for name in ("id_profile", "id_sources", "match_rate")]
    return quality.table_summary(*reports)
