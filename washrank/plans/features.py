"""Model features: one row per register row.

Every register row is kept, repeated and identifier-less rows included,
and joined to the observed target of its pole.  Missing soiling slopes are
filled from the mean of the row's district and pole type, then from the
overall mean of that partly filled column.  Group means come from one
aggregation joined back on the group columns; the overall mean is derived
from the same (small) group table, so no row-level data is read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from washrank.config import DEFAULT, REGISTER, Settings
from washrank.functions.temporal import elapsed_days, ntz_literal
from washrank.sources.tables import column_or_null


def impute_by_group(df: DataFrame, value: str, groups: tuple[str, ...]) -> DataFrame:
    """Fill NULL ``value`` with the mean of its group (rows whose group
    columns are all non-NULL and equal), then with the mean of the partly
    filled column over all rows.  Adds ``{value}_imputed`` (the value was
    NULL) and ``{value}_imputed_global`` (still NULL after the group stage).
    Group columns that do not exist are skipped; with none, the overall mean
    is used straight away."""
    groups = tuple(g for g in groups if g in df.columns)
    raw = F.col(value)
    if groups:
        stats = df.groupBy(*groups).agg(
            F.sum(raw).alias("_sum"), F.count(raw).alias("_n_known"), F.count(F.lit(1)).alias("_n_rows")
        )
        has_group = F.lit(True)
        for g in groups:
            has_group = has_group & F.col(g).isNotNull()
        group_mean = F.when(has_group, F.col("_sum") / F.col("_n_known"))
        stats = stats.withColumn("_group_mean", group_mean)
        # Totals of the partly filled column: known values plus, in groups
        # with a mean, the filled ones.  The window spans the group table,
        # whose size is the number of distinct groups, not of rows.
        filled_sum = F.coalesce(F.col("_sum"), F.lit(0.0)) + F.when(
            F.col("_group_mean").isNotNull(), (F.col("_n_rows") - F.col("_n_known")) * F.col("_group_mean")
        ).otherwise(F.lit(0.0))
        filled_n = F.col("_n_known") + F.when(F.col("_group_mean").isNotNull(), F.col("_n_rows") - F.col("_n_known")).otherwise(F.lit(0))
        everything = Window.partitionBy()
        stats = stats.withColumn(
            "_global_mean", F.sum(filled_sum).over(everything) / F.nullif(F.sum(filled_n).over(everything), F.lit(0))
        ).select(*[F.col(g).alias(f"_g_{g}") for g in groups], "_group_mean", "_global_mean")
        cond = None
        for g in groups:
            term = F.col(g).eqNullSafe(F.col(f"_g_{g}"))
            cond = term if cond is None else cond & term
        joined = df.join(stats, on=cond, how="left").drop(*[f"_g_{g}" for g in groups])
    else:
        overall = df.agg(F.avg(raw)).first()[0]
        joined = df.withColumn("_global_mean", F.lit(overall).cast("double")).withColumn("_group_mean", F.lit(None).cast("double"))
    after_group = F.coalesce(raw, F.col("_group_mean"))
    return (
        joined.withColumn(f"{value}_imputed", raw.isNull())
        .withColumn(f"{value}_imputed_global", after_group.isNull())
        .withColumn(value, F.coalesce(after_group, F.col("_global_mean")))
        .drop("_group_mean", "_global_mean")
    )


def register_with_target(register: DataFrame, target: DataFrame) -> DataFrame:
    """Every register row with its pole's target columns; a NULL key
    matches nothing."""
    t = target.select(
        "asset_id", "slope", "n_inspections", "max_days_since_reset", "n_low_faults", "n_critical_faults", "risk_score", "target_score"
    )
    return register.join(t, on="asset_id", how="left")


def impute_slope(register: DataFrame, target: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Register rows with the slope filled by group, then overall, mean."""
    rows = register_with_target(register, target)
    return impute_by_group(rows, "slope", settings.model.impute_groups)


def build_features(register: DataFrame, target: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One feature row per register row: context columns, ages, the filled
    slope with its flags, fault and inspection counts (0 where missing) and
    the observed ``target_score`` (NULL where the pole has none).  Context
    columns that the register lacks are left out; without installation dates
    every age is NULL."""
    as_of = ntz_literal(settings.as_of)
    rows = impute_slope(register, target, settings)
    return rows.select(
        "asset_id",
        *[c for c in ("district", "asset_type", "grid") if c in rows.columns],
        elapsed_days(column_or_null(rows, REGISTER, "installed_at"), as_of).alias("age_days"),
        F.col("max_days_since_reset").cast("long").alias("wash_debt_days"),
        "slope",
        "slope_imputed",
        "slope_imputed_global",
        F.coalesce("n_inspections", F.lit(0)).cast("long").alias("n_inspections"),
        F.coalesce("n_low_faults", F.lit(0)).cast("long").alias("n_low_faults"),
        F.coalesce("n_critical_faults", F.lit(0)).cast("long").alias("n_critical_faults"),
        F.coalesce("risk_score", F.lit(0.0)).alias("risk_score"),
        "target_score",
    )


def label_coverage(features: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Rows with and without an observed target, and whether there are too
    few labeled rows to train on."""
    agg = features.agg(
        F.count_if(F.col("target_score").isNotNull()).alias("labeled"),
        F.count_if(F.col("target_score").isNull()).alias("unlabeled"),
    )
    return agg.select(
        F.col("labeled").cast("long"),
        F.col("unlabeled").cast("long"),
        (F.col("labeled") < F.lit(settings.model.min_labeled)).alias("low_labels"),
    )


def district_target_summary(features: DataFrame) -> DataFrame:
    """Per raw (district, pole type), rows, labeled rows, mean observed
    target, mean filled slope and critical faults."""
    return features.groupBy("district", "asset_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("target_score").alias("n_labeled"),
        F.avg("target_score").alias("mean_target"),
        F.avg("slope").alias("mean_slope"),
        F.sum("n_critical_faults").cast("long").alias("n_critical_faults"),
    )
