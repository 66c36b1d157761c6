"""Batch-incremental linking and keyed merges without a table format.

``refresh_links`` links event rows in batches of log time.  Each batch is
written to its own folder (overwritten if replayed) and only then recorded,
with the latest ``logged_at`` it holds.  The next run continues from that
instant and leaves out the rows of it that are already linked, so a stop at
any point, or rows logged later, lose nothing and double nothing.

``merge_keyed`` keeps a keyed table as numbered versions: a merge writes a
new version holding the current rows plus the incoming rows whose key is
new, then records it as current.  Merging the same rows twice changes
nothing.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from washrank.config import DEFAULT, EVENT_TABLES, Settings
from washrank.functions.temporal import epoch_micros
from washrank.plans import linking
from washrank.workspace import materialize

_DAY_MICROS = 86_400_000_000


def _read_or_none(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame | None:
    try:
        reader = spark.read.option("recursiveFileLookup", "true") if recursive else spark.read
        return reader.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _progress(spark: SparkSession, dest: str) -> dict[str, tuple[int, str]]:
    """Per table: the last recorded batch and the latest ``logged_at`` linked."""
    log = _read_or_none(spark, f"{dest}/_progress", recursive=True)
    if log is None:
        return {}
    last = log.groupBy("source_table").agg(F.max("batch"), F.max("until"))
    return {name: (batch, until) for name, batch, until in last.collect()}


def refresh_links(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    dest: str,
    window_days: int = 365,
    max_windows: int | None = None,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Link the event logs into ``{dest}/keyed`` in batches of ``window_days``
    of ``logged_at`` (oldest first), one row per event id, and return the
    keyed rows committed so far.  ``max_windows`` stops after that many new
    batches, as an interrupted run would."""
    bridge = materialize(linking.bridge_of(tables, settings.ids))
    progress = _progress(spark, dest)
    width = window_days * _DAY_MICROS
    processed = 0
    for t in EVENT_TABLES:
        df = tables.get(t.name)
        if df is None:
            continue
        kind = df.schema["logged_at"].dataType
        at = lambda moment: F.lit(str(moment)).cast("timestamp_ntz").cast(kind)
        batch, until = progress.get(t.name, (0, None))
        fresh = df
        if until is not None:
            linked = _committed(spark, dest).filter((F.col("source_table") == t.name) & (F.col("logged_at") >= at(until)))
            seen = linked.select(F.col("event_id").alias(t.event_id))
            fresh = df.filter(F.col("logged_at") >= at(until)).join(seen, t.event_id, "left_anti")
        window = F.floor(epoch_micros(F.col("logged_at")) / F.lit(width)).cast("long")
        for w in sorted(r[0] for r in fresh.select(window).distinct().collect()):
            if max_windows is not None and processed >= max_windows:
                return _committed(spark, dest)
            begin, end = (datetime(1970, 1, 1) + timedelta(microseconds=width * n) for n in (w, w + 1))
            rows = fresh.filter((F.col("logged_at") >= at(begin)) & (F.col("logged_at") < at(end))).distinct()
            keyed = linking.attach_asset_id(linking.resolve_table(rows, t.name, settings.ids), bridge)
            out = keyed.select(
                F.col(t.event_id).cast("long").alias("event_id"), "resolved_id", "asset_id",
                F.col("logged_at").cast("timestamp_ntz").alias("logged_at"),
            )
            batch += 1
            folder = f"{dest}/keyed/source_table={t.name}/batch={batch}"
            out.write.mode("overwrite").parquet(folder)
            latest = spark.read.parquet(folder).agg(F.max("logged_at").cast("string")).first()[0]
            mark = spark.createDataFrame([(t.name, batch, latest)], "source_table string, batch long, until string")
            mark.write.mode("overwrite").parquet(f"{dest}/_progress/{t.name}-{batch}")
            processed += 1
    return _committed(spark, dest)


def _committed(spark: SparkSession, dest: str) -> DataFrame:
    """Keyed rows of the batches recorded in the progress log."""
    keyed = _read_or_none(spark, f"{dest}/keyed")
    log = _read_or_none(spark, f"{dest}/_progress", recursive=True)
    schema = "source_table string, event_id long, resolved_id string, asset_id string, logged_at timestamp_ntz"
    if keyed is None or log is None:
        return spark.createDataFrame([], schema)
    ok = keyed.join(log, on=["source_table", "batch"], how="left_semi")
    return ok.select("source_table", "event_id", "resolved_id", "asset_id", "logged_at")


def current_version(spark: SparkSession, dest: str) -> int | None:
    log = _read_or_none(spark, f"{dest}/_versions", recursive=True)
    if log is None:
        return None
    row = log.agg(F.max("version")).first()
    return None if row[0] is None else int(row[0])


def read_keyed(spark: SparkSession, dest: str) -> DataFrame | None:
    v = current_version(spark, dest)
    return None if v is None else spark.read.parquet(f"{dest}/v{v}")


def merge_keyed(spark: SparkSession, incoming: DataFrame, key: str, dest: str) -> DataFrame:
    """Insert the rows of ``incoming`` whose ``key`` is not yet in the keyed
    table at ``dest`` (one row per key; existing keys are left as they are)
    and make the result the new current version."""
    current = read_keyed(spark, dest)
    fresh = incoming.dropDuplicates([key])
    merged = fresh if current is None else current.unionByName(fresh.join(current.select(key), on=key, how="left_anti"))
    version = (current_version(spark, dest) or 0) + 1
    merged.write.mode("overwrite").parquet(f"{dest}/v{version}")
    spark.createDataFrame([(version,)], "version long").write.mode("overwrite").parquet(f"{dest}/_versions/{version}")
    return spark.read.parquet(f"{dest}/v{version}")
