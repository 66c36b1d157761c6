import os
import tempfile

import pytest
from pyspark.sql import functions as F
from washrank.sources.tables import read_inputs
from washrank.streaming.incremental import merge_keyed, refresh_links


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def tables(spark, folder):
    return read_inputs(spark, folder)


def test_refresh_resumes_without_loss_or_repeats(spark, tables):
    cols = ["source_table", "event_id", "resolved_id", "asset_id", "logged_at"]
    full = _rows(refresh_links(spark, tables, tempfile.mkdtemp(prefix="refresh-full-")), cols)
    dest = tempfile.mkdtemp(prefix="refresh-stop-")
    partial = refresh_links(spark, tables, dest, max_windows=3)
    assert partial.count() < len(full)
    refresh_links(spark, tables, dest, max_windows=2)
    resumed = _rows(refresh_links(spark, tables, dest), cols)
    assert resumed == full
    assert len({(r[0], r[1]) for r in full}) == len(full)
    n_events = sum(tables[t].select(e).distinct().count() for t, e in (("washes", "wash_id"), ("inspections", "inspection_id"), ("faults", "fault_id")))
    assert len(full) == n_events


def test_refresh_links_rows_logged_later_in_the_same_window(spark, tables):
    dest = tempfile.mkdtemp(prefix="refresh-later-")
    cut = F.lit("2024-03-01 00:00:00").cast("timestamp_ntz")
    logs = ("washes", "inspections", "faults")
    early = {n: t.filter(F.col("logged_at") < cut) if n in logs else t for n, t in tables.items()}
    refresh_links(spark, early, dest)
    ids = [(r[0], r[1]) for r in refresh_links(spark, tables, dest).select("source_table", "event_id").collect()]
    every = {(t, r[0]) for t, e in zip(logs, ("wash_id", "inspection_id", "fault_id")) for r in tables[t].select(e).distinct().collect()}
    assert len(ids) == len(set(ids))
    assert set(ids) == every


def test_keyed_merge_is_idempotent(spark, tables):
    dest = tempfile.mkdtemp(prefix="merge-")
    washes = tables["washes"]
    cut = F.lit("2022-07-01 00:00:00").cast("timestamp_ntz")
    merge_keyed(spark, washes.filter(F.col("logged_at") < cut), "wash_id", dest)
    once = merge_keyed(spark, washes.filter(F.col("logged_at") >= cut), "wash_id", dest)
    twice = merge_keyed(spark, washes.filter(F.col("logged_at") >= cut), "wash_id", dest)
    cols = washes.columns
    assert _rows(once, cols) == _rows(twice, cols)
    assert once.count() == washes.select("wash_id").distinct().count() == once.select("wash_id").distinct().count()
