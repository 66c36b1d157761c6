import datetime as dt

import pytest

from washrank.config import Settings
from washrank.plans import features, signals

D = dt.datetime


def _tables(spark, poles, washes, inspections, faults):
    return {
        "poles": spark.createDataFrame(poles, "code string, district string, asset_type string, grid string, lat double, lon double, installed_at timestamp_ntz"),
        "washes": spark.createDataFrame(washes, "wash_id long, code string, washed_at timestamp_ntz, crew string"),
        "inspections": spark.createDataFrame(inspections, "inspection_id long, code string, inspected_at timestamp_ntz, dirt_level string"),
        "faults": spark.createDataFrame(faults, "fault_id long, code string, fault_at timestamp_ntz, fault_level string"),
    }


@pytest.fixture(scope="module")
def scored(spark):
    """Four poles scored on 2023-09-01: one washed twice, one never washed, one
    inspected a single time, one without faults."""
    place = ("Lince", "madera", "RED-05", -12.08, -77.03)
    poles = [
        ("M40718", *place, None),
        ("ZX3300417", *place, D(2022, 12, 31)),
        ("70615K", *place, D(2020, 6, 1)),
        ("204690031", *place, None),
    ]
    washes = [
        (1, "M40718", D(2023, 3, 5), "G7"),
        (2, "M40718", D(2023, 6, 10), "G7"),
        (3, "70615K", D(2023, 5, 1), "G2"),
        (4, "204690031", D(2023, 2, 1), "G2"),
    ]
    inspections = [
        (51, "M40718", D(2023, 3, 25), "bajo"),
        (52, "M40718", D(2023, 7, 20), "medio"),
        (53, "M40718", D(2023, 8, 9), "alto"),
        (54, "ZX3300417", D(2023, 1, 30), "medio"),
        (55, "ZX3300417", D(2023, 4, 10), "alto"),
        (56, "70615K", D(2023, 5, 11), "alto"),
        (57, "204690031", D(2023, 2, 11), "bajo"),
        (58, "204690031", D(2023, 5, 2), "medio"),
    ]
    faults = [(90, "ZX3300417", D(2023, 6, 20), "critico"), (91, "70615K", D(2023, 6, 20), "bajo")]
    lk = signals.Linked.of(_tables(spark, poles, washes, inspections, faults), Settings(as_of=D(2023, 9, 1)))
    return signals.build_signals(lk)


def test_ages_and_provenance(scored):
    got = {r["inspection_id"]: (r["days_since_reset"], r["reset_source"]) for r in scored.ages.collect()}
    washed = {51: 20, 52: 40, 53: 60, 56: 10, 57: 10, 58: 90}
    installed = {54: 30, 55: 100}
    assert got == {i: (d, "lavado_previo") for i, d in washed.items()} | {i: (d, "fecha_instalacion") for i, d in installed.items()}


def test_target_scores(scored):
    got = {r["asset_id"]: r for r in scored.target.collect()}
    column = lambda name: [got[k][name] for k in ("M40718", "ZX3300417", "204690031", "70615K")]
    slopes = column("slope")
    assert slopes[:3] == pytest.approx([0.6 / 40, 0.35 / 70, 0.25 / 80]) and slopes[3] is None
    assert got["M40718"]["dirt_mean"] == pytest.approx(1.6 / 3)
    assert (got["70615K"]["n_low_faults"], got["ZX3300417"]["n_critical_faults"]) == (1, 1)
    rates = column("rate_score")
    assert rates[:3] == pytest.approx([1, 2 / 3, 1 / 3]) and rates[3] is None
    assert column("risk_score") == [0.0, 1.0, 0.0, 0.5]
    assert column("target_score") == pytest.approx([0.7, 0.7 * 2 / 3 + 0.3, 0.7 / 3, 0.15])
    assert column("target_priority") == [7, 10, 4, 1]


def test_fault_edge_cases(spark):
    faults = spark.createDataFrame(
        [("A", " critico ", D(2025, 1, 1)), ("B", "critico", None), ("B", "bajo", None)],
        "asset_id string, fault_level string, fault_at timestamp_ntz",
    )
    got = {r["asset_id"]: r for r in signals.fault_risk(faults, Settings(as_of=D(2024, 6, 1))).collect()}
    assert (got["A"]["n_low_faults"], got["A"]["n_critical_faults"], got["A"]["decayed_sum"]) == (0, 0, 3.0)
    assert (got["B"]["n_low_faults"], got["B"]["n_critical_faults"], got["B"]["decayed_sum"]) == (1, 1, 0.0)
    undated = faults.filter("asset_id = 'B'")
    assert [r["risk_score"] for r in signals.fault_risk(undated).collect()] == [0.0]


def test_slope_edge_cases(spark):
    usable = spark.createDataFrame(
        [(1, "down", 10, 0.85), (2, "down", 20, 0.25), (3, "flat", 10, 0.25), (4, "flat", 10, 0.85), (5, "max", 90, 0.5), (6, "max", 5, 0.5)],
        "inspection_id long, asset_id string, days_since_reset long, dirt_score double",
    )
    got = {r["asset_id"]: r for r in signals.soiling_rate(usable).collect()}
    assert got["down"]["slope"] == 0.0
    assert got["flat"]["slope"] is None
    assert got["max"]["max_days_since_reset"] == 90


def test_group_then_global_imputation(spark):
    rows = [("a", "t", 1.0), ("a", "t", None), ("a", "t", None), ("b", "t", 5.0), ("c", "t", None), (None, "t", None)]
    df = spark.createDataFrame(rows, "district string, asset_type string, slope double")
    out = features.impute_by_group(df, "slope", ("district", "asset_type")).collect()
    by = {}
    for r in out:
        by.setdefault(r["district"], []).append((r["slope"], r["slope_imputed"], r["slope_imputed_global"]))
    assert sorted(by["a"]) == [(1.0, False, False), (1.0, True, False), (1.0, True, False)]
    assert by["c"] == [(2.0, True, True)]
    assert by[None] == [(2.0, True, True)]


def test_inspections_of_a_busy_pole_are_not_sorted_to_find_its_installation(spark, capsys):
    inspections = spark.createDataFrame([], "inspection_id long, asset_id string, inspected_at timestamp_ntz, dirt_level string")
    washes = spark.createDataFrame([], "asset_id string, washed_at timestamp_ntz")
    signals.ages_of(inspections, washes, spark.createDataFrame([], "asset_id string, installed_at timestamp_ntz")).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
