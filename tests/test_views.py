import os
import random

import pytest
from pyspark.sql import functions as F

from washrank import jobs
from washrank.plans import features, linking, operations
from washrank.sources.tables import read_inputs, validate_inputs


def test_alias_bridge_statuses(spark):
    bridge = spark.createDataFrame([("A1", "A1"), ("A2", "A2")], "resolved_id string, asset_id string")
    aliases = spark.createDataFrame(
        [("L1", "A1"), ("L1", "A1"), ("A2", "A1"), ("L2", "A1"), ("L2", "A2"), ("L3", "Z9"), (None, "A1"), ("L4", None)],
        "alias_id string, asset_id string",
    )
    got = {(r["resolved_id"], r["asset_id"], r["status"]) for r in linking.alias_bridge(bridge, aliases).collect()}
    assert got == {
        ("A1", "A1", "register"),
        ("A2", "A2", "register"),
        ("L1", "A1", "alias"),
        ("A2", "A1", "refused_is_register_key"),
        ("L2", "A1", "refused_ambiguous"),
        ("L3", "Z9", "refused_unknown_pole"),
    }


def test_listed_aliases_are_cleaned(spark):
    listed = spark.createDataFrame([(" 70615-k", "m40718"), ("70615K", "M40718"), ("204690031", None)], "alias string, code string")
    got = {tuple(r) for r in linking.listed_aliases(listed).collect()}
    assert got == {("70615K", "M40718"), ("204690031", None)}


def test_events_linked_by_phone_position(spark):
    """A degree of latitude is about 111 km, so 0.0001 degrees are 11 m."""
    register = spark.createDataFrame(
        [("A", True, -12.0, -77.0), ("B", True, -12.001, -77.0), ("C", True, -77.0, -12.002), (None, False, -12.0005, -77.0)],
        "resolved_id string, has_id boolean, lat double, lon double",
    )
    unmatched = spark.createDataFrame([("washes", i, None) for i in range(1, 8)], "source_table string, event_id long, resolved_id string")
    positions = spark.createDataFrame(
        [(1, -12.0001, -77.0), (2, -12.0009, -77.0), (2, -12.0009, -77.0), (3, -12.0021, -77.0), (4, -12.0005, -77.0), (5, 0.0, 0.0), (6, None, None), (99, -12.0, -77.0)],
        "report_id long, lat double, lon double",
    )
    rows = operations.events_nearby(unmatched, positions, register).collect()
    assert sorted((r["event_id"], r["asset_id"], round(r["distance_m"])) for r in rows) == [(1, "A", 11), (2, "B", 11), (3, "C", 11)]


def test_fault_risk_cost_is_weight_times_unit_cost(spark):
    risk = spark.createDataFrame(
        [("A", 1, 0, 0.5, 0.25), ("B", 0, 2, 5.75, 1.0), ("C", 0, 0, 0.0, 0.0)],
        "asset_id string, n_low_faults long, n_critical_faults long, decayed_sum double, risk_score double",
    )
    got = {r["asset_id"]: r["expected_cost"] for r in operations.fault_risk_cost(risk, 200.0).collect()}
    assert got == {"A": 100.0, "B": 1150.0, "C": 0.0}


def _ranking_rows(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        score = rng.choice([None, 0.1, 0.5, 0.5, 0.9, round(rng.random(), 2)])
        aid = rng.choice([None, f"P{i % 17:03d}"])
        rows.append((aid, rng.choice(["D1", "D2", None]), "T", "G", score, rng.randint(1, 10), "modelo", 0.01, 3, 0, 1, 0.2))
    rows += [rows[0], rows[0], rows[3]]
    return rows


def _sort_key(row):
    def asc(v):
        return (v is None, v if v is not None else 0)

    score = row[4]
    return ((score is None, -score if score is not None else 0), asc(row[0])) + tuple(asc(v) for i, v in enumerate(row) if i not in (0, 4))


def test_validate_inputs_reports_missing_tables(spark):
    poles = spark.createDataFrame([("12345A",)], "code string")
    faults = spark.createDataFrame([(1,)], "fault_id long")
    got = {r["table_name"]: (r["present"], r["n_rows"], r["id_columns"], r["status"]) for r in validate_inputs(
        spark, {"poles": poles, "washes": None, "inspections": None, "faults": faults}
    ).collect()}
    assert got == {
        "poles": (True, 1, 1, "ok"),
        "washes": (False, 0, 0, "missing"),
        "inspections": (False, 0, 0, "missing"),
        "faults": (True, 1, 0, "no_id_column"),
    }


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_consolidation_keeps_every_row_once(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    raw = read_inputs(spark, folder)
    got = {r["source_table"]: r["count"] for r in jobs.consolidate_all(spark, folder).groupBy("source_table").count().collect()}
    assert got == {name: df.count() for name, df in raw.items()}


def test_approx_distinct_close_to_exact(spark, sf001):
    exact = {r["table_name"]: r["distinct_ids"] for r in jobs.id_profile(spark, sf001).collect()}
    approx = {r["table_name"]: r["approx_distinct"] for r in jobs.approx_distinct_ids(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for name, n in exact.items():
        assert abs(approx[name] - n) <= max(2, 0.05 * n)


def test_district_summary_adds_up(spark, sf001):
    feats = jobs.build_features(spark, sf001)
    summary = features.district_target_summary(feats)
    totals = summary.agg(F.sum("n_rows"), F.sum("n_labeled")).first()
    assert totals[0] == feats.count()
    assert totals[1] == feats.filter(F.col("target_score").isNotNull()).count()


def test_fragment_links_by_hand(spark):
    register = spark.createDataFrame(
        [
            ("123456789", "Surco", True),
            ("000045678", "Surco", True),
            ("999945678", "Surco", True),
            ("777771234", "Lince", True),
            ("555571234", "Comas", True),
            (None, "Surco", False),
        ],
        "resolved_id string, district string, has_id boolean",
    )
    unmatched = spark.createDataFrame(
        [
            ("washes", 1, "X23456789Q", True, "C1"),
            ("washes", 2, "ZZ45678", True, "C1"),
            ("washes", 3, "Q71234", True, None),
            ("faults", 4, "ABC", True, None),
            ("faults", 5, None, False, None),
        ],
        "source_table string, event_id long, resolved_id string, has_id boolean, crew string",
    )
    crews = spark.createDataFrame([("C1", " surco ")], "crew string, district string")
    got = {r["event_id"]: (r["fragment"], r["n_candidates"], r["asset_id"]) for r in operations.fragment_links(unmatched, register, crews).collect()}
    assert got == {
        1: ("23456789", 0, None),
        2: ("45678", 0, None),
        3: ("71234", 0, None),
    }


def test_fragment_links_shared_fragment(spark):
    register = spark.createDataFrame(
        [("45678A", "Surco", True), ("45678B", "Surco", True), ("12345C", "Lince", True), ("12345D", "Comas", True)],
        "resolved_id string, district string, has_id boolean",
    )
    unmatched = spark.createDataFrame(
        [("washes", 1, "X45678", True, "C1"), ("washes", 2, "12345", True, "C1"), ("washes", 3, "12345", True, None), ("washes", 4, "12345", True, "C2")],
        "source_table string, event_id long, resolved_id string, has_id boolean, crew string",
    )
    crews = spark.createDataFrame([("C1", "Surco"), ("C2", "Lince")], "crew string, district string")
    got = {r["event_id"]: (r["n_candidates"], r["asset_id"]) for r in operations.fragment_links(unmatched, register, crews).collect()}
    assert got == {1: (2, None), 2: (0, None), 3: (2, None), 4: (1, "12345C")}


def test_priority_clusters_split_far_places(spark):
    register = spark.createDataFrame(
        [("A", True, -12.10, -77.00), ("B", True, -12.1001, -77.0001), ("C", True, -16.40, -71.50), ("D", True, -16.4001, -71.5001), ("E", True, -12.1, -77.0)],
        "resolved_id string, has_id boolean, lat double, lon double",
    )
    target = spark.createDataFrame(
        [("A", 0.9, 10), ("B", 0.8, 9), ("C", 0.95, 10), ("D", 0.85, 8), ("E", 0.1, 1)],
        "asset_id string, target_score double, target_priority long",
    )
    got = {r["asset_id"]: r["cluster"] for r in operations.priority_clusters(target, register, 2).collect()}
    assert set(got) == {"A", "B", "C", "D"}
    assert got["A"] == got["B"] and got["C"] == got["D"] and got["A"] != got["C"]
    none = operations.priority_clusters(target.filter("target_priority < 5"), register, 2)
    assert none.count() == 0 and "cluster" in none.columns


def test_register_rows_without_identifier_find_the_pole_beside_them(spark):
    """A degree of latitude is about 111 km, so 0.0001 degrees are 11 m."""
    rows = [
        ("A", "A", True, -12.0, -77.0), ("B", "B", True, -12.01, -77.0), ("C", "C", True, -12.02, -77.0),
        (None, "-", False, -77.0, -12.0001),  # typed in the wrong order
        (None, "n/a", False, -12.005, -77.0), (None, None, False, None, None),
    ]
    register = spark.createDataFrame(rows, "resolved_id string, code string, has_id boolean, lat double, lon double").selectExpr(
        "*", "NULL::string AS alt_code", "NULL::string AS district"
    )
    found = operations.register_rows_nearby(register).collect()
    assert [(r["code"], r["lat"], r["asset_id"], round(r["distance_m"])) for r in found] == [("-", -12.0001, "A", 11)]


def test_crews_are_known_under_every_spelling(spark):
    register = spark.createDataFrame([("A12345", "Norte"), ("B12345", "Sur")], "resolved_id string, district string").selectExpr("*", "TRUE AS has_id")
    crews = spark.createDataFrame([("G1", "Norte"), ("G11", "Sur")], "crew string, district string")
    names = ["G1", " g1", "Grupo 1", "G-1", "G11", None]
    events = spark.createDataFrame([(i, crew) for i, crew in enumerate(names)], "event_id long, crew string")
    events = events.selectExpr("'washes' AS source_table", "event_id", "'X12345' AS resolved_id", "TRUE AS has_id", "crew")
    got = {r["event_id"]: r["asset_id"] for r in operations.fragment_links(events, register, crews).collect()}
    assert got == {0: "A12345", 1: "A12345", 2: "A12345", 3: "A12345", 4: "B12345", 5: None}
