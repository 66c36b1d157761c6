"""Groups of identifiers against a plain union of rows."""

import os

import pytest
from pyspark.sql import functions as F

from washrank import jobs
from washrank.config import DEFAULT
from washrank.plans.identities import SAME_PLACE, identifier_pairs, links_gained, unify_identities
from washrank.plans.signals import Linked
from washrank.sources.tables import read_inputs

COLUMNS = {name: ("code", "alt_code") for name in ("poles", "washes", "inspections", "faults")}
COLUMNS |= {"repairs": ("pole_ref", "old_ref"), "aliases": ("alias", "code")}


def grouped(pairs):
    """Union of pairs: each identifier's whole group."""
    group = {}
    for a, b in pairs:
        one, other = group.get(a, {a}), group.get(b, {b})
        for member in one | other:
            group[member] = one | other
    return group


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_groups_equal_a_plain_union(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    tables = read_inputs(spark, folder, tuple(COLUMNS))
    clean = identifier_pairs(tables, COLUMNS, DEFAULT.ids)
    group = grouped((r["a"], r["b"]) for r in clean.collect())
    keys = {r[0] for r in jobs.canonical_ids(spark, folder).select("asset_id").collect()}
    places = {}
    for r in Linked.of(tables).register().filter("has_id").select("asset_id", "lat", "lon").collect():
        for lat, lon in ((r["lat"], r["lon"]), (r["lon"], r["lat"])):
            if lat is not None and lon is not None and -13 <= lat <= -11 and -78 <= lon <= -76:
                places.setdefault(r["asset_id"], []).append((lat, lon))
                break
    expected = {}
    for identifier, members in group.items():
        own = sorted(members & keys)
        spots = [p for key in own for p in places.get(key, [])]
        apart = any(max(p[i] for p in spots) - min(p[i] for p in spots) > SAME_PLACE for i in (0, 1)) if spots else False
        conflict = len(own) >= 2 and (apart or any(key not in places for key in own))
        asset = (identifier if identifier in keys else None) if conflict else (own[0] if own else None)
        expected[identifier] = (min(members), len(own), conflict, asset)
    got = jobs.unify_pole_identities(spark, folder).collect()
    assert {r["identifier"]: tuple(r)[1:] for r in got} == expected
    assert len(got) == len(expected)
    assert any(identifier != found[0] for identifier, found in expected.items())


def test_chains_join_and_contradictions_stay_apart(spark):
    poles = [("10001A", None, -12.0, -77.0), ("20002B", None, -12.0001, -77.0), ("30003C", None, -12.5, -77.0), ("40004D", None, None, None)]
    tables = {
        "poles": spark.createDataFrame(poles, "code string, alt_code string, lat double, lon double"),
        "washes": spark.createDataFrame([(1, "OLD1", "10001a"), (2, "OLD1", "20002B"), (3, "OLD3", None)], "wash_id long, code string, alt_code string"),
        "aliases": spark.createDataFrame([("OLD3", "30003C"), ("OLD4", "OLD3"), ("OLD4", "40004D")], "alias string, code string"),
    }
    lk = Linked.of(tables)
    pairs = identifier_pairs(tables, {name: COLUMNS[name] for name in tables}, DEFAULT.ids)
    unified = unify_identities(pairs, lk)
    got = {r["identifier"]: tuple(r)[1:] for r in unified.collect()}
    assert got == {
        "10001A": ("10001A", 2, False, "10001A"), "20002B": ("10001A", 2, False, "10001A"), "OLD1": ("10001A", 2, False, "10001A"),
        "30003C": ("30003C", 2, True, "30003C"), "40004D": ("30003C", 2, True, "40004D"),
        "OLD3": ("30003C", 2, True, None), "OLD4": ("30003C", 2, True, None),
    }
    report = links_gained(lk, unified, ("poles", "washes")).select("table_name", "n_rows", "linked_before", "linked_after").collect()
    assert [tuple(r) for r in report] == [("washes", 3, 0, 2)]
    assert unify_identities(pairs.filter(F.lit(False)), lk).count() == 0
