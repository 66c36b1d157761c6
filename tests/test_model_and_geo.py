import math
import os
import random

import pytest
from pyspark.sql import functions as F
from washrank.operators.geo import nearest_within, unswapped
from washrank.plans import features, signals
from washrank.sources.tables import read_inputs


@pytest.fixture(scope="module")
def feats(spark):
    tables = read_inputs(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    lk = signals.Linked.of(tables)
    sig = signals.build_signals(lk)
    return features.build_features(lk.register(), sig.target).cache()


def test_one_feature_row_per_register_row(feats, spark):
    poles = read_inputs(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), ("poles",))["poles"]
    assert feats.count() == poles.count()
    assert feats.filter(F.col("slope").isNull()).count() == 0


def _haversine(a, b):
    r = 6_371_008.8
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * r * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_within_matches_brute_force(spark):
    rng = random.Random(3)
    targets = [(f"T{i}", -12 + rng.uniform(-0.01, 0.01), -77 + rng.uniform(-0.01, 0.01)) for i in range(120)]
    targets += [("Z", 0.0, 0.0), ("N", None, None)]
    points = [(i, -12 + rng.uniform(-0.01, 0.01), -77 + rng.uniform(-0.01, 0.01)) for i in range(80)]
    T = spark.createDataFrame(targets, "tid string, lat double, lon double")
    P = spark.createDataFrame(points, "pid long, lat double, lon double")
    got = {r["pid"]: (r["tid"], r["distance_m"]) for r in nearest_within(P, T, 60.0, "pid", "tid").collect()}
    for pid, la, lo in points:
        cands = [(_haversine((la, lo), (t[1], t[2])), t[0]) for t in targets if t[1] is not None and (t[1], t[2]) != (0.0, 0.0)]
        d, tid = min(cands)
        if d <= 60.0:
            assert got[pid][0] == tid and abs(got[pid][1] - d) < 1e-6
        else:
            assert pid not in got


def test_exchanged_positions_are_put_right(spark):
    rows = [(1, -12.1, -77.0), (2, -12.2, -77.1), (3, -77.0, -12.3), (4, None, None), (5, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "id int, lat double, lon double")
    want = {(1, -12.1, -77.0), (2, -12.2, -77.1), (3, -12.3, -77.0), (4, None, None), (5, 0.0, 0.0)}
    assert {tuple(r) for r in unswapped(df).collect()} == want
    assert unswapped(df.limit(0)).count() == 0
