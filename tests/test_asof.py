import datetime as dt
import random
from collections import Counter

from washrank.operators.asof import asof_latest, asof_latest_known, crowded_keys


def brute(left, right):
    out = {}
    for lid, key, t in left:
        best = None
        if key is not None and t is not None:
            for k, w in right:
                if k == key and w is not None and w <= t and (best is None or w > best):
                    best = w
        out[lid] = best
    return out


def test_asof_matches_brute_force(spark):
    rng = random.Random(5)
    base = dt.datetime(2024, 1, 1)

    def when():
        return base + dt.timedelta(hours=rng.randint(0, 24 * 90))

    keys = ["a", "b", "c", None]
    right = [(rng.choice(keys), when() if rng.random() > 0.05 else None) for _ in range(300)]
    right += right[:20]
    left = [(i, rng.choice(keys), when() if rng.random() > 0.05 else None) for i in range(200)]
    left += [(1000 + i, k, w) for i, (k, w) in enumerate(right[:10]) if w is not None]
    L = spark.createDataFrame(left, "id long, k string, t timestamp_ntz")
    R = spark.createDataFrame(right, "k string, w timestamp_ntz")
    for bucket in ("day", "month", "year"):
        got = {r["id"]: r["m"] for r in asof_latest(L, R, "k", "t", "w", "m", bucket=bucket).collect()}
        assert got == brute(left, right), bucket
        assert len(got) == len(left)
        # All keys are cut into buckets, or some of them.
        for crowd in (0, sorted(Counter(r[0] for r in right if r[0]).values())[1] + 50):
            got = {r["id"]: r["m"] for r in asof_latest(L, R, "k", "t", "w", "m", bucket=bucket, crowd=crowd).collect()}
            assert got == brute(left, right), (bucket, crowd)


def test_only_crowded_keys_are_cut_into_buckets(spark, capsys):
    t = dt.datetime(2024, 5, 1, 10)
    many = spark.createDataFrame([("a", t)] * 30 + [("b", t)] * 5 + [(None, t)] * 40, "k string, w timestamp_ntz")
    assert crowded_keys(many.select("k"), 10) == ["a"]
    assert crowded_keys(many.filter("k IS NULL").select("k"), 10) == []
    few = many.filter("k = 'b'")
    asof_latest(few.withColumnRenamed("w", "t"), few, "k", "t", "w", "m").explain()
    plan = capsys.readouterr().out
    assert plan.count("Window [") == 1 and "Aggregate" not in plan


def test_equal_times_count_and_rows_are_kept(spark):
    t = dt.datetime(2024, 5, 1, 10)
    L = spark.createDataFrame([(1, "a", t), (2, "a", t), (3, None, t)], "id long, k string, t timestamp_ntz")
    R = spark.createDataFrame([("a", t), ("a", t), ("a", t + dt.timedelta(seconds=1))], "k string, w timestamp_ntz")
    got = sorted((r["id"], r["m"]) for r in asof_latest(L, R, "k", "t", "w", "m").collect())
    assert got == [(1, t), (2, t), (3, None)]


def test_each_state_sees_only_what_it_knew(spark):
    random.seed(8)
    day = dt.datetime(2024, 1, 1)
    left = [(i, random.choice(["A", "B", None]), day + dt.timedelta(hours=random.randrange(120))) for i in range(60)]
    right = [(random.choice(["A", "B"]), day + dt.timedelta(hours=random.randrange(120)), random.randrange(3)) for _ in range(25)]
    L = spark.createDataFrame(left, "id int, k string, t timestamp_ntz")
    R = spark.createDataFrame(right, "k string, w timestamp_ntz, since int")
    got = {r["id"]: r["m"] for r in asof_latest_known(L, R, "k", "t", "w", "since", 3, "m").collect()}
    assert got == {
        i: [max((w for key, w, since in right if key == k and w <= t and since <= state), default=None) for state in range(3)]
        for i, k, t in left if k
    }
