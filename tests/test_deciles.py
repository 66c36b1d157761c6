import random

from washrank.plans import signals


def _check_edges(rows, values):
    """Each edge is a value whose rank among the sorted values lies within
    0.01 x n of k / 10 x (n - 1); the ends are the exact min and max."""
    ordered = sorted(values)
    n = len(ordered)
    edges = {r["k"]: r["edge"] for r in rows}
    assert sorted(edges) == list(range(11))
    assert edges[0] == ordered[0] and edges[10] == ordered[-1]
    for k in range(11):
        target = k / 10 * (n - 1)
        ranks = [i for i, v in enumerate(ordered) if v == edges[k]]
        assert ranks, f"edge {k} is not one of the values"
        assert min(abs(i - target) for i in ranks) <= 0.01 * n
    assert all(edges[k] <= edges[k + 1] for k in range(10))


def test_approx_deciles_against_exact_ranks(spark):
    rng = random.Random(7)
    values = [round(rng.random(), 3) for _ in range(3000)] + [0.5] * 400 + [0.0] * 50 + [1.0]
    rows = [(v,) for v in values] + [(None,)] * 20
    df = spark.createDataFrame(rows, "target_score double")
    out = signals.approx_deciles(df, "target_score").collect()
    _check_edges(out, values)


def test_approx_deciles_single_value(spark):
    df = spark.createDataFrame([(0.25,), (None,)], "target_score double")
    out = signals.approx_deciles(df, "target_score").collect()
    assert [r["edge"] for r in sorted(out, key=lambda r: r["k"])] == [0.25] * 11


def test_approx_deciles_on_sample(spark, sf001):
    from washrank import jobs

    target = jobs.priority_target(spark, sf001)
    values = [r[0] for r in target.select("target_score").collect() if r[0] is not None]
    _check_edges(jobs.approx_priority_deciles(spark, sf001).collect(), values)
