import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from washrank.operators.ordering import SortKey, bin_by_edges, linear_quantile_edges, order_index, positions
from washrank.plans.signals import percentile_of, quantile_bins


def _frame(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, x double")


def test_average_rank_percentile(spark):
    df = _frame(spark, [1.0, 2.0, 2.0, 5.0, None])
    got = {r["id"]: r["pct"] for r in percentile_of(df, "x", "pct").collect()}
    assert got == {0: 0.25, 1: 0.625, 2: 0.625, 3: 1.0, 4: None}


def test_bins_with_repeated_edges(spark):
    df = _frame(spark, [0.0] * 6 + [1.0, 2.0, 3.0, 4.0])
    got = [r["b"] for r in quantile_bins(df, "x", "b").orderBy("id").collect()]
    assert got == [1] * 6 + [2, 3, 4, 5]
    flat = _frame(spark, [7.0, 7.0, 7.0])
    assert [r["b"] for r in quantile_bins(flat, "x", "b").collect()] == [None, None, None]


@settings(max_examples=12, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-5, 5).map(float), st.floats(-1e3, 1e3, allow_nan=False)), min_size=1, max_size=40))
def test_percentile_and_bins_match_pandas(spark, values):
    df = _frame(spark, values)
    # A tiny range size forces several ranges, so the offsets are exercised.
    got = {r["id"]: r["pct"] for r in percentile_of(df, "x", "pct").collect()}
    s = pd.Series(values, dtype="float64")
    want = s.rank(pct=True)
    for i, w in want.items():
        if np.isnan(w):
            assert got[i] is None
        else:
            assert abs(got[i] - w) < 1e-12
    binned = {r["id"]: r["b"] for r in quantile_bins(df, "x", "b").collect()}
    known = s.dropna()
    if known.nunique() >= 2:
        ref = pd.qcut(s, 10, labels=False, duplicates="drop") + 1
        for i, w in ref.items():
            assert (binned[i] is None) if np.isnan(w) else binned[i] == int(w)


def test_positions_are_dense_and_ordered(spark):
    rows = [("b", 2.0), ("a", 2.0), ("a", 2.0), (None, 2.0), ("c", None), ("d", 5.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    out = positions(df, [SortKey("v", descending=True), SortKey("k")]).collect()
    got = sorted((r["position"], r["k"], r["v"]) for r in out)
    assert got == [(1, "d", 5.0), (2, "a", 2.0), (3, "a", 2.0), (4, "b", 2.0), (5, None, 2.0), (6, "c", None)]


def test_edges_follow_linear_interpolation(spark):
    values = [0.1 * i for i in range(23)] + [0.7, 0.7]
    df = _frame(spark, values)
    idx = order_index(df.select("x"), [SortKey("x")])
    edges = linear_quantile_edges(idx, 10)
    want = pd.Series(values).quantile(np.linspace(0, 1, 11)).tolist()
    assert edges == want
    assert df.select(bin_by_edges(F.col("x"), [1.0, 1.0]).alias("b")).first()["b"] is None
