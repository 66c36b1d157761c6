"""As-of join: for each left row, the latest right time at or before it.

Spark has no as-of join.  Most keys have few rows: a window over the key, by
time and with right rows first on ties, finds the running max.  All events of
a crowded key (one pole can hold a tenth of a log) would meet in a single task
that way.  Crowded keys are found by one pass of counting, and their time is
cut into buckets:

1. Per (key, bucket) the latest right time: a partial-then-final
   aggregation.
2. Per (key, bucket) of the left side, the latest right time in any
   *earlier* bucket: a running max over the per-bucket table, whose size
   per key is bounded by the number of buckets in the time span, not by
   the number of events.
3. These carry-in rows join the others in the window, which then goes by
   (key, bucket).

There is no pairwise blow-up and no tolerance: any earlier right row
counts however old.  Left rows with a NULL key or time get NULL without
touching a hot partition: their key is salted so they spread out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from washrank.functions.temporal import ntz_literal, period_start

_SIDE_CARRY, _SIDE_RIGHT, _SIDE_LEFT = 0, 1, 2

#: Rows that make a key crowded, and the most keys that count as such.  A key
#: beyond them holds less than a thousandth of all rows.
CROWD, CROWDED_KEYS = 100_000, 1000


def crowded_keys(keys: DataFrame, crowd: int = CROWD) -> list:
    """The values of the single column of ``keys`` on more than about ``crowd`` rows."""
    (name,) = keys.columns
    top = F.expr(f"approx_top_k(`{name}`, {CROWDED_KEYS}, {10 * CROWDED_KEYS})")
    found = keys.filter(F.col(name).isNotNull()).agg(top).first()[0]
    return [item for item, count in found or [] if count > crowd]


def asof_latest(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    out: str,
    bucket: str = "day",
    salt_buckets: int = 1024,
    crowd: int = CROWD,
) -> DataFrame:
    """Every row of ``left`` plus ``out``: the greatest ``right_time`` of the
    same non-NULL ``key`` with ``right_time <= left_time``; NULL when none,
    or when the left key or time is NULL.  Right rows with a NULL key or
    time never match; repeated right rows change nothing.  Both sides are read
    more than once.  Keys on more than ``crowd`` rows are cut into buckets."""
    crowded = crowded_keys(left.select(F.col(key).alias("_k")).unionAll(right.select(F.col(key).alias("_k"))), crowd)
    is_crowded = F.col("_k").isin(crowded)

    def bucket_of(time: Column) -> Column:
        whole = ntz_literal(dt.date(1970, 1, 1))
        return F.when(is_crowded, period_start(bucket, time)).otherwise(whole) if crowded else whole

    left_cols = left.columns
    salt = F.concat(F.lit(" unkeyed#"), F.pmod(F.xxhash64(*[F.col(c) for c in left_cols]), F.lit(salt_buckets)).cast("string"))
    lkey = F.when(F.col(key).isNull() | F.col(left_time).isNull(), salt).otherwise(F.col(key))
    lt = F.col(left_time).cast("timestamp_ntz")

    r = (
        right.select(F.col(key).alias("_k"), F.col(right_time).cast("timestamp_ntz").alias("_t"))
        .filter(F.col("_k").isNotNull() & F.col("_t").isNotNull())
        .withColumn("_b", bucket_of(F.col("_t")))
    )
    l = left.withColumn("_k", lkey).withColumn("_t", lt).withColumn("_b", bucket_of(F.col("_t")))

    payload = F.struct(*[F.col(c) for c in left_cols]).alias("_row")
    left_rows = l.select("_k", "_b", "_t", F.lit(None).cast("timestamp_ntz").alias("_v"), F.lit(_SIDE_LEFT).alias("_s"), payload)
    null_row = F.lit(None).cast(left_rows.schema["_row"].dataType).alias("_row")
    right_rows = r.select("_k", "_b", "_t", F.col("_t").alias("_v"), F.lit(_SIDE_RIGHT).alias("_s"), null_row)
    rows = right_rows.unionByName(left_rows)
    if crowded:
        carry = _carried(l.filter(is_crowded), r.filter(is_crowded))
        rows = rows.unionByName(carry.select("_k", "_b", "_t", "_v", "_s", null_row))
    wb = (
        Window.partitionBy("_k", "_b")
        .orderBy(F.col("_t").asc_nulls_first(), F.col("_s"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = rows.withColumn(out, F.max("_v").over(wb)).filter(F.col("_s") == _SIDE_LEFT)
    return joined.select("_row.*", out)


def _carried(l: DataFrame, r: DataFrame) -> DataFrame:
    """Per key and bucket of ``l`` the latest time of ``r`` in an earlier bucket."""
    right_buckets = r.groupBy("_k", "_b").agg(F.max("_t").alias("_v")).withColumn("_s", F.lit(_SIDE_RIGHT))
    # Left buckets sort before the right bucket of the same time, so the
    # running max over preceding rows covers earlier buckets only.
    left_buckets = (
        l.select("_k", "_b")
        .distinct()
        .withColumn("_v", F.lit(None).cast("timestamp_ntz"))
        .withColumn("_s", F.lit(_SIDE_CARRY))
    )
    wk = Window.partitionBy("_k").orderBy("_b", "_s").rowsBetween(Window.unboundedPreceding, -1)
    return (
        right_buckets.unionByName(left_buckets)
        .withColumn("_v", F.max("_v").over(wk))
        .filter((F.col("_s") == _SIDE_CARRY) & F.col("_v").isNotNull())
        .withColumn("_t", F.lit(None).cast("timestamp_ntz"))
    )


def asof_latest_known(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    since: str,
    states: int,
    out: str,
    bucket: str = "day",
) -> DataFrame:
    """:func:`asof_latest` for several states of knowledge in one pass.

    ``since`` numbers, from 0, the first of the ``states`` in which a right row
    was known; it is known in all later ones.  ``out`` is an array with the
    latest right time of each state.  Left rows without a key or time are left
    out.  No row is repeated: the states are told apart after the shuffle."""

    def side(df: DataFrame, time: str, number: int, *columns: Column) -> DataFrame:
        t = F.col(time).cast("timestamp_ntz")
        keyed = df.filter(F.col(key).isNotNull() & t.isNotNull())
        return keyed.select(F.col(key).alias("_k"), period_start(bucket, t).alias("_b"), t.alias("_t"), F.lit(number).alias("_s"), *columns)

    l = side(left, left_time, _SIDE_LEFT, F.struct(*[c for c in left.columns if c not in (key, left_time)]).alias("_row"))
    r = side(right, right_time, _SIDE_RIGHT, F.col(since).alias("_since"))

    buckets = r.groupBy("_k", "_b", "_s", "_since").agg(F.max("_t").alias("_t"))
    wanted = l.select("_k", "_b").distinct().withColumn("_s", F.lit(_SIDE_CARRY))
    wk = Window.partitionBy("_k").orderBy("_b", "_s").rowsBetween(Window.unboundedPreceding, -1)
    earlier = [F.max(F.when(F.col("_since") <= state, F.col("_t"))).over(wk) for state in range(states)]
    carry = (
        buckets.unionByName(wanted, allowMissingColumns=True)
        .repartition("_k")
        .select("_k", "_b", "_s", F.array(*earlier).alias("_carried"))
        .filter((F.col("_s") == _SIDE_CARRY) & F.col("_carried")[states - 1].isNotNull())
    )

    wb = (
        Window.partitionBy("_k", "_b")
        .orderBy(F.col("_t").asc_nulls_first(), F.col("_s"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest = [
        F.max(F.coalesce(F.col("_carried")[state], F.when(F.col("_since") <= state, F.col("_t")))).over(wb)
        for state in range(states)
    ]
    joined = (
        carry.unionByName(r, allowMissingColumns=True)
        .unionByName(l, allowMissingColumns=True)
        .repartition("_k", "_b")
        .select("_k", "_t", "_s", "_row", F.array(*latest).alias(out))
        .filter(F.col("_s") == _SIDE_LEFT)
    )
    return joined.select(F.col("_k").alias(key), F.col("_t").alias(left_time), "_row.*", out)
