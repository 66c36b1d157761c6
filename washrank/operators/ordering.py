"""Exact global order statistics without a single-partition window.

Spark's ``percent_rank`` or ``row_number`` over an unpartitioned window
moves every row into one task.  Here the rows are first collapsed to
distinct sort keys with their multiplicity (a group of copies becomes one
row) and stored in global order by range partitioning.  A running count
inside each stored partition plus the rows of the earlier partitions gives,
for every distinct key, the number of rows strictly before it.  One plan
serves every size.

From that index follow the average-rank percentile, the order statistics
and hence interpolated quantile edges, and dense row positions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from washrank.operators.numbering import PARTITION, number_rows, partition_of, partition_offsets, stored_in_order
from washrank.workspace import materialize

COUNT = "_cnt"
BELOW = "_n_below"


@dataclass(frozen=True)
class SortKey:
    """One sort column: ascending or descending, NULLs first or last."""

    name: str
    descending: bool = False
    nulls_last: bool = True

    def order(self) -> Column:
        c = F.col(self.name)
        if self.descending:
            return c.desc_nulls_last() if self.nulls_last else c.desc_nulls_first()
        return c.asc_nulls_last() if self.nulls_last else c.asc_nulls_first()


@dataclass
class OrderIndex:
    """Distinct sort keys with ``_cnt`` (their rows) and ``_n_below`` (rows
    sorting strictly before them), plus the total row count."""

    table: DataFrame
    keys: tuple[SortKey, ...]
    total: int
    n_distinct: int

    def percentile(self, at: str | None = None) -> DataFrame:
        """Key columns, ``_cnt`` and ``pct``: (rows below + (rows equal + 1) /
        2) / rows.  With ``at``, the first key, each of its values is ranked on
        its own."""
        first, rows, table = F.lit(0), F.lit(self.total or 1), self.table
        if at:
            sizes = table.groupBy(at).agg(F.min(BELOW).alias("_first"), F.sum(COUNT).alias("_rows"))
            table, first, rows = table.join(F.broadcast(sizes), at), F.col("_first"), F.col("_rows")
        pct = (F.col(BELOW) - first + (F.col(COUNT) + F.lit(1)) / F.lit(2.0)) / rows.cast("double")
        return table.select(*[k.name for k in self.keys], COUNT, pct.alias("pct"))

    def spans(self, at: str | None = None) -> dict:
        """First position and number of rows of each value of ``at``, the
        first key; without it, of the whole table under None."""
        if not at:
            return {None: (0, self.total)}
        sizes = self.table.groupBy(at).agg(F.min(BELOW), F.sum(COUNT)).collect()
        return {value: (first, rows) for value, first, rows in sizes}

    def values_at(self, positions: Sequence[int]) -> dict[int, tuple]:
        """Sort-key values of the rows at the given 0-based positions."""
        if not positions:
            return {}
        wanted = sorted(set(int(p) for p in positions))
        hit = F.lit(False)
        for p in wanted:
            hit = hit | ((F.col(BELOW) <= F.lit(p)) & (F.col(BELOW) + F.col(COUNT) > F.lit(p)))
        rows = self.table.filter(hit).select(BELOW, COUNT, *[k.name for k in self.keys]).collect()
        out: dict[int, tuple] = {}
        for r in rows:
            for p in wanted:
                if r[0] <= p < r[0] + r[1]:
                    out[p] = tuple(r[2:])
        return out


def order_index(df: DataFrame, keys: Sequence[SortKey]) -> OrderIndex:
    """Build the :class:`OrderIndex` of ``df`` over ``keys``: one aggregation
    to distinct keys, stored in order, and one small sum per partition."""
    keys = tuple(keys)
    names = [k.name for k in keys]
    order = [k.order() for k in keys]
    grouped = df.groupBy(*names).agg(F.count(F.lit(1)).alias(COUNT))
    stored = stored_in_order(grouped, order).withColumn(PARTITION, partition_of())
    stats = stored.agg(F.count(F.lit(1)).alias("n"), F.sum(COUNT).alias("rows")).first()
    offsets = partition_offsets(stored, F.col(COUNT))
    earlier = Window.partitionBy(PARTITION).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("_before") + F.coalesce(F.sum(COUNT).over(earlier), F.lit(0))
    table = (
        stored.join(F.broadcast(offsets), PARTITION)
        .withColumn(BELOW, below)
        .select(*names, COUNT, BELOW)
    )
    return OrderIndex(materialize(table), keys, int(stats["rows"] or 0), int(stats["n"]))


def linear_quantile_edges(idx: OrderIndex, n_bins: int) -> list[float]:
    """The quantile edges of a single numeric key over the whole table."""
    return quantile_edges_at(idx, n_bins)[None]


def quantile_edges_at(idx: OrderIndex, n_bins: int, at: str | None = None) -> dict:
    """The ``n_bins + 1`` quantiles at 0, 1/n_bins, ..., 1 of the last key, a
    number, linearly interpolated between order statistics exactly as NumPy's
    default method computes them; one list for each value of ``at`` (see
    :meth:`OrderIndex.spans`)."""
    spots = {}
    for value, (first, n) in idx.spans(at).items():
        spots[value] = []
        for k in range(n_bins + 1 if n else 0):
            p = 1.0 if k == n_bins else k * (1.0 / n_bins)
            h = (n - 1) * ((p * 100.0) / 100.0)
            lo = math.floor(h)
            spots[value].append((h - lo, first + lo, first + min(lo + 1, n - 1)))
    values = idx.values_at([place for found in spots.values() for _, *places in found for place in places])
    edges = {}
    for value, found in spots.items():
        edges[value] = []
        for g, lo, hi in found:
            a, b = float(values[lo][-1]), float(values[hi][-1])
            edges[value].append(b - (b - a) * (1.0 - g) if g >= 0.5 else a + (b - a) * g)
    return edges


def bin_by_edges(col: Column, edges: Sequence[float]) -> Column:
    """1-based bin of ``col`` among sorted edges with repeats dropped: bins
    are right-closed, the lowest includes the minimum.  NULL when ``col`` is
    NULL or fewer than two distinct edges exist."""
    distinct = sorted(set(edges))
    if len(distinct) < 2:
        return F.lit(None).cast("long")
    below = sum((F.when(col > F.lit(e), F.lit(1)).otherwise(F.lit(0)) for e in distinct), F.lit(0))
    return F.when(col.isNull(), F.lit(None).cast("long")).otherwise(F.greatest(F.lit(1), below).cast("long"))


def positions(df: DataFrame, keys: Sequence[SortKey], out: str = "position") -> DataFrame:
    """The key columns of every row of ``df`` with ``out``: its 1-based place
    in the order of ``keys``.  Rows equal in all key columns are
    interchangeable; pass every column that matters as a key."""
    keys = tuple(keys)
    numbered = number_rows(df.select(*[k.name for k in keys]), [k.order() for k in keys], out)
    return numbered.withColumn(out, (F.col(out) + 1).cast("long"))
