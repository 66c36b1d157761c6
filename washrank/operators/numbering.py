"""Number all rows of a table in a stated order, without a one-task window.

The rows are range-partitioned and sorted inside each partition, and the
result is stored once: Spark samples the range bounds anew for every plan,
so a number is only reproducible against one stored layout.  A row's number
is its place inside its partition plus the rows of all earlier partitions;
those offsets are one small row per partition.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from washrank.workspace import materialize

PARTITION = "_part"


def stored_in_order(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` stored in global order, with ``_at``: the partition number in
    the upper bits and the place inside the partition in the lower 33."""
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(ranged.withColumn("_at", F.monotonically_increasing_id()))


def partition_of(at: str = "_at") -> Column:
    return F.shiftright(F.col(at), 33)


def partition_offsets(stored: DataFrame, weight: Column | None = None) -> DataFrame:
    """Per stored partition, ``_before``: rows (or summed ``weight``) of all
    earlier partitions.  One row per partition, so the window is small."""
    measure = F.count(F.lit(1)) if weight is None else F.sum(weight)
    sizes = stored.groupBy(partition_of().alias(PARTITION)).agg(measure.alias("_size"))
    earlier = Window.orderBy(PARTITION).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(PARTITION, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).cast("long").alias("_before"))


def number_rows(df: DataFrame, order: Sequence[Column], out: str = "row_number") -> DataFrame:
    """``df`` with ``out``: every row's 0-based place in the order given.

    Rows that tie in ``order`` get neighbouring numbers in some order that
    is fixed by the stored layout.  An empty table stays empty.
    """
    stored = stored_in_order(df, order).withColumn(PARTITION, partition_of())
    place = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        stored.join(F.broadcast(partition_offsets(stored)), PARTITION)
        .withColumn(out, F.col("_before") + place)
        .drop(PARTITION, "_at", "_before")
    )
