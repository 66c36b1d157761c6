"""Reproducible shuffle of a corpus into shards by a Feistel permutation.

Every document has a global row number, its place in id order.  A balanced
Feistel network permutes the smallest even-bit power of two that holds all
rows, and numbers that land outside are walked through the network again
until they fall inside, which keeps it a permutation of exactly the rows.
Shard and slot follow from the permuted number by division, so anyone who
knows the row number, the row count and the seed can compute where a
document lies without reading a table.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from washrank.operators.numbering import number_rows

ROUNDS = 6


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit avalanche: every input bit changes about half the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permute(numbers: np.ndarray, total: int, seed: int = 0) -> np.ndarray:
    """The permutation of 0 .. total - 1, applied to each of ``numbers``."""
    half = max(1, ((max(total, 2) - 1).bit_length() + 1) // 2)
    shift, low = np.uint64(half), np.uint64((1 << half) - 1)
    keys = _mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))

    def network(x: np.ndarray) -> np.ndarray:
        left, right = x >> shift, x & low
        for key in keys:
            left, right = right, left ^ (_mix(right ^ key) & low)
        return (left << shift) | right

    out = network(np.asarray(numbers, dtype=np.uint64))
    outside = np.flatnonzero(out >= np.uint64(total))
    while outside.size:
        out[outside] = network(out[outside])
        outside = outside[out[outside] >= np.uint64(total)]
    return out.astype(np.int64)


def assign_shards(
    docs: DataFrame,
    shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    row_overhead: int = 16,
    seed: int = 0,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``size`` (UTF-8 bytes plus
    ``row_overhead``), ``text_crc32``, ``row_number``, ``shard`` and ``slot``
    (gapless from 0 in each shard).

    Shards differ by at most one row.  NULL texts count as empty; rows with a
    NULL id come first in id order; repeated rows get places of their own.
    An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + F.lit(row_overhead)).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
    )
    order = [F.col("doc_id").asc_nulls_first(), F.col("text_crc32"), F.col("size")]
    numbered = number_rows(rows, order)
    total = numbered.count()

    def place(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for numbers in columns:
            yield pd.Series(permute(numbers.to_numpy(), total, seed))

    spot = F.pandas_udf(place, "long")(F.col("row_number"))
    return (
        numbered.withColumn("spot", spot)
        .withColumn("shard", F.pmod("spot", F.lit(shards)).cast("int"))
        .withColumn("slot", F.floor(F.col("spot") / shards).cast("long"))
        .drop("spot")
    )
