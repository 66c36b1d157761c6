"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors are kept as forward blocks of neighbouring rows, each with the largest
and smallest value of every dimension.  For a query these give an upper bound
of any score in a block.  Blocks are visited in order of falling bounds, and a
query stops when the next bound is below its k-th best score, so the result is
exact.  Work is dealt out as pairs of one range of blocks and one batch of
queries; a query then keeps the best of its few results per range.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from washrank.operators.numbering import number_rows
from washrank.workspace import materialize

BLOCK = 256


def _best(scores: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best of each line: highest score, then smallest id."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return tuple(np.take_along_axis(x, order, axis=1) for x in (scores, ids, rows))


def search_range(
    queries: np.ndarray, query_rows: np.ndarray, vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores, ids and row numbers of the k best ``vectors`` for each query,
    other than its own row; unused places have row number -1."""
    blocks = [slice(i, i + BLOCK) for i in range(0, len(vectors), BLOCK)]
    highest = np.stack([vectors[b].max(axis=0) for b in blocks])
    lowest = np.stack([vectors[b].min(axis=0) for b in blocks])
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    turn = np.argsort(-bounds, axis=1, kind="stable")
    scores = np.full((len(queries), k), -np.inf)
    found, places = np.full((len(queries), k), np.iinfo(np.int64).max), np.full((len(queries), k), -1)
    for step in range(len(blocks)):
        next_block = turn[:, step]
        # A block that can only tie may still hold a smaller id.
        alive = np.flatnonzero(bounds[np.arange(len(queries)), next_block] >= scores[:, -1])
        if not alive.size:
            break
        for number in np.unique(next_block[alive]):
            mine, block = alive[next_block[alive] == number], blocks[number]
            fresh = queries[mine] @ vectors[block].T
            own = query_rows[mine, None] == rows[None, block]
            fresh[own] = -np.inf
            lines = (len(mine), fresh.shape[1])
            place = np.where(own, -1, np.broadcast_to(rows[block], lines))
            merged = _best(
                np.concatenate([scores[mine], fresh], axis=1),
                np.concatenate([found[mine], np.broadcast_to(ids[block], lines)], axis=1),
                np.concatenate([places[mine], place], axis=1),
                k,
            )
            scores[mine], found[mine], places[mine] = merged
    return scores, found, places


def _packed(rows: DataFrame, group: str, size: int) -> DataFrame:
    """Vectors of each run of ``size`` rows as one row with one matrix."""

    def pack(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        width = max(map(len, part["vector"]))
        matrix = np.zeros((len(part), width))
        for i, vector in enumerate(part["vector"]):
            matrix[i, : len(vector)] = vector
        columns = (part["vec_id"].to_numpy("<i8"), part["row_number"].to_numpy("<i8"), matrix)
        return pd.DataFrame([(key[0], width, *(x.tobytes() for x in columns))])

    keyed = rows.withColumn(group, F.floor(F.col("row_number") / size).cast("int"))
    return keyed.groupBy(group).applyInPandas(pack, f"{group} int, width int, ids binary, places binary, matrix binary")


def top_products(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    scale: float = 64.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    range_rows: int = 8192,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score``: for each row
    that fulfils ``is_query`` its ``k`` rows of highest inner product.

    Components are turned into whole numbers floor(``scale`` * x) first, so
    scores are exact; ties go to the smaller id.  A query never finds its own
    row, but does find repeated rows.  Vectors that are NULL or hold NULL or
    non-finite components, and rows without an id, take no part; shorter
    vectors count as padded with zeros.  Fewer than ``k`` candidates give
    fewer rows, an empty table none.  Scores must stay below 2**53.
    """
    component = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    usable = vectors.filter(F.col(vector_col).isNotNull() & F.col(id_col).isNotNull() & F.forall(vector_col, component))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = usable.select(F.col(id_col).alias("vec_id"), whole.alias("vector"), is_query.alias("asks"))
    numbered = materialize(number_rows(rows, [F.col("vec_id"), F.col("asks")]))
    ranges = materialize(_packed(numbered, "span", range_rows))
    batches = _packed(numbered.filter("asks"), "batch", 4 * range_rows).toDF("batch", "q_width", "q_ids", "q_places", "q_matrix")
    spans = ranges.agg(F.coalesce(F.max("span"), F.lit(-1))).first()[0]
    if spans < 0:
        return rows.selectExpr("vec_id query_id", "1 rank", "vec_id", "CAST(0 AS BIGINT) score").limit(0)
    asked = batches.withColumn("span", F.explode(F.sequence(F.lit(0), F.lit(spans))))

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples(index=False):
                width = max(row.width, row.q_width)
                pad = lambda data, own: np.pad(np.frombuffer(data).reshape(-1, own), ((0, 0), (0, width - own)))
                numbers = lambda data: np.frombuffer(data, dtype="<i8")
                scores, ids, places = search_range(
                    pad(row.q_matrix, row.q_width), numbers(row.q_places),
                    pad(row.matrix, row.width), numbers(row.ids), numbers(row.places), k,
                )
                line, column = np.nonzero(places >= 0)
                yield pd.DataFrame(
                    {
                        "query_row": numbers(row.q_places)[line],
                        "query_id": numbers(row.q_ids)[line],
                        "vec_id": ids[line, column],
                        "place": places[line, column],
                        "score": scores[line, column].astype(np.int64),
                    }
                )

    pairs = asked.repartition("span", "batch").join(ranges, "span")
    found = pairs.mapInPandas(search, "query_row long, query_id long, vec_id long, place long, score long")
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "place")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
