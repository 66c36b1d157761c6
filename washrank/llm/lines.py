"""Lines that repeat across documents, removed from all but one of them.

Every line is reduced to a digest of its normalised form and its position.
Counting the documents of each digest tells which lines repeat; the positions
to drop go back to their documents, which are put together again without them.
The texts themselves are shuffled once, for that last step.
"""

from __future__ import annotations

from hashlib import blake2b
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from washrank.workspace import materialize

ASCII_WHITE = " \t\n\v\f\r"
#: A digest on more than one in so many lines is frequent; there can be no more
#: frequent digests than this number, whatever the size of the table.
FREQUENT = 1000


def line_key(line: str) -> bytes:
    """Digest of a line with A-Z folded to a-z."""
    return blake2b(line.encode("utf-8", "replace").lower(), digest_size=16).digest()


def _marked(rows: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id``, ``version``, ``position`` and ``key`` of every line that is
    long enough to count."""

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[str, list] = {"row": [], "position": [], "key": []}
            for row, text in enumerate(batch["text"]):
                for position, line in enumerate(text.split("\n")):
                    line = line.strip(ASCII_WHITE)
                    if len(line) >= min_chars:
                        found["row"].append(row)
                        found["position"].append(position)
                        found["key"].append(line_key(line))
            marks = pd.DataFrame(found)
            own = batch[["doc_id", "version"]].iloc[marks.pop("row").astype("int64")].reset_index(drop=True)
            yield pd.concat([own, marks], axis=1)

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(mark, f"doc_id {id_type}, version long, position int, key binary")


def _repeated(marks: DataFrame, min_docs: int) -> DataFrame:
    """The marks whose line has to go: it occurs in ``min_docs`` documents or
    more, and this one isn't the first of them.

    A line on a large share of all documents would meet in one task of the
    join.  The few digests that frequent are told to every task instead.
    """
    nameless = F.max(F.col("doc_id").isNull().cast("int"))
    holders = marks.groupBy("key").agg(
        (F.count_distinct("doc_id") + nameless).alias("n_docs"), F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n_marks")
    )
    holders = materialize(holders.filter(F.col("n_docs") >= min_docs))
    frequent = F.col("n_marks") * FREQUENT > marks.count()
    common = holders.filter(frequent).select("key", "keep_id", F.lit(True).alias("common"))
    seen = marks.join(F.broadcast(common), "key", "left")
    rare = seen.filter("common IS NULL").drop("common", "keep_id").join(holders.filter(~frequent).select("key", "keep_id"), "key")
    columns = ["doc_id", "version", "position", "keep_id"]
    return seen.filter("common").select(columns).unionByName(rare.select(columns)).filter("NOT doc_id <=> keep_id")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_lines`` (before),
    ``n_dropped`` and ``text`` without the dropped lines.

    Lines end at line feeds.  Two lines are the same when they agree after outer
    ASCII white space is stripped and A-Z is lower-cased.  A line of at least
    ``min_chars`` characters in ``min_docs`` documents or more stays only in the
    one with the smallest id, there in all its places; all other lines stay.
    NULL and empty texts are one empty line.  Rows repeated under one id are one
    document; rows without an id together count as one that comes last.  An
    empty table gives an empty result; other columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # One id may come with several texts, and positions belong to one of them.
    rows = rows.withColumn("version", F.xxhash64("text"))
    marks = materialize(_marked(rows, min_chars))
    going = _repeated(marks, min_docs).groupBy("doc_id", "version").agg(F.collect_set("position").alias("going"))
    going = going.select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), "going")

    @F.pandas_udf("string")
    def without(texts: pd.Series, positions: pd.Series) -> pd.Series:
        out = []
        for text, drop in zip(texts, positions):
            if text is None:
                out.append(None)
                continue
            drop = set(drop)
            out.append("\n".join(line for at, line in enumerate(text.split("\n")) if at not in drop))
        return pd.Series(out, dtype=object)

    together = rows.join(going, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version")), "left")
    return together.select(
        "doc_id",
        (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("going"), F.lit(0)).cast("long").alias("n_dropped"),
        F.coalesce(without(F.when(F.col("going").isNotNull(), F.col("text")), "going"), "text").alias("text"),
    )
