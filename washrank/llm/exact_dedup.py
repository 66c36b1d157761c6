"""Exact duplicates by full content, safe against huge groups of copies.

Three stages, each grouping by the whole normalised text and not only by its
digest: copies are merged inside each task, then per digest and salt, then
the winners of all salts per digest.  A text with a billion copies therefore
reaches the last stage as at most ``salts`` rows.  Only identifiers and
digests travel when every row is told its group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 32) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept``, ``text_sha256``.

    Texts are equal when they are identical after each run of ASCII white
    space is replaced by one space; NULL counts as the empty text, and very
    long texts are compared whole.  ``keep_id`` is the smallest id of the
    group and ``kept`` marks its row; rows repeated under one id are one
    document and share the mark.  Rows without an id lose to any id; a group
    without any id keeps NULL.  An empty table gives an empty result, and
    further columns of ``docs`` are ignored.
    """
    rows = (
        docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("raw"))
        .select("doc_id", F.regexp_replace("raw", WHITE_SPACE_RUN, " ").alias("content"))
        .withColumn("digest", F.unhex(F.sha2("content", 256)))
        .withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int"))
    )
    # Spark merges copies inside each map task before it shuffles by these keys.
    salted = rows.groupBy("digest", "salt", "content").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("copies")
    )
    merged = salted.groupBy("digest", "content").agg(F.min("keep_id").alias("keep_id"), F.sum("copies").alias("copies"))
    groups = merged.groupBy("digest").agg(
        F.min("keep_id").alias("keep_id"), F.sum("copies").alias("group_size"), F.count(F.lit(1)).alias("contents")
    )
    two_texts = F.raise_error(F.lit("two different texts share one SHA-256 digest"))
    groups = groups.withColumn("group_size", F.when(F.col("contents") > 1, two_texts.cast("long")).otherwise(F.col("group_size")))
    # A group of one is needed under its own salt only, a larger one under every salt.
    own = F.array(F.pmod(F.xxhash64("keep_id"), F.lit(salts)).cast("int"))
    every = F.sequence(F.lit(0), F.lit(salts - 1))
    spread = groups.withColumn("salt", F.explode(F.when(F.col("group_size") == 1, own).otherwise(every)))
    return (
        rows.select("doc_id", "digest", "salt")
        .join(spread, ["digest", "salt"])
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )
