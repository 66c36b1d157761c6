"""From raw documents to packed training sequences, in four stages.

Each stage reads all documents its predecessor kept and returns them with
their own columns, but for the last, which returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from washrank.llm.exact_dedup import duplicate_groups
from washrank.llm.jaccard import near_duplicates
from washrank.llm.packing import pack_documents
from washrank.llm.quality import quality_score
from washrank.workspace import materialize


def _keep(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is in ``ids``, NULL included."""
    wanted = ids.select(F.col("doc_id").alias("_wanted"))
    return docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["_wanted"]), "left_semi")


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.  NULL and empty texts
    get the labels' overall share as their score, so they stay where most
    labelled documents are good."""
    return docs.filter(quality_score(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")) >= 0.3)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of equal texts."""
    return _keep(docs, duplicate_groups(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: five-word shingles,
    similarity 0.8 or more."""
    groups = near_duplicates(docs, words=5, percent=80)
    return _keep(docs, groups.filter("doc_id <=> component_id"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each stored before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
