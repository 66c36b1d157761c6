"""The operators of this package over a folder of corpus tables.

Each function takes a SparkSession and the folder that holds ``documents``,
``labels``, ``pages`` and ``embeddings`` (``{folder}/{name}.parquet``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from washrank.llm.exact_dedup import duplicate_groups
from washrank.llm.extraction import extract_main_text
from washrank.llm.jaccard import near_duplicates
from washrank.llm.lines import drop_repeated_lines
from washrank.llm.packing import pack_documents
from washrank.llm.periodic import find_periodic_runs
from washrank.llm.pieces import decode_documents, encode_documents
from washrank.llm.quality import score_quality
from washrank.llm.sharding import assign_shards
from washrank.llm.token_alignment import rate_alignment
from washrank.llm.token_counts import count_tokens
from washrank.llm.url_filter import judge_urls, label_by_words
from washrank.llm.vector_search import top_products

URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: str = "doc_id"):
    """A fixed fifth of all documents, from which no label is learnt."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its address."""
    pages = _table(spark, folder, "pages")
    return judge_urls(pages, label_by_words(pages), URL_RULES)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return count_tokens(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt outside the held-out fifth."""
    labels = _table(spark, folder, "labels").filter(~held_out())
    scored = score_quality(_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), words=3, percent=90)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible shuffle of all documents into forty shards of equal rows."""
    return assign_shards(_table(spark, folder, "documents"), shards=40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return pack_documents(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(_table(spark, folder, "pages"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that each document belongs to."""
    return duplicate_groups(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty best matches, among all vectors, of every twentieth one."""
    return top_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of every document, and whether decoding them restores its text."""
    decoded = decode_documents(encode_documents(_table(spark, folder, "documents")))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_pieces"),
        F.crc32("ids").alias("ids_crc32"),
        (F.col("decoded") == F.col("text")).alias("restored"),
    )


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, how many of them other documents hold already,
    and a digest of the text without these."""
    kept = drop_repeated_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """How many periodic runs each document has, the one with most periods, and
    digests of all runs and of the text without their repeats."""
    found = find_periodic_runs(docs)

    def worth(run):
        """Most periods first, then the smallest start and period."""
        return F.struct((run["length"] / run["period"]).alias("periods"), -run["start"], -run["period"], run.alias("run"))

    def line(run):
        return F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))

    best = F.array_max(F.transform("runs", worth))["run"]
    return found.withColumn("best", best).select(
        "doc_id",
        F.array_size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of two vocabularies side by side for every document, and how
    common their pairings are in all documents."""
    return rate_alignment(_table(spark, folder, "documents"))
