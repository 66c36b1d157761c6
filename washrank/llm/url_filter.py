"""Allow or block pages by their address alone.

Hand-written rules come first; the longest that fits decides.  Addresses no
rule fits are judged by gradient-boosted trees over lexical features: length,
depth, share of digits, entropy of the host, parameters, hyphens, and how
often labelled addresses under the same host suffix were unwanted.  All of it
runs as Spark expressions and Spark's own trees.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from typing import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words in a host that mark it as unwanted when no hand-labelled addresses
#: are at hand.
UNWANTED_WORDS = ("adult", "ads", "bet", "bets", "casino", "farm", "pills", "porn", "sex", "spam", "track", "xxx")

FEATURES = ("length", "host_length", "depth", "digits", "entropy", "parameters", "hyphens", "labels", "suffix", "domain")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/ ? #``, with A-Z
    lower-cased; empty for NULL and for addresses without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def first_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, both NULL when none fits.
    ``rules`` are (verdict, ``host/path``); a rule also fits subdomains."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, rest = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def label_by_words(urls: DataFrame, url_col: str = "url", words: Sequence[str] = UNWANTED_WORDS) -> DataFrame:
    """``url`` and ``unwanted`` (0 or 1): 1 when a word of the host, between
    dots and hyphens, is on the list."""
    parts = F.split(host_of(F.col(url_col)), "[.-]")
    unwanted = F.arrays_overlap(parts, F.array(*map(F.lit, words))).cast("int")
    return urls.filter(F.col(url_col).isNotNull()).select(F.col(url_col).alias("url"), unwanted.alias("unwanted"))


def _lexical(df: DataFrame) -> DataFrame:
    """Add the features that the address itself gives, and its two suffixes."""
    url, host = F.coalesce("url", F.lit("")), F.col("host")
    share = lambda c: (F.length(host) - F.length(F.replace(host, c, F.lit("")))) / F.length(host)
    letters = F.filter(F.array_distinct(F.split(host, "")), lambda c: c != "")
    entropy = F.aggregate(letters, F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))
    occurrences = lambda text, what: (F.length(text) - F.length(F.replace(text, F.lit(what), F.lit("")))).cast("double")
    return df.select(
        "*",
        F.length(url).cast("double").alias("length"),
        F.length(host).cast("double").alias("host_length"),
        occurrences(F.col("path"), "/").alias("depth"),
        (F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(F.length(url), F.lit(1))).alias("digits"),
        entropy.alias("entropy"),
        occurrences(url, "=").alias("parameters"),
        occurrences(host, "-").alias("hyphens"),
        occurrences(host, ".").alias("labels"),
        F.substring_index(host, ".", -2).alias("suffix_key"),
        F.substring_index(host, ".", -3).alias("domain_key"),
    )


def suffix_shares(labelled: DataFrame) -> DataFrame:
    """``kind``, ``key`` and ``share``: how often the addresses under each host
    suffix are unwanted, over all of ``labelled`` (distinct ``url``, ``unwanted``)."""
    host = host_of(F.col("url"))
    key = lambda kind, parts: F.struct(F.lit(kind).alias("kind"), F.substring_index(host, ".", -parts).alias("key"))
    keys = F.explode(F.array(key("suffix", 2), key("domain", 3)))
    share = (F.sum("unwanted") + 0.5) / (F.count(F.lit(1)) + 1)
    return labelled.select(keys.alias("k"), "unwanted").groupBy("k.kind", "k.key").agg(share.alias("share"))


def _with_suffix_shares(df: DataFrame, shares: DataFrame, salts: int) -> DataFrame:
    """Join the share of unwanted labelled addresses under both suffixes;
    unseen suffixes get the neutral value in between."""
    # One host may hold a third of all addresses: salts spread them over tasks.
    df = df.withColumn("salt", F.pmod(F.xxhash64(*df.columns), F.lit(salts)))
    every_salt = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long")))
    for name in ("suffix", "domain"):
        own = shares.filter(F.col("kind") == name).select(F.col("key").alias(f"{name}_key"), F.col("share").alias(name))
        df = df.join(own.withColumn("salt", every_salt), [f"{name}_key", "salt"], "left").fillna(0.5, [name])
    return df


def judge_urls(
    pages: DataFrame,
    labelled: DataFrame,
    rules: Sequence[tuple[str, str]] = (),
    sample: int = 20_000,
    trees: int = 10,
    depth: int = 3,
    seed: int = 7,
    id_col: str = "page_id",
    url_col: str = "url",
    salts: int = 16,
) -> DataFrame:
    """One row per row of ``pages``: ``page_id``, ``host``, ``path``, ``rule``
    (NULL when none fits), ``verdict`` (``allow`` or ``block``) and
    ``unwanted``, the trees' probability.

    ``labelled`` gives ``url`` and ``unwanted`` (0 or 1).  The
    suffix statistics count all of its distinct addresses; the trees are fitted
    on at most ``sample`` of them, chosen by hash.  Without both labels among
    these the probability is the only label seen, or 0.  NULL addresses have an empty host and path and are judged like any
    other; an empty table gives an empty result.
    """
    seen = labelled.filter("url IS NOT NULL AND unwanted IS NOT NULL").groupBy("url").agg(F.max("unwanted").alias("unwanted"))
    chosen = seen.orderBy(F.xxhash64("url"), "url").limit(sample).cache()
    parts = lambda df, url: df.withColumns({"host": host_of(url), "path": path_of(url)})
    training = _lexical(parts(chosen, F.col("url")))
    shares = suffix_shares(seen)
    judged = _lexical(parts(pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url")), F.col("url")))
    rule, decision = first_rule(F.col("host"), F.col("path"), rules)
    low, high = chosen.agg(F.min("unwanted"), F.max("unwanted")).first()
    if low == high:
        scored = judged.withColumn("unwanted", F.lit(float(low or 0)))
    else:
        vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep")
        gbt = GBTClassifier(labelCol="unwanted", maxIter=trees, maxDepth=depth, seed=seed)
        rows = vector.transform(_with_suffix_shares(training, shares, salts)).select("features", "unwanted")
        model = gbt.fit(rows.coalesce(2))
        scored = model.transform(vector.transform(_with_suffix_shares(judged, shares, salts)))
        scored = scored.withColumn("unwanted", vector_to_array("probability")[1])
    own = F.when(F.col("unwanted") > 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(decision, own).alias("verdict"), "unwanted")
