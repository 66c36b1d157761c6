"""Main text of web pages, by deducing the template their site shares.

Pages of one host come from one template.  An element (its tag, class and
role, under the landmark that holds it) or a text of the article's slot is a
token; tokens that occur equally often on each page of a host form an
equivalence class.  A class belongs to the template when it is on most pages,
or when it is on at least three and has markup of its own, such as the notice
of one section.  Its texts are constant: notices, slogans, labels.  What is
left is what the pages fill in.  The article's part of it is returned, or, on
pages without an article element, all that is not furniture such as a menu.

The occurrence vectors are never built: a class is recognised by a sum of
hashes of (page, count), which Spark adds up in part before it shuffles.
Pages with the same text count once, so copies do not pass for a template.
"""

from __future__ import annotations

import re
from hashlib import blake2b
from html import unescape
from typing import Iterator, NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from washrank.llm.url_filter import host_of

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
NAMES = re.compile(r"""(?<![\w-])(?:class|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others end the block of text before them.
INLINE = set(
    "a abbr b bdi bdo br big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strong sub sup time tt u var wbr".split()
)
ARTICLE = {"article", "main"}
FURNITURE = set("nav header footer aside head button dialog menu".split())


class Block(NamedTuple):
    """A block of text, the element that holds it, and where it stands.
    Furniture around an article element does not count for what is inside it,
    but makes it an aside: a teaser, or the article of a badly closed page."""

    text: str
    holder: str
    in_article: bool
    in_furniture: bool
    in_aside: bool


def read_blocks(html: str) -> tuple[list[Block], list[str]]:
    """The text blocks of a page in order, and the tokens of its elements."""
    blocks: list[Block] = []
    tokens: list[str] = []
    open_: list[tuple[str, str, bool, bool, bool]] = [("", "", False, False, False)]
    pending: list[str] = []

    def close_block() -> None:
        text = " ".join(unescape("".join(pending)).split())
        pending.clear()
        if text:
            blocks.append(Block(text, *open_[-1][1:]))

    at = 0
    for found in MARKUP.finditer(html):
        pending.append(html[at : found.start()])
        at = found.end()
        closing, tag, attributes = found[2], found[3], found[4]
        if tag is None:
            if found[1]:
                close_block()
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "br":
                pending.append(" ")
            continue
        close_block()
        if closing:
            for depth in range(len(open_) - 1, 0, -1):
                if open_[depth][0] == tag:
                    del open_[depth:]
                    break
        else:
            names = " ".join("".join(x) for x in NAMES.findall(attributes)).lower().split() if attributes else []
            _, holder, article, furniture, aside = open_[-1]
            landmark = holder.rpartition(">")[2] if holder else ""
            token = f"{landmark}>{'.'.join([tag, *names])}"
            tokens.append(token)
            if tag in VOID or attributes.endswith("/"):
                continue
            if tag == "p" and open_[-1][0] == "p":
                open_.pop()
                _, holder, article, furniture, aside = open_[-1]
            if tag in ARTICLE and not article:
                article, furniture, aside = True, False, furniture
            elif tag in FURNITURE and not (tag == "header" and article):
                furniture = True
            open_.append((tag, token, article, furniture, aside))
    pending.append(html[at:])
    close_block()
    return blocks, tokens


def text_token(block: Block) -> str:
    """The token of a text in its element: a hash, so that long texts count too."""
    return "=" + blake2b(f"{block.holder}={block.text}".encode("utf-8", "replace"), digest_size=8).hexdigest()


def article_slot(blocks: list[Block]) -> list[Block]:
    """The blocks of the article, or all outside furniture if there is none."""
    rest = [b for b in blocks if not b.in_furniture]
    return [b for b in rest if b.in_article and not b.in_aside] or rest


def _page_tokens(pages: DataFrame) -> DataFrame:
    """Per distinct page and token: how often it occurs.  The token "" stands
    for the page itself.  Pages without elements show nothing of the template
    and are left out."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, html in zip(batch["host"], batch["html"]):
                blocks, tokens = read_blocks(html)
                if not tokens:
                    continue
                texts = [text_token(b) for b in article_slot(blocks)]
                count = {"": 1}
                for token in tokens + texts:
                    count[token] = count.get(token, 0) + 1
                page = blake2b("".join(texts).encode(), digest_size=8).hexdigest()
                rows.append((host, page, list(count), list(count.values())))
            yield pd.DataFrame(rows, columns=["host", "page", "token", "often"])

    read_pages = pages.mapInPandas(read, "host string, page string, token array<string>, often array<int>")
    distinct = read_pages.dropDuplicates(["host", "page"])
    return distinct.select("host", "page", F.inline(F.arrays_zip("token", "often")))


def deduce_templates(pages: DataFrame) -> DataFrame:
    """``host``, ``template`` (the tokens of its constant texts) and
    ``articles`` (whether its pages have article elements), for hosts with at
    least three distinct pages.  ``pages`` has host and html."""
    is_text = F.col("token").startswith("=")
    vectors = _page_tokens(pages).groupBy("host", "token").agg(
        F.sum(F.xxhash64("page", "often").cast("decimal(38,0)")).alias("vector"), F.count(F.lit(1)).alias("on_pages")
    )
    classes = vectors.filter("on_pages >= 3").groupBy("host", "vector").agg(
        F.max("on_pages").alias("on_pages"),
        F.max(~is_text & (F.col("token") != "")).alias("markup"),
        F.max(F.col("token") == "").alias("whole"),
        F.max(F.col("token").rlike(r">(article|main)(\.|$)")).alias("articles"),
        F.collect_list(F.when(is_text, F.col("token"))).alias("texts"),
    )
    hosts = classes.groupBy("host").agg(
        F.max(F.when(F.col("whole"), F.col("on_pages"))).alias("pages"),
        F.max("articles").alias("articles"),
        F.collect_list(F.when(F.size("texts") > 0, F.struct("on_pages", "markup", "texts"))).alias("classes"),
    )
    constant = F.filter("classes", lambda c: c["markup"] | (2 * c["on_pages"] > F.col("pages")))
    return hosts.select("host", F.flatten(F.transform(constant, lambda c: c["texts"])).alias("template"), "articles")


def main_text(html: str, template: set[str], articles: bool) -> str:
    """The text of the article's slot, blocks joined by line breaks.  An empty
    article stays empty where ``articles`` says that the site has them.  Where
    the template would take over half of an article's blocks, the
    pages are near copies of each other and it is left whole."""
    blocks, tokens = read_blocks(html)
    slot = article_slot(blocks)
    if articles and not any(b.in_article for b in slot) and any(t.split(">")[-1].split(".")[0] in ARTICLE for t in tokens):
        return ""
    own = [b for b in slot if text_token(b) not in template]
    if 2 * len(own) < len(slot) and slot[0].in_article:
        own = slot
    return "\n".join(b.text for b in own)


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", salts: int = 16
) -> DataFrame:
    """One row per row of ``pages``: ``page_id``, ``url``, ``text`` (empty if
    there is none) and ``n_chars``.

    NULL html counts as empty; a page cut short keeps the text it has; pages
    without a host, and those of hosts with fewer than three distinct pages, are read
    by their own elements alone.  Repeated rows are read like any other; an
    empty table gives an empty result.
    """
    rows = pages.select(
        F.col(id_col).alias("page_id"),
        F.col(url_col).alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).alias("html"),
        host_of(F.col(url_col)).alias("host"),
    )
    known = rows.filter("host <> ''").select("host", "html")
    every_salt = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long")))
    templates = deduce_templates(known).withColumn("salt", every_salt)
    # One host may hold a third of all pages: salts spread its pages over tasks.
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(salts)))
    joined = salted.join(templates, ["host", "salt"], "left").select("page_id", "url", "html", "template", F.coalesce("articles", F.lit(False)).alias("articles"))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sites = zip(batch["html"], batch["template"], batch["articles"])
            texts = [main_text(html, set(() if t is None else t), articles) for html, t, articles in sites]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts})

    found = joined.mapInPandas(extract, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
