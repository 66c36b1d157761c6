"""Exact token counts of whole texts, with huge documents taken in chunks.

A byte-level tokenizer cuts a text from left to right into pieces (a word with
its blank, a run of white space) and looks only at what follows.  So if two
encodings of overlapping chunks both begin a piece at one position, they agree
from there on.  Documents above the chunk size are encoded in overlapping
chunks with offsets and spliced at such a common position; when the overlap
holds none, for instance inside a very long word, it is widened until it does
or the text ends.  Memory stays bounded by the chunk, not by the document.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from washrank.llm.words import LEADING_BLANK, Pieces, load, vocabulary_path


def _offsets(text: str, start: int, stop: int, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Where the pieces of ``text[start:stop]`` begin in the text, and how many
    tokens lie before each; the last entry is the end of the chunk."""
    found = LEADING_BLANK.findall(text[start:stop])
    begins = np.cumsum([start, *map(len, found)])
    before = np.cumsum([0, *(len(pieces[piece]) // 4 for piece in found)])
    return begins, before


def spliced_count(text: str, pieces: Pieces, chunk: int, overlap: int) -> int:
    """Tokens of ``text``, encoded in chunks of ``chunk`` characters that
    overlap by at least ``overlap``."""
    total, start = 0, 0
    while True:
        following, wide = start + chunk, overlap
        begins, before = _offsets(text, start, following + wide, pieces)
        while following + wide < len(text):
            # The last piece of a chunk may be cut short, so it proves nothing.
            ahead, _ = _offsets(text, following, following + wide, pieces)
            common = np.intersect1d(begins[:-2], ahead[:-2], assume_unique=True)
            if common.size:
                break
            wide *= 4
            begins, before = _offsets(text, start, following + wide, pieces)
        else:
            return total + int(before[-1])
        total += int(before[np.searchsorted(begins, common[0])])
        start = int(common[0])


def count_tokens(
    docs: DataFrame,
    vocabulary: str = "byte_bpe_50k.json",
    limit: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk: int = 1 << 18,
    overlap: int = 1 << 10,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8),
    ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``vocabulary`` is a file in the folder TOKENIZER_DIR names, or a path.
    Special strings inside a text count as one token each.  NULL texts count
    as empty and have no tokens; rows with a NULL id and repeated rows are
    counted like any other; an empty table gives an empty result.
    """

    def count(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces, special = load(vocabulary_path(vocabulary))

        def plain(text: str) -> int:
            if len(text) > chunk + overlap:
                return spliced_count(text, pieces, chunk, overlap)
            return len(b"".join(map(pieces.__getitem__, LEADING_BLANK.findall(text)))) // 4

        def whole(text: str) -> int:
            if special and special.search(text):
                return sum(1 if i % 2 else plain(part) for i, part in enumerate(special.split(text)))
            return plain(text)

        for texts in columns:
            yield pd.Series([whole(text) for text in texts], dtype="int64")

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.pandas_udf(count, "long")(text).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > F.lit(limit))
