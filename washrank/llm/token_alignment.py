"""Tokens of two vocabularies side by side, with how common each pairing is.

Two tokenizers cut one text at different places.  Where both cut, the text
falls into groups that can be compared on their own.  The cuts are found by
divide and conquer: a token end near the middle of an interval is looked up
among the ends of the other side by bisection; at the nearest one that both
sides share the interval is halved, and intervals without a shared end are the
groups.  All intervals of a level are halved together.

Counting in how many documents two tokens meet needs the whole corpus.
Documents are handled in blocks: a block asks once for each distinct pair that
it holds, and not for every place where the pair occurs.
"""

from __future__ import annotations

import json
import re
from array import array
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from washrank.llm.words import BYTE_LETTERS, SPACE, vocabulary_path
from washrank.workspace import materialize

_ODD = SPACE.replace("\\t-\\r ", "\\t\\x0b-\\r")
#: Text from one line feed or blank behind other text to the next: neither side
#: has tokens that reach across these places.
UNIT = re.compile(f"[{SPACE}]*[^{SPACE}]*(?:[{_ODD}][{SPACE}]*[^{SPACE}]*)*")
BLANK = "▁"
#: How byte-level vocabularies part a text into words before they merge.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Units in one section of a text, tokens that are aligned together, and
#: characters in one block of documents.
SECTION, PART, BLOCK = 1 << 16, 1 << 16, 1 << 22


class Units(dict):
    """The two vocabularies.  As a dictionary: unit of text -> its SentencePiece
    ids as little-endian 32-bit numbers, None where they don't give the unit
    back.  The byte-level side needs no cache: its merges run in order of the
    ids, so they serve as ranks of a faster library."""

    def __init__(self, byte_level: str, pieces: str, limit: int = 500_000):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        super().__init__()
        with open(byte_level, encoding="utf-8") as file:
            model = json.load(file)["model"]
        byte_of = {letter: byte for byte, letter in BYTE_LETTERS.items()}
        ids = {bytes(map(byte_of.__getitem__, name)): i for name, i in model["vocab"].items() if set(name) <= byte_of.keys()}
        merged = [model["vocab"]["".join(merge.split(" ") if isinstance(merge, str) else merge)] for merge in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("this vocabulary doesn't number its tokens in the order of merging")
        self.first = Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ids, special_tokens={})
        self.first_lengths = np.zeros(max(ids.values()) + 1, dtype=np.int64)
        self.first_lengths[list(ids.values())] = list(map(len, ids))
        self.second, self.limit = SentencePieceProcessor(model_file=pieces), limit
        written = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any(re.search(f"[^{BLANK}]{BLANK}|.\n|\n.", piece) for piece in written):
            raise ValueError("this vocabulary has pieces that span words or lines")
        self.written = [
            bytes([int(piece[1:-1], 16)]) if self.second.is_byte(i) else piece.replace(BLANK, " ").encode()
            for i, piece in enumerate(written)
        ]
        self.second_lengths = np.array([len(piece) for piece in self.written], dtype=np.int64)

    def __missing__(self, unit: str) -> bytes | None:
        # The library puts one blank before a text; a line feed keeps it apart.
        ids = self.second.encode("\n" + unit)[2:]
        same = b"".join([self.written[i] for i in ids]) == unit.encode("utf-8", "replace")
        found = array("I", ids).tobytes() if same else None
        if len(unit) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[unit] = found
        return found

    def sections(self, text: str | None) -> list[tuple[np.ndarray, bytes]]:
        """Ids on both sides of a blank and ``text``, in sections that begin and
        end at shared cuts; none for texts without tokens."""
        if not text:
            return []
        text = " " + text
        units = UNIT.findall(text)[:-1]
        sections = []
        for at in range(0, len(units), SECTION):
            try:
                second = b"".join(map(self.__getitem__, units[at : at + SECTION]))
            except TypeError:  # a unit without ids
                return []
            part = text if len(units) <= SECTION else "".join(units[at : at + SECTION])
            sections.append((self.first.encode_to_numpy(part, disallowed_special=()), second))
        return sections


@lru_cache(maxsize=2)
def load(byte_level: str, pieces: str) -> Units:
    return Units(byte_level, pieces)


def shared_groups(ends_a: np.ndarray, ends_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> np.ndarray:
    """Rows (first a, past a, first b, past b), in order, of the smallest groups
    between token ends that both sides share.

    ``ends_a`` and ``ends_b`` are rising offsets; ``last_a`` and ``last_b`` count
    the tokens up to some ends that are known to be shared, the last included.
    """
    whole = np.column_stack([np.append(0, last_a[:-1]), last_a, np.append(0, last_b[:-1]), last_b])
    leaves, level = [], whole
    while len(level):
        single = (level[:, 1] - level[:, 0] < 2) | (level[:, 3] - level[:, 2] < 2)
        leaves.append(level[single])
        level = level[~single]
        cut_a = (level[:, 0] + level[:, 1]) // 2 - 1
        cut_b = np.searchsorted(ends_b, ends_a[cut_a])
        missed = np.flatnonzero(ends_b[cut_b] != ends_a[cut_a])
        for step in (1, -1, 2, -2):
            near = cut_a[missed] + step
            inside = (near >= level[missed, 0]) & (near < level[missed, 1] - 1)
            near = np.where(inside, near, level[missed, 0])
            at = np.searchsorted(ends_b, ends_a[near])
            found = inside & (ends_b[at] == ends_a[near])
            cut_a[missed[found]], cut_b[missed[found]] = near[found], at[found]
            missed = missed[~found]
        split = np.ones(len(level), dtype=bool)
        split[missed] = False
        # Beyond six tokens there are ends left to look through.
        for row in missed[level[missed, 1] - level[missed, 0] > 6]:
            a0, a1, _, _ = level[row]
            at = np.searchsorted(ends_b, ends_a[a0 : a1 - 1])
            shared = np.flatnonzero(ends_b[at] == ends_a[a0 : a1 - 1])
            split[row] = len(shared) > 0
            if len(shared):
                best = shared[np.abs(shared + a0 - cut_a[row]).argmin()]
                cut_a[row], cut_b[row] = a0 + best, at[best]
        leaves.append(level[~split])
        level, cut_a, cut_b = level[split], cut_a[split] + 1, cut_b[split] + 1
        left = np.column_stack([level[:, 0], cut_a, level[:, 2], cut_b])
        level = np.concatenate([left, np.column_stack([cut_a, level[:, 1], cut_b, level[:, 3]])])
    groups = np.concatenate(leaves) if leaves else whole
    return groups[np.argsort(groups[:, 0])]


def linked_tokens(ends_a: np.ndarray, ends_b: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of tokens whose bytes overlap, as token numbers of each side.

    Each token end closes one overlap; ends that both sides share close one
    between them.
    """
    own = np.ones(len(ends_b), dtype=bool)
    own[groups[:, 3] - 1] = False
    rest = np.flatnonzero(own)
    all_a = np.arange(len(ends_a))
    return (
        np.concatenate([all_a, np.searchsorted(ends_a, ends_b[rest])]),
        np.concatenate([np.searchsorted(ends_b, ends_a), rest]),
    )


@lru_cache(maxsize=1)
def _decimals(size: int) -> np.ndarray:
    """Each number below ``size`` as ASCII digits, padded with zero bytes."""
    numbers = np.arange(size).astype("S")
    return numbers.view(np.uint8).reshape(size, -1)


def group_texts(ids_a: np.ndarray, ids_b: np.ndarray, groups: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> list[bytes]:
    """The groups up to each known end as text, such as ``5,6|7;8|9,10;``: ids
    of both sides, parted by a bar, each group closed by a semicolon."""
    digits = _decimals(1 << 16 if max(ids_a.max(), ids_b.max()) < 1 << 16 else int(max(ids_a.max(), ids_b.max())) + 1)
    group_a = np.repeat(np.arange(len(groups)), groups[:, 1] - groups[:, 0])
    group_b = np.repeat(np.arange(len(groups)), groups[:, 3] - groups[:, 2])
    place_a = np.arange(len(ids_a)) + groups[group_a, 2]
    place_b = np.arange(len(ids_b)) + groups[group_b, 1]
    out = np.zeros((len(ids_a) + len(ids_b), digits.shape[1] + 1), dtype=np.uint8)
    out[place_a, :-1], out[place_b, :-1] = digits[ids_a], digits[ids_b]
    out[:, -1] = ord(",")
    out[place_a[groups[:, 1] - 1], -1] = ord("|")
    out[place_b[groups[:, 3] - 1], -1] = ord(";")
    used = out > 0
    stops = np.cumsum(used.sum(axis=1))[last_a + last_b - 1]
    joined = out[used].tobytes()
    return [joined[start:stop] for start, stop in zip([0, *stops[:-1]], stops)]


@dataclass
class Aligned:
    """One text's tokens: counts, its groups as text, and per link both ids in
    one number."""

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    groups: tuple[bytes, ...] = ()
    links: tuple[np.ndarray, ...] = ()


def align_texts(texts: list[str | None], units: Units) -> list[Aligned]:
    """Align every text; sections of several texts are aligned together."""
    out = [Aligned() for _ in texts]
    waiting: list[tuple[int, np.ndarray, bytes]] = []

    def settle() -> None:
        ids_a = np.concatenate([first for _, first, _ in waiting]).astype(np.int64)
        ids_b = np.frombuffer(b"".join([second for _, _, second in waiting]), dtype="<u4").astype(np.int64)
        last_a = np.cumsum([len(first) for _, first, _ in waiting])
        last_b = np.cumsum([len(second) // 4 for _, _, second in waiting])
        ends_a, ends_b = np.cumsum(units.first_lengths[ids_a]), np.cumsum(units.second_lengths[ids_b])
        groups = shared_groups(ends_a, ends_b, last_a, last_b)
        texts_of = group_texts(ids_a, ids_b, groups, last_a, last_b)
        at_a, at_b = linked_tokens(ends_a, ends_b, groups)
        order = np.argsort(np.searchsorted(last_a, at_a, side="right"), kind="stable")
        links = ((ids_a << 32)[at_a] | ids_b[at_b])[order]
        n_groups = np.diff(np.searchsorted(groups[:, 1], last_a, side="right"), prepend=0)
        n_a, n_b = np.diff(last_a, prepend=0), np.diff(last_b, prepend=0)
        stops = np.cumsum(n_a + n_b - n_groups)
        for at, (owner, _, _) in enumerate(waiting):
            doc = out[owner]
            doc.n_a, doc.n_b, doc.n_groups = doc.n_a + int(n_a[at]), doc.n_b + int(n_b[at]), doc.n_groups + int(n_groups[at])
            doc.groups += (texts_of[at],)
            doc.links += (links[stops[at - 1] if at else 0 : stops[at]],)
        waiting.clear()

    size = 0
    for owner, text in enumerate(texts):
        for first, second in units.sections(text):
            waiting.append((owner, first, second))
            size += len(first)
            if size > PART:
                settle()
                size = 0
    if waiting:
        settle()
    return out


def _blocks(texts: pd.Series) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``BLOCK`` characters each."""
    first, size = 0, 0
    for at, text in enumerate(texts):
        size += len(text or "")
        if size >= BLOCK:
            yield first, at + 1
            first, size = at + 1, 0
    if first < len(texts):
        yield first, len(texts)


def align_tokens(
    docs: DataFrame, first: str = "byte_bpe_50k.json", second: str = "piece_bpe_32k.model", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_a``, ``n_b`` (tokens of the
    byte-level and of the SentencePiece vocabulary), ``n_groups``, ``n_links``
    and ``groups``, the ids of both sides group by group (``a1,a2|b1;a3|b2,b3``).

    A blank is put before each text.  Special strings inside a text are plain
    text.  A text that is NULL, empty or not given back exactly by the tokens
    has no tokens: zeros and an empty string.  Rows without an id and repeated
    rows are aligned like any other; other columns of ``docs`` are ignored.
    """

    @F.pandas_udf("n_a long, n_b long, n_groups long, n_links long, groups string")
    def align(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        units = load(vocabulary_path(first), vocabulary_path(second))
        for texts in columns:
            done = [d for low, high in _blocks(texts) for d in align_texts(list(texts[low:high]), units)]
            rows = [(d.n_a, d.n_b, d.n_groups, d.n_a + d.n_b - d.n_groups, b"".join(d.groups)[:-1].decode()) for d in done]
            yield pd.DataFrame(rows, columns=["n_a", "n_b", "n_groups", "n_links", "groups"])

    return docs.select(F.col(id_col).alias("doc_id"), align(text_col).alias("found")).select("doc_id", "found.*")


def _digest(groups: tuple[bytes, ...]) -> str:
    """SHA-256 of the groups as text, without the last semicolon."""
    if not groups:
        return ""
    running = sha256()
    for part in groups[:-1]:
        running.update(part)
    running.update(groups[-1][:-1])
    return running.hexdigest()


def _asking_blocks(rows: DataFrame, first: str, second: str) -> DataFrame:
    """Aligned documents in blocks.  ``links`` lists each document's pairs by
    their number in the block; the block's first row names these pairs, with
    the number of its documents that hold each."""

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        units = load(vocabulary_path(first), vocabulary_path(second))
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for low, high in _blocks(batch["text"]):
                part = batch.iloc[low:high]
                done = align_texts(list(part["text"]), units)
                sizes = [sum(map(len, d.links)) for d in done]
                every = np.concatenate([np.zeros(0, np.int64), *(links for d in done for links in d.links)])
                numbers, pairs = pd.factorize(every)
                owned = np.sort(np.repeat(np.arange(len(done)), sizes) * max(len(pairs), 1) + numbers)
                new = np.concatenate([[True], owned[1:] != owned[:-1]])[: len(owned)]
                holders = np.bincount(owned[new] % max(len(pairs), 1), minlength=len(pairs))
                stops = np.cumsum(sizes)
                local = (owned % max(len(pairs), 1)).astype("<u4")
                asked = [None] * len(done)
                asked[0] = [{"number": i, "pair": int(p), "docs": int(n)} for i, (p, n) in enumerate(zip(pairs, holders))]
                yield pd.DataFrame(
                    {
                        "block": block,
                        "doc_id": part["doc_id"].to_numpy(),
                        "n_a": [d.n_a for d in done],
                        "n_b": [d.n_b for d in done],
                        "n_groups": [d.n_groups for d in done],
                        "n_links": sizes,
                        "groups_sha256": [_digest(d.groups) for d in done],
                        "links": [local[stop - size : stop].tobytes() for size, stop in zip(sizes, stops)],
                        "asked": asked,
                    }
                )
                block += 1

    id_type = rows.schema["doc_id"].dataType.simpleString()
    columns = f"block long, doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary"
    return rows.mapInPandas(align, f"{columns}, asked array<struct<number: int, pair: long, docs: long>>")


def rate_alignment(
    docs: DataFrame, first: str = "byte_bpe_50k.json", second: str = "piece_bpe_32k.model", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The counts of :func:`align_tokens`, a digest of its groups instead of
    their text, and how common the links of each document are.

    The count of an id pair is the number of rows of ``docs`` that hold it
    linked at least once.  ``n_best`` counts the links whose pair has the highest
    count of all pairs with its first id, ties included; ``count_sum`` adds up
    the counts over all links.  Texts without tokens have zeros and an empty
    ``groups_sha256``; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    blocks = materialize(_asking_blocks(rows, first, second))
    asked = blocks.filter("asked IS NOT NULL").select("block", F.inline("asked"))
    totals = asked.groupBy("pair").agg(F.sum("docs").alias("count"))
    # One first id meets at most the ids of the other vocabulary.
    highest = F.max("count").over(Window.partitionBy(F.shiftright("pair", 32)))
    totals = totals.withColumn("best", F.col("count") == highest)
    answers = asked.join(totals, "pair").select(F.col("block").alias("asking"), "number", "count", "best")

    def rate(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        known = np.zeros((len(answers), 2), dtype=np.int64)
        known[answers["number"]] = answers[["count", "best"]].to_numpy(dtype=np.int64)
        sums = [known[np.frombuffer(links, dtype="<u4")].sum(axis=0) for links in block.pop("links")]
        return block.drop(columns="block").assign(n_best=[s[1] for s in sums], count_sum=[s[0] for s in sums])

    counts = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    id_type = rows.schema["doc_id"].dataType.simpleString()
    both = blocks.drop("asked").groupBy("block").cogroup(answers.groupBy("asking"))
    return both.applyInPandas(rate, f"doc_id {id_type}, {counts}")
