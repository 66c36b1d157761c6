"""SentencePiece encoding and decoding, with giant documents as a parallel scan.

The vocabulary is merge based.  A segmentation is the one the library gives
exactly when merging any two neighbouring pieces on their own leaves them as
they are.  Give a segmentation the score 0 if that holds everywhere and minus
infinity if not: the library's answer is the only best path, and finding it
is a max-plus (Viterbi) problem.  A giant document is cut into chunks at fixed
places.  Each chunk yields, on its own, the transfer matrix from the pieces
that may end at its left edge to those at its right edge; the matrices are
combined associatively from left to right, the path is fixed edge by edge from
the end, and each chunk then writes its own ids.  Between two blanks that
follow a non-blank no piece can span, so inside a chunk all paths meet there
and only its edges need the full search.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from itertools import accumulate
from typing import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from washrank.llm.words import vocabulary_path
from washrank.workspace import materialize

BLANK = "▁"
#: No piece spans from a non-blank to a blank, or holds a line break.
WORD = re.compile(f"{BLANK}+[^{BLANK}\n]*|[^{BLANK}\n]+|\n")
Matrix = dict[tuple[int, int], set[tuple[int, int]]]


@lru_cache(maxsize=2)
def plain_model(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


class Vocabulary(dict):
    """A merge-based SentencePiece model with cached words: word -> ids.  Text
    is taken in its written form: a blank before it, blanks as U+2581."""

    def __init__(self, path: str, limit: int = 60_000):
        super().__init__()
        self.model, self.limit = plain_model(path), limit
        model = self.model
        special = [model.is_control, model.is_unknown, model.is_byte]
        usable = [i for i in range(model.get_piece_size()) if not any(f(i) for f in special)]
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in usable}
        self.longest = max(map(len, self.scores))
        self.stable = lru_cache(maxsize=20_000)(self._stable)
        self.joined = {piece[i : i + 2] for piece in self.scores for i in range(len(piece) - 1)}
        if any(a + BLANK in self.joined for a in map(chr, range(33, 127))) or any("\n" in x for x in self.scores):
            raise ValueError("this vocabulary has pieces that span words or lines")

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text, by best-scored merges, leftmost first."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                return parts
            at = min(pairs)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _stable(self, left: str, right: str) -> bool:
        """Whether the two pieces stay as they are when merged together."""
        return not left or self.merge(left + right) == [left, right]

    def is_piece(self, text: str) -> bool:
        return len(text) == 1 or text in self.scores

    def encode(self, written: str) -> bytes:
        """Ids (little-endian, 32 bits) of a text in written form."""
        return b"".join(map(self.__getitem__, WORD.findall(written)))

    def __missing__(self, word: str) -> bytes:
        if len(word) > 1 and word[-1] in ".," and word[-2:] not in self.joined:
            ids = self[word[:-1]] + self[word[-1]]
        elif word[0] == BLANK and len(word) > 1:  # the library puts one blank before a text
            ids = array("I", self.model.encode(word[1:])).tobytes()
        else:  # behind a line break, which never merges, no blank is put before the word
            ids = array("I", self.model.encode("\n" + word)[2:]).tobytes()
        if len(word) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[word] = ids
        return ids

    def last_length(self, word: str) -> int:
        """Characters in the last piece of a word."""
        last = array("I", self[word][-4:])[0]
        return 1 if self.model.is_byte(last) else len(self.model.id_to_piece(last))


@lru_cache(maxsize=2)
def load(path: str) -> Vocabulary:
    return Vocabulary(path)


def transfer(text: str, left: int, right: int, vocab: Vocabulary) -> Matrix:
    """From each piece that may end last before ``left`` (its end and length)
    to the pieces that may end last before ``right`` on a path of score 0."""
    longest = vocab.longest
    if left == 0:
        starts = [(0, 0)]
    else:
        ends = range(max(0, left - longest + 1), left + 1)
        starts = [(e, n) for e in ends for n in range(1, min(e, longest) + 1) if vocab.is_piece(text[e - n : e])]
    # Position -> length of the piece ending there -> bit set of the starts that lead to it.
    reached: dict[int, dict[int, int]] = {}
    for bit, (end, size) in enumerate(starts):
        reached.setdefault(end, {})[size] = 1 << bit
    end = left + 1
    while end <= right:
        here: dict[int, int] = {}
        for size in range(1, min(end, longest) + 1):
            before = reached.get(end - size)
            if before and vocab.is_piece(piece := text[end - size : end]):
                came = 0
                for n, bits in before.items():
                    if vocab.stable(text[end - size - n : end - size], piece):
                        came |= bits
                if came:
                    here[size] = came
        reached[end] = here
        if end < right - 2 * longest and text[end] == BLANK != text[end - 1]:
            # All paths meet here, so they go on together: skip to the last such place.
            stop = right - longest
            while stop > end and not (text[stop] == BLANK != text[stop - 1]):
                stop -= 1
            if stop > end:
                size = vocab.last_length(WORD.findall(text[text.rindex(BLANK, end, stop) : stop])[-1])
                reached = {stop: {size: sum(1 << b for b in range(len(starts)) if any(x >> b & 1 for x in here.values()))}}
                end = stop
        end += 1
    out: Matrix = {}
    for end in range(max(0, right - longest + 1), right + 1):
        for size, bits in reached.get(end, {}).items():
            for bit, start in enumerate(starts):
                if bits >> bit & 1:
                    out.setdefault(start, set()).add((end, size))
    return out


def combine(first: Matrix, second: Matrix) -> Matrix:
    """Max-plus product of two transfer matrices of scores 0 and -infinity."""
    out = {a: set().union(*(second.get(b, ()) for b in ends)) for a, ends in first.items()}
    return {a: ends for a, ends in out.items() if ends}


def path_edges(matrices: list[Matrix], length: int) -> list[int]:
    """Where the best path crosses each chunk edge, from 0 to ``length``."""
    sofar = list(accumulate(matrices, combine))
    at = next(state for state in next(iter(sofar[-1].values())) if state[0] == length)
    edges = [length]
    for before, matrix in zip(sofar[-2::-1], matrices[:0:-1]):
        at = next(state for state in next(iter(before.values())) if at in matrix.get(state, ()))
        edges.append(at[0])
    return [0, *edges[::-1]]


def _giant_ids(giants: DataFrame, vocabulary: str, chunk: int) -> DataFrame:
    """``row``, ``ids`` of documents that are cut into chunks and scanned."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        margin = 2 * load(vocabulary_path(vocabulary)).longest
        for batch in batches:
            for row, text in zip(batch["row"], batch["text"]):
                written = BLANK + text.replace(" ", BLANK)
                for number, left in enumerate(range(0, len(written), chunk)):
                    base, right = max(0, left - margin), min(left + chunk, len(written))
                    part = (row, number, base, left, right, written[base:right])
                    yield pd.DataFrame([part], columns=["row", "chunk", "base", "left", "right", "part"])

    def matrices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocab = load(vocabulary_path(vocabulary))
        for batch in batches:
            rows = []
            for row, number, base, left, right, part in batch.itertuples(index=False):
                matrix = transfer(part, left - base, right - base, vocab)
                cells = [[a[0] + base, a[1], b[0] + base, b[1]] for a, ends in matrix.items() for b in ends]
                rows.append((row, number, right, [x for cell in cells for x in cell]))
            yield pd.DataFrame(rows, columns=["row", "chunk", "right", "cells"])

    def edges(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("chunk")
        steps: list[Matrix] = []
        for cells in group["cells"]:
            matrix: Matrix = {}
            for i in range(0, len(cells), 4):
                matrix.setdefault((cells[i], cells[i + 1]), set()).add((cells[i + 2], cells[i + 3]))
            steps.append(matrix)
        cuts = path_edges(steps, int(group["right"].iloc[-1]))
        return pd.DataFrame({"row": key[0], "chunk": group["chunk"], "from": cuts[:-1], "to": cuts[1:]})

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocab = load(vocabulary_path(vocabulary))
        for batch in batches:
            ids = [vocab.encode(p[a - b : c - b]) for p, b, a, c in zip(batch["part"], batch["base"], batch["from"], batch["to"])]
            yield pd.DataFrame({"row": batch["row"], "chunk": batch["chunk"], "ids": ids})

    chunks = giants.mapInPandas(cut, "row long, chunk int, base long, left long, right long, part string")
    chunks = materialize(chunks.repartition("row", "chunk"))
    cells = chunks.mapInPandas(matrices, "row long, chunk int, right long, cells array<long>")
    crossed = cells.groupBy("row").applyInPandas(edges, "row long, chunk int, `from` long, `to` long")
    written = chunks.join(crossed, ["row", "chunk"]).mapInPandas(write, "row long, chunk int, ids binary")
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("chunk", "ids"))), lambda x: x["ids"])
    return written.groupBy("row").agg(F.aggregate(in_order, F.lit(b""), lambda ids, more: F.concat(ids, more)).alias("ids"))


def encode_documents(
    docs: DataFrame,
    vocabulary: str = "piece_bpe_32k.model",
    id_col: str = "doc_id",
    text_col: str = "text",
    giant: int = 1 << 16,
    chunk: int = 1 << 14,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text`` (NULL as empty) and
    ``ids``, the piece ids as little-endian unsigned 32-bit numbers.

    ``vocabulary`` is a file in the folder TOKENIZER_DIR names, or a path.
    Texts above ``giant`` characters are spread over the cluster in chunks of
    ``chunk`` characters.  Empty texts have no pieces; rows with a NULL id and
    repeated rows are encoded like any other; an empty table stays empty.
    """

    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = load(vocabulary_path(vocabulary))
        for texts in columns:  # one text at a time becomes a Python string
            yield pa.array([vocab.encode(BLANK + t.as_py().replace(" ", BLANK)) if t.as_py() else b"" for t in texts], pa.binary())

    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    usual = texts.filter(F.char_length("text") <= giant).withColumn("ids", F.arrow_udf(encode, "binary")("text"))
    giants = materialize(texts.filter(F.char_length("text") > giant).withColumn("row", F.monotonically_increasing_id()))
    found = _giant_ids(giants.select("row", "text"), vocabulary, chunk)
    return usual.unionByName(giants.join(found, "row").select("doc_id", "text", "ids"))


def decode_documents(encoded: DataFrame, vocabulary: str = "piece_bpe_32k.model") -> DataFrame:
    """``encoded`` with ``decoded``: the text its ``ids`` spell."""

    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = plain_model(vocabulary_path(vocabulary))
        for ids in columns:
            yield pa.array([model.decode(array("I", x.as_py()).tolist()) if x.as_py() else "" for x in ids], pa.string())

    return encoded.withColumn("decoded", F.arrow_udf(decode, "string")("ids"))
