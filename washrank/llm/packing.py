"""Pack documents into fixed-size training sequences with little waste.

Only the histogram of piece lengths, at most one count per possible length,
decides how sequences are filled.  The configuration linear program over it
asks for the fewest sequences whose patterns (how many pieces of each length)
cover every count.  Multiplicative weights solve it: a length that is covered
less than the others gains price, and a knapsack dynamic program finds the
best-priced patterns for the next step, until every length is covered and the
number of sequences stops falling.  The fractional amounts are rounded down,
and the few pieces that remain are packed largest first.  The resulting plan is
a small table of patterns; every piece finds its sequence and offset from its
rank among the pieces of its length, so the pieces themselves never meet in one
place.
"""

from __future__ import annotations

import logging
import zlib
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from washrank.llm.words import bare_words, load, vocabulary_path
from washrank.operators.numbering import number_rows
from washrank.workspace import materialize

logger = logging.getLogger(__name__)

Plan = list[tuple[np.ndarray, np.ndarray, int]]


def best_choices(lengths: np.ndarray, values: np.ndarray, capacity: int) -> tuple[float, list[int]]:
    """Knapsack by dynamic programming: the largest summed value of pieces that
    fit ``capacity``, and for each room the length to take next (-1: none)."""
    best = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    reach = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if reach[room]:
            options = best[room - lengths[: reach[room]]] + values[: reach[room]]
            top = int(options.argmax())
            if options[top] > best[room]:
                best[room], choice[room] = options[top], top
    return float(best[capacity]), choice.tolist()


def solve_program(lengths: np.ndarray, counts: np.ndarray, capacity: int, patience: int = 50) -> dict[tuple, float]:
    """How often to use each pattern, a tuple of (index of a length, how many),
    so that every count is covered.  Each round prices the lengths once and
    takes the best pattern around each length that is behind.  It ends when all
    are covered and ``patience`` rounds have not brought the number of sequences
    down by a thousandth, or when that is within a thousandth of the lower bound."""
    sizes, target = lengths.tolist(), counts.tolist()
    covered, amounts = np.zeros(len(sizes)), {}
    total, bound, fewest, waited = 0.0, 0.0, np.inf, 0
    while waited < patience and fewest > 1.001 * bound:
        ahead = covered - covered.min()
        price = np.where(ahead < 3, lengths * np.exp(-ahead), 0.0)
        value, choice = best_choices(lengths, price, capacity)
        bound = max(bound, float(price @ counts) / value)
        gained = [0.0] * len(sizes)
        for first in np.argsort(covered, kind="stable").tolist():
            taken, room = {first: 1}, capacity - sizes[first]
            while room > 0:
                top = choice[room]
                if top < 0:
                    room -= 1
                else:
                    taken[top] = taken.get(top, 0) + 1
                    room -= sizes[top]
            if any(gained[i] >= 0.25 for i in taken):
                continue
            amount = min(target[i] / n for i, n in taken.items()) / 4
            for i, n in taken.items():
                gained[i] += n * amount / target[i]
            pattern = tuple(sorted(taken.items()))
            amounts[pattern] = amounts.get(pattern, 0.0) + amount
            total += amount
        covered += gained
        needed = total / covered.min() if covered.min() > 0 else np.inf
        waited = 0 if needed == np.inf or needed < 0.999 * fewest else waited + 1
        fewest = min(fewest, needed)
    return {pattern: amount / covered.min() for pattern, amount in amounts.items()}


def _largest_first(left: np.ndarray, lengths: np.ndarray, capacity: int) -> np.ndarray:
    """A pattern of the pieces that are left: always the largest that fits."""
    taken, room = np.zeros_like(left), capacity
    top = len(lengths)
    while top := int(np.searchsorted(lengths[:top], room, side="right")):
        top -= 1
        taken[top] = min(int(left[top]), room // int(lengths[top]))
        room -= int(taken[top] * lengths[top])
    return taken


def plan_sequences(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> Plan:
    """Patterns that use up the histogram: (lengths taken, how often each,
    number of sequences filled that way)."""
    order = np.argsort(lengths)
    lengths, counts = np.asarray(lengths)[order].astype(np.int64), np.asarray(counts)[order].astype(np.int64)
    left, plan = counts.copy(), []

    def use(some: np.ndarray, taken: np.ndarray, most: float) -> None:
        copies = int(min(most, (left[some] // taken).min()))
        if copies:
            plan.append((lengths[some], taken, copies))
            left[some] -= taken * copies

    program = solve_program(lengths, counts, capacity)
    patterns = [(*np.array(pattern).T, amount) for pattern, amount in program.items()]
    for some, taken, amount in sorted(patterns, key=lambda x: -x[2]):
        use(some, taken, amount)
    # Rounding down leaves pieces over: the fullest patterns take one more each.
    for some, taken, _ in sorted(patterns, key=lambda x: -int(lengths[x[0]] @ x[1])):
        use(some, taken, 1)
    solved = sum(copies for *_, copies in plan)
    while left.any():
        taken = _largest_first(left, lengths, capacity)
        some = np.flatnonzero(taken)
        use(some, taken[some], np.inf)
    rest = sum(copies for *_, copies in plan) - solved
    logger.info("%d sequences from the linear program, %d packed largest piece first", solved, rest)
    return plan


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """One row per piece of each document: ``doc_id``, ``piece``, ``start``,
    ``length``, ``ids_crc32``.  A document is its token ids and one id 0; only
    documents above ``capacity`` are cut."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces, special = load(vocabulary_path(vocabulary))
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                if special and special.search(text):
                    parts = (p for part in special.split(text) for p in bare_words(part))
                else:
                    parts = bare_words(text)
                ids = b"".join(map(pieces.__getitem__, parts)) + bytes(4)
                for number, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, number, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInPandas(encode, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(
    docs: DataFrame,
    vocabulary: str = "word_bpe_49k.json",
    capacity: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id``, ``offset`` (gapless from 0 in each
    sequence).

    ``vocabulary`` is a file in the folder TOKENIZER_DIR names, or a path.
    NULL and empty texts are packed as their closing id 0 alone; rows with a
    NULL id and repeated rows are packed like any other.  An empty table
    gives an empty result.
    """
    stored = materialize(token_pieces(docs, vocabulary, capacity, id_col, text_col))
    histogram = stored.groupBy("length").count().orderBy("length").toPandas()
    lengths, counts = histogram["length"].to_numpy(), histogram["count"].to_numpy()
    starts = dict(zip(lengths, np.concatenate([[0], np.cumsum(counts)[:-1]])) if len(counts) else ())

    # Per length: from which rank a pattern takes over, its first sequence,
    # how many such pieces each sequence holds, and where in it they begin.
    slots: dict[int, list] = {int(n): [] for n in lengths}
    taken_so_far = dict.fromkeys(slots, 0)
    first = 0
    for sizes, times, copies in plan_sequences(lengths, counts, capacity) if len(counts) else ():
        offset = 0
        for size, often in zip(sizes.tolist(), times.tolist()):
            slots[size].append((taken_so_far[size], first, often, offset))
            taken_so_far[size] += often * copies
            offset += size * often
        first += copies
    tables = {size: np.array(rows, dtype=np.int64) for size, rows in slots.items()}

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence, offset = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            size_of = batch["length"].to_numpy()
            rank_of = batch["row_number"].to_numpy()
            for size in np.unique(size_of):
                mine = size_of == size
                table, rank = tables[int(size)], rank_of[mine] - starts[size]
                row = table[np.searchsorted(table[:, 0], rank, side="right") - 1]
                sequence[mine] = row[:, 1] + (rank - row[:, 0]) // row[:, 2]
                offset[mine] = row[:, 3] + (rank - row[:, 0]) % row[:, 2] * size
            yield batch.drop(columns="row_number").assign(sequence_id=sequence, offset=offset)

    order = [F.col("length"), F.col("doc_id").asc_nulls_first(), F.col("piece")]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return number_rows(stored, order).mapInPandas(place, schema)
