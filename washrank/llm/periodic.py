"""Passages that repeat themselves: all periodic runs of words in a text.

A run is a stretch of words that agrees with itself shifted by its period.  To
find runs without comparing every word with every other, each scale picks a
few positions by the hash of the words that follow them.  The same surroundings
always pick the same places, so a run longer than three periods picks at least
one place twice, exactly one period apart.  Equal contexts at picked places
thus propose periods, and comparing the words themselves settles how far each
run reaches.  Periods shorter than the smallest scale are found directly, by
comparing the text with itself at each of these distances.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from washrank.llm.shingles import mix

#: Periods below this are found by direct comparison.
FIRST_SCALE = 8
#: About so many words are searched together, and about so many characters of
#: text are split into words at a time.
PART, SLICE = 1 << 17, 1 << 21


def _paired(hashes: np.ndarray, apart: int) -> np.ndarray:
    """Hash of the two blocks that begin at each position and ``apart`` further
    on.  Each distance has a factor of its own, so order matters at every size."""
    factor = mix(np.array([apart], dtype=np.uint64)) | np.uint64(3)
    return hashes[:-apart] * factor + hashes[apart:]


def _scattered(hashes: np.ndarray) -> np.ndarray:
    """``hashes`` in an order that has nothing to do with their words."""
    return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _stretches(equal: np.ndarray, least: int) -> np.ndarray:
    """(first, past the last) of every stretch of at least ``least`` True."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], equal, [False]]).astype(np.int8)))
    bounds = edges.reshape(-1, 2)
    return bounds[bounds[:, 1] - bounds[:, 0] >= least]


def _window_least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each window of ``width`` values (a power of two)."""
    done = 1
    while done < width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return values


def _picked(context: np.ndarray, width: int) -> np.ndarray:
    """Positions whose context hash is the least of some window of ``width``
    positions: a synchronising set, since it depends on nearby words only."""
    least = _window_least(context, width)
    # A position is picked when the greatest minimum around it is its own.
    edge = np.zeros(width - 1, dtype=np.uint64)
    around = ~_window_least(~np.concatenate([edge, least, edge]), width)
    return np.flatnonzero(around == context)


def _proposals(context: np.ndarray, width: int, low: int, high: int) -> np.ndarray:
    """(distance, position) of picked places whose next equal context lies
    ``low`` to ``high`` - 1 words further on, sorted."""
    if len(context) < width:
        return np.zeros((0, 2), dtype=np.int64)
    places = _picked(context, width)
    order = np.argsort(context[places], kind="stable")
    places, hashes = places[order], context[places[order]]
    distance = places[1:] - places[:-1]
    fits = (hashes[1:] == hashes[:-1]) & (distance >= low) & (distance < high)
    found = np.column_stack([distance[fits], places[:-1][fits]])
    return found[np.lexsort((found[:, 1], found[:, 0]))]


def _agreement(words: np.ndarray, at: int, distance: int, step: int) -> int:
    """How many words from ``at`` on, walking by ``step`` (1 or -1), equal those
    ``distance`` further on.  The sequence must not agree up to its end."""
    total, size = 0, 64
    while True:
        if step > 0:
            here = words[at + total : min(at + total + size, len(words) - distance)]
            differs = here != words[at + total + distance : at + total + distance + len(here)]
        else:
            first = max(at - total - size + 1, 0)
            here = words[first : at - total + 1]
            differs = (here != words[first + distance : first + distance + len(here)])[::-1]
        if differs.any():
            return total + int(differs.argmax())
        if not len(here):
            return total
        total, size = total + len(here), size * 4


def _extended(words: np.ndarray, proposals: np.ndarray, least: int, powers: int) -> Iterator[tuple[int, int, int]]:
    """(start, end, period) of the runs around the proposed pairs."""
    at = 0
    while at < len(proposals):
        distance, place = map(int, proposals[at])
        ahead = _agreement(words, place, distance, 1)
        start = place - _agreement(words, place - 1, distance, -1) if place else 0
        end = place + ahead + distance
        if end - start >= max(least, powers * distance):
            yield start, end, distance
        # Further pairs inside this run would only find it again.
        last = int(np.searchsorted(proposals[:, 0], distance, side="right"))
        at += max(1, int(np.searchsorted(proposals[at:last, 1], place + ahead, side="right")))


def periodic_runs(words: np.ndarray, longest: int, least: int = 24, powers: int = 3) -> list[tuple[int, int, int]]:
    """All maximal runs of ``words`` as (start, end, smallest period), sorted.

    Only runs of at least ``least`` words and ``powers`` (3 or more) periods
    count.  ``longest`` bounds the length of a run.
    """
    runs: dict[tuple[int, int], int] = {}

    def note(start: int, end: int, period: int) -> None:
        runs[start, end] = min(period, runs.get((start, end), period))

    for period in range(1, min(FIRST_SCALE, longest // powers + 1)):
        equal = words[period:] == words[:-period]
        for start, stop in _stretches(equal, max(least, powers * period) - period):
            note(int(start), int(stop) + period, period)
    scale = FIRST_SCALE
    block = words.astype(np.uint64)
    size = 1
    while powers * scale <= longest:
        while size < scale:
            block = _paired(block, size)
            size *= 2
        # Contexts are at least as long as the periods of their band, so inside
        # a run no two of them agree at less than a period.
        for reach, width, low, high in (
            (scale // 2, scale // 2, scale, scale * 3 // 2),
            (scale, scale, scale * 3 // 2, scale * 2),
        ):
            if len(block) > reach:
                context = _scattered(_paired(block, reach))
                for run in _extended(words, _proposals(context, width, low, high), least, powers):
                    note(*run)
        scale *= 2
    return sorted((start, end, period) for (start, end), period in runs.items())


def _parts(sizes: list[int], enough: int) -> Iterator[tuple[int, int]]:
    """Ranges whose sizes add up to about ``enough`` each."""
    first, total = 0, 0
    for at, size in enumerate(sizes):
        total += size
        if total >= enough:
            yield first, at + 1
            first, total = at + 1, 0
    if first < len(sizes):
        yield first, len(sizes)


def _runs_of(texts: list[list[bytes]], least: int, powers: int) -> list[list[tuple[int, int, int]]]:
    """The runs of each text.  Words are compared by their 64-bit hashes.  Texts
    of similar length are joined, parted by numbers that occur once, and
    searched together."""
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    by_size = sorted((at for at, words in enumerate(texts) if len(words) >= least), key=lambda at: len(texts[at]))
    for low, high in _parts([len(texts[at]) for at in by_size], PART):
        chosen = by_size[low:high]
        starts = np.cumsum([0] + [len(texts[at]) + 1 for at in chosen])
        words = np.empty(starts[-1], dtype=np.int64)
        for at, start in zip(chosen, starts):
            words[start] = at
            words[start + 1 : start + 1 + len(texts[at])] = np.fromiter(map(hash, texts[at]), np.int64, len(texts[at]))
        for start, end, period in periodic_runs(words, len(texts[chosen[-1]]), least, powers):
            which = int(np.searchsorted(starts, start, side="right")) - 1
            begin = start - int(starts[which]) - 1
            out[chosen[which]].append((begin, end - start, period))
    return out


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by blanks, without those that a run repeats."""
    if not runs:
        return b" ".join(words)
    depth = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        depth[start + period] += 1
        depth[start + length] -= 1
    return b" ".join([words[at] for at in np.flatnonzero(np.cumsum(depth[:-1]) == 0)])


def find_periodic_runs(docs: DataFrame, least: int = 24, powers: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``runs`` and ``collapsed``.

    Words are parted by ASCII white space.  ``runs`` holds every stretch of at
    least ``least`` words and ``powers`` periods that can't be made longer, with
    its ``start`` (word number from 0), ``length`` and smallest ``period``,
    sorted by start, then period; runs may overlap.  ``collapsed`` is the text
    with each run cut back to its first period and words parted by one blank.
    NULL and empty texts have no runs and collapse to the empty text; rows
    without an id and repeated rows are searched like any other; an empty table
    gives an empty result; other columns of ``docs`` are ignored.
    """

    def searched(texts: pd.Series) -> pd.DataFrame:
        # bytes.split() parts at exactly the six ASCII white space characters.
        words = [text.encode("utf-8", "replace").split() for text in texts]
        runs = _runs_of(words, least, powers)
        named = [[{"start": s, "length": n, "period": p} for s, n, p in found] for found in runs]
        return pd.DataFrame({"runs": named, "collapsed": [collapse(w, r).decode("utf-8", "replace") for w, r in zip(words, runs)]})

    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def search(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in columns:
            parts = [searched(texts[low:high]) for low, high in _parts(list(map(len, texts)), SLICE)]
            yield pd.concat(parts, ignore_index=True) if parts else searched(texts)

    found = search(F.coalesce(F.col(text_col), F.lit(""))).alias("found")
    return docs.select(F.col(id_col).alias("doc_id"), found).select("doc_id", "found.runs", "found.collapsed")
