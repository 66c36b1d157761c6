"""Join of near-duplicate texts by the Jaccard similarity of their shingles.

Candidates come from PartEnum signatures.  Sets are put in bands of similar
size, where the similarity bounds how many shingles two linked sets may differ
in.  The shingle domain is cut into a ring of parts, enough that some part must
hold at most one difference, and every part into two halves; the difference
lies in one of them, so the sets agree on the other.  Each set therefore
publishes one signature per half, and linked sets always share one.

Of the parts around the ring, one can be chosen such that it and the parts
after it, however many are taken, differ no more than their share (the cycle
lemma).  So each signature carries the parity bits of its part and the next
ones: sets that share a signature and yet differ in more bits than that share
cannot be linked through it.  What remains are ties between nearly linked sets.

Equal sets are one node from the start.  Nodes that are tied form groups.  Chance
ties can chain many unrelated nodes into one large group, so groups of more than
a block are first taken apart by sketches: the parity bits of whole sets, a small
part of their size, which differ no more than the sets themselves.  The sets of
what stays together are compared exactly.  Both steps work in blocks, so that no
task holds more than two, and links travel as one tie per node and block, never
as pairs.
"""

from __future__ import annotations

from functools import lru_cache
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from washrank.llm.shingles import mix, set_key, shingle_set
from washrank.operators.components import connected_components
from washrank.operators.numbering import number_rows
from washrank.workspace import materialize

#: Parts whose parity bits a signature carries, how many bits its check has room
#: for, and how many more take the place of the signature's own lowest bits.
RING, BITS, LOW = 4, 60, 28
_LOW_BITS, _CHECK_BITS = (1 << LOW) - 1, (1 << BITS) - 1
#: More rows of one signature than this are compared piece by piece of their parity
#: bits.  At most seven bits differ between linked sets, so one of eight is equal.
MANY, PIECES = 256, 8
#: Sets that agree in a signature and a piece, too, are all tied if there are more:
#: the groups only grow, and no link is lost.  So are those of a signature that has
#: more rows than a task should hold.
CROWD, HELD = 2048, 1 << 20
#: Nodes in a block whose sets are compared, and in one whose sketches are.
BLOCK, SKETCH_BLOCK = 256, 1024
#: Bits of the longest sketch.  Sets too large for it are told apart less well.
WIDEST = 1 << 15
_SPREAD = 0x9E3779B97F4A7C15


@lru_cache(maxsize=100_000)
def bands_of(size: int, percent: int) -> tuple[tuple[int, int], ...]:
    """(band, differences allowed in it) of a set: its own size band, and the
    next one if a linked set may lie there."""
    low, band = 1, 0
    while True:
        following = low * 10_000 // (percent * percent) + 1
        if size < following:
            allowed = lambda top: 2 * (100 - percent) * top // (100 + percent)
            own = (band, allowed(following - 1))
            above = following * 10_000 // (percent * percent)
            return (own, (band + 1, allowed(above))) if size * 100 >= percent * following else (own,)
        low, band = following, band + 1


def signatures(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """PartEnum signatures of a sorted set of hashes, and for each the parity
    bits around it, below the number of bits that may differ."""
    signs, checks, _ = checked_signatures(shingles, percent)
    return signs, checks


def checked_signatures(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same with the parity bits that have no room in the check.

    Unrelated sets agree on halves that are empty in both.  There the next part
    is looked at too: it differs at most twice, so one of its thirds is equal."""
    signs, checks = [np.zeros(0, np.uint64)], [np.zeros((2, 0), np.int64)]
    low, high = shingles & np.uint64(0xFFFFFFFF), shingles >> np.uint64(32)
    for band, allowed in bands_of(len(shingles), percent):
        if not allowed:
            continue  # linked sets of this size are equal
        parts = allowed // 2 + 1
        sixth = ((low * np.uint64(6 * parts)) >> np.uint64(32)).astype(np.int64)
        held = np.bincount(sixth, minlength=6 * parts)
        sums = np.bincount(sixth, weights=high, minlength=6 * parts).astype(np.uint64)
        sums += np.bincount(sixth, weights=low, minlength=6 * parts).astype(np.uint64) * np.uint64(_SPREAD)
        halves = mix(sums.reshape(-1, 3).sum(axis=1)) + np.arange(2 * parts, dtype=np.uint64)
        halves = mix(halves + np.uint64(band << 32))

        bit = sixth // 6 * (BITS + LOW) + (high % np.uint64(BITS + LOW)).astype(np.int64)
        odd = (np.bincount(bit, minlength=parts * (BITS + LOW)) & 1).reshape(parts, -1)
        bits = np.stack([odd[:, :BITS] @ (1 << np.arange(BITS)), odd[:, BITS:] @ (1 << np.arange(LOW))])
        reach = min(RING, parts)
        around = np.bitwise_xor.reduce([np.roll(bits, -i, axis=1) for i in range(reach)])
        around[0] |= (reach * allowed // parts) << BITS

        empty = held.reshape(-1, 3).sum(axis=1) == 0
        if parts == 1:
            empty[:] = False
        full = np.flatnonzero(~empty)
        signs.append(halves[full])
        checks.append(around[:, full // 2])
        bare = np.flatnonzero(empty)
        thirds = np.roll(sums.reshape(parts, 3, 2).sum(axis=2), -1, axis=0)[bare // 2]
        signs.append(mix(mix(thirds + np.arange(1, 4, dtype=np.uint64)) + halves[bare, None]).ravel())
        checks.append(np.repeat(around[:, bare // 2], 3, axis=1))
        void = np.flatnonzero(empty.reshape(-1, 2).all(axis=1))
        signs.append(halves[2 * void])
        checks.append(around[:, void])
    return np.concatenate(signs), *np.concatenate(checks, axis=1)


def sketch(shingles: np.ndarray) -> bytes:
    """Parity bits of a set, at least two a shingle up to the widest sketch."""
    bits = min(WIDEST, max(64, 1 << (2 * len(shingles) - 1).bit_length()))
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool), bitorder="little").tobytes()


def _profiles(texts: DataFrame, words: int) -> DataFrame:
    """Per document its set size, ``node``, a hash of the whole set, and its sketch."""

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, words) for text in batch["text"]]
            nodes = pd.array([set_key(s) if len(s) else None for s in sets], dtype="Int64")
            sketches = [sketch(s) if len(s) else None for s in sets]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets], "node": nodes, "sketch": sketches})

    return texts.mapInPandas(profile, "doc_id long, n_shingles long, node long, sketch binary")


def _signed(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The signatures of every node, published once per batch that holds it.

    They are worked out from the texts again: they take more room than those."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen, signs, checks, nodes, size = set(), [], [], [], 0
            for place, text in enumerate(batch["text"], 1):
                shingles = shingle_set(text, words)
                node = set_key(shingles) if len(shingles) else None
                if node is not None and node not in seen:
                    seen.add(node)
                    found, check, more = checked_signatures(shingles, percent)
                    signs.append(found.astype(np.int64) & ~_LOW_BITS | more)
                    checks.append(check)
                    nodes.append(np.full(len(found), node))
                    size += len(found)
                if signs and (size > 500_000 or place == len(batch)):
                    yield pd.DataFrame({"signature": np.concatenate(signs), "check": np.concatenate(checks), "node": np.concatenate(nodes)})
                    signs, checks, nodes, size = [], [], [], 0

    return texts.mapInPandas(sign, "signature long, check long, node long")


def _roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest place that each of ``count`` places reaches over the edges."""
    root = np.arange(count)
    while True:
        least = np.minimum(root[left], root[right])
        lower = root.copy()
        np.minimum.at(lower, left, least)
        np.minimum.at(lower, right, least)
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def _near(sign: np.ndarray, check: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which pairs of rows differ in no more parity bits than linked sets may."""
    apart = np.bitwise_count((sign[left] ^ sign[right]) & _LOW_BITS) + np.bitwise_count((check[left] ^ check[right]) & _CHECK_BITS)
    return apart <= check[left] >> BITS


def _near_pairs(sign: np.ndarray, check: np.ndarray, rows: np.ndarray, run: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of near ``rows`` within each run; those of a run stand together."""
    at, step = np.arange(len(rows)), 1
    while len(at):
        at = at[at + step < len(rows)]
        at = at[run[at + step] == run[at]]
        left, right = rows[at], rows[at + step]
        near = _near(sign, check, left, right)
        yield left[near], right[near]
        step += 1


def _lengths(run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row where its run starts and how long that is."""
    start = np.flatnonzero(np.concatenate([[True], run[1:] != run[:-1]])) if len(run) else np.zeros(0, np.intp)
    length = np.diff(np.append(start, len(run)))
    return np.repeat(start, length), np.repeat(length, length)


def _tie_rows(sign: np.ndarray, check: np.ndarray, node: np.ndarray) -> pd.DataFrame:
    """Ties among rows sorted by signature and check, of which no signature goes
    on elsewhere."""
    count = len(sign)
    fresh = np.ones(count, dtype=bool)
    fresh[1:] = (sign[1:] != sign[:-1]) | (check[1:] != check[:-1])
    rows = np.flatnonzero(fresh)
    # Rows with equal bits are tied to the first of them, which stands for all.
    pairs = [(rows[np.cumsum(fresh) - 1], np.arange(count))]
    run = sign[rows] >> LOW
    many = _lengths(run)[1] > MANY
    pairs += _near_pairs(sign, check, rows[~many], run[~many])
    rows, run = rows[many], run[many]
    for piece in range(PIECES if len(rows) else 0):
        # Every eighth parity bit belongs to the piece.
        low, high = (sum(1 << b for b in range(piece, n, PIECES)) for n in (LOW, BITS))
        part = mix((sign[rows] & low).astype(np.uint64) + mix((check[rows] & high).astype(np.uint64)))
        order = np.lexsort((part, run))
        both = mix(part[order] + mix(run[order].astype(np.uint64)))
        start, length = _lengths(both)
        crowded = length > CROWD
        pairs.append((rows[order[start[crowded]]], rows[order[crowded]]))
        pairs += _near_pairs(sign, check, rows[order[~crowded]], both[~crowded])
    root = _roots(count, *map(np.concatenate, zip(*pairs)))
    ties = pd.DataFrame({"a": node, "b": node[root]})
    return ties[ties["a"] != ties["b"]].drop_duplicates()


def _tie(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Ties of a partition sorted by signature and check, which holds all rows of
    its signatures."""
    held, crowd = None, None
    for batch in batches:
        if crowd is not None:
            same = batch["signature"] >> LOW == crowd[0]
            yield pd.DataFrame({"a": batch["node"][same], "b": crowd[1]})
            batch = batch[~same]
        if not len(batch):
            continue
        held = batch if held is None else pd.concat([held, batch])
        crowd = None
        sign, check, node = (held[c].to_numpy() for c in ("signature", "check", "node"))
        last = int(np.searchsorted(sign, sign[-1] >> LOW << LOW))
        yield _tie_rows(sign[:last], check[:last], node[:last])
        held = held[last:]
        if len(held) > HELD:
            crowd, held = (sign[-1] >> LOW, node[last]), None
            yield pd.DataFrame({"a": node[last:], "b": crowd[1]})
    if held is not None:
        yield _tie_rows(*(held[c].to_numpy() for c in ("signature", "check", "node")))


def _compare(sets: list[np.ndarray], rows: int, percent: int) -> np.ndarray:
    """Which pairs link: a matrix of ``rows`` first sets by all sets."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = often > 1
    place = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((rows, len(sets)), dtype=np.float64)
    for left in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [left, left + 4096])
        part = np.zeros((len(sets), 4096), dtype=np.float32)
        part[owner[a:b], column[a:b] - left] = 1
        common += part[:rows] @ part.T
    union = sizes[:rows, None] + sizes[None, :] - common
    return 100 * common >= percent * union


def _reached(linked: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The smallest node that each node reaches over the first rows of a
    symmetric matrix of links."""
    count, rows = len(nodes), len(linked)
    order = np.argsort(nodes)
    root = np.empty(count, dtype=np.int64)
    root[order] = np.arange(count)
    while True:
        lower = root.copy()
        for i in np.flatnonzero(linked.any(axis=1)):
            around = np.flatnonzero(linked[i])
            least = min(lower[i], lower[around].min())
            lower[i] = least
            lower[around] = np.minimum(lower[around], least)
        if (lower == root).all():
            return nodes[order][root]
        root = lower


def _ties(percent: int):
    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        """Ties of one pair of blocks: each linked node to the smallest node it
        reaches here, with the number of documents it links to."""
        one, two = key[1], key[2]
        group = group.drop_duplicates("node").sort_values(["block", "node"])
        sets = [np.frombuffer(s, dtype=np.uint64) for s in group["shingles"]]
        block, nodes, copies = group["block"].to_numpy(), group["node"].to_numpy(), group["copies"].to_numpy()
        rows = int((block == one).sum())
        linked = _compare(sets, rows, percent)
        if one == two:
            np.fill_diagonal(linked, False)
            links = linked @ copies
        else:
            linked[:, :rows] = False
            links = np.concatenate([linked @ copies, copies[:rows] @ linked[:, rows:]])
        found = links > 0
        return pd.DataFrame({"node": nodes[found], "root": _reached(linked, nodes)[found], "links": links[found]})

    return compare


def may_link(sizes: np.ndarray, sketches: list[bytes], rows: int, percent: int) -> np.ndarray:
    """Which pairs may link by their sizes and sketches: a matrix of ``rows``
    first sets by all sets.  Of two sketches the longer one is folded."""
    near = np.zeros((rows, len(sizes)), dtype=bool)
    width = np.array([len(s) // 8 for s in sketches])
    for words in np.unique(width):
        wide = np.flatnonzero(width >= words)
        folded = np.stack([np.bitwise_xor.reduce(np.frombuffer(sketches[i], np.uint64).reshape(-1, words)) for i in wide])
        for place, i in enumerate(wide):
            # Pairs of two longer sketches have their turn at their own width.
            others = np.flatnonzero((width[wide] == words) | (width[i] == words))
            if i >= rows or not len(others):
                continue
            j = wide[others]
            fits = 100 * np.minimum(sizes[i], sizes[j]) >= percent * np.maximum(sizes[i], sizes[j])
            others, j = others[fits], j[fits]
            apart = np.bitwise_count(folded[place] ^ folded[others]).sum(axis=1, dtype=np.int64)
            near[i, j] = apart * (100 + percent) <= (sizes[i] + sizes[j]) * (100 - percent)
    return near


def _near_ties(percent: int):
    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        """Each node of a pair of blocks that may link here, tied to the smallest
        node it reaches."""
        group = group.sort_values(["block", "node"])
        nodes, rows = group["node"].to_numpy(), int((group["block"] == key[1]).sum())
        near = may_link(group["n_shingles"].to_numpy(), list(group["sketch"]), rows, percent)
        if key[1] != key[2]:
            near[:, :rows] = False
        root = _reached(near, nodes)
        return pd.DataFrame({"a": nodes, "b": root})[root != nodes]

    return compare


def _in_blocks(members: DataFrame, size: int) -> DataFrame:
    """``members`` with the ``block`` of their group they are in, in order of
    their numbers, and its ``last`` block."""
    placed = number_rows(members, [F.col("component"), F.col("node")], "place")
    begins = placed.groupBy("component").agg(F.min("place").alias("begin"), F.count(F.lit(1)).alias("members"))
    return (
        placed.join(begins, "component")
        .withColumn("block", F.floor((F.col("place") - F.col("begin")) / size).cast("int"))
        .withColumn("last", F.floor((F.col("members") - 1) / size).cast("int"))
        .drop("place", "begin", "members")
    )


def _block_pairs(members: DataFrame) -> DataFrame:
    """Every member once for each block of its group: blocks ``one`` and ``two``."""
    return (
        members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("last"))))
        .withColumn("one", F.least("block", "other"))
        .withColumn("two", F.greatest("block", "other"))
        .drop("other", "last")
    )


def _taken_apart(groups: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """``groups`` with those of more than a block split by sketches."""
    sizes = groups.groupBy("component").agg((F.count(F.lit(1)) > BLOCK).alias("large"))
    sized = materialize(groups.join(sizes, "component"))
    large = sized.filter("large").select("component", "node")
    sketches = profiles.filter("node IS NOT NULL").select("node", "n_shingles", "sketch").dropDuplicates(["node"]).join(large, "node")
    pairs = _block_pairs(_in_blocks(materialize(sketches), SKETCH_BLOCK))
    ties = pairs.groupBy("component", "one", "two").applyInPandas(_near_ties(percent), "a long, b long")
    return sized.filter("NOT large").select("node", "component").unionByName(connected_components(ties))


def near_duplicates(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` and ``n_links``.

    Two documents link when their sets of ``words``-word shingles have a
    Jaccard similarity of ``percent`` per cent or more; A-Z are folded and
    words are split at ASCII white space.  ``component_id`` is the smallest id
    that links lead to and ``n_links`` the number of documents linked directly.
    NULL and blank texts have no shingles and link with nothing.  Rows with a
    NULL id count as links but never name a component unless they are all it
    has.  An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    profiles = materialize(_profiles(texts, words))
    nodes = profiles.filter("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))

    # Candidate groups: nodes that are tied, directly or in a chain.
    signed = _signed(texts, words, percent).repartition(F.shiftright("signature", LOW)).sortWithinPartitions("signature", "check")
    ties = signed.mapInPandas(_tie, "a long, b long")
    groups = _taken_apart(connected_components(ties), profiles, percent)
    members = _in_blocks(groups.join(nodes, "node"), BLOCK)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, words) for text in batch["text"]]
            # Another text may stand under the same id.
            right = np.array([len(s) > 0 and set_key(s) == node for s, node in zip(sets, batch["node"])], dtype=bool)
            yield batch.drop(columns="text").assign(shingles=[s.tobytes() for s in sets])[right]

    schema = "component long, node long, copies long, block int, last int, shingles binary"
    # How many texts are wanted follows the data, so they are never broadcast.
    source = texts.join(members.hint("merge"), F.col("doc_id").eqNullSafe(F.col("first_id")))
    source = source.select("component", "node", "copies", "block", "last", "text")
    sets = source.mapInPandas(read, schema)
    ties = materialize(_block_pairs(sets).groupBy("component", "one", "two").applyInPandas(_ties(percent), "node long, root long, links long"))

    linked = connected_components(ties.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = linked.join(nodes, "node")
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    counts = ties.groupBy("node").agg(F.sum("links").alias("links"))
    found = named.join(names, "component").join(counts, "node").select("node", "component_id", "links")
    known = nodes.join(found, "node", "left").select(
        "node",
        F.coalesce("component_id", "first_id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    return profiles.select("doc_id", "n_shingles", "node").join(known, "node", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )
