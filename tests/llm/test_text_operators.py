import os
import random
import re
import zlib
from array import array
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from washrank.llm import jaccard
from washrank.llm.exact_dedup import duplicate_groups
from washrank.llm.jaccard import BITS, near_duplicates, signatures
from washrank.llm.packing import pack_documents, plan_sequences
from washrank.llm.pieces import Vocabulary, decode_documents, encode_documents
from washrank.llm.quality import score_quality
from washrank.llm.sharding import assign_shards, permute
from washrank.llm.token_counts import count_tokens

SCHEMA = "doc_id long, text string, digest string, kept string"


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, blanks, odd characters, long ones."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(1, 9))) for _ in range(400)]
    out = [None, "", " ", "one", "One  two", "one two", "don't. İstanbul, ﬁ ½ ☃☃ 日本語", "a <|endoftext|> b", "x" * 3000 + " y", "\t\n a\x1cb  "]
    for _ in range(12):
        base = [rng.choice(words) + rng.choice(["", "", ".", ","]) for _ in range(rng.randint(12, 300))]
        for edits in (0, 0, 1, 2, 5, 20):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy))
    out.append(" ".join(rng.choice(words) for _ in range(20_000)))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_groups(docs, texts, empty):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    want = {i: (g[0], len(g), i == g[0]) for g in groups.values() for i in g}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in duplicate_groups(docs, salts=3).collect()}
    assert got == want
    assert duplicate_groups(empty).count() == 0


@pytest.mark.parametrize("words, percent, block", [(3, 90, 256), (5, 80, 2)])
def test_near_duplicates_equal_brute_force(docs, texts, words, percent, block, monkeypatch):
    """Also with blocks so small that every group is first taken apart by sketches."""
    monkeypatch.setattr(jaccard, "BLOCK", block)
    monkeypatch.setattr(jaccard, "SKETCH_BLOCK", 4 * block)
    sets, links = [], defaultdict(set)
    for t in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        k = min(words, len(found))
        sets.append({tuple(found[i : i + k]) for i in range(len(found) - k + 1)} if found else set())
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                links[i].add(j)
                links[j].add(i)

    def smallest(i):
        seen, todo = {i}, [i]
        while todo:
            fresh = links[todo.pop()] - seen
            seen |= fresh
            todo += fresh
        return min(seen)

    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in near_duplicates(docs, words, percent).collect()}
    assert got == {i: (len(s), smallest(i), len(links[i])) for i, s in enumerate(sets)}


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_linked_sets_share_a_signature_that_passes(percent):
    rng = np.random.default_rng(percent)
    for size in [*range(1, 60), 150, 700, 3000] * 8:
        one = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
        differing = 2 * size * (100 - percent) // (100 + percent)
        gone = rng.integers(0, differing + 1)
        other = np.union1d(rng.permutation(one)[gone:], rng.integers(0, 2**64, differing - gone, dtype=np.uint64))
        common = len(np.intersect1d(one, other))
        if 100 * common < percent * (len(one) + len(other) - common) or gone == differing == 0:
            continue
        (a, x), (b, y) = signatures(one, percent), signatures(other, percent)
        _, i, j = np.intersect1d(a, b, return_indices=True)
        assert (np.bitwise_count((x[i] ^ y[j]) & ((1 << BITS) - 1)) <= x[i] >> BITS).any()


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_sketches_keep_linked_sets_and_tell_others_apart(percent):
    rng = np.random.default_rng(percent)
    sets = []
    for size in [1, 2, 5, 31, 32, 33, 60, 130, 500, 1020, 1030, 20_000]:
        base = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
        for cut in (0, size * (100 - percent) // 200, size * (100 - percent) // 100):
            sets.append(base[cut:])
    sizes = np.array([len(s) for s in sets])
    near = jaccard.may_link(sizes, [jaccard.sketch(s) for s in sets], len(sets), percent)
    common = np.array([[len(np.intersect1d(a, b)) for b in sets] for a in sets])
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    assert near[linked].all()
    large = np.minimum(sizes[:, None], sizes) > 100
    assert not near[large & (common == 0)].any()


@pytest.mark.parametrize("rows", [4, 100])
def test_crowded_signatures_tie_all_their_nodes(rows, monkeypatch):
    """Whatever the batches, all signatures go by their checks, crowded ones too."""
    monkeypatch.setattr(jaccard, "CROWD", 10)
    far = (1 << BITS) - 1
    table = pd.DataFrame({"signature": [1] * 3 + [2] * 30 + [3] * 2, "check": [0, 0, far] + [0, far] * 15 + [0, far]})
    table["node"] = range(len(table))
    ties = pd.concat(jaccard._tie(table[i : i + rows] for i in range(0, len(table), rows)))
    groups = {n: {n} for n in table["node"]}
    for a, b in ties[["a", "b"]].itertuples(index=False):
        joined = groups[a] | groups[b]
        groups.update(dict.fromkeys(joined, joined))
    assert {frozenset(g) for g in groups.values()} == {frozenset(g) for g in ([0, 1], [2], range(3, 33, 2), range(4, 33, 2), [33], [34])}


@pytest.mark.parametrize("many", [5, 1000])
def test_signatures_of_many_rows_tie_only_near_ones(many, monkeypatch):
    """Chains of up to seven differing bits are found, also piece by piece."""
    monkeypatch.setattr(jaccard, "MANY", many)
    rng = np.random.default_rng(many)
    low, check = rng.integers(0, 1 << jaccard.LOW, 400), rng.integers(0, 1 << BITS, 400)
    for i in range(100, 400):
        # Each is some bits away from one before.
        low[i], check[i] = low[i - 100], check[i - 100]
        for bit in rng.permutation(BITS + jaccard.LOW)[: rng.integers(0, 10)]:
            if bit < BITS:
                check[i] ^= 1 << bit
            else:
                low[i] ^= 1 << (bit - BITS)
    table = pd.DataFrame({"signature": (5 << jaccard.LOW) + low, "check": check + (7 << BITS), "node": range(400)})
    apart = np.bitwise_count(low[:, None] ^ low) + np.bitwise_count(check[:, None] ^ check)
    want = jaccard._roots(400, *np.nonzero(apart <= 7))
    ties = pd.concat(jaccard._tie(iter([table.sort_values(["signature", "check"])])))
    found = jaccard._roots(400, ties["a"].to_numpy(), ties["b"].to_numpy())
    assert found.tolist() == want.tolist() and 100 < len(set(want)) < 400


def test_near_duplicates_of_nothing(empty):
    assert near_duplicates(empty).count() == 0


def test_token_counts_equal_the_library(docs, texts, empty):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    want = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert {r.doc_id: r.n_tokens for r in count_tokens(docs).collect()} == want
    assert {r.doc_id: r.n_tokens for r in count_tokens(docs, chunk=500, overlap=8).collect()} == want
    assert count_tokens(empty).count() == 0


def test_packing_places_every_token_once(docs, texts, empty):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    rows = pack_documents(docs, capacity=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        part = array("I", ids[r.doc_id][r.start : r.start + r.length])
        assert len(part) == r.length and zlib.crc32(part.tobytes()) == r.ids_crc32
        pieces[r.doc_id].append((r.piece, r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {i: sum(p[2] for p in v) for i, v in pieces.items()} == {i: len(v) for i, v in ids.items()}
    assert all(p[1] == 256 * p[0] for v in pieces.values() for p in v)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= 1.02 * sum(map(len, ids.values())) / 256 + 1
    assert pack_documents(empty).count() == 0


def test_packing_program_covers_every_length():
    lengths = np.arange(401, 1100)
    counts = np.random.default_rng(2).integers(1, 2000, len(lengths))
    plan = plan_sequences(lengths, counts, 2048)
    assert sum(int(sizes @ taken) * copies for sizes, taken, copies in plan) == lengths @ counts
    assert sum(copies for *_, copies in plan) <= 1.01 * (lengths @ counts) / 2048


def test_pieces_equal_the_library_and_decode(docs, texts, empty):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    decoded = decode_documents(encode_documents(docs, giant=300, chunk=120)).collect()
    assert {r.doc_id: list(array("I", r.ids)) for r in decoded} == {i: library.encode(t or "") for i, t in enumerate(texts)}
    assert all(r.decoded == r.text for r in decoded)
    assert encode_documents(empty).count() == 0


def test_shards_are_even_and_computable(docs, texts, empty):
    assert sorted(permute(range(1000), 1000, seed=3)) == list(range(1000))
    rows = assign_shards(docs, shards=7).collect()
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r.slot)
        spot = int(permute([r.row_number], len(texts))[0])
        assert (r.shard, r.slot) == (spot % 7, spot // 7)
    assert sorted(r.row_number for r in rows) == list(range(len(texts)))
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert assign_shards(empty, shards=7).count() == 0


def test_quality_on_held_out_documents(spark, sf01, docs):
    table = lambda name: spark.read.parquet(f"{sf01}/{name}.parquet")
    unseen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = score_quality(table("documents"), table("labels").filter(~unseen))
    right = scored.join(table("labels").filter(unseen), "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
    assert right.first()[0] > 0.97
    without = score_quality(docs, table("labels").limit(0)).collect()
    assert {r.score for r in without} == {0.5}


def test_encoder_remembers_a_limited_number_of_words():
    words = Vocabulary(vocabulary("piece_bpe_32k.model"))
    for number in range(100_000):
        words.encode(f"▁{number}")
    assert len(words) <= 60_000
