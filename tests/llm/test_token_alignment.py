"""Aligned tokens against the tokenizers' own output, compared pair by pair."""

import hashlib
import os
import random
from collections import Counter

import pytest

from washrank.llm import token_alignment
from washrank.llm.token_alignment import align_tokens, rate_alignment
from washrank.llm.words import BYTE_LETTERS

DOCS = "doc_id long, text string, block string, links string"
ATOMS = ["the", "Hello", "naïve", "日本語", "😀🎉", "\n", "\n\n", "  ", "\t", "\r\n", ";\r\n", "\xa0", "123", "...", "don't", "<|endoftext|>",
         "</s>", "<0x0A>", "é", "\x00", "(){};", " \n", "x", "▁", "\x1c", "\x85", "aaaaaaaaaaaaaaaa", "ab,", "Yes.", "नमस्ते", "é"]


@pytest.fixture(scope="module")
def tokenizers():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    return first, SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def plain_alignment(text, tokenizers):
    """Groups and links of one text from whole encodings; None without tokens."""
    first, second = tokenizers
    if not text:
        return None
    byte_of = {letter: byte for byte, letter in BYTE_LETTERS.items()}
    ids = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    written = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in ids[0]], [
        bytes([int(second.id_to_piece(i)[1:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]
    ]
    if any(b"".join(side) != (" " + text).encode() for side in written):
        return None
    spans = []
    for side in written:
        at, spans_of = 0, []
        for token in side:
            spans_of.append((at, at := at + len(token)))
        spans.append(spans_of)
    groups, low = [], 0
    for cut in sorted({end for _, end in spans[0]} & {end for _, end in spans[1]}):
        inside = [[str(i) for i, (s, e) in zip(ids[k], spans[k]) if low <= s and e <= cut] for k in (0, 1)]
        groups.append("|".join(map(",".join, inside)))
        low = cut
    links = [(a, b) for a, (s, e) in zip(ids[0], spans[0]) for b, (t, f) in zip(ids[1], spans[1]) if s < f and t < e]
    return len(ids[0]), len(ids[1]), groups, links


def mixed_texts(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choice(ATOMS) + rng.choice(["", " "]) for _ in range(rng.randint(1, 25))) for _ in range(n)]


def test_alignment_equals_pairwise_comparison(spark, tokenizers, monkeypatch):
    texts = [None, "", *mixed_texts(5, 150), "word " * 300]
    rows = [(i, text, "x", None) for i, text in enumerate(texts)] + [(None, "the end", None, None), (3, texts[3], None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    expected = [plain_alignment(text, tokenizers) for _, text, _, _ in rows]
    counts = Counter(link for found in expected if found for link in set(found[3]))
    highest = Counter()
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    plain, rated = [], []
    for (doc_id, *_), found in zip(rows, expected):
        n_a, n_b, groups, links = found or (0, 0, [], [])
        joined = ";".join(groups)
        digest = hashlib.sha256(joined.encode()).hexdigest() if found else ""
        plain.append((doc_id, n_a, n_b, len(groups), len(links), joined))
        best = sum(counts[link] == highest[link[0]] for link in links)
        rated.append((doc_id, n_a, n_b, len(groups), len(links), digest, best, sum(counts[link] for link in links)))
    assert sum(found is None for found in expected) < 60
    assert sorted(map(tuple, align_tokens(docs).collect()), key=repr) == sorted(plain, key=repr)
    assert sorted(map(tuple, rate_alignment(docs.repartition(3)).collect()), key=repr) == sorted(rated, key=repr)
    assert rate_alignment(docs.limit(0)).count() == 0


def test_sections_and_parts_change_nothing(tokenizers, monkeypatch):
    """Long texts are aligned in sections; here even short ones are."""
    folder = os.environ["TOKENIZER_DIR"]
    units = token_alignment.load(*(os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")))
    texts = [" ".join(mixed_texts(seed, 4)) for seed in range(40)]
    whole = token_alignment.align_texts(texts, units)
    monkeypatch.setattr(token_alignment, "SECTION", 3)
    monkeypatch.setattr(token_alignment, "PART", 50)
    for one, other in zip(whole, token_alignment.align_texts(texts, units)):
        assert (one.n_a, one.n_b, one.n_groups, b"".join(one.groups)) == (other.n_a, other.n_b, other.n_groups, b"".join(other.groups))
        assert sorted(x for part in one.links for x in part) == sorted(x for part in other.links for x in part)
