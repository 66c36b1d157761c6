"""Repeated lines and periodic runs against plain, slow versions of both."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from washrank.llm import queries
from washrank.llm.lines import drop_repeated_lines
from washrank.llm.periodic import _runs_of, find_periodic_runs

DOCS = "doc_id long, text string, key string"


def test_lines_stay_in_their_first_document_only(spark):
    rows = [
        (3, "A shared  line\n\nonly here, once\na SHARED  line\t", "x"),
        (1, " a shared  line \nshort\nalso in one place", "x"),
        (2, "short\nA shared  line\nÀ LA CARTE, Señor\nà la carte, señor", None),
        (4, "à LA carte, SEÑOR", None),
        (5, None, None),
        (6, "", None),
        (7, "\n\n", None),
        (None, "a shared  line\nnobody else has this", None),
    ]
    found = drop_repeated_lines(spark.createDataFrame(rows, DOCS))
    got = {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"]) for r in found.collect()}
    assert got == {
        1: (3, 0, " a shared  line \nshort\nalso in one place"),
        2: (4, 1, "short\nÀ LA CARTE, Señor\nà la carte, señor"),
        3: (4, 2, "\nonly here, once"),
        # Only A-Z is folded, so the accented capital makes another line.
        4: (1, 0, "à LA carte, SEÑOR"),
        5: (1, 0, ""),
        6: (1, 0, ""),
        7: (3, 0, "\n\n"),
        None: (2, 1, "nobody else has this"),
    }


def test_lines_of_repeated_rows_and_empty_tables(spark):
    rows = [(1, "the very same line\nb", "x"), (1, "the very same line\nb", "y"), (2, "c\nthe very same line", "z")]
    got = [tuple(r) for r in drop_repeated_lines(spark.createDataFrame(rows, DOCS)).orderBy("doc_id").collect()]
    assert got == [(1, 2, 0, "the very same line\nb"), (1, 2, 0, "the very same line\nb"), (2, 2, 1, "c")]
    assert drop_repeated_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_frequent_and_rare_lines_are_dropped_alike(spark):
    """One line on every document, and many that two documents share."""
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"),
        F.concat(F.lit("on every document\nshared by two: "), (F.col("id") / 2).cast("long").cast("string")).alias("text"),
    )
    got = drop_repeated_lines(docs).agg(F.sum("n_dropped"), F.count_if(F.col("text") == "")).first()
    assert tuple(got) == (2999 + 1500, 1500)


def plain_runs(words, least=24, powers=3):
    """Every maximal run, by comparing the words at every distance."""
    runs = {}
    for period in range(1, len(words) // powers + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop > start and stop + period - start >= max(least, powers * period):
                runs.setdefault((start, stop + period), period)
            start = stop + 1
    return sorted((start, end - start, period) for (start, end), period in runs.items())


def repeating_words(rng):
    """Made-up words with powers of short and long roots, some of them nearly
    periodic themselves."""
    words = []
    letters = rng.choice([1, 2, 3, 50])
    for _ in range(rng.randint(0, 5)):
        root = [rng.randrange(letters) for _ in range(rng.choice([1, 2, 5, 7, 8, 12, 13, 16, 17, 23, 24, 31, 32, 48, 63, 65, 100]))]
        if rng.random() < 0.5:
            root = root[: max(1, len(root) // 8)] * rng.randint(2, 9) + [99]
        words += [root[i % len(root)] for i in range(rng.randint(0, 5 * len(root)))]
        words += [rng.randrange(letters) for _ in range(rng.choice([0, 0, 1, 7]))]
    return [str(word).encode() for word in words]


def test_periodic_runs_equal_direct_comparison():
    rng = random.Random(11)
    found = 0
    for _ in range(300):
        texts = [repeating_words(rng) for _ in range(rng.randint(1, 4))]
        for words, runs in zip(texts, _runs_of(texts, 24, 3)):
            assert runs == plain_runs(words)
            found += len(runs)
    assert found > 500


def test_periodic_runs_of_odd_texts(spark):
    chorus = "la la land " * 9
    rows = [(1, f"intro {chorus}end", "x"), (1, f"intro {chorus}end", "y"), (None, "a " * 30, None), (2, None, None), (3, " \n", None), (4, "a a a", None)]
    found = find_periodic_runs(spark.createDataFrame(rows, DOCS)).collect()
    got = sorted(((r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in found), key=repr)
    once = (1, [(1, 27, 3)], "intro la la land end")
    assert got == sorted([once, once, (None, [(0, 30, 1)], "a"), (2, [], ""), (3, [], ""), (4, [], "a a a")], key=repr)
    assert find_periodic_runs(spark.createDataFrame([], DOCS)).count() == 0


def test_run_digests_take_the_run_with_most_periods(spark):
    text = "x y z " * 10 + "- " + "p q r " * 10 + "- " + " ".join(map(str, range(9))) + " " + " ".join(map(str, range(9))) + " " + " ".join(map(str, range(9)))
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = plain_runs([w.encode() for w in words])
    assert len(runs) == 3
    row = queries.periodic_run_digests(spark.createDataFrame([(1, text, None), (2, "no run", None)], DOCS)).orderBy("doc_id").collect()
    listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
    assert tuple(row[0])[:7] == (1, 3, 0, 30, 3, 10_000, hashlib.sha256(listed.encode()).hexdigest())
    assert tuple(row[1]) == (2, 0, None, None, None, None, hashlib.sha256(b"").hexdigest(), hashlib.sha256(b"no run").hexdigest())


@pytest.mark.parametrize("length", [1 << 17, 200_001])
def test_periodic_runs_of_a_very_long_text(length):
    words = [b"%d" % (i % 1009) for i in range(length)]
    assert _runs_of([words], 24, 3) == [[(0, length, 1009)]]
