"""Every text gets a score from a fitted model, whatever it holds."""

from washrank.llm.quality import score_quality


def test_texts_without_character_pairs_get_the_overall_share(spark):
    good = [(i, f"The crew washed pole {i} in the morning, and the report was filed at noon.") for i in range(30)]
    junk = [(i, f"$$$ {i} >>> CLICK!!! <<< %%% {i} ### WIN!!! ===") for i in range(30, 40)]
    odd = [(100, None), (101, ""), (102, "x"), (103, "The crew washed the pole, and the report was filed."), (104, ">>> WIN!!! <<< $$$ ###"), (None, None)]
    docs = spark.createDataFrame(good + junk + odd, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 30)) for i in range(40)], "doc_id long, quality int")
    got = {r["doc_id"]: (round(r["score"], 6), r["predicted"]) for r in score_quality(docs, labels).collect()}
    assert got[100] == got[101] == got[102] == got[None] == (0.75, 1)
    assert got[103][0] > 0.9 and got[104][0] < 0.1
