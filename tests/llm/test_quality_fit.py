import tracemalloc

import numpy as np

from washrank.llm.characters import pair_counts
from washrank.llm.quality import fit_neighbours


def test_fit_takes_room_for_the_pairs_that_occur():
    counts = pair_counts(["one text and another", "MORE 12 text", "last, with marks!"] * 20)
    tracemalloc.start()
    model = fit_neighbours(counts, np.array([0, 1, 1] * 20, dtype=np.float32))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 10_000_000
    assert np.allclose(model.score(counts[:3]), [0, 1, 1], atol=1e-3)
    assert not model.axes[~counts.any(axis=0)].any()


def test_fit_without_any_pair_gives_the_overall_share():
    model = fit_neighbours(pair_counts(["", "", "", ""]), np.array([0, 1, 1, 1], dtype=np.float32))
    assert model.score(pair_counts(["", "some text"])).tolist() == [0.75, 0.75]
