"""Text quality by nearest-neighbour voting in a latent-semantic space.

A text is described by how often each pair of neighbouring characters occurs,
with letters, digits, blanks and each kind of punctuation told apart, and by
how many words repeat the one before; it works alike in every language.  The counts of a bounded
sample of labelled documents are weighted by rarity and reduced by a singular
value decomposition.  The reduced, labelled vectors are small and go to every
task, where whole batches of documents are compared with all of them by one
matrix product; the labels of the nearest ones vote, weighted by similarity.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from washrank.llm.characters import TERMS, pair_counts


@dataclass(frozen=True)
class Neighbours:
    """Labelled latent vectors: everything a task needs to score texts."""

    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    votes: int

    def project(self, counts: np.ndarray) -> np.ndarray:
        """Unit latent vectors of raw pair counts; zero for texts without pairs."""
        latent = _weighted(counts, self.rarity) @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of the nearest labels that are 1, weighted by similarity."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        similar = self.project(counts) @ self.vectors.T
        votes = min(self.votes, len(self.labels))
        nearest = np.argpartition(-similar, votes - 1, axis=1)[:, :votes]
        weight = np.maximum(np.take_along_axis(similar, nearest, axis=1), 0) ** 8
        total = weight.sum(axis=1)
        # A text that is like no labelled one, an empty text for instance, gets the overall share.
        share = np.where(total > 0, (weight * self.labels[nearest]).sum(axis=1) / np.where(total > 0, total, 1), self.labels.mean())
        return np.clip(share, 0.0, 1.0)


def _weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    share = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    return (share * rarity).astype(np.float32)


def fit_neighbours(counts: np.ndarray, labels: np.ndarray, dimensions: int = 48, votes: int = 15) -> Neighbours:
    """Weight, decompose and keep the labelled sample.

    Few of all pairs occur in it; only these are decomposed, and the others have
    no part in any axis."""
    known = (counts > 0).sum(axis=0)
    rarity = np.log((1 + len(counts)) / (1 + known)).astype(np.float32) + 1
    seen = np.flatnonzero(known)
    rows = _weighted(counts[:, seen], rarity[seen])
    _, vectors = np.linalg.eigh((rows.T @ rows).astype(np.float64))
    axes = np.zeros((counts.shape[1], min(dimensions, len(seen))), np.float32)
    axes[seen] = vectors[:, ::-1][:, :dimensions]
    part = Neighbours(rarity[seen], axes[seen], np.zeros((0, axes.shape[1]), np.float32), labels, votes)
    return Neighbours(rarity, axes, part.project(counts[:, seen]), labels.astype(np.float32), votes)


def labelled_counts(docs: DataFrame, labels: DataFrame, sample: int) -> tuple[np.ndarray, np.ndarray]:
    """Pair counts and labels of at most ``sample`` labelled documents, chosen
    by a hash of their id, so the same ones on every run."""
    chosen = labels.filter("label IS NOT NULL AND doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                rows = [row.astype("<f4").tobytes() for row in pair_counts(batch["text"])]
                yield pd.DataFrame({"doc_id": batch["doc_id"], "counts": rows, "label": batch["label"]})

    texts = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
    rows = texts.mapInPandas(count, "doc_id long, counts binary, label int").toPandas().sort_values("doc_id")
    counts = np.frombuffer(b"".join(rows["counts"]), dtype="<f4").reshape(-1, TERMS)
    return counts, rows["label"].to_numpy(dtype=np.float32)


def quality_score(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", sample: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> Column:
    """Fit the model and return a column expression over ``docs``: the score of
    each whole text, 0 to 1, higher when label 1 is likelier.

    ``labels`` gives ``doc_id`` and a 0/1 label; the model is fitted on at most
    ``sample`` of its rows.  NULL texts count as empty.  A text without any
    character pair gets the share of label 1 in the sample, and every text 0.5
    when no label is usable.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    model = fit_neighbours(*labelled_counts(docs.select(F.col(id_col).alias("doc_id"), text.alias("text")), known, sample))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in columns:
            parts = [shared.value.score(pair_counts(batch[i : i + 512])) for i in range(0, len(batch), 512)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return F.pandas_udf(score, "double")(text)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, id_col: str = "doc_id", **fit) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``score`` (see
    :func:`quality_score`, which takes the further arguments) and
    ``predicted`` (1 from ``threshold`` on).  An empty table stays empty."""
    score = quality_score(docs, labels, id_col=id_col, **fit)
    scored = docs.select(F.col(id_col).alias("doc_id"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
