"""Quality classifier: regularised quadratic discriminant over document statistics.

Each class is a normal distribution of transformed statistics.  Its covariance is
shrunk towards that of both classes together and then towards a multiple of the
identity, so small classes stay stable.  A score is the difference of the log
densities, from Mahalanobis distances through Cholesky factors computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.llm.labels import held_out, learning_labels
from tickstats.llm.storage import read_collection, saved

TO_POOLED = 0.3
TO_IDENTITY = 0.05
_DIGITS, _UPPER = b"0123456789", bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123)) + bytes(range(128, 256))


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of a whole text; shares grow like logarithms, so rare symbols still count."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    n, size = len(words), max(len(raw), 1)
    lines = [x for x in raw.split(b"\n") if x.strip()]
    share = lambda part, whole: float(np.log1p(100 * part / max(whole, 1)))
    count = lambda chars: size - len(raw.translate(None, chars)) if raw else 0
    letters = count(_LETTERS)
    return [
        float(np.log1p(n)),
        share(count(b"#*$%&<>"), size),
        share(raw.count(b"|"), n),
        share(raw.count(b"!"), n),
        share(count(_UPPER), letters),
        share(count(_DIGITS), size),
        share(size - letters, size),
        float(np.log1p(letters / max(n, 1))),
        share(len(set(words)), n),
        share(sum(a == b for a, b in zip(words, words[1:])), n),
        share(len(lines) - len(set(lines)), len(lines)),
    ]


SIZE = len(statistics(""))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [statistics(t.as_py()) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))], names=["doc_id", "stats"])


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count, sums and sums of products of each class in one task."""
    total = np.zeros((2, SIZE + 1, SIZE + 1))
    for batch in batches:
        if batch.num_rows:
            x = np.column_stack([np.ones(batch.num_rows), np.array(batch.column("stats").to_pylist())])
            y = batch.column("label").to_numpy()
            for c in (0, 1):
                total[c] += x[y == c].T @ x[y == c]
    flat = total.ravel()
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], names=["place", "value"])


class Discriminant(NamedTuple):
    means: np.ndarray
    factors: np.ndarray  # inverse Cholesky factors
    offsets: np.ndarray  # log prior less half the log determinant

    def score(self, x: np.ndarray) -> np.ndarray:
        if not len(self.means):
            return np.full(len(x), self.offsets[0])
        density = [o - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1) for m, f, o in zip(self.means, self.factors, self.offsets)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit_discriminant(examples: DataFrame) -> Discriminant:
    """Fit on all ``examples`` (``stats``, ``label``); only one small table of moments reaches the driver.

    With fewer than two rows of a class the score is the share of label 1 (0.5 without rows).
    """
    sums = examples.select("stats", "label").mapInArrow(_moments, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    total = np.zeros(2 * (SIZE + 1) ** 2)
    for row in sums.collect():
        total[row["place"]] = row["value"]
    total = total.reshape(2, SIZE + 1, SIZE + 1)
    n = total[:, 0, 0]
    if n.min() < 2:
        return Discriminant(np.empty((0, SIZE)), np.empty(0), np.array([n[1] / n.sum() if n.sum() else 0.5]))
    means = total[:, 0, 1:] / n[:, None]
    scatter = total[:, 1:, 1:] - n[:, None, None] * means[:, :, None] * means[:, None, :]
    pooled = scatter.sum(axis=0) / n.sum()
    factors, offsets = [], []
    for c in (0, 1):
        cov = (1 - TO_POOLED) * scatter[c] / n[c] + TO_POOLED * pooled
        cov = (1 - TO_IDENTITY) * cov + (TO_IDENTITY * np.trace(cov) / SIZE + 1e-6) * np.eye(SIZE)
        low = np.linalg.cholesky(cov)
        factors.append(np.linalg.inv(low))
        offsets.append(np.log(n[c] / n.sum()) - np.log(np.diag(low)).sum())
    return Discriminant(means, np.array(factors), np.array(offsets))


def _score(batches: Iterator[pa.RecordBatch], model: Discriminant) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = np.array(batch.column("stats").to_pylist(), dtype=float).reshape(-1, SIZE)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(x))], names=["doc_id", "score"])


def classify_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document; a higher score means better quality.

    Empty and NULL texts are scored by their statistics like any other text.
    """
    stats = saved(docs.select("doc_id", "text").mapInArrow(_measure, "doc_id long, stats array<double>"), "text-statistics")
    model = fit_discriminant(stats.join(learning_labels(labels, "quality"), "doc_id"))
    scored = stats.mapInArrow(partial(_score, model=model), "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document with a model learned from the labelled ones."""
    return classify_quality(read_collection(spark, data_dir, "documents"), read_collection(spark, data_dir, "labels"))
