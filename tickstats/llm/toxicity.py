"""Toxicity of texts, read through their disguises.

Texts are restored first (``noisy_text``), then scored by the words that mark
toxic documents.  A word counts by the clearest of its first letters (four to
seven), which also covers its inflections and compounds.  The weights of words come from one half of the learning rows and
are calibrated on the other, and the other way round, so chance hits of the
learning rows do not look like evidence.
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
from tickstats.llm.noisy_text import Restorer, character_model
from tickstats.llm.storage import read_collection, saved

LEARNING_ROWS = 30_000
LEXICON_WORDS = 5_000
STEMS = range(4, 8)
LEAST_EVIDENCE = 16.0  # log-likelihood ratio of a stem's document counts
EXPECTED = np.array([-5.0, 1.0, 0.0, 1.0])  # weights of the features before any example


class ToxicityModel(NamedTuple):
    characters: np.ndarray
    lexicon: dict[str, float]
    weights: np.ndarray


def _stems(word: str) -> set[str]:
    return {word[:n] for n in STEMS}


def _restored(batches: Iterator[pa.RecordBatch], characters: np.ndarray) -> Iterator[pa.RecordBatch]:
    restorer = Restorer(characters)
    for batch in batches:
        words = [sorted(restorer.words(t.as_py())) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), batch.column("half"), pa.array(words, pa.list_(pa.string()))], names=["label", "half", "words"]
        )


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each stem by label and half, summed up for a batch before they are shuffled."""
    for batch in batches:
        counts: dict[str, list[int]] = {}
        for words, label, half in zip(*(batch.column(c).to_pylist() for c in ("words", "label", "half"))):
            for stem in set().union(*map(_stems, words)):
                counts.setdefault(stem, [0] * 4)[2 * label + half] += 1
        columns = zip(*counts.values()) if counts else [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.string()), *[pa.array(c, pa.int64()) for c in columns]], names=["stem", "n00", "n01", "n10", "n11"]
        )


def _lexicon(found: DataFrame, rows: dict[int, int]) -> dict[str, float]:
    """Log odds of the stems that clearly mark toxic documents, from their document counts."""
    t, c = rows.get(1, 0), rows.get(0, 0)
    toxic, clean = F.col("toxic") + 0.5, F.col("clean") + 0.5
    odds = F.log(toxic / (t + 1)) - F.log(clean / (c + 1))
    expected = (F.col("toxic") + F.col("clean")) / max(t + c, 1)
    part = lambda n, whole: F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / (expected * max(whole, 1)))).otherwise(0.0)
    clear = found.select("stem", odds.alias("odds"), (2 * (part("toxic", t) + part("clean", c))).alias("evidence"))
    best = clear.where((F.col("odds") > 1) & (F.col("evidence") > LEAST_EVIDENCE)).orderBy(F.desc("evidence"), "stem").limit(LEXICON_WORDS).collect()
    return {r["stem"]: r["odds"] for r in best}


class _Weights:
    """The weights of words under a lexicon of stems."""

    def __init__(self, lexicon: dict[str, float]) -> None:
        self.lexicon = lexicon
        self.starts = {s[: STEMS[0]] for s in lexicon}

    def of(self, words: set[str] | list[str]) -> list[float]:
        """The weights above zero of ``words``."""
        start, starts = STEMS[0], self.starts
        return [w for x in words if x[:start] in starts and (w := max(self.lexicon.get(s, 0.0) for s in _stems(x)))]


def _features(words: set[str] | list[str], weights: _Weights) -> list[float]:
    found = weights.of(words)
    return [1.0, max(found, default=0.0), float(np.log1p(sum(found))), float(np.log1p(100 * sum(found) / max(len(words), 1)))]


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, held near ``EXPECTED`` while examples are few."""
    w = EXPECTED.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w)), x.T @ (y - p) - (w - EXPECTED))
    return w


def learn_toxicity(docs: DataFrame, labels: DataFrame, rows: int = LEARNING_ROWS) -> ToxicityModel:
    """Learn from at most ``rows`` labelled documents, chosen by a hash of their ids.

    The character model counts all of ``docs``.  Without toxic examples every
    score is near the prior.
    """
    characters = character_model(docs)
    sample = learning_labels(labels, "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = sample.withColumn("half", (F.xxhash64("doc_id", F.lit(1)) % 2 == 0).cast("int"))
    examples = saved(
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("label", "half", "text")
        .mapInArrow(partial(_restored, characters=characters), "label int, half int, words array<string>"),
        "toxicity-examples",
    )
    n = {(r["label"], r["half"]): r["count"] for r in examples.groupBy("label", "half").count().collect()}
    counted = examples.mapInArrow(_count_stems, "stem string, n00 long, n01 long, n10 long, n11 long")
    counted = counted.groupBy("stem").agg(*[F.sum(c).alias(c) for c in counted.columns[1:]])
    stems = saved(counted.where("n10 + n11 > 1"), "toxicity-stems")
    by_half = [
        _lexicon(stems.select("stem", F.col(f"n1{h}").alias("toxic"), F.col(f"n0{h}").alias("clean")), {y: n.get((y, h), 0) for y in (0, 1)})
        for h in (0, 1)
    ]
    whole = _lexicon(
        stems.select("stem", (F.col("n10") + F.col("n11")).alias("toxic"), (F.col("n00") + F.col("n01")).alias("clean")),
        {y: n.get((y, 0), 0) + n.get((y, 1), 0) for y in (0, 1)},
    )
    tried = examples.mapInArrow(partial(_examples, by_half=by_half), "label int, features array<double>").toArrow()
    x = np.array(tried.column("features").to_pylist(), dtype=float).reshape(-1, 4)
    return ToxicityModel(characters, whole, _fit(x, tried.column("label").to_numpy()))


def _examples(batches: Iterator[pa.RecordBatch], by_half: list[dict[str, float]]) -> Iterator[pa.RecordBatch]:
    weights = [_Weights(lexicon) for lexicon in by_half]
    for batch in batches:
        rows = [_features(words, weights[1 - half]) for words, half in zip(batch.column("words").to_pylist(), batch.column("half").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.list_(pa.float64()))], names=["label", "features"])


def _score(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    restorer, weights = Restorer(model.characters), _Weights(model.lexicon)
    for batch in batches:
        x = np.array([_features(restorer.words(t.as_py()), weights) for t in batch.column("text")])
        score = 1 / (1 + np.exp(-np.clip(x.reshape(-1, 4) @ model.weights, -30, 30)))
        names = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(score)], names=[*names, "score"])


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, more: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document; a higher score is more toxic.

    Empty and NULL texts hold no evidence and score as clean.  ``more`` names
    columns of whole numbers to keep after ``doc_id``.
    """
    model = learn_toxicity(docs, labels)
    schema = "".join(f"{c} long, " for c in ("doc_id", *more)) + "score double"
    scored = docs.select("doc_id", *more, "text").mapInArrow(partial(_score, model=model), schema)
    return scored.select("doc_id", *more, held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def _clean(batches: Iterator[pa.RecordBatch], model: ToxicityModel, threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (scored,) = _score(iter([batch.select(["text"])]), model)
        yield batch.filter(pa.array(scored.column("score").to_numpy() < threshold))


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score below ``threshold``; empty and NULL texts stay."""
    return docs.mapInArrow(partial(_clean, model=model, threshold=threshold), docs.schema)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document with a model learned from the labelled ones."""
    return score_toxicity(read_collection(spark, data_dir, "documents"), read_collection(spark, data_dir, "labels"))
