"""Toxicity scores from confirmed toxic examples and unlabelled text.

Negative examples are never needed. The classifier minimises the non-negative
positive-unlabelled risk: the risk of calling unlabelled text toxic, less the
part of it that the toxic share of unlabelled text explains, and never below
zero. Spark turns texts into word features and picks the training texts; a
small numpy model is fitted on a bounded sample of them, and every whole text
is then scored inside the tasks.

Features are whole words and the first letters of longer words, so inflected
and compound forms of an insult count too. Only features that are clearly more
frequent in toxic examples than in unlabelled text enter the model.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

_BUCKETS = 1 << 20
_STEMS = (4, 5, 6)
_KEPT_WORDS = 50_000
_words = re.compile(r"[^\W\d_]+").findall


def _word_features(word: str) -> list[int]:
    return [zlib.crc32(form.encode()) % _BUCKETS
            for form in (word, *(f"{word[:n]}-" for n in _STEMS if len(word) > n))]


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the selected features; a text's score is the logistic of their sum and the bias."""

    weights: dict[int, float]
    bias: float


def _features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """A text's distinct features, as the bytes of an int32 array."""
    for batch in batches:
        yield pa.array([np.unique(np.array(
            [f for word in set(_words((text.as_py() or "").lower())) for f in _word_features(word)], dtype=np.int32)).tobytes()
            for text in batch], type=pa.binary())


def _sample(docs: DataFrame, ids: DataFrame, most: int) -> list[np.ndarray]:
    """Features of the texts whose ids are in ``ids``; of more than ``most``, those with the lowest id hashes.

    Copies of a text count once.
    """
    chosen = ids.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)  # small enough to broadcast
    rows = (docs.join(F.broadcast(chosen), "doc_id", "left_semi")
            .select(F.arrow_udf(_features, BinaryType())("text").alias("found")).distinct().collect())
    return [np.frombuffer(r.found, dtype=np.int32) for r in sorted(rows)]


def _matrix(texts: list[np.ndarray], chosen: np.ndarray) -> np.ndarray:
    out = np.zeros((len(texts), len(chosen)), dtype=np.float32)
    for i, found in enumerate(texts):
        out[i] = np.isin(chosen, found, assume_unique=True)
    return out


def _select(toxic: list[np.ndarray], unlabelled: list[np.ndarray], most: int) -> np.ndarray:
    """Features at least twice as frequent in toxic texts, by far more than chance explains."""
    count = [np.bincount(np.concatenate(x), minlength=_BUCKETS) for x in (toxic, unlabelled)]
    n, m = len(toxic), len(unlabelled)
    p, u = count[0] / n, count[1] / m
    both = (count[0] + count[1]) / (n + m)
    z = (p - u) / np.sqrt(np.maximum(both * (1 - both), 1e-9) * (1 / n + 1 / m))
    good = np.flatnonzero((z > 4) & (p > 2 * u) & (count[0] >= 3))
    return np.sort(good[np.argsort(-z[good], kind="stable")[:most]])


def fit_risk(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 300,
             rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative positive-unlabelled logistic risk (Adam steps)."""
    w = np.zeros(toxic.shape[1] + 1)
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    one = lambda x: np.hstack([x, np.ones((len(x), 1), dtype=x.dtype)])
    pos, unl = one(toxic), one(unlabelled)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        sp, su = sigmoid(pos @ w), sigmoid(unl @ w)
        as_negative = np.mean(-np.log(1 - su + 1e-12)) - prior * np.mean(-np.log(1 - sp + 1e-12))
        grad_negative = unl.T @ su / len(unl) - prior * (pos.T @ sp) / len(pos)
        if as_negative >= 0:
            grad = grad_negative - prior * (pos.T @ (1 - sp)) / len(pos)
        else:  # the model explains more than all unlabelled text: step back
            grad = -grad_negative
        grad = grad + decay * np.append(w[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad * grad
        w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def train(docs: DataFrame, toxic: DataFrame, prior: float, most_toxic: int = 3_000,
          most_unlabelled: int = 10_000, most_features: int = 400) -> ToxicityModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``), of which ``toxic`` lists ids of confirmed toxic texts.

    The labels of all other documents are unknown. ``prior`` is the share of toxic texts in ``docs``. The sample sizes
    bound what the fit holds in memory, whatever the size of the corpus.
    Without any toxic example, or without features that set them apart, every
    text gets the prior as its score.
    """
    prior = min(max(prior, 1e-4), 0.5)
    pos = _sample(docs, toxic.select("doc_id"), most_toxic)
    unl = _sample(docs, docs.select("doc_id"), most_unlabelled)
    chosen = _select(pos, unl, most_features) if pos and unl else np.zeros(0, dtype=int)
    if not len(chosen):
        return ToxicityModel({}, float(np.log(prior / (1 - prior))))
    weights, bias = fit_risk(_matrix(pos, chosen), _matrix(unl, chosen), prior)
    return ToxicityModel(dict(zip(chosen.tolist(), weights.tolist())), bias)


def scorer(spark: SparkSession, model: ToxicityModel) -> Callable[[Column], Column]:
    """A column function from a text to its score, from 0 to 1; null counts as empty."""
    shared = spark.sparkContext.broadcast((model.weights, model.bias))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, bias = shared.value
        known: dict[str, frozenset] = {}
        nothing = frozenset()
        for batch in batches:
            out = np.empty(len(batch))
            for i, text in enumerate(batch):  # one text at a time becomes a Python string
                words = set(_words((text.as_py() or "").lower()))
                if len(known) > _KEPT_WORDS:
                    known.clear()
                for word in words.difference(known):
                    known[word] = frozenset(f for f in _word_features(word) if f in weights) or nothing
                found = nothing.union(*map(known.__getitem__, words))
                out[i] = bias + sum(weights[f] for f in sorted(found))
            yield pa.array(1 / (1 + np.exp(-np.clip(out, -500, 500))))
    return score
