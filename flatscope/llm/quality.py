"""Quality rules and robust multivariate outliers of text statistics.

Two plain rules reject texts that are very short or mostly repeat themselves.
The others are compared with texts of the same language and source: four
transformed statistics form a vector, and a minimum-covariance-determinant
estimate describes the dense core of each group. A text far from that core by
Mahalanobis distance is rejected.

The estimate takes concentration steps over all texts. Each step measures all
distances, keeps the nearest share of each group, and takes the mean and the
covariance of those. Everything per group is a partially aggregated sum or
quantile sketch, and the few values that describe a group are broadcast to its
texts, so a group with most of the texts is as easy as a small one.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatscope.llm.common import WORD, stored
from flatscope.operators.lookups import sized_broadcast

SYMBOLS = "#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS = 50
MOST_REPEATED = 0.5
# The least standard deviation of each vector component. Most groups have none in the last three.
SPREAD = (0.03, 0.05, 0.1, 0.1)
_words = re.compile(WORD).findall
_DIM = len(SPREAD)
_PAIRS = [(i, j) for i in range(_DIM) for j in range(i, _DIM)]


def repeated_words(words: list[str]) -> int:
    """Words inside three-word windows that occur twice or more in the text."""
    if len(words) < 4:
        return 0
    ids = pd.factorize(np.array(words, dtype=object))[0].astype(np.int64)
    pairs = pd.factorize(ids[:-2] * len(words) + ids[1:-1])[0].astype(np.int64)
    _, window, count = np.unique(pairs * len(words) + ids[2:], return_inverse=True, return_counts=True)
    start = np.flatnonzero(count[window] > 1)
    covered = np.zeros(len(words), dtype=bool)
    covered[start] = covered[start + 1] = covered[start + 2] = True
    return int(covered.sum())


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The values of STATISTICS for one text; null has no words."""
    text = text or ""
    words = _words(text)
    lines = [line for line in text.split("\n") if _words(line)] if "\n" in text else []
    return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def _statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        columns = np.array([text_statistics(t) for t in batch.to_pylist()], dtype=np.int64).reshape(-1, len(STATISTICS))
        yield pa.StructArray.from_arrays([pa.array(c) for c in columns.T], names=list(STATISTICS))


def chi_square_tail(x: float, dim: int) -> float:
    """The chance that a chi-square value of an even dimension exceeds ``x``."""
    return math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(dim // 2))


def chi_square_bound(tail: float, dim: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_tail(middle, dim) > tail else (low, middle)
    return high


def _distance() -> F.Column:
    """Squared Mahalanobis distance of ``vector`` from the core (``centre``, ``inverse``)."""
    off = [F.col("vector")[i] - F.col("centre")[i] for i in range(_DIM)]
    return sum((1 if i == j else 2) * F.col("inverse")[k] * off[i] * off[j] for k, (i, j) in enumerate(_PAIRS))


def _cores(moments: DataFrame, inflate: float) -> DataFrame:
    """Centre and inverse covariance of each group, from sums over its core."""
    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            centres, inverses = [], []
            for n, first, second in zip(frame["n"], frame["first"], frame["second"]):
                mean = np.array(first, dtype=float) / n
                cov = np.zeros((_DIM, _DIM))
                for value, (i, j) in zip(second, _PAIRS):
                    cov[i, j] = cov[j, i] = inflate * (value / n - mean[i] * mean[j])
                inverse = np.linalg.inv(cov + np.diag(np.square(SPREAD)))
                centres.append(mean.tolist())
                inverses.append([float(inverse[i, j]) for i, j in _PAIRS])
            yield pd.DataFrame({"group": frame["group"], "centre": centres, "inverse": inverses})
    return moments.mapInPandas(solve, "group string, centre array<double>, inverse array<double>")


def judge(spark: SparkSession, docs: DataFrame, core_share: float = 0.75, steps: int = 5,
          tail: float = 1e-7) -> DataFrame:
    """Statistics and verdict for each row of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``).

    Returns ``doc_id``, the columns of STATISTICS, ``base_failed``, ``distance``
    (null where a plain rule failed) and ``kept``. ``core_share`` of each group
    forms its core. ``tail`` is the share of normal texts that the distance may
    reject. Null languages and sources are groups of their own.
    """
    measure = F.arrow_udf(_statistics, "struct<" + ",".join(f"{name}:bigint" for name in STATISTICS) + ">").asNondeterministic()
    n = F.col("n_words")
    # An empty text divides by zero otherwise; it fails the plain rules in any case.
    per_word = lambda c: F.col(c) / F.greatest(n, F.lit(1))
    measured = stored(spark, docs.select(
        "doc_id", F.to_json(F.struct("lang", "source")).alias("group"), measure("text").alias("s"))
        .select("doc_id", "group", "s.*")
        .withColumn("base_failed", (n < MIN_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * n))
        .withColumn("vector", F.array(
            F.log(F.greatest(per_word("word_chars"), F.lit(1.0))), F.sqrt(per_word("n_symbols")),
            # Lines hold about ten words or more, so this is near the share of repeated lines.
            F.least(10 * per_word("n_dup_lines"), F.lit(1.0)), per_word("n_repeat_words"))), "text-statistics")
    judged = measured.where(~F.col("base_failed"))
    quartiles = judged.groupBy("group").agg(*[
        F.percentile_approx(F.col("vector")[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(_DIM)])
    width = lambda i: F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(SPREAD[i]))
    cores = stored(spark, quartiles.select(
        "group", F.array(*[F.col(f"q{i}")[1] for i in range(_DIM)]).alias("centre"),
        F.array(*[1 / width(i) ** 2 if i == j else F.lit(0.0) for i, j in _PAIRS]).alias("inverse")), "text-cores")
    # The core of a normal group varies less than the whole group, by this factor.
    inflate = core_share / (1 - chi_square_tail(chi_square_bound(1 - core_share, _DIM), _DIM + 2))
    for _ in range(steps):
        near = judged.join(sized_broadcast(cores), "group").select("group", "vector", _distance().alias("distance"))
        bounds = stored(spark, near.groupBy("group").agg(F.percentile_approx("distance", core_share, 1000).alias("bound")), "core-bounds")
        moments = near.join(sized_broadcast(bounds), "group").where("distance <= bound").groupBy("group").agg(
            F.count(F.lit(1)).alias("n"),
            F.array(*[F.sum(F.col("vector")[i]) for i in range(_DIM)]).alias("first"),
            F.array(*[F.sum(F.col("vector")[i] * F.col("vector")[j]) for i, j in _PAIRS]).alias("second"))
        cores = stored(spark, _cores(moments, inflate), "text-cores")
    far = F.col("distance") > chi_square_bound(tail, _DIM)
    return (measured.join(sized_broadcast(cores), "group", "left")
            .withColumn("distance", F.when(~F.col("base_failed"), _distance()))
            .select("doc_id", *STATISTICS, "base_failed", "distance",
                    (~F.col("base_failed") & ~F.coalesce(far, F.lit(False))).alias("kept")))
