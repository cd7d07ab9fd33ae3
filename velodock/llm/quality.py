"""Document quality scores from labelled examples.

A document is described by a few statistics of its text.  Random Fourier features map them to
a space in which a linear model acts like a Gaussian kernel machine; its ridge regression
needs only sums over the labelled rows, which Spark adds up per partition.  An isotonic
calibration on rows held back from the fit turns the output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 128
RIDGE = 1e-3
BANDWIDTH = 2.5  # of the kernel, in standard deviations of a statistic
CALIBRATION_SHARE = 5  # one labelled row in so many calibrates instead of fitting
_BINS = 400


def document_statistics(text: Column) -> Column:
    """Statistics of a text, whatever its length; all are defined for an empty one.

    In order: length; shares of capitals, digits, symbols, sentence marks and other marks
    among the characters; share of different words; mean length of a word; share of words
    that are symbols only.
    """
    text = F.coalesce(text, F.lit(""))
    size = F.length(text) + 1
    words = F.split(text, " ")
    n = F.size(words)
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    return F.array(*[c.cast("double") for c in (
        F.log(size), F.sqrt(count(r"\p{Lu}") / size), F.sqrt(count("[0-9]") / size),
        F.sqrt(count(r"[#$%&*+<>=@^_|~{}\[\]\\]") / size), F.sqrt(count("[.,;:?]") / size),
        F.sqrt(count("[!/()-]") / size), F.size(F.array_distinct(words)) / n, F.log(size / n),
        F.sqrt(count(r"(?<!\S)[^\w\s](?!\S)") / n))])


@dataclass
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features, and a constant."""
        x = np.clip((statistics - self.mean) / self.spread, -8, 8)
        waves = np.sqrt(2 / len(self.phases)) * np.cos(x @ self.directions + self.phases)
        return np.hstack((waves, np.ones((len(x), 1))))

    def score(self, text: str | Column) -> Column:
        """The probability of good quality of a text column."""
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                if len(batch):
                    raw = self.features(np.stack(batch.to_list())) @ self.weights
                    yield pd.Series(np.interp(raw, self.knots, self.levels))
                else:
                    yield pd.Series([], dtype="float64")

        return F.pandas_udf(scored, "double")(document_statistics(F.col(text) if isinstance(text, str) else text))


def _isotonic(total: np.ndarray, good: np.ndarray) -> np.ndarray:
    """The non-decreasing shares closest to ``good / total``, by pooling neighbours."""
    pools: list[list[float]] = []
    for n, y in zip(total, good):
        pools.append([n, y, 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.concatenate([np.full(int(k), y / n) for n, y, k in pools])


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1) of some of ``docs``.

    All labelled rows are used.  Null labels and labels of unknown documents are ignored;
    repeated ones count as often as they occur.  Without any usable label every score is 0.5.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("y"))
    rows = (docs.select("doc_id", document_statistics(F.col("text")).alias("x")).join(known, "doc_id")
            .select("x", "y", (F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION_SHARE)) == 0).alias("held")).checkpoint())
    width = 9
    moments = rows.agg(*[f(F.col("x")[i]) for i in range(width) for f in (F.avg, F.stddev_pop)]).first()
    rng = np.random.default_rng(11)
    fallback = QualityModel(
        np.array([m or 0 for m in moments[::2]]), np.array([m or 1 for m in moments[1::2]]),
        rng.normal(size=(width, FEATURES)) / BANDWIDTH, rng.uniform(0, 2 * np.pi, FEATURES),
        np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]))
    if moments[0] is None:
        return fallback
    model = fallback
    at = np.triu_indices(FEATURES + 2)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 2,) * 2)
        for batch in batches:
            if len(batch):
                z = np.column_stack((model.features(np.stack(batch["x"].to_list())), batch["y"]))
                total += z.T @ z
        yield pd.DataFrame({"i": at[0], "j": at[1], "v": total[at]})

    parts = rows.where("not held").select("x", "y").mapInPandas(sums, "i int, j int, v double")
    normal = np.zeros((FEATURES + 2,) * 2)
    for r in parts.groupBy("i", "j").agg(F.sum("v").alias("v")).collect():
        normal[r.i, r.j] = normal[r.j, r.i] = r.v
    gram, right = normal[:-1, :-1], normal[:-1, -1]
    n = max(1.0, gram[-1, -1])
    model.weights = np.linalg.solve(gram + RIDGE * n * np.eye(len(gram)) / FEATURES, right)

    def raw(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.features(np.stack(batch.to_list())) @ model.weights if len(batch) else [], dtype="float64")

    output = F.pandas_udf(raw, "double")("x")
    bins = (rows.where("held").select("y", F.floor(output * (_BINS / 2)).alias("bin"))
            .groupBy("bin").agg(F.count("*").alias("n"), F.sum("y").alias("good")).orderBy("bin").collect())
    if bins and gram[-1, -1]:
        model.knots = np.array([(r.bin + 0.5) * 2 / _BINS for r in bins])
        model.levels = _isotonic(np.array([r.n for r in bins]), np.array([r.good for r in bins]))
    else:
        model.knots = model.levels = np.array([0.0, 1.0])
    return model
