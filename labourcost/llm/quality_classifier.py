"""Text quality by regularised quadratic discriminant analysis.

Each text is described by a few transformed ratios.  Means and covariances per
class come from one aggregation of sums and products over all labelled texts.
The covariances are shrunk towards the identity, so that neither a constant
ratio nor a small class makes them singular.  A score compares the log-densities
of the two classes; each costs one product with the inverse of the class's
Cholesky factor, which is computed once.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labourcost.llm.quality_rules import measured
from labourcost.llm.stored import stored

SHRINKAGE = 0.1


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(f"_measures.{part}").cast("double"), F.col(f"_measures.{whole}")), F.lit(0.0))


def features() -> list[Column]:
    """Transformed statistics of a text that has been measured."""
    return [
        F.log1p("_measures.n_words"),
        F.log1p(_share("word_chars", "n_words")),
        F.sqrt(_share("n_symbols", "n_words")),
        F.sqrt(_share("n_repeat_words", "n_words")),
        F.sqrt(_share("n_dup_lines", "n_lines")),
        F.log1p(_share("n_words", "n_lines")),
        F.sqrt(_share("n_stop_words", "n_words")),
        F.sqrt(_share("n_upper", "word_chars")),
    ]


def described(docs: DataFrame, key: str) -> DataFrame:
    """Column ``key`` and the ``features`` array of every text; NULL counts as an empty text."""
    return measured(docs.select(key, "text")).select(key, F.array(*features()).alias("features"))


class Density(NamedTuple):
    """A class: log of its share, mean, inverse Cholesky factor and log-determinant of its covariance."""

    log_share: float
    mean: np.ndarray
    whiten: np.ndarray
    log_det: float

    def log_density(self, x: np.ndarray) -> np.ndarray:
        away = (x - self.mean) @ self.whiten.T
        return self.log_share - 0.5 * (self.log_det + (away**2).sum(axis=1))


class Model(NamedTuple):
    """Scales of the features and the densities of labels 0 and 1."""

    centre: np.ndarray
    scale: np.ndarray
    classes: list[Density | None]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1; 0.5 without any label, certain with only one."""
        low, high = self.classes
        if low is None or high is None:
            return np.full(len(x), 0.5 if low is high else float(low is None))
        x = (x - self.centre) / self.scale
        odds = high.log_density(x) - low.log_density(x)
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def fit(examples: DataFrame) -> Model:
    """Learn from all rows of ``examples`` (``features``, ``label`` 0 or 1); NULL labels are left out."""
    n = len(features())
    x = [F.get("features", F.lit(i)) for i in range(n)]
    upper = [(i, j) for i in range(n) for j in range(i, n)]
    sums = [F.sum(c) for c in x] + [F.sum(x[i] * x[j]) for i, j in upper]
    rows = examples.where("label in (0, 1)").groupBy("label").agg(F.count("*"), F.array(*sums)).collect()
    count, first, second = np.zeros(2), np.zeros((2, n)), np.zeros((2, n, n))
    for label, rows_seen, values in rows:
        count[label], first[label] = rows_seen, values[:n]
        for (i, j), value in zip(upper, values[n:], strict=True):
            second[label, i, j] = second[label, j, i] = value
    total = max(count.sum(), 1)
    centre = first.sum(0) / total
    scale = np.sqrt(np.maximum(np.diag(second.sum(0)) / total - centre**2, 0)) + 1e-6
    classes = []
    for label in (0, 1):
        if not count[label]:
            classes.append(None)
            continue
        mean = first[label] / count[label]
        spread = (second[label] / count[label] - np.outer(mean, mean)) / np.outer(scale, scale)
        factor = np.linalg.cholesky((1 - SHRINKAGE) * spread + SHRINKAGE * np.eye(n))
        log_det = 2 * np.log(np.diag(factor)).sum()
        classes.append(Density(np.log(count[label] / total), (mean - centre) / scale, np.linalg.inv(factor), log_det))
    return Model(centre, scale, classes)


def score_quality(docs: DataFrame, labels: DataFrame, learned_from: Column) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a text's quality label is 1, of every row of ``docs``.

    ``labels`` has ``doc_id`` and ``label``; ``learned_from`` selects by ``doc_id``
    the rows to learn from.  NULL and blank texts are scored as empty ones, repeated
    rows each.  Texts are measured once; only their features are joined with labels.
    """
    texts = stored(described(docs.select(F.col("doc_id").cast("bigint"), "text"), "doc_id"), "text-features")
    known = labels.where(learned_from).select(F.col("doc_id").alias("_id"), F.col("label").cast("int"))
    model = fit(texts.join(known, F.col("doc_id") == F.col("_id")))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            x = part.column(1).flatten().to_numpy().reshape(part.num_rows, -1)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(model.scores(x))], names=["doc_id", "score"])

    return texts.mapInArrow(batches, "doc_id bigint, score double")
