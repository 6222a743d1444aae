"""A quality classifier: a linear support vector machine on naive Bayes features.

Each text is the set of its hashed n-grams (words, word pairs and word shapes).
An n-gram's indicator is scaled by the log ratio of how common it is in good and
in poor texts, as naive Bayes would weigh it, and a linear model with hinge loss is
fitted on the scaled vectors by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dwelltide.llm.blocks import Words, ngram_buckets, slices
from dwelltide.llm.labelled import labelled_sample

BUCKETS = 1 << 17


@dataclass
class QualityModel:
    """Weight and squared length of each bucket, the intercept, and the line from
    margin to log odds."""

    weights: np.ndarray
    squares: np.ndarray
    intercept: float
    slope: float = 2.0
    shift: float = 0.0

    def margins(self, buckets: np.ndarray, starts: np.ndarray) -> np.ndarray:
        length = np.sqrt(np.maximum(_sums(self.squares[buckets], starts), 1e-12))
        return _sums(self.weights[buckets], starts) / length + self.intercept


def indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of each text, text after text, and where each text's begin."""
    words = Words.of(texts)
    owner, bucket = ngram_buckets(words, BUCKETS)
    keys = np.unique(owner * BUCKETS + bucket)
    return keys % BUCKETS, np.searchsorted(keys, np.arange(len(texts) + 1) * BUCKETS)


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[starts[1:]] - total[starts[:-1]]


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[starts[1:]] - total[starts[:-1]]


def fit_margin(rows: list[np.ndarray], good: np.ndarray, penalty: float = 1.0,
               rounds: int = 20) -> QualityModel:
    """Minimise the hinge loss over sets of buckets by dual coordinate descent.

    Each row has length 1 after scaling by the log count ratios. The poor and the
    good rows weigh alike as groups, whatever their numbers.
    """
    counts = np.ones((2, BUCKETS))
    for own, y in zip(rows, good):
        counts[int(y), own] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    values = [ratio[own] / max(np.linalg.norm(ratio[own]), 1e-12) for own in rows]
    sign = np.where(good, 1.0, -1.0)
    limit = penalty * len(rows) / (2 * np.where(good, good.sum(), (~good).sum()))
    weights, intercept, dual = np.zeros(BUCKETS), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(1)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            slack = sign[i] * (weights[rows[i]] @ values[i] + intercept) - 1
            new = min(max(dual[i] - slack / 2, 0.0), limit[i])  # 2: the row's length and the intercept's
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weights[rows[i]] += step * values[i]
                intercept += step
                dual[i] = new
    return QualityModel(weights * ratio, ratio * ratio, intercept)


def _calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve nearest to ``good``, by damped Newton steps."""
    x = np.column_stack([margins, np.ones(len(margins))])
    line = np.array([2.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        grad = x.T @ (p - good) + 0.1 * (line - [2.0, 0.0])
        line -= 0.5 * np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), grad)
    return max(float(line[0]), 0.1), float(line[1])


def fit_quality(docs: DataFrame, labels: DataFrame, rows_per_class: int = 2500) -> QualityModel | None:
    """Fit on ``labels`` (``doc_id``, ``quality`` 0 or 1) joined to their documents.

    At most ``rows_per_class`` documents of each class are used; a fifth of them
    only calibrates the score. Null texts and labels teach nothing. Without rows
    of both classes there is no model.
    """
    sample = labelled_sample(docs, labels, "quality", (0, 1), rows_per_class)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in slices(batch):
                buckets, starts = indicators(block.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id").cast(pa.string()), block.column("label").cast(pa.int32()),
                     pa.array([buckets[a:b].astype(np.int32).tobytes() for a, b in zip(starts, starts[1:])],
                              pa.binary())], names=["doc_id", "label", "buckets"])

    rows = sample.where("text is not null").mapInArrow(
        features, "doc_id string, label int, buckets binary").collect()
    rows = sorted((r for r in rows if r.buckets), key=lambda r: (r.doc_id, r.buckets))
    good = np.array([r.label == 1 for r in rows], dtype=bool)
    sets = [np.frombuffer(r.buckets, np.int32) for r in rows]
    check = np.arange(len(rows)) % 5 == 4
    if len(set(good[~check])) < 2:
        return None
    model = fit_margin([s for s, c in zip(sets, check) if not c], good[~check])
    if len(set(good[check])) == 2:
        held = [s for s, c in zip(sets, check) if c]
        starts = np.concatenate([[0], np.cumsum([len(s) for s in held])])
        model.slope, model.shift = _calibrate(model.margins(np.concatenate(held), starts), good[check])
    return model


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Score the whole ``text`` of every row: ``doc_id`` and ``score``, from 0 (poor) to
    1 (good). A null or empty text has no n-grams and gets the intercept's score;
    without a model every score is 0.5."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for block in slices(batch):
                odds = np.zeros(block.num_rows)
                if model:
                    odds = model.slope * model.margins(*indicators(block.column("text"))) + model.shift
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))],
                    names=["doc_id", "score"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {doc_id}, score double")
