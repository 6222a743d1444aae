"""Hard negatives for contrastive training: rows of other labels that score close to a positive.

Vectors are read one dimension after the other, for each anchor those first where the
anchor is largest. After some dimensions, the smallest and largest values that the rest
can still add bound every score. Rows that can't reach the best ones, or a window of
scores, leave the bitmap of candidates; the scores of those that stay become exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwelltide.llm.tables import Workspace

#: Anchors that one pass over all vectors serves; only these are on the driver at once.
ANCHORS_PER_PASS = 4096
#: Dimensions read between two looks at the candidates.
STEP = 8
LEAST, MOST = np.iinfo(np.int64).min // 2, np.iinfo(np.int64).max // 2


class Columns:
    """A block of vectors with one array per dimension, and each dimension's range."""

    def __init__(self, batch: pa.RecordBatch, width: int) -> None:
        self.ids = np.asarray(batch.column("vec_id"), np.int64)
        self.labels = np.asarray(batch.column("label"), np.int64)
        vectors = batch.column("vector")
        lengths = np.asarray(vectors.value_lengths(), np.int64)
        self.values = np.zeros((width, len(lengths)), np.int64)
        row = np.repeat(np.arange(len(lengths)), lengths)
        place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.values[place, row] = np.asarray(vectors.flatten(), np.int64)
        self.low, self.high = self.values.min(axis=1), self.values.max(axis=1)

    def best(self, query: np.ndarray, rows: np.ndarray, low: np.ndarray, high: np.ndarray,
             floor: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Scores and ids of the ``k`` best of ``rows`` within each window ``low`` to ``high``.

        ``floor`` holds the score that each window's results must reach, and rises."""
        order = np.argsort(-np.abs(query), kind="stable")
        ends = query[order] * np.stack([self.low[order], self.high[order]])
        least, most = (np.append(np.cumsum(x[::-1])[::-1], 0) for x in (ends.min(axis=0), ends.max(axis=0)))
        scores = np.zeros(len(rows), np.int64)
        open_ = np.ones((len(low), len(rows)), bool)
        for start in range(0, len(order), STEP):
            for d in order[start:start + STEP]:
                scores += query[d] * self.values[d, rows]
            at = min(start + STEP, len(order))
            lower, upper = scores + least[at], scores + most[at]
            open_ &= (upper >= np.maximum(low, floor)[:, None]) & (lower <= high[:, None])
            for w in range(len(low)):
                sure = lower[open_[w] & (lower >= low[w]) & (upper <= high[w])]
                if len(sure) >= k:
                    floor[w] = max(floor[w], np.partition(sure, -k)[-k])
            open_ &= upper >= floor[:, None]
            left = open_.any(axis=0)
            rows, scores, open_ = rows[left], scores[left], open_[:, left]
        return [_first(scores[o], self.ids[rows[o]], k) for o in open_]


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores with their ids; equal scores in order of ids."""
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _scan(vectors: DataFrame, anchors: list, windows: list[np.ndarray], same_label: bool, width: int, k: int) -> DataFrame:
    """The ``k`` best rows of all vectors for each window of each anchor, by ``anchor`` and ``part``."""
    asked = vectors.sparkSession.sparkContext.broadcast((
        [(a.vec_id, a.label, np.pad(np.array(a.vector, np.int64), (0, width - len(a.vector)))) for a in anchors], windows))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, bounds = asked.value
        floors = [np.full(len(w), LEAST) for w in bounds]
        found = [[(np.zeros(0, np.int64),) * 2] * len(w) for w in bounds]
        for batch in batches:
            block = Columns(batch, width)
            rows_of = {label: np.flatnonzero((block.labels == label) == same_label) for label in {q[1] for q in queries}}
            for n, (vec_id, label, query) in enumerate(queries):
                if not len(bounds[n]):
                    continue
                rows = rows_of[label]
                rows = rows[block.ids[rows] != vec_id]
                new = block.best(query, rows, *bounds[n].T, floors[n], k)
                found[n] = [_first(*map(np.concatenate, zip(a, b)), k) for a, b in zip(found[n], new)]
        flat = [(n, w, s, i) for n, parts in enumerate(found) for w, pair in enumerate(parts) for s, i in zip(*pair)]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*flat) if flat else [[]] * 4)],
                                         names=["anchor", "part", "score", "vec_id"])

    order = Window.partitionBy("anchor", "part").orderBy(F.desc("score"), "vec_id")
    return vectors.mapInArrow(scan, "anchor long, part long, score long, vec_id long") \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low_percent: int = 30, high_percent: int = 90,
                        anchors_per_pass: int = ANCHORS_PER_PASS) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other
    labels that score ``low_percent`` to ``high_percent`` of what this positive scores.

    ``vectors`` has ``vec_id``, an integer ``label`` and ``vector``, an array of integers;
    scores are inner products in 64 bits, compared exactly. ``is_anchor`` selects the
    anchors. Higher scores come first, equal ones in order of ``vec_id``.

    Rows with a null in ``vec_id``, ``label``, ``vector`` or a component take no part;
    shorter vectors end in zeros. Rows with the anchor's own id are never its partners;
    rows that repeat otherwise count each by itself. Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    space = Workspace(vectors.sparkSession, "hard-negatives")
    whole = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    rows = space.keep(vectors.where(whole).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>"),
        is_anchor.alias("is_anchor")), "vectors")
    width, n_anchors = rows.agg(F.max(F.size("vector")), F.count_if("is_anchor")).first()
    n_passes = -(-n_anchors // anchors_per_pass) or 1
    out = f"{space.folder}/found"
    for number in range(n_passes):
        anchors = rows.where(F.col("is_anchor") & (F.pmod(F.xxhash64("vec_id"), F.lit(n_passes)) == number)) \
            .select("vec_id", "label", "vector").collect()
        every = np.array([[LEAST, MOST]])
        best = [[] for _ in anchors]
        for row in _scan(rows, anchors, [every] * len(anchors), True, width or 0, positives).orderBy("rank").collect():
            best[row.anchor].append((row.vec_id, row.score))
        # Whole scores from low_percent to high_percent of each positive's.
        windows = [np.array([(-(-low_percent * s // 100), high_percent * s // 100) for _, s in b], np.int64).reshape(-1, 2)
                   for b in best]
        pairs = vectors.sparkSession.createDataFrame(
            [(n, w, a.vec_id, i, s) for n, a in enumerate(anchors) for w, (i, s) in enumerate(best[n])],
            "anchor long, part long, anchor_id long, positive_id long, positive_score long")
        _scan(rows, anchors, windows, False, width or 0, negatives).join(F.broadcast(pairs), ["anchor", "part"]) \
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")).write.mode("append").parquet(out)
    return vectors.sparkSession.read.parquet(out)


def close_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth row of ``vec_id, label, embedding``.

    Components are compared as whole 256ths, rounded down; a row with a component that
    is null or not finite takes no part."""
    whole = F.transform("embedding", lambda x: F.when(~F.isnan(x) & (F.abs(x) != float("inf")), F.floor(256 * x.cast("double"))))
    return mine_hard_negatives(embeddings.select("vec_id", "label", whole.alias("vector")), F.col("vec_id") % 100 == 0)
