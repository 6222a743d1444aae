"""Language identification by the nearest of several centroids per language.

A text is the vector of its letter n-grams (one to three letters, words joined by
one gap), hashed into a fixed number of dimensions, weighted by TF-IDF and scaled
to length 1. Each language has a few centroids, found by k-means on the sphere,
so that a language with several registers isn't reduced to their mean. The
nearest centroid by cosine gives the language; a text too far from all of them
is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwelltide.llm.blocks import slices

UNDETERMINED = "und"
DIMENSIONS = 8192
ROWS_AT_ONCE = 256
#: Texts whose n-grams are in memory together; each of their characters takes about 80 bytes.
COUNTED_AT_ONCE = 32
#: Distinct n-grams from which on a text must reach the full similarity; the cosine of a
#: shorter one falls with the root of their number, whatever its language.
FULL_TEXT = 400
_LETTER = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@dataclass
class LanguageModel:
    """Languages of the centroids, the centroids (rows of length 1) and the n-grams' IDF."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray


def ngram_counts(texts: list[str]) -> np.ndarray:
    """Counts of the hashed 1- to 3-grams of each text; all zero without a letter."""
    counts = np.zeros((len(texts), DIMENSIONS), np.int32)
    for at in range(0, len(texts), COUNTED_AT_ONCE):
        counts[at:at + COUNTED_AT_ONCE] = _count_together(texts[at:at + COUNTED_AT_ONCE])
    return counts


def _count_together(texts: list[str]) -> np.ndarray:
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in lowered])
    letter = _LETTER[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1] & (owner[1:] == owner[:-1])
    codes, owner = np.where(letter, codes, 0)[keep].astype(np.uint64), owner[keep]
    found = []
    gram = np.zeros(len(codes), np.uint64)
    for n in range(1, 4):
        size = max(0, len(codes) - n + 1)
        gram = gram[:size] * np.uint64(0x10FFFF) + codes[n - 1:] + np.uint64(1)
        whole = owner[:size] == owner[n - 1:]
        if n == 1:
            whole &= codes > 0
        hashed = (gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 13)
        found.append(owner[:size][whole] * DIMENSIONS + hashed[whole].astype(np.int64))
    counts = np.bincount(np.concatenate(found), minlength=len(texts) * DIMENSIONS)
    return counts.reshape(len(texts), DIMENSIONS)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(counts).astype(np.float32) * idf)


def _cluster(rows: np.ndarray, clusters: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means; each start centroid is the row farthest from those before it."""
    centres = _unit(rows.mean(axis=0, keepdims=True))
    while len(centres) < min(clusters, len(rows)):
        centres = np.vstack([centres, rows[(rows @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = _unit(np.vstack([rows[nearest == k].mean(axis=0) if (nearest == k).any() else centres[k]
                                   for k in range(len(centres))]))
    return centres


def fit_languages(labelled: DataFrame, rows_per_language: int = 400, clusters: int = 4) -> LanguageModel:
    """Fit centroids on rows with ``doc_id``, ``text`` and ``lang``.

    At most about ``rows_per_language`` rows of each language are used, chosen by
    a hash of ``doc_id``; only their n-gram counts reach the driver. Rows with a
    null or letterless text or a null ``lang`` teach nothing. Without any usable
    row the model has no languages.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, DIMENSIONS), np.float32), np.ones(DIMENSIONS, np.float32))
    last = F.create_map(*[x for lang, n in sizes.items() for x in (
        F.lit(lang), F.lit(2**64 * min(rows_per_language, n) // n - 2**63 - 1).cast("long"))])
    chosen = labelled.where(F.xxhash64("doc_id") <= last[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in slices(batch, max_rows=ROWS_AT_ONCE):
                counts = ngram_counts(block.column("text").to_pylist())
                places = [np.flatnonzero(c).astype(np.int32) for c in counts]
                yield pa.RecordBatch.from_arrays(
                    [block.column("lang"), pa.array([at.tobytes() for at in places], pa.binary()),
                     pa.array([c[at].tobytes() for c, at in zip(counts, places)], pa.binary())],
                    names=["lang", "places", "counts"])

    rows = [(r.lang, np.frombuffer(r.places, np.int32), np.frombuffer(r.counts, np.int32))
            for r in chosen.mapInArrow(count, "lang string, places binary, counts binary").collect() if r.places]
    texts = np.zeros(DIMENSIONS, np.int64)
    for _, places, _ in rows:
        texts[places] += 1
    idf = np.log((1 + len(rows)) / (1 + texts)).astype(np.float32) + 1
    languages, centroids = [], [np.zeros((0, DIMENSIONS), np.float32)]
    for lang in sorted({lang for lang, _, _ in rows}):  # only one language's vectors are in memory at once
        own = [(places, n) for other, places, n in rows if other == lang]
        counts = np.zeros((len(own), DIMENSIONS), np.int32)
        for line, (places, n) in zip(counts, own):
            line[places] = n
        centroids.append(_cluster(_vectors(counts, idf), clusters))
        languages += [lang] * len(centroids[-1])
    return LanguageModel(languages, np.vstack(centroids), idf)


def identify_languages(docs: DataFrame, model: LanguageModel, min_similarity: float = 0.3,
                       keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Predict the language of the whole ``text`` of every row.

    Returns the columns ``keep``, then ``lang_pred`` (the nearest centroid's
    language), ``score`` (its cosine, 0 to 1) and ``rejected`` (the score is
    under ``min_similarity``, less for short texts, or there is nothing to compare).
    Texts of a language without centroids reach about 0.2 in the same script, those
    of a known one about 0.9. A text that is
    null or has no letter is ``und`` with score 0. So is every text when the model
    has no languages, but then those with letters are not rejected. Equal scores go
    to the language first in order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for block in slices(batch, max_rows=ROWS_AT_ONCE):
                texts = ["" if t is None else t for t in block.column("text").to_pylist()]
                counts = ngram_counts(texts)
                best, score = np.zeros(len(texts), int), np.zeros(len(texts))
                if model.languages:
                    cosines = _vectors(counts, model.idf) @ model.centroids.T
                    best, score = cosines.argmax(axis=1), cosines.max(axis=1).clip(0, 1)
                known = counts.any(axis=1) & bool(model.languages)
                names = [model.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
                score = np.where(known, score, 0.0).astype(float)
                least = min_similarity * np.sqrt(np.minimum(1, (counts > 0).sum(axis=1) / FULL_TEXT))
                yield pa.RecordBatch.from_arrays(
                    [*(block.column(c) for c in keep), pa.array(names, pa.string()), pa.array(score),
                     pa.array(~counts.any(axis=1) | (known & (score < least)))],
                    names=[*keep, "lang_pred", "score", "rejected"])

    types = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(
        predict, f"{types}, lang_pred string, score double, rejected boolean")
