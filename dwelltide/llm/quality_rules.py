"""Rule-based quality filtering with an importance score against a trusted corpus.

Plain counts catch texts that are too short or repeat themselves. The rest are
judged by the log-likelihood ratio of their hashed n-grams under two multinomials,
one counted on trusted documents and one on the whole raw corpus, divided by the
number of n-grams so that long texts are judged like short ones. Every document
meets the same threshold; nothing is drawn at random.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwelltide.llm.blocks import Words, mix, ngram_buckets, sequence_hashes, slices, window_starts

BUCKETS = 1 << 14
_SYMBOL = np.zeros(256, dtype=np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_BLANKS = " \t\n\r\x0b\x0c"


def ngram_totals(docs: DataFrame) -> np.ndarray:
    """Occurrences of each hashed n-gram over all texts; each task sends one sum per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for block in slices(batch):
                total += np.bincount(ngram_buckets(Words.of(block.column("text")), BUCKETS)[1],
                                     minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    for row in docs.select("text").mapInArrow(count, "bucket long, n long") \
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def log_ratios(trusted: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's share in the trusted and in the raw corpus.

    Both shares are smoothed towards the raw one, so a bucket that the trusted
    sample is too small to have seen says little. Without trusted n-grams all are 0.
    """
    if not trusted.sum():
        return np.zeros(BUCKETS)
    share = (raw + 1) / (raw + 1).sum()
    return np.log((trusted + BUCKETS * share) / (trusted.sum() + BUCKETS)) - np.log(share)


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts of each text: words, characters in words, symbols, repeated lines and
    words in three-word windows that the text holds more than once."""
    words = Words.of(texts)
    n = len(texts)
    inside = np.concatenate([[0], np.cumsum(_STARTS_CHARACTER[words.data])])
    symbols = np.concatenate([[0], np.cumsum(_SYMBOL[words.data])])
    owner = words.owner
    at = window_starts(words, 3)
    grams = mix(sequence_hashes(words.hashes(), at, at + 3) + mix(owner[at].astype(np.uint64)))
    order = np.argsort(grams)
    ordered = grams[order]
    same = np.zeros(len(at) + 1, dtype=bool)
    same[1:-1] = ordered[1:] == ordered[:-1]
    repeated = at[order[same[1:] | same[:-1]]]
    covered = np.zeros(len(owner), dtype=bool)
    for step in range(3):
        covered[repeated + step] = True
    lines = [[x for x in t.split("\n") if x.strip(_BLANKS)] if t else [] for t in texts.to_pylist()]
    return {
        "n_words": words.counts,
        "word_chars": np.bincount(owner, inside[words.ends] - inside[words.starts], n).astype(np.int64),
        "n_symbols": symbols[words.text_at[1:]] - symbols[words.text_at[:-1]],
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
        "n_repeat_words": np.bincount(owner[covered], minlength=n),
    }


def judge_documents(docs: DataFrame, trusted: DataFrame, min_words: int = 50,
                    max_repeat_percent: int = 50, min_log_ratio: float = -0.4) -> DataFrame:
    """Counts and verdict for the whole ``text`` of every row of ``docs``.

    ``trusted`` holds the texts to resemble. A document fails the plain rules when
    it has fewer than ``min_words`` words or more than ``max_repeat_percent`` of
    them in repeated three-word windows; it is kept when it passes them and its
    mean log ratio is at least ``min_log_ratio``. A null text has no words, and so
    fails. Returns ``doc_id``, the counts, ``base_failed``, ``kept`` and ``log_ratio``.
    """
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(ngram_totals(trusted), ngram_totals(docs)))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in slices(batch):
                texts = block.column("text")
                counts = text_counts(texts)
                owner, bucket = ngram_buckets(Words.of(texts), BUCKETS)
                total = np.bincount(owner, ratios.value[bucket], len(texts))
                ratio = total / np.maximum(np.bincount(owner, minlength=len(texts)), 1)
                failed = (counts["n_words"] < min_words) | \
                    (100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"])
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts.values()),
                     pa.array(failed), pa.array(~failed & (ratio >= min_log_ratio)), pa.array(ratio)],
                    names=["doc_id", *counts, "base_failed", "kept", "log_ratio"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        judge, f"doc_id {doc_id}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
               "n_repeat_words long, base_failed boolean, kept boolean, log_ratio double")
