"""Remove long word sequences that occur more than once in a corpus.

Every run of ``length`` words is an edge of a De Bruijn graph of word sequences. Most
of the graph is never built. Neighbouring edges that share a minimizer (the smallest
hash among their short runs of words) are compacted into one path when a text is read,
and Spark joins bring equal paths and equal minimizers of all texts together:

* a path that occurs twice is repeated as a whole;
* a path whose minimizer occurs nowhere else holds no repeated edge;
* the others lie where sequences branch. Only these are expanded into single edges,
  read from the texts at their coordinates and compared one by one.

Paths and edges carry 128 bits of hashes, so different sequences don't meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwelltide.llm.blocks import Words, sequence_hashes, slices, window_starts
from dwelltide.llm.tables import Workspace

SEED_WORDS = 12


def _first_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """For each position, where the smallest of the next ``width`` values stands first."""
    best, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        other = best[np.minimum(np.arange(len(values)) + step, len(values) - 1)]
        best = np.where(values[other] < values[best], other, best)
        size += step
    return best


def compact_paths(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Paths of neighbouring edges with one minimizer: the first edge's position in the
    block, the number of edges, and two hashes, of the minimizer and of the words."""
    hashes = words.hashes()
    edges = window_starts(words, length)
    if not len(edges):
        return edges, edges, hashes[:0], hashes[:0]
    seed = min(SEED_WORDS, length)
    at = np.arange(len(hashes))
    seeds = sequence_hashes(hashes, at, np.minimum(at + seed, len(hashes)))
    smallest = _first_smallest(seeds, length - seed + 1)[edges]
    new = np.ones(len(edges), bool)
    new[1:] = (smallest[1:] != smallest[:-1]) | (edges[1:] != edges[:-1] + 1)
    start = np.flatnonzero(new)
    count = np.diff(np.append(start, len(edges)))
    first = edges[start]
    return first, count, seeds[smallest[start]], sequence_hashes(hashes, first, first + count + length - 1, 1)


def remove_repeats(docs: DataFrame, length: int = 35, keep: tuple[str, ...] = ()) -> DataFrame:
    """Remove each word that a run of ``length`` words covers which starts anywhere else
    too, in the same or another document. All occurrences go, the first included.

    Runs are judged on the input, not on what is left. Words are separated by ASCII
    white space and compared exactly. Returns ``doc_id``, ``n_words``, ``n_removed`` and
    ``text``: the words left, each with the white space after it, or the text as it was
    if nothing was removed (null stays null), then the columns ``keep`` as they were.
    ``doc_id`` must be unique; a text without one stays as it is.
    """
    space = Workspace(docs.sparkSession, "substring-dedup")
    source, docs = docs.select("doc_id", "text", *keep), docs.select("doc_id", "text")
    doc_id = docs.schema["doc_id"].dataType.simpleString()

    def find_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in slices(batch):
                words = Words.of(block.column("text"))
                first, count, seed, content = compact_paths(words, length)
                owner = words.owner[first]
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id").take(pa.array(owner)), pa.array(first - words.first[owner], pa.int32()),
                     pa.array(count, pa.int32()), pa.array(seed.view(np.int64)), pa.array(content.view(np.int64))],
                    names=["doc_id", "at", "n", "seed", "content"])

    paths = space.keep(docs.mapInArrow(
        find_paths, f"doc_id {doc_id}, at int, n int, seed long, content long"), "paths")
    distinct = paths.groupBy("seed", "content").agg(F.count("*").alias("times"))
    seeds = distinct.groupBy("seed").agg(F.count("*").alias("contents"), F.sum("times").alias("places")) \
        .where("places > 1")
    # One row for each path that occurs again or whose minimizer does.
    known = space.keep(distinct.join(seeds, "seed").select(
        "seed", "content", (F.col("times") > 1).alias("repeated"), (F.col("contents") > 1).alias("branches")), "known")
    placed = space.keep(paths.join(known, ["seed", "content"]).select(
        "doc_id", "at", "n", "repeated", "branches", "seed", "content"), "placed")
    whole = placed.where("repeated").select("doc_id", F.col("at").alias("start"), (F.col("at") + F.col("n") + length - 1).alias("end"))

    # Of a repeated path one place is enough to compare the others with.
    samples = placed.where("repeated and branches").groupBy("seed", "content").agg(
        F.min(F.struct("doc_id", "at", "n")).alias("p")).select("p.*", F.lit(True).alias("repeated"))
    asked = samples.union(placed.where("branches and not repeated").select("doc_id", "at", "n", "repeated")) \
        .groupBy("doc_id").agg(F.collect_list(F.struct("at", "n", "repeated")).alias("paths"))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in slices(batch):
                words = Words.of(block.column("text"))
                hashes, lists = words.hashes(), block.column("paths")
                parts = lists.flatten()
                at, n = (parts.field(i).to_numpy().astype(np.int64) for i in (0, 1))
                row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
                inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                start = np.repeat(at, n) + inside
                row = np.repeat(row, n)
                place = start + words.first[row]
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id").take(pa.array(row)), pa.array(start, pa.int32()),
                     parts.field(2).take(pa.array(np.repeat(np.arange(len(n)), n))),
                     *(pa.array(sequence_hashes(hashes, place, place + length, v).view(np.int64)) for v in (0, 1))],
                    names=["doc_id", "start", "repeated", "edge1", "edge2"])

    edges = space.keep(docs.join(asked, "doc_id").select("doc_id", "text", "paths").mapInArrow(
        expand, f"doc_id {doc_id}, start int, repeated boolean, edge1 long, edge2 long"), "edges")
    again = edges.groupBy("edge1", "edge2").agg(F.count("*").alias("times"), F.max("repeated").alias("r")) \
        .where("times > 1 or r").select("edge1", "edge2")
    single = edges.where("not repeated").join(again, ["edge1", "edge2"], "left_semi") \
        .select("doc_id", "start", (F.col("start") + length).alias("end"))
    covered = whole.union(single).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in slices(batch):
                texts = block.column("text")
                words = Words.of(texts)
                lists = block.column("spans")
                spans, filled = lists.flatten(), lists.is_valid().to_numpy(zero_copy_only=False)
                sizes = np.where(filled, np.diff(lists.offsets.to_numpy()), 0)
                offset = np.repeat(words.first[:-1], sizes)
                change = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(change, spans.field(0).to_numpy() + offset, 1)
                np.add.at(change, spans.field(1).to_numpy() + offset, -1)
                gone = np.cumsum(change)[:-1] > 0
                removed = np.bincount(words.owner[gone], minlength=len(texts))
                # A kept word keeps the bytes up to the next word; an untouched text keeps all.
                until = np.append(words.starts, len(words.data))[1:]
                last = words.first[1:][words.counts > 0] - 1
                until[last] = words.text_at[1:][words.counts > 0]
                edge = np.zeros(len(words.data) + 1, np.int64)
                np.add.at(edge, words.starts[~gone], 1)
                np.add.at(edge, until[~gone], -1)
                held = np.cumsum(edge)[:-1] > 0
                held |= np.repeat(removed == 0, np.diff(words.text_at))
                ends = np.concatenate([[0], np.cumsum(held)])[words.text_at]
                text = pa.Array.from_buffers(pa.string(), len(texts), [
                    None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(words.data[held])])
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(words.counts, pa.int64()), pa.array(removed, pa.int64()),
                     pc.if_else(texts.is_valid(), text, pa.scalar(None, pa.string())),
                     *(block.column(c) for c in keep)],
                    names=["doc_id", "n_words", "n_removed", "text", *keep])

    more = "".join(f", `{c}` {source.schema[c].dataType.simpleString()}" for c in keep)
    return source.join(covered, "doc_id", "left").select("doc_id", "text", "spans", *keep).mapInArrow(
        cut, f"doc_id {doc_id}, n_words long, n_removed long, text string{more}")
