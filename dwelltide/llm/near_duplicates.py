"""Near-duplicate documents: an exact Jaccard join on word n-grams.

Each document is the set of its word n-grams, ordered from rare to frequent. Two
sets that are similar enough must share one of their first few n-grams, so only
those prefixes are joined. Sizes, positions of the shared n-gram and counts by
hash part (which bound the overlap of the remaining n-grams) drop most pairs, and
the rest are compared once, n-gram by n-gram.

Equal sets are one class from the start. In a large group of near copies, each
member is first compared with the smallest member it shares a prefix n-gram with;
only pairs that this leaves in different components are joined afterwards. No link
between components is lost, and a group needn't be expanded into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwelltide.llm.blocks import Words, mix, sequence_hashes, slices, window_starts
from dwelltide.llm.graph import connected_components
from dwelltide.llm.tables import Workspace

COUNTERS = 1 << 20
CHUNK = 1 << 14
PARTS = 128


def ngram_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of the texts, and where each text's begin. A shorter text
    with words is one n-gram."""
    hashes = words.hashes(fold_case=True)
    starts = window_starts(words, length)
    ends = starts + length
    short = np.flatnonzero((words.counts > 0) & (words.counts < length))
    starts, ends = np.concatenate([starts, words.first[short]]), np.concatenate([ends, words.first[short + 1]])
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    return sequence_hashes(hashes, starts, ends), np.searchsorted(starts, words.first)


def frequency_levels(docs: DataFrame, length: int) -> np.ndarray:
    """How frequent the n-grams of each counter are, in quarter powers of two.

    N-grams are counted in a table of fixed size, so what reaches the driver
    doesn't grow with the corpus. It only sets the order in which n-grams are
    looked at; a coarse count costs time, not results.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int32)
        for batch in batches:
            for block in slices(batch):
                grams = ngram_hashes(Words.of(block.column("text")), length)[0]
                total += np.bincount((grams % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS).astype(np.int32)
        chunks = total.reshape(-1, CHUNK)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(chunks)), pa.int32()), pa.array([c.tobytes() for c in chunks], pa.binary())],
            names=["chunk", "counts"])

    def add(key: tuple, tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CHUNK, np.int64)
        for table in tables:
            for c in table.column("counts"):
                total += np.frombuffer(c.as_buffer(), np.int32)
        level = (4 * np.log2(total + 1)).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([level.tobytes()], pa.binary())],
                                         names=["chunk", "levels"])

    levels = np.zeros((COUNTERS // CHUNK, CHUNK), np.uint8)
    for row in docs.select("text").mapInArrow(count, "chunk int, counts binary") \
            .groupBy("chunk").applyInArrow(add, "chunk int, levels binary").collect():
        levels[row.chunk] = np.frombuffer(row.levels, np.uint8)
    return levels.reshape(-1)


def _describe(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Size, fingerprint, prefix and part counts of each document's n-gram set."""
    shared = docs.sparkSession.sparkContext.broadcast(frequency_levels(docs, length))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = shared.value
        for batch in batches:
            for block in slices(batch):
                grams, first = ngram_hashes(Words.of(block.column("text")), length)
                keys = (levels[grams % np.uint64(COUNTERS)].astype(np.uint64) << np.uint64(56)) | (grams >> np.uint64(8))
                columns: list[list] = [[], [], [], [], []]
                for a, b in zip(first, first[1:]):
                    own = np.unique(keys[a:b])
                    kept = len(own) - -(-percent * len(own) // 100) + 1 if len(own) else 0
                    for column, value in zip(columns, (
                            len(own), int(mix(own).sum().view(np.int64)), int(mix(~own).sum().view(np.int64)),
                            own[:kept].view(np.int64),
                            np.bincount((own % np.uint64(PARTS)).astype(np.int64), minlength=PARTS).astype(np.int32))):
                        column.append(value)
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id").cast(pa.int64()), pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int64()),
                     pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.list_(pa.int64())),
                     pa.array(columns[4], pa.list_(pa.int32()))],
                    names=["doc_id", "n", "print1", "print2", "prefix", "parts"])

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n int, print1 long, print2 long, prefix array<bigint>, parts array<int>")


def _needed(n: Column, m: Column, percent: int) -> Column:
    """Smallest overlap of two sets of these sizes that are similar enough."""
    return F.ceil(percent * (n + m) / (100 + percent))


def _similar(pairs: DataFrame, sets: DataFrame, docs: DataFrame, space: Workspace, length: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts' n-gram sets are similar enough.

    Counts by hash part bound the overlap first, so that only texts of likely pairs move.
    """
    parts = sets.select("doc_id", "n", "parts")
    bound = F.aggregate(F.zip_with("p", "q", lambda p, q: F.least(p, q)), F.lit(0), lambda s, v: s + v)
    likely = space.keep(pairs.join(parts.toDF("a", "n", "p"), "a").join(parts.toDF("b", "m", "q"), "b")
                        .where(bound >= _needed(F.col("n"), F.col("m"), percent)).select("a", "b"), "likely")
    texts = space.keep(docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(
        likely.select(F.explode(F.array("a", "b")).alias("id")), "id", "left_semi"), "texts")
    both = likely.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b") \
        .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in slices(batch, "text_a"):
                sides = [ngram_hashes(Words.of(block.column(c)), length) for c in ("text_a", "text_b")]
                linked = []
                for i in range(block.num_rows):
                    x, y = (np.unique(grams[first[i]:first[i + 1]]) for grams, first in sides)
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    linked.append(100 * common >= percent * (len(x) + len(y) - common))
                yield block.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return space.keep(both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long"), "links")


def link_documents(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``length``-word n-grams have a Jaccard similarity of
    at least ``percent`` / 100, directly or through others.

    ``doc_id`` must be an integer and unique. A-Z count as a-z. A text with fewer
    words is one n-gram; a null or wordless text is linked with nothing. Returns
    ``doc_id``, ``n_shingles`` (the set's size) and ``component_id`` (the smallest
    ``doc_id`` of its group), one row per document. A null ``doc_id`` is left alone.

    The result is groups only, not the similar pairs: documents already known to be in
    one group aren't compared with each other, so links can't be counted from it.
    """
    space = Workspace(docs.sparkSession, "near-duplicates")
    described = _describe(docs, length, percent)  # read twice: prefixes are cheaper to make again than to store
    sets = space.keep(described.drop("prefix"), "sets")
    equal = ["n", "print1", "print2"]
    classes = sets.where("n > 0 and doc_id is not null").groupBy(*equal).agg(F.min("doc_id").alias("id"))
    members = space.keep(sets.select("doc_id", *equal).join(classes, equal, "left")
                         .select("doc_id", "n", F.coalesce("id", "doc_id").alias("id")), "members")
    chosen = described.select("doc_id", "n", "prefix").join(members.where("doc_id = id and n > 0").select("doc_id"), "doc_id", "left_semi")

    tokens = chosen.select(F.col("doc_id").alias("id"), "n", F.posexplode("prefix").alias("at", "token"))
    common = tokens.groupBy("token").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader != last")
    shared = space.keep(tokens.join(common.select("token", "leader"), "token"), "shared")

    first = shared.where("id != leader").groupBy("id").agg(F.min("leader").alias("a")).select("a", F.col("id").alias("b"))
    links = _similar(first, sets, docs, space, length, percent)
    groups = connected_components(links, space)

    placed = shared.drop("leader").join(groups.withColumnRenamed("node", "id"), "id", "left") \
        .withColumn("component", F.coalesce("component", "id"))
    open_tokens = placed.groupBy("token").agg(F.min("component").alias("c"), F.max("component").alias("d")).where("c != d")
    placed = space.keep(placed.join(open_tokens.select("token"), "token", "left_semi"), "open")
    x, y = placed.alias("x"), placed.alias("y")
    needed = _needed(F.col("x.n"), F.col("y.n"), percent)
    rest = x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.component") != F.col("y.component"))
                  & ((F.col("x.n") < F.col("y.n")) | ((F.col("x.n") == F.col("y.n")) & (F.col("x.id") < F.col("y.id"))))
                  & (F.col("x.n") - F.col("x.at") >= needed) & (F.col("y.n") - F.col("y.at") >= needed)) \
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct() \
        .join(first, ["a", "b"], "left_anti")  # compared before and refused
    more = _similar(rest, sets, docs, space, length, percent)
    groups = connected_components(links.union(more), space)
    return members.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
