"""Find benchmark items inside documents, also where their parts were reordered.

Documents and items that share a rare enough run of ``min_match`` words are compared by
greedy string tiling: the longest common stretch not yet marked is found by Karp-Rabin
hashes and marked on both sides, again and again, until only shorter ones are left.
An item is leaked when the marked stretches cover enough of it, in any order.

Case and ASCII punctuation don't count. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwelltide.llm.blocks import PUNCTUATION, Words, sequence_hashes, slices, window_starts
from dwelltide.llm.tables import Workspace

FILTER_BITS = 23
BETWEEN_RUNS = 0


def tile(item: np.ndarray, text: np.ndarray, min_match: int) -> tuple[int, int]:
    """Greedy string tiling of two sequences of word hashes: words covered and tiles.

    ``text`` may hold ``BETWEEN_RUNS`` where words were left out; no tile spans it.
    """
    free = [np.ones(len(item), bool), text != BETWEEN_RUNS]
    covered = tiles = 0

    def grams(side: int, sequence: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        used = np.concatenate([[0], np.cumsum(~free[side])])
        at = np.arange(max(0, len(sequence) - length + 1))
        at = at[used[at + length] == used[at]]
        return at, sequence_hashes(sequence, at, at + length)

    longest = min(len(item), len(text))
    while longest >= min_match:
        low, high = min_match - 1, longest  # a common stretch of length `low` is known, or no use
        while low < high:
            middle = (low + high + 1) // 2
            if np.isin(grams(0, item, middle)[1], grams(1, text, middle)[1]).any():
                low = middle
            else:
                high = middle - 1
        longest = low
        if longest < min_match:
            break
        at, own = grams(0, item, longest)
        places, theirs = grams(1, text, longest)
        places, theirs = places[np.isin(theirs, own)], theirs[np.isin(theirs, own)]
        for start in at[np.isin(own, theirs)]:
            if not free[0][start:start + longest].all():
                continue
            match = places[theirs == own[np.searchsorted(at, start)]]
            match = next((p for p in match if free[1][p:p + longest].all()), None)
            if match is not None:
                free[0][start:start + longest] = free[1][match:match + longest] = False
                covered += longest
                tiles += 1
    return covered, tiles


def _seeds(words: Words, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    at = window_starts(words, length)
    return at, sequence_hashes(hashes, at, at + length).view(np.int64)


def _rare_places(frequency: np.ndarray, size: int, min_match: int, min_coverage: float) -> np.ndarray:
    """Which runs of ``min_match`` words of an item of ``size`` words a leak must share one of.

    ``frequency[i]`` counts the documents with the run at place ``i``. The most frequent
    runs are left out while all words they cover are fewer than a leak needs: a document
    that shares no other run can't reach ``min_coverage``.
    """
    covered, kept = np.zeros(size, bool), np.ones(len(frequency), bool)
    total = 0
    for place in np.argsort(-frequency, kind="stable"):
        total += min_match - covered[place:place + min_match].sum()
        if total / size >= min_coverage:
            break
        covered[place:place + min_match] = True
        kept[place] = False
    return kept


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_match: int = 5,
               min_coverage: float = 0.5) -> DataFrame:
    """Pairs of a document and a benchmark item found in it.

    ``benchmark`` has ``item_id`` and ``text``. Returns ``doc_id``, ``item_id``,
    ``matched_words``, ``item_words``, ``tiles`` and ``coverage``, one row per pair
    with ``coverage`` of at least ``min_coverage``. Null texts and items of fewer
    than ``min_match`` words match nothing. An ``item_id`` may be null or stand for
    several texts; the text with the highest coverage counts.

    A bit table of fixed size, made from all runs of words in the benchmark, keeps
    most documents out of the joins. It only ever lets too much pass. Runs that many
    documents share, such as the usual words of a question, make no pairs by themselves.
    """
    space = Workspace(docs.sparkSession, "decontamination")

    def items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in slices(batch):
                words = Words.of(pc.utf8_lower(block.column("text")), PUNCTUATION)
                hashes = words.hashes()
                at, seeds = _seeds(words, hashes, min_match)
                cuts = np.searchsorted(at, words.first)
                yield pa.RecordBatch.from_arrays(
                    [block.column("item_id"),
                     pa.ListArray.from_arrays(pa.array(words.first, pa.int32()), pa.array(hashes.view(np.int64))),
                     pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(seeds))],
                    names=["item_id", "item", "seeds"])

    item_id = benchmark.schema["item_id"].dataType.simpleString()
    known = benchmark.select("item_id", "text").mapInArrow(
        items, f"item_id {item_id}, item array<bigint>, seeds array<bigint>").withColumn("key", F.xxhash64("item"))
    item_seeds = known.select(F.explode("seeds").alias("seed")).distinct()
    bit = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for row in item_seeds.select(F.shiftright(bit, 6).alias("cell"),
                                 F.expr(f"shiftleft(1L, cast(shiftrightunsigned(seed, {64 - FILTER_BITS}) & 63 as int))")
                                 .alias("bit")).groupBy("cell").agg(F.bit_or("bit").alias("bits")).collect():
        table[row.cell] = row.bits
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = np.unpackbits(shared.value.view(np.uint8), bitorder="little").view(bool)
        for batch in batches:
            for block in slices(batch):
                words = Words.of(pc.utf8_lower(block.column("text")), PUNCTUATION)
                hashes = words.hashes()
                at, seeds = _seeds(words, hashes, min_match)
                hit = passes[seeds.view(np.uint64) >> np.uint64(64 - FILTER_BITS)]
                at, seeds = at[hit], seeds[hit]
                inside = np.zeros(len(hashes), bool)
                for step in range(min_match):
                    inside[at + step] = True
                rows, texts, found = np.unique(words.owner[at]), [], []
                for row in rows:
                    own = np.arange(words.first[row], words.first[row + 1])[inside[words.first[row]:words.first[row + 1]]]
                    gaps = np.flatnonzero(np.diff(own) > 1) + 1
                    texts.append(np.insert(hashes[own].view(np.int64), gaps, BETWEEN_RUNS))
                    found.append(np.unique(seeds[slice(*np.searchsorted(at, words.first[row:row + 2]))]))
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id").take(pa.array(rows)), pa.array(texts, pa.list_(pa.int64())),
                     pa.array(found, pa.list_(pa.int64()))], names=["doc_id", "runs", "seeds"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    runs = space.keep(docs.select("doc_id", "text").mapInArrow(
        candidates, f"doc_id {doc_id}, runs array<bigint>, seeds array<bigint>").withColumn("row", F.xxhash64("doc_id", "runs")), "runs")
    seeds = runs.select("doc_id", "row", F.explode("seeds").alias("seed"))
    frequency = seeds.groupBy("seed").agg(F.count("*").alias("n"))
    places = known.dropDuplicates(["key"]).select("key", F.size("item").alias("size"), F.posexplode("seeds").alias("at", "seed")) \
        .join(frequency, "seed", "left").groupBy("key", "size") \
        .agg(F.array_sort(F.collect_list(F.struct("at", "seed", F.coalesce("n", F.lit(0)).alias("n")))).alias("places"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = []
            for size, own in zip(batch.column("size").to_pylist(), batch.column("places")):
                seed, n = (own.values.field(f).to_numpy() for f in ("seed", "n"))
                chosen.append(np.unique(seed[_rare_places(n, size, min_match, min_coverage) & (n > 0)]))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(chosen, pa.list_(pa.int64()))], names=["key", "seeds"])

    rare = places.select("key", "size", "places").mapInArrow(choose, "key long, seeds array<bigint>") \
        .select("key", F.explode("seeds").alias("seed"))
    pairs = seeds.join(rare, "seed").select("doc_id", "row", "key").distinct()
    both = runs.select("row", "runs").dropDuplicates(["row"]) \
        .join(pairs, "row").join(known.select("key", "item").dropDuplicates(["key"]), "key")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column("item")).to_numpy(zero_copy_only=False)
            scores = np.array([tile(np.asarray(i.values).view(np.uint64), np.asarray(r.values).view(np.uint64), min_match)
                               for i, r in zip(batch.column("item"), batch.column("runs"))], np.int64).reshape(-1, 2)
            share = scores[:, 0] / np.maximum(sizes, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), batch.column("key"), pa.array(scores[:, 0]),
                 pa.array(sizes, pa.int64()), pa.array(scores[:, 1]), pa.array(share)],
                names=["doc_id", "row", "key", "matched_words", "item_words", "tiles", "coverage"]
            ).filter(pa.array(share >= min_coverage))

    found = both.select("doc_id", "row", "key", "item", "runs").mapInArrow(
        compare, f"doc_id {doc_id}, row long, key long, matched_words long, item_words long, tiles long, coverage double")
    best = F.max(F.struct("coverage", "matched_words", "item_words", "tiles")).alias("best")
    return found.join(known.select("key", "item_id").distinct(), "key").groupBy("doc_id", "row", "item_id").agg(best) \
        .select("doc_id", "item_id", "best.matched_words", "best.item_words", "best.tiles", "best.coverage")
