"""Align the tokens of two tokenizers and count which of them stand together.

Tokens of both tokenizers that end at the same byte of a text are linked. A first
pass over the corpus finds the linked pairs of token numbers; the distinct pairs get
a minimal perfect hash, their counts are dense vectors in the order of that hash,
added up in a tree. A second pass aligns every text again and looks its pairs up.

Texts are cut where neither tokenizer ever joins characters: before a space or
line end that follows another character. Each distinct stretch is encoded once.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwelltide.llm.blocks import slices
from dwelltide.llm.bpe import PIECES, UNUSUAL, _byte_of_symbol
from dwelltide.llm.perfect_hash import KeyIndex
from dwelltide.llm.tables import Workspace

#: White space, as both tokenizers see it.
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_BLANK_INSIDE = _BLANK.replace(r"\t-\r ", r"\t\x0b-\r")
STRETCH = re.compile(f"[ \n][{_BLANK}]*+(?:[^{_BLANK}]++(?:[{_BLANK_INSIDE}][{_BLANK}]*+)?+)*+")
#: A worker forgets its stretches when they hold this number of characters.
REMEMBERED_CHARS = 5_000_000
#: Pairs that one hash and one broadcast hold, about 20 bytes each.
TABLE_PAIRS = 1 << 21
SEGMENT = 1 << 14
FAN_IN = 16
#: The bits of a pair that hold its second token.
SECOND = 0xFFFFFFFF
#: Figures kept for each stretch.
FIGURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


class PairCounts:
    """How often each pair of one part of all pairs is linked in the corpus, and the
    highest count of each second token over all parts."""

    def __init__(self, index: KeyIndex, counts: np.ndarray, highest: np.ndarray) -> None:
        self.index, self.counts, self.highest = index, counts, highest

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each pair: whether its second token is linked with no other more often,
        and its count. Pairs of other parts give zeros."""
        at = self.index.find(pairs)
        counts = np.where(at >= 0, np.append(self.counts, 0)[at], 0)
        return (counts == self.highest[pairs & SECOND]) & (at >= 0), counts


class Aligner:
    """Encode stretches of text with both tokenizers and link tokens that end together."""

    def __init__(self, spec: str, model: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_str(spec)
        self.first.no_truncation()
        self.first.no_padding()
        self.first.encode_special_tokens = True
        symbols, model_spec = _byte_of_symbol(), json.loads(spec)["model"]
        vocab = model_spec["vocab"]
        self.first_bytes = [b""] * (max(vocab.values()) + 1)
        for token, i in vocab.items():
            self.first_bytes[i] = bytes(symbols[c] for c in token)
        merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in model_spec["merges"]]
        # Numbers in the order of the merges are ranks.
        self.ranked = Encoding("first", pat_str=PIECES.pattern, special_tokens={},
                               mergeable_ranks={b: i for i, b in enumerate(self.first_bytes) if b}) \
            if merged == list(range(256, 256 + len(merged))) else None
        self.second = SentencePieceProcessor(model_proto=model)
        self.second_bytes = [
            bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(map(self.second.id_to_piece, range(self.second.vocab_size())))]
        self.first_sizes, self.second_sizes = (np.array(list(map(len, x))) for x in (self.first_bytes, self.second_bytes))
        # Each token's number as text with what may follow it in the list of groups.
        self.words = [f"{i}{end}" for size, ends in ((len(self.first_bytes), ",|"), (len(self.second_bytes), ",;\n"))
                      for end in ends for i in range(size)]
        self.table = self.counts = None
        self.forget()

    def use(self, table: tuple[KeyIndex, np.ndarray] | None, highest: np.ndarray | None = None) -> None:
        """Look up pairs in ``table`` from now on. Stretches known from a task before stay."""
        if table is not self.table:
            self.table, self.counts = table, table and PairCounts(*table, highest)
            self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        self.broken: set[str] = set()
        self.pairs = np.zeros(0, np.int64)
        self.figures = np.zeros((0, len(FIGURES)), np.int64)
        self.chars = 0

    def cut(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all stretches of the texts, all of them known afterwards, and where
        each text's end. A text that either tokenizer doesn't give back has none."""
        cut = [STRETCH.findall(" " + t) if t else [] for t in texts]
        coded = pa.array(list(chain.from_iterable(cut)), pa.string()).dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [s for s in distinct if s not in self.number]
        if new:
            self._learn(new)
        numbers = np.fromiter(map(self.number.__getitem__, distinct), np.int64, len(distinct))[np.asarray(coded.indices)]
        sizes = np.array(list(map(len, cut)), np.int64)
        if self.broken:
            lost = np.isin(numbers, [self.number[s] for s in self.broken])
            text = np.repeat(np.arange(len(cut)), sizes)
            whole = np.bincount(text[lost], minlength=len(cut)) == 0
            numbers, sizes = numbers[whole[text]], sizes * whole
        return numbers, np.cumsum(sizes)

    def _learn(self, new: list[str]) -> None:
        first = self._encode_first(new)
        # The second tokenizer puts a space before each text by itself.
        second = self.second.encode([s[s[0] == " ":] for s in new], num_threads=1)
        for i, stretch in enumerate(new):
            if stretch[0] != " ":
                second[i] = second[i][1:]
            elif stretch == " ":
                second[i] = [self.second.piece_to_id("▁")]
        raw = [s.encode() for s in new]
        for ids, known in ((first, self.first_bytes), (second, self.second_bytes)):
            if b"".join(map(known.__getitem__, chain.from_iterable(ids))) != b"".join(raw):
                self.broken.update(s for s, r, x in zip(new, raw, ids) if b"".join(map(known.__getitem__, x)) != r)
        if self.broken:
            first, second = ([[] if s in self.broken else x for s, x in zip(new, ids)] for ids in (first, second))
        self._link(new, first, second)

    def _encode_first(self, new: list[str]) -> list[list[int]]:
        """The first tokenizer's numbers; by a faster library where both surely agree."""
        if not self.ranked:
            return [e.ids for e in self.first.encode_batch_fast(new, add_special_tokens=False)]
        found = [None if UNUSUAL.search(s) else self.ranked.encode_ordinary(s) for s in new]
        rest = [s for s, ids in zip(new, found) if ids is None]
        others = (e.ids for e in self.first.encode_batch_fast(rest, add_special_tokens=False))
        return [next(others) if ids is None else ids for ids in found]

    def _link(self, new: list[str], first: list[list[int]], second: list[list[int]]) -> None:
        n_a, n_b = (np.array(list(map(len, x)), np.int64) for x in (first, second))
        a, b = (np.fromiter(chain.from_iterable(x), np.int64, n.sum()) for x, n in ((first, n_a), (second, n_b)))
        a_end, b_end = np.cumsum(self.first_sizes[a]), np.cumsum(self.second_sizes[b])
        shared = np.zeros(int(a_end[-1]) + 1 if len(a) else 1, np.int8)
        shared[a_end] += 1
        shared[b_end] += 1
        a_last, b_last = np.flatnonzero(shared[a_end] == 2), np.flatnonzero(shared[b_end] == 2)
        pairs = a[a_last] << 32 | b[b_last]
        owner = np.repeat(np.arange(len(new)), n_b)[b_last]
        n_links = np.bincount(owner, minlength=len(new))
        best, counts = self.counts.look_up(pairs) if self.counts else (pairs, pairs)
        sums = (np.concatenate([[0], np.cumsum(x)]) for x in (best, counts))
        ends = np.cumsum(n_links)
        best, counts = (x[ends] - x[ends - n_links] for x in sums)
        if self.counts:
            self.groups += self._texts(a, b, a_last, b_last, n_b)
        else:
            self.pairs = np.concatenate([self.pairs, pairs])
        self.figures = np.concatenate([self.figures, np.stack([n_a, n_b, n_links, n_links, best, counts], axis=1)])
        self.number.update(zip(new, range(len(self.number), len(self.figures))))
        self.chars += sum(map(len, new))

    def _texts(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray, n_b: np.ndarray) -> list[str]:
        """The groups of each stretch as text: numbers of the first tokens, then of the second."""
        words = np.zeros(len(a) + len(b), np.int64)
        a_follows, b_follows = np.zeros(len(a), np.int64), np.full(len(b), 2 * len(self.first_bytes))
        a_follows[a_last] = len(self.first_bytes)
        b_follows[b_last] += len(self.second_bytes)
        b_follows[np.cumsum(n_b)[n_b > 0] - 1] += len(self.second_bytes)
        # Tokens of the other kind that stand before each token.
        a_group = np.searchsorted(a_last, np.arange(len(a)))
        b_group = np.searchsorted(b_last, np.arange(len(b)))
        words[np.arange(len(a)) + np.append(0, b_last + 1)[a_group]] = a + a_follows
        words[np.arange(len(b)) + a_last[b_group] + 1] = b + b_follows
        texts = iter("".join(map(self.words.__getitem__, words.tolist())).split("\n"))
        return [next(texts) if n else "" for n in n_b.tolist()]

    def describe(self, numbers: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[str]]:
        """Sums of the figures of each text's stretches, and a digest of its groups."""
        sums, digests, start, flat = np.zeros((len(ends), len(FIGURES)), np.int64), [], 0, numbers.tolist()
        for row, end in enumerate(ends.tolist()):
            sums[row] = self.figures[numbers[start:end]].sum(axis=0)
            groups = ";".join(map(self.groups.__getitem__, flat[start:end]))
            digests.append(hashlib.sha256(groups.encode()).hexdigest() if groups else "")
            start = end
        return sums, digests

    def linked(self, seen: np.ndarray) -> pa.RecordBatch:
        """``pair`` and ``n`` of all stretches, each of which was seen so often."""
        keys, at = np.unique(self.pairs, return_inverse=True)
        total = np.zeros(len(keys), np.int64)
        np.add.at(total, at, np.repeat(seen, self.figures[:, FIGURES.index("n_links")]))
        return pa.RecordBatch.from_arrays([pa.array(keys[total > 0]), pa.array(total[total > 0])], names=["pair", "n"])


@lru_cache(maxsize=1)
def _aligner(spec: str, model: bytes) -> Aligner:
    return Aligner(spec, model)


def _linked_pairs(docs: DataFrame, files) -> DataFrame:
    """``pair`` and ``n``: pairs that each task linked and how often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        aligner.use(None)
        seen = np.zeros(0, np.int64)
        for batch in batches:
            for block in slices(batch):
                numbers, _ = aligner.cut(block.column("text").to_pylist())
                more = np.bincount(numbers, minlength=len(aligner.number))
                more[:len(seen)] += seen
                seen = more
                if aligner.chars > REMEMBERED_CHARS:
                    yield aligner.linked(seen)
                    aligner.forget()
                    seen = seen[:0]
        yield aligner.linked(np.pad(seen, (0, len(aligner.number) - len(seen))))

    return docs.select("text").mapInArrow(count, "pair long, n long")


def _tree_sum(parts: DataFrame, n_parts: int) -> DataFrame:
    """Add up the vectors of each segment, at most ``FAN_IN`` in a task at a time."""
    def add(table: pa.Table) -> pa.Table:
        vectors = [np.asarray(x.values) for x in table.column("counts")]
        return pa.table({"part": table.column("part")[:1], "segment": table.column("segment")[:1],
                         "counts": pa.array([np.sum(vectors, axis=0)], pa.list_(pa.int64()))})

    while n_parts > 1:
        n_parts = -(-n_parts // FAN_IN)
        parts = parts.withColumn("part", (F.col("part") / FAN_IN).cast("long")) \
            .groupBy("part", "segment").applyInArrow(add, parts.schema)
    return parts


def _counts(seen: DataFrame, index: KeyIndex, space: Workspace) -> np.ndarray:
    """How often each pair of ``index`` was linked, in the order of its hash."""
    shared = seen.sparkSession.sparkContext.broadcast(index)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(shared.value.keys), np.int64)
        for batch in batches:
            at = shared.value.find(np.asarray(batch.column("pair")))
            np.add.at(counts, at[at >= 0], np.asarray(batch.column("n"))[at >= 0])
        if counts.any():
            segments = [counts[i:i + SEGMENT] for i in range(0, len(counts), SEGMENT)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId()] * len(segments), pa.int64()),
                 pa.array(range(len(segments)), pa.int64()), pa.array(segments, pa.list_(pa.int64()))],
                names=["part", "segment", "counts"])

    parts = space.keep(seen.mapInArrow(fill, "part long, segment long, counts array<long>"), "vectors")
    last = parts.agg(F.max("part")).first()[0]
    whole = np.zeros(len(index.keys), np.int64)
    for row in _tree_sum(parts, (last or 0) + 1).toArrow().to_pylist():
        whole[row["segment"] * SEGMENT:][:len(row["counts"])] += row["counts"]
    shared.unpersist()
    return whole


def align_documents(docs: DataFrame, first_path: str, second_path: str,
                    table_pairs: int = TABLE_PAIRS) -> DataFrame:
    """Align the tokens of every whole ``text`` under two tokenizers.

    ``first_path`` is a local byte-level BPE file of ``tokenizers``, which reads a space
    and the text; ``second_path`` a local ``sentencepiece`` model with byte fallback that
    adds this space itself. Names of special tokens in a text are plain text.

    Returns for each row ``doc_id``; ``n_a`` and ``n_b``, its tokens; ``n_groups``, the
    stretches between places where both have a token's end; ``n_links``, pairs of tokens
    that end together; ``n_best``, links whose pair is linked in the corpus as often as
    any with that second token; ``count_sum``, the corpus-wide counts of all its links;
    and ``groups_sha256`` of ``a1,a2|b1;a3|b2``. A text that is null, empty or not given
    back byte by byte has no tokens: zeros and ``''``. Repeated rows count each time.

    The pair counts are broadcast in tables of ``table_pairs`` pairs. More pairs take
    more tables, and one further pass over the texts for each.
    """
    spark, space = docs.sparkSession, Workspace(docs.sparkSession, "token-alignment")
    with open(first_path, encoding="utf-8") as spec, open(second_path, "rb") as model:
        files = spark.sparkContext.broadcast((spec.read(), model.read()))
    seen = space.keep(_linked_pairs(docs, files), "pairs")
    distinct = space.keep(seen.select("pair").distinct(), "distinct")
    n_tables = -(-distinct.count() // table_pairs) or 1
    tables, highest = [], np.zeros(1 << 17, np.int64)
    for part in range(n_tables):
        inside = F.pmod(F.xxhash64("pair"), F.lit(n_tables)) == part
        index = KeyIndex(np.asarray(distinct.where(inside).toArrow().column("pair")))
        counts = _counts(seen.where(inside), index, space)
        np.maximum.at(highest, index.keys & SECOND, counts)
        tables.append(spark.sparkContext.broadcast((index, counts)))

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    figures = ", ".join(f"{name} long" for name in FIGURES)
    out = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    for table in tables:
        def describe(batches: Iterator[pa.RecordBatch], table=table) -> Iterator[pa.RecordBatch]:
            aligner = _aligner(*files.value)
            aligner.use(table.value, highest)
            for batch in batches:
                for block in slices(batch):
                    sums, digests = aligner.describe(*aligner.cut(block.column("text").to_pylist()))
                    for name in ("n_best", "count_sum"):
                        sums[:, FIGURES.index(name)] += np.asarray(block.column(name))
                    yield pa.RecordBatch.from_arrays(
                        [block.column("doc_id"), block.column("text"), *map(pa.array, sums.T), pa.array(digests, pa.string())],
                        names=["doc_id", "text", *FIGURES, "groups_sha256"])
                    if aligner.chars > REMEMBERED_CHARS:
                        aligner.forget()

        out = out.mapInArrow(describe, f"doc_id {doc_id}, text string, {figures}, groups_sha256 string")
    return out.drop("text")
