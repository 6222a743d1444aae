"""Byte-level BPE encoding and decoding with shared work for shared prefixes.

The last token of a text's BPE encoding is fixed by the text alone, and dropping
it leaves the encoding of what stands before it. One token number per prefix is
therefore a complete state: words are put in order, which visits the trie of
their prefixes depth first, and each trie node gets its last token from the
states above it. Encodings are read off by stepping back from token to token.

The tokenizer file gives the vocabulary and the merges; nothing is trained.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from dwelltide.llm.blocks import slices

#: Pieces that merges never cross: letters, contractions, numbers, other signs, white space.
PIECES = regex.compile(
    r" ?\p{L}+|'(?:[stmd]|re|ve|ll)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same pieces, found faster, for texts without any character of ``UNUSUAL``.
COMMON_PIECES = re.compile(
    r" ?[^\W\d_]++|'(?:[stmd]|re|ve|ll)| ?\d++| ?(?:[^\s\w]|_)++|\s+(?!\S)|\s+")
UNUSUAL = re.compile("[\x1c-\x1f\xb2\xb3\xb9\xbc-\xbe\u0250-\U0010ffff]")
#: A task forgets the encodings it remembers when they reach this number of pieces. Its
#: worker keeps what is left, and what that took, while it runs tasks of other jobs.
REMEMBERED_PIECES = 250_000
#: The same for the token pairs it has judged, which are smaller and take longer to find again.
REMEMBERED_PAIRS = 400_000
NEVER = 1 << 60


def _pieces(text: str) -> list[str]:
    return (PIECES if UNUSUAL.search(text) else COMMON_PIECES).findall(text)


def _byte_of_symbol() -> dict[str, int]:
    """The vocabulary file writes each byte as one printable character."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BpeCodec:
    """Encode and decode with the vocabulary and merges of a ``tokenizers`` JSON file."""

    def __init__(self, spec: str) -> None:
        data = json.loads(spec)
        model, split = data["model"], data["pre_tokenizer"] or {}
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") \
                or data["normalizer"] or model.get("ignore_merges"):
            raise ValueError("only byte-level BPE without a normalizer or prefix space is supported")
        symbols = _byte_of_symbol()
        vocab = {bytes(symbols[c] for c in token): i for token, i in model["vocab"].items()}
        self.ids = vocab
        self.longest = max(map(len, vocab))
        self.merged: dict[tuple[int, int], int] = {}
        parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = (bytes(symbols[c] for c in x) for x in (pair.split(" ") if isinstance(pair, str) else pair))
            self.merged[vocab[a], vocab[b]] = rank
            parts.setdefault(vocab[a + b], (vocab[a], vocab[b], rank))
        self.right_edge = {i: self._edge(i, parts, 1) for i in vocab.values()}
        self.left_edge = {i: self._edge(i, parts, 0) for i in vocab.values()}
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.special_pattern = re.compile(
            "(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") \
            if self.special else None
        self.bytes_of = {i: b for b, i in vocab.items()} | {i: s.encode() for s, i in self.special.items()}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}

    @staticmethod
    def _edge(token: int, parts: dict, side: int) -> list[tuple[int, int]]:
        """Tokens that stood at one end of ``token`` while it was merged, each with
        the rank of the merge that ended it."""
        found, until = [(token, NEVER)], NEVER
        while token in parts:
            until, token = parts[token][2], parts[token][side]
            found.append((token, until))
        return found

    def stand_together(self, a: int, b: int) -> bool:
        """Whether BPE leaves ``a`` followed by ``b`` as they are: no merge over their
        border comes before the merges that hide the border's two sides. Among equal
        merges the leftmost goes first."""
        for x, x_until in self.right_edge[a]:
            for y, y_until in self.left_edge[b]:
                rank = self.merged.get((x, y), NEVER)
                if rank < x_until and rank <= y_until and rank != NEVER:
                    return False
        return True

    def encode_pieces(self, pieces: set[str]) -> Iterator[tuple[str, tuple[int, ...]]]:
        """Encode distinct pieces in one depth-first walk over the trie of their prefixes."""
        ids, pairs, longest = self.ids, self.pairs, self.longest
        last, before = [-1], b""  # the state of each prefix on the current branch
        for word, piece in sorted((p.encode(), p) for p in pieces):
            shared = 0
            for x, y in zip(word, before):
                if x != y:
                    break
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for start in range(max(0, end - longest), end):
                    token = ids.get(word[start:end])
                    if token is None:
                        continue
                    if start == 0:
                        break
                    pair = (last[start], token)
                    fits = pairs.get(pair)
                    if fits is None:
                        fits = pairs[pair] = self.stand_together(*pair)
                    if fits:
                        break
                last.append(token)
            before, end, out = word, len(word), []
            while end:
                out.append(last[end])
                end -= len(self.bytes_of[last[end]])
            yield piece, tuple(reversed(out))

    def forget(self) -> None:
        """Drop remembered encodings and token pairs once there are too many of them."""
        self.known = {} if len(self.known) > REMEMBERED_PIECES else self.known
        self.pairs = {} if len(self.pairs) > REMEMBERED_PAIRS else self.pairs

    def encode(self, texts: list[str]) -> list[array]:
        """Token numbers of each text."""
        cut = [self._cut(text) for text in texts]
        new = {p for pieces in cut for p in pieces}
        self.forget()
        new.difference_update(self.known)
        specials = new & self.special.keys()
        self.known.update((s, (self.special[s],)) for s in specials)
        self.known.update(self.encode_pieces(new - specials))
        return [array("i", chain.from_iterable(map(self.known.__getitem__, pieces))) for pieces in cut]

    def _cut(self, text: str) -> list[str]:
        if not self.special_pattern or not any(s in text for s in self.special):
            return _pieces(text)
        return list(chain.from_iterable(
            [part] if i % 2 else _pieces(part)
            for i, part in enumerate(self.special_pattern.split(text))))

    def decode(self, ids: array) -> str:
        """The text of token numbers; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _codec(spec: str) -> BpeCodec:
    return BpeCodec(spec)


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode the whole ``text`` of every row.

    ``tokenizer_path`` is a local ``tokenizers`` JSON file of the byte-level BPE
    kind; its content travels with the tasks. Returns ``doc_id``, ``ids``
    (array of int) and ``decoded``, one row per input row. A null text counts as
    empty and gives no ids; a special token's name inside a text is that token.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(spec.value)
        for batch in batches:
            for block in slices(batch):
                ids = codec.encode(["" if t is None else t for t in block.column("text").to_pylist()])
                ends = pa.array([0, *map(len, ids)], pa.int32())
                flat = array("i")
                for x in ids:
                    flat.extend(x)
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"),
                     pa.ListArray.from_arrays(pc.cumulative_sum(ends),
                                              pa.array(memoryview(flat), pa.int32())),
                     pa.array(map(codec.decode, ids), pa.string())],
                    names=["doc_id", "ids", "decoded"])
        codec.forget()

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {doc_id}, ids array<int>, decoded string")
