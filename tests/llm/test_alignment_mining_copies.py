"""Token alignment, hard negatives and exact copies against brute-force readings.

All texts and vectors here are made up for the tests.
"""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dwelltide.llm import exact_dedup, queries
from dwelltide.llm.hard_negatives import close_negatives, mine_hard_negatives
from dwelltide.llm.perfect_hash import KeyIndex
from dwelltide.llm.token_alignment import Aligner, align_documents
from dwelltide.session import run_folder


@pytest.fixture(scope="module")
def tokenizers():
    return queries.tokenizer_file(), queries.tokenizer_file("piece_bpe_32k.model")


def odd_strings(n, seed=1):
    rng = random.Random(seed)
    parts = ["a", "b", " ", "  ", "\n", "\t", "1", ".", "'s", "é", "　", "\x1c", "\x85", "▁", "中文", "\x00",
             "<|endoftext|>", "<0x0A>", "</s>", " the", "\r\n", "🙂", "́", ");\r"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(n)]


def align_directly(aligner, text):
    """Groups and links of one text, encoded whole."""
    if not text:
        return [], [], [], []
    raw = (" " + text).encode()
    a = aligner.first.encode(" " + text, add_special_tokens=False).ids
    b = aligner.second.encode(text)
    a_bytes, b_bytes = [aligner.first_bytes[i] for i in a], [aligner.second_bytes[i] for i in b]
    if b"".join(a_bytes) != raw or b"".join(b_bytes) != raw:
        return [], [], [], []
    a_end = dict(zip(np.cumsum(list(map(len, a_bytes))).tolist(), range(len(a))))
    groups, links, i, j = [], [], 0, 0
    for n, end in enumerate(np.cumsum(list(map(len, b_bytes))).tolist()):
        if end in a_end:
            groups.append((a[i:a_end[end] + 1], b[j:n + 1]))
            links.append((a[a_end[end]], b[n]))
            i, j = a_end[end] + 1, n + 1
    return a, b, groups, links


@pytest.mark.parametrize("table_pairs", [1 << 21, 40])
def test_alignment_matches_whole_encodings(spark, tokenizers, table_pairs):
    texts = [None, "", " ", "plain words, plain words", "x" * 3000, "plain words " * 3000, *odd_strings(400)]
    with open(tokenizers[0], encoding="utf-8") as spec, open(tokenizers[1], "rb") as model:
        aligner = Aligner(spec.read(), model.read())
    expected = [align_directly(aligner, t) for t in texts]
    counts = Counter(link for *_, links in expected for link in links)
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_best int, pair int").repartition(5)
    if table_pairs == 40:
        table_pairs = -(-len(counts) // 3)
    got = {r.doc_id: r for r in align_documents(docs, *tokenizers, table_pairs=table_pairs).collect()}
    assert len(got) == len(texts)
    for i, (a, b, groups, links) in enumerate(expected):
        told = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert tuple(got[i])[1:] == (
            len(a), len(b), len(groups), len(links), sum(counts[x] == highest[x[1]] for x in links),
            sum(counts[x] for x in links), hashlib.sha256(told.encode()).hexdigest() if a else ""), repr(texts[i][:80])


def test_alignment_of_an_empty_table(spark, tokenizers):
    assert align_documents(spark.createDataFrame([], "doc_id long, text string"), *tokenizers).collect() == []


def test_key_index_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 50, 50_000))
    index = KeyIndex(keys)
    assert sorted(index.find(keys)) == list(range(len(keys)))
    strangers = np.setdiff1d(np.arange(1 << 14), keys)
    assert (index.find(strangers) == -1).all()
    assert index.words.nbytes * 8 < 6 * len(keys)
    assert len(KeyIndex(keys[:0]).find(keys)) == len(keys)


def brute_negatives(rows):
    """Anchors are the ids that 10 divides."""
    rows = [(i, l, v) for i, l, v in rows if None not in (i, l, v) and None not in v]
    out = []
    for anchor, label, query in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(query, v)), i, l) for i, l, v in rows if i != anchor)
        for top, positive in [(-s, i) for s, i, l in scored if l == label][:5]:
            close = [(-s, i) for s, i, l in scored if l != label and 30 * top <= -100 * s <= 90 * top][:10]
            out += [(anchor, positive, r + 1, i, top, s) for r, (s, i) in enumerate(close)]
    return sorted(out)


@pytest.mark.parametrize("anchors_per_pass", [4096, 7])
def test_hard_negatives_match_brute_force(spark, anchors_per_pass):
    rng = random.Random(5)
    rows = [(i, rng.randrange(3), [rng.randint(-9, 9) + 4 * (i % 3) for _ in range(19)]) for i in range(400)]
    rows += [(400 + i, 1, [5] * 19) for i in range(60)]  # ties
    rows += [(500, None, [1] * 19), (510, 1, None), (520, 1, [1, None]), (530, 2, []), (540, 2, [7] * 11), (550, 9, [1])]
    vectors = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, label int, vector array<int>, rank int").repartition(4)
    found = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, anchors_per_pass=anchors_per_pass)
    assert sorted(map(tuple, found.collect())) == brute_negatives(rows)
    assert len(brute_negatives(rows)) > 1000


def test_hard_negatives_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, vector array<int>")
    assert mine_hard_negatives(empty, F.col("vec_id") % 10 == 0).collect() == []


@pytest.mark.parametrize("keep,slots", [("smallest", 256), ("largest", 3)])
def test_copies_match_brute_force(spark, keep, slots):
    rng = random.Random(2)
    long = "same start " * 500
    texts = [None, "", " ", "a", "A", "a ", long + "x", long + "y", long + "x"] + ["hot"] * 300 \
        + [rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(200)]
    rows = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    choose = min if keep == "smallest" else max
    expected = sorted((i, choose(g), len(g), i == choose(g), hashlib.sha256(t.encode()).hexdigest())
                      for t, g in groups.items() for i in g)
    docs = spark.createDataFrame([(*r, 0, "") for r in rows], "doc_id long, text string, slot int, head string").repartition(6)
    found = exact_dedup.mark_copies(docs, keep, slots=slots)
    assert sorted(map(tuple, found.collect())) == expected


def test_copies_of_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    for slots in (256, 1):
        got = exact_dedup.mark_copies(docs, slots=slots).collect()
        assert sorted((r.keep_id or 0, r.group_size) for r in got) == [(0, 2), (0, 2), (1, 3), (1, 3), (1, 3)]
        assert sorted(r.keep_id or 0 for r in got if r.kept) == [0, 1]
    assert exact_dedup.mark_copies(docs.limit(0)).collect() == []


def test_queries_over_a_small_folder(spark):
    root = run_folder(spark, "test-queries")
    texts = ["one two", "one two", None]
    spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").write.parquet(f"{root}/documents.parquet")
    assert {(r.doc_id, r.keep_id, r.kept) for r in queries.exact_copies(spark, root).collect()} == \
        {(0, 1, False), (1, 1, True), (2, 2, True)}
    aligned = {r.doc_id: r for r in queries.aligned_tokens(spark, root).collect()}
    assert aligned[0].n_links == 2 and aligned[0].count_sum == 4 and aligned[2].groups_sha256 == ""


def test_negatives_of_embeddings(spark):
    rng = random.Random(4)
    rows = [(i, i % 2, [rng.randint(-40, 90) / 64 for _ in range(6)]) for i in range(301)] + [(400, 1, [float("nan")] * 3), (500, 1, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    expected = [x for x in brute_negatives([(i, l, [int(256 * x // 1) for x in v]) for i, l, v in rows[:301]]) if x[0] % 100 == 0]
    assert sorted(map(tuple, close_negatives(vectors).collect())) == expected and expected
