"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, pages and labels here are made up for the tests.
"""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dwelltide.llm import bpe, decontaminate, html_text, language_id, licenses, queries, quality_rules, substring_dedup, warc
from dwelltide.llm.graph import connected_components
from dwelltide.llm.near_duplicates import link_documents
from dwelltide.llm.quality_model import fit_quality, score_quality
from dwelltide.llm.tables import Workspace
from dwelltide.session import run_folder

ODD_TEXTS = [None, "", "   \n\t ", "one", "É à b c", "a " * 4000, "the same text", "the same text"]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts, **more):
    """Documents 0, 1, ... with a column whose name the operators use inside."""
    rows = [(i, t, *(v[i] for v in more.values()), i) for i, t in enumerate(texts)]
    types = "".join(f", {name} {'string' if name == 'lang' else 'int'}" for name in more)
    return spark.createDataFrame(rows, f"doc_id long, text string{types}, component long")


def copies(seed=3):
    """Texts with exact copies, near copies and moved passages."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    base = [[rng.choice(vocabulary) for _ in range(rng.randint(20, 160))] for _ in range(12)]
    texts = [" ".join(b) for b in base]
    for _ in range(60):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        if rng.random() < 0.3:
            words += rng.choice(base)[:50]
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("length,percent", [(3, 90), (5, 80)])
def test_near_duplicates_match_brute_force(spark, length, percent):
    texts = copies() + ODD_TEXTS
    sets = []
    for text in texts:
        w = words_of((text or "").replace("W", "w"))
        sets.append({tuple(w[i:i + length]) for i in range(max(1, len(w) - length + 1))} if w else set())
    parent = list(range(len(texts)))

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = root(i), root(j)
                parent[max(x, y)] = min(x, y)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(documents(spark, texts), length, percent).collect()}
    assert got == {i: (len(s), root(i)) for i, s in enumerate(sets)}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 102), (102, 101)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges, Workspace(spark, "test")).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}


def test_repeats_match_brute_force(spark):
    texts = copies(4) + ODD_TEXTS
    split = [words_of(t) for t in texts]
    runs = Counter(tuple(w[i:i + 35]) for w in split for i in range(len(w) - 34))
    got = {r.doc_id: r for r in substring_dedup.remove_repeats(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, w in enumerate(split):
        gone = {j + k for j in range(len(w) - 34) if runs[tuple(w[j:j + 35])] > 1 for k in range(35)}
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert words_of(got[i].text) == [x for j, x in enumerate(w) if j not in gone]
        if not gone:
            assert got[i].text == texts[i]


def test_leaks_are_found_when_reordered(spark):
    item = "red green blue black white seven eight nine ten eleven twelve thirteen one two three four five six"
    w = item.split()
    texts = ["before " + item.upper() + " after", " ".join(w[9:] + ["between"] + w[:9]), " ".join(w[:5]),
             "nothing of it here at all today", *ODD_TEXTS]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.matched_words, r.tiles)
           for r in decontaminate.find_leaks(documents(spark, texts), benchmark).collect()}
    assert got == {(0, 7): (18, 1), (1, 7): (18, 2)}


def test_leaks_of_items_with_repeated_and_null_ids(spark):
    texts = [" ".join(f"{x}{i}" for i in range(12)) for x in "abc"]
    benchmark = spark.createDataFrame([(1, texts[0]), (1, texts[1]), (None, texts[2])], "item_id long, text string")
    got = decontaminate.find_leaks(documents(spark, [*texts, " ".join(texts[:2])]), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.coverage) for r in got} == {(0, 1, 1.0), (1, 1, 1.0), (2, None, 1.0), (3, 1, 1.0)}
    assert len(got) == 4


def test_bpe_equals_the_tokenizers_library(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ODD_TEXTS + copies()[:20] + [
        "a<|endoftext|>b", "it's WE'LL 'tis 12½ ²³", "漢字 かな 😀👍🏽 é", "\x1c\x1d\x85 x", "aaaa" * 50, "!?!?!? ....", "a  b   c \n\n d  "]
    reference = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in bpe.encode_documents(documents(spark, texts), path).collect()}
    for i, text in enumerate(texts):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == ids
        assert got[i].decoded == reference.decode(ids, skip_special_tokens=False)


def test_languages_on_held_out_texts(spark):
    words = {"aa": "lo mira sentado casa perro verde", "bb": "zug haus kraut schnell wunder berg",
             "cc": "это текст про новый город река"}
    rng = random.Random(1)
    langs = [rng.choice(sorted(words)) for _ in range(120)]
    docs = documents(spark, [" ".join(rng.choices(words[x].split(), k=12)) for x in langs], lang=langs)
    model = language_id.fit_languages(docs.where("doc_id % 4 != 0"))
    got = language_id.identify_languages(docs.where("doc_id % 4 = 0"), model, keep=("doc_id", "lang")).collect()
    assert all(r.lang == r.lang_pred and not r.rejected and 0 <= r.score <= 1 for r in got)
    other = language_id.identify_languages(documents(spark, [None, "", "12 3!", "漢字仮名"]), model).collect()
    assert [r.lang_pred for r in other[:3]] == ["und"] * 3 and all(r.rejected for r in other)
    nothing = language_id.fit_languages(docs.where("false"))
    assert {r.lang_pred for r in language_id.identify_languages(docs, nothing).collect()} == {"und"}


def test_an_unknown_language_in_a_known_script_is_rejected(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").where("text rlike '[a-zA-Z]'")
    model = language_id.fit_languages(docs.where("lang != 'fr' and doc_id % 4 != 0"))
    found = language_id.identify_languages(docs.where("doc_id % 4 = 0 or lang = 'fr'"), model, keep=("lang",))
    share = {r.unknown: r.share for r in found.groupBy((F.col("lang") == "fr").alias("unknown"))
             .agg(F.avg(F.col("rejected").cast("int")).alias("share")).collect()}
    assert share[True] > 0.9 and share[False] < 0.01


def test_a_language_with_very_many_texts_is_learned(spark):
    docs = spark.range(5_000_000).selectExpr("id as doc_id", "'zug haus kraut' as text", "'bb' as lang")
    assert set(language_id.fit_languages(docs, rows_per_language=4).languages) == {"bb"}


def test_quality_model_on_held_out_texts(spark):
    rng = random.Random(2)
    good = [i % 3 > 0 for i in range(150)]
    texts = [" ".join(rng.choices("some plain words that are fine to read".split(), k=30)) if g
             else " ".join(x + "$$" for x in rng.choices("some plain words that are fine".split(), k=30)) for g in good]
    docs = documents(spark, texts + [None, ""])
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good)] + [(0, None), (None, 1)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in score_quality(docs, fit_quality(docs, labels.where("doc_id % 5 != 0"))).collect()}
    assert len(got) == len(texts) + 2
    assert all((got[i] >= 0.5) == g for i, g in enumerate(good) if i % 5 == 0)
    assert fit_quality(docs, labels.where("quality = 1")) is None


def test_quality_counts_match_brute_force(spark):
    texts = ODD_TEXTS + ["a b c a b c\nx | y\nx | y\n\nx | y", "# $ % <b> é*é", " ".join(f"w{i}" for i in range(60))]
    docs = documents(spark, texts)
    for r in quality_rules.judge_documents(docs, docs.where("false")).collect():
        text = texts[r.doc_id] or ""
        w = words_of(text)
        windows = Counter(zip(w, w[1:], w[2:]))
        covered = {i + k for i, x in enumerate(zip(w, w[1:], w[2:])) if windows[x] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if words_of(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(w) < 50 or 2 * len(covered) > len(w)) and r.kept == (not r.base_failed)


def test_every_good_document_is_trusted(spark, tmp_path):
    docs = spark.range(6000).selectExpr("id as doc_id", "concat('word', id % 700, ' and word', id % 11) as text")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "int(doc_id % 12 > 0) as quality").write.parquet(f"{tmp_path}/labels.parquet")
    got = queries.document_rules(spark, str(tmp_path))
    expected = quality_rules.judge_documents(docs, docs.where("doc_id % 12 > 0"))
    assert {r.doc_id: r.log_ratio for r in got.collect()} == {r.doc_id: r.log_ratio for r in expected.collect()}


def test_licence_expressions():
    assert licenses.to_postfix("MIT OR GPL-2.0 AND ISC WITH x */") == ["MIT", "GPL-2.0", "ISC", "x", "with", "and", "or"]
    assert licenses.to_postfix("(MIT OR ISC) AND GPL-2.0") == ["MIT", "ISC", "or", "GPL-2.0", "and"]
    assert licenses.to_postfix("((MIT AND") == ["MIT"] and licenses.to_postfix(") MIT") == []
    found = licenses.scan_text("// SPDX-License-Identifier: MIT AND GPL-2.0\nLicensed under CC BY. cc by-nc")
    assert found["permissive"] is False and found["labels"] == "GPL-2.0,MIT,cc-by"
    assert (found["n_base"], found["first_word"], found["last_word"]) == (2, 10, 12)


def test_main_text_of_a_page_without_article_element():
    long = "This is one of the paragraphs that tell the story of the town and of its people. "
    page = f"""<!doctype html><html><head><title>T</title><script>"<p>no</p>"</script></head><body>
      <header><h1>Site</h1></header><ul class="top-menu"><li><a href=/>Home</a></ul>
      <div id=story><h2>A &amp; B</h2><p>{long}<p>Short.<p>{long * 2}</div>
      <aside><p>{long}</aside><div class="comments"><p>{long}</div><form><p>{long}</form><footer>&copy; us</footer>"""
    assert html_text.main_text(page).split("\n") == ["A & B", long.strip(), "Short.", (long * 2).strip()]
    assert html_text.main_text("") == "" and html_text.main_text("<nav><p>x") == ""
    assert html_text.main_text("<article><p>a\n b<br>c</p><div class=ad>d</div>e") == "a b c\ne"


def test_main_text_is_not_decided_by_an_article_element_alone():
    long = "This is one of the paragraphs that tell the story of the town and of its people."
    teaser = f"<article><h3>Next week</h3></article><div><h1>Town</h1><p>{long}</p><p>{long}</p></div>"
    assert html_text.main_text(teaser).split("\n") == ["Town", long, long]
    links = "".join(f"<li><a href=/{i}>Another headline of the day</a></li>" for i in range(5))
    row = " | ".join(f"<a href=/{i}>Another headline of the day</a>" for i in range(5))
    page = f"<nav>Home</nav><main><h1><a href=/>Town</a></h1><p>{long}</p><p>{long}</p><ul>{links}</ul><p>{row}</p></main>"
    assert html_text.main_text(page).split("\n") == ["Town", long, long]
    table = " ".join(f"row{i}" for i in range(20))
    assert html_text.main_text(f"<nav>Home</nav><article><p>{long}</p><pre>{table}</pre></article>") == f"{long}\n{table}"
    assert html_text.main_text(f"<article><p>A short note.</p><ul>{links}</ul></article>") == "A short note."


@pytest.mark.parametrize("around", ["div class=content-sidebar-wrap", "div class='page has-sidebar'", "form id=aspnet"])
def test_main_text_inside_a_part_named_like_another(around):
    long = "This is one of the paragraphs that tell the story of the town and of its people."
    page = f"""<p>Site</p><{around}><main><h1>Town</h1><p>{long}</p><p>{long}</p></main><div class=sidebar><p>{long}</p></div>
      </{around.split()[0]}><div class=comments>{f"<p>{long}</p>" * 9}</div><div class=cookie-notice><p>{long}</p></div>"""
    assert html_text.main_text(page).split("\n") == ["Town", long, long]
    assert html_text.main_text(page.replace("main>", "div>")).split("\n")[-3:] == ["Town", long, long]
    assert html_text.main_text(f"<div class=ad><p>{long}</div><article><p>Short.</article>") == "Short."


@pytest.mark.parametrize("long", [
    "Miasto leży nad rzeką, która przez wiele lat była granicą, i dlatego mieszkańcy nie budowali mostów aż do wojny.",
    "Город стоит на реке, которая много лет была границей, и поэтому жители не строили мостов до самой войны.",
    "Bærinn stendur við ána sem lengi var landamæri, þess vegna byggðu íbúarnir engar brýr fyrr en eftir stríðið mikla.",
    "这座城市位于河边，这条河多年来一直是边界，因此居民直到战争结束后才开始修建桥梁，如今桥梁已成为城市的象征。"])
def test_main_text_in_further_languages(long):
    assert html_text.main_text(f"<nav><p>x</nav><div><p>{long}</p><p>{long}</p></div><footer>y</footer>") == f"{long}\n{long}"


def test_archive_gives_back_every_record(spark):
    html = ["x" * 1000, "x" * 1000, "é" * 600, "x" * 999, "x" * 999, None, "", "a\r\n\r\nb"]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://h/{i}\r\nX: y", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    folder = run_folder(spark, "test-archive")
    warc.write_archive(pages, folder)
    assert spark.read.parquet(f"{folder}/payloads").count() == 5
    archive = warc.read_archive(spark, folder)
    field = lambda name: warc.header_value(F.col("header"), name)
    got = {r.id: r for r in archive.select(warc.page_number(field("WARC-Record-ID")).alias("id"), field("WARC-Type").alias("type"),
                                           warc.page_number(field("WARC-Refers-To")).alias("refers"), "*").collect()}
    for i, h in enumerate(html):
        body = (h or "").encode()
        assert bytes(got[i].payload) == body and got[i].payload_bytes == len(body) and got[i].verified
        assert got[i].payload_digest == hashlib.sha1(body).hexdigest()
        assert (got[i].type, got[i].refers) == (("revisit", 1) if i == 0 else ("response", None))
        head, http = got[i].header.split("\r\n\r\n", 1)
        assert int(re.search(r"Content-Length: (\d+)$", head)[1]) == len(http) + (0 if i == 0 else len(body))


def test_empty_tables(spark):
    docs = documents(spark, [None]).where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for result in (link_documents(docs), substring_dedup.remove_repeats(docs), decontaminate.find_leaks(docs, benchmark),
                   bpe.encode_documents(docs, path), licenses.scan_licences(docs), quality_rules.judge_documents(docs, docs),
                   score_quality(docs, fit_quality(docs, labels))):
        assert result.count() == 0
