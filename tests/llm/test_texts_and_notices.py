"""Main texts, licence notices and benchmark leaks against plain readings of the same rules.

All pages, notices and questions are made up for the test."""

import random
import re

import numpy as np
import pytest

from dwelltide.llm import decontaminate, html_text, licenses

LONG = "This is one of the paragraphs that tell the story of the town and of its people."


@pytest.mark.parametrize("beside", [
    "<div class=gdpr-bar><p>{}</p></div>", "<section class=teasers><h3>More</h3><p>{}</p></section>",
    "<div class=dfp-slot><p>{}</p></div>", "<div class=user-posts><p>{}</p><p>Me too.</p></div>"])
def test_prose_beside_an_article_is_left_out(beside):
    page = f"<nav>Home</nav><article><h1>Town</h1><p>{LONG}</p><p>{LONG}</p></article>{beside.format(LONG)}<footer>us</footer>"
    assert html_text.main_text(page) == f"Town\n{LONG}\n{LONG}"
    assert html_text.main_text(f"{beside.format(LONG)}<main><p>{LONG}</p><p>{LONG}</p></main>") == f"{LONG}\n{LONG}"


def test_main_text_of_odd_rows(spark):
    article = f"<article><p>{LONG}</p></article>"
    html = [None, "", " ", article, article, "<article>" + f"<p>{LONG}</p>" * 20_000, "<" * 1000, "plain"]
    pages = spark.createDataFrame([(i % 7, None, h, "x") for i, h in enumerate(html)],
                                  "page_id long, url string, html string, text string")
    found = html_text.extract_main_text(pages).collect()
    assert sorted((r.page_id, r.text) for r in found) == sorted((i % 7, html_text.main_text(h or "")) for i, h in enumerate(html))
    assert max(len(r.text) for r in found) == 20_000 * (len(LONG) + 1) - 1
    assert html_text.extract_main_text(pages.limit(0)).collect() == []


@pytest.mark.parametrize("text,labels,permissive", [
    ("SPDX-License-Identifier: MIT.", "MIT", True),
    ("SPDX-License-Identifier: see LICENSE", "", None),
    ("License-Expression: MIT and is free", "MIT", True),
    ("SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0 OR Apache-2.0", "Apache-2.0,Classpath-exception-2.0,GPL-2.0-only", True),
    ("SPDX-License-Identifier: LicenseRef-Own AND MIT", "LicenseRef-Own,MIT", False),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy", "MIT", None),
    ("Redistribution and use in source and binary forms, with or without", "BSD", None)])
def test_licence_statements(text, labels, permissive):
    found = licenses.scan_text(text)
    assert (found["labels"], found["permissive"]) == (labels, permissive)


def test_notices_match_a_word_by_word_count(spark):
    rng = random.Random(8)
    words = "cc by general public license all rights reserved MIT Gpl é".split()
    texts = [rng.choice([" ", ", ", "\n"]).join(rng.choice(words) for _ in range(rng.randrange(60))) for _ in range(200)]
    texts += [None, "", "CC  by", "cc by cc by", "cc byé", "All rights reserved. " * 20_000]
    docs = spark.createDataFrame([(i // 2, t, "") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    expected = []
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        at = [(j, label) for phrase, label in licenses.BASE_PHRASES.items() for j in range(len(w))
              if w[j:j + phrase.count(" ") + 1] == phrase.split()]
        places = [j for j, _ in at]
        expected.append((i // 2, len(w), len(at), min(places, default=-1), max(places, default=-1), ",".join(sorted({l for _, l in at}))))
    found = licenses.scan_licences(docs).na.fill(-1).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert licenses.scan_licences(docs.limit(0)).collect() == []


def longest_stretches(item, text, least):
    """Words of ``item`` covered by marking the longest common free stretch again and again."""
    item, text, covered = list(item), list(text), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] is not None:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return covered
        item[i:i + n], text[j:j + n], covered = [None] * n, [None] * n, covered + n


def test_leaks_match_brute_force_where_items_share_usual_words(spark):
    rng = random.Random(6)
    usual = "which of the following statements is true".split()
    items = [usual + [f"w{rng.randrange(40)}" for _ in range(rng.choice([3, 7, 12, 20]))] for _ in range(12)] + [usual, usual[:4]]
    texts = []
    for _ in range(60):
        parts = [usual] + [rng.choice(items)[a:a + rng.randint(4, 14)] for a in (0, 5, 9) if rng.random() < 0.6]
        rng.shuffle(parts)
        texts.append([w for part in parts for w in [*part, f"x{rng.randrange(9)}"]])
    expected = {(d, i): n for d, text in enumerate(texts) for i, item in enumerate(items)
                if (n := longest_stretches(item, text, 5)) / len(item) >= 0.5}
    docs = spark.createDataFrame([(d, " ".join(t), 0) for d, t in enumerate(texts)], "doc_id long, text string, seed int").repartition(3)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = decontaminate.find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id): r.matched_words for r in found} == expected and len(found) == len(expected) > 60


def test_usual_runs_of_an_item_make_no_pairs():
    frequency = np.array([900, 900, 900] + [1] * 13)
    assert decontaminate._rare_places(frequency, 20, 5, 0.5).tolist() == [False] * 5 + [True] * 11
    assert decontaminate._rare_places(frequency[:3], 7, 5, 0.5).all()
