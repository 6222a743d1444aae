"""Text preparation with dictionaries of different sizes."""

from dwelltide.operators.text import TextPrep


def test_a_large_dictionary_changes_nothing(spark):
    texts = spark.createDataFrame(
        [(f"a{i}", f"The cats {i} of towns", None if i % 3 else "Running, running and the geese") for i in range(50)],
        "article_id string, title string, content string")
    stop, lemmas = ["the", "of", "and"], [("gees", "goose"), ("town", "city")]
    found = []
    for extra in (0, 50_000):
        words = spark.createDataFrame([(w,) for w in stop + [f"zz{i}" for i in range(extra)]], "word string")
        pairs = spark.createDataFrame(lemmas + [(f"zz{i}", "z") for i in range(extra)], "token string, lemma string")
        rows = TextPrep(words, pairs).prepare(texts, "article_id", ["title", "content"]).collect()
        found.append({r.article_id: r.tokens for r in rows})
    assert found[0] == found[1]
    assert found[0]["a3"] == ["cat", "3", "city", "run", "run", "goose"] and found[0]["a4"] == ["cat", "4", "city"]
