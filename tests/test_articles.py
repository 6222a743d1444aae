import string

import pyarrow.parquet as pq
import pytest

from dwelltide.functions.porter import stem
from dwelltide.plans import articles as a
from tests.compare import assert_same_rows

CASES = [
    (a.eligible_articles, a.ELIGIBLE_ARTICLES_SQL),
    (a.one_text_per_article, a.ONE_TEXT_PER_ARTICLE_SQL),
    (a.articles_in_date_range, a.ARTICLES_IN_DATE_RANGE_SQL),
    (a.article_lookup, a.ARTICLE_LOOKUP_SQL),
    (a.article_content_since, a.ARTICLE_CONTENT_SINCE_SQL),
    (a.views_with_content, a.VIEWS_WITH_CONTENT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_check_sql(spark, duck, sf_dir, fn, sql):
    assert assert_same_rows(fn(spark, sf_dir), duck, sql) > 0


def _python_tokens(text, stop, lemmas=None, stemming=True):
    table = str.maketrans("", "", string.punctuation)
    words = [w for w in text.translate(table).lower().split() if w not in stop]
    if stemming:
        words = [stem(w) for w in words]
    if lemmas is not None:
        words = [lemmas.get(w, w) for w in words]
    return words


@pytest.fixture(scope="module")
def corpus(sf_dir):
    arts = pq.read_table(f"{sf_dir}/articles.parquet").to_pylist()
    stop = {r["word"] for r in pq.read_table(f"{sf_dir}/stopword_list.parquet").to_pylist()}
    lem = {r["token"]: r["lemma"] for r in pq.read_table(f"{sf_dir}/lemma_pairs.parquet").to_pylist()}
    return arts, stop, lem


@pytest.mark.parametrize("fn,stemming,use_lemmas", [
    (a.article_tokens, False, False), (a.stemmed_tokens, True, False),
    (a.lemmatized_tokens, True, True)])
def test_tokens_match_python_reading(spark, sf_dir, corpus, fn, stemming, use_lemmas):
    arts, stop, lem = corpus
    want = {r["_id"]: _python_tokens(r["content"], stop, lem if use_lemmas else None, stemming)
            for r in arts if r["content"] is not None}
    got = {r["_id"]: list(r["tokens"]) for r in fn(spark, sf_dir).collect()}
    assert got.keys() == want.keys()
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, (bad[:2], [got[bad[0]][:20], want[bad[0]][:20]] if bad else None)


def test_light_profile_example(spark):
    from pyspark.sql import functions as F
    from dwelltide.functions.text import light_tokens
    df = spark.createDataFrame([("Don't  stop—the U.S. co-op!",)], "t string")
    got = df.select(light_tokens(F.col("t")).alias("x")).first().x
    assert got == ["dont", "stop—the", "us", "coop"]


def test_article_features_match_python_reading(spark, sf_dir, corpus):
    arts, stop, lem = corpus
    best = {}
    for r in arts:
        groups = r["publishGroupList"] or []
        first = groups[0]["countryCode"] if groups and groups[0] else None
        if r["newsLanguage"] != "english" or first != "IN":
            continue
        key = r["_id"].split("-")[0]
        c = r["createdAt"]
        rank = (c is not None, c.timestamp() if c else 0.0, r["_id"].encode())
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    want = {k: (_python_tokens(r["title"], stop, lem) if r["title"] else [])
            + (_python_tokens(r["content"], stop, lem) if r["content"] else [])
            for k, (_, r) in best.items()}
    got = {r.article_id: list(r.tokens) for r in a.article_features(spark, sf_dir).collect()}
    assert got == want
