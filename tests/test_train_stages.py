import string
from collections import Counter

import pyarrow.parquet as pq
import pytest

from dwelltide.functions.porter import stem
from dwelltide.plans import train as t
from tests.compare import assert_same_rows

CASES = [
    (t.train_view_ingest, t.TRAIN_VIEW_INGEST_SQL),
    (t.engaged_cohort_views, t.ENGAGED_COHORT_VIEWS_SQL),
    (t.active_device_views, t.ACTIVE_DEVICE_VIEWS_SQL),
    (t.cohort_refresh, t.COHORT_REFRESH_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_check_sql(spark, duck, sf_dir, fn, sql):
    assert assert_same_rows(fn(spark, sf_dir), duck, sql) > 0


def _prepare(text, stop, lemmas, stemming=True):
    if text is None:
        return []
    words = [w for w in text.translate(str.maketrans("", "", string.punctuation)).lower().split()
             if w not in stop]
    if stemming:
        words = [lemmas.get(stem(w), stem(w)) for w in words]
    return words


@pytest.fixture(scope="module")
def article_words(sf_dir):
    arts = pq.read_table(f"{sf_dir}/articles.parquet").to_pylist()
    stop = {r["word"] for r in pq.read_table(f"{sf_dir}/stopword_list.parquet").to_pylist()}
    lem = {r["token"]: r["lemma"] for r in pq.read_table(f"{sf_dir}/lemma_pairs.parquet").to_pylist()}
    best = {}
    import datetime as dt
    lo = dt.datetime(2026, 11, 12, tzinfo=dt.timezone.utc)
    hi = dt.datetime(2026, 11, 16, tzinfo=dt.timezone.utc)
    for r in arts:
        groups = r["publishGroupList"] or []
        first = groups[0]["countryCode"] if groups and groups[0] else None
        c = r["createdAt"]
        if r["newsLanguage"] != "english" or first != "IN" or c is None or not (lo < c < hi):
            continue
        key = r["_id"].split("-")[0]
        rank = (c, r["_id"].encode())
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    return {k: _prepare(r["title"], stop, lem) + _prepare(r["content"], stop, lem)
            for k, (_, r) in best.items()}


def test_documents_are_token_multisets(spark, duck, sf_dir, article_words):
    rows = duck.sql(t.ENGAGED_COHORT_VIEWS_SQL).fetchall()
    want, weighted = {}, {}
    for device, article, dwell in rows:
        words = article_words.get(article, [])
        want.setdefault(device, Counter()).update(words)
        w = int(min(100.0, dwell) / 8) + 1
        weighted.setdefault(device, Counter()).update(words * w)
    got = {r.device_id: Counter(r.tokens) for r in t.device_token_documents(spark, sf_dir).collect()}
    assert got == want
    got_w = {r.device_id: Counter(r.tokens) for r in t.dwell_weighted_documents(spark, sf_dir).collect()}
    assert got_w == weighted


def test_term_counts_match_documents(spark, sf_dir):
    docs = {r.device_id: Counter(r.tokens) for r in t.device_token_documents(spark, sf_dir).collect()}
    totals = Counter()
    for c in docs.values():
        totals.update(c)
    vocab = sorted(totals, key=lambda term: (-totals[term], term.encode()))[:262144]
    index = {term: i for i, term in enumerate(vocab)}
    want = {(d, term, index[term], n) for d, c in docs.items() for term, n in c.items()}
    got = {(r.device_id, r.term, r.term_index, r["count"])
           for r in t.device_term_counts(spark, sf_dir).collect()}
    assert got == want


def test_mean_rule_documents_match_python_reading(spark, duck, sf_dir):
    import datetime as dt
    rows = duck.sql(t.TRAIN_VIEW_INGEST_SQL).fetchall()
    cohort = {r[0] for r in duck.sql("SELECT deviceId FROM cohort_devices WHERE deviceId IS NOT NULL").fetchall()}
    stop = {r["word"] for r in pq.read_table(f"{sf_dir}/stopword_list.parquet").to_pylist()}
    sums, counts = {}, Counter()
    for _, article, dwell in rows:
        if dwell is not None:
            sums[article] = sums.get(article, 0.0) + dwell
            counts[article] += 1
    lo = dt.datetime(2026, 11, 12, tzinfo=dt.timezone.utc)
    hi = dt.datetime(2026, 11, 16, tzinfo=dt.timezone.utc)
    best = {}
    for r in pq.read_table(f"{sf_dir}/articles.parquet").to_pylist():
        groups = r["publishGroupList"] or []
        first = groups[0]["countryCode"] if groups and groups[0] else None
        c = r["createdAt"]
        if r["newsLanguage"] != "english" or first != "IN" or c is None or not (lo < c < hi):
            continue
        key = r["_id"].split("-")[0]
        if key not in best or (c, r["_id"].encode()) > best[key][0]:
            best[key] = ((c, r["_id"].encode()), r)
    words = {k: _prepare(r["title"], stop, {}, stemming=False) + _prepare(r["content"], stop, {}, stemming=False)
             for k, (_, r) in best.items()}
    want = {}
    for device, article, dwell in rows:
        if dwell is None or not counts[article]:
            continue
        mean = sums[article] / counts[article]
        if dwell > mean and device in cohort and article in words:
            want.setdefault(device, Counter()).update(words[article])
    got = {r.device_id: Counter(r.tokens) for r in t.mean_rule_documents(spark, sf_dir).collect()}
    assert got == want


def test_article_window_follows_the_run_date(spark, sf_dir):
    from datetime import date, timedelta
    inputs = t.load_inputs(spark, sf_dir)
    rows = pq.read_table(f"{sf_dir}/articles.parquet", columns=["_id", "createdAt"]).to_pylist()
    created = {}
    for r in rows:
        if r["createdAt"]:
            created.setdefault(r["_id"].split("-")[0], []).append(r["createdAt"].date())
    for today in (date(2026, 11, 12), date(2026, 11, 15)):
        keys = [r.article_id for r in t.eligible_keys(inputs.articles, today).collect()]
        assert keys and all(any(today - timedelta(days=3) <= d <= today for d in created[k]) for k in keys)
