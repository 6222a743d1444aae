"""Saved topics, readers outside the cohort, and the choice of the number of topics.

The planted themes are made up for the test."""

import random

from pyspark.sql import functions as F

from dwelltide.operators import topics
from dwelltide.operators.saved_topics import SavedTopics, complete_ids
from dwelltide.plans import reader_topics, train
from dwelltide.plans.articles import ELIGIBLE_ARTICLES_SQL
from dwelltide.session import run_folder


def theme_counts(spark, themes, readers, seed=1):
    """Readers of one theme each, whose words are that theme's."""
    rng = random.Random(seed)
    rows = [(f"r{t}-{i}", f"word{t}x{rng.randrange(12)}", rng.randint(1, 4))
            for t in range(themes) for i in range(readers) for _ in range(15)]
    return spark.createDataFrame(rows, "device_id string, term string, count long") \
        .groupBy("device_id", "term").agg(F.sum("count").alias("count"))


def test_saved_topics_classify_unseen_readers(spark):
    totals = theme_counts(spark, 3, 20)
    vocab = topics.vocabulary(totals)
    model = topics.fit_lda(topics.count_vectors(totals.join(vocab, "term"), vocab.count()), 3,
                           subsamplingRate=1.0, maxIter=60, learningOffset=1.0, seed=3)
    folder = run_folder(spark, "test-topics")
    SavedTopics(model, vocab, [2, 0, 1]).save(folder)
    saved = SavedTopics.load(spark, folder)
    fresh = theme_counts(spark, 3, 5, seed=9).union(spark.createDataFrame([("odd", "unknown", 3)]))
    found = {r.device_id: r for r in saved.classify(fresh, fresh.select("device_id").distinct()).collect()}
    assert tuple(found["odd"])[1:4] == (0, None, None)
    of_theme = [{found[f"r{t}-{i}"].cluster for i in range(5)} for t in range(3)]
    assert sorted(map(sorted, of_theme)) == [[0], [1], [2]]
    assert all(r.weights[r.cluster] == r.weight > 0.5 for r in found.values() if r.words)


def test_topics_without_readers_take_the_ids_left():
    assert complete_ids({0: 3, 2: 0}, 4) == {0: 3, 1: 1, 2: 0, 3: 2}
    assert complete_ids({}, 2) == {0: 0, 1: 1}


def test_outside_cohort_clusters(spark, sf_dir):
    inputs, out = train.load_inputs(spark, sf_dir), run_folder(spark, "test-outside")
    result = train.train(inputs, f"{out}/train")
    reader_topics.saved_topics(result, 10).save(f"{out}/train/topics")
    found = {r.device_id: r for r in reader_topics.classify_outside_cohort(inputs, f"{out}/train", f"{out}/rest").collect()}
    engaged = {r.device_id for r in train.engaged_rows(train.ingest(inputs)).select("device_id").distinct().collect()}
    cohort = {r.deviceId for r in inputs.cohort.collect()}
    assert found.keys() == engaged - cohort and len(found) > 10
    for r in found.values():
        assert (r.cluster is None) == (r.weight is None) == (r.words == 0)
        assert r.cluster is None or (r.cluster in range(10) and 0.1 <= r.weight <= 1)
    stored = {r.device_id: r.cluster for r in spark.read.parquet(f"{out}/rest/device_clusters").collect()}
    before = {r.device_id: r.cluster for r in result.assignments.collect()}
    assert stored == before | {d: r.cluster for d, r in found.items() if r.words}


def test_unscored_articles_get_a_weight_for_each_cluster(spark, duck, sf_dir):
    inputs, out = train.load_inputs(spark, sf_dir), run_folder(spark, "test-unscored")
    result = train.train(inputs, f"{out}/train")
    reader_topics.saved_topics(result, 10).save(f"{out}/train/topics")
    found = {}
    for r in reader_topics.classify_unscored_articles(inputs, f"{out}/train", f"{out}/new").collect():
        found.setdefault(r.article_id, {})[r.cluster] = (r.words, r.weight)
    expected = duck.sql(f"""SELECT article_id FROM ({ELIGIBLE_ARTICLES_SQL}) WHERE article_id NOT IN (
        SELECT article_id FROM (SELECT article_id, unnest(map_keys(t_spent)) AS k, unnest(map_values(t_spent)) AS v FROM score_state)
        WHERE TRY_CAST(k AS INTEGER) BETWEEN 0 AND 9 AND v IS NOT NULL AND NOT isnan(v))""").fetchall()
    assert found.keys() == {key for key, in expected} and found
    for cells in found.values():
        assert cells.keys() == set(range(10)) and len({words for words, _ in cells.values()}) == 1
        assert all(weight is None for _, weight in cells.values()) if not cells[0][0] else \
            abs(sum(weight for _, weight in cells.values()) - 1) < 1e-6
    # A reader whose only view is of one article has that article's text as document.
    clusters = {r.device_id: r.cluster for r in result.assignments.collect()}
    single = [r for r in spark.read.parquet(f"{out}/train/engaged").groupBy("device_id").agg(
        F.count("*").alias("n"), F.first("article_id").alias("article_id")).where("n = 1").collect() if r.article_id in found]
    for r in single:
        cells = found[r.article_id]
        assert not cells[0][0] or clusters[r.device_id] == max(cells, key=lambda c: cells[c][1])


def test_the_planted_number_of_topics_is_chosen(spark):
    totals = theme_counts(spark, 6, 30)
    held_out = F.col("device_id").rlike("[05]$")
    rows = reader_topics.compare_topic_counts(totals, held_out, (2, 6), subsamplingRate=1.0, maxIter=40,
                                              learningOffset=1.0, seed=2).collect()
    assert [(r.k, r.train_readers, r.test_readers, r.chosen) for r in rows] == [(2, 144, 36, False), (6, 144, 36, True)]
    assert rows[0].log_perplexity > rows[1].log_perplexity > 0
    assert rows[0].test_words == totals.where(held_out).agg(F.sum("count")).first()[0]
    none = reader_topics.compare_topic_counts(totals, F.lit(False), (10, 14)).collect()
    assert [(r.log_perplexity, r.chosen) for r in none] == [(None, True), (None, False)]
