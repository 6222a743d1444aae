"""Jobs on the topic model beyond training: readers and articles it never saw, and the number of topics."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwelltide.functions.hashing import java_string_hash
from dwelltide.operators import cohorts, state, topics
from dwelltide.operators.saved_topics import SavedTopics, complete_ids
from dwelltide.plans import train
from dwelltide.session import run_folder
from dwelltide.sources.schemas import DEVICE_CLUSTERS
from dwelltide.sources.tables import write_snapshot


def saved_topics(result: train.TrainResult, k: int) -> SavedTopics:
    """The model of a training run, with the cluster id of every topic."""
    ids = complete_ids({r.new_cluster: r.aligned_cluster for r in result.mapping.collect()}, k)
    return SavedTopics(result.model, result.vocabulary, [ids[topic] for topic in range(k)])


def classify_outside_cohort(inputs: train.Inputs, run: str, out: str) -> DataFrame:
    """Clusters of the engaged readers that the training run in folder ``run`` left out.

    Uses that run's saved topics (``run/topics``), ingested views and article words, so
    nothing is learned from these readers. Their clusters are added to the run's
    assignments in ``out/device_clusters``; trained readers stay as they are. Returns
    ``device_id``, ``words``, ``cluster`` and ``weight``.
    """
    spark = inputs.cohort.sparkSession
    rows = train.engaged_rows(spark.read.parquet(f"{run}/ingest"), reuse_input=False) \
        .join(cohorts.cohort_ids(inputs.cohort), "device_id", "left_anti")
    rows = write_snapshot(rows, f"{out}/engaged")
    totals = topics.stored_totals(topics.device_term_totals(rows, spark.read.parquet(f"{run}/features")))
    found = write_snapshot(SavedTopics.load(spark, f"{run}/topics").classify(totals, rows.select("device_id").distinct()),
                           f"{out}/classified")
    trained = spark.read.schema(DEVICE_CLUSTERS).parquet(f"{run}/device_clusters")
    write_snapshot(state.upsert_assignments(trained, found.where("cluster is not null"), F.current_timestamp()),
                   f"{out}/device_clusters")
    return found.select("device_id", "words", "cluster", "weight")


def outside_cohort_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Train on the cohort, then give the other engaged readers a cluster by the same topics."""
    inputs, out = train.load_inputs(spark, root), run_folder(spark, "outside_cohort_clusters")
    config = train.TrainConfig()
    saved_topics(train.train(inputs, f"{out}/train", config), config.k).save(f"{out}/train/topics")
    return classify_outside_cohort(inputs, f"{out}/train", f"{out}/outside")


def classify_unscored_articles(inputs: train.Inputs, run: str, out: str) -> DataFrame:
    """How well each reader cluster fits the articles that have no score in any cluster yet.

    Reads the words of the training window's articles by the saved topics of the run in
    folder ``run``, so that new articles can be recommended before anyone has read them.
    One row per article and cluster, also written to ``out/article_weights``:
    ``article_id``, ``cluster``, ``words`` (occurrences of known terms) and ``weight``,
    the share of the cluster's topic in the text; null for a text without known words.
    """
    spark = inputs.score_state.sparkSession
    saved = SavedTopics.load(spark, f"{run}/topics")
    scored = state.score_cells(inputs.score_state).where(
        F.col("cluster").isin(saved.clusters) & F.col("score").isNotNull() & ~F.isnan("score"))
    texts = spark.read.parquet(f"{run}/features").join(scored.select("article_id"), "article_id", "left_anti")
    totals = topics.article_term_counts(texts).toDF("device_id", "term", "count")  # an article is a document here
    found = saved.classify(topics.stored_totals(totals), texts.select(F.col("article_id").alias("device_id")))
    cells = found.select(F.col("device_id").alias("article_id"), "words", "weights",
                         F.explode(F.array(*map(F.lit, sorted(saved.clusters)))).alias("cluster"))
    return write_snapshot(cells.select("article_id", "cluster", "words", F.get("weights", F.col("cluster")).alias("weight")),
                          f"{out}/article_weights")


def unscored_article_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Train on the cohort, then weigh the unscored articles for each cluster by their text."""
    inputs, out = train.load_inputs(spark, root), run_folder(spark, "unscored_article_clusters")
    config = train.TrainConfig()
    saved_topics(train.train(inputs, f"{out}/train", config), config.k).save(f"{out}/train/topics")
    return classify_unscored_articles(inputs, f"{out}/train", f"{out}/unscored")


def compare_topic_counts(totals: DataFrame, held_out, counts: Sequence[int], **lda) -> DataFrame:
    """Fit a model for each number of topics and compare them on readers they never saw.

    ``totals`` has ``device_id, term, count``; ``held_out`` is a condition on
    ``device_id``. The vocabulary comes from the training readers alone. One row per
    number ``k``: readers on each side with a known word, held-out words, the negative
    log likelihood bound per held-out word, and whether ``k`` is ``chosen``: the lowest
    such value, the first of ``counts`` on a tie or without values.
    """
    training, test = totals.where(~held_out), totals.where(held_out)
    vocab = topics.vocabulary(training)
    size = max(vocab.count(), 1)
    known = [topics.indexed_counts(side, vocab) for side in (training, test)]
    fitted, unseen = (topics.count_vectors(side, size) for side in known)
    readers = fitted.count(), unseen.count()
    words = known[1].agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long")).first()[0]
    values = [topics.fit_lda(fitted, k, **lda).logPerplexity(unseen) if all(readers) else None for k in counts]
    best = min(range(len(counts)), key=lambda i: math.inf if values[i] is None else values[i])
    return totals.sparkSession.createDataFrame(
        [(k, *readers, words, value, i == best) for i, (k, value) in enumerate(zip(counts, values))],
        "k int, train_readers long, test_readers long, test_words long, log_perplexity double, chosen boolean")


def topic_count_search(spark: SparkSession, root: str) -> DataFrame:
    """Ten or fourteen reader topics, judged by a fifth of the readers."""
    _, engaged, feats = train._engaged_and_features(spark, root)
    totals = topics.stored_totals(topics.device_term_totals(engaged, feats))
    return compare_topic_counts(totals, F.pmod(F.abs(java_string_hash(F.col("device_id"))), F.lit(5)) == 0, (10, 14))
