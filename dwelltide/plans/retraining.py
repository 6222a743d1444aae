"""Retrain reader clusters day after day, each run going on from the assignments the last one left."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwelltide.functions.vectors import argmax_position
from dwelltide.operators import alignment, text, topics
from dwelltide.plans import backfill, train
from dwelltide.session import run_folder
from dwelltide.sources.schemas import DEVICE_CLUSTERS
from dwelltide.sources.tables import write_snapshot
from dwelltide.sources.versions import VersionedTables

CHANGES = "run_date date, readers long, known_readers long, changed_readers long, updated_pct double"


def topic_labels(views: DataFrame, features: DataFrame, k: int = topics.K) -> DataFrame:
    """Fit ``k`` topics on the readers of ``views`` (stored ``device_id, article_id``) and return
    each one's strongest: ``device_id, cluster``. Readers without words get topic 0."""
    totals = topics.stored_totals(topics.device_term_totals(views, features))
    vocabulary = topics.vocabulary(totals)
    vectors = topics.count_vectors(topics.indexed_counts(totals, vocabulary), max(vocabulary.count(), 1),
                                   views.select("device_id").distinct())
    weights = topics.topic_weights(topics.fit_lda(vectors, k), vectors)
    return weights.select("device_id", argmax_position(F.col("weights")).cast("int").alias("cluster"))


def update_assignments(tables: VersionedTables, labels: DataFrame, out: str, k: int = topics.K) -> tuple[int, int, int]:
    """Give ``labels`` (``device_id, cluster``) the stored ids they overlap most, and commit new
    and changed readers alone, stamped with the time. Nobody is deleted.

    Returns the numbers of readers, of those stored before, and of these that changed cluster."""
    stored = tables.read("device_clusters")
    mapping = alignment.align_clusters(labels, stored.where(F.col("cluster").between(0, k - 1)).select("device_id", "cluster"), k)
    before = stored.select("device_id", F.col("cluster").alias("old"), F.lit(True).alias("known"))
    known, differs = F.coalesce("known", F.lit(False)), ~F.col("old").eqNullSafe(F.col("cluster"))
    found = write_snapshot(alignment.relabel(labels, mapping).join(before, "device_id", "left").select(
        "device_id", "cluster", known.alias("known"), (known & differs).alias("changed")), out)
    tables.commit({"device_clusters": found.where("changed or not known")
                  .select("device_id", "cluster", F.current_timestamp().alias("updated_at"))})
    return tuple(found.agg(F.count(F.lit(1)), F.count_if("known"), F.count_if("changed")).first())


def retrain_days(inputs: train.Inputs, dates: list[date], tables: VersionedTables, out: str, k: int = topics.K) -> DataFrame:
    """Train for each of ``dates`` in order on its own views and article window.

    ``tables`` holds the stored ``device_clusters``. Articles that several windows share are
    prepared once. One row per date that has readers, with how many changed cluster and the
    share of readers, new ones included, whose assignment was written."""
    spark, dates = inputs.history.sparkSession, sorted(set(dates))
    backfill.backfill_training_views(inputs, dates, out)
    texts = {day: train.article_texts(inputs.articles, day).select("article_id", "_id", "title", "content") for day in dates}
    distinct = reduce(DataFrame.union, texts.values()).drop("article_id").dropDuplicates(["_id"])
    prepared = write_snapshot(text.TextPrep(inputs.stopwords, inputs.lemmas).prepare(distinct, "_id", ["title", "content"]),
                              f"{out}/prepared")
    rows, views = [], backfill.training_views(spark, out)
    for day in dates:
        mine = views.where(F.col("run_date") == F.lit(day)).drop("run_date")
        if mine.isEmpty():
            continue
        labels = write_snapshot(topic_labels(mine, texts[day].join(prepared, "_id").select("article_id", "tokens"), k),
                                f"{out}/labels/{day}")
        readers, known, changed = update_assignments(tables, labels, f"{out}/assigned/{day}", k)
        rows.append((day, readers, known, changed, 100.0 * (readers - known + changed) / readers))
    return spark.createDataFrame(rows, CHANGES)


def daily_retraining(spark: SparkSession, root: str) -> DataFrame:
    """Retrain for five days in turn and report how many readers change cluster."""
    inputs, out = train.load_inputs(spark, root), run_folder(spark, "daily_retraining")
    tables = VersionedTables(spark, f"{out}/state", {"device_clusters": "device_id"}, {"device_clusters": DEVICE_CLUSTERS}, parts=16)
    tables.commit({"device_clusters": inputs.assignments})
    return retrain_days(inputs, [backfill.FIRST + timedelta(days=i) for i in range(backfill.DAYS)], tables, out)


#: Trained readers per run date. Who changes cluster depends on the fitted topics.
RETRAINED_READERS_SQL = f"""
SELECT run_date, count(DISTINCT device_id) AS readers FROM ({backfill.TRAINING_SET_BACKFILL_SQL}) GROUP BY 1
"""
