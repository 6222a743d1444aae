"""The training job and its named stages.

Stages: ingest (history pairs of three days plus today's raw views, eligible
articles only) -> engagement (dwell well above the article's smoothed mean) ->
cohort -> article features -> per-device term counts -> online LDA -> hard
labels -> alignment to stored ids -> assignment upsert, vectors, and per
(article, cluster) dwell statistics and scores.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timedelta, timezone

from pyspark.ml.clustering import LDAModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwelltide.functions.keys import dash_key
from dwelltide.operators import alignment, cohorts, raw_events, scoring, state, text, topics, views
from dwelltide.plans import sql_parts as _q
from dwelltide.plans import articles as article_plans
from dwelltide.plans.articles import HISTORY_DAYS, TODAY, creation_window, eligible_keys
from dwelltide.session import checkpoint_root, run_folder
from dwelltide.sources.tables import read_table, write_snapshot

UTC = timezone.utc
COHORT_SIZE = 20000


@dataclass
class TrainConfig:
    """One training configuration; the variants of the job differ only here."""
    today: date = TODAY
    k: int = 10
    history_days: int = HISTORY_DAYS
    engagement: str = "smoothed"     # or "above_mean"
    text_profile: str = "full"       # or "light"
    dense_ids: bool = False
    lda: dict = field(default_factory=dict)


# ------------------------------------------------------------------ inputs

@dataclass
class Inputs:
    history: DataFrame
    lines: DataFrame
    articles: DataFrame
    cohort: DataFrame
    assignments: DataFrame
    stopwords: DataFrame
    lemmas: DataFrame | None
    dwell_state: DataFrame | None = None
    score_state: DataFrame | None = None
    device_vectors: DataFrame | None = None


def load_inputs(spark: SparkSession, root: str) -> Inputs:
    t = lambda name: read_table(spark, root, name)
    return Inputs(t("view_history"), t("view_batches"), t("articles"), t("cohort_devices"),
                  t("device_clusters"), t("stopword_list"), t("lemma_pairs"),
                  t("dwell_state"), t("score_state"), t("device_vectors"))


def _day_start(d: date) -> datetime:
    return datetime(d.year, d.month, d.day, tzinfo=UTC)


def ingest(inputs: Inputs, today: date = TODAY, days: int = HISTORY_DAYS) -> DataFrame:
    """``device_id, article_id, dwell``: history pairs plus today's raw pairs, appended.

    Both sides keep eligible articles only; a pair seen in both gives two rows.
    """
    keys = eligible_keys(inputs.articles, today, days)
    past = [today - timedelta(days=i) for i in range(days, 0, -1)]
    history = views.history_pairs(inputs.history, past).join(keys, "article_id", "left_semi")
    start = _day_start(today)
    todays = inputs.lines.where((F.col("hour_start") >= F.lit(start))
                                & (F.col("hour_start") < F.lit(start + timedelta(days=1))))
    raw = (scoring.pair_maxima(raw_events.train_views(todays))
           .select("device_id", "article_id", F.col("value").alias("dwell"))
           .join(keys, "article_id", "left_semi"))
    cols = ["device_id", "article_id", "dwell"]
    return history.select(*cols).unionByName(raw.select(*cols))


def engaged_rows(rows: DataFrame, rule: str = "smoothed", reuse_input: bool = True) -> DataFrame:
    """Rows kept by the engagement rule, over all devices (before the cohort).

    ``reuse_input`` materializes the rows once for the self-join; the job passes
    False because its rows are already a written snapshot.
    """
    if rule == "above_mean":
        return views.above_mean_views(rows, reuse_input)
    return views.engaged_views(rows, reuse_input)


def in_cohort(rows: DataFrame, cohort: DataFrame) -> DataFrame:
    return rows.join(cohorts.cohort_ids(cohort), "device_id", "left_semi")


def article_texts(articles: DataFrame, today: date = TODAY, days: int = HISTORY_DAYS) -> DataFrame:
    """Newest eligible article per key within the training window of ``today``."""
    chosen = text.eligible(text.created_between(articles, *creation_window(today, days)))
    return text.newest_per_key(chosen)


def features(inputs: Inputs, texts: DataFrame, profile: str = "full") -> DataFrame:
    """``article_id, tokens`` of articles in the given text profile."""
    full = profile == "full"
    prep = text.TextPrep(inputs.stopwords, inputs.lemmas if full else None)
    return prep.prepare(texts, "article_id", ["title", "content"], full)


def documents(rows: DataFrame, feats: DataFrame, weight=None, keep_textless: bool = True) -> DataFrame:
    """``device_id, tokens``: concatenated article tokens per device, repeats kept.

    This is the document form for inspection; the model is fed from counts.
    """
    reps = F.lit(1) if weight is None else weight
    how = "left" if keep_textless else "inner"
    joined = rows.withColumn("_w", reps).join(feats, "article_id", how)
    repeated = F.flatten(F.array_repeat(F.coalesce("tokens", F.array().cast("array<string>")),
                                        F.col("_w").cast("int")))
    return joined.groupBy("device_id").agg(F.flatten(F.collect_list(repeated)).alias("tokens"))


def dwell_weight(dwell_col: str = "dwell"):
    """Token repeats for a row: min(100, dwell) / 8 truncated toward zero, plus 1."""
    return (F.least(F.col(dwell_col), F.lit(100.0)) / 8).cast("int") + 1


# ---------------------------------------------------------------- the job

@dataclass
class TrainResult:
    weights: DataFrame        # device_id, weights
    labels: DataFrame         # device_id, cluster (model order)
    mapping: DataFrame        # new_cluster, aligned_cluster, overlap_pct
    assignments: DataFrame    # device_id, cluster, updated_at, stamped
    cells: DataFrame          # article_id, cluster, dwell_sum, view_count, score
    vocabulary: DataFrame     # term, term_index
    model: LDAModel


def train(inputs: Inputs, out: str, config: TrainConfig = TrainConfig()) -> TrainResult:
    """Run training and write every output snapshot under ``out``."""
    rows = write_snapshot(ingest(inputs, config.today, config.history_days), f"{out}/ingest")
    engaged_all = engaged_rows(rows, config.engagement, reuse_input=False)
    engaged = write_snapshot(in_cohort(engaged_all, inputs.cohort), f"{out}/engaged")
    write_snapshot(engaged_all.select("device_id").distinct(), f"{out}/engaged_devices")

    feats = write_snapshot(features(
        inputs, article_texts(inputs.articles, config.today, config.history_days), config.text_profile),
        f"{out}/features")
    device_key, article_key = "device_id", "article_id"
    if config.dense_ids:
        dev_idx = cohorts.dense_index(engaged.select(F.col("device_id").alias("key")))
        art_idx = cohorts.dense_index(feats.select(F.col("article_id").alias("key")))
        dev_idx = write_snapshot(dev_idx, f"{out}/device_index")
        art_idx = write_snapshot(art_idx, f"{out}/article_index")
        engaged_enc = (engaged.join(dev_idx.withColumnRenamed("key", "device_id"), "device_id")
                       .join(art_idx.withColumnRenamed("key", "article_id")
                             .withColumnRenamed("idx", "a_idx"), "article_id")
                       .select(F.col("idx").cast("string").alias("device_id"),
                               F.col("a_idx").cast("string").alias("article_id"), "dwell"))
        feats_enc = (feats.join(art_idx.withColumnRenamed("key", "article_id"), "article_id")
                     .select(F.col("idx").cast("string").alias("article_id"), "tokens"))
    else:
        engaged_enc, feats_enc = engaged, feats

    totals = topics.stored_totals(topics.device_term_totals(engaged_enc, feats_enc))
    vocab = topics.vocabulary(totals)
    devices = engaged_enc.select("device_id").distinct()
    vectors = topics.count_vectors(topics.indexed_counts(totals, vocab), max(vocab.count(), 1), devices)
    model = topics.fit_lda(vectors, config.k, **config.lda)
    weights = topics.topic_weights(model, vectors)
    if config.dense_ids:
        decode = dev_idx.select(F.col("idx").cast("string").alias("enc"), F.col("key").alias("device_id"))
        weights = weights.withColumnRenamed("device_id", "enc").join(decode, "enc").drop("enc")
    weights = write_snapshot(weights, f"{out}/device_topic_vectors")
    labels = weights.select("device_id", F.expr("array_position(weights, array_max(weights)) - 1")
                            .cast("int").alias("cluster"))

    old = inputs.assignments.where(F.col("cluster").between(0, config.k - 1)).select("device_id", "cluster")
    mapping = alignment.align_clusters(labels, old, config.k)
    aligned = alignment.relabel(labels, mapping)
    assignments = write_snapshot(
        state.upsert_assignments(inputs.assignments, aligned, F.current_timestamp()),
        f"{out}/device_clusters")
    write_snapshot(state.stamped_share(assignments), f"{out}/stamped_share")
    if inputs.device_vectors is not None:
        new_vectors = weights.select(F.col("device_id").alias("id"), F.col("weights").alias("vector"))
        write_snapshot(state.replace_by_key(inputs.device_vectors, new_vectors, "id"),
                       f"{out}/device_vectors")
    cells = publish_scores(engaged, aligned, inputs.dwell_state, inputs.score_state, out)
    return TrainResult(weights, labels, mapping, assignments, cells, vocab, model)


def article_cluster_stats(engaged: DataFrame, clusters: DataFrame) -> DataFrame:
    """Per (article, cluster): unclamped dwell sum, row count and score (count > 1)."""
    cells = (engaged.join(clusters.select("device_id", "cluster"), "device_id")
             .groupBy("article_id", "cluster")
             .agg(F.sum("dwell").alias("dwell_sum"), F.count(F.lit(1)).alias("view_count")))
    return cells.withColumn("score", scoring.cell_score(F.col("dwell_sum"), F.col("view_count")))


def publish_scores(engaged: DataFrame, clusters: DataFrame, dwell_state: DataFrame | None,
                   score_state: DataFrame | None, out: str) -> DataFrame:
    """Write cells, then replace whole dwell and score maps of the output articles."""
    cells = write_snapshot(article_cluster_stats(engaged, clusters), f"{out}/cells")
    if dwell_state is not None:
        write_snapshot(state.replace_by_key(dwell_state, state.cells_to_dwell_maps(cells), "article_id"),
                       f"{out}/dwell_state")
    if score_state is not None:
        maps = state.cells_to_score_maps(cells, F.current_timestamp())
        write_snapshot(state.replace_by_key(score_state, maps, "article_id"), f"{out}/score_state")
    return cells


# ------------------------------------------------------------------ reports

def train_view_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Training input: history pairs of three days plus today's raw pairs."""
    return ingest(load_inputs(spark, root))


def engaged_cohort_views(spark: SparkSession, root: str) -> DataFrame:
    """Engaged training rows of cohort readers, repeats kept."""
    inputs = load_inputs(spark, root)
    return in_cohort(engaged_rows(ingest(inputs)), inputs.cohort)


def _engaged_and_features(spark: SparkSession, root: str):
    inputs = load_inputs(spark, root)
    engaged = in_cohort(engaged_rows(ingest(inputs)), inputs.cohort)
    return inputs, engaged, features(inputs, article_texts(inputs.articles))


def device_token_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each cohort reader's bag of fully prepared article words over engaged views."""
    _, engaged, feats = _engaged_and_features(spark, root)
    return documents(engaged, feats)


def dwell_weighted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Reader documents whose article words repeat more the longer the reader stayed."""
    inputs = load_inputs(spark, root)
    engaged = in_cohort(engaged_rows(ingest(inputs)), inputs.cohort)
    feats = features(inputs, article_plans.article_texts(inputs.articles))
    return documents(engaged, feats, weight=dwell_weight())


def device_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Vocabulary and raw term counts per reader: the model's input."""
    _, engaged, feats = _engaged_and_features(spark, root)
    totals = topics.stored_totals(topics.device_term_totals(engaged, feats))
    vocab = topics.vocabulary(totals)
    return topics.indexed_counts(totals, vocab).select("device_id", "term", "term_index", "count")


def _fitted(spark: SparkSession, root: str):
    _, engaged, feats = _engaged_and_features(spark, root)
    checkpoint_root(spark)
    engaged = engaged.checkpoint(eager=True)
    totals = topics.stored_totals(topics.device_term_totals(engaged, feats))
    vocab = topics.vocabulary(totals)
    vectors = topics.count_vectors(topics.indexed_counts(totals, vocab), max(vocab.count(), 1),
                                   engaged.select("device_id").distinct())
    return topics.fit_lda(vectors, topics.K), vectors, vocab


def topic_model_fit(spark: SparkSession, root: str, top_terms: int = 10) -> DataFrame:
    """Fit the 10-topic online LDA; one row per topic with its top terms and weights."""
    model, _, vocab = _fitted(spark, root)
    top = model.describeTopics(top_terms).select(
        F.col("topic").cast("int"), F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("at", "entry"))
    named = top.join(vocab, F.col("entry.termIndices") == F.col("term_index"), "left")
    entries = F.array_sort(F.collect_list(F.struct("at", "term", F.col("entry.termWeights").alias("weight"))))
    return named.groupBy("topic").agg(entries.alias("e")) \
        .select("topic", F.col("e.term").alias("terms"), F.col("e.weight").alias("weights"))


def device_topic_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Topic distribution of each training reader under the fitted model."""
    model, vectors, _ = _fitted(spark, root)
    return topics.topic_weights(model, vectors)


def active_device_views(spark: SparkSession, root: str, lookback: int = 7) -> DataFrame:
    """Training rows of readers also active on eligible articles seven days earlier."""
    inputs = load_inputs(spark, root)
    rows = ingest(inputs)
    past = TODAY - timedelta(days=lookback)
    english = text.eligible(inputs.articles).select(dash_key(F.col("_id")).alias("article_id"))
    active = (views.scan_days(inputs.history, [past])
              .select(F.col("deviceId").alias("device_id"),
                      dash_key(F.col("hashId")).alias("article_id"))
              .join(english, "article_id", "left_semi").select("device_id"))
    return rows.join(active, "device_id", "left_semi")


def cohort_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Next cohort: engaged members first, topped up to 20,000 by Java hash order.

    Also writes the distinct engaged devices as a table for later runs.
    """
    inputs = load_inputs(spark, root)
    engaged_devices = engaged_rows(ingest(inputs)).select("device_id").distinct()
    out = run_folder(spark, "cohort_refresh")
    stored = write_snapshot(engaged_devices, f"{out}/engaged_devices")
    return cohorts.top_up_cohort(stored, inputs.cohort, COHORT_SIZE)


def mean_rule_documents(spark: SparkSession, root: str) -> DataFrame:
    """Draft-rule documents: above-mean views, cohort readers, light text profile."""
    inputs = load_inputs(spark, root)
    kept = in_cohort(engaged_rows(ingest(inputs), "above_mean"), inputs.cohort)
    return documents(kept, features(inputs, article_texts(inputs.articles), "light"), keep_textless=False)


def train_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The daily training run; returns each trained reader's aligned cluster and weights."""
    result = train(load_inputs(spark, root), run_folder(spark, "train_clusters"))
    return _result_rows(result)


def mean_rule_train(spark: SparkSession, root: str) -> DataFrame:
    """The draft variant: above-mean engagement, light text and dense ids."""
    inputs = load_inputs(spark, root)
    inputs.lemmas = None
    config = TrainConfig(engagement="above_mean", text_profile="light", dense_ids=True)
    return _result_rows(train(inputs, run_folder(spark, "mean_rule_train"), config))


def _result_rows(result: TrainResult) -> DataFrame:
    return (result.weights.join(result.labels.withColumnRenamed("cluster", "model_cluster"), "device_id")
            .join(result.assignments.select("device_id", "cluster", "stamped"), "device_id")
            .select("device_id", "model_cluster", "cluster", "stamped", "weights"))


# ----------------------------------------------------------------- check SQL

_ELIGIBLE = ("newsLanguage = 'english' AND publishGroupList[1].countryCode = 'IN'")
_INGEST_CTE = f"""
elig AS (SELECT DISTINCT {_q.dash_key('_id')} AS article_id FROM articles
         WHERE {_ELIGIBLE} AND createdAt > TIMESTAMPTZ '2026-11-12 00:00:00+00'
           AND createdAt < TIMESTAMPTZ '2026-11-16 00:00:00+00'),
hist AS (
  SELECT deviceId AS device_id, {_q.dash_key('hashId')} AS article_id, max(overallTimeSpent) AS dwell
  FROM view_history
  WHERE event_type = 'timeSpentFrontEvents'
    AND event_day BETWEEN DATE '2026-11-12' AND DATE '2026-11-14'
    AND appName NOT IN ('mini', 'crux') AND tenant NOT IN ('hi', 'HINDI', 'Hindi', 'hindi')
    AND deviceId IS NOT NULL AND deviceId <> '' AND hashId IS NOT NULL
  GROUP BY 1, 2),
{_q.raw_views_cte("WHERE hour_start >= TIMESTAMPTZ '2026-11-15 00:00:00+00' AND hour_start < TIMESTAMPTZ '2026-11-16 00:00:00+00'")},
today AS (SELECT device_id, article_id, max(value) AS dwell FROM raw_views
          WHERE value > -1 AND value < 101 GROUP BY 1, 2),
ingest AS (
  SELECT device_id, article_id, dwell FROM hist WHERE article_id IN (SELECT article_id FROM elig)
  UNION ALL
  SELECT device_id, article_id, dwell FROM today WHERE article_id IN (SELECT article_id FROM elig))
"""

TRAIN_VIEW_INGEST_SQL = "WITH " + _INGEST_CTE + "SELECT device_id, article_id, dwell FROM ingest"

_ENGAGED_CTE = _INGEST_CTE + """,
pop AS (SELECT article_id, 2.5 * (7 + coalesce(sum(dwell), 0)) / (1 + count(*)) AS t
        FROM ingest GROUP BY 1),
engaged_all AS (SELECT i.device_id, i.article_id, i.dwell FROM ingest i JOIN pop USING (article_id)
                WHERE i.dwell > pop.t)
"""

ENGAGED_COHORT_VIEWS_SQL = "WITH " + _ENGAGED_CTE + """
SELECT device_id, article_id, dwell FROM engaged_all
WHERE device_id IN (SELECT deviceId FROM cohort_devices WHERE deviceId IS NOT NULL)
"""

COHORT_REFRESH_SQL = "WITH " + _ENGAGED_CTE + f""",
d AS (SELECT DISTINCT device_id FROM engaged_all),
f AS (SELECT device_id, device_id IN (SELECT deviceId FROM cohort_devices WHERE deviceId IS NOT NULL)
             AS member, {_q.java_hash('device_id')} AS h FROM d)
SELECT device_id, member FROM f ORDER BY member DESC, h ASC, device_id COLLATE "binary" ASC
LIMIT 20000
"""

ACTIVE_DEVICE_VIEWS_SQL = "WITH " + _INGEST_CTE + f"""
SELECT device_id, article_id, dwell FROM ingest WHERE device_id IN (
  SELECT deviceId FROM view_history
  WHERE event_day = DATE '2026-11-08' AND event_type = 'timeSpentFrontEvents'
    AND {_q.dash_key('hashId')} IN (SELECT {_q.dash_key('_id')} FROM articles WHERE {_ELIGIBLE}))
"""
