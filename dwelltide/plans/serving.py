"""Jobs on the published state and on what readers opened: recommendations for readers, what to
read after an article, and tests of how well stored dwell and recommendations predict the next day."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwelltide.functions.hashing import hash_cluster
from dwelltide.functions.keys import dash_key
from dwelltide.functions.numbers import clamp
from dwelltide.functions.epochs import epoch_millis
from dwelltide.operators import cohorts, raw_events, reports, scoring, state
from dwelltide.operators.views import FRONT_EVENTS
from dwelltide.plans import sql_parts as _q
from dwelltide.plans.articles import ELIGIBLE_ARTICLES_SQL, eligible_keys
from dwelltide.plans.score import lines_between
from dwelltide.session import run_folder
from dwelltide.sources.tables import read_table, write_snapshot

TEST_DAY = datetime(2026, 11, 15, tzinfo=timezone.utc)


def recommend(assignments: DataFrame, scores: DataFrame, fresh: DataFrame, read: DataFrame,
              k: int = 10, clusters: int = scoring.K) -> DataFrame:
    """The ``k`` best-scored fresh articles of each reader's cluster that they haven't read.

    ``assignments``: ``device_id, cluster``; ``scores``: ``article_id, cluster, score``;
    ``fresh``: distinct ``article_id``; ``read``: ``device_id, article_id``, repeats allowed.
    Ties go to the smaller ``article_id``. Columns: ``device_id, cluster, rank, article_id, score``.

    Articles are placed once per cluster. A reader of ``n`` placed articles finds their
    ``k`` among the first ``k + n`` places, so no reader meets the whole list.
    """
    own = F.when(F.col("cluster").between(0, clusters - 1), F.col("cluster")) \
        .otherwise(hash_cluster(F.col("device_id"), clusters)).cast("int")
    readers = assignments.select("device_id", own.alias("cluster"))
    usable = scores.where(F.col("score").isNotNull() & ~F.isnan("score") & F.col("cluster").between(0, clusters - 1)) \
        .join(fresh, "article_id", "left_semi").groupBy("cluster", "article_id").agg(F.max("score").alias("score"))
    places = cohorts.places_in_groups(usable, "cluster", [F.desc("score"), F.col("article_id")])

    unread = first_unread(readers, places, read.join(fresh, "article_id", "left_semi"), k)
    return unread.select("device_id", "cluster", "rank", "article_id", "score")


def first_unread(readers: DataFrame, places: DataFrame, read: DataFrame, k: int) -> DataFrame:
    """The first ``k`` articles of each reader's list that they haven't read, with their ``rank``.

    ``readers``: distinct ``device_id`` and their ``cluster``; ``places``: ``cluster, place,
    article_id`` with places from 1 in each cluster; ``read``: ``device_id, article_id``.
    """
    seen = read.distinct().join(readers, "device_id") \
        .join(places.select("cluster", "article_id", "place"), ["cluster", "article_id"]).select("device_id", "place")
    counts = seen.groupBy("device_id").agg(F.count("*").alias("n"))
    asked = readers.join(counts, "device_id", "left").select(
        "device_id", "cluster", F.explode(F.sequence(F.lit(1).cast("long"), k + F.coalesce("n", F.lit(0)))).alias("place"))
    unread = asked.join(seen, ["device_id", "place"], "left_anti")
    return reports.top_k(unread, ["device_id"], ["place"], k).join(places, ["cluster", "place"])


def reader_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Write and return ten unread articles for every reader with a stored assignment."""
    history = read_table(spark, root, "view_history").select(
        F.col("deviceId").alias("device_id"), dash_key(F.col("hashId")).alias("article_id"))
    raw = raw_events.raw_views(read_table(spark, root, "view_batches")).select("device_id", "article_id")
    found = recommend(read_table(spark, root, "device_clusters"), state.score_cells(read_table(spark, root, "score_state")),
                      eligible_keys(read_table(spark, root, "articles")), history.union(raw))
    return write_snapshot(found, f"{run_folder(spark, 'reader_recommendations')}/recommendations")


READER_RECOMMENDATIONS_SQL = (
    "WITH " + _q.raw_views_cte() + ",\n" + _q.cluster_cte("device_clusters") + f""",
fresh AS ({ELIGIBLE_ARTICLES_SQL}),
seen AS (SELECT deviceId AS device_id, {_q.dash_key('hashId')} AS article_id FROM view_history
         UNION SELECT device_id, article_id FROM raw_views),
cells AS (SELECT article_id, TRY_CAST(k AS INTEGER) AS cluster, score
          FROM (SELECT article_id, unnest(map_keys(t_spent)) AS k, unnest(map_values(t_spent)) AS score FROM score_state)
          WHERE score IS NOT NULL AND NOT isnan(score) AND article_id IN (SELECT article_id FROM fresh))
SELECT cl.device_id, cl.cluster::INTEGER AS cluster,
       row_number() OVER (PARTITION BY cl.device_id ORDER BY score DESC, article_id)::INTEGER AS rank, article_id, score
FROM cl JOIN cells USING (cluster) ANTI JOIN seen USING (device_id, article_id)
QUALIFY rank <= 10
""")


def backtest(pairs: DataFrame, dwell_state: DataFrame) -> DataFrame:
    """Mean absolute error of two guesses of a view's dwell, by reader cluster.

    ``pairs``: ``article_id, cluster, value``. One guess is the stored mean dwell of the
    article in the reader's cluster, the other its mean over all clusters. Only views
    with the first guess are compared. Stored cells need a finite sum of at least 0 and a
    finite count over 1. Columns: ``cluster, views, scored_views, cluster_error, article_error``.
    """
    total, count = F.try_element_at("value", F.lit(1)), F.try_element_at("value", F.lit(2))
    cells = dwell_state.select("article_id", F.explode("t_spent").alias("key", "value")) \
        .where(F.size("value") == 2).select("article_id", F.col("key").try_cast("int").alias("cluster"), total.alias("s"), count.alias("c")) \
        .where("cluster is not null and s >= 0 and s < double('Infinity') and c > 1 and c < double('Infinity')") \
        .groupBy("article_id", "cluster").agg(F.sum("s").alias("s"), F.sum("c").alias("c"))
    guesses = cells.groupBy("article_id").agg(
        F.map_from_entries(F.collect_list(F.struct("cluster", F.col("s") / F.col("c")))).alias("by_cluster"),
        (F.sum("s") / F.sum("c")).alias("overall"))
    guessed = pairs.join(guesses, "article_id", "left").withColumn("guess", F.try_element_at("by_cluster", F.col("cluster")))
    return guessed.groupBy("cluster").agg(
        F.count("*").alias("views"), F.count("guess").alias("scored_views"),
        F.avg(F.abs(F.col("value") - F.col("guess"))).alias("cluster_error"),
        F.avg(F.when(F.col("guess").isNotNull(), F.abs(F.col("value") - F.col("overall")))).alias("article_error"))


def score_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Test the stored dwell per cluster on all views of 2026-11-15."""
    lines = lines_between(read_table(spark, root, "view_batches"), TEST_DAY, TEST_DAY + timedelta(days=1))
    pairs = scoring.pair_maxima(raw_events.score_views(lines)).where("value is not null and not isnan(value)") \
        .withColumn("value", clamp(F.col("value"), scoring.CLAMP_LOW, scoring.CLAMP_HIGH))
    return backtest(scoring.attach_clusters(pairs, read_table(spark, root, "device_clusters")),
                    read_table(spark, root, "dwell_state"))


SCORE_BACKTEST_SQL = (
    "WITH " + _q.raw_views_cte("WHERE hour_start >= TIMESTAMPTZ '2026-11-15 00:00:00+00' "
                               "AND hour_start < TIMESTAMPTZ '2026-11-16 00:00:00+00'") + """,
pairs AS (SELECT device_id, article_id, greatest(least(max(value), 30), 0) AS value
          FROM raw_views WHERE value < 101 GROUP BY 1, 2),
devs AS (SELECT DISTINCT device_id FROM pairs),
""" + _q.cluster_cte("devs") + """,
cells AS (SELECT article_id, TRY_CAST(k AS INTEGER) AS cluster, v[1] AS s, v[2] AS c
          FROM (SELECT article_id, unnest(map_keys(t_spent)) AS k, unnest(map_values(t_spent)) AS v FROM dwell_state)
          WHERE len(v) = 2 AND TRY_CAST(k AS INTEGER) IS NOT NULL
            AND isfinite(v[1]) AND v[1] >= 0 AND isfinite(v[2]) AND v[2] > 1),
means AS (SELECT article_id, sum(s) / sum(c) AS overall FROM cells GROUP BY 1)
SELECT cl.cluster::INTEGER AS cluster, count(*) AS views, count(s) AS scored_views,
       avg(abs(value - s / c)) AS cluster_error,
       avg(abs(value - overall)) FILTER (WHERE s IS NOT NULL) AS article_error
FROM pairs JOIN cl USING (device_id)
LEFT JOIN cells ON cells.article_id = pairs.article_id AND cells.cluster = cl.cluster
LEFT JOIN means ON means.article_id = pairs.article_id
GROUP BY 1
""")


def recommendation_hits(readers: DataFrame, scores: DataFrame, candidates: DataFrame, read: DataFrame,
                        popularity: DataFrame, opened: DataFrame, k: int = 10) -> DataFrame:
    """Compare each reader's recommendations with the most-read articles, by what they opened.

    ``readers``: ``device_id, cluster`` with clusters resolved; ``scores`` and ``read`` as for
    ``recommend``; ``candidates``: distinct ``article_id``; ``popularity``: ``article_id,
    readers``, none counting as 0; ``opened``: ``device_id, article_id``. One row per cluster:
    ``readers``, the articles listed for them and how many of these they opened, for both lists.
    """
    own = recommend(readers, scores, candidates, read, k).select("device_id", "cluster", "article_id", F.lit("cluster").alias("list"))
    ranked = candidates.join(popularity, "article_id", "left").select(
        F.lit(0).alias("cluster"), "article_id", F.coalesce("readers", F.lit(0)).alias("readers"))
    places = cohorts.places_in_groups(ranked, "cluster", [F.desc("readers"), F.col("article_id")])
    popular = first_unread(readers.select("device_id", F.lit(0).alias("cluster")), places, read, k) \
        .select("device_id", "article_id").join(readers, "device_id") \
        .select("device_id", "cluster", "article_id", F.lit("popular").alias("list"))
    listed = own.unionByName(popular).join(
        opened.select("device_id", "article_id").distinct().withColumn("hit", F.lit(True)), ["device_id", "article_id"], "left")
    everyone = readers.select("cluster", F.lit("reader").alias("list"), F.lit(False).alias("hit"))
    which = F.col("list")
    return listed.select("cluster", "list", "hit").unionByName(everyone).groupBy("cluster").agg(
        F.count_if(which == "reader").alias("readers"),
        F.count_if(which == "cluster").alias("cluster_listed"), F.count_if((which == "cluster") & F.col("hit")).alias("cluster_hits"),
        F.count_if(which == "popular").alias("popular_listed"), F.count_if((which == "popular") & F.col("hit")).alias("popular_hits"))


def recommendation_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Test recommendations made before 2026-11-15 on what readers opened that day."""
    history = read_table(spark, root, "view_history").where(F.col("event_day") < F.lit(TEST_DAY.date())) \
        .select(F.col("deviceId").alias("device_id"), dash_key(F.col("hashId")).alias("article_id")).distinct()
    lines = read_table(spark, root, "view_batches")
    raw = raw_events.raw_views(lines.where(F.col("hour_start") < F.lit(TEST_DAY))).select("device_id", "article_id")
    opened = raw_events.raw_views(lines_between(lines, TEST_DAY, TEST_DAY + timedelta(days=1))).select("device_id", "article_id").distinct()
    readers = scoring.resolve_clusters(opened.select("device_id").distinct(), read_table(spark, root, "device_clusters")) \
        .select("device_id", "cluster")
    # Articles of the window that ends as the test day starts.
    candidates = eligible_keys(read_table(spark, root, "articles"), TEST_DAY.date() - timedelta(days=1), days=2)
    popularity = history.where("device_id <> '' and article_id is not null").groupBy("article_id").agg(F.count("*").alias("readers"))
    return recommendation_hits(readers, state.score_cells(read_table(spark, root, "score_state")), candidates,
                               history.union(raw), popularity, opened)


RECOMMENDATION_BACKTEST_SQL = (
    "WITH " + _q.raw_views_cte() + """,
before AS (SELECT deviceId AS device_id, """ + _q.dash_key("hashId") + """ AS article_id FROM view_history
           WHERE event_day < DATE '2026-11-15'),
seen AS (SELECT * FROM before UNION SELECT device_id, article_id FROM raw_views
         WHERE hour_start < TIMESTAMPTZ '2026-11-15 00:00:00+00'),
opened AS (SELECT DISTINCT device_id, article_id FROM raw_views
           WHERE hour_start >= TIMESTAMPTZ '2026-11-15 00:00:00+00' AND hour_start < TIMESTAMPTZ '2026-11-16 00:00:00+00'),
devs AS (SELECT DISTINCT device_id FROM opened),
""" + _q.cluster_cte("devs") + f""",
fresh AS ({ELIGIBLE_ARTICLES_SQL} AND createdAt < TIMESTAMPTZ '2026-11-15 00:00:00+00'),
cells AS (SELECT article_id, TRY_CAST(k AS INTEGER) AS cluster, score
          FROM (SELECT article_id, unnest(map_keys(t_spent)) AS k, unnest(map_values(t_spent)) AS score FROM score_state)
          WHERE score IS NOT NULL AND NOT isnan(score) AND article_id IN (SELECT article_id FROM fresh)),
popular AS (SELECT article_id, count(DISTINCT nullif(device_id, '')) AS n FROM fresh LEFT JOIN before USING (article_id) GROUP BY 1),
own_list AS (SELECT cl.device_id, cl.cluster, article_id FROM cl JOIN cells USING (cluster) ANTI JOIN seen USING (device_id, article_id)
             QUALIFY row_number() OVER (PARTITION BY cl.device_id ORDER BY score DESC, article_id) <= 10),
top_list AS (SELECT cl.device_id, cl.cluster, article_id FROM cl CROSS JOIN popular ANTI JOIN seen USING (device_id, article_id)
             QUALIFY row_number() OVER (PARTITION BY cl.device_id ORDER BY n DESC, article_id) <= 10),
own AS (SELECT cluster, count(*) AS n, count(o.device_id) AS hits FROM own_list l
        LEFT JOIN opened o ON o.device_id = l.device_id AND o.article_id = l.article_id GROUP BY 1),
top AS (SELECT cluster, count(*) AS n, count(o.device_id) AS hits FROM top_list l
        LEFT JOIN opened o ON o.device_id = l.device_id AND o.article_id = l.article_id GROUP BY 1)
SELECT cluster::INTEGER AS cluster, count(*) AS readers, coalesce(any_value(own.n), 0) AS cluster_listed,
       coalesce(any_value(own.hits), 0) AS cluster_hits, coalesce(any_value(top.n), 0) AS popular_listed,
       coalesce(any_value(top.hits), 0) AS popular_hits
FROM cl LEFT JOIN own USING (cluster) LEFT JOIN top USING (cluster) GROUP BY 1
""")


def read_next(views: DataFrame, fresh: DataFrame, k: int = 10, block: int = 100_000,
              task_rows: int = cohorts.TASK_ROWS) -> DataFrame:
    """The ``k`` ``fresh`` articles that most readers opened right after each article.

    ``views``: ``device_id, article_id, at``, repeats allowed; views of one time count in
    the order of ``article_id``. Columns: ``article_id, rank, next_article_id, readers``.

    A reader's views are numbered and cut into blocks, so that a device with very many
    views is spread over tasks. The first view of a block also closes the block before.
    Every step has a task per ``task_rows`` views, so a task's memory doesn't grow with the input.
    """
    n = cohorts.task_count(views, task_rows)
    once = views.repartition(n, *views.columns).distinct()
    placed = cohorts.places_in_groups(once, "device_id", [F.col("at"), F.col("article_id")], partitions=n)
    at = F.col("place") - 1
    own = F.floor(at / block)
    blocks = placed.withColumn("block", F.explode(
        F.when((at > 0) & (at % block == 0), F.array(own - 1, own)).otherwise(F.array(own)))).repartition(n, "device_id", "block")
    following = F.lead("article_id").over(Window.partitionBy("device_id", "block").orderBy("place"))
    # Readers are counted in shares first, so that a very common step is spread over tasks too.
    step = ["article_id", "next_article_id"]
    steps = blocks.select("device_id", "article_id", following.alias("next_article_id")) \
        .where(F.col("article_id") != F.col("next_article_id")).withColumn("share", F.pmod(F.xxhash64("device_id"), F.lit(16)))
    shares = steps.repartition(n, *step, "share").distinct().groupBy(*step, "share").agg(F.count("*").alias("readers"))
    listed = fresh.select(F.col("article_id").alias("next_article_id")).repartition(n, "next_article_id")
    counts = shares.repartition(n, "next_article_id").join(listed, "next_article_id", "left_semi") \
        .repartition(n, "article_id").groupBy(*step).agg(F.sum("readers").alias("readers"))
    return reports.top_k(counts, ["article_id"], [F.desc("readers"), F.col("next_article_id")], k) \
        .select("article_id", "rank", "next_article_id", "readers")


def read_next_articles(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the read-next list of every article in the view history."""
    views = read_table(spark, root, "view_history").where(
        (F.col("event_type") == FRONT_EVENTS) & (F.col("deviceId") != "") & F.col("hashId").isNotNull()
        & F.col("eventTimestamp").isNotNull()) \
        .select(F.col("deviceId").alias("device_id"), dash_key(F.col("hashId")).alias("article_id"),
                epoch_millis(F.col("eventTimestamp")).alias("at"))
    found = read_next(views, eligible_keys(read_table(spark, root, "articles")))
    return write_snapshot(found, f"{run_folder(spark, 'read_next_articles')}/read_next")


READ_NEXT_ARTICLES_SQL = f"""
WITH fresh AS ({ELIGIBLE_ARTICLES_SQL}),
views AS (SELECT DISTINCT deviceId, {_q.dash_key('hashId')} AS article_id,
                 CASE WHEN eventTimestamp < 15000000000 THEN eventTimestamp * 1000 ELSE eventTimestamp END AS ms
          FROM view_history WHERE event_type = 'timeSpentFrontEvents' AND deviceId <> ''
            AND hashId IS NOT NULL AND eventTimestamp IS NOT NULL),
steps AS (SELECT deviceId, article_id, lead(article_id) OVER (PARTITION BY deviceId ORDER BY ms, article_id) AS next_article_id FROM views)
SELECT article_id, row_number() OVER (PARTITION BY article_id ORDER BY count(DISTINCT deviceId) DESC, next_article_id)::INTEGER AS rank,
       next_article_id, count(DISTINCT deviceId) AS readers
FROM steps WHERE article_id <> next_article_id AND next_article_id IN (SELECT article_id FROM fresh)
GROUP BY article_id, next_article_id QUALIFY rank <= 10
"""
