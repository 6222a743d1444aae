"""Named reports over processed view history (``view_history``).

Report parameters (days, ranges, lists) are module constants: the report is the
saved configuration of an operator over the full table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwelltide.functions import epochs
from dwelltide.functions.keys import dash_key, tail_key
from dwelltide.operators import cohorts, views
from dwelltide.plans import sql_parts as _q
from dwelltide.sources.tables import read_table, select_days

REPORT_DAY = date(2026, 11, 14)
BASE_COLS = ["deviceId", "hashId", "overallTimeSpent"]


def _history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "view_history")


# ------------------------------------------------------------------ columns

def article_base_ids(spark: SparkSession, root: str) -> DataFrame:
    """Both article-key rules for every distinct article id in the history."""
    ids = _history(spark, root).where(F.col("hashId").isNotNull()).select("hashId").distinct()
    return ids.select("hashId", dash_key(F.col("hashId")).alias("dash_key"),
                      tail_key(F.col("hashId")).alias("tail_key"))


ARTICLE_BASE_IDS_SQL = f"""
SELECT hashId, {_q.dash_key('hashId')} AS dash_key, {_q.tail_key('hashId')} AS tail_key
FROM (SELECT DISTINCT hashId FROM view_history WHERE hashId IS NOT NULL)
"""


def epoch_day_labels(spark: SparkSession, root: str) -> DataFrame:
    """Day and month labels of every distinct event timestamp (seconds or ms)."""
    ts = _history(spark, root).select("eventTimestamp").distinct()
    return ts.select("eventTimestamp",
                     epochs.epoch_day_label(F.col("eventTimestamp")).alias("day"),
                     epochs.epoch_month_label(F.col("eventTimestamp")).alias("month"))


_MS = "(CASE WHEN eventTimestamp < 15000000000 THEN eventTimestamp * 1000 ELSE eventTimestamp END)"
EPOCH_DAY_LABELS_SQL = f"""
SELECT eventTimestamp,
       coalesce(strftime(epoch_ms({_MS}), '%Y/%m/%d'), '1970/01/01') AS day,
       coalesce(strftime(epoch_ms({_MS}), '%Y/%m'), '1970/01') AS month
FROM (SELECT DISTINCT eventTimestamp FROM view_history)
"""


def view_article_age(spark: SparkSession, root: str) -> DataFrame:
    """Article age at view time, in whole UTC days and 30-day months."""
    pairs = (_history(spark, root)
             .where(F.col("hashId").isNotNull() & F.col("eventTimestamp").isNotNull())
             .select("hashId", "eventTimestamp").distinct())
    arts = (read_table(spark, root, "articles").where(F.col("createdAt").isNotNull())
            .select(F.col("_id").alias("hashId"), "createdAt"))
    ms = epochs.epoch_millis(F.col("eventTimestamp"))
    created_ms = F.unix_millis(F.col("createdAt"))
    return pairs.join(arts, "hashId").select(
        "hashId", "eventTimestamp",
        epochs.day_diff(epochs.utc_date_from_millis(ms), epochs.utc_date(F.col("createdAt")))
        .cast("int").alias("day_diff"),
        epochs.month_diff(ms, created_ms).alias("month_diff"))


VIEW_ARTICLE_AGE_SQL = f"""
WITH p AS (SELECT DISTINCT hashId, eventTimestamp FROM view_history
           WHERE hashId IS NOT NULL AND eventTimestamp IS NOT NULL),
a AS (SELECT _id, createdAt, epoch_ms(createdAt) AS cms FROM articles WHERE createdAt IS NOT NULL)
SELECT p.hashId, p.eventTimestamp,
       (floor({_MS} / 86400000) - floor(a.cms / 86400000))::INTEGER AS day_diff,
       ({_MS} - a.cms) / 2592000000.0 AS month_diff
FROM p JOIN a ON a._id = p.hashId
"""


# ------------------------------------------------------------------ filters

def platform_filter(spark: SparkSession, root: str) -> DataFrame:
    """Views of the IOS family: every platform other than ANDROID."""
    return views.filter_platform(_history(spark, root), "IOS").select(*BASE_COLS, "platform")


PLATFORM_FILTER_SQL = """
SELECT deviceId, hashId, overallTimeSpent, platform FROM view_history WHERE platform <> 'ANDROID'
"""

REPORT_CATEGORIES = ["cricket", "politics"]


def category_filter(spark: SparkSession, root: str) -> DataFrame:
    """Views whose event-time category is cricket or politics."""
    return (views.filter_category(_history(spark, root), REPORT_CATEGORIES)
            .select(*BASE_COLS, "categoryWhenEventHappened"))


CATEGORY_FILTER_SQL = """
SELECT deviceId, hashId, overallTimeSpent, categoryWhenEventHappened FROM view_history
WHERE categoryWhenEventHappened IN ('cricket', 'politics')
"""


def tenant_filter(spark: SparkSession, root: str) -> DataFrame:
    """English-tenant views: all but the four Hindi tenant spellings."""
    return views.filter_tenant(_history(spark, root), "en").select(*BASE_COLS, "tenant")


TENANT_FILTER_SQL = """
SELECT deviceId, hashId, overallTimeSpent, tenant FROM view_history
WHERE tenant NOT IN ('hi', 'HINDI', 'Hindi', 'hindi')
"""


def app_filter(spark: SparkSession, root: str) -> DataFrame:
    """Views of the main app: the two companion apps dropped."""
    return views.filter_app(_history(spark, root)).select(*BASE_COLS, "appName")


APP_FILTER_SQL = """
SELECT deviceId, hashId, overallTimeSpent, appName FROM view_history
WHERE appName NOT IN ('mini', 'crux')
"""

RANGE_LOW_MS = 1794441600000   # 2026-11-12 00:00 UTC
RANGE_HIGH_MS = 1794700800000  # 2026-11-15 00:00 UTC


def event_time_range(spark: SparkSession, root: str) -> DataFrame:
    """Views whose event time lies strictly inside 2026-11-12 .. 2026-11-15 (ms)."""
    return (views.filter_event_time(_history(spark, root), RANGE_LOW_MS, RANGE_HIGH_MS)
            .select("deviceId", "hashId", "eventTimestamp", "event_day"))


EVENT_TIME_RANGE_SQL = f"""
SELECT deviceId, hashId, eventTimestamp, event_day FROM view_history
WHERE eventTimestamp > {RANGE_LOW_MS} AND eventTimestamp < {RANGE_HIGH_MS}
"""


def dwell_cap_filter(spark: SparkSession, root: str) -> DataFrame:
    """Views below the 58-second dwell cap."""
    return views.filter_dwell_cap(_history(spark, root), 58.0).select(*BASE_COLS)


DWELL_CAP_FILTER_SQL = """
SELECT deviceId, hashId, overallTimeSpent FROM view_history
WHERE overallTimeSpent < 58 AND NOT isnan(overallTimeSpent)
"""

SCAN_DAYS = [date(2026, 11, 9), date(2026, 11, 10)]
SCAN_EXCLUDED = [date(2026, 11, 10)]
SCAN_TODAY = date(2026, 11, 14)


def daily_history_scan(spark: SparkSession, root: str) -> DataFrame:
    """Front-time rows of the listed days, padded by later days, minus exclusions."""
    days = select_days(SCAN_DAYS, SCAN_EXCLUDED, padding=True, today=SCAN_TODAY)
    return views.scan_days(_history(spark, root), days)


DAILY_HISTORY_SCAN_SQL = """
SELECT * FROM view_history WHERE event_type = 'timeSpentFrontEvents'
AND event_day IN (DATE '2026-11-09', DATE '2026-11-11', DATE '2026-11-12', DATE '2026-11-13')
"""


# -------------------------------------------------------------------- pairs

def max_dwell_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Longest front-time view per (deviceId, hashId) as stored."""
    rows = (_history(spark, root).where((F.col("event_type") == views.FRONT_EVENTS)
                                        & F.col("deviceId").isNotNull() & F.col("hashId").isNotNull()))
    return views.max_dwell(rows, ["deviceId", "hashId"], "overallTimeSpent", "max_dwell")


MAX_DWELL_PAIRS_SQL = """
SELECT deviceId, hashId, max(overallTimeSpent) AS max_dwell FROM view_history
WHERE event_type = 'timeSpentFrontEvents' AND deviceId IS NOT NULL AND hashId IS NOT NULL
GROUP BY 1, 2
"""

_DAY_PAIRS_CTE = f"""
pairs AS (
  SELECT deviceId AS device_id, {_q.dash_key('hashId')} AS article_id,
         max(overallTimeSpent) AS dwell
  FROM view_history
  WHERE event_day = DATE '2026-11-14' AND event_type = 'timeSpentFrontEvents'
    AND deviceId <> '' AND hashId IS NOT NULL
  GROUP BY 1, 2
)"""


def _day_pairs(spark: SparkSession, root: str) -> DataFrame:
    return views.day_pairs(_history(spark, root), REPORT_DAY)


def article_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed dwell total, count and engagement threshold per article (one day)."""
    return views.article_popularity(_day_pairs(spark, root))


ARTICLE_POPULARITY_SQL = "WITH" + _DAY_PAIRS_CTE + """
SELECT article_id, 7 + coalesce(sum(dwell), 0) AS pop_sum, (1 + count(*))::BIGINT AS pop_count,
       2.5 * (7 + coalesce(sum(dwell), 0)) / (1 + count(*)) AS threshold
FROM pairs GROUP BY 1
"""


def engaged_views(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of one day whose dwell beats 2.5 x the article's smoothed mean."""
    return views.engaged_views(_day_pairs(spark, root))


ENGAGED_VIEWS_SQL = "WITH" + _DAY_PAIRS_CTE + """,
pop AS (SELECT article_id, 2.5 * (7 + coalesce(sum(dwell), 0)) / (1 + count(*)) AS t
        FROM pairs GROUP BY 1)
SELECT p.device_id, p.article_id, p.dwell FROM pairs p JOIN pop USING (article_id)
WHERE p.dwell > pop.t
"""


def article_mean_dwell(spark: SparkSession, root: str) -> DataFrame:
    """Plain mean dwell per article over one day's pairs."""
    return views.article_mean_dwell(_day_pairs(spark, root))


ARTICLE_MEAN_DWELL_SQL = "WITH" + _DAY_PAIRS_CTE + """
SELECT article_id, avg(dwell) AS mean_dwell, count(dwell) AS pairs FROM pairs GROUP BY 1
"""


def above_mean_views(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of one day whose dwell beats the article's plain mean."""
    return views.above_mean_views(_day_pairs(spark, root))


ABOVE_MEAN_VIEWS_SQL = "WITH" + _DAY_PAIRS_CTE + """,
m AS (SELECT article_id, avg(dwell) AS mean FROM pairs GROUP BY 1)
SELECT p.device_id, p.article_id, p.dwell FROM pairs p JOIN m USING (article_id)
WHERE p.dwell > m.mean
"""


def short_time_views(spark: SparkSession, root: str) -> DataFrame:
    """Pairs measured by the client's short timer, scaled to a 0..5 dwell."""
    return views.short_time_views(_history(spark, root))


SHORT_TIME_VIEWS_SQL = f"""
SELECT deviceId AS device_id, coalesce({_q.tail_key('hashId')}, '') AS article_id,
       max(least(shortTime, 20) / 4) AS dwell
FROM view_history
WHERE event_type = 'timeSpentFrontEvents' AND appName NOT IN ('mini', 'crux')
  AND deviceId IS NOT NULL AND deviceId <> '' AND shortTime > 1 AND shortTime < 60
GROUP BY 1, 2
"""


# ------------------------------------------------------------ daily reports

def category_engagement_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day and category: views, distinct readers and mean plausible dwell."""
    rows = _history(spark, root).where((F.col("event_type") == views.FRONT_EVENTS)
                                       & F.col("categoryWhenEventHappened").isNotNull())
    dwell = F.col("overallTimeSpent")
    plausible = F.when((dwell >= 0) & (dwell <= 100) & ~F.isnan(dwell), dwell)
    reader = F.when(F.col("deviceId") != "", F.col("deviceId"))
    return (rows.groupBy("event_day", F.col("categoryWhenEventHappened").alias("category"))
            .agg(F.count(F.lit(1)).alias("views"),
                 F.count_distinct(reader).alias("readers"),
                 F.avg(plausible).alias("mean_dwell")))


CATEGORY_ENGAGEMENT_DAILY_SQL = """
SELECT event_day, categoryWhenEventHappened AS category, count(*) AS views,
       count(DISTINCT CASE WHEN deviceId <> '' THEN deviceId END) AS readers,
       avg(CASE WHEN overallTimeSpent BETWEEN 0 AND 100 AND NOT isnan(overallTimeSpent)
                THEN overallTimeSpent END) AS mean_dwell
FROM view_history
WHERE event_type = 'timeSpentFrontEvents' AND categoryWhenEventHappened IS NOT NULL
GROUP BY 1, 2
"""


def reach_estimate(rows: DataFrame, key: str, item: str, log_size: int = 14) -> DataFrame:
    """Distinct ``item`` per ``key`` by a mergeable HyperLogLog sketch.

    Small keys stay in the sketch's exact list form; for large ones the relative
    error is about ``1 / sqrt(2 ** log_size)``.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg(item, log_size))
    return rows.groupBy(key).agg(sketch.cast("bigint").alias("readers_est"))


def article_reach_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct readers per article key (one scan, one sketch per key)."""
    rows = (_history(spark, root)
            .where((F.col("event_type") == views.FRONT_EVENTS) & F.col("deviceId").isNotNull()
                   & (F.col("deviceId") != "") & F.col("hashId").isNotNull())
            .select(dash_key(F.col("hashId")).alias("article_id"), "deviceId"))
    return reach_estimate(rows, "article_id", "deviceId")


def dwell_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of plausible dwell per category."""
    dwell = F.col("overallTimeSpent")
    rows = (_history(spark, root)
            .where((F.col("event_type") == views.FRONT_EVENTS)
                   & F.col("categoryWhenEventHappened").isNotNull()
                   & (dwell >= 0) & (dwell <= 100) & ~F.isnan(dwell)))
    q = F.percentile_approx(dwell, [0.5, 0.9], accuracy)
    return (rows.groupBy(F.col("categoryWhenEventHappened").alias("category"))
            .agg(q.alias("q"))
            .select("category", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


# ------------------------------------------------------------------ cohorts

def _devices(spark: SparkSession, root: str) -> DataFrame:
    return (_history(spark, root).where(F.col("deviceId").isNotNull() & (F.col("deviceId") != ""))
            .select(F.col("deviceId").alias("device_id")).distinct())


def bucket_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Readers whose Java-hash bucket (1..100) lies in 16..25."""
    return cohorts.bucket_slice(_devices(spark, root), 16, 25)


BUCKET_COHORT_SQL = f"""
SELECT device_id, bucket FROM (
  SELECT device_id, ((abs({_q.java_hash('device_id')}) % 100) + 1)::INTEGER AS bucket
  FROM (SELECT DISTINCT deviceId AS device_id FROM view_history
        WHERE deviceId IS NOT NULL AND deviceId <> ''))
WHERE bucket BETWEEN 16 AND 25
"""


def sampled_cohort_views(spark: SparkSession, root: str) -> DataFrame:
    """All views of one day for a random, repeatable sample of about 20,000 readers."""
    rows = (views.scan_days(_history(spark, root), [REPORT_DAY])
            .where(F.col("deviceId").isNotNull() & (F.col("deviceId") != "")))
    return cohorts.sample_devices(rows, 20000, seed=42).select(*BASE_COLS)


def dense_id_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Dense 1..n ids for readers and article keys, in ascending key order."""
    rows = _history(spark, root).where(F.col("event_type") == views.FRONT_EVENTS)
    devices = (rows.where(F.col("deviceId").isNotNull() & (F.col("deviceId") != ""))
               .select(F.col("deviceId").alias("key")))
    articles = rows.where(F.col("hashId").isNotNull()).select(dash_key(F.col("hashId")).alias("key"))
    return (cohorts.dense_index(devices).select(F.lit("device").alias("kind"), "key", "idx")
            .unionByName(cohorts.dense_index(articles)
                         .select(F.lit("article").alias("kind"), "key", "idx")))


DENSE_ID_ENCODING_SQL = f"""
WITH r AS (SELECT * FROM view_history WHERE event_type = 'timeSpentFrontEvents'),
k AS (
  SELECT DISTINCT 'device' AS kind, deviceId AS key FROM r WHERE deviceId IS NOT NULL AND deviceId <> ''
  UNION SELECT DISTINCT 'article', {_q.dash_key('hashId')} FROM r WHERE hashId IS NOT NULL
)
SELECT kind, key, row_number() OVER (PARTITION BY kind ORDER BY key COLLATE "binary")::BIGINT AS idx FROM k
"""
