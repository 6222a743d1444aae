"""Processed view history: filters, reader-article pairs and engagement rules.

Pairs are the longest view per (device, article). They are built with one
``groupBy`` whose partial aggregation collapses repeats map-side, so a hot
article or device is pre-reduced before the shuffle. Per-article statistics are
joined back to the pairs instead of computed with a window: a window would put
a hot article, which can hold a large share of all views, into one task, while
the join lets AQE broadcast the small per-article side or split a skewed
partition.
"""

from __future__ import annotations

from datetime import date
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwelltide.functions.keys import dash_key, tail_key
from dwelltide.session import checkpoint_root

FRONT_EVENTS = "timeSpentFrontEvents"
HINDI_TENANTS = ("hi", "HINDI", "Hindi", "hindi")
COMPANION_APPS = ("mini", "crux")

# Smoothed popularity: one prior view of 7 seconds; engaged means 2.5 x that mean.
PRIOR_SUM = 7.0
PRIOR_COUNT = 1
ENGAGEMENT_FACTOR = 2.5


# ---------------------------------------------------------------- row filters

def filter_platform(views: DataFrame, platform: str | None = None) -> DataFrame:
    """'ANDROID' keeps ANDROID; 'IOS' keeps every platform but ANDROID; else no filter."""
    if platform == "ANDROID":
        return views.where(F.col("platform") == "ANDROID")
    if platform == "IOS":
        return views.where(F.col("platform") != "ANDROID")
    return views


def filter_category(views: DataFrame, categories: Sequence[str] | None = None) -> DataFrame:
    """Keep categories in the list; an empty or missing list means no filter."""
    if not categories:
        return views
    return views.where(F.col("categoryWhenEventHappened").isin(list(categories)))


def filter_tenant(views: DataFrame, tenant: str | None = None) -> DataFrame:
    """'hi'/'HINDI' keep the four Hindi spellings; 'en'/'ENGLISH' keep all others."""
    if tenant in ("hi", "HINDI"):
        return views.where(F.col("tenant").isin(list(HINDI_TENANTS)))
    if tenant in ("en", "ENGLISH"):
        return views.where(~F.col("tenant").isin(list(HINDI_TENANTS)))
    return views


def filter_app(views: DataFrame, app_name: str | None = None) -> DataFrame:
    """Keep one named app, or by default drop the companion apps; nulls drop."""
    if "appName" not in views.columns:
        return views
    if app_name is not None:
        return views.where(F.col("appName") == app_name)
    return views.where(~F.col("appName").isin(list(COMPANION_APPS)))


def filter_event_time(views: DataFrame, low_ms: int, high_ms: int) -> DataFrame:
    """Keep low_ms < eventTimestamp < high_ms, both strict."""
    ts = F.col("eventTimestamp")
    return views.where((ts > F.lit(low_ms)) & (ts < F.lit(high_ms)))


def filter_dwell_cap(views: DataFrame, cap: float = 58.0, col: str = "overallTimeSpent") -> DataFrame:
    """Drop views at or above ``cap``; null and NaN drop too."""
    return views.where((F.col(col) < F.lit(cap)) & ~F.isnan(col))


def scan_days(history: DataFrame, days: Sequence[date],
              event_type: str | None = FRONT_EVENTS) -> DataFrame:
    """Rows filed under the given days (by ``event_day``), optionally of one type."""
    out = history.where(F.col("event_day").isin(list(days)))
    if event_type is not None:
        out = out.where(F.col("event_type") == event_type)
    return out


# -------------------------------------------------------------------- pairs

def max_dwell(views: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Largest ``value`` per key; nulls ignored, NaN ranks above every number."""
    return views.groupBy(*keys).agg(F.max(value).alias(out))


def day_pairs(history: DataFrame, day: date, event_type: str = FRONT_EVENTS) -> DataFrame:
    """Reader-article pairs of one day: ``device_id, article_id, dwell``.

    Rows of ``event_day = day`` and the front-time type, with a non-empty device
    and an article id; the article key is the text before the first dash and the
    dwell is the longest view.
    """
    rows = (scan_days(history, [day], event_type)
            .where((F.col("deviceId") != "") & F.col("hashId").isNotNull())
            .select(F.col("deviceId").alias("device_id"),
                    dash_key(F.col("hashId")).alias("article_id"),
                    F.col("overallTimeSpent").alias("dwell")))
    return max_dwell(rows, ["device_id", "article_id"], "dwell", "dwell")


def history_pairs(history: DataFrame, days: Sequence[date],
                  app_name: str | None = None, tenant: str | None = "en") -> DataFrame:
    """Training pairs from history: app and tenant filters, then longest view."""
    rows = filter_tenant(filter_app(scan_days(history, days), app_name), tenant)
    rows = (rows.where(F.col("deviceId").isNotNull() & (F.col("deviceId") != "")
                       & F.col("hashId").isNotNull())
            .select(F.col("deviceId").alias("device_id"),
                    dash_key(F.col("hashId")).alias("article_id"),
                    F.col("overallTimeSpent").alias("dwell")))
    return max_dwell(rows, ["device_id", "article_id"], "dwell", "dwell")


def short_time_views(history: DataFrame, low: float = 1.0, high: float = 60.0,
                     cap: float = 20.0, scale: float = 4.0) -> DataFrame:
    """Pairs measured by the client's short timer, scaled to a 0..5 dwell.

    Keeps front-time rows of the main apps with a non-empty device and
    low < shortTime < high; dwell = min(shortTime, cap) / scale; the article key
    is the id minus two characters ('' for a null id).
    """
    rows = (filter_app(history.where(F.col("event_type") == FRONT_EVENTS))
            .where(F.col("deviceId").isNotNull() & (F.col("deviceId") != "")
                   & (F.col("shortTime") > low) & (F.col("shortTime") < high))
            .select(F.col("deviceId").alias("device_id"),
                    F.coalesce(tail_key(F.col("hashId")), F.lit("")).alias("article_id"),
                    (F.least(F.col("shortTime"), F.lit(cap)) / F.lit(scale)).alias("dwell")))
    return max_dwell(rows, ["device_id", "article_id"], "dwell", "dwell")


# --------------------------------------------------------------- engagement

def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a frame that feeds both sides of a self-join.

    Catalyst infers different filters for the two sides, which defeats exchange
    reuse, so without this the whole input plan would run twice. The reliable
    checkpoint lives in ``spark.checkpoint.dir`` and survives executor loss.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def article_popularity(pairs: DataFrame, prior_sum: float = PRIOR_SUM,
                       prior_count: int = PRIOR_COUNT,
                       factor: float = ENGAGEMENT_FACTOR) -> DataFrame:
    """Per article: ``pop_sum = prior_sum + sum(dwell)``, ``pop_count = prior_count +
    rows`` and ``threshold = factor * pop_sum / pop_count`` (in that order)."""
    stats = pairs.groupBy("article_id").agg(
        (F.lit(prior_sum) + F.coalesce(F.sum("dwell"), F.lit(0.0))).alias("pop_sum"),
        (F.lit(prior_count) + F.count(F.lit(1))).cast("bigint").alias("pop_count"))
    return stats.withColumn(
        "threshold", F.lit(factor) * F.col("pop_sum") / F.col("pop_count"))


def engaged_views(pairs: DataFrame, reuse_input: bool = True, **popularity_args) -> DataFrame:
    """Rows whose dwell is strictly above the article's smoothed threshold.

    With ``reuse_input`` the pairs are materialized once for both the article
    statistics and the join back; pass False when they are a stored table.
    """
    if reuse_input:
        pairs = materialize(pairs)
    stats = article_popularity(pairs, **popularity_args).select("article_id", "threshold")
    return (pairs.join(stats, "article_id")
            .where(F.col("dwell") > F.col("threshold"))
            .select(*pairs.columns))


def article_mean_dwell(pairs: DataFrame) -> DataFrame:
    """Plain mean of non-null dwell per article and the number of such pairs."""
    return pairs.groupBy("article_id").agg(
        F.avg("dwell").alias("mean_dwell"), F.count("dwell").alias("pairs"))


def above_mean_views(pairs: DataFrame, reuse_input: bool = True) -> DataFrame:
    """Rows whose dwell is strictly above the article's plain mean."""
    if reuse_input:
        pairs = materialize(pairs)
    means = pairs.groupBy("article_id").agg(F.avg("dwell").alias("mean_dwell"))
    return (pairs.join(means, "article_id")
            .where(F.col("dwell") > F.col("mean_dwell"))
            .select(*pairs.columns))
