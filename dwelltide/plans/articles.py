"""Named reports over the article store and article text."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwelltide.functions.keys import dash_key
from dwelltide.operators import text, views
from dwelltide.plans import sql_parts as _q
from dwelltide.plans.history import REPORT_DAY
from dwelltide.sources.tables import read_table

UTC = timezone.utc
TODAY = date(2026, 11, 15)
HISTORY_DAYS = 3


def creation_window(today: date = TODAY, days: int = HISTORY_DAYS) -> tuple[datetime, datetime]:
    """Training on ``today`` uses articles created strictly between these instants: the
    start of its first history day and the end of ``today``, in UTC."""
    start = datetime(today.year, today.month, today.day, tzinfo=UTC)
    return start - timedelta(days=days), start + timedelta(days=1)


def _articles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "articles")


def eligible_keys(articles: DataFrame, today: date = TODAY, days: int = HISTORY_DAYS) -> DataFrame:
    """Distinct keys of eligible articles created in the window of ``today``: ``article_id``."""
    chosen = text.eligible(text.created_between(articles, *creation_window(today, days)))
    return chosen.select(dash_key(F.col("_id")).alias("article_id")).distinct()


def eligible_articles(spark: SparkSession, root: str) -> DataFrame:
    """Article keys eligible for training: English, first group India, in the window."""
    return eligible_keys(_articles(spark, root))


_ELIGIBLE_WHERE = """newsLanguage = 'english' AND publishGroupList[1].countryCode = 'IN'"""
_WINDOW_WHERE = ("createdAt > TIMESTAMPTZ '2026-11-12 00:00:00+00' "
                 "AND createdAt < TIMESTAMPTZ '2026-11-16 00:00:00+00'")
ELIGIBLE_ARTICLES_SQL = f"""
SELECT DISTINCT {_q.dash_key('_id')} AS article_id FROM articles
WHERE {_ELIGIBLE_WHERE} AND {_WINDOW_WHERE}
"""


def one_text_per_article(spark: SparkSession, root: str) -> DataFrame:
    """One title and body per key: the newest eligible article (any date)."""
    return text.newest_per_key(text.eligible(_articles(spark, root)))


_NEWEST_SQL = """
SELECT article_id, _id, title, content FROM (
  SELECT {key} AS article_id, _id, title, content,
         row_number() OVER (PARTITION BY {key}
           ORDER BY createdAt DESC NULLS LAST, _id COLLATE "binary" DESC) AS rn
  FROM articles WHERE {where}) WHERE rn = 1
"""
ONE_TEXT_PER_ARTICLE_SQL = _NEWEST_SQL.format(key=_q.dash_key("_id"), where=_ELIGIBLE_WHERE)

RANGE_FROM = datetime(2026, 11, 1, tzinfo=UTC)
RANGE_TO = datetime(2026, 11, 8, tzinfo=UTC)


def articles_in_date_range(spark: SparkSession, root: str) -> DataFrame:
    """Articles created strictly between 2026-11-01 and 2026-11-08 (UTC)."""
    return (text.created_between(_articles(spark, root), RANGE_FROM, RANGE_TO)
            .select("_id", "createdAt", "newsLanguage", "title"))


ARTICLES_IN_DATE_RANGE_SQL = """
SELECT _id, createdAt, newsLanguage, title FROM articles
WHERE createdAt > TIMESTAMPTZ '2026-11-01 00:00:00+00' AND createdAt < TIMESTAMPTZ '2026-11-08 00:00:00+00'
"""


def article_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Articles named by full id in the view history; unknown ids are absent."""
    ids = (read_table(spark, root, "view_history").where(F.col("hashId").isNotNull())
           .select(F.col("hashId").alias("_id")))
    return (_articles(spark, root).join(ids, "_id", "left_semi")
            .select("_id", "createdAt", "newsLanguage"))


ARTICLE_LOOKUP_SQL = """
SELECT _id, createdAt, newsLanguage FROM articles
WHERE _id IN (SELECT hashId FROM view_history WHERE hashId IS NOT NULL)
"""

CONTENT_SINCE = datetime(2026, 11, 10, tzinfo=UTC)


def article_content_since(spark: SparkSession, root: str) -> DataFrame:
    """Id, title and body of articles created after 2026-11-10 (UTC)."""
    return (_articles(spark, root).where(F.col("createdAt") > F.lit(CONTENT_SINCE))
            .select("_id", "title", "content"))


ARTICLE_CONTENT_SINCE_SQL = """
SELECT _id, title, content FROM articles WHERE createdAt > TIMESTAMPTZ '2026-11-10 00:00:00+00'
"""


def views_with_content(spark: SparkSession, root: str) -> DataFrame:
    """One day's reader-article pairs with the newest English text of the article."""
    pairs = views.day_pairs(read_table(spark, root, "view_history"), REPORT_DAY)
    english = _articles(spark, root).where(F.col("newsLanguage") == "english")
    texts = text.newest_per_key(english, ("_id", "title", "content")).drop("_id")
    return pairs.join(texts, "article_id").select("device_id", "article_id", "dwell",
                                                  "title", "content")


VIEWS_WITH_CONTENT_SQL = f"""
WITH p AS (
  SELECT deviceId AS device_id, {_q.dash_key('hashId')} AS article_id, max(overallTimeSpent) AS dwell
  FROM view_history
  WHERE event_day = DATE '2026-11-14' AND event_type = 'timeSpentFrontEvents'
    AND deviceId <> '' AND hashId IS NOT NULL GROUP BY 1, 2),
t AS ({_NEWEST_SQL.format(key=_q.dash_key('_id'), where="newsLanguage = 'english'")})
SELECT p.device_id, p.article_id, p.dwell, t.title, t.content FROM p JOIN t USING (article_id)
"""


# --------------------------------------------------------------------- text

def _prep(spark: SparkSession, root: str, lemmas: bool = True) -> text.TextPrep:
    return text.TextPrep(read_table(spark, root, "stopword_list"),
                         read_table(spark, root, "lemma_pairs") if lemmas else None)


def _body_tokens(spark: SparkSession, root: str, full: bool, lemmas: bool) -> DataFrame:
    bodies = _articles(spark, root).where(F.col("content").isNotNull()).select("_id", "content")
    return _prep(spark, root, lemmas).prepare(bodies, "_id", ["content"], full)


def article_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Light preparation of every article body: no stemming."""
    return _body_tokens(spark, root, full=False, lemmas=False)


def stemmed_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Article body tokens after light preparation and Porter stemming."""
    return _body_tokens(spark, root, full=True, lemmas=False)


def lemmatized_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Article body tokens after stemming, mapped through the lemma dictionary."""
    return _body_tokens(spark, root, full=True, lemmas=True)


def article_texts(articles: DataFrame) -> DataFrame:
    """Newest eligible article per key, any date: ``article_id, _id, title, content``."""
    return text.newest_per_key(text.eligible(articles))


def article_features(spark: SparkSession, root: str) -> DataFrame:
    """Fully prepared title then body tokens per eligible article key."""
    return text.article_features(article_texts(_articles(spark, root)), _prep(spark, root))
