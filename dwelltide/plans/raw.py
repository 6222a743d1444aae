"""Named reports over raw client lines (``view_batches``)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwelltide.operators import raw_events, reports, scoring
from dwelltide.plans import sql_parts as _q
from dwelltide.session import run_folder
from dwelltide.sources.tables import read_table, recent_hours, write_snapshot

UTC = timezone.utc


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "view_batches")


def raw_view_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per valid view event of each distinct line, value unbounded."""
    return (raw_events.raw_views(_lines(spark, root), dedupe=True)
            .select("line_id", "position", "hour_start", "device_id", "article_id", "value"))


RAW_VIEW_EVENTS_SQL = "WITH " + _q.raw_views_cte(source=_q.DISTINCT_LINES) + """
SELECT line_id, position::INTEGER AS position, hour_start, device_id, article_id, value FROM raw_views
"""


def validate_lines(lines: DataFrame, out: str | None = None) -> DataFrame:
    """Reason, training and scoring checks per element of each distinct line.

    With ``out`` the quarantined elements and the counts per reason are written
    there; bad rows never fail the job.
    """
    # Copies of a line are identical, so flat elements are deduplicated on
    # (line_id, position) rather than shuffling whole nested lines.
    checked = (raw_events.validate_events(lines)
               .select("line_id", "position", "hour_start", "device_id", "hash_id", "value",
                       "reason", "train_ok", "score_ok")
               .dropDuplicates(["line_id", "position"]))
    result = checked.select("line_id", "position", "reason", "train_ok", "score_ok")
    if out is not None:
        stored = write_snapshot(checked, f"{out}/validated")
        write_snapshot(stored.where(F.col("reason") != "ok"), f"{out}/quarantine")
        write_snapshot(raw_events.reason_counts(stored), f"{out}/reason_counts")
        result = stored.select("line_id", "position", "reason", "train_ok", "score_ok")
    return result


def view_validation(spark: SparkSession, root: str) -> DataFrame:
    """First broken rule of every raw event, quarantining the bad ones."""
    return validate_lines(_lines(spark, root), run_folder(spark, "view_validation"))


_ELEMENT_EXPR = _q.parse_time("e.properties.timeSpent")
VIEW_VALIDATION_SQL = f"""
WITH l AS (SELECT * FROM view_batches QUALIFY row_number() OVER (PARTITION BY line_id) = 1),
nb AS (SELECT line_id, 0 AS position, 'no_batch' AS reason, NULL AS value FROM l WHERE batch IS NULL),
el AS (SELECT line_id, unnest(batch) AS e, generate_subscripts(batch, 1) AS position
       FROM l WHERE batch IS NOT NULL),
r AS (
  SELECT line_id, position, {_ELEMENT_EXPR} AS value,
    CASE WHEN e.event IS NULL OR lower(e.event) <> 'timespent-front' THEN 'not_view'
         WHEN e.properties IS NULL THEN 'no_properties'
         WHEN e.properties.deviceId IS NULL OR e.properties.deviceId = '' THEN 'no_device'
         WHEN e.properties.hashId IS NULL THEN 'no_article'
         WHEN {_ELEMENT_EXPR} IS NULL THEN 'bad_time'
         WHEN {_ELEMENT_EXPR} >= 101 THEN 'too_long'
         ELSE 'ok' END AS reason
  FROM el
),
a AS (SELECT line_id, position, reason, value FROM r UNION ALL SELECT * FROM nb)
SELECT line_id, position::INTEGER AS position, reason,
       reason = 'ok' AND value > -1 AS train_ok, reason = 'ok' AS score_ok
FROM a
"""

# Clock times of the published window report.
AS_OF_TIMES = [datetime(2026, 11, 15, 0, 10, tzinfo=UTC), datetime(2026, 11, 15, 0, 30, tzinfo=UTC),
               datetime(2026, 11, 15, 1, 30, tzinfo=UTC), datetime(2026, 11, 15, 12, 10, tzinfo=UTC)]


def recent_hour_window(spark: SparkSession, root: str) -> DataFrame:
    """Hour folders a scoring run reads at each clock time, with their line counts.

    The (as_of, hour) grid has at most three rows per clock time; it is built on
    the driver from the parameters and joined to per-hour counts of the table.
    """
    grid = spark.createDataFrame(
        [(a, h) for a in AS_OF_TIMES for h in recent_hours(a)],
        "as_of timestamp, hour_start timestamp")
    hours = [h for a in AS_OF_TIMES for h in recent_hours(a)]
    counts = (_lines(spark, root).where(F.col("hour_start").isin(hours))
              .groupBy("hour_start").agg(F.count(F.lit(1)).alias("lines")))
    return (grid.join(counts, "hour_start", "left")
            .select("as_of", "hour_start", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")))


RECENT_HOUR_WINDOW_SQL = """
WITH g(as_of, hour_start) AS (VALUES
  (TIMESTAMPTZ '2026-11-15 00:10:00+00', TIMESTAMPTZ '2026-11-14 21:00:00+00'),
  (TIMESTAMPTZ '2026-11-15 00:10:00+00', TIMESTAMPTZ '2026-11-14 22:00:00+00'),
  (TIMESTAMPTZ '2026-11-15 00:10:00+00', TIMESTAMPTZ '2026-11-14 23:00:00+00'),
  (TIMESTAMPTZ '2026-11-15 00:30:00+00', TIMESTAMPTZ '2026-11-15 00:00:00+00'),
  (TIMESTAMPTZ '2026-11-15 01:30:00+00', TIMESTAMPTZ '2026-11-15 00:00:00+00'),
  (TIMESTAMPTZ '2026-11-15 01:30:00+00', TIMESTAMPTZ '2026-11-15 01:00:00+00'),
  (TIMESTAMPTZ '2026-11-15 12:10:00+00', TIMESTAMPTZ '2026-11-15 09:00:00+00'),
  (TIMESTAMPTZ '2026-11-15 12:10:00+00', TIMESTAMPTZ '2026-11-15 10:00:00+00'),
  (TIMESTAMPTZ '2026-11-15 12:10:00+00', TIMESTAMPTZ '2026-11-15 11:00:00+00'))
SELECT g.as_of, g.hour_start, (SELECT count(*) FROM view_batches v WHERE v.hour_start = g.hour_start) AS lines
FROM g
"""


def late_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Per hour folder: lines, lines too late for streaming, and the worst delay."""
    return reports.late_lines(_lines(spark, root))


LATE_LINE_REPORT_SQL = """
WITH l AS (SELECT * FROM view_batches QUALIFY row_number() OVER (PARTITION BY line_id) = 1)
SELECT hour_start, count(*) AS lines,
       count(*) FILTER (WHERE arrived_at >= hour_start + INTERVAL 4 HOUR) AS late_lines,
       max(epoch(arrived_at) - epoch(hour_start))::BIGINT AS max_delay_s
FROM l GROUP BY 1
"""


def trending_articles_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Top ten articles per hour folder by distinct readers with a valid view."""
    return reports.trending_articles(raw_events.score_views(_lines(spark, root)), 10)


TRENDING_ARTICLES_HOURLY_SQL = "WITH " + _q.raw_views_cte() + """,
r AS (SELECT hour_start, article_id, count(DISTINCT device_id) AS readers
      FROM raw_views WHERE value < 101 GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY hour_start
        ORDER BY readers DESC, article_id COLLATE "binary" ASC) AS rank FROM r)
SELECT hour_start, rank::INTEGER AS rank, article_id, readers FROM k WHERE rank <= 10
"""


def hourly_cluster_dwell(spark: SparkSession, root: str) -> DataFrame:
    """Per hour folder and reader cluster: views and mean clamped dwell."""
    views = raw_events.score_views(_lines(spark, root))
    return reports.hourly_cluster_dwell(views, read_table(spark, root, "device_clusters"))


HOURLY_CLUSTER_DWELL_SQL = "WITH " + _q.raw_views_cte() + """,
p AS (SELECT hour_start, device_id, article_id, max(value) AS value FROM raw_views
      WHERE value < 101 GROUP BY 1, 2, 3),
devs AS (SELECT DISTINCT device_id FROM p),
""" + _q.cluster_cte("devs") + """
SELECT hour_start, cluster::INTEGER AS cluster, count(*) AS views,
       avg(greatest(least(value, 30), 0)) AS mean_dwell
FROM p JOIN cl USING (device_id) GROUP BY 1, 2
"""


def view_chunks(spark: SparkSession, root: str, chunks: int = 4, seed: int = 17) -> DataFrame:
    """Assign each (device, article) view to one of four equal random chunks.

    The chunk is a hash of (device, article, seed), so reruns agree, and every
    view lands in exactly one chunk; totals over chunks equal the unchunked ones.
    """
    pairs = scoring.pair_maxima(raw_events.score_views(_lines(spark, root)))
    chunk = F.pmod(F.xxhash64("device_id", "article_id", F.lit(seed)), F.lit(chunks)).cast("int")
    return pairs.select("device_id", "article_id", "value", chunk.alias("chunk"))
