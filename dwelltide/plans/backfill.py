"""Rebuild the engaged training views of past run dates, each by itself."""

from __future__ import annotations

import uuid
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwelltide.plans import sql_parts as _q
from dwelltide.plans.train import Inputs, engaged_rows, in_cohort, ingest, load_inputs
from dwelltide.session import run_folder
from dwelltide.sources.tables import write_snapshot

FIRST, DAYS = date(2026, 11, 11), 5
VIEWS = "run_date date, device_id string, article_id string, dwell double"


def newest_builds(spark: SparkSession, root: str) -> dict[date, str]:
    """The last finished build of each run date under ``root``, as its folder."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/views/*/build=*/_SUCCESS")
    marks = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    folders = sorted(m.getPath().getParent().toString() for m in marks)
    return {date.fromisoformat(folder.split("/")[-2]): folder for folder in folders}


def backfill_training_views(inputs: Inputs, dates: list[date], root: str) -> None:
    """Build the training views of each run date into the table of views under ``root``.

    Each date has its own folder with numbered builds, of which the last finished one
    counts. Building a date again replaces that date alone, and a build that fails
    leaves the one before in place. A reader's article found in both history and the
    day's raw lines is one row with the longer dwell.
    """
    spark = inputs.history.sparkSession
    for today in dates:
        last = newest_builds(spark, root).get(today, "build=0-").rsplit("build=", 1)[1].split("-")[0]
        build = f"{today}/build={int(last) + 1:06d}-{uuid.uuid4().hex[:8]}"
        rows = write_snapshot(ingest(inputs, today).groupBy("device_id", "article_id").agg(F.max("dwell").alias("dwell")),
                              f"{root}/ingest/{build}")
        engaged = engaged_rows(rows, reuse_input=False).select("device_id", "article_id", "dwell")
        write_snapshot(in_cohort(engaged, inputs.cohort), f"{root}/views/{build}")


def training_views(spark: SparkSession, root: str) -> DataFrame:
    """All run dates built under ``root``: ``run_date, device_id, article_id, dwell``."""
    days = [spark.read.parquet(folder).select(F.lit(day).alias("run_date"), "device_id", "article_id", "dwell")
            for day, folder in newest_builds(spark, root).items()]
    return reduce(DataFrame.union, days) if days else spark.createDataFrame([], VIEWS)


def training_set_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Engaged training views of five run dates, with the date they were built for."""
    out = run_folder(spark, "training_set_backfill")
    backfill_training_views(load_inputs(spark, root), [FIRST + timedelta(days=i) for i in range(DAYS)], out)
    return training_views(spark, out)


TRAINING_SET_BACKFILL_SQL = "WITH " + _q.raw_views_cte() + f""",
days AS (SELECT unnest(range(DATE '2026-11-11', DATE '2026-11-16', INTERVAL 1 DAY))::DATE AS run_date),
elig AS (SELECT DISTINCT run_date, {_q.dash_key('_id')} AS article_id FROM articles
         JOIN days ON createdAt > (run_date - 3)::TIMESTAMP AT TIME ZONE 'UTC'
                  AND createdAt < (run_date + 1)::TIMESTAMP AT TIME ZONE 'UTC'
         WHERE newsLanguage = 'english' AND publishGroupList[1].countryCode = 'IN'),
found AS (
  SELECT run_date, deviceId AS device_id, {_q.dash_key('hashId')} AS article_id, overallTimeSpent AS dwell
  FROM view_history JOIN days ON event_day BETWEEN run_date - 3 AND run_date - 1
  WHERE event_type = 'timeSpentFrontEvents'
    AND appName NOT IN ('mini', 'crux') AND tenant NOT IN ('hi', 'HINDI', 'Hindi', 'hindi')
    AND deviceId IS NOT NULL AND deviceId <> '' AND hashId IS NOT NULL
  UNION ALL
  SELECT run_date, device_id, article_id, value
  FROM raw_views JOIN days ON (hour_start AT TIME ZONE 'UTC')::DATE = run_date
  WHERE value > -1 AND value < 101),
pairs AS (SELECT run_date, device_id, article_id, max(dwell) AS dwell
          FROM found SEMI JOIN elig USING (run_date, article_id) GROUP BY ALL),
pop AS (SELECT run_date, article_id, 2.5 * (7 + coalesce(sum(dwell), 0)) / (1 + count(*)) AS t
        FROM pairs GROUP BY ALL)
SELECT run_date, device_id, article_id, dwell FROM pairs JOIN pop USING (run_date, article_id)
WHERE dwell > t AND device_id IN (SELECT deviceId FROM cohort_devices WHERE deviceId IS NOT NULL)
"""
