"""Raw client lines straight from the hour folders that clients deliver to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwelltide.functions.keys import tail_key
from dwelltide.functions.numbers import parse_time_spent
from dwelltide.operators import raw_events, scoring
from dwelltide.sources.tables import read_hour_folders, write_snapshot


def longest_hourly_views(spark: SparkSession, root: str, out: str) -> dict[str, DataFrame]:
    """Read all JSON lines under ``root`` once and write three tables under ``out``.

    ``views``: the longest view of each reader and article in each hour, below the
    scoring limit. ``quarantine``: broken lines with their hour folder and file.
    ``line_counts``: lines read and broken per hour folder. A broken line adds no view
    and never fails the job.
    """
    lines = read_hour_folders(spark, root)
    element = F.col("element")
    props = element["properties"]
    # Every line keeps its first row, also without any event, so that it is counted.
    flat = lines.select("hour_start", "path", "broken", F.posexplode_outer("batch").alias("position", "element"))
    flat = write_snapshot(flat.select(
        "hour_start", "path", "broken", (F.coalesce("position", F.lit(0)) == 0).alias("first"),
        F.coalesce(raw_events.is_raw_view(element), F.lit(False)).alias("is_view"),
        props["deviceId"].alias("device_id"), tail_key(props["hashId"]).alias("article_id"),
        parse_time_spent(props["timeSpent"]).alias("value")), f"{out}/events")
    views = flat.where(F.col("is_view") & (F.col("value") < raw_events.VALUE_LIMIT))
    broken = flat.where(F.col("broken").isNotNull())
    return {
        "views": write_snapshot(scoring.pair_maxima(views, ("hour_start", "device_id", "article_id")), f"{out}/views"),
        "quarantine": write_snapshot(broken.select("hour_start", "path", F.col("broken").alias("line")), f"{out}/quarantine"),
        "line_counts": write_snapshot(
            flat.where("first").groupBy("hour_start").agg(F.count(F.lit(1)).alias("lines"), F.count("broken").alias("broken")),
            f"{out}/line_counts"),
    }
