"""Aggregated reports over views: hourly cluster dwell, trending articles, top
scores, late deliveries.

Top-k per group uses ``row_number`` over a window followed by a rank filter;
Spark plans that as a window group limit, which keeps only k rows per group in
each partition before the shuffle, so a large group never lands whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwelltide.functions.numbers import clamp
from dwelltide.operators import scoring

STREAM_LATENESS_HOURS = 4


def top_k(df: DataFrame, group: list[str], order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= k))


def hourly_cluster_dwell(views: DataFrame, assignments: DataFrame, k: int = scoring.K) -> DataFrame:
    """Per (hour_start, cluster): views and mean clamped dwell of per-hour pair maxima.

    Reader clusters are joined straight onto the pairs, so the views are read once.
    """
    pairs = scoring.pair_maxima(views, ("hour_start", "device_id", "article_id"))
    return (scoring.attach_clusters(pairs, assignments, k)
            .groupBy("hour_start", "cluster")
            .agg(F.count(F.lit(1)).alias("views"),
                 F.avg(clamp(F.col("value"), 0.0, 30.0)).alias("mean_dwell")))


def trending_articles(views: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` articles per hour by distinct readers, ties by article id."""
    readers = (views.select("hour_start", "article_id", "device_id").distinct()
               .groupBy("hour_start", "article_id").agg(F.count(F.lit(1)).alias("readers")))
    ranked = top_k(readers, ["hour_start"], [F.col("readers").desc(), F.col("article_id").asc()], k)
    return ranked.select("hour_start", "rank", "article_id", "readers")


def late_lines(lines: DataFrame, hours: int = STREAM_LATENESS_HOURS) -> DataFrame:
    """Per hour folder: distinct lines, lines arriving too late to stream, worst delay."""
    delay = F.unix_seconds(F.col("arrived_at")) - F.unix_seconds(F.col("hour_start"))
    late = F.col("arrived_at") >= F.col("hour_start") + F.expr(f"INTERVAL {hours} HOURS")
    return (lines.select("line_id", "hour_start", "arrived_at").dropDuplicates(["line_id"])
            .groupBy("hour_start")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(late).alias("late_lines"),
                 F.max(delay).cast("bigint").alias("max_delay_s")))
