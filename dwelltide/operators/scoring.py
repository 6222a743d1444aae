"""Scoring: reader clusters, dense dwell cells and the fold of new views into state.

The fold is additive: each (device, article) view adds its clamped dwell and a
count of 1 to cell (article, cluster). Views are reduced to a per-cell delta with
partial aggregation first, so the shuffle that meets the stored state carries at
most one row per touched cell whatever the skew of the raw views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwelltide.functions.hashing import hash_cluster
from dwelltide.functions.numbers import clamp

K = 10
# Missing or repaired cells start from one prior view of 6 seconds.
PRIOR_SUM = 6.0
PRIOR_COUNT = 1
CLAMP_LOW, CLAMP_HIGH = 0.0, 30.0


def resolve_clusters(devices: DataFrame, assignments: DataFrame, k: int = K) -> DataFrame:
    """Cluster per device: the stored one when in 0..k-1, else ``|h| mod k``.

    ``devices``: ``device_id`` (distinct). ``assignments``: ``device_id, cluster``.
    Columns: ``device_id, cluster, source`` with source 'stored' or 'hash'.
    """
    stored = (assignments.where(F.col("cluster").between(0, k - 1))
              .select("device_id", F.col("cluster").alias("stored_cluster")))
    joined = devices.select("device_id").join(stored, "device_id", "left")
    has = F.col("stored_cluster").isNotNull()
    return joined.select(
        "device_id",
        F.when(has, F.col("stored_cluster")).otherwise(hash_cluster(F.col("device_id"), k))
        .cast("int").alias("cluster"),
        F.when(has, F.lit("stored")).otherwise(F.lit("hash")).alias("source"))


def pair_maxima(views: DataFrame, keys=("device_id", "article_id"), value: str = "value") -> DataFrame:
    """Largest value per (device, article) (or the given keys)."""
    return views.groupBy(*keys).agg(F.max(value).alias(value))


def cell_delta(pairs: DataFrame, clusters: DataFrame | None = None,
               low: float = CLAMP_LOW, high: float = CLAMP_HIGH) -> DataFrame:
    """Per (article, cluster): sum of clamped values and number of views.

    ``pairs``: ``device_id, article_id, value`` (one row per view) with a
    ``cluster`` column, or without one when ``clusters`` (``device_id,
    cluster``) is given to join. NaN and null values are skipped.
    """
    ok = pairs.where(F.col("value").isNotNull() & ~F.isnan("value"))
    if clusters is not None:
        ok = ok.join(clusters.select("device_id", "cluster"), "device_id")
    return (ok.groupBy("article_id", "cluster")
            .agg(F.sum(clamp(F.col("value"), low, high)).alias("delta_sum"),
                 F.count(F.lit(1)).alias("delta_count")))


def raised_maxima_delta(maxima: DataFrame, assignments: DataFrame, k: int = K) -> DataFrame:
    """Per-cell delta of views whose longest time is ``old`` so far and ``new`` in further lines.

    ``maxima``: ``device_id, article_id, old, new``, one row per view and hour. A view
    without ``old`` adds its clamped value and a count of 1, a raised one the difference.
    """
    old, new = (clamp(F.col(c), CLAMP_LOW, CLAMP_HIGH) for c in ("old", "new"))
    first = F.col("old").isNull()
    raised = maxima.where(F.col("new").isNotNull() & (first | (F.col("new") > F.col("old")))).select(
        "device_id", "article_id", F.when(first, new).otherwise(new - old).alias("d_sum"),
        F.when(first, 1).otherwise(0).alias("d_count"))
    return attach_clusters(raised, assignments, k).groupBy("article_id", "cluster") \
        .agg(F.sum("d_sum").alias("delta_sum"), F.sum("d_count").cast("bigint").alias("delta_count"))


def dense_cells(articles: DataFrame, stored: DataFrame, k: int = K,
                keep_negative: bool = True) -> DataFrame:
    """A cell for clusters 0..k-1 of each article, plus its other stored cells.

    ``articles``: ``article_id`` (distinct); ``stored``: valid long cells.
    Stored cells give their values (``stored`` true); others get the prior.
    Columns: ``article_id, cluster, dwell_sum, view_count, stored``.
    """
    extra = F.col("cluster") >= k
    if keep_negative:
        extra = extra | (F.col("cluster") < 0)
    grid = articles.select("article_id", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("cluster"))
    mine = stored.join(articles.select("article_id"), "article_id", "left_semi")
    keys = grid.unionByName(mine.where(extra).select("article_id", "cluster"))
    cells = keys.join(mine.select("article_id", "cluster", F.col("dwell_sum").alias("s"),
                                  F.col("view_count").alias("c"), F.lit(True).alias("stored")),
                      ["article_id", "cluster"], "left")
    is_stored = F.coalesce(F.col("stored"), F.lit(False))
    return cells.select(
        "article_id", F.col("cluster").cast("int").alias("cluster"),
        F.when(is_stored, F.col("s")).otherwise(F.lit(PRIOR_SUM)).alias("dwell_sum"),
        F.when(is_stored, F.col("c")).otherwise(F.lit(PRIOR_COUNT)).cast("bigint").alias("view_count"),
        is_stored.alias("stored"))


def fold_delta(delta: DataFrame, stored: DataFrame, k: int = K,
               keep_negative: bool = False) -> DataFrame:
    """Add a per-cell delta to stored cells of the touched articles.

    Touched articles get every dense cell; a touched cell whose stored sum is
    NaN or negative restarts at the prior before the delta is added.
    Columns: ``article_id, cluster, dwell_sum, view_count, score, repaired, touched``.

    One shuffle does the merge: delta rows, the 0..k-1 grid generated from them
    (no distinct needed) and the stored cells of touched articles (a semi join,
    which AQE turns into a broadcast when the touched set is small) are unioned
    and grouped by (article, cluster).
    """
    null_d = F.lit(None).cast("double")
    null_l = F.lit(None).cast("bigint")
    d = delta.select("article_id", F.col("cluster").cast("int").alias("cluster"),
                     F.col("delta_sum").cast("double").alias("d_sum"),
                     F.col("delta_count").cast("bigint").alias("d_count"),
                     null_d.alias("s"), null_l.alias("c"), F.lit(False).alias("is_stored"))
    grid = delta.select("article_id", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("cluster"),
                        null_d.alias("d_sum"), null_l.alias("d_count"), null_d.alias("s"),
                        null_l.alias("c"), F.lit(False).alias("is_stored"))
    mine = stored.join(delta.select("article_id"), "article_id", "left_semi")
    extra = (F.col("cluster") >= k) | (F.col("cluster") < 0) if keep_negative else (F.col("cluster") >= k)
    mine = mine.where(F.col("cluster").between(0, k - 1) | extra)
    st = mine.select("article_id", F.col("cluster").cast("int"), null_d.alias("d_sum"),
                     null_l.alias("d_count"), F.col("dwell_sum").cast("double").alias("s"),
                     F.col("view_count").cast("bigint").alias("c"), F.lit(True).alias("is_stored"))
    # Hash-partitioning by article once serves this grouping and the per-article
    # map building that follows, so the cells cross the network once.
    merged = (d.unionByName(grid).unionByName(st)
              .repartition("article_id")
              .groupBy("article_id", "cluster")
              .agg(F.sum("d_sum").alias("delta_sum"), F.sum("d_count").alias("delta_count"),
                   F.max("s").alias("s"), F.max("c").alias("c"),
                   F.max("is_stored").alias("is_stored")))
    touched = F.col("delta_count").isNotNull()
    broken = F.isnan("s") | (F.col("s") < 0)
    repaired = touched & F.col("is_stored") & broken
    reset = ~F.col("is_stored") | repaired
    base_sum = F.when(reset, F.lit(PRIOR_SUM)).otherwise(F.col("s"))
    base_count = F.when(reset, F.lit(PRIOR_COUNT)).otherwise(F.col("c"))
    new_sum = base_sum + F.coalesce(F.col("delta_sum"), F.lit(0.0))
    new_count = (base_count + F.coalesce(F.col("delta_count"), F.lit(0))).cast("bigint")
    out = merged.select("article_id", "cluster", new_sum.alias("dwell_sum"),
                        new_count.alias("view_count"), repaired.alias("repaired"),
                        touched.alias("touched"))
    return out.withColumn("score", cell_score(F.col("dwell_sum"), F.col("view_count")))


def attach_clusters(pairs: DataFrame, assignments: DataFrame, k: int = K) -> DataFrame:
    """Add each row's reader cluster (stored in 0..k-1, else the hash fallback).

    Joins the stored clusters straight onto the rows, so no distinct-device
    round trip is needed; the hash is a JVM expression.
    """
    stored = (assignments.where(F.col("cluster").between(0, k - 1))
              .select("device_id", F.col("cluster").alias("stored_cluster")))
    return (pairs.join(stored, "device_id", "left")
            .withColumn("cluster", F.coalesce(F.col("stored_cluster"),
                                              hash_cluster(F.col("device_id"), k)).cast("int"))
            .drop("stored_cluster"))


def cell_score(dwell_sum, view_count, min_count: int = 1):
    """Mean dwell of a cell with more than ``min_count`` views, else null."""
    return F.when(view_count > min_count, dwell_sum / view_count)
