"""Stored state in long form, and the upserts that produce the next snapshot.

State tables keep the document shapes the serving side reads (one row per key,
with a map per article), while every computation runs on the long form
``(article_id, cluster, ...)``. Converting back groups by article, and the group
size is bounded by the number of clusters, so no unbounded group is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dwell_cells(dwell_state: DataFrame) -> DataFrame:
    """One row per map entry: ``article_id, cluster, dwell_sum, view_count, entry_len``.

    The key is read as an integer; a missing element of the value list gives null.
    """
    return (dwell_state
            .select("article_id", F.explode("t_spent").alias("key", "value"))
            .select("article_id",
                    F.col("key").try_cast("int").alias("cluster"),
                    F.try_element_at("value", F.lit(1)).alias("dwell_sum"),
                    F.try_element_at("value", F.lit(2)).try_cast("bigint").alias("view_count"),
                    F.size("value").alias("entry_len")))


def valid_dwell_cells(dwell_state: DataFrame) -> DataFrame:
    """Entries with an integer key and a [sum, count] value; others are ignored."""
    return (dwell_cells(dwell_state)
            .where((F.col("entry_len") == 2) & F.col("cluster").isNotNull())
            .drop("entry_len"))


def score_cells(score_state: DataFrame) -> DataFrame:
    """One row per score map entry: ``article_id, cluster, score, updated_at``."""
    return (score_state
            .select("article_id", "updated_at", F.explode("t_spent").alias("key", "score"))
            .select("article_id", F.col("key").try_cast("int").alias("cluster"),
                    "score", "updated_at"))


def cells_to_dwell_maps(cells: DataFrame) -> DataFrame:
    """Long cells back to ``article_id, t_spent: map<cluster text, [sum, count]>``."""
    entry = F.struct(F.col("cluster").cast("string").alias("key"),
                     F.array(F.col("dwell_sum").cast("double"),
                             F.col("view_count").cast("double")).alias("value"))
    return cells.groupBy("article_id").agg(
        F.map_from_entries(F.collect_list(entry)).alias("t_spent"))


def score_map(key: Column, dwell_sum: Column, view_count: Column, min_count: int = 1) -> Column:
    """Aggregate: map of key -> sum / count over cells with count > min_count.

    An article with no such cell gets an empty map.
    """
    entry = F.when(view_count > min_count,
                   F.struct(key.alias("key"), (dwell_sum / view_count).alias("value")))
    return F.map_from_entries(F.collect_list(entry))


def cells_to_score_maps(cells: DataFrame, updated_at: Column, min_count: int = 1) -> DataFrame:
    """Long cells to ``article_id, t_spent: map<cluster text, mean>, updated_at``."""
    return (cells.groupBy("article_id")
            .agg(score_map(F.col("cluster").cast("string"), F.col("dwell_sum"),
                           F.col("view_count"), min_count).alias("t_spent"))
            .withColumn("updated_at", updated_at))


def dwell_maps_to_score_maps(dwell_state: DataFrame, updated_at: Column,
                             min_count: int = 1) -> DataFrame:
    """Score maps straight from stored dwell maps; keys stay as stored text.

    Runs per row with map functions, so it needs no shuffle.
    """
    ok = F.map_filter("t_spent", lambda k, v: (F.size(v) == 2)
                      & (F.try_element_at(v, F.lit(2)) > F.lit(float(min_count))))
    means = F.transform_values(ok, lambda k, v: F.element_at(v, 1) / F.element_at(v, 2))
    return (dwell_state.where(F.col("t_spent").isNotNull())
            .select("article_id", means.alias("t_spent"), updated_at.alias("updated_at")))


def replace_by_key(old: DataFrame, new: DataFrame, key: str | list[str]) -> DataFrame:
    """Insert or replace rows by key: old rows whose key is not in ``new``, plus ``new``.

    Replacing a whole row also replaces a whole per-article map, so entries
    missing from the update vanish.
    """
    keys = [key] if isinstance(key, str) else list(key)
    # An anti join ignores repeated keys on its right side, so no distinct is needed.
    kept = old.join(new.select(*keys), keys, "left_anti")
    return kept.unionByName(new.select(*old.columns))


def upsert_assignments(old: DataFrame, new: DataFrame, stamp: Column) -> DataFrame:
    """Merge new clusters into stored assignments; nothing is deleted.

    ``old``: ``device_id, cluster, updated_at``; ``new``: ``device_id, cluster``.
    A device is stamped when it is new or its cluster changed (a stored null
    differs). Stamped rows get ``stamp`` as ``updated_at``; others keep theirs.
    Columns: ``device_id, cluster, updated_at, stamped``.
    """
    o = old.select("device_id", F.col("cluster").alias("old_cluster"), "updated_at",
                   F.lit(True).alias("in_old"))
    n = new.select("device_id", F.col("cluster").alias("new_cluster"),
                   F.lit(True).alias("in_new"))
    merged = o.join(n, "device_id", "full_outer")
    in_new = F.coalesce(F.col("in_new"), F.lit(False))
    stamped = in_new & (F.col("in_old").isNull()
                        | ~F.col("old_cluster").eqNullSafe(F.col("new_cluster")))
    return merged.select(
        "device_id",
        F.when(in_new, F.col("new_cluster")).otherwise(F.col("old_cluster")).alias("cluster"),
        F.when(stamped, stamp).otherwise(F.col("updated_at")).alias("updated_at"),
        stamped.alias("stamped"))


def stamped_share(merged: DataFrame) -> DataFrame:
    """One row: devices, stamped devices and their percentage of all devices."""
    return merged.agg(F.count(F.lit(1)).alias("devices"),
                      F.count_if(F.col("stamped")).alias("stamped")) \
        .withColumn("stamped_pct", F.try_divide(F.lit(100.0) * F.col("stamped"), F.col("devices")))
