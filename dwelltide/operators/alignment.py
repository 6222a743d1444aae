"""Cluster alignment: keep topic ids stable across retrainings.

The device-level work (memberships, shared counts, sizes) runs on Spark. What
reaches the driver is the k x k overlap table, bounded by the number of topics,
on which the one-to-one greedy choice is made; the resulting k-row mapping is
broadcast back onto the devices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cluster_sizes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``labels, cluster, devices`` for the stored ('old') and fresh ('new') labels."""
    o = old.where(F.col("cluster").isNotNull()).groupBy("cluster").agg(F.count(F.lit(1)).alias("devices"))
    n = new.groupBy("cluster").agg(F.count(F.lit(1)).alias("devices"))
    return (o.select(F.lit("old").alias("labels"), "cluster", "devices")
            .unionByName(n.select(F.lit("new").alias("labels"), "cluster", "devices")))


def cluster_overlap(new: DataFrame, old: DataFrame, k: int = 10) -> DataFrame:
    """``new_cluster, old_cluster, overlap_pct`` for every pair of present clusters.

    ``new``/``old``: ``device_id, cluster`` with old clusters in 0..k-1.
    overlap = round half even(100 * shared / old size, 3); old size counts all
    old members. The pair grid comes from ``sequence(0, k-1)``, not a cross join.
    """
    old_sizes = old.groupBy(F.col("cluster").alias("old_cluster")).agg(F.count(F.lit(1)).alias("size"))
    shared = (new.select("device_id", F.col("cluster").alias("new_cluster"))
              .join(old.select("device_id", F.col("cluster").alias("old_cluster")), "device_id")
              .groupBy("new_cluster", "old_cluster").agg(F.count(F.lit(1)).alias("shared")))
    grid = (new.select(F.col("cluster").alias("new_cluster")).distinct()
            .select("new_cluster", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("old_cluster"))
            .join(old_sizes, "old_cluster"))
    return (grid.join(shared, ["new_cluster", "old_cluster"], "left")
            .select(F.col("new_cluster").cast("int"), F.col("old_cluster").cast("int"),
                    F.bround(F.lit(100.0) * F.coalesce("shared", F.lit(0)) / F.col("size"), 3)
                    .alias("overlap_pct")))


def greedy_alignment(overlaps: list[tuple[int, int, float]], new_ids: list[int],
                     old_ids: list[int]) -> list[tuple[int, int, float | None]]:
    """One-to-one map new -> old id by highest overlap, new ids in ascending order.

    Ties go to the lowest old id and 0% still matches. With no old id left a
    cluster keeps its own id if free, else takes the lowest free id >= 0.
    """
    table = {(n, o): p for n, o, p in overlaps}
    taken: set[int] = set()
    free_old = sorted(set(old_ids))
    out = []
    for n in sorted(set(new_ids)):
        candidates = [o for o in free_old if o not in taken]
        if candidates:
            best = min(candidates, key=lambda o: (-table.get((n, o), 0.0), o))
            taken.add(best)
            out.append((n, best, table.get((n, best), 0.0)))
            continue
        target = n if n not in taken else next(i for i in range(len(taken) + 1) if i not in taken)
        taken.add(target)
        out.append((n, target, None))
    return out


def align_clusters(new: DataFrame, old: DataFrame, k: int = 10) -> DataFrame:
    """``new_cluster, aligned_cluster, overlap_pct``: the stable id of each new cluster."""
    overlap = cluster_overlap(new, old, k)
    rows = overlap.collect()
    new_ids = [r[0] for r in new.select("cluster").distinct().collect()]
    old_ids = [r[0] for r in old.select("cluster").distinct().collect()]
    mapping = greedy_alignment([(r.new_cluster, r.old_cluster, r.overlap_pct) for r in rows],
                               new_ids, old_ids)
    return new.sparkSession.createDataFrame(
        mapping, "new_cluster int, aligned_cluster int, overlap_pct double")


def relabel(new: DataFrame, mapping: DataFrame) -> DataFrame:
    """Apply the k-row mapping to each device: ``device_id, cluster``."""
    m = F.broadcast(mapping.select(F.col("new_cluster").alias("cluster"), "aligned_cluster"))
    return new.join(m, "cluster").select("device_id", F.col("aligned_cluster").alias("cluster"))
