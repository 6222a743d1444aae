"""Cohorts: reading, hash slices, random samples, top-ups, dense id tables and places in groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwelltide.functions.hashing import hash_bucket, java_string_hash
from dwelltide.session import checkpoint_root


# Rows that a task sorts or groups at once where the number of tasks follows the input.
TASK_ROWS = 500_000


def cohort_ids(cohort: DataFrame) -> DataFrame:
    """Distinct non-null device ids exactly as stored (no trimming or case folding)."""
    return (cohort.where(F.col("deviceId").isNotNull())
            .select(F.col("deviceId").alias("device_id")).distinct())


def bucket_slice(devices: DataFrame, low: int = 16, high: int = 25, buckets: int = 100) -> DataFrame:
    """Devices whose 1-based Java-hash bucket lies in [low, high]: ``device_id, bucket``."""
    return (devices.select("device_id", hash_bucket(F.col("device_id"), buckets).alias("bucket"))
            .where(F.col("bucket").between(low, high)))


def unit_hash(key, seed: int):
    """A uniform value in [0, 1) from (key, seed); the same on every executor."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(2 ** 53)).cast("double") / F.lit(float(2 ** 53))


def sample_devices(views: DataFrame, target: int = 20000, seed: int = 42,
                   device_col: str = "deviceId") -> DataFrame:
    """All views of a random set of about ``target`` devices.

    Each device is in with probability f = min(1, target / n), decided by a hash
    of (device, seed), so a device is fully in or out, reruns agree, and the
    filter runs per row with no join. ``n`` is one distinct count.
    """
    n = views.select(device_col).distinct().count()
    if n == 0:
        return views
    fraction = min(1.0, target / n)
    if fraction >= 1.0:
        return views
    return views.where(unit_hash(F.col(device_col), seed) < F.lit(fraction))


def top_up_cohort(engaged_devices: DataFrame, cohort: DataFrame, size: int = 20000) -> DataFrame:
    """Members first, then other engaged devices by Java hash and id, up to ``size``.

    ``engaged_devices``: ``device_id`` (distinct). Columns: ``device_id, member``.
    The ordered limit runs as a distributed top-k (per-partition limit, then merge).
    """
    members = cohort_ids(cohort).select("device_id", F.lit(True).alias("m"))
    flagged = (engaged_devices.join(members, "device_id", "left")
               .select("device_id", F.coalesce("m", F.lit(False)).alias("member"),
                       java_string_hash(F.col("device_id")).alias("h")))
    return (flagged.orderBy(F.col("member").desc(), F.col("h").asc(), F.col("device_id").asc())
            .limit(size).select("device_id", "member"))


def dense_index(keys: DataFrame, key: str = "key", partitions: int | None = None) -> DataFrame:
    """Number distinct ``key`` values 1..n in ascending binary order, with no single task.

    Keys are range-partitioned and sorted within partitions, the layout is fixed
    with a reliable checkpoint, per-partition counts (one row per partition) give
    cumulative offsets, and each row's index is its offset plus its position.
    """
    spark = keys.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (keys.select(key).distinct()
              .repartitionByRange(n_parts, F.col(key))
              .sortWithinPartitions(key)
              .select(key, F.spark_partition_id().alias("pid"),
                      F.monotonically_increasing_id().alias("mid")))
    checkpoint_root(spark)
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("pid").agg(F.count(F.lit(1)).alias("n")).collect()
    offsets, running = {}, 0
    for row in sorted(counts, key=lambda r: r["pid"]):
        offsets[row["pid"]] = running
        running += row["n"]
    offset_map = F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off))]) \
        if offsets else F.create_map().cast("map<int,bigint>")
    first_mid = F.col("pid").cast("bigint") * F.lit(2 ** 33)
    return ranged.select(
        key, (F.element_at(offset_map, F.col("pid")) + (F.col("mid") - first_mid) + 1)
        .cast("bigint").alias("idx"))


def task_count(rows: DataFrame, task_rows: int = TASK_ROWS) -> int:
    """Partitions that give a task about ``task_rows`` of ``rows``, one per core at least."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // task_rows))


def places_in_groups(rows: DataFrame, group: str, order: list[Column], name: str = "place",
                     partitions: int | None = None) -> DataFrame:
    """Number the rows of each ``group`` 1..n by ``order``, with no task per group.

    Rows are range-partitioned by group and order, so a large group is spread over many
    tasks. A row's place is its position among its group's rows in the partition, plus
    the group's rows in earlier partitions. ``order`` must leave no ties.
    """
    spark = rows.sparkSession
    n_parts = partitions or task_count(rows)
    checkpoint_root(spark)
    ranged = rows.repartitionByRange(n_parts, F.col(group), *order).sortWithinPartitions(F.col(group), *order) \
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at")).checkpoint(eager=True)
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(group, "_part").agg(F.count("*").alias("n"), F.min("_at").alias("_first")) \
        .select(group, "_part", "_first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    # A group's rows of one partition fit a task, so both sides are dealt out by the same number.
    ranged, starts = (side.repartition(n_parts, group, "_part") for side in (ranged, starts))
    return ranged.join(starts, [group, "_part"]).select(
        *rows.columns, (F.col("_before") + F.col("_at") - F.col("_first") + 1).alias(name))
