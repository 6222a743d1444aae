"""Exact duplicates by sorting texts.

Texts are range-partitioned by their first characters and a hash, with splitters that
Spark samples, and sorted on disk where they don't fit in memory. Equal texts are then
neighbours, and neighbours are compared in full. All of it runs in Spark's own operators.

The copies of a very frequent text would all meet in one task. Such texts are found by a
count of hashes and dealt out over many tasks; only one row of each then meets again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwelltide.llm.tables import Workspace

#: Tasks that the copies of a frequent text are dealt out to. Fewer copies stay together.
SLOTS = 256
#: Frequent texts dealt out: any further one holds less than this part of all bytes.
FREQUENT_TEXTS = 1024
#: Characters of a text that the range splitters hold.
HEAD = 32


def mark_copies(docs: DataFrame, keep: str = "smallest", text: Column | None = None,
                slots: int = SLOTS) -> DataFrame:
    """Find rows with equal texts and keep one row of each.

    ``text`` is the normalised text to compare, the ``text`` column by default; null counts
    as empty. Of equal texts the row with the ``keep`` (``smallest`` or ``largest``)
    ``doc_id`` stays. Returns one row per input row: ``doc_id``, ``keep_id`` (of the row
    that stays), ``group_size``, ``kept`` and ``text_sha256``.

    A null ``doc_id`` stays only where its text has no other; of rows that repeat an id
    and text, one stays. Further columns are not read.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    space = Workspace(docs.sparkSession, "exact-dedup")
    rows = docs.select("doc_id", F.coalesce(F.col("text") if text is None else text, F.lit("")).alias("text")) \
        .withColumn("mark", F.xxhash64("text"))
    frequent = space.keep(
        rows.groupBy("mark").agg(F.count("*").alias("copies"), F.sum(F.octet_length("text").cast("long")).alias("bytes"))
        .where(F.col("copies") > slots).orderBy(F.desc("bytes"), "mark").limit(FREQUENT_TEXTS)
        .select("mark", F.lit(True).alias("frequent")), "frequent")
    slot = F.when(F.col("frequent"), F.pmod(F.xxhash64("doc_id"), F.lit(slots))).otherwise(F.lit(-1))
    parts = ["head", "mark", "slot"]
    ordered = rows.join(F.broadcast(frequent), "mark", "left") \
        .select("doc_id", "text", F.left("text", F.lit(HEAD)).alias("head"), "mark", slot.alias("slot")) \
        .repartitionByRange(*parts)

    first = F.asc_nulls_last if keep == "smallest" else F.desc_nulls_last
    equal = Window.partitionBy(*parts, "text").orderBy(first("doc_id"))
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = space.keep(ordered.select(
        "doc_id", "slot", F.sha2("text", 256).alias("text_sha256"), F.first("doc_id").over(whole).alias("keep_id"),
        F.count("*").over(whole).alias("group_size"), (F.row_number().over(equal) == 1).alias("kept"),
        F.when((F.col("slot") >= 0) & (F.row_number().over(equal) == 1), F.col("text")).alias("spread_text")), "found")

    again = Window.partitionBy("spread_text").orderBy(first("keep_id")) \
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    met = found.where("spread_text is not null").select(
        F.col("slot").alias("s"), F.col("text_sha256").alias("t"), F.col("keep_id").alias("k"),
        F.first("keep_id").over(again).alias("whole_keep"), F.sum("group_size").over(again).alias("whole_size"))
    return found.join(F.broadcast(met), (F.col("slot") == F.col("s")) & (F.col("text_sha256") == F.col("t"))
                      & F.col("keep_id").eqNullSafe(F.col("k")), "left") \
        .select("doc_id", F.when(F.col("s").isNull(), F.col("keep_id")).otherwise(F.col("whole_keep")).alias("keep_id"),
                F.coalesce("whole_size", "group_size").alias("group_size"),
                (F.col("kept") & (F.col("s").isNull() | F.col("keep_id").eqNullSafe(F.col("whole_keep")))).alias("kept"),
                "text_sha256")
