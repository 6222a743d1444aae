"""A fitted topic model with the vocabulary and cluster ids that give its numbers a meaning."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import LDAModel, LocalLDAModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwelltide.functions.vectors import argmax_position
from dwelltide.operators import topics
from dwelltide.sources.tables import write_snapshot


def complete_ids(mapping: dict[int, int], k: int) -> dict[int, int]:
    """Topics without trained readers take the ids in 0..k-1 that are left, in order."""
    left = iter(i for i in range(k) if i not in mapping.values())
    return {topic: mapping[topic] if topic in mapping else next(left) for topic in range(k)}


@dataclass
class SavedTopics:
    """``vocabulary`` has ``term, term_index``; ``clusters[topic]`` is a topic's cluster id."""

    model: LDAModel
    vocabulary: DataFrame
    clusters: list[int]

    def save(self, folder: str) -> None:
        """Write model, vocabulary and ids as new folders under ``folder``."""
        spark = self.vocabulary.sparkSession
        self.model.save(f"{folder}/model")
        write_snapshot(self.vocabulary.select("term", "term_index"), f"{folder}/vocabulary")
        write_snapshot(spark.createDataFrame(list(enumerate(self.clusters)), "topic int, cluster int"), f"{folder}/clusters")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SavedTopics":
        ids = spark.read.parquet(f"{folder}/clusters").orderBy("topic").collect()
        return cls(LocalLDAModel.load(f"{folder}/model"), spark.read.parquet(f"{folder}/vocabulary"),
                   [r.cluster for r in ids])

    def classify(self, totals: DataFrame, documents: DataFrame) -> DataFrame:
        """Cluster of each of ``documents`` (``device_id``) from its ``device_id, term, count``.

        Returns ``device_id``, ``words`` (occurrences of known terms), ``cluster`` and the
        ``weight`` of its topic, and all ``weights`` by cluster id; null without known words.
        """
        counts = topics.indexed_counts(totals, self.vocabulary)
        vectors = topics.count_vectors(counts, self.model.vocabSize(), counts.select("device_id").distinct())
        order = F.array(*(F.lit(self.clusters.index(c)) for c in sorted(self.clusters)))
        found = topics.topic_weights(self.model, vectors).select(
            "device_id", F.get(F.array(*map(F.lit, self.clusters)), argmax_position(F.col("weights"))).alias("cluster"),
            F.array_max("weights").alias("weight"),
            F.transform(order, lambda topic: F.get(F.col("weights"), topic)).alias("weights"))
        words = counts.groupBy("device_id").agg(F.sum("count").cast("long").alias("words"))
        return documents.select("device_id").join(words, "device_id", "left").join(found, "device_id", "left") \
            .select("device_id", F.coalesce("words", F.lit(0)).cast("long").alias("words"), "cluster", "weight", "weights")
