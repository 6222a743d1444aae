"""Topic model input and output: term counts, sparse vectors, online LDA, labels.

The model input is built from counts, never from one token array per device:
(device, article) multiplicities are joined to per-article term counts and summed
per (device, term). A heavy reader therefore spreads over many (device, term)
groups instead of one huge array, and each device vector holds at most
``vocab_size`` entries.
"""

from __future__ import annotations

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwelltide.functions.vectors import all_finite, argmax_position
from dwelltide.session import checkpoint_root, run_folder

VOCAB_SIZE = 262_144
K = 10
LDA_DEFAULTS = dict(seed=1, optimizer="online", maxIter=20, subsamplingRate=0.05,
                    learningOffset=1024.0, learningDecay=0.51)


def article_term_counts(features: DataFrame) -> DataFrame:
    """``article_id, term, tf`` from ``article_id, tokens``."""
    return (features.select("article_id", F.explode("tokens").alias("term"))
            .groupBy("article_id", "term").agg(F.count(F.lit(1)).alias("tf")))


def device_term_totals(rows: DataFrame, features: DataFrame, weight=None) -> DataFrame:
    """``device_id, term, count``: occurrences of each term in each device's document.

    ``rows``: one row per (device, article) view that adds the article's tokens
    (repeats add again); ``weight`` optionally repeats an article's tokens per row.
    """
    w = F.lit(1) if weight is None else weight
    mult = rows.groupBy("device_id", "article_id").agg(F.sum(w).cast("bigint").alias("m"))
    return (mult.join(article_term_counts(features), "article_id")
            .groupBy("device_id", "term").agg(F.sum(F.col("m") * F.col("tf")).alias("count")))


def stored_totals(term_totals: DataFrame) -> DataFrame:
    """Checkpoint (device, term) totals: both the vocabulary and the vectors read them."""
    checkpoint_root(term_totals.sparkSession)
    return term_totals.checkpoint(eager=True)


def vocabulary(term_totals: DataFrame, size: int = VOCAB_SIZE) -> DataFrame:
    """``term, term_index``: terms by total occurrences desc, then term; at most ``size``."""
    order = [F.col("total").desc(), F.col("term").asc()]
    ranked = term_totals.groupBy("term").agg(F.sum("count").alias("total")).orderBy(*order).limit(size)
    checkpoint_root(term_totals.sparkSession)
    # One task numbers the rows that the limit left.
    return ranked.select("term", (F.row_number().over(Window.orderBy(*order)) - 1).alias("term_index")) \
        .checkpoint(eager=True)


def indexed_counts(term_totals: DataFrame, vocab: DataFrame) -> DataFrame:
    """``device_id, term, term_index, count`` for vocabulary terms."""
    return term_totals.join(vocab, "term")


def count_vectors(indexed: DataFrame, vocab_size: int, devices: DataFrame | None = None,
                  rows_per_partition: int = 5000) -> DataFrame:
    """``device_id, features`` sparse count vectors, in a fixed, stored layout.

    ``devices`` adds all-zero vectors for devices with empty documents. The layout
    (hash partitions of about ``rows_per_partition`` devices, sorted by id) depends on
    the devices alone, so that a seeded fit repeats exactly on any cluster. Vectors are
    written as their columns and read back as vectors, without Python.
    """
    entry = F.array_sort(F.collect_list(F.struct("term_index", F.col("count").cast("double").alias("n"))))
    grouped = indexed.groupBy("device_id").agg(entry.alias("e"))
    if devices is not None:
        grouped = devices.select("device_id").join(grouped, "device_id", "left")
    parts = F.struct(F.lit(0).cast("tinyint").alias("type"), F.lit(vocab_size).alias("size"),
                     F.coalesce(F.col("e.term_index"), F.array().cast("array<int>")).alias("indices"),
                     F.coalesce(F.col("e.n"), F.array().cast("array<double>")).alias("values"))
    spark = indexed.sparkSession
    out = run_folder(spark, "count_vectors")
    grouped.select("device_id", parts.alias("features")).write.parquet(f"{out}/columns")
    stored = spark.read.parquet(f"{out}/columns")
    partitions = max(1, -(-stored.count() // rows_per_partition))
    stored.repartition(partitions, "device_id").sortWithinPartitions("device_id").write.parquet(f"{out}/vectors")
    schema = T.StructType([stored.schema["device_id"], T.StructField("features", VectorUDT())])
    return spark.read.schema(schema).parquet(f"{out}/vectors")


def fit_lda(vectors: DataFrame, k: int = K, **params) -> LDAModel:
    """Online variational LDA (MLlib) on ``features``."""
    settings = dict(LDA_DEFAULTS)
    settings.update(params)
    return LDA(k=k, featuresCol="features", topicDistributionCol="topic_distribution",
               **settings).fit(vectors)


def topic_weights(model: LDAModel, vectors: DataFrame) -> DataFrame:
    """``device_id, weights``: each device's topic distribution as an array."""
    return (model.transform(vectors)
            .select("device_id", vector_to_array("topic_distribution").alias("weights")))


def strongest(vectors: DataFrame, id_col: str = "id", vec_col: str = "vector") -> DataFrame:
    """Hard label per row: 0-based position of the largest value and that value.

    Only non-null, non-empty, all-finite vectors get a label.
    """
    v = F.col(vec_col)
    ok = vectors.where(v.isNotNull() & (F.size(v) > 0) & all_finite(v))
    return ok.select(id_col, argmax_position(v).alias("cluster"), F.array_max(v).alias("weight"))


def labels_from_vectors(vectors: DataFrame, k: int = K) -> DataFrame:
    """``device_id, cluster`` for stored topic vectors of exactly ``k`` finite values."""
    v = F.col("vector")
    ok = vectors.where(v.isNotNull() & (F.size(v) == k) & all_finite(v))
    return ok.select(F.col("id").alias("device_id"), argmax_position(v).alias("cluster"))
