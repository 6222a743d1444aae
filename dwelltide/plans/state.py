"""Named reports over stored state: vectors, assignments, dwell totals, scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwelltide.functions.keys import dash_key
from dwelltide.functions.vectors import divide_maps, seeded_normal_vector, vector_healthy
from dwelltide.operators import cohorts, reports, state
from dwelltide.plans.history import REPORT_DAY
from dwelltide.session import run_folder
from dwelltide.sources.tables import read_table, write_snapshot


def vector_health(spark: SparkSession, root: str) -> DataFrame:
    """Dimensions and a health flag for every stored device vector."""
    v = read_table(spark, root, "device_vectors")
    return v.select("id", F.size("vector").alias("dims"),
                    F.coalesce(vector_healthy(F.col("vector")), F.lit(False)).alias("healthy")) \
        .withColumn("dims", F.when(F.col("dims") >= 0, F.col("dims")).cast("int"))


VECTOR_HEALTH_SQL = """
SELECT id, len(vector)::INTEGER AS dims,
       coalesce(vector IS NOT NULL AND len(vector) > 0
         AND list_bool_and(list_transform(vector, lambda x: x IS NOT NULL AND isfinite(x)))
         AND sqrt(list_sum(list_transform(vector, lambda x: x * x))) < 10 * len(vector), false) AS healthy
FROM device_vectors
"""


def load_or_init_vectors(keys: DataFrame, stored: DataFrame, dims: int = 20,
                         seed: int = 7) -> DataFrame:
    """Stored vector when healthy and of length ``dims``, else seeded normals.

    ``keys``: ``id`` (distinct). Columns: ``id, vector, initialized``.
    """
    joined = keys.select("id").join(stored.select("id", F.col("vector").alias("stored")), "id", "left")
    keep = F.coalesce(vector_healthy(F.col("stored")) & (F.size("stored") == dims), F.lit(False))
    return joined.select("id", F.when(keep, F.col("stored"))
                         .otherwise(seeded_normal_vector(F.col("id"), dims, seed)).alias("vector"),
                         (~keep).alias("initialized"))


def initialized_share(vectors: DataFrame) -> DataFrame:
    """One row: vectors, freshly initialized ones and their percentage."""
    return (vectors.agg(F.count(F.lit(1)).alias("vectors"),
                        F.count_if(F.col("initialized")).alias("initialized"))
            .withColumn("initialized_pct",
                        F.try_divide(F.lit(100.0) * F.col("initialized"), F.col("vectors"))))


def _day_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "view_history").where(F.col("event_day") == F.lit(REPORT_DAY))


def vectors_or_init(spark: SparkSession, root: str) -> DataFrame:
    """Vector per reader active on the report day: stored if usable, else fresh."""
    ids = (_day_rows(spark, root).where(F.col("deviceId").isNotNull() & (F.col("deviceId") != ""))
           .select(F.col("deviceId").alias("id")).distinct())
    return load_or_init_vectors(ids, read_table(spark, root, "device_vectors"))


def vector_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Stored device and article vectors of the readers and articles of the report day."""
    rows = _day_rows(spark, root)
    devices = rows.where(F.col("deviceId").isNotNull()).select(F.col("deviceId").alias("id"))
    articles = rows.where(F.col("hashId").isNotNull()).select(dash_key(F.col("hashId")).alias("id"))
    dv = read_table(spark, root, "device_vectors").join(devices, "id", "left_semi")
    av = read_table(spark, root, "article_vectors").join(articles, "id", "left_semi")
    return (dv.select(F.lit("device").alias("kind"), "id", "vector")
            .unionByName(av.select(F.lit("article").alias("kind"), "id", "vector")))


VECTOR_LOOKUP_SQL = """
WITH r AS (SELECT * FROM view_history WHERE event_day = DATE '2026-11-14')
SELECT 'device' AS kind, id, vector FROM device_vectors
WHERE id IN (SELECT deviceId FROM r WHERE deviceId IS NOT NULL)
UNION ALL
SELECT 'article', id, vector FROM article_vectors
WHERE id IN (SELECT split_part(hashId, '-', 1) FROM r WHERE hashId IS NOT NULL)
"""


def cohort_read(spark: SparkSession, root: str) -> DataFrame:
    """The training cohort as a set of exact device ids."""
    return cohorts.cohort_ids(read_table(spark, root, "cohort_devices"))


COHORT_READ_SQL = "SELECT DISTINCT deviceId AS device_id FROM cohort_devices WHERE deviceId IS NOT NULL"


def lookup_assignments(assignments: DataFrame, keys: DataFrame | None) -> DataFrame:
    """Stored clusters of the given devices; no keys (or an empty key set) means all."""
    if keys is None or keys.limit(1).count() == 0:
        return assignments
    return assignments.join(keys.select("device_id"), "device_id", "left_semi")


def assignment_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Stored clusters of the cohort's devices (all devices when the cohort is empty)."""
    keys = cohorts.cohort_ids(read_table(spark, root, "cohort_devices"))
    return lookup_assignments(read_table(spark, root, "device_clusters"), keys) \
        .select("device_id", "cluster", "updated_at")


ASSIGNMENT_LOOKUP_SQL = """
SELECT device_id, cluster, updated_at FROM device_clusters
WHERE device_id IN (SELECT deviceId FROM cohort_devices WHERE deviceId IS NOT NULL)
   OR NOT EXISTS (SELECT 1 FROM cohort_devices WHERE deviceId IS NOT NULL)
"""


def dwell_state_cells(spark: SparkSession, root: str) -> DataFrame:
    """Stored dwell totals, one row per (article, cluster) entry."""
    return state.dwell_cells(read_table(spark, root, "dwell_state")).drop("entry_len")


DWELL_STATE_CELLS_SQL = """
SELECT article_id, TRY_CAST(k AS INTEGER) AS cluster, v[1] AS dwell_sum,
       TRY_CAST(v[2] AS BIGINT) AS view_count
FROM (SELECT article_id, unnest(map_keys(t_spent)) AS k, unnest(map_values(t_spent)) AS v
      FROM dwell_state)
"""


def score_state_cells(spark: SparkSession, root: str) -> DataFrame:
    """Published scores, one row per (article, cluster) entry."""
    return state.score_cells(read_table(spark, root, "score_state"))


SCORE_STATE_CELLS_SQL = """
SELECT article_id, TRY_CAST(k AS INTEGER) AS cluster, s AS score, updated_at
FROM (SELECT article_id, updated_at, unnest(map_keys(t_spent)) AS k, unnest(map_values(t_spent)) AS s
      FROM score_state)
"""


def score_map_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Published score over current mean dwell, for clusters in both maps."""
    dwell = read_table(spark, root, "dwell_state")
    ok = F.map_filter("t_spent", lambda k, v: (F.size(v) == 2)
                      & (F.try_element_at(v, F.lit(2)) != 0))
    means = dwell.select("article_id", F.transform_values(
        ok, lambda k, v: F.element_at(v, 1) / F.element_at(v, 2)).alias("means"))
    scores = read_table(spark, root, "score_state").select("article_id", "t_spent")
    ratio = divide_maps(F.col("t_spent"), F.col("means"))
    return (scores.join(means, "article_id")
            .select("article_id", F.explode(ratio).alias("key", "ratio"))
            .select("article_id", F.col("key").try_cast("int").alias("cluster"), "ratio"))


SCORE_MAP_RATIO_SQL = """
WITH d AS (
  SELECT article_id, unnest(map_keys(t_spent)) AS k, unnest(map_values(t_spent)) AS v FROM dwell_state),
m AS (SELECT article_id, k, v[1] / v[2] AS mean FROM d WHERE len(v) = 2 AND v[2] <> 0),
s AS (
  SELECT article_id, unnest(map_keys(t_spent)) AS k, unnest(map_values(t_spent)) AS score FROM score_state)
SELECT s.article_id, TRY_CAST(s.k AS INTEGER) AS cluster, s.score / (m.mean + 1e-10) AS ratio
FROM s JOIN m ON m.article_id = s.article_id AND m.k = s.k
"""


def score_state_replace(spark: SparkSession, root: str) -> DataFrame:
    """Publish fresh score maps from stored dwell totals, replacing old maps.

    Writes the new score table with a fresh ``updated_at`` on replaced rows and
    returns ``article_id, t_spent, replaced``.
    """
    dwell = read_table(spark, root, "dwell_state")
    fresh = state.dwell_maps_to_score_maps(dwell, F.current_timestamp())
    old = read_table(spark, root, "score_state")
    merged = (state.replace_by_key(old, fresh, "article_id")
              .join(fresh.select("article_id", F.lit(True).alias("replaced")), "article_id", "left")
              .withColumn("replaced", F.coalesce("replaced", F.lit(False))))
    written = write_snapshot(merged, f"{run_folder(spark, 'score_state_replace')}/score_state")
    return written.select("article_id", "t_spent", "replaced")


SCORE_STATE_REPLACE_SQL = """
WITH d AS (SELECT article_id, t_spent FROM dwell_state WHERE t_spent IS NOT NULL),
e AS (SELECT article_id, unnest(map_keys(t_spent)) AS k, unnest(map_values(t_spent)) AS v FROM d),
n AS (
  SELECT d.article_id,
         coalesce((SELECT map_from_entries(list(struct_pack(k := e.k, v := e.v[1] / e.v[2])))
                   FROM e WHERE e.article_id = d.article_id AND len(e.v) = 2 AND e.v[2] > 1),
                  MAP {}) AS t_spent
  FROM d)
SELECT article_id, t_spent, true AS replaced FROM n
UNION ALL
SELECT article_id, t_spent, false FROM score_state WHERE article_id NOT IN (SELECT article_id FROM n)
"""


def top_articles_per_cluster(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The five best-scored articles for each cluster 0..9."""
    cells = (state.score_cells(read_table(spark, root, "score_state"))
             .where(F.col("cluster").between(0, 9) & F.col("score").isNotNull()
                    & ~F.isnan("score")))
    ranked = reports.top_k(cells, ["cluster"], [F.col("score").desc(), F.col("article_id").asc()], k)
    return ranked.select("cluster", "rank", "article_id", "score")


TOP_ARTICLES_PER_CLUSTER_SQL = """
WITH s AS (
  SELECT article_id, TRY_CAST(unnest(map_keys(t_spent)) AS INTEGER) AS cluster,
         unnest(map_values(t_spent)) AS score FROM score_state),
r AS (SELECT *, row_number() OVER (PARTITION BY cluster
        ORDER BY score DESC, article_id COLLATE "binary") AS rank
      FROM s WHERE cluster BETWEEN 0 AND 9 AND score IS NOT NULL AND NOT isnan(score))
SELECT cluster, rank::INTEGER AS rank, article_id, score FROM r WHERE rank <= 5
"""


def best_cluster(score_state: DataFrame, k: int = 10) -> DataFrame:
    """Per article: the cluster (0..k-1) with the highest non-NaN score, the lowest
    cluster on ties, and how many clusters have a score.

    Works on each row's map with array functions, so it needs no shuffle.
    """
    entries = F.transform(F.map_entries("t_spent"), lambda e: F.struct(
        (-e["value"]).alias("neg"), e["key"].try_cast("int").alias("cluster"), e["value"].alias("score")))
    valid = F.filter(entries, lambda x: x["cluster"].between(0, k - 1) & x["score"].isNotNull()
                     & ~F.isnan(x["score"]))
    return (score_state.select("article_id", valid.alias("v"))
            .where(F.size("v") > 0)
            .select("article_id", F.array_min("v")["cluster"].alias("cluster"),
                    F.array_min("v")["score"].alias("score"),
                    F.size("v").cast("int").alias("clusters")))


def article_best_cluster(spark: SparkSession, root: str) -> DataFrame:
    """Each article's best-scoring reader cluster, for serving articles to the
    audience that stays longest on them."""
    return best_cluster(read_table(spark, root, "score_state"))


ARTICLE_BEST_CLUSTER_SQL = """
WITH s AS (
  SELECT article_id, TRY_CAST(unnest(map_keys(t_spent)) AS INTEGER) AS cluster,
         unnest(map_values(t_spent)) AS score FROM score_state),
v AS (SELECT * FROM s WHERE cluster BETWEEN 0 AND 9 AND score IS NOT NULL AND NOT isnan(score)),
r AS (SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY score DESC, cluster) AS rn,
             count(*) OVER (PARTITION BY article_id) AS n FROM v)
SELECT article_id, cluster, score, n::INTEGER AS clusters FROM r WHERE rn = 1
"""
