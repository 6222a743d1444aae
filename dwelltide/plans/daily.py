"""The day's cycle: training leaves its results in versioned state, scoring goes on from there."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwelltide.operators import raw_events, scoring, state
from dwelltide.plans import score, train
from dwelltide.plans import sql_parts as _q
from dwelltide.plans.articles import TODAY, eligible_keys
from dwelltide.session import run_folder
from dwelltide.sources.schemas import DEVICE_CLUSTERS, DWELL_STATE, SCORE_STATE, VECTORS
from dwelltide.sources.tables import write_snapshot
from dwelltide.sources.versions import VersionedTables

#: The hours that the published report scores after training.
LAST_HOURS = 3


def state_tables(spark: SparkSession, root: str, parts: int = 16) -> VersionedTables:
    """The reader and article state that training and scoring share, under ``root``.

    ``parts`` files of a table are rewritten at a time; take more for larger tables."""
    return VersionedTables(
        spark, root, {"device_clusters": "device_id", "device_vectors": "id", "dwell_state": "article_id",
                      "score_state": "article_id"},
        {"device_clusters": DEVICE_CLUSTERS, "device_vectors": VECTORS, "dwell_state": DWELL_STATE,
         "score_state": SCORE_STATE}, parts)


def train_into(tables: VersionedTables, inputs: train.Inputs, out: str,
               config: train.TrainConfig = train.TrainConfig()) -> train.TrainResult:
    """Train on ``inputs`` and the newest stored clusters, and commit clusters, vectors,
    dwell totals and scores together. Only changed rows are written to the state.

    Fails if the tables don't give back what training found."""
    stored = replace(inputs, assignments=tables.read("device_clusters"), dwell_state=None, score_state=None,
                     device_vectors=None)
    result = train.train(stored, out, config)
    tables.commit({
        "device_clusters": result.assignments.where("stamped"),
        "device_vectors": result.weights.select(F.col("device_id").alias("id"), F.col("weights").alias("vector")),
        "dwell_state": state.cells_to_dwell_maps(result.cells),
        "score_state": state.cells_to_score_maps(result.cells, F.current_timestamp())})
    check_handover(tables, result)
    return result


def check_handover(tables: VersionedTables, result: train.TrainResult) -> None:
    """Compare clusters and cells as scoring reads them with those that training found."""
    cells = state.valid_dwell_cells(tables.read("dwell_state")).join(
        result.cells.select("article_id"), "article_id", "left_semi")
    clusters = tables.read("device_clusters").join(result.weights.select("device_id"), "device_id", "left_semi")
    trained = result.assignments.join(result.weights.select("device_id"), "device_id", "left_semi")
    for name, columns, read, written in (
            ("cells", ["article_id", "cluster", "dwell_sum", "view_count"], cells, result.cells),
            ("clusters", ["device_id", "cluster"], clusters, trained)):
        found, expected = (_digest(df.select(*columns)) for df in (read, written))
        if found != expected:
            raise RuntimeError(f"stored {name} differ from what training wrote: {found} instead of {expected}")


def _digest(df: DataFrame) -> tuple:
    """Number of rows and sum of their hashes."""
    return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first())


def score_newest(tables: VersionedTables, lines: DataFrame, eligible: DataFrame | None = None,
                 out: str | None = None, k: int = scoring.K) -> DataFrame:
    """Fold ``lines`` into the newest state, which this finds by itself, and commit it.

    ``eligible`` (``article_id``) limits the articles. Returns every cell of the scored
    articles: ``state_dwell`` and ``state_views`` before (null if there was no cell),
    ``added_dwell`` and ``added_views``, then ``dwell_sum``, ``view_count`` and ``score``.
    """
    out = out or run_folder(tables.spark, "score_newest")
    before = tables.version()
    pairs = scoring.pair_maxima(raw_events.score_views(lines))
    if eligible is not None:
        pairs = pairs.join(eligible, "article_id", "left_semi")
    delta = write_snapshot(scoring.cell_delta(scoring.attach_clusters(
        pairs, tables.read("device_clusters", before), k)), f"{out}/delta")
    touched = tables.read("dwell_state", before).join(delta.select("article_id"), "article_id", "left_semi")
    stored = write_snapshot(state.valid_dwell_cells(touched), f"{out}/stored_cells")
    cells = write_snapshot(scoring.fold_delta(delta, stored, k, keep_negative=True), f"{out}/cells")
    tables.commit({"dwell_state": state.cells_to_dwell_maps(cells),
                   "score_state": state.cells_to_score_maps(cells, F.current_timestamp())})
    cell = ["article_id", "cluster"]
    return cells.join(stored.select(*cell, F.col("dwell_sum").alias("state_dwell"), F.col("view_count").alias("state_views")),
                      cell, "left").join(delta, cell, "left") \
        .select(*cell, "state_dwell", "state_views", F.coalesce("delta_sum", F.lit(0.0)).alias("added_dwell"),
                F.coalesce("delta_count", F.lit(0)).cast("long").alias("added_views"),
                "dwell_sum", "view_count", "score")


def train_then_score(spark: SparkSession, root: str, today: date = TODAY) -> DataFrame:
    """Train for a day, then score its last hours on the state that training left.

    One row per cell of each scored article, with the cell before, what was added and
    the cell now; ``trained`` tells whether training had views of the article."""
    inputs, out = train.load_inputs(spark, root), run_folder(spark, "train_then_score")
    tables = state_tables(spark, f"{out}/state")
    tables.commit({"device_clusters": inputs.assignments, "device_vectors": inputs.device_vectors,
                   "dwell_state": inputs.dwell_state, "score_state": inputs.score_state})
    trained = train_into(tables, inputs, f"{out}/train", train.TrainConfig(today=today)).cells
    end = datetime(today.year, today.month, today.day, tzinfo=timezone.utc) + timedelta(days=1)
    found = score_newest(tables, score.lines_between(inputs.lines, end - timedelta(hours=LAST_HOURS), end),
                         eligible_keys(inputs.articles, today), f"{out}/score")
    marks = trained.select("article_id").distinct().withColumn("trained", F.lit(True))
    return found.join(marks, "article_id", "left").select(
        "article_id", "cluster", F.coalesce("trained", F.lit(False)).alias("trained"), "state_dwell", "state_views",
        "added_dwell", "added_views", "dwell_sum", "view_count", "score")


# Sums per article, which don't depend on the clusters that the model finds.
TRAIN_THEN_SCORE_ARTICLES_SQL = f"""
WITH trained AS (
  WITH {train._ENGAGED_CTE}
  SELECT article_id, sum(dwell) AS d, count(*) AS n FROM engaged_all
  WHERE device_id IN (SELECT deviceId FROM cohort_devices WHERE deviceId IS NOT NULL) GROUP BY 1),
elig AS (WITH {train._INGEST_CTE} SELECT article_id FROM elig),
""" + _q.raw_views_cte("WHERE hour_start >= TIMESTAMPTZ '2026-11-15 21:00:00+00' "
                       "AND hour_start < TIMESTAMPTZ '2026-11-16 00:00:00+00'") + """,
pairs AS (SELECT device_id, article_id, max(value) AS value FROM raw_views
          WHERE value < 101 AND article_id IN (SELECT article_id FROM elig) GROUP BY 1, 2),
added AS (SELECT article_id, sum(greatest(least(value, 30), 0)) AS d, count(*) AS n FROM pairs GROUP BY 1),
""" + _q.STORED_CELLS_CTE + """,
kept AS (SELECT article_id, sum(s) AS d, sum(c) AS n FROM stored GROUP BY 1)
SELECT a.article_id, t.n IS NOT NULL AS trained,
       CASE WHEN t.n IS NOT NULL THEN t.d ELSE k.d END AS state_dwell,
       CASE WHEN t.n IS NOT NULL THEN t.n ELSE k.n END::BIGINT AS state_views,
       a.d AS added_dwell, a.n::BIGINT AS added_views
FROM added a LEFT JOIN trained t USING (article_id) LEFT JOIN kept k USING (article_id)
"""
