"""Corrections of published dwell: take a faulty hour back out, and fold late lines in.

Dwell totals are sums, and a broken stored cell restarts at its first touch only. So the
state after any set of hours is the state before them plus the hours' summed deltas, in
whatever order they came. Each hour's delta is kept; an hour is withdrawn by building the
articles it touched anew from the first state and the deltas of all other hours.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwelltide.functions.numbers import clamp
from dwelltide.operators import raw_events, scoring, state
from dwelltide.plans import score
from dwelltide.plans import sql_parts as _q
from dwelltide.session import run_folder
from dwelltide.sources.schemas import DWELL_STATE, SCORE_STATE
from dwelltide.sources.tables import read_table, write_snapshot
from dwelltide.sources.versions import VersionedTables

HOURS = T.StructType([T.StructField("hour_start", T.TimestampType()), T.StructField("deltas", T.StringType()),
                      T.StructField("withdrawn", T.BooleanType())])
LINE_IDS = T.StructType([T.StructField("line_id", T.LongType())])
CELL = ["article_id", "cluster"]


@dataclass
class HourlyState:
    """Dwell and score state under ``root`` that knows which hours it holds.

    The first version is the state before any hour. Each later one adds or withdraws
    hours in one commit, so a run that fails leaves state and hours as they were.
    """

    spark: SparkSession
    root: str
    parts: int = 16
    k: int = scoring.K

    def __post_init__(self) -> None:
        self.tables = VersionedTables(
            self.spark, self.root, {"dwell_state": "article_id", "score_state": "article_id", "hours": "hour_start"},
            {"dwell_state": DWELL_STATE, "score_state": SCORE_STATE, "hours": HOURS}, self.parts)

    def start(self, dwell_state: DataFrame, score_state: DataFrame) -> None:
        """Commit the state before any hour; ``article_id`` must be unique in both."""
        if self.tables.version():
            raise ValueError(f"{self.root} has state already")
        self.tables.commit({"dwell_state": dwell_state, "score_state": score_state})

    def add_hours(self, lines: DataFrame, assignments: DataFrame, hours: list[datetime]) -> None:
        """Fold the hour folders ``hours`` of ``lines`` in. Hours added before, withdrawn ones
        included, are skipped."""
        known = {r.hour_start for r in self.tables.read("hours").select(F.unix_seconds("hour_start").alias("hour_start")).collect()}
        hours = [h for h in sorted(set(hours)) if int(h.timestamp()) not in known]
        if not hours:
            return
        views = raw_events.score_views(lines.where(F.col("hour_start").isin(hours)))
        pairs = scoring.attach_clusters(scoring.pair_maxima(views, ("hour_start", "device_id", "article_id")), assignments, self.k)
        path = f"{self.root}/deltas/{uuid.uuid4().hex[:12]}"
        deltas = write_snapshot(pairs.groupBy("hour_start", *CELL).agg(
            F.sum(clamp(F.col("value"), scoring.CLAMP_LOW, scoring.CLAMP_HIGH)).alias("delta_sum"),
            F.count(F.lit(1)).alias("delta_count")), path)
        stored = self.tables.read("dwell_state").join(deltas.select("article_id"), "article_id", "left_semi")
        cells = write_snapshot(self._fold(deltas, stored), f"{path}-cells")
        self.tables.commit(self._maps(cells) | {
            "hours": self.spark.createDataFrame([(h, path, False) for h in hours], HOURS)})

    def withdraw(self, hour: datetime) -> DataFrame:
        """Leave the state as if ``hour`` had never been added; return the articles it touched.

        Does nothing if the hour was withdrawn before or never added."""
        hours = self.tables.read("hours")
        mine = hours.where(F.col("hour_start") == F.lit(hour)).first()
        if mine is None:
            return self.spark.createDataFrame([], "article_id string")
        path = f"{self.root}/withdrawn/{uuid.uuid4().hex[:12]}"
        delta = self.spark.read.parquet(mine.deltas).where(F.col("hour_start") == F.lit(hour))
        articles = write_snapshot(delta.select("article_id").distinct(), f"{path}/articles")
        if mine.withdrawn:
            return articles

        # One delta folder per call of add_hours.
        folders = [r.deltas for r in hours.select("deltas").distinct().collect()]
        others = self.spark.read.parquet(*folders).join(
            hours.where(~F.col("withdrawn") & (F.col("hour_start") != F.lit(hour))).select("hour_start"), "hour_start", "left_semi") \
            .join(articles, "article_id", "left_semi")
        first_dwell, first_scores = (self.tables.read(t, 1).join(articles, "article_id", "left_semi")
                                     for t in ("dwell_state", "score_state"))
        cells = write_snapshot(self._fold(others, first_dwell), f"{path}/cells")
        changes = self._maps(cells)
        for table, first in (("dwell_state", first_dwell), ("score_state", first_scores)):
            changes[table] = changes[table].unionByName(first.join(cells.select("article_id"), "article_id", "left_anti"))
        changes["hours"] = self.spark.createDataFrame([(hour, mine.deltas, True)], HOURS)
        self.tables.commit(changes, removed={"dwell_state": articles, "score_state": articles})
        return articles

    def _fold(self, deltas: DataFrame, stored: DataFrame) -> DataFrame:
        total = deltas.groupBy(*CELL).agg(F.sum("delta_sum").alias("delta_sum"), F.sum("delta_count").alias("delta_count"))
        return scoring.fold_delta(total, state.valid_dwell_cells(stored), self.k)

    def _maps(self, cells: DataFrame) -> dict[str, DataFrame]:
        return {"dwell_state": state.cells_to_dwell_maps(cells),
                "score_state": state.cells_to_score_maps(cells, F.current_timestamp())}

    def cells(self, version: int | None = None) -> DataFrame:
        """``article_id, cluster, dwell_sum, view_count`` of the newest or a given version."""
        return state.valid_dwell_cells(self.tables.read("dwell_state", version))


def score_hour_withdrawal(spark: SparkSession, root: str) -> DataFrame:
    """Score all hours of 2026-11-15, then withdraw the folder of 10:00.

    One row per cell that an article of that hour had: the cell before and after."""
    kept = HourlyState(spark, run_folder(spark, "score_hour_withdrawal"))
    kept.start(read_table(spark, root, "dwell_state"), read_table(spark, root, "score_state"))
    kept.add_hours(read_table(spark, root, "view_batches"), read_table(spark, root, "device_clusters"),
                   [score.REPLAY_DAY_START + timedelta(hours=h) for h in range(24)])
    scored = kept.tables.version()
    articles = kept.withdraw(datetime(2026, 11, 15, 10, tzinfo=timezone.utc))
    before = kept.cells(scored).join(articles, "article_id", "left_semi") \
        .select(*CELL, F.col("dwell_sum").alias("old_dwell"), F.col("view_count").alias("old_views"))
    return before.join(kept.cells(), CELL, "left").select(*CELL, "old_dwell", "old_views", "dwell_sum", "view_count")


def late_tables(spark: SparkSession, root: str, parts: int = 16) -> VersionedTables:
    """State that late lines are folded into, with the ids of those folded in so far."""
    return VersionedTables(spark, root, {"dwell_state": "article_id", "score_state": "article_id", "folded_lines": "line_id"},
                           {"dwell_state": DWELL_STATE, "score_state": SCORE_STATE, "folded_lines": LINE_IDS}, parts)


def fold_late_lines(tables: VersionedTables, lines: DataFrame, assignments: DataFrame, out: str,
                    lateness_hours: int = 4, k: int = scoring.K) -> DataFrame:
    """Add the lines that the stream dropped as late to its state, and return their articles.

    ``lines`` are all lines of the hours concerned, as a view that was already counted in
    its hour adds only what it is longer. Lines folded in before are left out, so that a
    rerun changes nothing. State and line ids are committed together.
    """
    late = F.col("arrived_at") >= F.col("hour_start") + F.expr(f"INTERVAL {lateness_hours} HOURS")
    folded = tables.read("folded_lines")
    dropped = lines.where(late).join(folded, "line_id", "left_anti")
    ids = write_snapshot(dropped.select("line_id").distinct(), f"{out}/lines")
    view = ["hour_start", "device_id", "article_id"]
    new = write_snapshot(scoring.pair_maxima(raw_events.score_views(dropped), view).withColumnRenamed("value", "new"), f"{out}/views")
    views = raw_events.score_views(lines).join(new, view, "left_semi")
    late_before = views.where(late).join(folded, "line_id", "left_semi")
    counted = scoring.pair_maxima(views.where(~late).unionByName(late_before), view)
    maxima = new.join(counted.withColumnRenamed("value", "old"), view, "left")
    delta = write_snapshot(scoring.raised_maxima_delta(maxima, assignments, k), f"{out}/delta")
    touched = tables.read("dwell_state").join(delta.select("article_id"), "article_id", "left_semi")
    cells = write_snapshot(scoring.fold_delta(delta, state.valid_dwell_cells(touched), k), f"{out}/cells")
    tables.commit({"dwell_state": state.cells_to_dwell_maps(cells),
                   "score_state": state.cells_to_score_maps(cells, F.current_timestamp()), "folded_lines": ids})
    return new.select("article_id").distinct()


def late_line_correction(spark: SparkSession, root: str) -> DataFrame:
    """Stream all lines, then fold in those that the stream dropped as late.

    One row per cell of each article with a late view: the cell before and after."""
    out, lines, assignments = run_folder(spark, "late_line_correction"), read_table(spark, root, "view_batches"), \
        read_table(spark, root, "device_clusters")
    sink = score.run_score_stream(spark, f"{root.rstrip('/')}/view_batches.parquet", f"{out}/stream", assignments,
                                  read_table(spark, root, "dwell_state"), read_table(spark, root, "score_state"))
    tables = late_tables(spark, f"{out}/state")
    dwell, scores = sink.tables()
    streamed = tables.commit({"dwell_state": dwell, "score_state": scores})
    articles = fold_late_lines(tables, lines, assignments, f"{out}/late")
    before, after = (state.valid_dwell_cells(tables.read("dwell_state", version).join(articles, "article_id", "left_semi"))
                     for version in (streamed, None))
    before = before.select(*CELL, F.col("dwell_sum").alias("old_dwell"), F.col("view_count").alias("old_views"))
    return after.join(before, CELL, "left").select(
        *CELL, "old_dwell", "old_views", "dwell_sum", "view_count",
        scoring.cell_score(F.col("dwell_sum"), F.col("view_count")).alias("score"))


_DAY = "hour_start >= TIMESTAMPTZ '2026-11-15 00:00:00+00' AND hour_start < TIMESTAMPTZ '2026-11-16 00:00:00+00'"
_FAULTY = "hour_start = TIMESTAMPTZ '2026-11-15 10:00:00+00'"

SCORE_HOUR_WITHDRAWAL_SQL = f"""
WITH before AS ({score.hourly_fold_sql(f'WHERE {_DAY}')}),
after AS ({score.hourly_fold_sql(f'WHERE {_DAY} AND NOT {_FAULTY}')}),
{_q.raw_views_cte(f'WHERE {_FAULTY}')},
{_q.STORED_CELLS_CTE}
SELECT b.article_id, b.cluster, b.dwell_sum AS old_dwell, b.view_count AS old_views,
       CASE WHEN a.article_id IS NULL THEN s.s ELSE a.dwell_sum END AS dwell_sum,
       CASE WHEN a.article_id IS NULL THEN s.c ELSE a.view_count END AS view_count
FROM before b LEFT JOIN after a USING (article_id, cluster) LEFT JOIN stored s USING (article_id, cluster)
WHERE b.article_id IN (SELECT article_id FROM raw_views WHERE value < 101)
"""

LATE_LINE_CORRECTION_SQL = f"""
WITH before AS ({score.SCORE_STREAM_SQL}),
after AS ({score.hourly_fold_sql('')}),
{_q.raw_views_cte('WHERE arrived_at >= hour_start + INTERVAL 4 HOUR')},
{_q.STORED_CELLS_CTE}
SELECT a.article_id, a.cluster, CASE WHEN b.article_id IS NULL THEN s.s ELSE b.dwell_sum END AS old_dwell,
       CASE WHEN b.article_id IS NULL THEN s.c ELSE b.view_count END AS old_views, a.dwell_sum, a.view_count, a.score
FROM after a LEFT JOIN before b USING (article_id, cluster) LEFT JOIN stored s USING (article_id, cluster)
WHERE a.article_id IN (SELECT article_id FROM raw_views WHERE value < 101)
"""
