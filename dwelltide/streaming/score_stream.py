"""Continuous scoring with Structured Streaming.

Raw lines are read as a file stream with the declared schema. Each micro-batch
(``foreachBatch``):

1. drops lines that arrived ``lateness`` hours or more after their hour started, in
   whatever order the files come, and logs how many;
2. reduces the batch to the maximum value per (hour, device, article);
3. merges it into the ledger, the restartable state of the stream: a new
   entry adds its clamped value and a count of 1 to its cell, a raised maximum
   adds only the difference, so every view counts once however often its line
   is delivered or the batch is replayed;
4. folds the per-cell delta into the dwell state and publishes score maps.

Every output of batch ``b`` is written to a folder versioned ``b`` under a
fresh attempt id, and a commit marker naming the attempt is written last. A
batch that is replayed after a failure starts from the newest committed version
before it and writes a new attempt, and a committed batch is skipped, so the
sink is exactly-once and never deletes anything. Ledger entries are pruned once
their hour started ``ledger_hours`` before the largest arrival on time, which bounds
the state. Files may be read out of order by up to that time.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwelltide.operators import raw_events, scoring, state
from dwelltide.sources.schemas import DWELL_STATE, SCORE_STATE, VIEW_BATCHES

# Size of the files that one micro-batch takes.
BATCH_BYTES = 1 << 30
LEDGER_SCHEMA = ("hour_start timestamp, device_id string, article_id string, value double")


@dataclass
class StreamPaths:
    """Versioned folders: ``<root>/<table>/v=<batch>/a=<attempt>``.

    A batch is committed when ``commits/v=<batch>/a=<attempt>`` has committed;
    only that attempt's folders are ever read. Attempts of failed runs are left
    in place and ignored.
    """
    root: str

    def version(self, table: str, batch_id: int, attempt: str) -> str:
        return f"{self.root}/{table}/v={batch_id:012d}/a={attempt}"

    def committed(self, spark: SparkSession) -> dict[int, str]:
        pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/commits/v=*/a=*/_SUCCESS")
        fs = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
        out = {}
        for status in fs.globStatus(pattern) or []:
            attempt_dir = status.getPath().getParent()
            out[int(attempt_dir.getParent().getName()[2:])] = attempt_dir.getName()[2:]
        return dict(sorted(out.items()))


class ScoreStreamSink:
    """The ``foreachBatch`` handler that owns the ledger and the state snapshots."""

    def __init__(self, spark: SparkSession, paths: StreamPaths, assignments: DataFrame,
                 dwell_state: DataFrame, score_state: DataFrame, k: int = scoring.K,
                 lateness_hours: int = 4, ledger_hours: int = 96):
        self.spark = spark
        self.paths = paths
        self.assignments = assignments
        self.initial_dwell = dwell_state
        self.initial_scores = score_state
        self.k = k
        self.lateness = lateness_hours
        self.ledger_hours = ledger_hours
        self.attempt = uuid.uuid4().hex[:12]

    # ------------------------------------------------------------ snapshots
    def _latest(self, before: int) -> tuple[int, str] | None:
        done = [(b, a) for b, a in self.paths.committed(self.spark).items() if b < before]
        return done[-1] if done else None

    def _read(self, table: str, version: tuple[int, str] | None, schema,
              default: DataFrame | None):
        if version is None:
            return default
        return self.spark.read.schema(schema).parquet(self.paths.version(table, *version))

    def _write(self, df: DataFrame, table: str, batch_id: int) -> DataFrame:
        path = self.paths.version(table, batch_id, self.attempt)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    # --------------------------------------------------------------- handler
    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        if batch_id in self.paths.committed(self.spark):
            return
        prev = self._latest(batch_id)
        empty_ledger = self.spark.createDataFrame([], LEDGER_SCHEMA)
        ledger = self._read("ledger", prev, empty_ledger.schema, empty_ledger)
        dwell = self._read("dwell_state", prev, DWELL_STATE, self.initial_dwell)
        scores = self._read("score_state", prev, SCORE_STATE, self.initial_scores)
        meta_schema = "batch_id long, max_arrived timestamp, late_lines long, lines long"
        meta_prev = self._read("commits", prev, meta_schema, None)
        last_max = meta_prev.first()["max_arrived"] if meta_prev is not None else None

        # Copies of a line only matter for the line counts; the ledger keeps maxima.
        lines = lines.persist()
        late = F.col("arrived_at") >= F.col("hour_start") + F.expr(f"INTERVAL {self.lateness} HOURS")
        line_keys = lines.select("line_id", "hour_start", "arrived_at").dropDuplicates(["line_id"])
        # Dropped lines don't move the clock: a very late one would prune hours that still get lines.
        stats = line_keys.agg(F.max(F.when(~late, F.col("arrived_at"))).alias("m"), F.count(F.lit(1)).alias("n"),
                              F.count_if(late).alias("late")).first()
        max_arrived = max([t for t in (last_max, stats["m"]) if t is not None], default=None)
        late_count = stats["late"]
        on_time = lines.where(~late)

        fresh = (raw_events.score_views(on_time)
                 .groupBy("hour_start", "device_id", "article_id").agg(F.max("value").alias("value")))
        # The merge feeds both the delta and the new ledger; keep it for the batch.
        merged = (ledger.withColumnRenamed("value", "old")
                  .join(fresh.withColumnRenamed("value", "new"),
                        ["hour_start", "device_id", "article_id"], "full_outer")).persist()
        # The fold reads the delta three times.
        delta = self._write(scoring.raised_maxima_delta(merged, self.assignments, self.k), "delta", batch_id)
        new_ledger = merged.select("hour_start", "device_id", "article_id",
                                   F.greatest("old", "new").alias("value"))
        if max_arrived is not None:
            keep_after = F.lit(max_arrived) - F.expr(f"INTERVAL {self.ledger_hours} HOURS")
            new_ledger = new_ledger.where(F.col("hour_start") > keep_after)

        cells = scoring.fold_delta(delta, state.valid_dwell_cells(dwell), self.k)
        cells = self._write(cells, "cells", batch_id)
        self._write(new_ledger, "ledger", batch_id)
        self._write(state.replace_by_key(dwell, state.cells_to_dwell_maps(cells), "article_id"),
                    "dwell_state", batch_id)
        score_maps = state.cells_to_score_maps(cells, F.current_timestamp())
        self._write(state.replace_by_key(scores, score_maps, "article_id"), "score_state", batch_id)
        touched_prev = self._read("touched", prev, "article_id string", None)
        touched = cells.select("article_id").distinct()
        if touched_prev is not None:
            touched = touched.unionByName(touched_prev).distinct()
        self._write(touched, "touched", batch_id)
        lines.unpersist()
        merged.unpersist()
        # The commit marker is written last and carries the batch's figures.
        self.spark.createDataFrame([(batch_id, max_arrived, late_count, stats["n"])], meta_schema) \
            .write.parquet(self.paths.version("commits", batch_id, self.attempt))

    # ---------------------------------------------------------------- result
    def tables(self) -> tuple[DataFrame, DataFrame]:
        """Dwell and score state as the newest committed batch left them."""
        last = self._latest(1 << 62)
        return (self._read("dwell_state", last, DWELL_STATE, self.initial_dwell),
                self._read("score_state", last, SCORE_STATE, self.initial_scores))

    def result(self) -> DataFrame:
        """Every cell of every touched article, from the newest committed state."""
        last = self._latest(1 << 62)
        if last is None:
            return self.spark.createDataFrame(
                [], "article_id string, cluster int, dwell_sum double, view_count bigint, score double")
        dwell = self._read("dwell_state", last, DWELL_STATE, None)
        touched = self._read("touched", last, "article_id string", None)
        cells = state.valid_dwell_cells(dwell).join(touched, "article_id", "left_semi")
        return cells.select("article_id", "cluster", "dwell_sum", "view_count",
                            scoring.cell_score(F.col("dwell_sum"), F.col("view_count")).alias("score"))

    def late_lines(self) -> DataFrame:
        """Per committed batch: lines, late lines dropped and the largest arrival on time so far."""
        return self.spark.read.parquet(f"{self.paths.root}/commits")


def run_score_stream(spark: SparkSession, source: str, work: str, assignments: DataFrame,
                     dwell_state: DataFrame, score_state: DataFrame,
                     files_per_trigger: int | None = None, k: int = scoring.K,
                     lateness_hours: int = 4, bytes_per_trigger: int = BATCH_BYTES,
                     handler: Callable[[ScoreStreamSink], Callable[[DataFrame, int], None]] | None = None,
                     ) -> ScoreStreamSink:
    """Run the stream over everything available at ``source``, a file or folder of
    Parquet lines, and return its sink.

    ``work`` holds the checkpoint and the versioned state; running again with
    the same ``work`` resumes where the last run stopped.

    Each micro-batch merges with the whole state, so files share a batch of up to
    ``bytes_per_trigger``, or of ``files_per_trigger`` files if that is given.
    """
    limit = ("maxBytesPerTrigger", bytes_per_trigger) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    reader = spark.readStream.schema(VIEW_BATCHES).option(*limit)
    # A plain path must be a folder for Spark's file stream; a pattern may also be one file.
    lines = reader.parquet(source if set(source) & set("*?[{") else f"{source[:-1]}[{source[-1]}]")
    sink = ScoreStreamSink(spark, StreamPaths(f"{work}/state"), assignments, dwell_state,
                           score_state, k, lateness_hours)
    query = (lines.writeStream.foreachBatch(handler(sink) if handler else sink)
             .option("checkpointLocation", os.path.join(work, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return sink
