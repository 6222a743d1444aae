"""Count what each micro-batch of the scoring stream brought: new, late and repeated lines.

The ids of all lines delivered so far are kept beside the stream's state, each batch
adding only its own. A batch that runs again after a failure compares itself with the
batches before it, so its counts stay the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwelltide.streaming.score_stream import ScoreStreamSink, StreamPaths

COUNTS = ("batch_id long, first_arrival timestamp, lines long, replayed_lines long, late_lines long, "
          "applied_lines long")


class CountedDeliveries:
    """A ``foreachBatch`` handler that sorts the lines of a batch and hands new ones to ``sink``.

    A line is replayed if its id came before, in an earlier batch or in this one. Of the
    others, those that arrived too late for the sink are late, the rest applied.
    """

    def __init__(self, sink: ScoreStreamSink) -> None:
        self.sink, self.spark = sink, sink.spark
        self.paths = StreamPaths(f"{sink.paths.root}/deliveries")

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        done = self.paths.committed(self.spark)
        if batch_id in done:
            return
        lines = lines.persist()
        late = F.col("arrived_at") >= F.col("hour_start") + F.expr(f"INTERVAL {self.sink.lateness} HOURS")
        fresh = lines.select("line_id", late.alias("late")).dropDuplicates(["line_id"])
        before = [self.paths.version("ids", b, a) for b, a in done.items() if b < batch_id]
        if before:
            fresh = fresh.join(self.spark.read.schema("line_id long").parquet(*before), "line_id", "left_anti")
        path = self.paths.version("ids", batch_id, self.sink.attempt)
        fresh.write.mode("overwrite").parquet(path)
        fresh = self.spark.read.schema(fresh.schema).parquet(path)
        n, first = lines.agg(F.count(F.lit(1)), F.min("arrived_at")).first()
        new, n_late = fresh.agg(F.count(F.lit(1)), F.count_if("late")).first()
        self.sink(lines.join(fresh.select("line_id"), "line_id", "left_semi"), batch_id)
        lines.unpersist()
        self.spark.createDataFrame([(batch_id, first, n, n - new, n_late, new - n_late)], COUNTS).coalesce(1) \
            .write.parquet(self.paths.version("commits", batch_id, self.sink.attempt))

    def counts(self) -> DataFrame:
        """One row per committed batch that had lines."""
        paths = [self.paths.version("commits", b, a) for b, a in self.paths.committed(self.spark).items()]
        reader = self.spark.read.schema(COUNTS)
        return (reader.parquet(*paths) if paths else self.spark.createDataFrame([], COUNTS)).where("lines > 0")
