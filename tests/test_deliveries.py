"""Counts of new, late and repeated lines. The lines are made up for the test."""

from datetime import datetime, timedelta, timezone

from dwelltide.session import run_folder
from dwelltide.sources.schemas import DEVICE_CLUSTERS, DWELL_STATE, SCORE_STATE, VIEW_BATCHES
from dwelltide.streaming.deliveries import CountedDeliveries
from dwelltide.streaming.score_stream import ScoreStreamSink, StreamPaths, run_score_stream


def test_each_line_counts_once(spark):
    hour = datetime(2026, 11, 15, 8, tzinfo=timezone.utc)
    view = [("timespent-front", ("d1", "a-1", "9"))]
    line = lambda i, late=0: (i, hour, hour + timedelta(hours=late), view)
    state = [spark.createDataFrame([], s) for s in (DEVICE_CLUSTERS, DWELL_STATE, SCORE_STATE)]
    sink = ScoreStreamSink(spark, StreamPaths(run_folder(spark, "test-deliveries")), *state)
    batches = [[line(1), line(1), line(2, 5)], [line(1), line(3), line(2)], []]
    for _ in range(2):  # a batch that is already counted changes nothing
        for number, rows in enumerate(batches):
            CountedDeliveries(sink)(spark.createDataFrame(rows, VIEW_BATCHES), number)
    got = [tuple(r)[2:] for r in CountedDeliveries(sink).counts().orderBy("batch_id").collect()]
    assert got == [(3, 1, 1, 1), (3, 2, 0, 1)]
    assert sink.result().where("view_count = 2").count() == 1


def test_lines_delivered_again_after_a_restart(spark):
    folder = run_folder(spark, "test-restart")
    hour = datetime(2026, 11, 15, 8, tzinfo=timezone.utc)
    state = [spark.createDataFrame([], s) for s in (DEVICE_CLUSTERS, DWELL_STATE, SCORE_STATE)]
    for number, ids in enumerate([range(3), range(5)]):
        rows = [(i, hour, hour, [("timespent-front", (f"d{i}", "a-1", "9"))]) for i in ids]
        spark.createDataFrame(rows, VIEW_BATCHES).coalesce(1).write.parquet(f"{folder}/lines/{number}")
        sink = run_score_stream(spark, f"{folder}/lines/*", f"{folder}/work", *state, handler=CountedDeliveries)
    got = [tuple(r)[2:] for r in CountedDeliveries(sink).counts().orderBy("batch_id").collect()]
    assert got == [(3, 0, 0, 3), (5, 3, 0, 2)]
    assert {r.view_count - 1 for r in sink.result().collect() if r.view_count > 1} <= {1, 2} and sink.result().count() == 10
    assert sum(r.view_count - 1 for r in sink.result().collect()) == 5


def test_a_very_late_line_does_not_make_views_count_twice(spark):
    hour = datetime(2026, 11, 15, 8, tzinfo=timezone.utc)
    line = lambda i, late: (i, hour, hour + timedelta(hours=late), [("timespent-front", ("d1", "a-1", "9"))])
    state = [spark.createDataFrame([], s) for s in (DEVICE_CLUSTERS, DWELL_STATE, SCORE_STATE)]
    sink = ScoreStreamSink(spark, StreamPaths(run_folder(spark, "test-clock")), *state)
    for number, row in enumerate([line(1, 0), line(2, 200), line(3, 1)]):
        sink(spark.createDataFrame([row], VIEW_BATCHES), number)
    assert sorted(r.view_count for r in sink.result().collect())[-2:] == [1, 2]
