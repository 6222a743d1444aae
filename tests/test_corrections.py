"""Faulty hours taken back out, and late lines folded in."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from dwelltide.plans import corrections
from dwelltide.session import run_folder
from dwelltide.sources.schemas import DWELL_STATE, SCORE_STATE, VIEW_BATCHES
from tests.compare import assert_same_rows

HOUR = datetime(2026, 11, 15, 8, tzinfo=timezone.utc)


@pytest.mark.parametrize("fn,sql", [
    (corrections.score_hour_withdrawal, corrections.SCORE_HOUR_WITHDRAWAL_SQL),
    (corrections.late_line_correction, corrections.LATE_LINE_CORRECTION_SQL)], ids=["withdrawal", "late"])
def test_matches_check_sql(spark, duck, sf_dir, fn, sql):
    assert assert_same_rows(fn(spark, sf_dir), duck, sql) > 0


def view_lines(spark, rows):
    """Lines made up for the test: (line_id, hours after HOUR, delay in hours, device, article, seconds)."""
    return spark.createDataFrame(
        [(i, HOUR + timedelta(hours=h), HOUR + timedelta(hours=h + late), [("timespent-front", (d, f"{a}-1", str(s)))])
         for i, h, late, d, a, s in rows],
        "line_id long, hour_start timestamp, arrived_at timestamp, "
        "batch array<struct<event: string, properties: struct<deviceId: string, hashId: string, timeSpent: string>>>") \
        .select(*VIEW_BATCHES.names)


def stored(spark, rows):
    return spark.createDataFrame(rows, DWELL_STATE)


def cells(table):
    return {r.article_id: {k: tuple(v) for k, v in r.t_spent.items()} for r in table.collect()}


def assignments(spark):
    return spark.createDataFrame([("x", 0), ("y", 1)], "device_id string, cluster int")


def test_withdrawn_hours_leave_no_trace(spark):
    lines = view_lines(spark, [(1, 0, 0, "x", "a", 10), (2, 1, 0, "x", "a", 4), (3, 1, 0, "y", "b", 5), (4, 1, 0, "x", "new", 5)])
    first = [("a", {"0": [-3.0, 2.0]}), ("b", {"1": [-1.0, 1.0], "-1": [2.0, 3.0]}), ("c", {"0": [1.0, 1.0]})]
    kept = corrections.HourlyState(spark, run_folder(spark, "test-hours"), parts=4)
    kept.start(stored(spark, first), spark.createDataFrame([("b", {"1": 9.0}, HOUR)], SCORE_STATE))
    hours = [HOUR, HOUR + timedelta(hours=1)]
    kept.add_hours(lines, assignments(spark), hours)
    assert cells(kept.tables.read("dwell_state"))["a"]["0"] == (20.0, 3.0)
    version = kept.tables.version()
    kept.add_hours(lines, assignments(spark), hours)
    assert kept.tables.version() == version

    assert {r.article_id for r in kept.withdraw(hours[1]).collect()} == {"a", "b", "new"}
    after = cells(kept.tables.read("dwell_state"))
    assert after["a"]["0"] == (16.0, 2.0)
    assert {k: after[k] for k in after if k != "a"} == {"b": {"1": (-1.0, 1.0), "-1": (2.0, 3.0)}, "c": {"0": (1.0, 1.0)}}
    assert {r.article_id: r.t_spent for r in kept.tables.read("score_state").collect()} == {"a": {"0": 8.0}, "b": {"1": 9.0}}
    version = kept.tables.version()
    kept.withdraw(hours[1])
    kept.withdraw(HOUR + timedelta(hours=9))
    assert kept.tables.version() == version
    kept.withdraw(hours[0])
    assert cells(kept.tables.read("dwell_state")) == {a: {k: tuple(v) for k, v in m.items()} for a, m in first}


def test_late_lines_add_only_what_the_stream_missed(spark):
    rows = [(1, 0, 0, "x", "a", 10), (2, 0, 5, "x", "a", 12), (3, 0, 5, "y", "a", 7), (4, 0, 5, "x", "b", 3), (4, 0, 5, "x", "b", 3)]
    tables = corrections.late_tables(spark, run_folder(spark, "test-late"), parts=2)
    tables.commit({"dwell_state": stored(spark, [("a", {"0": [16.0, 2.0]})]),
                   "score_state": spark.createDataFrame([], SCORE_STATE)})
    fold = lambda found: corrections.fold_late_lines(tables, view_lines(spark, found), assignments(spark), run_folder(spark, "late"))
    assert {r.article_id for r in fold(rows).collect()} == {"a", "b"}
    once = cells(tables.read("dwell_state"))
    assert once["a"]["0"] == (18.0, 2.0) and once["a"]["1"] == (13.0, 2.0) and once["b"]["0"] == (9.0, 2.0)
    assert fold(rows).collect() == []
    assert cells(tables.read("dwell_state")) == once
    # A longer view that comes later still is compared with the late ones folded in before.
    fold(rows + [(5, 0, 9, "y", "a", 8)])
    assert cells(tables.read("dwell_state"))["a"]["1"] == (14.0, 2.0)
    assert tables.read("folded_lines").agg(F.count_distinct("line_id")).first()[0] == 4
