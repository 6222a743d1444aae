"""Hand-built rows for the rules with sharp edges; all rows are made up for the tests."""

import math
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from dwelltide.functions import (argmax_position, dash_key, divide_maps, epoch_day_label,
                                 hash_bucket, java_string_hash, parse_time_spent, tail_key,
                                 vector_healthy)
from dwelltide.operators import alignment, raw_events, scoring, state, views
from dwelltide.sources.tables import recent_hours, select_days

UTC = timezone.utc


def test_java_hash_and_buckets(spark):
    df = spark.createDataFrame([("",), ("abc",), ("device-1",), ("polygenelubricants",), (None,)], "s string")
    rows = df.select(java_string_hash(F.col("s")).alias("h"), hash_bucket(F.col("s")).alias("b")).collect()
    assert [r.h for r in rows] == [0, 96354, 1109190266, -2147483648, None]
    assert [r.b for r in rows] == [1, 55, 67, 49, None]


def test_article_keys(spark):
    df = spark.createDataFrame([("abc-1",), ("abc-12",), ("a-b-1",), ("ab",), ("abc",)], "s string")
    rows = df.select(dash_key(F.col("s")).alias("d"), tail_key(F.col("s")).alias("t")).collect()
    assert [(r.d, r.t) for r in rows] == [("abc", "abc"), ("abc", "abc-"), ("a", "a-b"),
                                         ("ab", ""), ("abc", "a")]


def test_epoch_labels(spark):
    df = spark.createDataFrame([(1676678400,), (1676678400000,), (15000000000,), (None,)], "x bigint")
    got = [r[0] for r in df.select(epoch_day_label(F.col("x"))).collect()]
    assert got == ["2023/02/18", "2023/02/18", "1970/06/23", "1970/01/01"]


def test_time_spent_parsing(spark):
    texts = ["12.345", "7", "-3", " 8 ", "1e1", "abc", "", " ", "NaN", "null", "12,5", None, "1e999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_time_spent(F.col("t"))).collect()]
    assert got == [12.345, 7.0, -3.0, 8.0, 10.0, None, None, None, None, None, None, None, None]


def _line(spark, batch, line_id=1):
    hour = datetime(2026, 11, 15, 9, tzinfo=UTC)
    return spark.createDataFrame([(line_id, hour, hour, batch)],
                                 "line_id bigint, hour_start timestamp, arrived_at timestamp, "
                                 "batch array<struct<event string, properties struct<deviceId string, "
                                 "hashId string, timeSpent string>>>")


def test_validation_reasons_and_bounds(spark):
    view = lambda t, dev="d1", h="abc-1", e="TimeSpent-Front": (e, (dev, h, t))
    batch = [view("-1"), view("-0.5"), view("100.9"), view("101"), view("5", dev=""),
             view("5", h=None), ("Open", ("d", "x-1", "3")), (" TimeSpent-Front", ("d", "x-1", "3")),
             (None, None), ("timespent-front", None)]
    got = raw_events.validate_events(_line(spark, batch)).orderBy("position").collect()
    assert [r.reason for r in got] == ["ok", "ok", "ok", "too_long", "no_device", "no_article",
                                       "not_view", "not_view", "not_view", "no_properties"]
    assert [r.train_ok for r in got[:3]] == [False, True, True]
    assert all(r.score_ok for r in got[:3])
    empty = raw_events.validate_events(_line(spark, None)).collect()
    assert [(r.position, r.reason) for r in empty] == [(0, "no_batch")]
    assert raw_events.validate_events(_line(spark, [])).count() == 0


def test_platform_and_tenant_filters(spark):
    df = spark.createDataFrame([("ANDROID", "hi"), ("IOS", "Hindi"), ("WEB", "HI"), (None, "en"),
                                ("IOS", "fr"), ("IOS", None)], "platform string, tenant string")
    assert [r.platform for r in views.filter_platform(df, "IOS").collect()] == ["IOS", "WEB", "IOS", "IOS"]
    assert [r.tenant for r in views.filter_tenant(df, "en").collect()] == ["HI", "en", "fr"]


def test_popularity_threshold_examples(spark):
    pairs = spark.createDataFrame([("a", "x", 1.0), ("b", "x", 1.0), ("c", "x", 1.0), ("d", "x", 40.0),
                                   ("a", "y", 1.0), ("b", "y", 1.0), ("c", "y", 1.0), ("d", "y", 10.0)],
                                  "device_id string, article_id string, dwell double")
    pop = {r.article_id: (r.pop_sum, r.pop_count, r.threshold)
           for r in views.article_popularity(pairs).collect()}
    assert pop["x"] == (50.0, 5, 25.0)
    assert pop["y"][2] == 10.0
    kept = [(r.device_id, r.article_id) for r in views.engaged_views(pairs).collect()]
    assert kept == [("d", "x")]


def test_fold_accumulates_clamps_and_repairs(spark):
    pairs = spark.createDataFrame([("d1", "a", 10.0), ("d2", "a", 45.0), ("d3", "a", -3.0),
                                   ("d4", "a", float("nan")), ("d1", "b", 10.0)],
                                  "device_id string, article_id string, value double")
    clusters = spark.createDataFrame([("d1", 0), ("d2", 0), ("d3", 0), ("d4", 0)], "device_id string, cluster int")
    stored = spark.createDataFrame([("b", 0, -5.0, 9), ("b", 1, -5.0, 9)],
                                   "article_id string, cluster int, dwell_sum double, view_count bigint")
    delta = scoring.cell_delta(pairs, clusters)
    cells = {(r.article_id, r.cluster): r for r in scoring.fold_delta(delta, stored).collect()}
    assert (cells[("a", 0)].dwell_sum, cells[("a", 0)].view_count) == (46.0, 4)
    assert cells[("a", 0)].score == 11.5
    assert (cells[("b", 0)].dwell_sum, cells[("b", 0)].view_count, cells[("b", 0)].repaired) == (16.0, 2, True)
    assert (cells[("b", 1)].dwell_sum, cells[("b", 1)].view_count) == (-5.0, 9)
    assert cells[("a", 5)].score is None and len([k for k in cells if k[0] == "a"]) == 10


def test_assignment_upsert_stamps_only_changes(spark):
    old = spark.createDataFrame([("a", 1, None), ("b", 2, None), ("z", 0, None)],
                                "device_id string, cluster int, updated_at timestamp")
    new = spark.createDataFrame([("a", 1), ("b", 3), ("c", 0)], "device_id string, cluster int")
    got = {r.device_id: (r.cluster, r.stamped)
           for r in state.upsert_assignments(old, new, F.current_timestamp()).collect()}
    assert got == {"a": (1, False), "b": (3, True), "c": (0, True), "z": (0, False)}


def test_replace_maps_and_empty_score_maps(spark):
    old = spark.createDataFrame([("a", {"0": [1.0, 1.0], "1": [2.0, 2.0]}), ("b", {"0": [3.0, 3.0]})],
                                "article_id string, t_spent map<string, array<double>>")
    cells = spark.createDataFrame([("a", 1, 4.0, 1)], "article_id string, cluster int, dwell_sum double, view_count bigint")
    merged = {r.article_id: r.t_spent for r in
              state.replace_by_key(old, state.cells_to_dwell_maps(cells), "article_id").collect()}
    assert merged == {"a": {"1": [4.0, 1.0]}, "b": {"0": [3.0, 3.0]}}
    scores = state.cells_to_score_maps(cells, F.current_timestamp()).collect()
    assert scores[0].t_spent == {}


def test_vector_functions(spark):
    df = spark.createDataFrame([([3.0, 4.0],), ([12.0, 16.0],), ([float("nan"), 1.0],), ([],), (None,)],
                               "v array<double>")
    got = [r[0] for r in df.select(vector_healthy(F.col("v"))).collect()]
    assert got[:4] == [True, False, False, False] and not got[4]
    pos = spark.createDataFrame([([0.4, 0.4, 0.2],), ([0.0, 0.0],)], "v array<double>")
    assert [r[0] for r in pos.select(argmax_position(F.col("v"))).collect()] == [0, 0]
    maps = spark.createDataFrame([({"a": 1.0, "b": 2.0}, {"b": 4.0, "c": 1.0})],
                                 "m1 map<string,double>, m2 map<string,double>")
    ratio = maps.select(divide_maps(F.col("m1"), F.col("m2"))).first()[0]
    assert ratio.keys() == {"b"} and math.isclose(ratio["b"], 0.4999999999875, rel_tol=1e-12)


def test_overlap_and_alignment_examples(spark):
    old = spark.createDataFrame([("a", 0), ("b", 0), ("c", 1), ("d", 1), ("e", 1)], "device_id string, cluster int")
    new = spark.createDataFrame([("c", 0), ("d", 0), ("a", 1), ("b", 1), ("e", 1)], "device_id string, cluster int")
    ov = {(r.new_cluster, r.old_cluster): r.overlap_pct for r in alignment.cluster_overlap(new, old).collect()}
    assert ov[(0, 1)] == 66.667 and ov[(1, 0)] == 100.0 and ov[(0, 0)] == 0.0
    got = sorted(tuple(r) for r in alignment.align_clusters(new, old).collect())
    assert got == [(0, 1, 66.667), (1, 0, 100.0)]
    assert alignment.greedy_alignment([(0, 1, 100.0), (1, 1, 0.0)], [0, 1], [1]) == [(0, 1, 100.0), (1, 0, None)]


def test_recent_hours_and_days():
    at = lambda h, m: datetime(2026, 11, 15, h, m, tzinfo=UTC)
    hours = lambda t: [(x.day, x.hour) for x in recent_hours(t)]
    assert hours(at(0, 10)) == [(14, 21), (14, 22), (14, 23)]
    assert hours(at(0, 30)) == [(15, 0)]
    assert hours(at(1, 30)) == [(15, 0), (15, 1)]
    assert hours(at(12, 10)) == [(15, 9), (15, 10), (15, 11)]
    days = select_days([date(2026, 11, 9), date(2026, 11, 10)], [date(2026, 11, 10)], True, date(2026, 11, 14))
    assert days == [date(2026, 11, 9), date(2026, 11, 11), date(2026, 11, 12), date(2026, 11, 13)]
