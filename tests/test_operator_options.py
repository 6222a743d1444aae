"""Operator parameters not reached by the named reports; rows are made up for the tests."""

import math
import tempfile

from pyspark.sql import functions as F

from dwelltide.functions import seeded_normal_vector
from dwelltide.functions.epochs import day_diff, month_diff
from dwelltide.operators import cohorts, views
from dwelltide.plans.train import dwell_weight
from dwelltide.sources.tables import read_cohort


def test_cohort_from_csv_with_header(spark):
    folder = tempfile.mkdtemp(prefix="cohort-")
    path = f"{folder}/cohort.csv"
    with open(path, "w") as f:
        f.write("deviceId\nab\nab \nAB\nab\n")
    ids = sorted(r.device_id for r in cohorts.cohort_ids(read_cohort(spark, path)).collect())
    assert ids == ["AB", "ab", "ab "]


def test_filter_parameters(spark):
    df = spark.createDataFrame(
        [("ANDROID", "hi", "main", "cricket"), ("IOS", "HINDI", "mini", "politics"),
         ("WEB", "en", None, "tech"), (None, "hindi", "crux", None)],
        "platform string, tenant string, appName string, categoryWhenEventHappened string")
    assert views.filter_platform(df, "ANDROID").count() == 1
    assert views.filter_platform(df, "OTHER").count() == 4
    assert sorted(r.tenant for r in views.filter_tenant(df, "hi").collect()) == ["HINDI", "hi", "hindi"]
    assert views.filter_tenant(df, None).count() == 4
    assert [r.appName for r in views.filter_app(df, "mini").collect()] == ["mini"]
    assert [r.appName for r in views.filter_app(df).collect()] == ["main"]
    assert views.filter_app(df.drop("appName")).count() == 4
    assert views.filter_category(df, []).count() == 4
    assert views.filter_category(df, ["tech", "cricket"]).count() == 2


def test_short_timer_examples(spark):
    rows = [(f"d{i}", "abc-1", t, "main", "timeSpentFrontEvents") for i, t in enumerate([1.0, 2.0, 20.0, 59.0, 60.0])]
    df = spark.createDataFrame(rows, "deviceId string, hashId string, shortTime double, appName string, event_type string")
    got = sorted((r.device_id, r.article_id, r.dwell) for r in views.short_time_views(df).collect())
    assert got == [("d1", "abc", 0.5), ("d2", "abc", 5.0), ("d3", "abc", 5.0)]


def test_day_and_month_differences(spark):
    df = spark.createDataFrame([("2026/11/14", "2026/11/10", 2592000000 * 3 + 86400000, 0)],
                               "y string, x string, ms_y bigint, ms_x bigint")
    r = df.select(day_diff(F.to_date("y", "yyyy/MM/dd"), F.to_date("x", "yyyy/MM/dd")).alias("d"),
                  month_diff(F.col("ms_y"), F.col("ms_x")).alias("m")).first()
    assert r.d == 4 and math.isclose(r.m, 3 + 1 / 30)


def test_dwell_weight_truncates(spark):
    df = spark.createDataFrame([(7.9,), (8.0,), (100.0,), (250.0,)], "dwell double")
    assert [r[0] for r in df.select(dwell_weight()).collect()] == [1, 2, 13, 13]


def test_seeded_normals_repeat(spark):
    df = spark.createDataFrame([("a",), ("b",)], "id string")
    one = [list(r[0]) for r in df.select(seeded_normal_vector(F.col("id"), 5, 3)).collect()]
    two = [list(r[0]) for r in df.select(seeded_normal_vector(F.col("id"), 5, 3)).collect()]
    assert one == two and one[0] != one[1] and len(one[0]) == 5


def test_dense_index_across_many_partitions(spark):
    keys = spark.createDataFrame([(f"k{i:04d}",) for i in range(500)] * 2, "key string")
    got = {r.key: r.idx for r in cohorts.dense_index(keys, partitions=7).collect()}
    assert got == {f"k{i:04d}": i + 1 for i in range(500)}


def test_top_up_cohort_limits_and_orders(spark):
    engaged = spark.createDataFrame([(f"dev{i}",) for i in range(30)], "device_id string")
    cohort = spark.createDataFrame([("dev3",), ("dev7",), ("nobody",), (None,)], "deviceId string")
    rows = cohorts.top_up_cohort(engaged, cohort, size=10).collect()
    assert len(rows) == 10
    assert [r.member for r in rows[:2]] == [True, True] and not any(r.member for r in rows[2:])


def test_sampling_keeps_whole_devices(spark):
    rows = [(f"dev{i}", f"a{j}") for i in range(2000) for j in range(3)]
    df = spark.createDataFrame(rows, "deviceId string, hashId string")
    sample = cohorts.sample_devices(df, target=400, seed=5)
    per_device = {r.deviceId: r["count"] for r in sample.groupBy("deviceId").count().collect()}
    assert set(per_device.values()) == {3}
    n, f = 2000, 400 / 2000
    assert abs(len(per_device) - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1
