import pytest
from pyspark.sql import functions as F

from dwelltide.operators.cohorts import places_in_groups
from dwelltide.plans import serving
from tests.compare import assert_same_rows

CASES = [
    (serving.reader_recommendations, serving.READER_RECOMMENDATIONS_SQL),
    (serving.score_backtest, serving.SCORE_BACKTEST_SQL),
    (serving.recommendation_backtest, serving.RECOMMENDATION_BACKTEST_SQL),
    (serving.read_next_articles, serving.READ_NEXT_ARTICLES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_check_sql(spark, duck, sf_dir, fn, sql):
    assert assert_same_rows(fn(spark, sf_dir), duck, sql) > 0


def test_readers_of_the_top_articles_get_the_next_ones(spark):
    scores = spark.createDataFrame([(f"a{i}", 0, float(9 - i)) for i in range(6)] + [("a9", 0, float("nan"))],
                                   "article_id string, cluster int, score double")
    read = spark.createDataFrame([("x", "a0"), ("x", "a0"), ("x", "a2"), ("y", "a5")], "device_id string, article_id string")
    readers = spark.createDataFrame([("x", 0), ("y", 0), ("z", 1)], "device_id string, cluster int")
    rows = serving.recommend(readers, scores, scores.select("article_id"), read, k=3).collect()
    assert sorted((r.device_id, r["rank"], r.article_id) for r in rows) == [
        ("x", 1, "a1"), ("x", 2, "a3"), ("x", 3, "a4"), ("y", 1, "a0"), ("y", 2, "a1"), ("y", 3, "a2")]


def test_places_of_a_group_that_many_partitions_share(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 10 < 8, 0).otherwise(F.col("id") % 10).alias("g"),
                                    (F.col("id") * 7 % 11).alias("score"), "id")
    found = places_in_groups(rows, "g", [F.desc("score"), F.col("id")], partitions=7)
    expected, last = [], {}
    for g, score, i in sorted(map(tuple, rows.collect()), key=lambda r: (r[0], -r[1], r[2])):
        last[g] = last.get(g, 0) + 1
        expected.append((g, score, i, last[g]))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert places_in_groups(rows.where("false"), "g", [F.col("id")]).collect() == []


def test_steps_of_a_reader_whose_views_fill_many_blocks(spark):
    views = [("x", f"a{i % 5}", i) for i in range(23)] + [("x", "a0", 0), ("y", "a0", 2), ("y", "a1", 2), ("y", "a1", 3), ("z", "a0", 9)]
    views = spark.createDataFrame(views, "device_id string, article_id string, at long")
    fresh = spark.createDataFrame([(f"a{i}",) for i in range(4)], "article_id string")
    found = [sorted(map(tuple, serving.read_next(views, fresh, block=size).collect())) for size in (3, 100)]
    assert found[0] == found[1] == [("a0", 1, "a1", 2), ("a1", 1, "a2", 1), ("a2", 1, "a3", 1), ("a4", 1, "a0", 1)]
    assert serving.read_next(views.where("false"), fresh).collect() == []


def test_tasks_for_steps_grow_with_the_views(spark):
    views = spark.range(400).selectExpr("concat('d', id % 20) device_id", "concat('a', id * 7 % 13) article_id", "id at")
    fresh = views.select("article_id").distinct()
    many, few = serving.read_next(views, fresh, task_rows=20), serving.read_next(views, fresh)
    assert many.rdd.getNumPartitions() == 20
    assert sorted(map(tuple, many.collect())) == sorted(map(tuple, few.collect())) and many.count() == 13


def test_hits_count_for_both_lists(spark):
    frame = spark.createDataFrame
    pairs = "device_id string, article_id string"
    readers = frame([("x", 0), ("y", 3)], "device_id string, cluster int")
    scores = frame([("a", 0, 5.0), ("b", 0, 4.0), ("c", 0, 3.0)], "article_id string, cluster int, score double")
    found = serving.recommendation_hits(
        readers, scores, scores.select("article_id"), frame([("x", "a")], pairs), frame([("c", 7)], "article_id string, readers long"),
        frame([("x", "b"), ("x", "b"), ("y", "c"), ("y", "other")], pairs), k=1)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 1, 1, 0), (3, 1, 0, 0, 1, 1)]
