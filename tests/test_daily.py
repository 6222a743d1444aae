"""Versioned state, and training followed by scoring."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dwelltide.plans import daily
from dwelltide.plans.train import TrainConfig, load_inputs
from dwelltide.session import run_folder
from dwelltide.sources.schemas import DEVICE_CLUSTERS
from dwelltide.sources.versions import VersionedTables
from tests.compare import assert_same_rows


def clusters(spark, rows):
    return spark.createDataFrame([(d, c, None) for d, c in rows], DEVICE_CLUSTERS)


def test_commits_rewrite_touched_parts_only(spark):
    tables = VersionedTables(spark, run_folder(spark, "test-versions"), {"t": "device_id"}, {"t": DEVICE_CLUSTERS}, parts=8)
    assert tables.version() == 0 and tables.read("t").count() == 0
    tables.commit({"t": clusters(spark, [(f"d{i}", i) for i in range(100)])})
    first = tables._paths(1)
    tables.commit({"t": clusters(spark, [("d7", -1), ("new", 5)])})
    second = tables._paths(2)
    assert len(first) == 8 and 1 <= sum(first[k] != second[k] for k in first) <= 2
    stored = {r.device_id: r.cluster for r in tables.read("t").collect()}
    assert stored == {f"d{i}": i for i in range(100)} | {"d7": -1, "new": 5}
    assert tables.read("t", 1).where("device_id = 'd7'").first().cluster == 7


def test_a_failed_commit_changes_nothing(spark):
    tables = VersionedTables(spark, run_folder(spark, "test-versions"), {"a": "device_id", "b": "device_id"},
                             {"a": DEVICE_CLUSTERS, "b": DEVICE_CLUSTERS}, parts=2)
    tables.commit({"a": clusters(spark, [("x", 1)]), "b": clusters(spark, [("x", 1)])})
    broken = clusters(spark, [("x", 3)]).withColumn("cluster", F.raise_error(F.lit("lost")).cast("int"))
    with pytest.raises(Exception, match="lost"):
        tables.commit({"a": clusters(spark, [("x", 2)]), "b": broken})
    assert tables.version() == 1 and tables.read("a").first().cluster == 1


def test_train_then_score(spark, duck, sf_dir):
    rows = daily.train_then_score(spark, sf_dir).cache()
    sums = rows.groupBy("article_id", "trained").agg(
        *(F.sum(c).alias(c) for c in ("state_dwell", "state_views", "added_dwell", "added_views")))
    assert assert_same_rows(sums, duck, daily.TRAIN_THEN_SCORE_ARTICLES_SQL) > 10
    cells = defaultdict(set)
    for r in rows.collect():
        cells[r.article_id, r.trained].add(r.cluster)
        fresh = r.state_dwell is None or (r.added_views and not r.state_dwell >= 0)
        base = (6.0, 1) if fresh else (r.state_dwell, r.state_views)
        assert r.view_count == base[1] + r.added_views
        assert r.dwell_sum == pytest.approx(base[0] + r.added_dwell, nan_ok=True)
        assert (r.score is None) == (r.view_count <= 1)
    assert all(c == set(range(10)) for (_, trained), c in cells.items() if trained)
    assert {trained for _, trained in cells} == {True, False}


def test_scoring_refuses_state_that_training_did_not_write(spark, small_dir):
    inputs, out = load_inputs(spark, small_dir), run_folder(spark, "test-handover")
    tables = daily.state_tables(spark, f"{out}/state", parts=2)
    result = daily.train_into(tables, inputs, f"{out}/train", TrainConfig())
    changed = result.cells.limit(1).withColumn("view_count", F.col("view_count") + 1)
    tables.commit({"dwell_state": daily.state.cells_to_dwell_maps(changed)})
    with pytest.raises(RuntimeError, match="cells"):
        daily.check_handover(tables, result)
