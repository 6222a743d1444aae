"""Retraining over several days on the assignments that the last run left."""

from datetime import datetime

from dwelltide.plans import retraining
from dwelltide.session import run_folder
from dwelltide.sources.schemas import DEVICE_CLUSTERS
from dwelltide.sources.versions import VersionedTables
from tests.compare import assert_same_rows


def test_five_days_in_turn(spark, duck, sf_dir):
    found = retraining.daily_retraining(spark, sf_dir)
    assert assert_same_rows(found.select("run_date", "readers"), duck, retraining.RETRAINED_READERS_SQL) > 1
    rows = sorted(found.collect())
    assert all(0 <= r.changed_readers <= r.known_readers <= r.readers for r in rows)
    assert all(r.updated_pct == 100.0 * (r.readers - r.known_readers + r.changed_readers) / r.readers for r in rows)


def test_only_new_and_changed_readers_are_stamped(spark):
    tables = VersionedTables(spark, run_folder(spark, "test-retraining"), {"device_clusters": "device_id"},
                             {"device_clusters": DEVICE_CLUSTERS}, parts=2)
    old = datetime(2026, 1, 1)
    tables.commit({"device_clusters": spark.createDataFrame(
        [("a", 4, old), ("b", 4, old), ("c", 7, old), ("d", None, old), ("gone", 7, old)], DEVICE_CLUSTERS)})
    labels = spark.createDataFrame([("a", 0), ("b", 0), ("c", 0), ("d", 1), ("new", 1)], "device_id string, cluster int")
    assert retraining.update_assignments(tables, labels, run_folder(spark, "test-assigned")) == (5, 4, 2)
    stored = {r.device_id: (r.cluster, r.updated_at == old) for r in tables.read("device_clusters").collect()}
    assert stored == {"a": (4, True), "b": (4, True), "c": (4, False), "d": (7, False), "new": (7, False), "gone": (7, True)}
