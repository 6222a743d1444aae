"""Day-folder reads; the rows are made up for the test."""

import tempfile
from datetime import date

from dwelltide.sources.tables import history_day_paths, read_history_days


def test_history_days_across_legacy_root(spark):
    new_root = tempfile.mkdtemp(prefix="hist-new-")
    old_root = tempfile.mkdtemp(prefix="hist-old-")
    new_day, old_day = date(2026, 11, 12), date(2018, 6, 1)
    spark.createDataFrame([("d1", "a-1", 5.0, 1.0, "main", "en", "IOS", "c", 1)],
                          "deviceId string, hashId string, overallTimeSpent double, shortTime double, "
                          "appName string, tenant string, platform string, "
                          "categoryWhenEventHappened string, eventTimestamp bigint") \
        .write.parquet(history_day_paths(new_root, [new_day], "timeSpentFrontEvents")[0])
    spark.createDataFrame([("d2", "b-1", 7.0)], "deviceId string, hashId string, overallTimeSpent double") \
        .write.parquet(history_day_paths(old_root, [old_day], "timeSpentFrontEvents")[0])
    rows = read_history_days(spark, new_root, [new_day, old_day], legacy_root=old_root).collect()
    got = sorted((r.deviceId, r.appName, r.overallTimeSpent) for r in rows)
    assert got == [("d1", "main", 5.0), ("d2", None, 7.0)]
