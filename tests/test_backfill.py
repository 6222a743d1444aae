from dataclasses import replace
from datetime import date

from dwelltide.plans import backfill, train
from dwelltide.session import run_folder
from tests.compare import assert_same_rows


def test_matches_check_sql(spark, duck, sf_dir):
    assert assert_same_rows(backfill.training_set_backfill(spark, sf_dir), duck, backfill.TRAINING_SET_BACKFILL_SQL) > 0


def test_building_a_date_again_replaces_that_date_alone(spark, small_dir):
    inputs, out = train.load_inputs(spark, small_dir), run_folder(spark, "test-backfill")
    assert backfill.training_views(spark, out).collect() == []
    first, second = date(2026, 11, 13), date(2026, 11, 14)
    backfill.backfill_training_views(inputs, [first, second], out)
    before = set(map(tuple, backfill.training_views(spark, out).collect()))
    reader = min(row[1] for row in before if row[0] == second)
    backfill.backfill_training_views(replace(inputs, cohort=spark.createDataFrame([(reader,)], "deviceId string")), [second], out)
    after = set(map(tuple, backfill.training_views(spark, out).collect()))
    assert after == {row for row in before if row[0] == first or row[1] == reader} != before
