import pytest

from dwelltide.plans import history as h
from tests.compare import assert_same_rows

CASES = [
    (h.article_base_ids, h.ARTICLE_BASE_IDS_SQL),
    (h.epoch_day_labels, h.EPOCH_DAY_LABELS_SQL),
    (h.view_article_age, h.VIEW_ARTICLE_AGE_SQL),
    (h.platform_filter, h.PLATFORM_FILTER_SQL),
    (h.category_filter, h.CATEGORY_FILTER_SQL),
    (h.tenant_filter, h.TENANT_FILTER_SQL),
    (h.app_filter, h.APP_FILTER_SQL),
    (h.event_time_range, h.EVENT_TIME_RANGE_SQL),
    (h.dwell_cap_filter, h.DWELL_CAP_FILTER_SQL),
    (h.daily_history_scan, h.DAILY_HISTORY_SCAN_SQL),
    (h.max_dwell_pairs, h.MAX_DWELL_PAIRS_SQL),
    (h.article_popularity, h.ARTICLE_POPULARITY_SQL),
    (h.engaged_views, h.ENGAGED_VIEWS_SQL),
    (h.article_mean_dwell, h.ARTICLE_MEAN_DWELL_SQL),
    (h.above_mean_views, h.ABOVE_MEAN_VIEWS_SQL),
    (h.short_time_views, h.SHORT_TIME_VIEWS_SQL),
    (h.category_engagement_daily, h.CATEGORY_ENGAGEMENT_DAILY_SQL),
    (h.bucket_cohort, h.BUCKET_COHORT_SQL),
    (h.dense_id_encoding, h.DENSE_ID_ENCODING_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_check_sql(spark, duck, sf_dir, fn, sql):
    assert assert_same_rows(fn(spark, sf_dir), duck, sql) > 0
