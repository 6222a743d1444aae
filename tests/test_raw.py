import pytest

from dwelltide.plans import raw
from tests.compare import assert_same_rows

CASES = [
    (raw.raw_view_events, raw.RAW_VIEW_EVENTS_SQL),
    (raw.view_validation, raw.VIEW_VALIDATION_SQL),
    (raw.recent_hour_window, raw.RECENT_HOUR_WINDOW_SQL),
    (raw.late_line_report, raw.LATE_LINE_REPORT_SQL),
    (raw.trending_articles_hourly, raw.TRENDING_ARTICLES_HOURLY_SQL),
    (raw.hourly_cluster_dwell, raw.HOURLY_CLUSTER_DWELL_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_check_sql(spark, duck, sf_dir, fn, sql):
    assert assert_same_rows(fn(spark, sf_dir), duck, sql) > 0


def test_view_chunks_cover_every_view_once(spark, sf_dir):
    df = raw.view_chunks(spark, sf_dir)
    rows = df.collect()
    keys = [(r.device_id, r.article_id) for r in rows]
    assert len(keys) == len(set(keys))
    n = len(rows)
    for c in range(4):
        size = sum(1 for r in rows if r.chunk == c)
        assert abs(size - n / 4) <= 4 * (3 * n / 16) ** 0.5 + 1
    again = {(r.device_id, r.article_id): r.chunk for r in raw.view_chunks(spark, sf_dir).collect()}
    assert again == {(r.device_id, r.article_id): r.chunk for r in rows}
