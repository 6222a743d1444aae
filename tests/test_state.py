import math

import pytest

from dwelltide.plans import state as s
from tests.compare import assert_same_rows

CASES = [
    (s.vector_health, s.VECTOR_HEALTH_SQL),
    (s.vector_lookup, s.VECTOR_LOOKUP_SQL),
    (s.cohort_read, s.COHORT_READ_SQL),
    (s.assignment_lookup, s.ASSIGNMENT_LOOKUP_SQL),
    (s.dwell_state_cells, s.DWELL_STATE_CELLS_SQL),
    (s.score_state_cells, s.SCORE_STATE_CELLS_SQL),
    (s.score_map_ratio, s.SCORE_MAP_RATIO_SQL),
    (s.score_state_replace, s.SCORE_STATE_REPLACE_SQL),
    (s.top_articles_per_cluster, s.TOP_ARTICLES_PER_CLUSTER_SQL),
    (s.article_best_cluster, s.ARTICLE_BEST_CLUSTER_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_check_sql(spark, duck, sf_dir, fn, sql):
    assert assert_same_rows(fn(spark, sf_dir), duck, sql) > 0


def test_vectors_or_init(spark, sf_dir, duck):
    rows = s.vectors_or_init(spark, sf_dir).collect()
    stored = {r[0]: r[1] for r in duck.sql("SELECT id, vector FROM device_vectors").fetchall()}
    init_values = []
    for r in rows:
        assert len(r.vector) == 20
        if not r.initialized:
            assert list(r.vector) == list(stored[r.id])
        else:
            init_values.extend(r.vector)
    again = {r.id: list(r.vector) for r in s.vectors_or_init(spark, sf_dir).collect()}
    assert again == {r.id: list(r.vector) for r in rows}
    if len(init_values) >= 1000:
        mean = sum(init_values) / len(init_values)
        sd = math.sqrt(sum((x - mean) ** 2 for x in init_values) / len(init_values))
        assert -0.1 <= mean <= 0.1 and 0.9 <= sd <= 1.1


def test_initialized_share(spark, sf_dir):
    vectors = s.vectors_or_init(spark, sf_dir)
    rows = vectors.collect()
    share = s.initialized_share(vectors).first()
    assert share.vectors == len(rows)
    assert share.initialized == sum(r.initialized for r in rows)
    assert abs(share.initialized_pct - 100.0 * share.initialized / share.vectors) < 1e-9
