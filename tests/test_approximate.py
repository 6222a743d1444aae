"""Approximate reports checked against exact answers within their allowances."""

from dwelltide.plans import history


def test_reach_estimate_within_allowance(spark, duck, sf_dir):
    exact = dict(duck.sql("""
        SELECT split_part(hashId, '-', 1), count(DISTINCT deviceId) FROM view_history
        WHERE event_type = 'timeSpentFrontEvents' AND deviceId IS NOT NULL AND deviceId <> ''
          AND hashId IS NOT NULL GROUP BY 1""").fetchall())
    est = {r.article_id: r.readers_est for r in history.article_reach_estimate(spark, sf_dir).collect()}
    assert est.keys() == exact.keys()
    errors = [abs(est[k] - n) / n for k, n in exact.items()]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert max(errors) <= 0.15
    assert all(est[k] == 1 for k, n in exact.items() if n == 1)


def test_quantiles_within_rank_allowance(spark, duck, sf_dir):
    values = {}
    for cat, v in duck.sql("""
        SELECT categoryWhenEventHappened, overallTimeSpent FROM view_history
        WHERE event_type = 'timeSpentFrontEvents' AND categoryWhenEventHappened IS NOT NULL
          AND overallTimeSpent BETWEEN 0 AND 100 AND NOT isnan(overallTimeSpent)""").fetchall():
        values.setdefault(cat, []).append(v)
    rows = {r.category: (r.p50, r.p90) for r in history.dwell_quantiles(spark, sf_dir).collect()}
    assert rows.keys() == values.keys()
    for cat, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, got in zip((0.5, 0.9), rows[cat]):
            assert got in vs
            lo = sum(x < got for x in vs)
            hi = sum(x <= got for x in vs)
            # Some rank the value can take lies within 0.01 n of q n.
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
