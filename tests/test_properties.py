"""Property checks on generated rows (all rows are made up for the tests)."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dwelltide.operators import alignment, scoring, state
from tests.compare import spark_rows

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

devices = st.sampled_from([f"d{i}" for i in range(8)])
articles = st.sampled_from(["a", "b", "c"])
values = st.one_of(st.floats(min_value=-10, max_value=120, allow_nan=False), st.just(float("nan")))
views = st.lists(st.tuples(devices, articles, values), min_size=1, max_size=30)
stored_cells = st.lists(st.tuples(articles, st.integers(0, 12),
                                  st.one_of(st.floats(-5, 100), st.just(float("nan"))),
                                  st.integers(1, 9)),
                        max_size=10, unique_by=lambda t: (t[0], t[1]))

PAIR_SCHEMA = "device_id string, article_id string, value double"
CELL_SCHEMA = "article_id string, cluster int, dwell_sum double, view_count bigint"


def _clusters(spark):
    return spark.createDataFrame([(f"d{i}", i % 3) for i in range(8)], "device_id string, cluster int")


def _fold(spark, pairs, stored, parts=None):
    df = spark.createDataFrame(pairs, PAIR_SCHEMA)
    if parts:
        df = df.repartition(parts)
    delta = scoring.cell_delta(scoring.pair_maxima(df), _clusters(spark))
    cells = scoring.fold_delta(delta, spark.createDataFrame(stored, CELL_SCHEMA))
    return Counter(spark_rows(cells.select("article_id", "cluster", "dwell_sum", "view_count")))


@SETTINGS
@given(rows=views, stored=stored_cells, parts=st.integers(1, 5))
def test_fold_ignores_partitioning(spark, rows, stored, parts):
    assert _fold(spark, rows, stored) == _fold(spark, rows, stored, parts)


def _apply(spark, stored, pairs):
    """Full state after folding ``pairs``: touched articles' cells plus untouched stored cells."""
    if not pairs:
        return list(stored)
    delta = scoring.cell_delta(spark.createDataFrame(pairs, PAIR_SCHEMA), _clusters(spark))
    cells = scoring.fold_delta(delta, spark.createDataFrame(stored, CELL_SCHEMA))
    out = [(r.article_id, r.cluster, r.dwell_sum, r.view_count) for r in cells.collect()]
    touched = {c[0] for c in out}
    return out + [c for c in stored if c[0] not in touched]


@SETTINGS
@given(rows=views, stored=stored_cells, cut=st.integers(0, 30))
def test_fold_is_additive_over_chunks(spark, rows, stored, cut):
    """Folding two chunks of distinct pairs in turn equals folding them at once."""
    pairs = list({(d, a): (d, a, v) for d, a, v in rows}.values())
    in_turn = _apply(spark, _apply(spark, stored, pairs[:cut]), pairs[cut:])
    at_once = _apply(spark, stored, pairs)
    norm = lambda cells: Counter(spark_rows(spark.createDataFrame(cells, CELL_SCHEMA)))
    assert norm(in_turn) == norm(at_once)


@SETTINGS
@given(old=st.lists(st.tuples(devices, st.one_of(st.none(), st.integers(-1, 12))), max_size=8,
                    unique_by=lambda t: t[0]),
       new=st.lists(st.tuples(devices, st.integers(0, 9)), max_size=8, unique_by=lambda t: t[0]))
def test_assignment_upsert_is_idempotent(spark, old, new):
    o = spark.createDataFrame([(d, c, None) for d, c in old], "device_id string, cluster int, updated_at timestamp")
    n = spark.createDataFrame(new, "device_id string, cluster int")
    once = state.upsert_assignments(o, n, F.lit(None).cast("timestamp"))
    twice = state.upsert_assignments(once.drop("stamped"), n, F.lit(None).cast("timestamp"))
    assert {r.device_id: r.cluster for r in once.collect()} == {r.device_id: r.cluster for r in twice.collect()}
    assert not any(r.stamped for r in twice.collect())
    assert {r.device_id for r in once.collect()} == {d for d, _ in old} | {d for d, _ in new}


@settings(max_examples=200, deadline=None)
@given(overlaps=st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5),
                                   st.sampled_from([0.0, 12.5, 33.333, 50.0, 100.0])),
                         max_size=36, unique_by=lambda t: (t[0], t[1])),
       new_ids=st.sets(st.integers(0, 5), min_size=1), old_ids=st.sets(st.integers(0, 5)))
def test_greedy_alignment_is_one_to_one(overlaps, new_ids, old_ids):
    mapping = alignment.greedy_alignment(overlaps, sorted(new_ids), sorted(old_ids))
    targets = [t for _, t, _ in mapping]
    assert len(targets) == len(set(targets)) == len(new_ids)
    assert all(t >= 0 for t in targets)
    matched = [t for _, t, p in mapping if p is not None]
    assert set(matched) <= set(old_ids)
    assert len(matched) == min(len(new_ids), len(old_ids))
