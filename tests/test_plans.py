"""Physical-plan checks: filters reach the scan, columns are pruned, and Python
runs only in the stemming step."""

import pytest

from dwelltide.plans import articles, history, raw, train


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython")


@pytest.mark.parametrize("fn", [history.engaged_views, history.article_popularity,
                                raw.hourly_cluster_dwell,
                                raw.trending_articles_hourly, train.train_view_ingest,
                                articles.one_text_per_article])
def test_no_python_outside_stemming(spark, sf_dir, fn):
    plan = _plan(fn(spark, sf_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_history_filters_reach_the_scan(spark, sf_dir):
    plan = _plan(history.article_popularity(spark, sf_dir))
    scan = next(line for line in plan.split("\n") if "FileScan parquet" in line)
    assert "PushedFilters" in scan and "event_day" in scan and "event_type" in scan
    assert "shortTime" not in scan and "platform" not in scan


def test_self_join_reads_its_input_once(spark, sf_dir):
    plan = _plan(history.engaged_views(spark, sf_dir))
    assert "FileScan parquet" not in plan


def test_stemming_is_the_python_step(spark, sf_dir):
    plan = _plan(articles.stemmed_tokens(spark, sf_dir))
    assert "ArrowEvalPython" in plan
