"""Physical plans: every per-row step stays in the JVM, and the per-class
top-k is trimmed inside each task before its shuffle."""

from __future__ import annotations

import pytest

from tonecast.plans import jobs

BATCH_JOBS = [
    "read_labeled_lines_job",
    "parse_labeled_lines_job",
    "drop_unusable_labels_job",
    "class_sizes_job",
    "limit_per_class_job",
    "balance_classes_job",
    "index_labels_job",
    "clean_text_job",
    "tokenize_job",
    "hashed_term_frequencies_job",
    "idf_weights_job",
    "tf_idf_job",
    "predict_sentiment_job",
    "score_headlines_batch_job",
    "headline_sentiment_end_to_end_job",
    "extract_headlines_job",
    "drop_empty_headlines_job",
    "failed_feed_polls_job",
    "filter_sentiment_job",
    "select_results_job",
    "decode_prediction_job",
    "sentiment_kpis_job",
    "sentiment_distribution_job",
    "net_sentiment_job",
    "fill_time_gaps_job",
    "minute_sentiment_series_job",
    "latest_headlines_job",
    "batch_positive_share_job",
    "term_counts_job",
    "fold_term_variants_job",
    "collocations_job",
    "top_terms_job",
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_the_plan(spark, sf_dir, name):
    plan = _plan(getattr(jobs, name)(spark, sf_dir))
    assert not [node for node in PYTHON_NODES if node in plan]


def test_top_terms_limit_runs_before_the_shuffle(spark, sf_dir):
    plan = _plan(jobs.top_terms_job(spark, sf_dir))
    assert "WindowGroupLimit" in plan


def test_latest_headlines_is_a_top_k(spark, sf_dir):
    plan = _plan(jobs.latest_headlines_job(spark, sf_dir))
    assert "TakeOrderedAndProject" in plan
