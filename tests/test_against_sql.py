"""Every job with a SQL statement returns the same bag of rows as DuckDB."""

from __future__ import annotations

import pytest

from compare import diff, duck, duck_rows, spark_rows
from tonecast.plans import jobs
from tonecast.plans.sql import oracle_queries

JOBS = {
    "read_labeled_lines": jobs.read_labeled_lines_job,
    "parse_labeled_lines": jobs.parse_labeled_lines_job,
    "drop_unusable_labels": jobs.drop_unusable_labels_job,
    "class_sizes": jobs.class_sizes_job,
    "limit_per_class": jobs.limit_per_class_job,
    "balance_classes": jobs.balance_classes_job,
    "rejected_training_lines": jobs.rejected_training_lines_job,
    "index_labels": jobs.index_labels_job,
    "clean_text": jobs.clean_text_job,
    "tokenize": jobs.tokenize_job,
    "to_event_time": jobs.to_event_time_job,
    "read_headline_stream": jobs.read_headline_stream_job,
    "extract_headlines": jobs.extract_headlines_job,
    "drop_empty_headlines": jobs.drop_empty_headlines_job,
    "land_feed_headlines": jobs.land_feed_headlines_job,
    "land_feed_stream": jobs.land_feed_stream_job,
    "failed_feed_polls": jobs.failed_feed_polls_job,
    "read_results": jobs.read_results_job,
    "write_scored_stream": jobs.write_scored_stream_job,
    "write_headline_lines": jobs.write_headline_lines_job,
    "filter_sentiment": jobs.filter_sentiment_job,
    "select_results": jobs.select_results_job,
    "decode_prediction": jobs.decode_prediction_job,
    "sentiment_kpis": jobs.sentiment_kpis_job,
    "stream_sentiment_kpis": jobs.stream_sentiment_kpis_job,
    "format_percent": jobs.batch_positive_share_job,
    "sentiment_distribution": jobs.sentiment_distribution_job,
    "net_sentiment": jobs.net_sentiment_job,
    "stream_net_sentiment": jobs.stream_net_sentiment_job,
    "fill_time_gaps": jobs.fill_time_gaps_job,
    "sentiment_trend": jobs.sentiment_trend_job,
    "minute_sentiment_series": jobs.minute_sentiment_series_job,
    "latest_headlines": jobs.latest_headlines_job,
    "sentiment_subtotals": jobs.sentiment_subtotals_job,
    "trend_at_landing": jobs.trend_at_landing_job,
    "term_counts": jobs.term_counts_job,
    "fold_term_variants": jobs.fold_term_variants_job,
    "collocations": jobs.collocations_job,
    "top_terms": jobs.top_terms_job,
}


def test_every_statement_has_a_job():
    assert set(oracle_queries()) <= set(JOBS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_root, name, scale):
    folder = str(data_root / scale)
    sql = oracle_queries()[name]
    got = spark_rows(JOBS[name](spark, folder))
    want = duck_rows(duck(folder), sql)
    assert got == want, diff(got, want)
