"""Properties over generated rows: balancing gives equal classes, net
sentiment sums to positives minus negatives, and the partitioning of the
input changes no result."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tonecast.operators import corpus, reports

LABELS = st.sampled_from(["positive", "negative", "neutral", "Positive", "", None])
SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10**9), LABELS), min_size=0, max_size=60, unique_by=lambda r: r[0]), st.integers(1, 6))
def test_balanced_classes_are_equal_and_partition_free(spark, rows, parts):
    df = spark.createDataFrame([(k, s, f"t{k}") for k, s in rows], "line_id long, sentiment string, text string")
    cols = ("line_id", "sentiment", "text")
    a = sorted(map(tuple, corpus.balance_classes(df).select(*cols).collect()))
    b = sorted(map(tuple, corpus.balance_classes(df.repartition(parts)).select(*cols).collect()))
    assert a == b
    sizes = Counter(r[1] for r in a)
    m = min(sum(1 for _, s in rows if s == "positive"), sum(1 for _, s in rows if s == "negative"))
    assert sizes.get("positive", 0) == sizes.get("negative", 0) == m


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 6 * 3600), LABELS), min_size=1, max_size=80), st.integers(1, 6))
def test_net_sentiment_sums_and_ignores_partitioning(spark, rows, parts):
    base = datetime(2024, 1, 1, 21, 0)
    data = [(base + timedelta(seconds=s), label) for s, label in rows]
    df = spark.createDataFrame(data, "timestamp timestamp, sentiment string")
    series = sorted(map(tuple, reports.minute_sentiment_series(df).collect()))
    again = sorted(map(tuple, reports.minute_sentiment_series(df.repartition(parts)).collect()))
    assert series == again
    assert sum(r[1] for r in series) == sum((s == "positive") - (s == "negative") for _, s in rows)
    first, last = min(t for t, _ in data).replace(second=0), max(t for t, _ in data).replace(second=0)
    assert len(series) == int((last - first).total_seconds() // 60) + 1
