"""Operators on small rows built here, each checked against a brute-force
answer computed in plain Python."""

from __future__ import annotations

import math
import random
import re
import tempfile
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.ml.feature import HashingTF

from tonecast.functions.columns import clean_text, decode_prediction, format_percent
from tonecast.operators import corpus, features, outlets, reports
from tonecast.sources.feeds import drop_empty_headlines, extract_headlines, failed_feed_polls
from tonecast.sources.landing import read_landed_lines, write_headline_lines


def test_parse_splits_at_first_comma_only(spark):
    rows = [(1, "positive,up, and \"away\""), (2, "nocomma"), (3, ",text"), (4, None), (5, "negative,")]
    df = corpus.parse_labeled_lines(spark.createDataFrame(rows, "line_id long, value string"))
    got = {r.line_id: (r.sentiment, r.text) for r in df.collect()}
    assert got == {
        1: ("positive", 'up, and "away"'),
        2: ("nocomma", None),
        3: ("", "text"),
        4: (None, None),
        5: ("negative", ""),
    }


def test_usable_labels_are_exact_and_keep_empty_text(spark):
    rows = [
        (1, "positive,good"),
        (2, "neutral,meh"),
        (3, ",no label"),
        (4, "negative"),
        (5, "Positive,kept by this filter, dropped by the class filter"),
        (6, "negative,"),
        (7, " neutral,spaces make it a label"),
    ]
    df = corpus.parse_labeled_lines(spark.createDataFrame(rows, "line_id long, value string"))
    usable = sorted(r.line_id for r in corpus.drop_unusable_labels(df).collect())
    assert usable == [1, 5, 6, 7]
    rejected = sorted(r.line_id for r in corpus.rejected_lines(df).collect())
    assert rejected == [2, 3, 4, 5, 7]


def test_clean_text_deletes_punctuation_and_non_ascii(spark):
    rows = [("Stocks up 5.2%!",), ("Café prices",), ("Tab\there_ok",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "v string").select(clean_text("v")).collect()]
    assert got == ["stocks up 52", "cafprices", "tab\there_ok", None]


def test_tokenizer_keeps_leading_and_inner_empty_tokens(spark):
    rows = [(1, ""), (2, "   "), (3, " a  b "), (4, None), (5, "x\ty")]
    df = features.tokenize(spark.createDataFrame(rows, "id int, cleaned_text string"))
    got = {r.id: r.words for r in df.collect()}
    assert got == {1: [""], 2: [], 3: ["", "a", "", "b"], 4: [""], 5: ["x", "y"]}


def test_format_percent_rounds_like_python(spark):
    rows = [(1, 16), (15, 16), (1, 2000), (0, 0), (1, 3), (2, 3), (7, 7)]
    df = spark.createDataFrame(rows, "part long, total long")
    got = [r[0] for r in df.select(format_percent("part", "total")).collect()]
    want = ["%.1f%%" % (p / t * 100) if t else "0.0%" for p, t in rows]
    assert got == want
    assert got[:3] == ["6.2%", "93.8%", "0.1%"]


def test_decode_prediction_maps_everything_else_to_unknown(spark):
    rows = [(0.0,), (1.0,), (2.0,), (None,), (float("nan"),), (-1.0,)]
    got = [r[0] for r in spark.createDataFrame(rows, "p double").select(decode_prediction("p")).collect()]
    assert got == ["negative", "positive", "unknown", "unknown", "unknown", "unknown"]


def test_hashed_term_frequencies_match_bucket_counts(spark):
    texts = ["Markets rally, markets cheer", "", "   ", "loss loss loss", None, "a  b"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, value string")
    got = Counter((r.id, r.bucket, r.n) for r in features.term_frequency_rows(df, "id", "value").collect())
    hasher = HashingTF(numFeatures=features.NUM_FEATURES)
    want = Counter()
    for i, t in enumerate(texts):
        cleaned = "".join(ch for ch in (t or "") if ch.isascii() and (ch.isalnum() or ch in "_ \t\n\x0b\f\r")).lower()
        tokens = [] if not cleaned.strip() else re.split(r"[ \t\n\x0b\f\r]", cleaned.rstrip())
        if t in ("", None):
            tokens = [""]
        for bucket, n in Counter(hasher.indexOf(tok) for tok in tokens).items():
            want[(i, bucket, n)] += 1
    assert got == want


def test_idf_weights_count_documents_without_tokens(spark):
    rows = [(1, 5, 2), (2, 5, 1), (3, 7, 1)]
    tf_rows = spark.createDataFrame(rows, "id long, bucket int, n long")
    idf = {r.bucket: (r.doc_freq, r.idf) for r in features.idf_weights(spark, tf_rows, 4, num_features=10).collect()}
    assert len(idf) == 10
    assert idf[5] == (2, pytest.approx(math.log(5 / 3)))
    assert idf[7] == (1, pytest.approx(math.log(5 / 2)))
    assert idf[0] == (0, pytest.approx(math.log(5)))
    weights = {(r.id, r.bucket): r.tf_idf for r in features.tf_idf(tf_rows, features.idf_weights(spark, tf_rows, 4, 10)).collect()}
    assert weights[(1, 5)] == pytest.approx(2 * math.log(5 / 3))


def _brute_limit(rows, n):
    kept = []
    for label in {r[1] for r in rows}:
        kept += sorted((r for r in rows if r[1] == label), key=lambda r: r[0])[:n]
    return sorted(kept)


@pytest.mark.parametrize("n", [0, 1, 7, 333, 5000])
def test_limit_per_class_matches_sorting_each_class(spark, n):
    rnd = random.Random(n)
    # One hot class holds most rows; keys are sparse and unevenly spread.
    rows = []
    for i in range(3000):
        label = "negative" if rnd.random() < 0.8 else rnd.choice(["positive", "Positive", ""])
        rows.append((rnd.randrange(0, 10**12) * 3 + i % 3, label, f"t{i}"))
    rows = list({r[0]: r for r in rows}.values())
    df = spark.createDataFrame(rows, "line_id long, sentiment string, text string").repartition(5)
    got = sorted(tuple(r) for r in corpus.limit_per_class(df, n).select("line_id", "sentiment", "text").collect())
    assert got == _brute_limit(rows, n)


@pytest.mark.parametrize("n", [0, 1, 40, 999, 1500, 2600])
def test_limit_per_class_narrows_clustered_keys(spark, n):
    # The keys crowd into one corner of a huge range, with outliers at both ends.
    rnd = random.Random(n + 1)
    rows = [(k, "negative" if rnd.random() < 0.85 else "positive", f"t{k}") for k in range(3000)]
    rows += [(-(2**62), "negative", "low"), (2**62, "negative", "high"), (10**15, "positive", "far")]
    df = spark.createDataFrame(rows, "line_id long, sentiment string, text string").repartition(4)
    got = sorted(tuple(r) for r in corpus.limit_per_class(df, n).select("line_id", "sentiment", "text").collect())
    assert got == _brute_limit(rows, n)


def test_balance_classes_cuts_both_to_the_minority(spark):
    rows = [(i, "positive" if i % 4 else "negative", f"x{i}") for i in range(200)]
    rows += [(1000 + i, "neutral", "n") for i in range(30)]
    df = spark.createDataFrame(rows, "line_id long, sentiment string, text string")
    got = corpus.balance_classes(df).collect()
    sizes = Counter(r.sentiment for r in got)
    assert sizes == {"positive": 50, "negative": 50}
    assert sorted(r.line_id for r in got if r.sentiment == "positive") == [i for i in range(200) if i % 4][:50]
    assert corpus.class_sizes(df).first().asDict() == {"n_positive": 150, "n_negative": 50, "n_minority": 50}


def test_index_labels_by_falling_frequency_then_label(spark):
    rows = [(i, s) for i, s in enumerate(["b", "a", "b", "a", "c", None, "c", "c"])]
    df = corpus.index_labels(spark.createDataFrame(rows, "line_id long, sentiment string"))
    got = {r.sentiment: r.label for r in df.collect()}
    assert got == {"c": 0.0, "a": 1.0, "b": 2.0}


def test_minute_series_matches_a_filled_rolling_mean(spark):
    start = datetime(2024, 3, 1, 23, 55)
    events = [
        (start, "positive"),
        (start + timedelta(seconds=30), "positive"),
        (start + timedelta(minutes=2), "negative"),
        (start + timedelta(minutes=4, seconds=59), "unknown"),
        (start + timedelta(minutes=6), "positive"),
        (start + timedelta(minutes=9), "negative"),
        (start + timedelta(minutes=9, seconds=1), None),
    ]
    df = spark.createDataFrame(events, "timestamp timestamp, sentiment string")
    got = [(r.timestamp, r.net_sentiment, r.trend) for r in reports.minute_sentiment_series(df).orderBy("timestamp").collect()]
    net = Counter()
    for ts, s in events:
        net[ts.replace(second=0)] += (s == "positive") - (s == "negative")
    minutes = [start + timedelta(minutes=i) for i in range(10)]
    values = [net.get(m, 0) for m in minutes]
    want = [(m, values[i], sum(values[max(0, i - 2): i + 1]) / len(values[max(0, i - 2): i + 1])) for i, m in enumerate(minutes)]
    assert [(a, b) for a, b, _ in got] == [(a, b) for a, b, _ in want]
    assert [c for *_, c in got] == pytest.approx([c for *_, c in want])


def test_reports_on_empty_results(spark):
    empty = spark.createDataFrame([], "timestamp timestamp, value string, sentiment string")
    assert [tuple(r) for r in reports.sentiment_kpis(empty).collect()] == [(0, 0, 0, "0.0%", "0.0%")]
    assert reports.sentiment_distribution(empty).count() == 0
    assert reports.minute_sentiment_series(empty).count() == 0
    assert reports.latest_headlines(empty).count() == 0


def test_kpis_count_unknown_rows_in_the_total(spark):
    rows = [("positive",)] * 3 + [("negative",)] + [("unknown",), (None,)]
    df = spark.createDataFrame(rows, "sentiment string")
    assert tuple(reports.sentiment_kpis(df).first()) == (6, 3, 1, "50.0%", "16.7%")


def test_extract_headlines_tolerates_odd_bodies(spark):
    # Response bodies made up for the test, including broken ones.
    polls = [
        (1, 200, '{"articles": [{"title": "Up"}, {"title": null}, {}, {"title": ""}, {"title": "  "}, {"title": "A\\nB"}]}'),
        (2, 200, '{"status": "ok"}'),
        (3, 200, '{"articles": null}'),
        (4, 200, '{"articles": [{"title": "cut'),
        (5, 500, '{"articles": [{"title": "server error page"}]}'),
        (6, None, None),
        (7, 200, None),
    ]
    df = spark.createDataFrame(polls, "poll_id long, http_status int, body string")
    got = sorted((r.poll_id, r.pos, r.value) for r in extract_headlines(df).collect())
    assert got == [
        (1, 0, "Up"), (1, 1, None), (1, 2, None), (1, 3, ""), (1, 4, "  "), (1, 5, "A\nB"),
        (5, 0, "server error page"),
    ]
    kept = sorted((r.poll_id, r.pos) for r in drop_empty_headlines(extract_headlines(df)).collect())
    assert kept == [(1, 0), (1, 4), (1, 5), (5, 0)]
    failed = {r.poll_id: r.reason for r in failed_feed_polls(df, keep=("poll_id",)).collect()}
    assert failed == {4: "bad_body", 5: "http_error", 6: "no_response", 7: "bad_body"}


def test_latest_headlines_break_ties_by_text(spark):
    t = datetime(2024, 1, 1)
    rows = [(t + timedelta(seconds=i // 3), f"h{i % 3}", "positive") for i in range(30)]
    rows.append((t + timedelta(seconds=9), None, "negative"))
    df = spark.createDataFrame(rows, "timestamp timestamp, value string, sentiment string")
    got = [(r.timestamp, r.value) for r in reports.latest_headlines(df).collect()]
    want = sorted(rows, key=lambda r: (-r[0].timestamp(), r[1] is not None, r[1] or "", r[2]))[:10]
    assert got == [(r[0], r[1]) for r in want]


def test_fresh_headlines_are_exact_while_few(spark):
    day = datetime(2024, 1, 1)
    listed = [(0, "a"), (0, "a"), (0, ""), (1, "a"), (1, "b"), (6, "c"), (7, "a"), (7, "b"), (8, "b"), (20, "a"), (20, None)]
    rows = [(day + timedelta(days=d), v, source) for source in ("X", None) for d, v in listed]
    df = spark.createDataFrame(rows, "timestamp timestamp, value string, source string")
    got = outlets.fresh_headlines(outlets.headline_sketches(df)).orderBy("day").collect()
    want = {0: (2, 2, 2), 1: (2, 3, 1), 6: (1, 4, 1), 7: (2, 3, 0), 8: (1, 3, 0), 20: (1, 1, 1)}
    assert {(r["day"] - day.date()).days: (r["n_day"], r["n_week"], r["n_fresh"]) for r in got} == want
    assert {r["source"] for r in got} == {"X"}


def test_classes_are_cut_by_text_alone(spark):
    rows = [("positive", f"positive,t{i % 7}") for i in range(70)] + [("negative", f"negative,{i}") for i in range(25)]
    kept = []
    for seed in range(3):
        random.Random(seed).shuffle(rows)
        df = spark.createDataFrame(rows, "sentiment string, value string").repartition(seed + 1)
        kept.append(Counter(map(tuple, corpus.limit_per_class_by_text(df, 25).collect())))
    assert kept[0] == kept[1] == kept[2]
    assert Counter(s for s, _ in kept[0].elements()) == {"positive": 25, "negative": 25}
    assert not kept[0] - Counter(rows)


def test_bodies_followed_by_more_text_are_invalid(spark):
    good = '{"articles":[{"title":"x"}]}'
    bodies = [good, good + "]}]", good + "]", good + " junk", good + ",0", f" {good}\n"]
    df = spark.createDataFrame([(i, datetime(2024, 1, 1), 200, b) for i, b in enumerate(bodies)], "poll_id int, fetched_at timestamp, http_status int, body string")
    assert [r["poll_id"] for r in extract_headlines(df).orderBy("poll_id").collect()] == [0, 5]
    assert {r["poll_id"]: r["reason"] for r in failed_feed_polls(df).collect()} == dict.fromkeys([1, 2, 3, 4], "bad_body")


def test_titles_with_a_byte_order_mark_read_back_unchanged(spark):
    titles = ["﻿a", "﻿﻿b", "c", "﻿"]
    for parts in (1, 4):
        folder = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/landed"
        write_headline_lines(spark.createDataFrame([(t,) for t in titles], "value string").repartition(parts), folder)
        assert sorted(r["value"] for r in read_landed_lines(spark, folder).collect()) == sorted(titles)
