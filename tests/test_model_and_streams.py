"""The classifier and the streams, on labelled lines built here.

The training lines use two disjoint vocabularies, so a working pipeline
labels unseen combinations of the same words without error; that checks
the wiring from parsing to decoding, not accuracy on real news.
"""

from __future__ import annotations

import random
from pathlib import Path
from collections import Counter
import tempfile
import uuid
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tonecast.operators.evaluation import cross_validate, with_folds
from tonecast.operators.model import SentimentModel, fitted_classes, train_model
from tonecast.operators.reports import net_sentiment, sentiment_kpis
from tonecast.plans.report import refresh_report
from tonecast.sources.landing import read_landed_lines
from tonecast.sources.tables import read_results
from tonecast.streaming.aggregates import (
    read_stream_kpis,
    read_stream_net_sentiment,
    start_stream_kpis,
    start_stream_net_sentiment,
)
from tonecast.streaming.jobs import (
    run_to_end,
    score_stream,
    stamp_arrival,
    start_feed_landing,
    write_scored_stream,
)

GOOD = ["gains", "rally", "record", "profit", "surge", "beats", "upgrade", "growth"]
BAD = ["loss", "slump", "cuts", "plunge", "lawsuit", "misses", "downgrade", "layoffs"]


def _headline(rnd: random.Random, words: list[str]) -> str:
    picked = rnd.sample(words, 3)
    return f"Shares {picked[0]}, {picked[1].upper()} and {picked[2]}!"


def _training_lines(n_pos: int, n_neg: int, seed: int = 7) -> list[tuple[int, str]]:
    rnd = random.Random(seed)
    lines = [f"positive,{_headline(rnd, GOOD)}" for _ in range(n_pos)]
    lines += [f"negative,{_headline(rnd, BAD)}" for _ in range(n_neg)]
    # Lines that must not train: neutral, header, wrong case, no comma, empty label.
    lines += ["neutral,Shares flat", "sentiment,text", "Positive,gains", "no comma here", ",gains"]
    rnd.shuffle(lines)
    return list(enumerate(lines))


def _fresh(tmp_root: str, name: str) -> str:
    return f"{tmp_root}/{name}-{uuid.uuid4().hex}"


@pytest.fixture(scope="module")
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="module")
def model(spark):
    lines = spark.createDataFrame(_training_lines(60, 40), "line_id long, value string")
    return train_model(lines)


def test_model_reports_balanced_classes(spark, model):
    lines = spark.createDataFrame(_training_lines(60, 40), "line_id long, value string")
    got = sorted(tuple(r) for r in fitted_classes(lines, model).collect())
    assert got == [("negative", 0.0, 40), ("positive", 1.0, 40)]


def test_model_labels_held_out_headlines(spark, model):
    rnd = random.Random(99)
    held = [(i, _headline(rnd, GOOD), "positive") for i in range(30)]
    held += [(100 + i, _headline(rnd, BAD), "negative") for i in range(30)]
    df = spark.createDataFrame(held, "id long, value string, want string")
    scored = score_stream(df, model, keep=("id", "want"))
    wrong = scored.where(F.col("sentiment") != F.col("want")).count()
    assert wrong == 0


def test_training_fails_without_one_class(spark):
    lines = spark.createDataFrame([(1, "positive,up"), (2, "neutral,flat"), (3, "Negative,down")], "line_id long, value string")
    with pytest.raises(ValueError):
        train_model(lines)


def test_every_line_is_predicted_once_by_a_model_that_has_not_seen_it(spark):
    lines = spark.createDataFrame(_training_lines(90, 60), "line_id long, value string")
    got = {r.sentiment: r for r in cross_validate(lines).collect()}
    assert {s: (r.n, r.n_predicted, r.n_correct, r.precision, r.recall) for s, r in got.items()} == {
        "positive": (90, 90, 90, 1.0, 1.0),
        "negative": (60, 60, 60, 1.0, 1.0),
    }


def test_folds_keep_equal_texts_together_and_even(spark):
    texts = [(f"Text {i % 300}{'!' * (i % 2)}",) for i in range(900)]
    folds = {}
    for r in with_folds(spark.createDataFrame(texts, "text string")).collect():
        folds.setdefault(r.text.rstrip("!"), []).append(r.fold)
    assert all(len(set(f)) == 1 for f in folds.values())
    assert all(290 <= sum(f.count(k) for f in folds.values()) <= 310 for k in range(3))


def test_three_classes_are_told_apart(spark):
    flat = [(1000 + i, f"neutral,Shares unchanged {w}") for i, w in enumerate(["steady", "flat", "holds", "even"] * 10)]
    lines = spark.createDataFrame(_training_lines(60, 40) + flat, "line_id long, value string")
    model = train_model(lines, classes=("negative", "positive", "neutral"))
    rows = [(1, "record profit"), (2, "layoffs and lawsuit"), (3, "unchanged, steady"), (4, "")]
    got = {r.id: r.sentiment for r in score_stream(spark.createDataFrame(rows, "id long, value string"), model, keep=("id",)).collect()}
    assert (got[1], got[2], got[3]) == ("positive", "negative", "neutral") and got[4] in model.labels and model.n_rows == 40


def test_saved_model_scores_the_same(spark, model, scratch):
    path = _fresh(scratch, "model")
    model.save(path)
    again = SentimentModel.load(path)
    assert again.n_rows == model.n_rows
    df = spark.createDataFrame([(1, "record profit"), (2, "layoffs and lawsuit"), (3, ""), (4, None)], "id long, value string")
    a = {r.id: r.sentiment for r in score_stream(df, model, keep=("id",)).collect()}
    b = {r.id: r.sentiment for r in score_stream(df, again, keep=("id",)).collect()}
    assert a == b
    assert a[1] == "positive" and a[2] == "negative"


def _lines_table(spark, folder: str, rows) -> None:
    spark.createDataFrame(rows, "line_id long, value string, landed_at timestamp").write.mode("append").parquet(folder)


def test_stream_equals_batch_and_restart_adds_only_new_rows(spark, model, scratch):
    rnd = random.Random(3)
    base = spark.sql("SELECT TIMESTAMP'2024-05-01 10:00:00' AS t").first().t
    first = [(i, _headline(rnd, GOOD if i % 2 else BAD), base + timedelta(seconds=7 * i)) for i in range(40)]
    second = [(100 + i, _headline(rnd, BAD), base + timedelta(minutes=10, seconds=i)) for i in range(25)]
    second.append((200, "line one\nline two", base + timedelta(minutes=20)))
    source, target, checkpoint = _fresh(scratch, "src"), _fresh(scratch, "results"), _fresh(scratch, "ckpt")
    schema = "line_id long, value string, landed_at timestamp"

    _lines_table(spark, source, first)

    def run() -> None:
        stream = spark.readStream.schema(schema).parquet(source)
        run_to_end(write_scored_stream(score_stream(stream, model, time_col="landed_at", keep=("line_id",)), target, checkpoint))

    run()
    assert spark.read.parquet(target).count() == 40
    _lines_table(spark, source, second)
    run()
    run()
    streamed = spark.read.parquet(target)
    batch = score_stream(spark.read.parquet(source), model, time_col="landed_at", keep=("line_id",))
    assert streamed.count() == 66
    assert streamed.select("line_id").distinct().count() == 66
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_arrival_stamp_is_one_value_per_micro_batch(spark, scratch):
    source, target, checkpoint = _fresh(scratch, "src"), _fresh(scratch, "stamped"), _fresh(scratch, "ckpt")
    for part in range(3):
        spark.createDataFrame([(part * 10 + i, f"h{i}") for i in range(10)], "line_id long, value string").coalesce(1).write.mode(
            "append"
        ).parquet(source)
    stream = spark.readStream.schema("line_id long, value string").option("maxFilesPerTrigger", 1).parquet(source)
    stamped = stamp_arrival(stream)
    query = stamped.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(target)
    run_to_end(query)
    out = spark.read.parquet(target)
    assert out.count() == 30
    per_file = out.groupBy((F.col("line_id") / 10).cast("int").alias("part")).agg(F.countDistinct("timestamp").alias("k"))
    assert {r.k for r in per_file.collect()} == {1}


def test_missing_results_read_as_an_empty_table(spark, scratch):
    df = read_results(spark, _fresh(scratch, "never-written"))
    assert df.count() == 0
    assert df.columns == ["timestamp", "value", "sentiment"]


def test_report_snapshot_ignores_rows_appended_after_it(spark, scratch):
    target = _fresh(scratch, "results")
    base = spark.sql("SELECT TIMESTAMP'2024-05-01 10:00:00' AS t").first().t
    rows = [(base + timedelta(seconds=20 * i), f"Record profit {i}", "positive" if i % 3 else "negative") for i in range(12)]
    schema = "timestamp timestamp, value string, sentiment string"
    spark.createDataFrame(rows, schema).write.parquet(target)
    stop = spark.createDataFrame([("the",)], "term string")
    report = refresh_report(spark, target, stop)
    spark.createDataFrame([(base, "late", "negative")] * 5, schema).write.mode("append").parquet(target)
    parts = {}
    for row in report.collect():
        parts.setdefault(row.part, []).append(row)
    assert [(r.sentiment, r.n, r.value) for r in parts["kpis"]] == [(None, 12, None), ("positive", 8, "66.7%"), ("negative", 4, "33.3%")]
    assert sum(r.n for r in parts["distribution"]) == 12
    assert sum(r.n for r in parts["series"]) == 4
    assert len(parts["latest"]) == 10
    assert {r.value for r in parts["terms"]} >= {"Record", "profit"}
    assert refresh_report(spark, target, stop).where("part = 'kpis' AND sentiment IS NULL").first().n == 17


def test_report_before_the_first_commit(spark, scratch):
    stop = spark.createDataFrame([("the",)], "term string")
    missing, started = _fresh(scratch, "none"), _fresh(scratch, "started")
    Path(started, "_spark_metadata").mkdir(parents=True)
    for target in (missing, started):
        rows = refresh_report(spark, target, stop).collect()
        assert [(r.part, r.n, r.value) for r in rows] == [("kpis", 0, None), ("kpis", 0, "0.0%"), ("kpis", 0, "0.0%")]


def test_feed_landing_restart_lands_each_title_once(spark, scratch):
    # Poll responses made up for the test.
    schema = "poll_id long, http_status int, body string"
    source, landing, checkpoint = _fresh(scratch, "polls"), _fresh(scratch, "landing"), _fresh(scratch, "ckpt")
    first = [(1, 200, '{"articles": [{"title": "Alpha up"}, {"title": ""}, {"title": "Beta\\r\\nGamma"}]}'), (2, 503, "{}")]
    second = [(3, 200, '{"articles": [{"title": "Alpha up"}, {"title": null}, {"title": "Delta down\\n"}]}'), (4, 200, "not json")]
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(source)

    def run() -> None:
        polls = spark.readStream.schema(schema).parquet(source)
        run_to_end(start_feed_landing(polls, landing, checkpoint))

    run()
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(source)
    run()
    run()
    got = Counter(r.value for r in read_landed_lines(spark, landing).collect())
    assert got == Counter(["Alpha up", "Beta", "Gamma", "Alpha up", "Delta down"])


def test_streaming_aggregates_restart_without_double_counting(spark, scratch):
    schema = "timestamp timestamp, value string, sentiment string"
    base = spark.sql("SELECT TIMESTAMP'2024-05-01 10:00:00' AS t").first().t
    parts = [
        [(base + timedelta(seconds=15 * i), f"h{i}", ["positive", "negative", "unknown"][i % 3]) for i in range(12)],
        # Late rows: older than everything already seen.
        [(base - timedelta(minutes=5), "late", "positive"), (base + timedelta(seconds=1), "late", "negative")],
        [(base + timedelta(minutes=30), "new", "positive")] * 3,
    ]
    source = _fresh(scratch, "scored")
    kpi_target, kpi_ckpt = _fresh(scratch, "kpis"), _fresh(scratch, "ckpt")
    net_target, net_ckpt = _fresh(scratch, "net"), _fresh(scratch, "ckpt")
    for part in parts:
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(schema).parquet(source)
        run_to_end(start_stream_kpis(stream, kpi_target, kpi_ckpt))
        run_to_end(start_stream_net_sentiment(spark.readStream.schema(schema).parquet(source), net_target, net_ckpt))
    table = spark.read.parquet(source)
    assert tuple(read_stream_kpis(spark, kpi_target).first()) == tuple(sentiment_kpis(table).first())
    want = sorted(map(tuple, net_sentiment(table).collect()))
    assert sorted(map(tuple, read_stream_net_sentiment(spark, net_target).collect())) == want
