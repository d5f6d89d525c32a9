"""Inputs as large deployments have them: tables in many files, many labels,
changed training data, sessions outside UTC, and feed bodies at the edge of
valid JSON."""

from __future__ import annotations

import random
import uuid
from collections import defaultdict
from datetime import datetime, timezone
from itertools import product

import pytest
from pyspark.sql import functions as F

from tonecast.functions.columns import to_event_time
from tonecast.operators import corpus, outlets, terms
from tonecast.plans import jobs
from tonecast.sources.feeds import extract_headlines, failed_feed_polls, landable_titles
from tonecast.sources.landing import read_landed_lines, write_headline_lines
from tonecast.streaming.aggregates import merge_versions, read_stream_net_sentiment, start_stream_net_sentiment
from tonecast.streaming.jobs import parquet_table_stream, run_to_end

STREAMING = [
    ("read_headline_stream_job", None),
    ("write_scored_stream_job", None),
    ("stamp_arrival_job", ["line_id"]),
    ("score_headline_stream_job", None),
    ("land_feed_stream_job", None),
    ("feed_to_scored_stream_job", None),
    ("stream_sentiment_kpis_job", None),
    ("stream_net_sentiment_job", None),
    ("score_headline_stream_by_arrival_job", ["line_id", "value", "sentiment"]),
]


@pytest.fixture(scope="module")
def split_dir(spark, data_root, tmp_path_factory) -> tuple[str, str]:
    """The same tables as single files and as folders of several files."""
    single, folder = str(data_root / "sf0.001"), str(tmp_path_factory.mktemp("split"))
    for name in ("headline_lines", "training_lines", "feed_polls", "scored_headlines"):
        spark.read.parquet(f"{single}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return single, folder


@pytest.mark.parametrize(("name", "columns"), STREAMING)
def test_streams_read_tables_of_many_files(spark, split_dir, name, columns):
    single, folder = (getattr(jobs, name)(spark, d) for d in split_dir)
    columns = columns or single.columns
    want, got = (sorted(map(str, df.select(columns).collect())) for df in (single, folder))
    assert got == want and want


def _lines(spark, path: str, per_class: int) -> None:
    rows = [(2 * i + k, "f", i, f"{label},{word} {i}") for i in range(per_class) for k, (label, word) in enumerate((("positive", "gain"), ("negative", "loss")))]
    spark.createDataFrame(rows, "line_id long, file_name string, line_no int, value string").write.mode("append").parquet(path)


def test_changed_training_lines_are_fitted_anew(spark, tmp_path):
    _lines(spark, f"{tmp_path}/training_lines.parquet", 10)
    assert jobs.fitted_model(spark, str(tmp_path)).n_rows == 10
    first = jobs.train_and_save(spark, str(tmp_path))
    _lines(spark, f"{tmp_path}/training_lines.parquet", 20)
    assert jobs.fitted_model(spark, str(tmp_path)).n_rows == 30
    assert {r.n_rows for r in jobs.train_sentiment_model_job(spark, str(tmp_path)).collect()} == {30}
    lines = spark.createDataFrame([(1, "gain 3", datetime(2026, 1, 1)), (2, "loss 3", datetime(2026, 1, 1))], "line_id long, value string, landed_at timestamp")
    scored = jobs.score_with_saved_model(lines, first).orderBy("line_id").collect()
    assert [(r.sentiment, r.n_rows) for r in scored] == [("positive", 10), ("negative", 10)]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.score_with_saved_model(lines, f"{tmp_path}/nothing")


@pytest.mark.parametrize("labels", [2, 2000])
@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_cuts_and_indices_at_any_number_of_labels(spark, labels, broadcast):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        # Nine tenths of the rows have one label; its keys cluster below one outlier.
        rows = spark.range(20_000).select(
            F.when(F.col("id") == 19_999, F.lit(2**60)).otherwise(F.col("id")).alias("line_id"),
            F.when(F.col("id") % 10 > 0, "big").otherwise(F.concat(F.lit("l"), F.col("id") % labels)).alias("sentiment"),
        )
        want = {}
        for r in rows.orderBy("line_id").collect():
            want.setdefault(r.sentiment, []).append(r.line_id)
        got = corpus.limit_per_class(rows, 7).collect()
        assert sorted((r.sentiment, r.line_id) for r in got) == sorted((s, i) for s, ids in want.items() for i in ids[:7])
        order = {s: float(k) for k, s in enumerate(sorted(want, key=lambda s: (-len(want[s]), s)))}
        indexed = corpus.index_labels(rows).select("sentiment", "label").collect()
        assert len(indexed) == 20_000 and all(order[r.sentiment] == r.label for r in indexed)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_positions_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranked = corpus.ordered_positions(spark.range(2_000_000).select(F.hash("id").alias("k"), "id"), F.col("k"), F.col("id"))
        stats = ranked.agg(F.countDistinct("_pos"), F.min("_pos"), F.max("_pos")).first()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
    assert tuple(stats) == (2_000_000, 0, 1_999_999)


def test_feed_bodies_at_the_edge_of_json(spark):
    # Feed responses made up for the test.
    bodies = [
        '{"articles":[{"title":"ok"}]} xyz',
        '{"articles":[{"title":"a"}]}, {}',
        '{"status":"x","status":"y","articles":[{"title":"twice"}]}',
        '{"articles":[{"title":12},{"title":true},{"title":{"a":1}},{"title":null},{},7,{"title":" "}]}',
        '{"articles":[{"title":"cut',
        "",
        None,
    ]
    polls = spark.createDataFrame([(i, datetime(2026, 1, 1), 200, b) for i, b in enumerate(bodies)], "poll_id long, fetched_at timestamp, http_status int, body string")
    assert sorted(r.value for r in landable_titles(polls).collect()) == [" ", "twice"]
    assert sorted(r.poll_id for r in failed_feed_polls(polls).collect()) == [0, 1, 4, 5, 6]
    got = sorted((r.poll_id, r.pos, r.value) for r in extract_headlines(polls).where("value IS NULL OR poll_id = 2").collect())
    assert got == [(2, 0, "twice"), (3, 3, None), (3, 4, None), (3, 5, None)]


def test_every_line_break_lands_as_one(spark, tmp_path):
    texts = ["x\r\n", "x\r\r\n", "a\rb\nc\r\nd", "", "\n", "é\r\r"]
    write_headline_lines(spark.createDataFrame([(t,) for t in texts], "value string"), str(tmp_path / "landed"))
    got = sorted(r.value for r in read_landed_lines(spark, str(tmp_path / "landed")).collect())
    assert got == sorted(["x", "x", "", "a", "b", "c", "d", "", "", "é", ""])


def test_event_times_outside_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT TIMESTAMP_NTZ'2026-03-01 12:00:00' AS ntz, '2026-03-01 12:00:00' AS text, '2026-03-01T14:00:00+02:00' AS zoned")
        noon = 1772366400
        for c in df.columns:
            assert to_event_time(df, c).select(F.unix_seconds("event_time")).first()[0] == noon, c
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_merged_stream_versions_read_the_same(spark, split_dir, tmp_path):
    target, merged = f"{tmp_path}/net", f"{tmp_path}/merged"
    stream = parquet_table_stream(spark, split_dir[1], "scored_headlines", max_files=1)
    run_to_end(start_stream_net_sentiment(stream, target, f"{tmp_path}/checkpoint"))
    merge_versions(spark, target, merged)
    want, got = (sorted(map(tuple, read_stream_net_sentiment(spark, t).collect())) for t in (target, merged))
    assert got == want and spark.read.parquet(merged).count() == len(want)


def test_plural_and_capitals_fold_into_the_most_frequent_spelling(spark):
    counts = spark.createDataFrame([("positive", "Bank", 2), ("positive", "Banks", 1), ("negative", "Banks", 1)], "sentiment string, term string, n long")
    got = {(r.sentiment, r.term): r.n for r in terms.fold_term_variants(counts).collect()}
    assert got == {("positive", "Bank"): 3, ("negative", "Banks"): 1}


def test_missing_training_file_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.read_labeled_lines_job(spark, f"{tmp_path}/nowhere")


def test_filter_keeps_exact_labels_only(spark):
    rows = spark.createDataFrame([("positive",), ("Positive",), ("positive ",), ("unknown",), (None,), ("negative",)], "sentiment string")
    assert sorted(r.sentiment for r in corpus.filter_sentiment(rows, "positive", "negative").collect()) == ["negative", "positive"]


def test_table_names_may_hold_a_slash_at_the_end(spark, split_dir):
    name = uuid.uuid4().hex
    stream = parquet_table_stream(spark, split_dir[1] + "/", "headline_lines").writeStream.format("memory").queryName(f"t{name}")
    run_to_end(stream.trigger(availableNow=True).start())
    assert spark.table(f"t{name}").count() == spark.read.parquet(f"{split_dir[0]}/headline_lines.parquet").count()


def test_subtotals_repeat_no_headline_for_each_level(spark, monkeypatch):
    rng = random.Random(5)
    rows = [
        (
            datetime(2024, 3, rng.randint(1, 4), 12, tzinfo=timezone.utc),
            rng.choice((None, "", "Shares rally", "Shares rally", "shares rally", "Profit slumps")),
            rng.choice(("positive", "negative")),
            rng.choice((None, "Wire", "Daily")),
        )
        for _ in range(400)
    ]
    df = spark.createDataFrame(rows, "timestamp timestamp, value string, sentiment string, source string").repartition(5)
    want = defaultdict(list)
    for at, value, sentiment, source in rows:
        for by_source, by_day, by_label in product((True, False), repeat=3):
            level = "+".join(c for c, by in (("source", by_source), ("day", by_day), ("sentiment", by_label)) if by) or "all"
            want[level, source if by_source else None, at.date() if by_day else None, sentiment if by_label else None].append(value)

    monkeypatch.setattr(outlets, "PARTITION_BYTES", 1000)
    got = outlets.sentiment_subtotals(df)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(str((*key, len(v), len({*v} - {None}))) for key, v in want.items())
    plan = got._jdf.queryExecution().executedPlan().toString()
    # Only totals are repeated for the levels, and partitions grow in number with the rows.
    assert "value#" not in plan.split("Generate explode")[0]
    size = sum(64 + len(value or "") for _, value, _, _ in rows)
    assert f", {-(-size // 1000)}), REPARTITION_BY_NUM" in plan
