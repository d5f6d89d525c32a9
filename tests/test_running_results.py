"""Results that grow with a stream: reports, stories and landing delays, each
compared with one computation over all rows at once."""

from __future__ import annotations

import json
import random
import tempfile
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tonecast.plans.report import refresh_report, refresh_running_report
from tonecast.streaming import batches
from tonecast.streaming.jobs import read_numbered_batches, run_to_end, start_batches, write_numbered_batches
from tonecast.streaming.stories import read_landing_delays, read_story_lifetimes, start_landing_matches, start_story_tracking

START = datetime(2024, 3, 1, tzinfo=timezone.utc)


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def _results(spark, n, seed, days=0):
    rng = random.Random(seed)
    words = ["Shares", "rally", "Acme's", "profit", "profits", "slump", "the", "2024"]
    rows = [
        (
            START + timedelta(days=days, seconds=rng.randrange(4000)),
            rng.choice((None, "", " ".join(rng.choices(words, k=5)))),
            rng.choice(("positive", "positive", "negative", "unknown")),
        )
        for _ in range(n)
    ]
    return spark.createDataFrame(rows, "timestamp timestamp, value string, sentiment string")


@pytest.fixture
def stop_terms(spark):
    return spark.createDataFrame([("the",)], "term string")


def test_running_report_equals_a_full_count_after_every_refresh(spark, scratch, stop_terms, monkeypatch):
    monkeypatch.setattr(batches, "MERGE_EVERY", 2)
    target, state = f"{scratch}/results", f"{scratch}/state"
    assert refresh_running_report(spark, target, state, stop_terms).count() == 3
    # Later rows are older, newer and equal to earlier ones.
    for step, days in enumerate((1, 0, 2, 0)):
        _results(spark, 200, seed=step % 3, days=days).write.mode("append").parquet(target)
        got = _rows(refresh_running_report(spark, target, state, stop_terms))
        assert got == _rows(refresh_report(spark, target, stop_terms))
    assert got == _rows(refresh_running_report(spark, target, state, stop_terms))


def test_a_failed_refresh_counts_no_row_twice(spark, scratch, stop_terms, monkeypatch):
    target, state = f"{scratch}/results", f"{scratch}/state"
    _results(spark, 200, 1).write.parquet(target)
    refresh_running_report(spark, target, state, stop_terms)
    _results(spark, 200, 2).write.mode("append").parquet(target)

    whole = batches.append_batch

    def fails_after_one_table(folder, batch_id, tables, merged=False):
        next(iter(tables.values())).write.parquet(f"{folder}/minutes/{batch_id}-lost")
        raise RuntimeError("made to fail by the test")

    monkeypatch.setattr(batches, "append_batch", fails_after_one_table)
    with pytest.raises(Exception, match="made to fail"):
        refresh_running_report(spark, target, state, stop_terms)
    monkeypatch.setattr(batches, "append_batch", whole)
    assert _rows(refresh_running_report(spark, target, state, stop_terms)) == _rows(refresh_report(spark, target, stop_terms))


def test_half_a_batch_left_by_a_crash_is_not_read(spark, scratch):
    schema = "line_id long, timestamp timestamp, value string, sentiment string"
    rows = spark.createDataFrame([(i, START, "x", "positive") for i in range(4)], schema)
    rows.write.parquet(f"{scratch}/in")
    # What a write that broke off while it was committed would have left.
    rows.limit(2).withColumn("batch_id", F.lit(0)).write.parquet(f"{scratch}/out/rows/0-0000")
    stream = spark.readStream.schema(schema).parquet(f"{scratch}/in")
    run_to_end(write_numbered_batches(stream, f"{scratch}/out", f"{scratch}/checkpoint"))
    got = read_numbered_batches(spark, f"{scratch}/out", stream).collect()
    assert sorted((r["line_id"], r["n_batches"]) for r in got) == [(i, 1) for i in range(4)]


def test_rows_of_one_batch_do_not_meet_in_one_task(spark, scratch):
    rows = spark.createDataFrame([(i, START, "x", "positive") for i in range(4)], "line_id long, timestamp timestamp, value string, sentiment string")
    rows.write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema(rows.schema).parquet(f"{scratch}/in")
    run_to_end(write_numbered_batches(stream, f"{scratch}/out", f"{scratch}/checkpoint"))
    # Tables of every size are then joined as large ones are.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = read_numbered_batches(spark, f"{scratch}/out", stream)
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert got.count() == 4
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_a_repeated_batch_counts_once(spark, scratch):
    rows = spark.createDataFrame([(1,), (2,)], "n long")
    for _ in range(2):
        batches.append_batch(scratch, 7, {"rows": rows})
    assert batches.read_batches(spark, scratch, "rows", "n long").count() == 2
    assert batches.read_batches(spark, f"{scratch}/none", "rows", "n long").count() == 0


def _polls(spark, listed):
    """``listed``: (minutes, titles) per poll."""
    body = lambda titles: json.dumps({"articles": [{"title": t} for t in titles]}, ensure_ascii=False)
    rows = [(i, START + timedelta(minutes=m), 200, body(titles)) for i, (m, titles) in enumerate(listed)]
    return spark.createDataFrame(rows, "poll_id long, fetched_at timestamp, http_status int, body string")


def _stream(spark, df, folder, parts):
    """``df`` as a stream that takes one of ``parts`` files at a time, in no order."""
    df.orderBy(F.rand(3)).repartition(parts).write.parquet(folder)
    return spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(folder)


def _minutes(at):
    return round((at.astimezone(timezone.utc) - START).total_seconds() / 60)


def test_story_lifetimes_in_any_order_and_after_a_restart(spark, scratch, monkeypatch):
    monkeypatch.setattr(batches, "MERGE_EVERY", 2)
    polls = _polls(spark, [
        (0, ["a", "a", "b"]), (360, ["a"]), (721, ["a", ""]), (1000, ["a", None]), (1080, ["b"]), (700, ["b"]), (1400, ["c"]), (1400, ["c"]),
    ])
    stream = _stream(spark, polls, f"{scratch}/in", 5)
    for _ in range(2):  # the second run finds nothing new
        run_to_end(start_story_tracking(stream, f"{scratch}/out", f"{scratch}/checkpoint"))
    got = read_story_lifetimes(spark, f"{scratch}/out").collect()
    assert sorted((r["value"], _minutes(r["first_seen"]), _minutes(r["last_seen"]), r["n_polls"]) for r in got) == [
        ("a", 0, 360, 2), ("a", 721, 1000, 2), ("b", 0, 0, 1), ("b", 700, 700, 1), ("b", 1080, 1080, 1), ("c", 1400, 1400, 2),
    ]


def test_landing_delays_equal_a_search(spark, scratch):
    rng = random.Random(4)
    listed = [(rng.randrange(2000), rng.sample(["a", "b\nc", "d\r\ne", "f\r", " a"], 2)) for _ in range(40)]
    lines = [(i, rng.choice("abcdef") + rng.choice(("", "", "\r")), rng.randrange(2400)) for i in range(200)]
    offered = [(m, line) for m, titles in listed for t in titles for line in t.replace("\r\n", "\n").replace("\r", "\n").split("\n")]
    df = spark.createDataFrame([(i, v, START + timedelta(minutes=m)) for i, v, m in lines], "line_id long, value string, landed_at timestamp")
    polls = _stream(spark, _polls(spark, listed), f"{scratch}/polls", 2)
    run_to_end(start_landing_matches(polls, _stream(spark, df, f"{scratch}/lines", 3), f"{scratch}/out", f"{scratch}/checkpoint"))
    got = {r["line_id"]: r["delay_seconds"] for r in read_landing_delays(spark, f"{scratch}/out").collect()}
    assert len(got) == 200
    for i, value, landed in lines:
        fits = [landed - m for m, line in offered if line == value and 0 <= landed - m <= 180]
        assert got[i] == (min(fits) * 60.0 if fits else None)


def test_late_rows_are_dropped_only_when_asked(spark, scratch):
    polls = _polls(spark, [(0, ["a"])])
    lines = spark.createDataFrame([(1, "a", START)], "line_id long, value string, landed_at timestamp")
    streams = _stream(spark, polls, f"{scratch}/polls", 1), _stream(spark, lines, f"{scratch}/lines", 1)
    run_to_end(start_landing_matches(*streams, f"{scratch}/out", f"{scratch}/checkpoint", late="1 day"))
    assert [r["delay_seconds"] for r in read_landing_delays(spark, f"{scratch}/out").collect()] == [0.0]


def test_batches_are_numbered_from_zero(spark, scratch):
    seen = []
    spark.createDataFrame([(1,)], "n long").write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema("n long").parquet(f"{scratch}/in")
    run_to_end(start_batches(stream, lambda rows, batch_id: seen.append((batch_id, rows.count())), f"{scratch}/checkpoint"))
    assert seen == [(0, 1)]
