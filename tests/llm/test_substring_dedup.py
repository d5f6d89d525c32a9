"""Removal of repeated passages against a table of every window."""

from __future__ import annotations

import random

import pytest

from tonecast.llm.substring_dedup import SuffixAutomaton, repeated_spans, without_repeats


def cut(rows, length):
    """Look every window up in the set of all earlier ones."""
    seen, out = set(), []
    for doc, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0])):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            gone |= set(range(i, i + length)) if window in seen else set()
            seen.add(window)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        out.append((doc, len(words), len(gone), kept))
    return sorted(out, key=str)


def found(df, length, **more):
    return sorted(map(tuple, without_repeats(df, length=length, **more).collect()), key=str)


def passages(seed, n):
    """Made-up texts that share passages, whole texts and parts of both."""
    rng = random.Random(seed)
    pool = [[rng.choice("abcdefgh") + rng.choice("xyz") for _ in range(rng.randrange(5, 80))] for _ in range(12)]
    rows = []
    for i in range(n):
        words = []
        for _ in range(rng.randrange(4)):
            part = list(rng.choice(pool))
            if rng.random() < 0.5:
                part[rng.randrange(len(part))] = rng.choice(("new", "É"))
            at = rng.randrange(len(part))
            words += part[at:] if rng.random() < 0.3 else part
        rows.append((rng.randrange(1 << 40), rng.choice((" ", "\n", " \t")).join(words)))
    return rows


@pytest.mark.parametrize("seed,length,batch", [(1, 8, 10_000), (2, 20, 10), (3, 3, 10)])
def test_equals_a_lookup_of_every_window(spark, seed, length, batch):
    rows = passages(seed, 250)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        assert found(df, length) == cut(rows, length)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_crowded_anchors_give_the_same_spans(spark):
    df = spark.createDataFrame(passages(4, 120), "doc_id long, text string").repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    try:
        covered = []
        for crowd in (0, 20_000):
            rows = repeated_spans(df, "doc_id", "text", 8, crowd=crowd).collect()
            covered.append({(r["doc"], r["start"] + i) for r in rows for i in range(r["windows"])})
        assert covered[0] == covered[1] and covered[0]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_periodic_text_keeps_its_first_period(spark):
    rows = [(1, "a b " * 30), (2, "b " * 25), (3, "a " * 9)]
    assert found(spark.createDataFrame(rows, "doc_id long, text string"), 10) == cut(rows, 10)


def test_odd_rows(spark, odd_docs, no_docs):
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    got = found(odd_docs, 3)
    assert len(got) == len(rows)
    assert set(got) == set(cut(rows, 3))
    assert without_repeats(no_docs).count() == 0


def test_matching_statistics():
    rng = random.Random(5)
    automaton, texts = SuffixAutomaton(), []
    for _ in range(60):
        text = [rng.randrange(3) for _ in range(rng.randrange(12))]
        runs = {tuple(t[i:j]) for t in texts for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
        want = [max([k for k in range(1, end + 1) if tuple(text[end - k : end]) in runs], default=0) for end in range(1, len(text) + 1)]
        assert automaton.matches(text) == want
        automaton.add(text)
        texts.append(text)
