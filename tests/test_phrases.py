"""Repeated phrases against a count of every word sequence."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tonecast.operators.phrases import repeated_phrases


def counted(values, least):
    held = Counter()
    for value in set(values) - {None}:
        words = [w.lower().removesuffix("'s") for w in value.replace(",", " ").split()]
        held.update({tuple(words[i:j]) for i in range(len(words)) for j in range(i + 2, len(words) + 1)})
    often = {p: n for p, n in held.items() if n >= least}
    beaten = {part for p, n in often.items() for part in (p[1:], p[:-1]) if often.get(part) == n}
    return sorted((" ".join(p), len(p), n) for p, n in often.items() if p not in beaten)


@pytest.mark.parametrize("seed,least", [(1, 10), (2, 2)])
def test_equals_a_count_of_every_sequence(spark, seed, least):
    """Made-up headlines, some of which repeat a run of words many times."""
    rng = random.Random(seed)
    names, ends = ["Acme Corp's", "New York", "É"], ["live updates follow", "updates follow", "- Wire 24"]
    values = [f"{rng.choice(names)} {rng.choice('abcde')}, {rng.choice('abcde')} {rng.choice(ends)}".replace("- ", "") for _ in range(300)]
    values += [f"{c} " + "shares hit a high " * rng.randrange(1, 14) + str(i) for i, c in enumerate("abcdefghijklmnop")]
    values += values[:50] + [None, "", "one", ", ,"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = sorted(map(tuple, repeated_phrases(df, least).collect()))
    assert got == counted(values, least)
    assert max(n for _, n, _ in got) > 8


def test_no_headlines(spark):
    assert repeated_phrases(spark.createDataFrame([], "value string")).count() == 0
