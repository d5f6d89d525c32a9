"""Groups of reworded titles against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tonecast.operators.components import connected_components
from tonecast.operators.stories import alike_sets, reworded_stories


def words_of(title):
    return frozenset(w.lower().removesuffix("'s") for w in title.replace("-", " ").split())


def grouped(listed):
    titles = sorted({v for _, v in listed})
    group = {t: t for t in titles}
    for i, a in enumerate(titles):
        for b in titles[:i]:
            x, y = words_of(a), words_of(b)
            if x and y and 5 * len(x & y) >= 4 * len(x | y):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {t: new if g == old else g for t, g in group.items()}
    members, polls = defaultdict(set), defaultdict(set)
    for poll, title in listed:
        members[group[title]].add(title)
        polls[group[title]].add(poll)
    return sorted((t, min(members[g]), len(members[g]), len(polls[g])) for t, g in group.items())


def made_up(seed, n):
    rng = random.Random(seed)
    stories = [[rng.choice("abcdefghijklmnopqrst") + rng.choice("xyz") for _ in range(rng.randrange(1, 16))] for _ in range(12)]
    out = []
    for i in range(n):
        words = list(rng.choice(stories))
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = rng.choice("uvw") + rng.choice("xyz")
        rng.shuffle(words)
        out.append((i // 3, " ".join(w.upper() if rng.random() < 0.1 else w for w in words)))
    return out + [(1, "-"), (2, " "), (2, "-"), (3, "Acme's rise"), (4, "rise ACME")]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_a_comparison_of_all_pairs(spark, seed):
    listed = made_up(seed, 400)
    got = reworded_stories(spark.createDataFrame(listed, "poll_id long, value string"))
    assert sorted(map(tuple, got.collect())) == grouped(listed)


def test_chunks_of_a_common_key_connect_the_same_sets(spark):
    sets = [(i, [*"abcdefgh", f"x{i % 40}", f"y{i // 40}"]) for i in range(200)]
    df = spark.createDataFrame(sets, "id long, words array<string>")
    whole, dealt = (set(map(tuple, connected_components(alike_sets(df, chunk)).collect())) for chunk in (2_000, 7))
    assert whole == dealt and len(whole) == 200


def test_no_titles(spark):
    assert reworded_stories(spark.createDataFrame([], "poll_id long, value string")).count() == 0


def test_components_of_chains_and_hubs(spark):
    rng = random.Random(6)
    ids = rng.sample(range(1000), 300)
    links = list(zip(ids[:40], ids[1:40], strict=False)) + [(ids[50], i) for i in ids[51:250]] + [(5000, 5000), (None, 3)]
    rng.shuffle(links)
    got = connected_components(spark.createDataFrame(links, "a long, b long")).groupBy("component").agg(F.count("node").alias("n")).collect()
    assert {r["component"]: r["n"] for r in got} == {min(ids[:40]): 40, min(ids[50:250]): 200}
