"""Exact and near duplicates against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from tonecast.operators.components import connected_components
from tonecast.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tonecast.llm.simhash import close_forest, drop_near_duplicates, fingerprint, fingerprint_links, near_duplicates


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_groups_of_any_size(spark, keep):
    rnd = random.Random(1)
    rows = [(i, "hot" if rnd.random() < 0.4 else f"t{rnd.randrange(60)}") for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(13)
    groups = {}
    for i, t in rows:
        groups.setdefault(t, []).append(i)
    pick = {"smallest": min, "largest": max}[keep]
    want = sorted((i, pick(groups[t]), len(groups[t]), i == pick(groups[t])) for i, t in rows)
    got = exact_duplicates(df, keep=keep, fan_in=3)  # several rounds of merging
    assert sorted(tuple(r)[:4] for r in got.collect()) == want
    assert sorted(r.doc_id for r in drop_exact_duplicates(df, keep=keep).collect()) == sorted(map(pick, groups.values()))


def test_exact_odd_rows(odd_docs, no_docs):
    got = exact_duplicates(odd_docs, keep="largest").collect()
    assert len(got) == 10
    alpha = [r for r in got if r.group_size == 4]
    assert len(alpha) == 4 and {r.keep_id for r in alpha} == {2} and sum(r.kept for r in alpha) == 1
    assert {r.group_size for r in got if r.doc_id in (3, 4)} == {3}
    left = drop_exact_duplicates(odd_docs, keep="largest")
    assert left.columns == odd_docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [2, 4, 5, 6, 9]
    assert exact_duplicates(no_docs).count() == 0 and drop_exact_duplicates(no_docs).count() == 0


def _plain_fingerprint(text: str) -> int:
    words = [w.decode() for w in text.encode().lower().split()]
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " ", "One", "one TWO", "a b c", "É é a\x0bb\x1cc d e f", "the the the the the " * 50])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert fingerprint(text) == _plain_fingerprint(text)


def _components(prints: list[int], radius: int) -> list[int]:
    root = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


@pytest.mark.parametrize("chunk", [20, 16_384])
def test_links_join_all_close_fingerprints(spark, chunk):
    rnd = random.Random(2)
    prints = {0, 1, 3, (1 << 64) - 1}
    for _ in range(6):  # chains of neighbours around a few centres that share bands
        at = rnd.getrandbits(64)
        for _ in range(40):
            at ^= 1 << rnd.randrange(64)
            prints.add(at)
            at ^= (1 << rnd.randrange(64)) if rnd.random() < 0.3 else 0
    prints = sorted(prints)
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    links = fingerprint_links(spark.createDataFrame(signed, "rep long, fingerprint long"), 2, chunk)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert [found.get(i, i) for i in range(len(prints))] == _components(prints, 2)


def test_tiles_skip_no_close_pair():
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 1 << 12, 3000).astype(np.uint64)  # far more than one tile
    prints = prints[np.argsort(np.bitwise_count(prints), kind="stable")]
    root = close_forest(np.zeros(3000, int), np.zeros(3000, int), prints, 1)
    for a, b in rng.integers(0, 3000, (3000, 2)):
        if (int(prints[a]) ^ int(prints[b])).bit_count() <= 1:
            assert root[a] == root[b]


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 400)] + [(500, 500), (7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {n: c for n, c in got.items() if n < 500} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 400)}


def test_components_of_chains_in_any_order(spark):
    rnd = random.Random(4)
    links, want = [(1, 3), (3, 4), (4, 5), (5, 2)], dict.fromkeys(range(1, 6), 1)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == want
    for start in range(10, 1000, 10):
        chain = rnd.sample(range(start, start + 10), rnd.randint(2, 10))
        links += zip(chain, chain[1:], strict=False)
        want |= dict.fromkeys(chain, min(chain))
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == want


def test_near_odd_rows(odd_docs, no_docs):
    got = near_duplicates(odd_docs).collect()
    assert len(got) == 10
    assert {r.component_id for r in got if r.doc_id in (1, 2)} == {1}
    assert {(r.fingerprint, r.component_id) for r in got if r.doc_id in (3, 4, 6)} == {("0" * 16, 3)}
    left = drop_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns and sorted(r.doc_id or 0 for r in left.collect()) == [0, 0, 1, 3, 5, 9]
    assert near_duplicates(no_docs).count() == 0 and drop_near_duplicates(no_docs).count() == 0
