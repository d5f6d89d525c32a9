"""The prefix trie against one built turn by turn in plain dictionaries."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tonecast.llm.prefix_trie import conversation_sequences, prefix_trie
from tonecast.llm.queries import shared_prefixes

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def built(conversations: dict[int, list[tuple[str, str]]]):
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node, of in members.items():
        if node:
            children[node[:-1]] += 1
    for node, of in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(of) - 1) * len(node[-1][1].encode().split()) if node else 0
    return sorted(
        (
            of[0], len(node), members[node[:-1]][0] if node else -1, len(of), children[node], leaves[node], saved[node],
            hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest(),
        )
        for node, of in members.items()
    )


def found(df):
    return sorted(tuple(-1 if r[c] is None else r[c] for c in COLUMNS) for r in df.collect())


def as_rows(conversations):
    return [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("seed,batch", [(0, 10_000), (1, 7), (2, 1)])
def test_equals_a_trie_built_turn_by_turn(spark, seed, batch):
    # Made-up chats over a small alphabet, so that prefixes and whole chats recur.
    rng = random.Random(seed)
    turn = lambda: (rng.choice(("user", "bot")), " ".join(["a"] * rng.choice((0, 1, 1, 3))))
    chats = {rng.randrange(1 << 60): [turn() for _ in range(rng.randrange(7))] for _ in range(300)}
    deep = [("user", str(i)) for i in range(200)]
    chats |= {i: deep[: 200 - i % 3] for i in range(40)} | {100 + i: [] for i in range(5)}
    df = spark.createDataFrame(as_rows(chats), "conv_id long, turn int, role string, text string")
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        assert found(shared_prefixes(df, ids)) == built(chats)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_odd_rows(spark):
    rows = [
        (1, None, "user", "Hi"), (1, 0, None, None), (1, 0, None, None), (2, 5, "user", "Hi"), (2, 6, "", ""),
        (3, 0, "use", "rHi"), (None, 0, "user", "Hi"), (4, 0, "user", "Ünï  x\ty"),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "'own' AS at", "1 AS n", "'own' AS sequence")
    chats = {1: [("user", "Hi"), ("", ""), ("", "")], 2: [("user", "Hi"), ("", "")], 3: [("use", "rHi")], 4: [("user", "Ünï  x\ty")]}
    assert found(shared_prefixes(df)) == built(chats)
    assert shared_prefixes(df.where("false")).count() == 0
    only = spark.createDataFrame([(7,), (8,)], "conv_id long")
    assert found(shared_prefixes(df.where("false"), only)) == built({7: [], 8: []})


def test_nodes_name_the_conversations_that_end_there(spark):
    rows = [(1, 0, "user", "a"), (2, 0, "user", "a"), (2, 1, "bot", "b")]
    sequences = conversation_sequences(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    ends = {r["sequence"]: r["conv_id"] for r in sequences.collect()}
    assert [(r["depth"], ends.get(r["sequence"])) for r in prefix_trie(sequences).orderBy("depth").collect()] == [(0, None), (1, 1), (2, 2)]
