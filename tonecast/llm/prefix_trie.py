"""The prefix trie of a table of conversations, from their sorted order.

Conversations that start with the same turns share a prompt prefix, which a
server can compute once and keep. The trie has one node for every distinct
sequence of first turns; its statistics tell which prefixes are worth keeping.

Distinct conversations are sorted by their turns, so those that share a prefix
stand next to each other, and the number of turns shared with the neighbour
(LCP) describes the whole trie. In a stretch of the sorted list, a sparse table
answers range-minimum queries over the LCPs, and each prefix finds the first
and the last conversation that share it by two independent binary searches.
Everything else about a node is a sum or minimum over that interval.

The list is range-partitioned and worked through in stretches of bounded size.
A node whose interval reaches the end of its stretch comes out once per
stretch; since all its values are sums, minima or maxima, the parts are merged
by one aggregation. There are at most as many of them as the stretches' first
and last conversations have turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonecast.llm.tables import broadcast_if_small
from tonecast.session import stored

# Bytes of a turn's digest in a sequence.
_DIGEST = 16
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
# ``open``: the key of a node that other stretches may hold too, else null;
# ``above``: the same of its parent, whose smallest conversation is then unknown.
_NODES = "conv_id long, depth long, parent_conv_id long, {}, sequence string, open string, above string".format(
    ", ".join(f"{c} long" for c in _SUMS)
)


def conversation_sequences(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conv_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """``conv_id, turns, words, sequence``: one row per conversation.

    ``turns`` joins a 16-byte digest of each turn's role and text, ``words`` are
    the turns' word counts and ``sequence`` names the whole conversation, the
    same for equal ones. Conversations of ``conversations`` (``conv_id``) without
    any turn are included. Null role or text counts as empty. Turns are in
    ascending order, null first; equal ones are put in the order of their
    digests. Rows without ``conv_id`` are ignored.
    """
    role, text = (F.coalesce(turns[c].cast("string"), F.lit("")) for c in (role_col, text_col))
    # The role's length keeps it apart from the text.
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256).substr(1, 2 * _DIGEST)
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    rows = turns.select(
        turns[conv_col].cast("long").alias("conv_id"),
        F.struct(turns[order_col].alias("at"), digest.alias("digest"), words.alias("words")).alias("turn"),
    )
    if conversations is not None:
        alone = conversations.select(conversations[conv_col].cast("long").alias("conv_id"))
        rows = rows.unionByName(alone, allowMissingColumns=True)
    held = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turn"))
    joined = F.unhex(F.array_join("turn.digest", ""))
    return held.select("conv_id", joined.alias("turns"), F.col("turn.words").alias("words"), F.sha2(joined, 256).alias("sequence"))


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """One row per node of the trie of ``conversation_sequences``.

    ``conv_id`` (the smallest conversation that starts with the node's turns)
    and ``depth`` (their number) name the node, ``parent_conv_id`` and ``depth -
    1`` its parent; the textless root has no parent. ``n_convs`` conversations
    start with these turns; ``n_children`` nodes follow; ``n_leaves`` nodes of
    the subtree, the node included, have no child. ``saved_tokens`` sums over
    the subtree the words of each node's last turn, once for every conversation
    but the first. ``sequence`` is that of the conversations that end here, null
    if none does. No conversations give no nodes.
    """
    spark = sequences.sparkSession
    distinct = sequences.groupBy("turns").agg(
        F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first"), F.any_value("words").alias("words"), F.any_value("sequence").alias("sequence")
    )
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(distinct.repartitionByRange(parts, "turns").withColumn("part", F.spark_partition_id()), "sequences")
    # Each part also gets its neighbours: the last sequence before and the first after it.
    ends = ranged.groupBy("part").agg(F.min("turns").alias("low"), F.max("turns").alias("high"))
    order = Window.orderBy("part")
    beside = ends.select("part", F.lag("high").over(order).alias("before"), F.lead("low").over(order).alias("after"))
    beside = beside.select("part", F.explode(F.array("before", "after")).alias("turns"), F.lit(0).alias("n"), F.lit(0).alias("first"))
    rows = ranged.unionByName(beside.where("turns IS NOT NULL"), allowMissingColumns=True)
    nodes = stored(
        rows.repartition(parts, "part").sortWithinPartitions("part", "turns").mapInPandas(_nodes_of_parts, _NODES), "trie_nodes"
    )
    merged = nodes.where("open IS NOT NULL").groupBy("open").agg(
        *(F.min(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id")),
        *(F.sum(c).alias(c) for c in _SUMS),
        *(F.max(c).alias(c) for c in ("sequence", "above")),
    )
    merged = stored(merged, "open_nodes")
    parents = broadcast_if_small(merged.select(F.col("open").alias("above"), F.col("conv_id").alias("_parent")))
    return (
        nodes.where("open IS NULL")
        .unionByName(merged)
        .join(parents, "above", "left")
        .select("conv_id", "depth", F.coalesce("_parent", "parent_conv_id").alias("parent_conv_id"), *_SUMS, "sequence")
    )


def ended_conversations(sequences: DataFrame) -> DataFrame:
    """``sequence, ends_sha256``: the SHA-256 of the comma-joined identifiers, in
    ascending order, of all conversations with that sequence.

    A conversation that no other equals is hashed by itself. The identifiers of
    equal ones are streamed through the hash, so that none are gathered.
    """
    copies = sequences.groupBy("sequence").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"))
    alone = copies.where("n = 1").select("sequence", F.sha2(F.col("conv_id").cast("string"), 256).alias("ends_sha256"))
    shared = sequences.join(copies.where("n > 1").select("sequence"), "sequence", "left_semi").select("sequence", "conv_id")
    parts = int(sequences.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_name, state = None, None
        for batch in batches:
            done = []
            for name, ids in batch.groupby("sequence", sort=False)["conv_id"]:
                joined = ",".join(map(str, ids.tolist())).encode()
                if name == open_name:
                    state.update(b"," + joined)
                else:
                    if state:
                        done.append((open_name, state.hexdigest()))
                    open_name, state = name, hashlib.sha256(joined)
            yield pd.DataFrame(done, columns=["sequence", "ends_sha256"])
        if state:
            yield pd.DataFrame([(open_name, state.hexdigest())], columns=["sequence", "ends_sha256"])

    streamed = shared.repartition(parts, "sequence").sortWithinPartitions("sequence", "conv_id")
    return alone.unionByName(streamed.mapInPandas(hashed, "sequence string, ends_sha256 string"))


# ---- one stretch of the sorted list ---------------------------------------


def _nodes_of_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes of sorted sequences; rows with ``n`` 0 are neighbours of a part."""
    before, held = None, None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        for _, rows in held.groupby("part", sort=True):
            last = rows["part"].iloc[0] == held["part"].iloc[-1]
            # The last sequence waits until its successor is known.
            ready = rows.iloc[:-1] if last else rows
            if len(ready):
                yield _stretch(ready, before, rows["turns"].iloc[-1] if last else None)
                before = ready["turns"].iloc[-1] if last else None
        held = held.iloc[-1:]
    if held is not None:
        yield _stretch(held, before, None)


def _stretch(rows: pd.DataFrame, before: bytes | None, after: bytes | None) -> pd.DataFrame:
    """Nodes of consecutive sequences between the sequences ``before`` and ``after``."""
    own = rows["n"].to_numpy() > 0
    if not own.any():
        return pd.DataFrame(columns=[c.split()[0] for c in _NODES.split(", ")])
    first, last = np.flatnonzero(own)[[0, -1]]
    if first:
        before = rows["turns"].iloc[first - 1]
    if last + 1 < len(rows):
        after = rows["turns"].iloc[last + 1]
    rows = rows.iloc[first : last + 1]
    return trie_nodes(
        rows["turns"].tolist(), rows["words"].tolist(), rows["n"].to_numpy(), rows["first"].to_numpy(),
        rows["sequence"].to_numpy(), before, after,
    )


def shared_turns(a: bytes | None, b: bytes | None) -> int:
    """How many first turns two sequences share; -1 if there is no second one."""
    if a is None or b is None:
        return -1
    x, y = (np.frombuffer(s, f"V{_DIGEST}")[: min(len(a), len(b)) // _DIGEST] for s in (a, b))
    differ = np.flatnonzero(x != y)
    return int(differ[0]) if len(differ) else len(x)


class RangeMinimum:
    """Minima of any range of ``values`` from a sparse table: level ``k`` holds
    the minimum of every ``2 ** k`` neighbours."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while (width := 1 << len(self.levels)) <= len(values):
            below = self.levels[-1]
            self.levels.append(np.minimum(below[: len(values) - width + 1], below[width // 2 :]))

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Minimum of ``values[left:right + 1]``, for arrays of bounds."""
        level = np.frexp((right - left + 1).astype(float))[1] - 1
        out = np.empty(len(left), self.levels[0].dtype)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.levels[k][left[at]], self.levels[k][right[at] - (1 << k) + 1])
        return out

    def leftmost(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest ``l`` with ``values[l + 1:at + 1]`` all at ``least`` or more."""
        low = at.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            start = low - (1 << k) + 1
            low = np.where((start >= 1) & (self.levels[k][np.maximum(start, 0)] >= least), start - 1, low)
        return low

    def rightmost(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The largest ``r`` with ``values[at + 1:r + 1]`` all at ``least`` or more."""
        high = at.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            level = self.levels[k]
            fits = high + 1 < len(level)
            high = np.where(fits & (level[np.where(fits, high + 1, 0)] >= least), high + (1 << k), high)
        return high


def _running(values: np.ndarray) -> np.ndarray:
    return np.r_[0, np.cumsum(values)]


def trie_nodes(
    turns: list[bytes], words: list[np.ndarray], n: np.ndarray, conv: np.ndarray, names: np.ndarray, before: bytes | None, after: bytes | None
) -> pd.DataFrame:
    """The nodes that sorted, distinct sequences belong to, as far as they show them."""
    size = len(turns)
    lengths = np.array([len(t) // _DIGEST for t in turns])
    lcp = np.array([shared_turns(before, turns[0]), *map(shared_turns, turns, turns[1:])])
    next_lcp = np.r_[lcp[1:], shared_turns(turns[-1], after)]
    table, smallest = RangeMinimum(lcp), RangeMinimum(conv)

    # Every prefix that a sequence is the first here to have, and the one above it.
    start = np.r_[0, lcp[1:] + 1]
    nodes = lengths - start + 1
    offset = _running(nodes)
    at = np.repeat(np.arange(size), nodes)
    depth = np.arange(len(at)) - np.repeat(offset[:-1] - start, nodes)
    left, right = table.leftmost(at, depth), table.rightmost(at, depth)
    above = table.leftmost(at, depth - 1)
    parent = offset[above] + depth - 1 - start[above]

    new = depth > lcp[at]  # no stretch before has the node
    children = np.bincount(parent[new & (depth > 0)], minlength=len(at))
    leaves = _running(next_lcp < lengths)
    counts = _running(n)
    # Words up to each turn, one entry per sequence and depth, the root included.
    flat = np.concatenate([np.r_[0, np.asarray(w, np.int64)] for w in words])
    base = _running(lengths + 1)
    upto = _running(flat)
    whole = upto[base[1:]] - upto[base[:-1]]
    members = counts[right + 1] - counts[left]
    # All members' words from this turn on, less one time those of each node of the subtree.
    spent = _running(n * whole)
    head = upto[base[at] + depth] - upto[base[at]]
    fresh = upto[base[1:]] - upto[base[:-1] + lcp + 1]
    once = _running(fresh)
    own = upto[base[at + 1]] - upto[base[at] + np.maximum(depth, lcp[at] + 1)]
    saved = spent[right + 1] - spent[left] - members * head - (once[right + 1] - once[at + 1] + own)

    first = smallest.of(left, right)
    keys = np.full(len(at), None, object)
    early, late = (left == 0) & (depth <= lcp[0]), (right == size - 1) & (depth <= next_lcp[-1])
    for index, edge in ((0, early), (size - 1, late)):
        # These are all prefixes of one sequence, hashed turn by turn.
        digest, done = hashlib.sha256(), 0
        for i in np.flatnonzero(edge)[np.argsort(depth[edge], kind="stable")]:
            digest.update(turns[index][done * _DIGEST : depth[i] * _DIGEST])
            done = depth[i]
            keys[i] = f"{done}:{digest.hexdigest()}"
    top = depth == 0
    return pd.DataFrame(
        {
            "conv_id": first,
            "depth": depth,
            "parent_conv_id": pd.Series(first[parent], dtype="Int64").mask(top),
            "n_convs": members,
            "n_children": children,
            "n_leaves": leaves[right + 1] - leaves[left],
            "saved_tokens": saved,
            "sequence": np.where(depth == lengths[at], names[at], None),
            "open": keys,
            "above": np.where(top, None, keys[parent]),
        }
    )

