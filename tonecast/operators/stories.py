"""Groups of titles that tell one story in slightly different words.

Two titles are alike when they share at least four fifths of all their different
words. To find every such pair without comparing all titles, the words of a title
are put in order from rare to common. Alike titles must then share three words
among their first few, so only titles with three such words in common are
compared, and each group of them reports no more links than it takes to connect it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonecast.operators.components import connected_components
from tonecast.operators.terms import raw_words
from tonecast.session import stored

# Alike: shared words over all different words of both, as a fraction.
_SHARED, _OF_ALL = 4, 5
_COMMON = 3
# Titles of smaller sets are alike only if their words are equal.
_LEAST_WORDS = 4


def alike(a: frozenset, b: frozenset) -> bool:
    shared = len(a & b)
    return _OF_ALL * shared >= _SHARED * (len(a) + len(b) - shared)


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every three of the first words of each set, which are in order of rarity."""
    for batch in batches:
        rows = []
        for number, words in zip(batch["id"], batch["words"], strict=True):
            first = words[: len(words) // _OF_ALL + _COMMON]
            rows += [(" ".join(sorted(key)), number, words) for key in combinations(first, _COMMON)]
        yield pd.DataFrame(rows, columns=["key", "id", "words"])


class _Group:
    """Sets with one key: the parts that are connected so far."""

    def __init__(self):
        self.parts: list[list[tuple[int, int, frozenset]]] = []

    def add(self, number: int, side: int, words: frozenset) -> list[tuple[int, int]]:
        """Links from a new set to one member of each part that it is alike to.

        Sets of side 1 and 2 are compared with the other side only.
        """
        links, joined, apart = [], [(number, side, words)], []
        for part in self.parts:
            near = next((n for n, s, w in part if (side == 0 or s != side) and alike(words, w)), None)
            if near is None:
                apart.append(part)
            else:
                links.append((number, near))
                joined += part
        self.parts = [*apart, joined]
        return links


def _links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current, group = None, _Group()
    for batch in batches:
        found = []
        for key, i, j, side, number, words in zip(*(batch[c] for c in ("key", "i", "j", "side", "id", "words")), strict=True):
            if (key, i, j) != current:
                current, group = (key, i, j), _Group()
            found += group.add(number, side, frozenset(words))
        yield pd.DataFrame(found, columns=["a", "b"])


def alike_sets(sets: DataFrame, chunk: int = 2_000) -> DataFrame:
    """``a, b``: links that connect all alike ``sets`` (``id`` long, distinct ``words``).

    Keys with more than ``chunk`` sets are dealt out in pairs of chunks, so no task
    holds all sets of a common key.
    """
    words = sets.where(F.size("words") >= _LEAST_WORDS).select("id", F.explode("words").alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    ordered = words.join(counts, "word").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "word")))["word"].alias("words"))
    keyed = stored(ordered.mapInPandas(_signatures, "key string, id long, words array<string>"), "title_keys")
    sizes = keyed.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / chunk).cast("int").alias("chunks"))
    mine = F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int")
    met = F.transform(
        F.sequence(F.lit(0), F.col("chunks") - 1),
        lambda other: F.struct(
            F.least(mine, other).alias("i"), F.greatest(mine, other).alias("j"), F.when(mine == other, 0).when(mine < other, 1).otherwise(2).alias("side")
        ),
    )
    dealt = keyed.join(sizes, "key").select("key", "id", "words", F.inline(met))
    parts = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = ("key", "i", "j")
    return dealt.repartition(parts, *place).sortWithinPartitions(*place).mapInPandas(_links, "a long, b long")


def reworded_stories(listed: DataFrame) -> DataFrame:
    """``value, story, n_titles, n_polls`` of titles ``listed`` by polls (``poll_id, value``).

    Titles that are alike, directly or over others, form a story, named by its
    smallest title. Words are lower-cased and lose a final ``'s``; each counts once.
    A title without words is like no other. ``n_polls`` are the polls that list at
    least one title of the story.
    """
    words = F.array_sort(F.array_distinct(F.transform(raw_words("value"), F.lower)))
    titles = stored(listed.select("value").distinct().select("value", words.alias("words")), "titles")
    sets = titles.where(F.size("words") > 0).select("words").distinct()
    sets = stored(sets.withColumn("id", F.monotonically_increasing_id()), "title_words")
    groups = connected_components(alike_sets(sets))
    of_set = sets.join(groups, sets["id"] == groups["node"], "left").select("words", F.coalesce("component", "id").alias("group"))
    grouped = titles.join(of_set, "words", "left").select("value", "group")
    # Titles without words are named by themselves.
    key = F.coalesce(F.col("group").cast("string"), F.concat(F.lit("="), "value")).alias("group")
    grouped = stored(grouped.select("value", key), "title_groups")
    polls = listed.join(grouped, "value").select("group", "poll_id").distinct().groupBy("group").agg(F.count(F.lit(1)).alias("n_polls"))
    stories = grouped.groupBy("group").agg(F.min("value").alias("story"), F.count(F.lit(1)).alias("n_titles")).join(polls, "group")
    return grouped.join(stories, "group").select("value", "story", "n_titles", "n_polls")
