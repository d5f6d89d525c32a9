"""Word sequences of any length that recur across headlines.

Counting every sequence of every headline would take the square of its length.
A sequence can only be frequent if all its parts are, so the lengths are counted
in doubling ranges: the next range is entered only where a sequence of the last
length begins that is frequent itself. Most headlines are done after the first
range; a few long ones go on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonecast.operators.terms import raw_words
from tonecast.session import stored

# Lengths counted in the first range.
_FIRST = 8


class _Phrases:
    """The sequences of a list of words, each named by a 128-bit digest."""

    def __init__(self, words: list[str]):
        encoded = [w.encode("utf-8", "surrogatepass") for w in words]
        self.text = b" ".join(encoded)
        self.ends = [-1]
        for word in encoded:
            self.ends.append(self.ends[-1] + len(word) + 1)

    def key(self, start: int, length: int) -> bytes:
        return hashlib.blake2b(self.text[self.ends[start] + 1 : self.ends[start + length]], digest_size=16).digest()


def _in_range(low: int, high: int):
    """Each sequence of ``low`` to ``high`` words once per headline, if sequences of
    ``low - 1`` words that can be frequent begin and end it."""

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for headline, words, starts in zip(batch["id"], batch["words"], batch["starts"], strict=True):
                phrases, seen, count = _Phrases(words), set(), len(words)
                open_at = None if starts is None else set(starts.tolist())
                for start in range(count) if open_at is None else sorted(open_at):
                    for length in range(low, min(high, count - start) + 1):
                        if open_at is not None and start + length - low + 1 not in open_at:
                            break
                        key = phrases.key(start, length)
                        if key not in seen:
                            seen.add(key)
                            rows.append((key, length, headline, start))
            yield pd.DataFrame(rows, columns=["key", "n_words", "id", "start"])

    return listed


def _of_length(length: int):
    """Every position of a sequence of ``length`` words that more words follow or precede."""

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for headline, words in zip(batch["id"], batch["words"], strict=True):
                phrases = _Phrases(words)
                rows += [(phrases.key(start, length), headline, start) for start in range(len(words) - length + 1)]
            yield pd.DataFrame(rows, columns=["key", "id", "start"])

    return listed


def _described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The text of each sequence, and the two that are one word shorter."""
    for batch in batches:
        rows = []
        for key, length, n, start, words in zip(*(batch[c] for c in ("key", "n_words", "n", "start", "words")), strict=True):
            phrases = _Phrases(words[start : start + length])
            rows.append((key, " ".join(words[start : start + length]), length, n, [phrases.key(0, length - 1), phrases.key(1, length - 1)]))
        yield pd.DataFrame(rows, columns=["key", "phrase", "n_words", "n", "parts"])


def repeated_phrases(df: DataFrame, least: int = 10, col: str = "value") -> DataFrame:
    """``phrase, n_words, n``: sequences of two or more words in at least ``least`` headlines.

    Headlines are distinct non-null values; each counts once however often it
    holds a phrase. Words are lower-cased and lose a final ``'s``. A phrase is left
    out when a longer one that contains it is in just as many headlines.
    """
    words = F.transform(raw_words("value"), F.lower)
    texts = df.select(F.col(col).alias("value")).distinct().select(F.sha2("value", 256).alias("id"), words.alias("words"))
    texts = stored(texts.where(F.size("words") > 1), "headline_words")
    low, high, found = 2, _FIRST, []
    entered = texts.withColumn("starts", F.lit(None).cast("array<int>"))
    while True:
        listed = entered.mapInPandas(_in_range(low, high), "key binary, n_words int, id string, start int")
        counted = listed.groupBy("key", "n_words").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "start")).alias("at"))
        found.append(stored(counted.where(F.col("n") >= least).select("key", "n_words", "n", "at.*"), "phrases"))
        longest = found[-1].where(F.col("n_words") == high).select("key")
        if longest.isEmpty():
            break
        at = texts.where(F.size("words") > high).mapInPandas(_of_length(high), "key binary, id string, start int")
        starts = at.join(longest, "key", "left_semi").groupBy("id").agg(F.collect_list("start").alias("starts"))
        entered = texts.join(starts, "id")
        low, high = high + 1, 2 * high
    frequent = reduce(DataFrame.unionByName, found).join(texts, "id")
    kind = "key binary, phrase string, n_words int, n long, parts array<binary>"
    phrases = stored(frequent.mapInPandas(_described, kind), "repeated_phrases")
    # If any longer phrase is as frequent, so is one that is longer by one word.
    longer = phrases.select(F.explode("parts").alias("key"), "n")
    return phrases.join(longer, ["key", "n"], "left_anti").select("phrase", "n_words", "n")
