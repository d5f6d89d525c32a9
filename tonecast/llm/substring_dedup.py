"""Removal of passages that repeat earlier text, found with suffix automata.

A window of ``length`` words that occurs anywhere earlier is a repeat, and all
words it covers go. Comparing every document with every other would take
quadratic time, so the text is first cut into stretches that can be matched on
their own: each window is assigned to its smallest word group by hash (its
anchor), and neighbouring windows with one anchor form a stretch. Equal windows
have equal anchors, so a window can only recur in a stretch with its anchor.

Stretches with one anchor meet in one task. Equal ones collapse at once. Where
different ones remain, the earlier are the reference: they are built into a
suffix automaton, and each later stretch is streamed through it. The length of
the longest match that ends at each word (the matching statistics) tells which
windows have occurred; what is new joins the reference. An automaton serves one
shard of anchors and is dropped when it has reached its size limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonecast.llm.tables import broadcast_if_small
from tonecast.session import stored

# Words in an anchor.
_ANCHOR = 6
# An odd base of the rolling hash and its inverse modulo 2 ** 64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# Words in one automaton before the next anchor starts a new one.
_SHARD = 100_000
_MARKS = "doc long, twin long, start int, windows int, anchor long, content long, settled boolean"


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word; words are split at ASCII white space."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class _Rolling:
    """Hashes of any run of words in constant time, for texts up to a length."""

    def __init__(self, longest: int):
        self.up = np.full(longest + 1, _BASE, np.uint64)
        self.down = np.full(longest + 1, _INVERSE, np.uint64)
        self.up[0] = self.down[0] = 1
        self.up, self.down = np.cumprod(self.up), np.cumprod(self.down)

    def sums(self, words: np.ndarray) -> np.ndarray:
        return np.r_[np.uint64(0), np.cumsum(words * self.up[: len(words)])]

    def of(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((sums[end] - sums[start]) * self.down[start])


def stretches(words: np.ndarray, rolling: _Rolling, length: int) -> tuple[np.ndarray, ...]:
    """``start, windows, anchor, content`` of each stretch of a text.

    ``windows`` windows begin at ``start`` and the words after it; ``anchor``
    and ``content`` are hashes of the word group they share and of all words.
    """
    size = min(_ANCHOR, length)
    sums = rolling.sums(words)
    begin = np.arange(len(words) - size + 1)
    groups = rolling.of(sums, begin, begin + size)
    lowest = np.lib.stride_tricks.sliding_window_view(groups, length - size + 1).argmin(axis=1)
    lowest += np.arange(len(lowest))
    start = np.flatnonzero(np.r_[True, lowest[1:] != lowest[:-1]])
    windows = np.diff(np.r_[start, len(lowest)])
    return start, windows, groups[lowest[start]], rolling.of(sums, start, start + windows + length - 1)


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, doc, twin, text``: in ``doc`` a null identifier comes first;
    ``twin`` tells rows with one identifier apart."""
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    doc = F.coalesce(docs[id_col].cast("long"), F.lit(-(1 << 63)).cast("long"))
    return docs.select(docs[id_col].alias("doc_id"), doc.alias("doc"), F.xxhash64(text).alias("twin"), text.alias("text"))


def _marks(length: int):
    """Stretches of each batch of documents. Where a batch repeats a stretch, all
    but the first are settled; they form longer spans and meet no others."""

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.drop_duplicates(["doc", "twin"]).sort_values(["doc", "twin"])
            hashed = [word_hashes(t) for t in batch["text"]]
            rolling = _Rolling(max(map(len, hashed), default=0))
            long = [i for i, words in enumerate(hashed) if len(words) >= length]
            if not long:
                continue
            found = [stretches(hashed[i], rolling, length) for i in long]
            start, windows, anchor, content = (np.concatenate(column) for column in zip(*found, strict=True))
            row = np.repeat(long, [len(f[0]) for f in found])
            settled = np.ones(len(row), bool)
            settled[np.unique(content, return_index=True)[1]] = False
            # Neighbouring settled stretches of a document are joined.
            head = ~(settled & np.r_[False, settled[:-1] & (row[1:] == row[:-1])])
            windows = np.add.reduceat(windows, np.flatnonzero(head))
            row, start, anchor, content, settled = (x[head] for x in (row, start, anchor, content, settled))
            twin = batch["twin"].to_numpy()[row]
            # A key of its own keeps a settled span from filling a task.
            alone = _mixed(twin.view(np.uint64) + start.astype(np.uint64))
            yield pd.DataFrame(
                {
                    "doc": batch["doc"].to_numpy()[row],
                    "twin": twin,
                    "start": start.astype(np.int32),
                    "windows": windows.astype(np.int32),
                    "anchor": np.where(settled, alone, anchor).view(np.int64),
                    "content": content.view(np.int64),
                    "settled": settled,
                }
            )

    return mark


class SuffixAutomaton:
    """All runs of words of the texts added so far."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.last, self.words = 0, 0

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _extend(self, word: int) -> None:
        following, link, length = self.next, self.link, self.length
        at, new = self.last, self._state(length[self.last] + 1, 0, {})
        while at >= 0 and word not in following[at]:
            following[at][word] = new
            at = link[at]
        if at >= 0:
            old = following[at][word]
            if length[old] == length[at] + 1:
                link[new] = old
            else:
                copy = self._state(length[at] + 1, link[old], following[old].copy())
                link[old] = link[new] = copy
                while at >= 0 and following[at].get(word) == old:
                    following[at][word] = copy
                    at = link[at]
        self.last = new

    def add(self, text: list[int]) -> None:
        """Add a text, set apart from the one before by a word that occurs nowhere."""
        self.words += len(text) + 1
        self._extend(-self.words)
        for word in text:
            self._extend(word)

    def matches(self, text: list[int]) -> list[int]:
        """For each word of ``text``, the longest run ending there that was added before."""
        following, link, length = self.next, self.link, self.length
        at = size = 0
        out = []
        for word in text:
            while at and word not in following[at]:
                at = link[at]
                size = length[at]
            if word in following[at]:
                at = following[at][word]
                size += 1
            out.append(size)
        return out


def _repeats(length: int):
    """Windows of sorted stretches that an earlier stretch with their anchor holds."""

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton, current, held, before = SuffixAutomaton(), None, None, None
        for batch in batches:
            found = []
            for row in zip(*(batch[c].tolist() for c in ("anchor", "doc", "twin", "start", "words")), strict=True):
                if row[:4] == before:
                    continue  # a repeated row
                before = row[:4]
                anchor, doc, twin, start, words = row
                words = np.frombuffer(words, np.uint64).tolist()
                if anchor != current:
                    # The last stretch of an anchor has nothing after it to be matched.
                    current, held = anchor, words
                    if automaton.words > _SHARD:
                        automaton = SuffixAutomaton()
                    continue
                if held:
                    automaton.add(held)
                sizes = automaton.matches(words)
                again = [start + i - length + 1 for i, size in enumerate(sizes) if size >= length]
                found += [(doc, twin, i, 1) for i in again]
                held = words if len(again) < len(words) - length + 1 else None
            yield pd.DataFrame(found, columns=["doc", "twin", "start", "windows"])

    return match


def _wanted_words(length: int):
    """The words of the stretches in ``wanted``, four numbers each: start, windows,
    anchor, crowded. Those of crowded anchors are cut into single windows, which
    are their own anchors."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, twin, text, wanted in zip(batch["doc"], batch["twin"], batch["text"], batch["wanted"], strict=True):
                words = word_hashes(text)
                for start, windows, anchor, crowded in np.reshape(wanted, (-1, 4)).tolist():
                    if not crowded:
                        rows.append((anchor, doc, twin, start, words[start : start + windows + length - 1].tobytes()))
                        continue
                    for i in range(start, start + windows):
                        window = words[i : i + length].tobytes()
                        rows.append((xxhash.xxh3_64_intdigest(window) - (1 << 63), doc, twin, i, window))
            yield pd.DataFrame(rows, columns=["anchor", "doc", "twin", "start", "words"])

    return cut


def repeated_spans(docs: DataFrame, id_col: str, text_col: str, length: int, crowd: int = 20_000) -> DataFrame:
    """``doc, twin, start, windows``: runs of windows that occur earlier, stored."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = _keyed(docs, id_col, text_col)
    marks = texts.mapInPandas(_marks(length), _MARKS).repartition(parts, "anchor")
    alike = Window.partitionBy("anchor", "content").orderBy("doc", "twin", "start")
    ranked = marks.withColumns({"rank": F.rank().over(alike), "number": F.row_number().over(alike)})
    rivals = F.count_if(F.col("number") == 1).over(Window.partitionBy("anchor"))
    ranked = ranked.withColumn("rivals", rivals).where("settled OR rank > 1 OR (rivals > 1 AND number = 1)")
    ranked = stored(ranked.drop("content", "number"), "stretches")
    known = ranked.where("settled OR rank > 1").select("doc", "twin", "start", "windows")

    first = ranked.where("NOT settled AND rank = 1")
    asked = F.array(*(F.col(c).cast("long") for c in ("start", "windows", "anchor")), (F.col("rivals") > crowd).cast("long"))
    wanted = first.groupBy("doc", "twin").agg(F.flatten(F.collect_list(asked)).alias("wanted"))
    words = _with_lists(texts, wanted, "inner").mapInPandas(
        _wanted_words(length), "anchor long, doc long, twin long, start int, words binary"
    )
    sorted_words = words.repartition(parts, "anchor").sortWithinPartitions("anchor", "doc", "twin", "start")
    matched = sorted_words.mapInPandas(_repeats(length), "doc long, twin long, start int, windows int")
    return known.unionByName(matched)


def _with_lists(texts: DataFrame, lists: DataFrame, how: str) -> DataFrame:
    """``texts`` with the list of numbers that ``lists`` has for each; the lists are
    sent to every task if they are few and short, else both sides are shuffled."""
    lists = stored(lists, "lists")
    numbers = lists.agg(F.sum(F.size(lists.columns[-1]))).first()[0] or 0
    return texts.join(broadcast_if_small(lists) if numbers <= 10_000_000 else lists, ["doc", "twin"], how)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 20) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: every document without the words that
    lie in a window of ``length`` words which also starts earlier.

    Earlier means in a document with a smaller identifier or further up in the
    same one. ``kept`` joins the remaining words by single spaces. Words are split
    at ASCII white space and compared as they are. Null text has no words; a null
    identifier comes before all others. Rows that share an identifier are ordered
    by a hash of their texts; those that repeat the text too count as one document
    and get the same result. An empty table gives no rows; other columns are
    ignored.
    """
    spans = repeated_spans(docs, id_col, text_col, length)
    span = F.array(F.col("start").cast("long"), F.col("windows").cast("long"))
    lists = spans.groupBy("doc", "twin").agg(F.flatten(F.collect_list(span)).alias("spans"))

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def keep(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, of in zip(texts, spans, strict=True):
            words = text.encode("utf-8", "surrogatepass").split()
            left = words
            if of is not None:
                start, windows = np.reshape(of, (-1, 2)).T
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, start, 1)
                np.add.at(edges, start + windows + length - 1, -1)
                left = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
            rows.append((len(words), len(words) - len(left), b" ".join(left).decode("utf-8", "replace")))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    told = _with_lists(_keyed(docs, id_col, text_col), lists, "left")
    return told.select("doc_id", keep("text", "spans").alias("found")).select("doc_id", "found.*")
