"""Best-fit packing of tokenised documents into fixed-length sequences.

Documents are tokenised in Spark tasks and cut into pieces that fit. How the
pieces share sequences depends only on how many there are of each length, so
the plan is made from that histogram, whose size is bounded by the sequence
length: a linear program over configurations (sets of lengths that fit
together) is solved by multiplicative weights, priced by a knapsack dynamic
program, and rounded; what is left goes to the best-fitting gaps. Pieces are
then numbered within their length, partition by partition, and each number
leads to its place in the plan.
"""

from __future__ import annotations

import functools
import string
import unicodedata
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tonecast.session import stored

# Distinct words whose token ids a worker remembers.
_REMEMBERED = 250_000
# Bytes of text whose words are told apart at once; longer texts stay whole.
_TOGETHER = 4 << 20
_END = b"\0\0\0\0"
# Capitals whose lower case depends on their place or is more than one letter.
_UNUSUAL = {"\u03a3", "\u0130"}


class WordTokenizer(dict):
    """Token ids of words, worked out on first use, as little-endian unsigned
    32-bit numbers.

    For tokenizers that lower-case, drop white space, never join characters
    across it and split letters from punctuation. Their special tokens are
    recognised in texts, as they are by default.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.whole = Tokenizer.from_file(path)
        self.letters = self.whole.model.tokenize
        self.ids = [i.to_bytes(4, "little") for i in range(self.whole.get_vocab_size())]
        # The printable stand-in of each byte, as the byte-level model spells it.
        spell = ByteLevel(add_prefix_space=False, use_regex=False)
        high = {c: spell.pre_tokenize_str(chr(c))[0][0] for c in range(0x80, 0x800)}
        self.bytes = {b: s for c, x in high.items() for b, s in zip(chr(c).encode(), x, strict=True)}

    def __missing__(self, word: str) -> bytes:
        """Letters of the common alphabets go straight to the model, in lower
        case and without the punctuation after them."""
        letters = word.rstrip(string.punctuation)
        if letters.isalpha() and (letters.isascii() or max(letters) < "\u0530" and _UNUSUAL.isdisjoint(letters)):
            lower = letters.lower()
            if lower != word:
                return self[lower] + self[word[len(letters) :]]
            if not word.isascii() and unicodedata.is_normalized("NFC", word):
                word = word.encode().decode("latin-1").translate(self.bytes)
            if word.isascii() or word != lower:
                return self._remember(lower, [t.id for t in self.letters(word)])
        return self._remember(word, self.whole.encode(word, add_special_tokens=False).ids)

    def _remember(self, word: str, ids: list[int]) -> bytes:
        """Frequent words are short and come early, so others are not kept."""
        found = b"".join([self.ids[i] for i in ids])
        if len(self) < _REMEMBERED and len(word) <= 32:
            self[word] = found
        return found

    def token_bytes(self, text: str) -> bytes:
        """Token ids of ``text``, then id 0."""
        return next(self.tokens_of(pa.array([text], pa.string())))

    def tokens_of(self, texts: pa.Array) -> Iterator[bytes]:
        """The same for each of ``texts``, null counting as empty. Every
        different word of a stretch of texts is looked up once."""
        texts = pc.fill_null(texts, "")
        stretch = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // _TOGETHER
        starts = np.flatnonzero(np.diff(stretch, prepend=-1)).tolist()
        for start, end in pairwise([*starts, len(texts)]):
            words = pc.ascii_split_whitespace(texts[start:end])
            ends = np.cumsum(pc.list_value_length(words).to_numpy())
            words = words.flatten().dictionary_encode()
            different = words.dictionary.to_numpy(zero_copy_only=False)
            ids = pa.array(map(self.__getitem__, different), pa.large_binary()).take(words.indices)
            del words, different
            _, at, data = ids.buffers()
            ends = np.frombuffer(at, np.int64)[ends].tolist()
            for first, last in pairwise([0, *ends]):
                yield data[first:last].to_pybytes() + _END


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def tokenised_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False
) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, row``, and ``ids`` if asked for."""
    schema = T.StructType().add("doc_id", docs.schema[id_col].dataType).add("piece", T.IntegerType())
    for name in ("start", "length", "ids_crc32"):
        schema = schema.add(name, T.LongType())
    if with_ids:
        schema = schema.add("ids", T.ArrayType(T.IntegerType()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_of = word_tokenizer(tokenizer).tokens_of
        for batch in batches:
            owner, rows, ids = [], [], []
            for i, tokens in enumerate(tokens_of(batch.column(1))):
                for piece, start in enumerate(range(0, len(tokens), 4 * capacity)):
                    part = tokens[start : start + 4 * capacity]
                    owner.append(i)
                    rows.append((piece, start // 4, len(part) // 4, zlib.crc32(part)))
                    if with_ids:
                        ids.append(np.frombuffer(part, "<i4"))
            numbers = np.array(rows, np.int64).reshape(-1, 4).T
            columns = [batch.column(0).take(pa.array(owner, pa.int64())), pa.array(numbers[0].astype(np.int32)), *map(pa.array, numbers[1:])]
            if with_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())
        # Workers outlive their tasks, several to an executor.
        pa.default_memory_pool().release_unused()

    texts = docs.select(docs[id_col].alias("doc_id"), docs[text_col].cast("string").alias("text"))
    return stored(texts.mapInArrow(cut, schema).withColumn("row", F.monotonically_increasing_id()), "pieces")


def _knapsack(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For every room up to ``capacity`` the best total price and the item to take first (-1: none)."""
    value, first = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    order = np.argsort(lengths)
    by_length, priced = lengths[order], prices[order]
    fits = np.searchsorted(by_length, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        value[room], first[room] = value[room - 1], -2
        if n := fits[room]:
            total = value[room - by_length[:n]] + priced[:n]
            best = int(total.argmax())
            if total[best] > value[room]:
                value[room], first[room] = total[best], order[best]
    return value, first


def configurations(counts: dict[int, int], capacity: int, rounds: int = 60, rate: float = 4.0) -> Counter:
    """Fractional solution of the configuration program: how often to use each
    set of lengths, so that every length is covered about as often as it occurs.

    Each round prices the lengths, cheaper the better they are covered so
    far, finds the dearest filling of every room at once, and adds for each
    length its best configuration if that is close to the best of all.
    """
    lengths = np.array(sorted((n for n in counts if n < capacity), reverse=True), np.int64)
    solution: Counter = Counter()
    if not len(lengths):
        return solution
    need = np.array([counts[n] for n in lengths.tolist()], float)
    covered = np.zeros(len(lengths))
    for done in range(1, rounds + 1):
        prices = lengths / capacity * np.exp(-rate * (covered - (done - 1) / rounds))
        value, first = _knapsack(lengths, prices, capacity)
        for seed in np.argsort(covered, kind="stable"):
            lag = done / rounds - covered[seed]
            if lag <= 0 or prices[seed] + value[capacity - lengths[seed]] < 0.9 * value[capacity]:
                continue
            taken, room = Counter([int(seed)]), int(capacity - lengths[seed])
            while room > 0 and first[room] != -1:
                if first[room] == -2:
                    room -= 1
                    continue
                taken[int(first[room])] += 1
                room -= int(lengths[first[room]])
            items, times = np.array(list(taken)), np.array(list(taken.values()))
            # No length may run ahead of the others by more than a round.
            step = float((((done + 1) / rounds - covered[items]).clip(0) * need[items] / times).min())
            step = min(step, lag * need[seed] / taken[int(seed)])
            if step > 0:
                covered[items] += step * times / need[items]
                solution[tuple(sorted(((int(lengths[i]), n) for i, n in taken.items()), reverse=True))] += step
    return solution


Plan = list[tuple[tuple[tuple[int, int], ...], int]]


def _rounded(counts: dict[int, int], capacity: int, fractional: list, roundings: tuple) -> Plan:
    """Use whole numbers of the ``fractional`` configurations, then put each
    piece that is left, longest first, where it fits best."""
    left, room = Counter(counts), defaultdict(list)

    def add(content: Counter, copies: int) -> None:
        room[capacity - sum(n * t for n, t in content.items())].append((content, copies))

    for rounding in roundings:
        for content, amount in fractional:
            copies = min(int(rounding(amount)), *(left[n] // t for n, t in content))
            if copies > 0 and (rounding is np.floor or sum(n * t for n, t in content) == capacity):
                add(Counter(dict(content)), copies)
                left.subtract({n: t * copies for n, t in content})
    for length in sorted(left, reverse=True):
        n = left[length]
        while n > 0:
            fitting = [r for r in room if r >= length and room[r]]
            if fitting:
                content, copies = room[min(fitting)].pop()
                used = min(n, copies)
                if copies > used:
                    add(content, copies - used)
                add(content + Counter({length: 1}), used)
                n -= used
            else:
                each = min(n, capacity // length)
                add(Counter({length: each}), n // each)
                n %= each
    return [(tuple(sorted(c.items(), reverse=True)), copies) for r in sorted(room) for c, copies in room[r]]


def pack_lengths(counts: dict[int, int], capacity: int) -> Plan:
    """Plan for ``counts[length]`` pieces: ``(((length, times), ...), sequences)`` entries.

    The program's solution is rounded down, rounded up where sequences come
    out full, and left out; the plan with the fewest sequences counts.
    """
    counts = {n: c for n, c in counts.items() if c > 0}
    full = [(((capacity, 1),), counts.pop(capacity))] if capacity in counts else []
    solution = configurations(counts, capacity).items()
    by_fill = sorted(solution, key=lambda x: (-sum(n * t for n, t in x[0]), -x[1], x[0]))
    plans = (_rounded(counts, capacity, by_fill, how) for how in ((np.floor, np.ceil), (np.floor,), ()))
    return full + min(plans, key=lambda plan: sum(copies for _, copies in plan))


def _places(plan: list) -> dict[str, np.ndarray]:
    """The plan as runs of pieces of one length, sorted by length and number."""
    taken: Counter = Counter()
    runs, sequence = [], 0
    for content, copies in plan:
        offset = 0
        for length, times in content:
            runs.append((length, taken[length], sequence, offset, times))
            taken[length] += copies * times
            offset += length * times
        sequence += copies
    table = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    return dict(zip(("length", "number", "sequence", "offset", "times"), table, strict=True))


def pack(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False
) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``, and its token ``ids`` if ``with_ids``.

    Only documents of more than ``capacity`` tokens are cut. Null and empty
    texts are one piece that holds the end token alone. Repeated rows are
    packed as often as they occur, an empty table gives no rows, and other
    columns are ignored.
    """
    pieces = tokenised_pieces(docs, tokenizer, capacity, id_col, text_col, with_ids)
    part = F.shiftrightunsigned("row", 33).alias("part")
    sizes = stored(pieces.groupBy("length", part).agg(F.count(F.lit(1)).alias("n")), "piece_sizes")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = docs.sparkSession.sparkContext.broadcast(_places(pack_lengths(counts, capacity)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        p = places.value
        shift = np.int64(1 << 40)
        at = np.searchsorted(p["length"] * shift + p["number"], length.to_numpy() * shift + number.to_numpy(), side="right") - 1
        nth = number.to_numpy() - p["number"][at]
        times = p["times"][at]
        return pd.DataFrame({"sequence_id": p["sequence"][at] + nth // times, "offset": p["offset"][at] + nth % times * p["length"][at]})

    before = "coalesce(sum(n) OVER (PARTITION BY length ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0L) AS before"
    # Sorted like the rows they join, which the numbering sorts anyway.
    offsets = sizes.selectExpr("length", "part", before).hint("merge")
    numbered = (
        pieces.withColumn("part", part)
        .join(offsets, ["length", "part"])
        .selectExpr("*", "before + row_number() OVER (PARTITION BY length, part ORDER BY row) - 1 AS number")
    )
    placed = numbered.withColumn("place", place("length", "number"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"]
    return placed.select(*columns, *(["ids"] if with_ids else []))


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the token ids of each sequence of a packing made ``with_ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
