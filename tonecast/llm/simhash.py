"""Near-duplicates by SimHash fingerprints, compared exactly in tiles.

Each document is reduced to 64 bits: the majority bits of the hashes of its
word shingles. Two fingerprints within ``radius`` bits agree in at least one
of ``radius + 1`` bands of bits, so comparing the fingerprints that share a
band finds every link. Inside a band, fingerprints are sorted by their
population count and compared tile against tile with exclusive-or and bit
counts; tile pairs whose population counts differ by more than ``radius``
are skipped, as no pair in them can be close enough.

Equal fingerprints are one entry from the start, a tile reports a spanning
forest instead of all its pairs, and bands with more entries than one task
should hold are dealt out in pairs of chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonecast.operators.components import connected_components
from tonecast.llm.tables import without_ids
from tonecast.session import stored

_SEED = 42
# Shingles whose bits are added up at once.
_BLOCK = 1 << 14
# Groups up to this size are compared by shifting, larger ones in tiles.
_SMALL = 64
_TILE = 1024


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a whole text as an unsigned 64-bit number.

    Words are split at ASCII white space after lower-casing A-Z. A text with
    fewer than ``shingle`` words is one shingle; without words it is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(0, len(words) - shingle)
    bounds = zip(starts[: last + 1].tolist(), ends[min(shingle, len(words)) - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], _SEED) for a, b in bounds], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _BLOCK):
        bits = np.unpackbits(hashes[i : i + _BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (a signed long with the same bits) of every row."""

    @F.pandas_udf("long")
    def simhash(text: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in text], np.uint64).astype(np.int64))

    return docs.select(docs[id_col].alias("doc_id"), simhash(docs[text_col].cast("string")).alias("fingerprint"))


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of ``a`` and ``b`` in the forest ``root``, in place."""
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root[root] != root).any():
            root[:] = root[root]


def close_forest(group: np.ndarray, side: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """Roots of a forest over rows of the same group within ``radius`` bits.

    Rows must be sorted by group and population count. Rows with ``side`` 1
    and 2 are compared with the other side only, rows with side 0 with all.
    """
    n = len(group)
    root = np.arange(n)
    ones = np.bitwise_count(prints).astype(np.int64)
    first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if n else np.zeros(0, np.int64)
    sizes = np.diff(np.r_[first, n])
    small = np.repeat(sizes <= _SMALL, sizes)
    for shift in range(1, int(min(sizes.max(initial=0), _SMALL))):
        a = np.flatnonzero((group[:-shift] == group[shift:]) & small[:-shift] & (ones[shift:] - ones[:-shift] <= radius))
        a = a[(side[a] == 0) | (side[a] != side[a + shift])]
        a = a[np.bitwise_count(prints[a] ^ prints[a + shift]) <= radius]
        _merge(root, a, a + shift)
    for start, size in zip(first[sizes > _SMALL].tolist(), sizes[sizes > _SMALL].tolist(), strict=True):
        for i in range(start, start + size, _TILE):
            i_end = min(i + _TILE, start + size)
            for j in range(i, start + size, _TILE):
                j_end = min(j + _TILE, start + size)
                if ones[j] - ones[i_end - 1] > radius:
                    break
                near = np.bitwise_count(prints[i:i_end, None] ^ prints[None, j:j_end]) <= radius
                near &= (side[i:i_end, None] == 0) | (side[i:i_end, None] != side[None, j:j_end])
                a, b = np.nonzero(near)
                _merge(root, a + i, b + j)
    return root


def fingerprint_links(entries: DataFrame, radius: int = 2, chunk: int = 16_384) -> DataFrame:
    """``a, b``: links that connect all ``entries`` (``rep`` long, ``fingerprint``
    long, distinct) within ``radius`` bits, directly or over others."""
    spark = entries.sparkSession
    bands = radius + 1
    edges = [64 * i // bands for i in range(bands + 1)]
    slices = [
        F.struct(
            F.lit(i).alias("band"),
            F.shiftrightunsigned("fingerprint", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)).alias("value"),
        )
        for i, (lo, hi) in enumerate(zip(edges, edges[1:], strict=False))
    ]
    rows = entries.select("rep", "fingerprint", F.inline(F.array(*slices)))
    # Bands that hold more entries than a task should: counted in parts, and
    # each part is told the number of chunks.
    part = F.pmod(F.hash("fingerprint"), F.lit(64)).alias("part")
    counts = stored(rows.groupBy("band", "value", part).agg(F.count(F.lit(1)).alias("n")), "band_sizes")
    large = counts.groupBy("band", "value").agg(F.ceil(F.sum("n") / chunk).alias("chunks")).where("chunks > 1")
    told = counts.select("band", "value", "part").join(large, ["band", "value"])
    spread = rows.withColumn("part", part).join(told, ["band", "value", "part"], "left")
    mine = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
    partner = F.transform(
        F.sequence(F.lit(0), F.col("chunks").cast("int") - 1),
        lambda j: F.struct(
            F.least(mine, j).alias("i"),
            F.greatest(mine, j).alias("j"),
            F.when(mine == j, 0).when(mine < j, 1).otherwise(2).alias("side"),
        ),
    )
    whole = F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j"), F.lit(0).alias("side")))
    dealt = spread.select("rep", "fingerprint", "band", "value", F.inline(F.coalesce(F.when(F.col("chunks") > 1, partner), whole)))
    key = ["band", "value", "i", "j"]
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = dealt.repartition(n, *key).sortWithinPartitions(*key, F.bit_count("fingerprint"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            same = (held[key].to_numpy() == held[key].to_numpy()[-1]).all(axis=1)
            done = int(len(held) - same.sum())
            if done:
                yield links(held[:done])
                held = held[done:].reset_index(drop=True)
        if held is not None and len(held):
            yield links(held)

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows[key].to_numpy()
        group = np.cumsum(np.r_[0, (keys[1:] != keys[:-1]).any(axis=1)])
        root = close_forest(group, rows["side"].to_numpy(), rows["fingerprint"].to_numpy().astype(np.uint64), radius)
        rep = rows["rep"].to_numpy()
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pd.DataFrame({"a": rep[linked], "b": rep[root[linked]]})

    return sorted_rows.select("rep", "fingerprint", *key, "side").mapInPandas(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 2, chunk: int = 16_384
) -> DataFrame:
    """One row per document: ``doc_id, fingerprint`` (16 hex digits), ``component_id``.

    Documents whose fingerprints differ in at most ``radius`` bits are
    linked; ``component_id`` is the smallest identifier (a long) reachable.
    Null text counts as empty; texts without words share fingerprint zero. A
    null identifier belongs to the component of its text but names none; a
    component of nulls alone has a null ``component_id``. Repeated rows are
    returned as often as they occur, an empty table gives no rows, other
    columns are ignored.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    # Copies are counted in parts, so that no task sees all rows of one text.
    part = F.pmod(F.xxhash64("doc_id"), F.lit(256)).alias("part")
    parts = stored(prints.groupBy("fingerprint", part).agg(F.min("doc_id").alias("rep")), "fingerprint_parts")
    entries = parts.groupBy("fingerprint").agg(F.min("rep").alias("rep"))
    roots = connected_components(fingerprint_links(entries.where("rep IS NOT NULL"), radius, chunk))
    named = entries.join(roots, entries["rep"] == roots["node"], "left").select(
        "fingerprint", F.coalesce("component", "rep").alias("component_id")
    )
    told = parts.select("fingerprint", "part").join(named, "fingerprint")
    return (
        prints.withColumn("part", part)
        .join(told, ["fingerprint", "part"], "left")
        .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 2
) -> DataFrame:
    """``docs`` with one document per component, the one with the smallest
    identifier; all columns unchanged. Documents without identifier stay."""
    found = near_duplicates(docs, id_col, text_col, shingle, radius)
    return without_ids(docs, found.where("doc_id != component_id"), id_col)
