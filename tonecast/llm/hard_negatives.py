"""Hard negatives for contrastive training, by exact integer scores.

An anchor's positives are the rows of its label that score highest with it.
For each positive, the hard negatives are the rows of other labels that score
highest among those inside a band below the positive: close enough to teach
something, not so close that they are likely to be unlabelled positives.

Scores are exact inner products of vectors scaled to whole numbers, computed
by the method of the Four Russians. The components are taken in groups of
eight; for each group, a table holds the sums of all 256 subsets of the
anchor's components. A candidate's components are cut into bit planes, and the
eight bits of a plane and group form a byte that looks its subset's sum up, so
a plane costs one lookup for eight products. The planes are then added up with
shifts.

Anchors meet all rows in blocks: a bounded piece of anchors is sent to every
task, and each task returns the best rows of its part alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonecast.session import stored

# Scaled components are held within these bounds, so that scores fit 64 bits.
LIMIT = 1 << 25
# Anchors whose tables are in memory at a time.
_CHUNK = 64
_MATCHES = "anchor_id long, positive_id long, id long, score long"


def usable_vectors(
    vectors: DataFrame, anchor: Column, id_col: str, vector_col: str, label_col: str, scale: int
) -> DataFrame:
    """``id, label, anchor, parts`` of the rows that take part; ``parts`` are the
    components times ``scale``, rounded down."""
    vector = vectors[vector_col].cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    parts = F.transform(vector, lambda x: F.floor(F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), x * scale))).cast("int"))
    whole = vectors[id_col].isNotNull() & vectors[label_col].isNotNull() & vector.isNotNull() & finite
    return vectors.where(whole).select(
        vectors[id_col].cast("long").alias("id"),
        vectors[label_col].cast("string").alias("label"),
        F.coalesce(anchor, F.lit(False)).alias("anchor"),
        parts.alias("parts"),
    )


def _matrix(parts: pd.Series, width: int) -> np.ndarray:
    """One row per vector with ``width`` columns; shorter vectors end in zeros."""
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    if len(parts) and (lengths == width).all():
        return np.stack(parts.to_numpy()).astype(np.int64)
    out = np.zeros((len(parts), width), np.int64)
    for row, values in zip(out, parts, strict=True):
        row[: len(values)] = values[:width]
    return out


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """``[plane, group, row]`` bytes: each holds one bit of eight components.

    The last plane is the sign of the two's complement.
    """
    rows, width = vectors.shape
    padded = np.zeros((rows, -(-width // 8) * 8), np.int64)
    padded[:, :width] = vectors
    planes = int(max(vectors.max(initial=0), -1 - vectors.min(initial=0))).bit_length() + 1
    bits = ((padded >> plane & 1).astype(np.uint8) for plane in range(planes))
    return np.stack([np.packbits(plane, axis=1, bitorder="little").T for plane in bits])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """``[group, subset, anchor]``: sums of every subset of eight components."""
    count, width = anchors.shape
    groups = -(-width // 8)
    padded = np.zeros((count, groups * 8), np.int64)
    padded[:, :width] = anchors
    parts = padded.reshape(count, groups, 8).transpose(1, 2, 0)
    sums = np.zeros((groups, 256, count), np.int64)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + parts[:, bit : bit + 1]
    return sums


def _holding(bound: int) -> type:
    """The smallest type for whole numbers up to ``bound`` and down to its negative."""
    return next(kind for kind in (np.int16, np.int32, np.int64) if bound <= np.iinfo(kind).max)


def scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """``[anchor, row]``: exact inner products, from the highest plane down.

    The numbers are as short as their bounds allow, since most of the time goes into
    moving them.
    """
    bound = int(np.abs(sums).max(axis=(1, 2), initial=0).sum())
    sums = sums.astype(_holding(bound))
    total = np.zeros((planes.shape[2], sums.shape[2]), _holding(min(bound << len(planes), np.iinfo(np.int64).max)))
    here, found = np.empty((2, *total.shape), sums.dtype)
    for plane in range(len(planes) - 1, -1, -1):
        total <<= 1
        here[:] = 0
        for group, table in enumerate(sums):
            # A byte is always inside its table; with "clip", numpy writes to ``found`` directly.
            here += np.take(table, planes[plane, group], axis=0, out=found, mode="clip")
        if plane == len(planes) - 1:
            total -= here
        else:
            total += here
    return np.ascontiguousarray(total.T)


def _blocks(batches: Iterator[pd.DataFrame], anchors: pd.DataFrame) -> Iterator[tuple]:
    """``ids, labels, first, found`` for each block of rows and chunk of anchors;
    ``found`` are the scores of the anchors from number ``first`` on."""
    width = max(map(len, anchors["parts"]), default=0)
    matrix = _matrix(anchors["parts"], width)
    for batch in batches:
        batch = batch.sort_values("id", kind="stable")
        planes = bit_planes(_matrix(batch["parts"], width))
        for first in range(0, len(anchors), _CHUNK):
            found = scores(planes, subset_sums(matrix[first : first + _CHUNK]))
            yield batch["id"].to_numpy(), batch["label"].to_numpy(), first, found


class _Best:
    """The ``k`` highest scores per key, ties by smaller identifier."""

    def __init__(self, k: int):
        self.k, self.kept = k, {}

    def add(self, key: tuple, ids: np.ndarray, found: np.ndarray) -> None:
        """Add rows that are already in order; only the first ``k`` can matter."""
        ids, found = ids[: self.k], found[: self.k]
        if not len(ids):
            return
        if key in self.kept:
            old_ids, old = self.kept[key]
            ids, found = np.r_[old_ids, ids], np.r_[old, found]
            order = np.lexsort((ids, -found))[: self.k]
            ids, found = ids[order], found[order]
        self.kept[key] = ids, found

    def frame(self) -> pd.DataFrame:
        if not self.kept:
            return pd.DataFrame(columns=["anchor_id", "positive_id", "id", "score"], dtype="int64")
        ids, found = map(np.concatenate, zip(*self.kept.values(), strict=True))
        keys = np.repeat(np.array([*self.kept]), [len(rows) for rows, _ in self.kept.values()], axis=0)
        return pd.DataFrame({"anchor_id": keys[:, 0], "positive_id": keys[:, 1], "id": ids, "score": found}).astype("int64")


def _first(matches: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _positives(points: DataFrame, anchors: pd.DataFrame, k: int) -> DataFrame:
    """``anchor_id, id, score, rank`` of each anchor's best rows of its own label."""

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, labelled = _Best(k), dict(list(anchors.groupby("label")))
        alike = ((rows, labelled[label]) for batch in batches for label, rows in batch.groupby("label") if label in labelled)
        for rows, of_label in alike:
            names = of_label["id"].tolist()
            for ids, _, first, found in _blocks(iter([rows]), of_label):
                for name, row in zip(names[first:], found, strict=False):
                    others = np.flatnonzero(ids != name)
                    others = others[np.argsort(-row[others], kind="stable")[:k]]
                    kept.add((name, name), ids[others], row[others])
        yield kept.frame()

    return _first(points.mapInPandas(best, _MATCHES), k).drop("positive_id")


def _negatives(points: DataFrame, anchors: pd.DataFrame, positives: pd.DataFrame, k: int, low: int, high: int) -> DataFrame:
    """The best rows of other labels inside each positive's band of scores."""
    bands = {key: rows for key, rows in positives.groupby("anchor_id")[["id", "score"]]}
    bands = {
        key: [(i, -(-low * score // 100), high * score // 100) for i, score in zip(rows["id"].tolist(), rows["score"].tolist(), strict=True)]
        for key, rows in bands.items()
    }

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, names, labels = _Best(k), anchors["id"].tolist(), anchors["label"].tolist()
        for ids, of, first, found in _blocks(batches, anchors):
            others = {label: of != label for label in set(labels[first : first + len(found)])}
            for i, row in enumerate(found, first):
                if names[i] not in bands:
                    continue
                _, least, most = zip(*bands[names[i]], strict=True)
                # Only rows inside one of the bands are worth sorting.
                rows = np.flatnonzero(others[labels[i]] & (row >= min(least)) & (row <= max(most)))
                rows = rows[np.argsort(-row[rows], kind="stable")]
                falling = -row[rows]
                for positive, lowest, highest in bands[names[i]]:
                    start = np.searchsorted(falling, -highest)
                    end = np.searchsorted(falling, -lowest, "right")
                    chosen = rows[start : min(end, start + k)]
                    kept.add((names[i], positive), ids[chosen], row[chosen])
        yield kept.frame()

    return _first(points.mapInPandas(best, _MATCHES), k)


def hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = 256,
    piece: int = 16_384,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``anchor`` tells which rows are anchors. Each has up to ``positives``
    positives, and each of these up to ``negatives`` negatives that score
    between ``low`` and ``high`` percent of it, ranked from 1. Ties go to the
    smaller identifier.

    Rows with a null identifier, label or vector, or with a null or non-finite
    component, take no part. Where vectors differ in length, missing components
    count as zero. A row is never the positive of an anchor with the same
    identifier; of anchors that share one, a single row counts. Other repeated
    rows count as often as they occur. Scaled components beyond ``LIMIT`` count
    as that. An empty table gives no rows; other columns are ignored.

    At most ``piece`` anchors, with their positives, are held by the driver and
    sent to the tasks at a time.
    """
    spark = vectors.sparkSession
    points = stored(usable_vectors(vectors, anchor, id_col, vector_col, label_col, scale), "vectors")
    chosen = points.where("anchor").groupBy("id").agg(F.min(F.struct("label", "parts")).alias("row")).select("id", "row.*")
    pieces = max(1, -(-chosen.count() * 5 // (piece * 4)))  # room for uneven pieces
    dealt = stored(chosen.withColumn("piece", F.pmod(F.xxhash64("id"), F.lit(pieces))), "anchors")
    rows, found = points.select("id", "label", "parts"), []
    for number in range(pieces):
        anchors = dealt.where(F.col("piece") == number).toPandas()
        near = _positives(rows, anchors, positives).toPandas()
        found.append(stored(_negatives(rows, anchors, near, negatives, low, high), "hard_negatives").join(
            spark.createDataFrame(near[["anchor_id", "id", "score"]], "anchor_id long, positive_id long, positive_score long"),
            ["anchor_id", "positive_id"],
        ))
    return reduce(DataFrame.unionByName, found).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
