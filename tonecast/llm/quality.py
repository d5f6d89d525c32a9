"""Text quality classifier on random-indexing word vectors.

Every word has a fixed sparse random vector; a word's meaning is the sum of
its neighbours' vectors over the training texts. A document is the mean of
its words, and a two-layer network turns that into a probability, calibrated
by a temperature on texts the network was not fitted on. Words keep their
case and punctuation counts as words, as both tell prose from junk; rare
words are known by their shape alone.

The word vectors and the network are fitted on a bounded sample of labelled
texts; scoring reads every whole text in Spark tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonecast.session import stored

_WORD = re.compile(r"\w+|[^\w\s]+")
WIDTH, HIDDEN = 48, 32
# Rare words by shape: capitals, title case, small letters, digits, anything else.
_SHAPES = (str.isupper, str.istitle, str.islower, str.isdigit, lambda word: True)
_REACH = 2
# Words handled at once, word vectors per block.
_SLICE, _BLOCK = 1 << 15, 256


def _random_vectors(slots: int, seed: int = 7) -> np.ndarray:
    """Four entries of +1 or -1 in each slot's vector."""
    rng = np.random.default_rng(seed)
    vectors = np.zeros((slots, WIDTH), np.float32)
    for _ in range(4):
        vectors[np.arange(slots), rng.integers(0, WIDTH, slots)] = rng.choice([-1.0, 1.0], slots)
    return vectors


class _Slots(dict):
    """Slot of each word: its own if it is in the vocabulary, else that of its shape."""

    def __init__(self, vocabulary: list[str]):
        super().__init__((word, i) for i, word in enumerate(vocabulary, len(_SHAPES)))

    def __missing__(self, word: str) -> int:
        return next(i for i, shape in enumerate(_SHAPES) if shape(word))

    def of(self, text: str) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, _WORD.findall(text)), np.int64)


def frequent_words(texts: DataFrame, most: int = 20_000, least_texts: int = 10) -> list[str]:
    """The ``most`` words that occur in the most texts, ``least_texts`` at least."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = Counter(word for text in batch.iloc[:, 0] for word in set(_WORD.findall(text)))
            yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    counts = texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = counts.where(F.col("n") >= least_texts).orderBy(F.desc("n"), "word").limit(most)
    return [row["word"] for row in top.collect()]


def word_vectors(texts: DataFrame, vocabulary: list[str]) -> np.ndarray:
    """Sum the neighbours of every word over ``texts`` (one string column)."""
    n = len(_SHAPES) + len(vocabulary)

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slots, near, total = _Slots(vocabulary), _random_vectors(n), np.zeros((n, WIDTH), np.float32)
        for batch in batches:
            for text in batch.iloc[:, 0]:
                words = slots.of(text)
                for i in range(0, len(words), _SLICE):
                    some = words[max(0, i - _REACH) : i + _SLICE + _REACH]
                    for shift in range(1, min(_REACH + 1, len(some))):
                        np.add.at(total, some[:-shift], near[some[shift:]])
                        np.add.at(total, some[shift:], near[some[:-shift]])
        for block in range(0, n, _BLOCK):
            yield pd.DataFrame({"block": [block], "part": [total[block : block + _BLOCK].tobytes()]})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(p, np.float32) for p in parts["part"])
        return pd.DataFrame({"block": parts["block"][:1], "part": [total.tobytes()]})

    schema = "block int, part binary"
    sums = texts.mapInPandas(gather, schema).groupBy("block").applyInPandas(add, schema).toPandas()
    vectors = np.zeros((n, WIDTH), np.float32)
    for block, part in zip(sums["block"], sums["part"], strict=True):
        vectors[block : block + _BLOCK] = np.frombuffer(part, np.float32).reshape(-1, WIDTH)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


@dataclass
class QualityModel:
    """Words and their vectors, network weights and temperature."""

    vocabulary: list[str]
    vectors: np.ndarray
    layers: list[np.ndarray] = field(default_factory=list)
    temperature: float = 1.0

    def pool(self, texts: list[str | None], slots: _Slots) -> np.ndarray:
        """Mean word vector of each whole text; zeros for texts without words."""
        pooled = np.zeros((len(texts), WIDTH), np.float32)
        for row, text in enumerate(texts):
            words = slots.of(text or "")
            for i in range(0, len(words), _SLICE):
                pooled[row] += self.vectors[words[i : i + _SLICE]].sum(axis=0)
            pooled[row] /= max(1, len(words))
        return pooled

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        mean, scale, w1, b1, w2, b2 = self.layers
        return np.tanh((pooled - mean) / scale @ w1 + b1) @ w2 + b2

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature, -30, 30)))

    def fit(self, pooled: np.ndarray, label: np.ndarray, epochs: int = 60, seed: int = 7) -> None:
        """Fit the network by Adam on four fifths of the rows and the temperature on the rest."""
        rng = np.random.default_rng(seed)
        aside = np.arange(len(label)) % 5 == 4
        x, y = pooled[~aside].astype(float), label[~aside].astype(float)
        mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        weights = [rng.normal(0, WIDTH**-0.5, (WIDTH, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(())]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        x, step = (x - mean) / scale, 0
        for _ in range(epochs):
            order = rng.permutation(len(y))
            for i in range(0, len(y), 256):
                xs, ys, step = x[order[i : i + 256]], y[order[i : i + 256]], step + 1
                hidden = np.tanh(xs @ weights[0] + weights[1])
                wrong = (1 / (1 + np.exp(-(hidden @ weights[2] + weights[3]))) - ys) / len(ys)
                back = np.outer(wrong, weights[2]) * (1 - hidden**2)
                slopes = [xs.T @ back + 1e-4 * weights[0], back.sum(axis=0), hidden.T @ wrong + 1e-4 * weights[2], wrong.sum()]
                for k, slope in enumerate(slopes):
                    first[k] = 0.9 * first[k] + 0.1 * slope
                    second[k] = 0.999 * second[k] + 0.001 * slope**2
                    rate = 0.01 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                    weights[k] = weights[k] - rate * first[k] / (np.sqrt(second[k]) + 1e-8)
        self.layers = [mean, scale, *weights]
        if aside.any():
            score, truth = self.logits(pooled[aside]), label[aside]
            choices = np.geomspace(0.25, 8, 61)
            loss = [np.mean(np.logaddexp(0, np.where(truth == 1, -score, score) / t)) for t in choices]
            self.temperature = float(choices[int(np.argmin(loss))])


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", rows: int = 16_000
) -> QualityModel:
    """Fit on about ``rows`` labelled documents, chosen by a hash of the identifier.

    ``labels`` holds ``id_col`` and ``label_col`` (1 good, 0 bad); rows with a
    null in either are skipped. Raises ``ValueError`` when none is left.
    """
    usable = labels.select(labels[id_col].alias("_labelled"), labels[label_col].alias("_label")).dropna()
    share = float(rows) / max(1, usable.count())
    chosen = usable.where(F.pmod(F.xxhash64("_labelled", F.lit("quality")), F.lit(1_000_000)) < share * 1_000_000)
    joined = docs.join(F.broadcast(chosen), docs[id_col] == F.col("_labelled"))
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    sample = stored(joined.select(text.alias("text"), F.col("_labelled").alias("id"), F.col("_label").cast("int").alias("label")), "quality_sample")
    texts = sample.select("text").coalesce(8)
    vocabulary = frequent_words(texts)
    model = QualityModel(vocabulary, word_vectors(texts, vocabulary))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slots = _Slots(shared.value.vocabulary)
        for batch in batches:
            pooled = shared.value.pool(batch["text"].tolist(), slots)
            yield pd.DataFrame({"id": batch["id"].astype(str), "label": batch["label"], "pooled": list(pooled)})

    pooled = sample.mapInPandas(pool, "id string, label int, pooled array<float>").toPandas().sort_values("id")
    if pooled.empty:
        raise ValueError("cannot fit the quality model: no labelled document")
    model.fit(np.stack(pooled["pooled"]), pooled["label"].to_numpy())
    return model


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score``: the probability that a whole text is good, for every row.

    Null texts count as empty, and all texts without words get the same
    score. Repeated rows are returned as often as they occur.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        slots = _Slots(shared.value.vocabulary)
        for texts in batches:
            yield pd.Series(shared.value.probability(shared.value.pool(texts.tolist(), slots)))

    return docs.select(docs[id_col].alias("doc_id"), score(docs[text_col].cast("string")).alias("score"))
