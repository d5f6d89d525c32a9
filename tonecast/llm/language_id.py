"""Language identification with language-bitmask n-gram filters.

Every language's most telling letter trigrams go into one bit-sliced Bloom
filter: each slot holds a bitmask with one bit per language, and the
bitwise AND over a trigram's slots gives all languages that contain it. A
document's trigrams are looked up together; the count of set bits per
language, corrected for the filter's false positives, decides.

Spark deals out the documents; numpy handles one slice of text at a time,
so memory does not grow with the length of a text.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonecast.llm.tables import beside_texts
from tonecast.session import stored

UNDETERMINED = "und"
# Characters handled at once.
_SLICE = 1 << 16
_PROBES = 3
_SPACE = 32


@functools.cache
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or a space for anything else."""
    table = np.full(0x110000, _SPACE, np.uint32)
    for c in range(0x110000):
        if chr(c).isalpha():
            low = chr(c).lower()
            table[c] = ord(low) if len(low) == 1 else c
    return table


def _trigrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The letter-centred trigrams of ``texts`` as 63-bit numbers, with the
    position of their text, slice by slice."""
    start = 0
    while start < len(texts):
        end, size = start, 0
        while end < len(texts) and (end == start or size + len(texts[end]) < _SLICE):
            size += len(texts[end]) + 1
            end += 1
        joined = " ".join(texts[start:end])
        owner = np.repeat(np.arange(start, end), [len(t) + 1 for t in texts[start:end]])
        for a in range(0, len(joined), _SLICE):
            lo, hi = max(0, a - 1), min(len(joined), a + _SLICE + 1)
            chars = _letters()[np.frombuffer(joined[lo:hi].encode("utf-32-le", "surrogatepass"), np.uint32)]
            chars = np.concatenate([[_SPACE] * (a == 0), chars, [_SPACE] * (hi == len(joined))]).astype(np.uint64)
            middle = chars[1:-1]
            keys = (chars[:-2] << np.uint64(42)) | (middle << np.uint64(21)) | chars[2:]
            letter = middle != _SPACE
            yield keys[letter], owner[a : a + len(middle)][letter]
        start = end


def _slots(keys: np.ndarray, bits: int) -> list[np.ndarray]:
    """``_PROBES`` slot numbers of each trigram in a filter of ``2 ** bits`` slots."""
    mixed = keys * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    first, step, mask = mixed >> np.uint64(32), mixed | np.uint64(1), np.uint64((1 << bits) - 1)
    return [((first + step * np.uint64(i)) & mask).astype(np.int64) for i in range(_PROBES)]


@dataclass(frozen=True)
class LanguageFilter:
    """A fitted filter: ``slots[s, w]`` holds the languages ``64 * w ...`` of slot ``s``.

    ``typical`` is a low score for a text that is in the language.
    """

    languages: tuple[str, ...]
    bits: int
    slots: np.ndarray
    false_positive: np.ndarray
    typical: dict[str, float] = field(default_factory=dict)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text.

        The score is the share of the text's trigrams that its language
        knows, less what false positives explain. Ties go to the language
        with more training text. Null texts and texts without a letter are
        ``und`` with score 0.
        """
        texts = [t or "" for t in texts]
        n = len(texts)
        total = np.zeros(n, np.int64)
        hits = np.zeros((n, len(self.languages)), np.int64)
        for keys, owner in _trigrams(texts):
            total += np.bincount(owner, minlength=n)
            where = _slots(keys, self.bits)
            for w in range(self.slots.shape[1]):
                found = self.slots[where[0], w]
                for probe in where[1:]:
                    found &= self.slots[probe, w]
                for i in range(64 * w, min(64 * w + 64, len(self.languages))):
                    has = (found >> np.uint64(i % 64)) & np.uint64(1)
                    hits[:, i] += np.bincount(owner[has.astype(bool)], minlength=n)
        if not self.languages:
            return [UNDETERMINED] * n, np.zeros(n)
        expected = total[:, None] * self.false_positive
        share = np.clip((hits - expected) / np.maximum(total[:, None] * (1 - self.false_positive), 1), 0, 1)
        best = share.argmax(axis=1)
        lang = [self.languages[b] if t else UNDETERMINED for b, t in zip(best, total, strict=True)]
        return lang, np.where(total > 0, share[np.arange(n), best], 0.0)


def training_rows(docs: DataFrame, id_col: str, lang_col: str, rows: int) -> DataFrame:
    """About ``rows`` labelled rows per language, chosen by a hash of the identifier."""
    sizes = docs.where(docs[lang_col].isNotNull()).groupBy(docs[lang_col].alias("_of")).agg(F.count(F.lit(1)).alias("_n"))
    share = F.pmod(F.xxhash64(docs[id_col], F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    joined = docs.join(beside_texts(sizes), docs[lang_col] == F.col("_of"))
    return joined.where(share < F.lit(float(rows)) / F.col("_n"))


def fit_language_filter(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    rows_per_language: int = 5_000,
    coverage: float = 0.98,
    contrast: float = 0.2,
) -> LanguageFilter:
    """Fit the filter on ``docs`` with a non-null language and text.

    ``rows_per_language`` bounds the sample: a language with more rows is
    thinned by a hash of ``id_col``. Each language contributes the most frequent
    of its trigrams, as many as make up ``coverage`` of its text: a few thousand
    for an alphabet, many more for a script of thousands of characters. A fifth
    of the sample is not counted but scored, which gives each language's
    ``typical`` score.
    """
    labelled = docs.where(docs[text_col].isNotNull() & docs[lang_col].isNotNull())
    rows = training_rows(labelled, id_col, lang_col, rows_per_language)
    aside = F.pmod(F.xxhash64(rows[id_col], F.lit("aside")), F.lit(5)) == 0
    sample = stored(
        rows.select(rows[lang_col].alias("lang"), rows[text_col].cast("string").alias("text"), F.coalesce(aside, F.lit(False)).alias("aside")), "language_sample"
    )

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, part in batch.groupby("lang"):
                for keys, _ in _trigrams(part["text"].tolist()):
                    ngram, n = np.unique(keys, return_counts=True)
                    yield pd.DataFrame({"lang": lang, "ngram": ngram.astype(np.int64), "n": n})

    counts = (
        sample.where("NOT aside")
        .select("lang", "text")
        .mapInPandas(count, "lang string, ngram long, n long")
        .groupBy("lang", "ngram")
        .agg(F.sum("n").alias("n"))
    )
    # A language contains a trigram if it uses it at least ``contrast`` times
    # as often as the language that uses it most; borrowed words stay out.
    used = counts.selectExpr("*", "sum(n) OVER (PARTITION BY lang) AS t")
    rated = used.selectExpr("*", "n / t >= max(n / t) OVER (PARTITION BY ngram) * {c} AS own".format(c=float(contrast)))
    before = "sum(n) OVER (PARTITION BY lang ORDER BY n DESC, ngram ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    ranked = rated.where("own").selectExpr("*", f"coalesce({before}, 0) AS before", "sum(n) OVER (PARTITION BY lang) AS of_own")
    top = ranked.where(F.col("before") < F.lit(float(coverage)) * F.col("of_own")).select("lang", "ngram", "t").toPandas()
    sizes = top.groupby("lang")["t"].first()
    languages = tuple(sorted(sizes.index, key=lambda x: (-sizes[x], x)))
    # About 16 slots for each trigram of the largest language.
    bits = max(17, int(16 * top.groupby("lang").size().max()).bit_length()) if len(top) else 17
    slots = np.zeros((1 << bits, max(1, -(-len(languages) // 64))), np.uint64)
    for i, lang in enumerate(languages):
        keys = top.loc[top["lang"] == lang, "ngram"].to_numpy(np.int64).astype(np.uint64)
        for probe in _slots(keys, bits):
            slots[probe, i // 64] |= np.uint64(1 << (i % 64))
    filled = np.array([np.mean((slots[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)) for i in range(len(languages))])
    model = LanguageFilter(languages, bits, slots, filled**_PROBES)
    scored = identify_languages(sample.where("aside"), model).where("lang = lang_pred")
    low = scored.groupBy("lang").agg(F.percentile_approx("score", 0.01, 10_000).alias("score")).collect()
    return replace(model, typical={row["lang"]: row["score"] for row in low})


def identify_languages(
    docs: DataFrame, model: LanguageFilter, text_col: str = "text", lang: str = "lang_pred", score: str = "score"
) -> DataFrame:
    """Add ``lang`` and ``score`` to every row of ``docs``; whole texts are read.

    See ``LanguageFilter.predict`` for null, empty and tied texts. With a
    filter fitted on no rows every text is ``und``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(text: pd.Series) -> pd.DataFrame:
        found, share = shared.value.predict(text.tolist())
        return pd.DataFrame({"lang": found, "score": share})

    found: Column = predict(docs[text_col].cast("string"))
    name = "_found"
    while name in docs.columns:
        name += "_"
    kept = [docs[c] for c in docs.columns if c not in (lang, score)]
    with_found = docs.select(*kept, found.alias(name))
    return with_found.withColumn(lang, F.col(f"{name}.lang")).withColumn(score, F.col(f"{name}.score")).drop(name)


def drop_unidentified(docs: DataFrame, model: LanguageFilter, text_col: str = "text", min_score: float = 0.25) -> DataFrame:
    """``docs`` whose text is in one of the model's languages, columns unchanged.

    Rejected are texts without a letter and texts of whose trigrams the best
    language knows too few: less than ``min_score``, or than half of what is
    ``typical`` for it where that is lower, as in scripts with so many characters
    that no sample holds most of their trigrams.
    """
    lang, score = "_language", "_language_score"
    while {lang, score} & set(docs.columns):
        lang, score = lang + "_", score + "_"
    found = identify_languages(docs, model, text_col, lang, score)
    least = F.lit(float(min_score))
    for name, typical in model.typical.items():
        if typical / 2 < min_score:
            least = F.when(F.col(lang) == name, F.lit(typical / 2)).otherwise(least)
    return found.where((F.col(lang) != UNDETERMINED) & (F.col(score) >= least)).select(*docs.columns)
