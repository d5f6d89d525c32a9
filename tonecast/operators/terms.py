"""Term analytics behind the per-class word clouds.

Words are counted per class over the raw headlines, case variants and
plurals are folded into one entry, adjacent word pairs that score as
phrases by Dunning's log-likelihood ratio become entries of their own, and
the top entries of each class are weighted against the largest.

All of it is exploded arrays, joins on the vocabulary and aggregates: the
vocabulary, not the number of headlines, bounds every join after the one
count of words and pairs, and the counts combine map-side before any
shuffle, so a word that fills a third of the rows costs no more than any
other. Stop words arrive as a table and are removed from the counted
vocabulary by an anti-join, which the planner broadcasts when the table is
small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonecast.operators.corpus import TRAINING_CLASSES
from tonecast.session import stored

# A word: a Unicode letter, digit or underscore, then any of those or the
# ASCII apostrophe. Everything else, curly quotes included, separates words.
WORD_PATTERN = r"[\p{L}\p{N}_][\p{L}\p{N}_']*"
# A whole word of digits, or else a word as the first group.
_WORD_OR_NUMBER = rf"\p{{Nd}}+(?:'[sS])?(?![\p{{L}}\p{{N}}_'])|({WORD_PATTERN})"
# Phrases must score above this log-likelihood ratio.
PHRASE_THRESHOLD = 30.0
# Floor for the argument of every logarithm in the phrase score.
_LOG_FLOOR = 1e-10


def raw_words(text: str | Column) -> Column:
    """The words of a text as they are written, without a trailing ``'s`` (any case)."""
    found = F.regexp_extract_all(F.col(text) if isinstance(text, str) else text, F.lit(WORD_PATTERN), 0)
    return F.transform(found, lambda w: F.when(F.lower(w).endswith("'s"), w.substr(F.lit(1), F.length(w) - 2)).otherwise(w))


def headline_words(df: DataFrame, classes: tuple[str, ...] = TRAINING_CLASSES) -> DataFrame:
    """``sentiment, words``: each non-null headline of the classes as its word list.

    Words of digits only are left out; stop words and a trailing ``'s`` are still in.
    """
    words = F.array_remove(F.regexp_extract_all("value", F.lit(_WORD_OR_NUMBER), F.lit(1)), "")
    return df.where(F.col("value").isNotNull() & F.col("sentiment").isin(*classes)).select("sentiment", words.alias("words"))


def _without_possessive(word: str) -> Column:
    return F.regexp_replace(word, "'[sS]$", "").alias(word)


def _stop_keys(stop_terms: DataFrame) -> DataFrame:
    return stop_terms.select(F.col("term").alias("_stop"))


def _drop_stop(df: DataFrame, stop_terms: DataFrame, word: Column) -> DataFrame:
    stop = _stop_keys(stop_terms)
    return df.join(stop, F.lower(word) == stop["_stop"], "left_anti")


def count_words(df: DataFrame, pairs: bool = True) -> DataFrame:
    """``sentiment, w1, w2, n``: occurrences per class of each word spelling
    (``w2`` null) and, with ``pairs``, of each adjacent pair of words within
    one headline, stop words included.

    Words and pairs are counted in one pass with one map-side-combined
    shuffle. The counts of several tables add up to those of their union.
    """
    words = headline_words(df)
    if pairs:
        # Each word with the one after it, which is null for the last.
        entries = F.arrays_zip(F.col("words").alias("w1"), F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))).alias("w2"))
        exploded = words.select("sentiment", F.inline(entries))
    else:
        exploded = words.select("sentiment", F.explode("words").alias("w1"), F.lit(None).cast("string").alias("w2"))
    # Spellings are counted as they are written; only the few different ones are cleaned.
    counts = exploded.groupBy("sentiment", "w1", "w2").agg(F.count(F.lit(1)).alias("n"))
    cleaned = counts.select("sentiment", _without_possessive("w1"), _without_possessive("w2"), "n")
    if pairs:
        alone = F.struct(F.col("w1"), F.lit(None).cast("string").alias("w2"))
        both = F.when(F.col("w2").isNotNull(), F.array(alone, F.struct("w1", "w2"))).otherwise(F.array(alone))
        cleaned = cleaned.select("sentiment", F.inline(both), "n")
    return cleaned.groupBy("sentiment", "w1", "w2").agg(F.sum("n").alias("n"))


def drop_stop_terms(counts: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """``count_words`` without the stop words and the pairs that hold one.

    Removing them from the counted vocabulary gives the same counts as removing
    them from every occurrence, at a fraction of the rows.
    """
    return _drop_stop(_drop_stop(counts, stop_terms, F.col("w1")), stop_terms, F.col("w2"))


def _unigrams(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("w2").isNull()).select("sentiment", F.col("w1").alias("term"), "n")


def _bigrams(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("w2").isNotNull()).select(
        "sentiment", F.concat_ws(" ", "w1", "w2").alias("term"), "n"
    )


def term_counts(df: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """``sentiment, term, n``: occurrences of each word spelling per class, stop words out."""
    return _unigrams(_drop_stop(count_words(df, pairs=False), stop_terms, F.col("w1")))


def _fold_spellings(counts: DataFrame) -> DataFrame:
    """``sentiment, _lower, _group, spelling, n``: each counted spelling with the
    group it folds into.

    Spellings group by lower-case form. A group ending in ``s`` but not
    ``ss`` whose form without the ``s`` is also a group of the class folds
    into it, each spelling losing its last character.
    """
    low = counts.withColumn("_lower", F.lower("term"))
    groups = low.select(F.col("sentiment").alias("_s"), F.col("_lower").alias("_single")).distinct()
    plural = F.col("_lower").endswith("s") & ~F.col("_lower").endswith("ss")
    cand = F.when(plural, F.col("_lower").substr(F.lit(1), F.length("_lower") - 1))
    marked = low.withColumn("_cand", cand).join(
        groups, (F.col("sentiment") == F.col("_s")) & (F.col("_cand") == F.col("_single")), "left"
    )
    merged = F.col("_single").isNotNull()
    return marked.select(
        "sentiment",
        "_lower",
        F.when(merged, F.col("_single")).otherwise(F.col("_lower")).alias("_group"),
        F.when(merged, F.col("term").substr(F.lit(1), F.length("term") - 1)).otherwise(F.col("term")).alias("spelling"),
        "n",
    )


def _folded_groups(counts: DataFrame) -> DataFrame:
    """``sentiment, _group, term, n`` per folded group; ``term`` is its most
    frequent spelling, ties to the smallest."""
    per_spelling = _fold_spellings(counts).groupBy("sentiment", "_group", "spelling").agg(F.sum("n").alias("n"))
    return per_spelling.groupBy("sentiment", "_group").agg(
        F.min_by("spelling", F.struct((-F.col("n")).alias("a"), F.col("spelling").alias("b"))).alias("term"),
        F.sum("n").cast("long").alias("n"),
    )


def fold_term_variants(counts: DataFrame) -> DataFrame:
    """``sentiment, term, n`` with case variants and plurals merged; totals per class unchanged."""
    return _folded_groups(counts).select("sentiment", "term", "n")


def _xlogy(k: Column, x: Column) -> Column:
    return k * F.log(F.greatest(x, F.lit(_LOG_FLOOR)))


def _loglik(k: Column, n: Column, x: Column) -> Column:
    return _xlogy(k, x) + _xlogy(n - k, F.lit(1.0) - x)


def phrase_score(c12: Column, c1: Column, c2: Column, total: Column) -> Column:
    """Dunning's log-likelihood ratio for a pair seen ``c12`` times whose words
    are seen ``c1`` and ``c2`` times among ``total`` words; 0 when either
    word makes up all of them."""
    c12, c1, c2, total = (c.cast("double") for c in (c12, c1, c2, total))
    p = c2 / total
    p1 = c12 / c1
    p2 = (c2 - c12) / (total - c1)
    score = F.lit(2.0) * (
        _loglik(c12, c1, p1) + _loglik(c2 - c12, total - c1, p2) - _loglik(c12, c1, p) - _loglik(c2 - c12, total - c1, p)
    )
    return F.when((c1 == total) | (c2 == total), F.lit(0.0)).otherwise(score)


def _phrases(counts: DataFrame, stop_terms: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Folded word groups and the scored phrases with the groups of their words,
    from ``count_words``."""
    # Every later step reads this vocabulary-sized table, some several
    # times; it is written once instead of recounting the headlines for each
    # reader.
    counts = stored(drop_stop_terms(counts, stop_terms), "word_counts")
    unigram_counts = _unigrams(counts)
    spellings = _fold_spellings(unigram_counts)
    groups = _folded_groups(unigram_counts)
    group_of = spellings.select("sentiment", "_lower", "_group").distinct()
    # One row per class, and only the two training classes reach here.
    totals = unigram_counts.groupBy("sentiment").agg(F.sum("n").alias("_total"))
    pairs = _folded_groups(_bigrams(counts)).select(
        "sentiment",
        "term",
        F.col("n").alias("c12"),
        F.lower(F.split_part("term", F.lit(" "), F.lit(1))).alias("_l1"),
        F.lower(F.split_part("term", F.lit(" "), F.lit(2))).alias("_l2"),
    )

    def side(i: int) -> DataFrame:
        return group_of.join(groups.select("sentiment", "_group", "n"), ["sentiment", "_group"]).select(
            "sentiment", F.col("_lower").alias(f"_l{i}"), F.col("_group").alias(f"g{i}"), F.col("n").alias(f"c{i}")
        )

    scored = (
        pairs.join(side(1), ["sentiment", "_l1"])
        .join(side(2), ["sentiment", "_l2"])
        .join(F.broadcast(totals), "sentiment")
        .withColumn("score", phrase_score(F.col("c12"), F.col("c1"), F.col("c2"), F.col("_total")))
        .where(F.col("score") > F.lit(float(threshold)))
    )
    return groups, scored.select("sentiment", "term", F.col("c12").alias("n"), "score", "g1", "g2")


def collocations(df: DataFrame, stop_terms: DataFrame, threshold: float = PHRASE_THRESHOLD) -> DataFrame:
    """``sentiment, term, n, score``: folded word pairs scoring above ``threshold``.

    The word and pair counts are stored in the session's shared folder.
    """
    return _phrases(count_words(df), stop_terms, threshold)[1].select("sentiment", "term", "n", "score")


def top_terms(
    df: DataFrame, stop_terms: DataFrame, k: int = 200, threshold: float = PHRASE_THRESHOLD
) -> DataFrame:
    """``sentiment, term, n, weight``: the ``k`` largest words and phrases per class.

    Each phrase's count is taken from both of its words and the phrase is
    added as an entry; entries at 0 or below go. Ties go to the smaller
    term, and ``weight`` is ``n`` over the largest kept ``n`` of the class.
    The per-class limit is applied inside each task before the shuffle.
    """
    return top_counted_terms(count_words(df), stop_terms, k, threshold)


def top_counted_terms(
    counts: DataFrame, stop_terms: DataFrame, k: int = 200, threshold: float = PHRASE_THRESHOLD
) -> DataFrame:
    """``top_terms`` of headlines whose words have been counted by ``count_words``."""
    groups, phrases = _phrases(counts, stop_terms, threshold)
    taken = (
        phrases.select("sentiment", F.explode(F.array("g1", "g2")).alias("_group"), "n")
        .groupBy("sentiment", "_group")
        .agg(F.sum("n").alias("_taken"))
    )
    words = groups.join(taken, ["sentiment", "_group"], "left").select(
        "sentiment", "term", (F.col("n") - F.coalesce(F.col("_taken"), F.lit(0))).cast("long").alias("n")
    )
    entries = words.unionByName(phrases.select("sentiment", "term", F.col("n").cast("long"))).where(F.col("n") > 0)
    rank = Window.partitionBy("sentiment").orderBy(F.col("n").desc(), F.col("term").asc())
    top = entries.withColumn("_rank", F.row_number().over(rank)).where(F.col("_rank") <= k)
    return top.select(
        "sentiment",
        "term",
        "n",
        (F.col("n") / F.max("n").over(Window.partitionBy("sentiment"))).alias("weight"),
    )
