"""Benchmark decontamination by shared word windows.

The benchmark's word windows are a broadcast hash set. Documents are scanned
in two steps, both built-in DataFrame work:

1. A window of ``window`` words always covers one whole block of half that
   length, wherever it starts. So only every document's consecutive blocks
   are looked up among the benchmark's word sequences of that length.
2. Documents with a block in common are read again, and each of their
   windows is verified word for word.

The hit words then count against the document, and either the document or
just the hit words are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonecast.llm.tables import beside_texts, broadcast_if_small, unused, without_ids
from tonecast.session import stored

# What separates words once A-Z are lower-cased, and in a text as written.
_OTHER = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
_BETWEEN = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"[^{_OTHER}]+"), F.lit(0))


def _folded(text: Column) -> Column:
    """``text`` in lower case, alike wherever a word stands: a capital sigma
    has two lower-case forms, depending on what follows."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def _sequences(words: Column, length: Column, step: Column) -> Column:
    """``words`` in sequences of ``length``, starting at every ``step``-th word."""
    last = F.floor((F.size(words) - length) / step).cast("int")
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.array_join(F.slice(words, i * step + 1, length), " "))


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = 10) -> DataFrame:
    """``gram, length, items``: each distinct window and the items it occurs in.

    An item of fewer words is one window; items without words have none.
    """
    words = benchmark.select(
        benchmark[id_col].cast("string").alias("item"),
        _words(F.translate(benchmark[text_col].cast("string"), _UPPER, _LOWER)).alias("words"),
    ).where(F.size("words") > 0)
    sized = words.withColumn("length", F.least(F.lit(window), F.size("words")))
    grams = sized.select("item", "length", F.explode(_sequences(F.col("words"), F.col("length"), F.lit(1))).alias("gram"))
    return stored(grams.groupBy("gram", "length").agg(F.collect_set("item").alias("items")), "benchmark_windows")


def _scan(docs: DataFrame, grams: DataFrame, block: int, id_col: str, text_col: str) -> DataFrame:
    """``id, check, row, n_words, candidate`` of every row of ``docs``."""
    parts = grams.select(F.split(_folded(F.col("gram")), " ").alias("words"))
    known = parts.select(F.explode(_sequences(F.col("words"), F.lit(block), F.lit(1))).alias("gram")).distinct()
    text = docs[text_col].cast("string")
    words = docs.select(
        docs[id_col].alias("id"),
        F.xxhash64(text).alias("check"),
        F.monotonically_increasing_id().alias("row"),
        F.coalesce(_words(_folded(text)), F.array().cast("array<string>")).alias("words"),
    )
    blocks = words.select(
        "id",
        "check",
        "row",
        F.size("words").alias("n_words"),
        F.explode_outer(_sequences(F.col("words"), F.lit(block), F.lit(block))).alias("gram"),
    )
    met = blocks.join(broadcast_if_small(known.withColumn("known", F.lit(True))), "gram", "left")
    seen = met.groupBy("id", "check", "row", "n_words").agg(F.coalesce(F.max("known"), F.lit(False)).alias("candidate"))
    return stored(seen, "benchmark_candidates")


def _hits(docs: DataFrame, scanned: DataFrame, grams: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``hit_id, hit_check, hit`` (word positions) and ``items`` of documents with a window."""
    ids = beside_texts(scanned.where("candidate").select(F.col("id").alias("_candidate")).distinct())
    near = docs.select(docs[id_col].alias("hit_id"), docs[text_col].cast("string").alias("text"))
    near = near.join(ids, near["hit_id"].eqNullSafe(ids["_candidate"]), "left_semi")
    words = near.select(
        "hit_id", F.xxhash64("text").alias("hit_check"), _words(F.translate("text", _UPPER, _LOWER)).alias("words")
    )
    lengths = [r[0] for r in grams.select("length").distinct().collect()]
    windows = None
    for n in lengths:
        of = words.select("hit_id", "hit_check", F.posexplode(_sequences(F.col("words"), F.lit(n), F.lit(1))).alias("at", "gram"))
        windows = of if windows is None else windows.unionByName(of)
    found = windows.join(broadcast_if_small(grams), "gram")
    covered = F.transform(F.collect_set(F.struct("at", "length")), lambda w: F.sequence(w["at"], w["at"] + w["length"] - 1))
    return found.groupBy("hit_id", "hit_check").agg(
        F.array_distinct(F.flatten(covered)).alias("hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, n_items, items_sha256,
    contaminated``, and the arrays ``hit`` (word positions from 0) and ``items``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with
    A-Z lower-cased. Null texts have no words. Repeated rows are returned as
    often as they occur. Items without an identifier hit words but are not
    counted. Without benchmark words nothing is contaminated; other columns
    of both tables are ignored.
    """
    grams = benchmark_windows(benchmark, item_col, item_text_col, window)
    shortest = grams.agg(F.min("length")).first()[0]
    scanned = _scan(docs, grams, ((shortest or window) + 1) // 2, id_col, text_col)
    if shortest is None:
        hits = scanned.where("false").selectExpr(
            "id AS hit_id", "check AS hit_check", "cast(array() AS array<int>) AS hit", "cast(array() AS array<string>) AS items"
        )
    else:
        hits = _hits(docs, scanned, grams, id_col, text_col)
    out = scanned.join(hits, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("check") == F.col("hit_check")), "left")
    hit = F.coalesce("hit", F.array().cast("array<int>"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return out.select(
        F.col("id").alias("doc_id"),
        F.col("n_words").cast("long").alias("n_words"),
        F.size(hit).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size(hit) > 0).alias("contaminated"),
        hit.alias("hit"),
        items.alias("items"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", remove: str = "documents", window: int = 10
) -> DataFrame:
    """``docs`` free of benchmark windows, all columns unchanged but the text.

    ``remove="documents"`` drops every document with a hit; ``"spans"`` takes
    only the hit words out, each with the characters between it and the word
    before. Identifiers must tell documents apart.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    found = contamination(docs, benchmark, id_col, text_col, window=window).where("contaminated")
    if remove == "documents":
        return without_ids(docs, found.select("doc_id").distinct(), id_col)
    hits = found.groupBy("doc_id").agg(F.first("hit").alias("_hit"))
    hit = unused(docs, "_hit")
    hits = beside_texts(hits.select(F.col("doc_id").alias(hit + "_id"), F.col("_hit").alias(hit)))
    text = docs[text_col]
    pieces = F.regexp_extract_all(text, F.lit(f"[{_BETWEEN}]*[^{_BETWEEN}]+"), F.lit(0))
    kept = F.array_except(F.sequence(F.lit(0), F.size(pieces) - 1), F.col(hit))
    cut = F.concat(F.array_join(F.transform(kept, lambda i: F.get(pieces, i)), ""), F.regexp_extract(text, f"[{_BETWEEN}]*\\z", 0))
    joined = docs.join(hits, docs[id_col].eqNullSafe(hits[hit + "_id"]), "left")
    clean = F.when(F.col(hit).isNull(), text).otherwise(cut)
    return joined.select(*(clean.alias(c) if c == text_col else docs[c] for c in docs.columns))
