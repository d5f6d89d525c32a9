"""Labelled training lines: parsing, filtering, class sizes and balancing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonecast.session import stored

POSITIVE = "positive"
NEGATIVE = "negative"
NEUTRAL = "neutral"
TRAINING_CLASSES = (NEGATIVE, POSITIVE)

# Key-range buckets a class's window is split into at each level.
_CUT_BUCKETS = 4096
# Tasks that the rows of one class are dealt over when they meet its values.
_SPREAD = 32


def _with_class_values(df: DataFrame, values: DataFrame, by: str, spread_on: str) -> DataFrame:
    """``df`` with the columns of ``values``, one row per ``by``, joined on.

    A class may hold most of the rows, so each class's values are repeated
    and its rows dealt out by a hash of ``spread_on``. A small ``values`` is
    broadcast by Spark's own size check.
    """
    parts = values.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1))))
    return df.withColumn("_part", F.pmod(F.hash(spread_on), F.lit(_SPREAD))).join(parts, [by, "_part"]).drop("_part")


def parse_labeled_lines(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Split ``value`` at its first comma into ``sentiment`` and ``text``.

    Later commas and quotes stay in the text; a line without a comma gives
    null text. Nothing is trimmed or case-folded.
    """
    parts = F.split(F.col(value_col), ",", 2)
    return df.withColumn("sentiment", F.get(parts, 0)).withColumn("text", F.get(parts, 1))


def usable_label(sentiment: Column, text: Column) -> Column:
    return sentiment.isNotNull() & (sentiment != F.lit("")) & (sentiment != F.lit(NEUTRAL)) & text.isNotNull()


def drop_unusable_labels(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null, non-empty label other than exactly
    ``neutral`` and non-null text. Empty text stays."""
    return df.where(usable_label(F.col("sentiment"), F.col("text")))


def filter_sentiment(df: DataFrame, *labels: str, col: str = "sentiment") -> DataFrame:
    """Exact, case-sensitive class match."""
    return df.where(F.col(col).isin(*(labels or TRAINING_CLASSES)))


def class_sizes(df: DataFrame) -> DataFrame:
    """One row: ``n_positive``, ``n_negative`` and ``n_minority``, the smaller.

    One aggregate with conditional counts, so an absent class shows as 0.
    """
    s = F.col("sentiment")
    return df.agg(
        F.count_if(s == F.lit(POSITIVE)).alias("n_positive"),
        F.count_if(s == F.lit(NEGATIVE)).alias("n_negative"),
    ).withColumn("n_minority", F.least("n_positive", "n_negative"))


def limit_per_class(df: DataFrame, n: int, by: str = "sentiment", order: str = "line_id") -> DataFrame:
    """Keep the ``n`` rows with the smallest ``order`` of each ``by`` value.

    ``order`` must be an integer key, unique within a class. Each class's key
    range is split into buckets, a count per bucket tells which one holds the
    n-th key, and the range shrinks to that bucket until a single key is
    left: the cut. No rows are ranked or gathered, however the keys cluster;
    a level divides the range by ``4096``, so 64-bit keys need six at most.
    The keys are taken from ``df`` once, and each level reads only those in the
    range that is left.
    """
    key = F.col(order).cast("decimal(20,0)")
    wide = "decimal(20,0)"
    keys = stored(df.select(by, order), "class_keys")
    cuts = keys.groupBy(by).agg(
        F.min(order).cast(wide).alias("_low"), F.max(order).cast(wide).alias("_high"), F.count(F.lit(1)).alias("_rows")
    )
    # A class with n rows or fewer is kept up to its last key.
    whole = F.col("_rows") <= F.lit(int(n))
    cuts = stored(
        cuts.where(F.lit(int(n) > 0)).select(
            by, F.when(whole, F.col("_high")).otherwise(F.col("_low")).alias("_low"), "_high", F.lit(int(n)).cast("long").alias("_take")
        ),
        "class_cuts",
    )
    open_cuts, level = cuts.where("_low < _high"), 0
    while not open_cuts.isEmpty():
        if level:
            inside = _with_class_values(keys, open_cuts, by, order).where(key.between(F.col("_low"), F.col("_high")))
            keys = stored(inside.select(by, order), "class_keys")
        level += 1
        width = F.ceil((F.col("_high") - F.col("_low") + 1) / _CUT_BUCKETS).cast(wide)
        inside = _with_class_values(keys, open_cuts.withColumn("_width", width), by, order).where(
            key.between(F.col("_low"), F.col("_high"))
        )
        bucket = F.floor((key - F.col("_low")) / F.col("_width")).cast("long").alias("_bucket")
        counts = inside.groupBy(by, "_low", "_high", "_take", "_width", bucket).agg(F.count(F.lit(1)).alias("_count"))
        upto = F.sum("_count").over(Window.partitionBy(by).orderBy("_bucket"))
        held = counts.withColumn("_upto", upto).where("_upto >= _take AND _upto - _count < _take")
        low = F.col("_low") + F.col("_bucket") * F.col("_width")
        narrowed = held.select(
            by,
            low.cast(wide).alias("_low"),
            F.least(F.col("_high"), low + F.col("_width") - 1).cast(wide).alias("_high"),
            (F.col("_take") - F.col("_upto") + F.col("_count")).alias("_take"),
        )
        cuts = stored(cuts.where("_low >= _high").unionByName(narrowed), "class_cuts")
        open_cuts = cuts.where("_low < _high")
    kept = _with_class_values(df, cuts.select(by, F.col("_high").alias("_cut")), by, order)
    return kept.where(key <= F.col("_cut")).drop("_cut")


def limit_per_class_by_text(df: DataFrame, n: int, by: str = "sentiment", text: str = "value") -> DataFrame:
    """Keep ``n`` rows of each ``by`` value, chosen by nothing but their ``text``.

    For tables without a key. The texts are taken in the order of a hash, so the
    choice does not depend on the order of rows or files. Repeated texts count
    separately; of the last text that fits, as many copies stay as there is room
    for. There must be few classes.
    """
    keyed = df.withColumn("_key", F.xxhash64(text))
    kept = stored(limit_per_class(keyed, n, by=by, order="_key"), "class_texts")
    last = kept.groupBy(by).agg(F.count(F.lit(1)).alias("rows"), F.max("_key").alias("_key"))
    for row in last.where(F.col("rows") > n).collect():
        at_cut = (F.col(by) == row[by]) & (F.col("_key") == row["_key"])
        room = kept.where(at_cut).count() - (row["rows"] - n)
        # The copies are equal, so one row stands for all.
        one = kept.where(at_cut).orderBy(text).limit(1)
        copies = one.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(room)))).drop("_copy")
        kept = kept.where(~at_cut).unionByName(copies)
    return kept.drop("_key")


def balance_classes(df: DataFrame, order: str = "line_id", m: int | None = None) -> DataFrame:
    """Both classes cut to the minority size ``m``: ``2 * m`` rows, duplicates kept.

    ``m`` is counted here unless the caller already knows it.
    """
    classes = filter_sentiment(df, *TRAINING_CLASSES)
    if m is None:
        m = class_sizes(classes).first()["n_minority"]
    return limit_per_class(classes, m, by="sentiment", order=order)


def rejected_lines(df: DataFrame) -> DataFrame:
    """Parsed lines that cannot train: label not exactly ``positive`` or
    ``negative``, or null text. Together with the usable lines of both
    classes they make up all input lines, without overlap."""
    s, t = F.col("sentiment"), F.col("text")
    trains = s.isin(*TRAINING_CLASSES) & t.isNotNull()
    return df.where(~F.coalesce(trains, F.lit(False)))


def ordered_positions(df: DataFrame, *order: Column, out: str = "_pos") -> DataFrame:
    """Add ``out``, the zero-based position of each row in a total ``order``.

    The rows are range-partitioned by the sort and stored with their
    partition; each partition numbers its own rows, and a table of one row
    per partition supplies the offsets. No step gathers the rows into one
    task.
    """
    ranked = stored(
        df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id()),
        "ordered_rows",
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    sizes = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return ranked.join(offsets, "_pid").withColumn(out, F.col("_offset") + local).drop("_pid", "_mid", "_offset")


def index_labels(df: DataFrame, col: str = "sentiment", out: str = "label", spread_on: str = "line_id") -> DataFrame:
    """Add ``out``, the class index of ``col``: labels by falling row count,
    ties by label in code-point order, numbered from 0. Null labels are
    skipped. The same numbering as MLlib's ``StringIndexer`` with
    ``frequencyDesc``; the label table is ranked without a single-task sort.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    ranked = ordered_positions(counts, F.col("_n").desc(), F.col(col).asc(), out="_idx")
    return _with_class_values(df, ranked.select(col, F.col("_idx").cast("double").alias(out)), col, spread_on)
