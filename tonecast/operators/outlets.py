"""Reports by outlet and day: subtotals at every level and fresh headlines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Entries up to which a sketch counts exactly; beyond, its relative error is
# about one over the square root, 0.8 %.
_SKETCH_BITS = 14
_LEVELS = ("source", "day", "sentiment")

# Size of the rows that one task sorts by headline, and what a row takes beside its headline.
PARTITION_BYTES = 80 << 20
_ROW_BYTES = 64
# Tasks that share the counting of equal rows.
_SHARES = 16


def _day(ts: str = "timestamp"):
    """The UTC day of ``ts``, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def sentiment_subtotals(df: DataFrame) -> DataFrame:
    """``level, source, day, sentiment, n, n_headlines`` for every subset of outlet,
    day and label.

    ``level`` names the subset, ``source+day`` for instance, or ``all``; columns
    outside it are null. ``n`` counts rows, ``n_headlines`` distinct non-null
    headlines. The rows of a headline are sorted once for each rotation of outlet,
    day and label. Where a row differs from the one before it, the headline is new
    to every subset that the differing columns are part of. Adding up these firsts
    gives the distinct headlines of each subset, so no row is repeated for the
    levels until only totals are left.
    """
    rows = _by_headline(df.select("source", _day().alias("day"), "sentiment", "value"))
    firsts = {}
    for i in range(len(_LEVELS)):
        order = (*_LEVELS[i:], *_LEVELS[:i])
        rows = rows.withColumn(f"_same{i}", _same_as_before(order))
        # The empty subset and the full one are the same in every rotation.
        for size in range(len(order) + 1) if i == 0 else range(1, len(order)):
            subset = tuple(c for c in _LEVELS if c in order[:size])
            firsts[subset] = F.count_if(F.col("value").isNotNull() & (F.col(f"_same{i}") < size))
    totals = rows.groupBy(*_LEVELS).agg(F.sum("n").alias("n"), F.array(*firsts.values()).alias("firsts"))
    level = lambda i, subset: F.struct(
        F.lit("+".join(subset) or "all").alias("level"),
        *((F.col(c) if c in subset else F.lit(None).cast(totals.schema[c].dataType)).alias(c) for c in _LEVELS),
        F.col("firsts")[i].alias("n_headlines"),
    )
    leveled = totals.select(F.explode(F.array(*(level(i, subset) for i, subset in enumerate(firsts)))).alias("at"), "n").select("at.*", "n")
    return leveled.groupBy("level", *_LEVELS).agg(F.sum("n").alias("n"), F.sum("n_headlines").alias("n_headlines"))


def _by_headline(rows: DataFrame) -> DataFrame:
    """The different ``rows`` with their number ``n``, all of a headline in one
    partition; a few rows may stay repeated.

    There are as many partitions as it takes for each to hold at most about
    ``PARTITION_BYTES``. Equal rows are counted before a headline's rows meet, in up
    to ``_SHARES`` tasks, so a headline that fills much of the table leaves no more
    than that many rows for each outlet, day and label. Counting takes about half
    the memory of the sorts that follow, hence half as many partitions.
    """
    size = rows.agg(F.sum(F.coalesce(F.octet_length("value"), F.lit(0)) + _ROW_BYTES)).first()[0] or 0
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = -(-size // PARTITION_BYTES)
    key = (*rows.columns, "_share")
    shared = rows.withColumn("_share", F.spark_partition_id() % _SHARES).repartition(max(least, parts // 2), *key)
    return shared.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).drop("_share").repartition(max(least, parts), "value")


def _same_as_before(order: Sequence[str]) -> Column:
    """How many leading columns of ``order`` a row shares with the one before it
    among its headline's rows in that order; -1 for the first."""
    among = Window.partitionBy("value").orderBy(*order)
    same = F.when(F.row_number().over(among) == 1, -1)
    for i, c in enumerate(order):
        same = same.when(~F.col(c).eqNullSafe(F.lag(c).over(among)), i)
    return same.otherwise(len(order))


def headline_sketches(df: DataFrame) -> DataFrame:
    """``source, day, headlines``: a theta sketch of each outlet's headlines of a day.

    Sketches combine across days, outlets and tables without reading the rows
    again. Rows with a null outlet or headline are left out.
    """
    known = df.where(F.col("source").isNotNull() & F.col("value").isNotNull())
    # Sketches skip empty strings; a sign before each makes the empty headline count.
    headline = F.concat(F.lit("="), F.col("value"))
    return known.groupBy("source", _day().alias("day")).agg(F.theta_sketch_agg(headline, _SKETCH_BITS).alias("headlines"))


def fresh_headlines(sketches: DataFrame, days: int = 7) -> DataFrame:
    """``source, day, n_day, n_week, n_fresh`` from ``headline_sketches``.

    The different headlines of the day, of the ``days`` days that end with it, and
    those of the day that none of the days before it in that time had.
    """
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead")
    reach = sketches.select("source", F.col("day").alias("from"), ahead, "headlines")
    reach = reach.select("source", F.date_add("from", F.col("ahead")).alias("day"), "ahead", "headlines")
    own, before = F.when(F.col("ahead") == 0, F.col("headlines")), F.when(F.col("ahead") > 0, F.col("headlines"))
    met = reach.groupBy("source", "day").agg(
        F.any_value(own, ignoreNulls=True).alias("own"), F.theta_union_agg(before, _SKETCH_BITS).alias("before")
    )
    count = F.theta_sketch_estimate
    return met.where("own IS NOT NULL").select(
        "source",
        "day",
        count("own").alias("n_day"),
        count(F.theta_union("own", "before", _SKETCH_BITS)).alias("n_week"),
        count(F.theta_difference("own", "before")).alias("n_fresh"),
    )
