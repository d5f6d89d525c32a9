"""Reports over the scored-results table: totals and shares, the class
distribution, net sentiment per time bucket with its gap-filled moving
trend, per-batch shares and the newest headlines.

Every report is one declarative plan over the table. Aggregates combine
map-side before their shuffle, the time series is windowed in day-sized
blocks instead of one global window, and the newest rows come from a
top-k that keeps only k rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonecast.functions.columns import format_percent
from tonecast.operators.corpus import NEGATIVE, POSITIVE
from tonecast.session import stored

MINUTE_US = 60 * 1_000_000
# Buckets per block of the moving window: one day of minutes.
DAY_BUCKETS = 1440


def _is(label: str, col: str = "sentiment") -> Column:
    return F.col(col) == F.lit(label)


def sentiment_kpis(df: DataFrame) -> DataFrame:
    """One row: ``total``, ``n_positive``, ``n_negative`` and both shares as text.

    ``total`` counts every row, unknown labels and null headlines included,
    so the two shares can sum below 100. Empty input gives ``0``, ``0.0%``,
    ``0.0%``.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(_is(POSITIVE)).alias("n_positive"),
        F.count_if(_is(NEGATIVE)).alias("n_negative"),
    )
    return counts.select(
        "total",
        "n_positive",
        "n_negative",
        format_percent("n_positive", "total").alias("positive_pct"),
        format_percent("n_negative", "total").alias("negative_pct"),
    )


def sentiment_distribution(df: DataFrame) -> DataFrame:
    """``sentiment, n, share`` per non-null label; shares sum to 1.

    The denominator is a scalar subquery, computed once and shared by all
    groups.
    """
    labelled = df.where(F.col("sentiment").isNotNull())
    total = labelled.select(F.count(F.lit(1)).cast("double")).scalar()
    return (
        labelled.groupBy("sentiment")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("sentiment", "n", (F.col("n") / total).alias("share"))
    )


def bucket_start(ts: str | Column, bucket_us: int = MINUTE_US) -> Column:
    """Start of the ``[t, t + bucket)`` bucket of ``ts``, counted from the epoch,
    so buckets do not depend on the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(c) / F.lit(bucket_us)).cast("long") * F.lit(bucket_us))


def net_sentiment(df: DataFrame, ts: str = "timestamp", bucket_us: int = MINUTE_US) -> DataFrame:
    """``timestamp, net_sentiment`` per bucket holding any row: positives minus negatives.

    Other labels add 0 but still make their bucket appear.
    """
    return df.groupBy(bucket_start(ts, bucket_us).alias("timestamp")).agg(
        (F.count_if(_is(POSITIVE)) - F.count_if(_is(NEGATIVE))).cast("long").alias("net_sentiment")
    )


def fill_time_gaps(series: DataFrame, bucket_us: int = MINUTE_US, value: str = "net_sentiment") -> DataFrame:
    """Every bucket from the first to the last of ``series``, with 0 where none was.

    The grid is built from the series' bounds, first as one row per day and
    then, in parallel over days, as the buckets of each day; it grows with
    the time span, not with the rows. Empty input gives no rows.
    """
    day_us = bucket_us * DAY_BUCKETS
    bounds = series.agg(
        F.min(F.unix_micros("timestamp")).alias("_lo"), F.max(F.unix_micros("timestamp")).alias("_hi")
    ).where(F.col("_lo").isNotNull())
    days = bounds.select(
        "_lo",
        "_hi",
        F.explode(
            F.sequence(
                F.floor(F.col("_lo") / day_us).cast("long"), F.floor(F.col("_hi") / day_us).cast("long")
            )
        ).alias("_day"),
    ).repartition("_day")
    first = F.greatest(F.col("_lo"), F.col("_day") * day_us)
    last = F.least(F.col("_hi"), F.col("_day") * day_us + (day_us - bucket_us))
    grid = days.select(
        F.explode(F.sequence(first, last, F.lit(bucket_us).cast("long"))).alias("_us")
    ).select(F.timestamp_micros("_us").alias("timestamp"))
    return grid.join(series, "timestamp", "left").select(
        "timestamp", F.coalesce(F.col(value), F.lit(0)).cast("long").alias(value)
    )


def sentiment_trend(
    filled: DataFrame,
    periods: int = 3,
    bucket_us: int = MINUTE_US,
    value: str = "net_sentiment",
    block_buckets: int = DAY_BUCKETS,
) -> DataFrame:
    """Add ``trend``, the mean of ``value`` over this bucket and the
    ``periods - 1`` before it on the gap-filled grid.

    The series is windowed in blocks of ``block_buckets`` buckets aligned to
    the epoch. Each block also receives a copy of the last ``periods - 1``
    buckets of the block before it, so every window sees its full history
    while the blocks are computed in parallel; the copies are dropped after.
    """
    if periods < 1:
        raise ValueError("periods must be at least 1")
    if block_buckets < periods - 1:
        raise ValueError("a block must hold at least periods - 1 buckets")
    idx = F.floor(F.unix_micros("timestamp") / F.lit(bucket_us)).cast("long")
    keyed = filled.withColumn("_idx", idx).withColumn("_block", F.floor(F.col("_idx") / block_buckets).cast("long"))
    own = keyed.withColumn("_copy", F.lit(False))
    tail_start = block_buckets - (periods - 1)
    copies = (
        keyed.where(F.pmod(F.col("_idx"), F.lit(block_buckets)) >= tail_start)
        .withColumn("_block", F.col("_block") + 1)
        .withColumn("_copy", F.lit(True))
    )
    w = Window.partitionBy("_block").orderBy("_idx").rowsBetween(-(periods - 1), 0)
    both = own.unionByName(copies) if periods > 1 else own
    return (
        both.withColumn("trend", F.avg(F.col(value).cast("double")).over(w))
        .where(~F.col("_copy"))
        .drop("_idx", "_block", "_copy")
    )


def minute_sentiment_series(df: DataFrame, ts: str = "timestamp", periods: int = 3) -> DataFrame:
    """``timestamp, net_sentiment, trend``: the gap-filled per-minute series with its trend."""
    return filled_series(net_sentiment(df, ts), periods)


def filled_series(net: DataFrame, periods: int = 3) -> DataFrame:
    """``minute_sentiment_series`` of a table of ``net_sentiment``."""
    # One row per minute, read for its bounds, the gaps and the trend.
    return sentiment_trend(fill_time_gaps(stored(net, "net_sentiment")), periods).select(
        "timestamp", "net_sentiment", "trend"
    )


def trend_at_landing(lines: DataFrame, series: DataFrame, time_col: str = "landed_at") -> DataFrame:
    """``line_id``, ``time_col``, ``minute, trend``: the trend that was known when each line landed.

    ``series`` is a ``minute_sentiment_series``; a minute is known once it has
    ended. As no minute is missing between its first and last, the one to look up
    follows from the time alone: the minute before the landing's, or the last one
    for lines that landed later. Lines that landed before the first minute had
    ended get nulls.
    """
    known = series.select(F.col("timestamp").alias("minute"), "trend")
    last = F.coalesce(series.select(F.max("timestamp")).scalar(), F.lit(0).cast("timestamp"))
    before = F.least(bucket_start(F.col(time_col) - F.expr("INTERVAL 1 MINUTE")), last)
    landed = lines.select("line_id", time_col, before.alias("minute"))
    found = known.withColumn("known", F.lit(True))
    minute = F.when(F.col("known"), F.col("minute")).alias("minute")
    return landed.join(found, "minute", "left").select("line_id", time_col, minute, "trend")


def latest_headlines(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest rows: time descending, then headline (nulls first) and label.

    A sort followed by a limit plans as a top-k, which keeps at most ``k``
    rows per task before the single final merge.
    """
    return (
        df.select("timestamp", "value", "sentiment")
        .orderBy(F.col("timestamp").desc(), F.col("value").asc_nulls_first(), F.col("sentiment").asc_nulls_first())
        .limit(k)
    )


def batch_positive_share(df: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Per micro-batch: ``n`` rows, ``n_positive`` and the positive share as text."""
    return (
        df.groupBy(batch_col)
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(_is(POSITIVE)).alias("n_positive"))
        .select(batch_col, "n", "n_positive", format_percent("n_positive", "n").alias("positive_pct"))
    )
