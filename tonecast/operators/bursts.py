"""Bursts of good or bad news: runs of minutes in which a class is unusually frequent.

Each minute is either normal, with the class's overall share of the headlines, or
in a burst, with up to twice the odds. Entering a burst has a price, so short
flickers do not count; the states with the lowest total cost hold.

The best states are usually found minute by minute. Here the days are worked
through in parallel: what a minute adds to the advantage of being in a burst is a
shift followed by a clamp between two bounds, and a whole day of such steps is
again one shift and one clamp. The days' steps are chained first, which tells
each day what it starts with. A second pass settles the minutes whose state
depends on what follows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonecast.operators.corpus import NEGATIVE, POSITIVE
from tonecast.operators.reports import DAY_BUCKETS, MINUTE_US, bucket_start, fill_time_gaps
from tonecast.session import stored

_DAY = ["sentiment", "day"]


def _clamp(x: Column, low: Column, high: Column) -> Column:
    return F.greatest(low, F.least(high, x))


def class_minutes(df: DataFrame) -> DataFrame:
    """``sentiment, timestamp, day, n, gain, price`` for every minute of the results and class.

    ``gain`` is what the minute's cost falls by in a burst, ``price`` the cost of
    entering one. A class with no headlines, or with all of them, has no rows.
    """
    counts = stored(
        df.groupBy(bucket_start("timestamp").alias("timestamp")).agg(
            *(F.count_if(F.col("sentiment") == name).alias(name) for name in (POSITIVE, NEGATIVE)),
        ),
        "class_minutes",
    )
    every = fill_time_gaps(counts.select("timestamp", F.lit(0).alias("none")), value="none").select("timestamp")
    both = (F.col(POSITIVE) + F.col(NEGATIVE)).alias("both")
    minutes = every.join(counts.select("*", both), "timestamp", "left").fillna(0)
    span = (F.max(F.unix_micros("timestamp")) - F.min(F.unix_micros("timestamp"))) / MINUTE_US + 1
    totals = counts.agg(F.sum(POSITIVE).alias(POSITIVE), F.sum(NEGATIVE).alias(NEGATIVE), span.alias("minutes"))

    def one(name: str) -> DataFrame:
        share = (F.col(name) / (F.col(POSITIVE) + F.col(NEGATIVE))).alias("share")
        of_class = totals.where(F.col(POSITIVE) + F.col(NEGATIVE) > 0).select(share, F.log("minutes").alias("price")).where("share > 0 AND share < 1")
        # With odds of 2p / (1 + p) in a burst, the two costs differ by no more than this.
        gain = F.col(name) * F.log(F.lit(2.0)) - F.col("both") * F.log(1 + F.col("share"))
        rows = minutes.crossJoin(F.broadcast(of_class))  # one row
        return rows.select(F.lit(name).alias("sentiment"), "timestamp", F.col(name).alias("n"), gain.alias("gain"), "price")

    day = F.floor(F.unix_micros("timestamp") / (MINUTE_US * DAY_BUCKETS)).alias("day")
    return reduce(DataFrame.unionByName, map(one, (POSITIVE, NEGATIVE))).select("*", day)


def _start_of_days(days: DataFrame) -> DataFrame:
    """``sentiment, day, lead``: a burst's advantage over no burst before each day."""

    def chained(state: Column, gain: Column, price: Column) -> Column:
        low, high = gain - price, gain
        return F.struct(
            (state["shift"] + gain).alias("shift"),
            _clamp(state["low"] + gain, low, high).alias("low"),
            _clamp(state["high"] + gain, low, high).alias("high"),
        )

    nothing = F.struct(F.lit(0.0).alias("shift"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    steps = days.withColumn("step", F.aggregate("gains", nothing, lambda state, gain: chained(state, gain, F.col("price"))))
    # One entry per day and class from here on.
    listed = steps.groupBy("sentiment").agg(F.min("price").alias("price"), F.sort_array(F.collect_list(F.struct("day", "step"))).alias("days"))
    first = F.struct((-F.col("price")).alias("lead"), F.array().cast("array<struct<day:bigint,lead:double>>").alias("out"))
    leads = F.aggregate(
        "days",
        first,
        lambda state, d: F.struct(
            _clamp(state["lead"] + d["step"]["shift"], d["step"]["low"], d["step"]["high"]).alias("lead"),
            F.concat(state["out"], F.array(F.struct(d["day"].alias("day"), state["lead"].alias("lead")))).alias("out"),
        ),
        lambda state: state["out"],
    )
    return listed.select("sentiment", F.inline(leads))


def news_bursts(df: DataFrame) -> DataFrame:
    """``sentiment, start_minute, end_minute, n, weight``: every burst of each class.

    ``n`` counts the class's headlines in it; ``weight`` is how much less its
    minutes cost as a burst, without the price of entering.
    """
    minutes = stored(class_minutes(df), "burst_minutes")
    days = minutes.groupBy(*_DAY).agg(
        F.min("price").alias("price"), F.sort_array(F.collect_list(F.struct("timestamp", "gain", "n"))).alias("minutes")
    )
    days = stored(days.withColumn("gains", F.col("minutes.gain")), "burst_days")
    empty = F.struct(F.col("lead").alias("lead"), F.array().cast("array<double>").alias("out"))

    def follow(state: Column, gain: Column) -> Column:
        lead = gain + _clamp(state["lead"], -F.col("price"), F.lit(0.0))
        return F.struct(lead.alias("lead"), F.concat(state["out"], F.array(lead)).alias("out"))

    leads = F.aggregate("gains", empty, follow, lambda state: state["out"])
    told = days.join(_start_of_days(days), _DAY).select(*_DAY, "price", F.inline(F.arrays_zip("minutes", leads.alias("lead"))))
    # A clear lead decides a minute; in between, it is like the one that follows.
    decided = F.when(F.col("lead") > 0, True).when(F.col("lead") <= -F.col("price"), False)
    rows = told.select(*_DAY, "minutes.*", decided.alias("burst"))
    later = Window.partitionBy("sentiment").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    opening = rows.groupBy(*_DAY).agg(F.min_by("burst", F.when(F.col("burst").isNotNull(), F.col("timestamp"))).alias("opening"))
    carried = opening.select(*_DAY, F.first("opening", ignorenulls=True).over(later).alias("after"))
    ahead = Window.partitionBy(*_DAY).orderBy("timestamp").rowsBetween(0, Window.unboundedFollowing)
    state = F.coalesce(F.first("burst", ignorenulls=True).over(ahead), "after", F.lit(False))
    inside = rows.join(carried, _DAY).withColumn("state", state).where("state")
    # Runs within a day, then those that go on over midnight.
    minute = F.floor(F.unix_micros("timestamp") / MINUTE_US)
    run = minute - F.row_number().over(Window.partitionBy(*_DAY).orderBy("timestamp"))
    pieces = inside.withColumn("run", run).groupBy(*_DAY, "run").agg(
        F.min("timestamp").alias("start_minute"), F.max("timestamp").alias("end_minute"), F.sum("n").alias("n"), F.sum("gain").alias("weight")
    )
    order = Window.partitionBy("sentiment").orderBy("start_minute")
    apart = F.unix_micros("start_minute") - F.unix_micros(F.lag("end_minute").over(order)) > MINUTE_US
    joined = pieces.withColumn("begins", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("burst", F.sum("begins").over(order))
    return joined.groupBy("sentiment", "burst").agg(
        F.min("start_minute").alias("start_minute"), F.max("end_minute").alias("end_minute"), F.sum("n").alias("n"), F.sum("weight").alias("weight")
    ).drop("burst")
