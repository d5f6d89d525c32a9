"""Following the feed's stories while polls and landed lines stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonecast.sources.feeds import landable_titles
from tonecast.sources.landing import landing_text
from tonecast.streaming.batches import append_results, read_batches
from tonecast.streaming.jobs import start_batches, write_scored_stream

HOUR_US = 3_600_000_000
# A story that no poll lists for longer than this has left the feed.
PAUSE_US = 6 * HOUR_US
# A line is taken to come from a poll at most this long before it landed.
REACH_US = 3 * HOUR_US

_SIGHTINGS = "value string, span long, first_seen timestamp, last_seen timestamp, n_polls long"


# ---- when stories entered and left the feed ---------------------------------


def story_sightings(polls: DataFrame, pause_us: int = PAUSE_US) -> DataFrame:
    """``value, span, first_seen, last_seen, n_polls``: the polls that list each
    title, summed up per stretch of time as long as the pause.

    Two polls of one stretch are never further apart than the pause, so they
    belong to one listing whatever comes later. A title thus has a few rows a day
    however many polls list it, and the rows of several tables can be merged.
    """
    listed = landable_titles(polls, keep=("poll_id", "fetched_at")).distinct()
    span = F.floor(F.unix_micros("fetched_at") / pause_us).alias("span")
    return listed.groupBy("value", span).agg(
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"), F.count(F.lit(1)).alias("n_polls")
    )


def merged_sightings(rows: DataFrame) -> DataFrame:
    return rows.groupBy("value", "span").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.sum("n_polls").alias("n_polls")
    )


def listings(sightings: DataFrame, pause_us: int = PAUSE_US) -> DataFrame:
    """``value, first_seen, last_seen, n_polls``: each unbroken listing of each title."""
    order = Window.partitionBy("value").orderBy("span")
    pause = F.unix_micros("first_seen") - F.unix_micros(F.lag("last_seen").over(order))
    begins = F.coalesce(pause > pause_us, F.lit(False)).cast("int")
    numbered = merged_sightings(sightings).withColumn("begins", begins).withColumn("listing", F.sum("begins").over(order))
    return numbered.groupBy("value", "listing").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.sum("n_polls").alias("n_polls")
    ).drop("listing")


def start_story_tracking(polls: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Add the sightings of a stream of feed polls to ``target``.

    Polls may arrive in any order and none is too late: a late one can join two
    listings into one. Each poll is counted once, also after a restart.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        append_results(target, batch_id, {"sightings": story_sightings(batch)}, lambda _, rows: merged_sightings(rows))

    return start_batches(polls, add, checkpoint, available_now)


def read_story_lifetimes(spark: SparkSession, target: str) -> DataFrame:
    """``listings`` of all polls that ``start_story_tracking`` has seen so far."""
    return listings(read_batches(spark, target, "sightings", _SIGHTINGS))


# ---- how long lines take to land --------------------------------------------


def start_landing_matches(
    polls: DataFrame, lines: DataFrame, target: str, checkpoint: str, late: str | None = None, available_now: bool = True
) -> StreamingQuery:
    """Join a stream of landed lines to a stream of the feed polls that offered them.

    Appends ``line_id, landed_at, fetched_at`` to ``target``: one row without
    ``fetched_at`` per line, and one for each time at which a poll up to three
    hours before offered a line of the same text. ``read_landing_delays`` makes one row of
    these.

    The join keeps what it has seen until both streams are ``late`` (such as ``"1
    day"``) past it, and drops rows that arrive later still. Without ``late``,
    everything is kept and nothing is dropped.
    """
    titles = landing_text(landable_titles(polls, keep=("fetched_at",)), keep=("fetched_at",))
    if late:
        titles, lines = titles.withWatermark("fetched_at", late), lines.withWatermark("landed_at", late)
    # Each offer is valid in its own block of time and the next, so the lines of a
    # common title are spread over time instead of meeting in one task.
    block = F.floor(F.unix_micros("fetched_at") / REACH_US)
    offers = titles.select("fetched_at", F.explode(F.array_distinct(F.split("value", "\n"))).alias("offered")).select(
        "fetched_at", "offered", F.explode(F.array(block, block + 1)).alias("block")
    )
    landed = lines.select("line_id", "landed_at", "value", F.floor(F.unix_micros("landed_at") / REACH_US).alias("at_block"))
    near = (
        (F.col("offered") == F.col("value"))
        & (F.col("block") == F.col("at_block"))
        & (F.col("fetched_at") <= F.col("landed_at"))
        & (F.col("fetched_at") >= F.col("landed_at") - F.expr(f"INTERVAL {REACH_US // HOUR_US} HOURS"))
    )
    matched = landed.join(offers, near).select("line_id", "landed_at", "fetched_at")
    alone = lines.select("line_id", "landed_at", F.lit(None).cast("timestamp").alias("fetched_at"))
    return write_scored_stream(matched.unionByName(alone), target, checkpoint, available_now)


def read_landing_delays(spark: SparkSession, target: str) -> DataFrame:
    """``line_id, landed_at, fetched_at, delay_seconds`` per landed line: the last
    poll that offered it and the time since; both null if no poll did."""
    rows = spark.read.schema("line_id long, landed_at timestamp, fetched_at timestamp").parquet(target)
    latest = rows.groupBy("line_id").agg(F.max("landed_at").alias("landed_at"), F.max("fetched_at").alias("fetched_at"))
    return latest.withColumn("delay_seconds", (F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / 1e6)
