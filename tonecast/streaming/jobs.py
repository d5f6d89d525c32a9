"""Streams of headline lines: reading, stamping, scoring and durable sinks.

Scoring is stateless: every input row gives exactly one output row, so a
stream scales like a batch job of the same size and needs no watermark.
Sinks are Parquet folders written through Spark's file-sink log, which
makes a restart from the checkpoint write each input exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonecast.functions.columns import to_event_time
from tonecast.operators.model import SentimentModel, decoded_sentiment, predict_sentiment
from tonecast.sources.feeds import landable_titles
from tonecast.sources.landing import landing_text
from tonecast.sources.tables import table_path
from tonecast.streaming.batches import append_batch, read_batches


def parquet_table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet table ``name`` of ``folder``, one file at a time if asked.

    The table may be one file or a folder of them; files that arrive later
    are picked up. The schema is taken from the table as it is now.
    """
    schema = spark.read.parquet(table_path(folder, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A stream reads folders; as a pattern the path may also name one file.
    return reader.parquet(f"{table_path(folder, name)[:-1]}[t]")


def read_headline_stream(spark: SparkSession, path: str) -> DataFrame:
    """Landed headline text under ``path`` as an unbounded stream of lines, ``value``."""
    return spark.readStream.text(path)


def stamp_arrival(df: DataFrame, time_col: str | None = None, out: str = "timestamp") -> DataFrame:
    """Add ``out``: the processing time of the micro-batch, or ``time_col`` as a
    timestamp when one is given (for replays and tests)."""
    if time_col is None:
        return df.withColumn(out, F.current_timestamp())
    return to_event_time(df, time_col, out)


def score_stream(
    df: DataFrame,
    model: SentimentModel,
    text_col: str = "value",
    time_col: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """``keep..., timestamp, value, sentiment``: one row per input row.

    Works the same on a table and a stream: clean, stamp, predict and
    decode, then keep only the caller's key, the time, the raw text and the
    label.
    """
    stamped = stamp_arrival(df, time_col)
    scored = predict_sentiment(stamped, model, text_col)
    return select_results(scored.withColumn("sentiment", decoded_sentiment(model)), keep, text_col)


def select_results(df: DataFrame, keep: Sequence[str] = (), text_col: str = "value") -> DataFrame:
    """``keep..., timestamp, value, sentiment``: the caller's key, the time, the
    raw headline and the decoded label; features and probabilities go."""
    return df.select(*keep, "timestamp", F.col(text_col).alias("value"), "sentiment")


def write_scored_stream(
    stream: DataFrame, target: str, checkpoint: str, available_now: bool = True, name: str | None = None
) -> StreamingQuery:
    """Append ``stream`` to the Parquet table at ``target``, keeping ``checkpoint``.

    Nothing at either path is deleted; a restart with the same checkpoint
    resumes after the last committed batch. ``available_now`` processes what
    is there and stops; otherwise the query keeps running.
    """
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(target)


def write_numbered_batches(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append ``stream`` to ``target`` with the number of each micro-batch as ``batch_id``.

    A batch that is repeated after a failure is written again in full;
    ``read_numbered_batches`` counts one complete copy.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(target, batch_id, {"rows": batch.withColumn("batch_id", F.lit(batch_id).cast("long"))})

    return start_batches(stream, write, checkpoint, available_now)


def read_numbered_batches(spark: SparkSession, target: str, stream: DataFrame) -> DataFrame:
    """``line_id, batch_id, timestamp, value, sentiment, n_batches`` of a scored
    stream written by ``write_numbered_batches``.

    ``n_batches`` is the number of batches with the row's timestamp. A stream
    that had no rows gives none. The counts, one row per batch, go to the rows:
    one batch can hold most of the table and must not meet in one task.
    """
    kinds = [*stream.dtypes, ("batch_id", "bigint")]
    rows = read_batches(spark, target, "rows", ", ".join(f"{name} {kind}" for name, kind in kinds))
    batches = rows.groupBy("batch_id").agg(F.min("timestamp").alias("_at"))
    counted = batches.withColumn("n_batches", F.count(F.lit(1)).over(Window.partitionBy("_at"))).drop("_at")
    return rows.join(F.broadcast(counted), "batch_id").select("line_id", "batch_id", "timestamp", "value", "sentiment", "n_batches")


def start_batches(
    stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Hand every micro-batch of ``stream`` to ``write(rows, batch_id)``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_feed_landing(
    polls: DataFrame, landing: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Land the titles of a stream of feed polls as UTF-8 text in ``landing``.

    Only 2xx polls with valid JSON count; empty and null titles are
    skipped. Files appear only when their batch commits, and a restart from
    the checkpoint lands no poll twice.
    """
    titles = landing_text(landable_titles(polls))
    writer = titles.writeStream.format("text").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(landing)


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for a stream started with ``available_now`` and raise its error, if any."""
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"stream {query.id} did not finish in {timeout_s} s")
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {query.id} failed: {err}")
