"""Running reports over a stream of scored rows.

The aggregation state lives in the stream's checkpoint. Each micro-batch
appends the groups it changed, tagged with the batch number, to a Parquet
folder; a reader takes the newest version of each group. A batch replayed
after a failure writes the same values under the same number, so the
result never counts a row twice. No watermark is set: rows that arrive
after newer ones still count in the minute of their own time, at the cost
of keeping one state row per minute seen.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonecast.functions.columns import format_percent
from tonecast.operators.corpus import NEGATIVE, POSITIVE
from tonecast.operators.reports import MINUTE_US, bucket_start

_VERSION = "_version"


def _append_versions(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(_VERSION, F.lit(batch_id).cast("long")).write.mode("append").parquet(target)

    return write


def _start(agg: DataFrame, target: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_append_versions(target))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_stream_kpis(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``total``, ``n_positive`` and ``n_negative`` of a scored stream current."""
    s = F.col("sentiment")
    agg = stream.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(s == F.lit(POSITIVE)).alias("n_positive"),
        F.count_if(s == F.lit(NEGATIVE)).alias("n_negative"),
    )
    return _start(agg, target, checkpoint, available_now)


def start_stream_net_sentiment(
    stream: DataFrame, target: str, checkpoint: str, available_now: bool = True, bucket_us: int = MINUTE_US
) -> StreamingQuery:
    """Keep positives minus negatives per time bucket of a scored stream current."""
    s = F.col("sentiment")
    agg = stream.groupBy(bucket_start("timestamp", bucket_us).alias("timestamp")).agg(
        (F.count_if(s == F.lit(POSITIVE)) - F.count_if(s == F.lit(NEGATIVE))).cast("long").alias("net_sentiment")
    )
    return _start(agg, target, checkpoint, available_now)


def _versions(spark: SparkSession, target: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(target)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], f"{schema}, {_VERSION} long")
        raise


def read_stream_kpis(spark: SparkSession, target: str) -> DataFrame:
    """The newest totals as ``total, n_positive, n_negative`` and both shares as text."""
    rows = _versions(spark, target, "total long, n_positive long, n_negative long")
    latest = rows.agg(F.max_by(F.struct("total", "n_positive", "n_negative"), F.col(_VERSION)).alias("k"))
    return latest.select(
        *(F.coalesce(F.col(f"k.{c}"), F.lit(0)).cast("long").alias(c) for c in ("total", "n_positive", "n_negative"))
    ).select(
        "total",
        "n_positive",
        "n_negative",
        format_percent("n_positive", "total").alias("positive_pct"),
        format_percent("n_negative", "total").alias("negative_pct"),
    )


def read_stream_net_sentiment(spark: SparkSession, target: str) -> DataFrame:
    """The newest net sentiment of every bucket seen: ``timestamp, net_sentiment``."""
    rows = _versions(spark, target, "timestamp timestamp, net_sentiment long")
    return rows.groupBy("timestamp").agg(F.max_by("net_sentiment", F.col(_VERSION)).alias("net_sentiment"))


def merge_versions(spark: SparkSession, target: str, merged: str) -> None:
    """Write the newest version of every group in ``target`` to the new folder ``merged``.

    Batch numbers are kept, so a stream restarted from its checkpoint with
    ``merged`` as its target goes on from there, and readers give the same
    result from fewer files.
    """
    rows = spark.read.parquet(target)
    keys = [c for c in ("timestamp",) if c in rows.columns]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*rows.columns), F.col(_VERSION)).alias("newest"))
    newest.where("newest IS NOT NULL").select("newest.*").write.parquet(merged)
