"""Every report table of the scored results, from one snapshot or kept current.

The reports need no more than three summaries of the results: the rows per
minute and label, the words and word pairs per class, and the newest rows. They
are taken from one listing of the result table, so all reports describe the same
rows however long each takes to run.

Summaries of two sets of rows add up to those of both. A report that is
refreshed over and over therefore reads only what was added: the result table is
followed as a stream whose checkpoint records the files already counted, and
each refresh adds one batch of summaries to the stored ones.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecast.functions.columns import format_percent
from tonecast.operators import reports, terms
from tonecast.operators.corpus import NEGATIVE, POSITIVE
from tonecast.session import at_once, stored
from tonecast.sources.tables import RESULT_SCHEMA, read_results
from tonecast.streaming.batches import append_results, committed, read_batches
from tonecast.streaming.jobs import run_to_end, start_batches

# The summaries and their columns. ``latest`` is cut to the newest rows.
SUMMARIES = {
    "minutes": "timestamp timestamp, sentiment string, n long",
    "words": "sentiment string, w1 string, w2 string, n long",
    "latest": "timestamp timestamp, value string, sentiment string",
}


def summaries(results: DataFrame, latest: int = 10) -> dict[str, DataFrame]:
    """The three summaries of ``results`` (``timestamp, value, sentiment``)."""
    minute = reports.bucket_start("timestamp").alias("timestamp")
    return {
        "minutes": results.groupBy(minute, "sentiment").agg(F.count(F.lit(1)).alias("n")),
        "words": terms.count_words(results),
        "latest": reports.latest_headlines(results, latest),
    }


def merged_summary(name: str, rows: DataFrame, latest: int = 10) -> DataFrame:
    """One summary from the rows of several."""
    if name == "latest":
        return reports.latest_headlines(rows, latest)
    return rows.groupBy(*(c for c in rows.columns if c != "n")).agg(F.sum("n").alias("n"))


def report_tables(of: Mapping[str, DataFrame], stop_terms: DataFrame, top: int = 200) -> DataFrame:
    """``part, timestamp, sentiment, value, n, measure``: all reports of the
    summaries ``of`` the results; columns that a part has no use for are null.

    - ``kpis``: the total (``sentiment`` null) and each class with its
      percentage in ``value``;
    - ``distribution``: rows per label, ``measure`` their share;
    - ``series``: net sentiment per minute, ``measure`` its trend;
    - ``terms``: the ``top`` words and phrases per class, ``measure`` their weight;
    - ``latest``: the newest headlines.

    Without any results there are three ``kpis`` rows alone.
    """

    def part(name: str, rows: DataFrame, **columns: str) -> DataFrame:
        wanted = {"timestamp": "timestamp", "sentiment": "string", "value": "string", "n": "bigint", "measure": "double"}
        chosen = (F.expr(columns.get(c, "null")).cast(kind).alias(c) for c, kind in wanted.items())
        return rows.select(F.lit(name).alias("part"), *chosen)

    minutes, label = of["minutes"], F.col("sentiment")
    in_class = lambda name: F.coalesce(F.sum(F.when(label == name, F.col("n"))), F.lit(0))
    sizes = minutes.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"), in_class(POSITIVE).alias(POSITIVE), in_class(NEGATIVE).alias(NEGATIVE))
    shares = sizes.select("*", *(format_percent(name, "total").alias(f"{name}_pct") for name in (POSITIVE, NEGATIVE)))
    kpis = shares.selectExpr(
        "stack(3, null, total, null, 'positive', positive, positive_pct, 'negative', negative, negative_pct) AS (sentiment, n, pct)"
    )

    labels = minutes.where(label.isNotNull()).groupBy("sentiment").agg(F.sum("n").alias("n"))
    share = F.col("n") / labels.select(F.sum("n").cast("double")).scalar()

    sign = F.when(label == POSITIVE, F.col("n")).when(label == NEGATIVE, -F.col("n")).otherwise(0)
    net = minutes.groupBy("timestamp").agg(F.sum(sign).alias("net_sentiment"))
    # Both write what they read several times.
    series, top_words = at_once(
        lambda: reports.filled_series(net), lambda: terms.top_counted_terms(of["words"], stop_terms, k=top)
    )
    parts = [
        part("kpis", kpis, sentiment="sentiment", n="n", value="pct"),
        part("distribution", labels.withColumn("share", share), sentiment="sentiment", n="n", measure="share"),
        part("series", series, timestamp="timestamp", n="net_sentiment", measure="trend"),
        part("terms", top_words, sentiment="sentiment", value="term", n="n", measure="weight"),
        part("latest", of["latest"], timestamp="timestamp", value="value", sentiment="sentiment"),
    ]
    return reduce(DataFrame.unionByName, parts)


def refresh_report(spark: SparkSession, target: str, stop_terms: DataFrame, latest: int = 10, top: int = 200) -> DataFrame:
    """``report_tables`` of one listing of the result table at ``target``, counted anew.

    A target that does not exist yet counts as empty.
    """
    found = summaries(read_results(spark, target), latest)
    kept = at_once(*(partial(stored, rows, name) for name, rows in found.items()))
    return report_tables(dict(zip(found, kept, strict=True)), stop_terms, top)


def refresh_running_report(
    spark: SparkSession, target: str, state: str, stop_terms: DataFrame, latest: int = 10, top: int = 200
) -> DataFrame:
    """``report_tables`` of the result table at ``target``, reading only the files
    added since the last refresh with the same ``state``.

    ``state`` is a folder of this function's own. It holds the summaries so far
    and the record of the files counted; after a failed refresh, the next one
    counts each file once all the same. Added rows may be older than earlier
    ones. ``latest`` must stay the same for a ``state``. A target that does not
    exist yet counts as empty.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        append_results(f"{state}/summaries", batch_id, summaries(batch, latest), lambda name, rows: merged_summary(name, rows, latest))

    try:
        results = spark.readStream.schema(RESULT_SCHEMA).parquet(target)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        run_to_end(start_batches(results, add, f"{state}/checkpoint"))
    batches = committed(spark, f"{state}/summaries")
    so_far = {name: read_batches(spark, f"{state}/summaries", name, schema, batches) for name, schema in SUMMARIES.items()}
    return report_tables({name: merged_summary(name, rows, latest) for name, rows in so_far.items()}, stop_terms, top)
