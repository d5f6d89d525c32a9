"""Laws of the model-dependent jobs on the sf0.01 tables: what must hold
whatever the fitted coefficients are."""

from __future__ import annotations

import time
from collections import Counter
from datetime import datetime, timezone

from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from tonecast.functions.columns import clean_text
from tonecast.plans import jobs


def test_known_hash_buckets(spark):
    hasher = HashingTF(numFeatures=2000)
    assert [hasher.indexOf(t) for t in ["", "up", "loss", "profit", "earnings", "rose"]] == [1372, 1751, 1329, 1096, 532, 1586]


def test_predictions_are_binary_and_follow_cleaned_text(spark, sf_dir):
    pred = jobs.predict_sentiment_job(spark, sf_dir)
    lines = spark.read.parquet(f"{sf_dir}/headline_lines.parquet")
    assert pred.count() == lines.count()
    assert {r.prediction for r in pred.select("prediction").distinct().collect()} <= {0.0, 1.0}
    per_text = pred.join(lines.select("line_id", clean_text("value").alias("c")), "line_id").groupBy("c").agg(
        F.countDistinct("prediction").alias("k")
    )
    assert per_text.where(F.col("k") > 1).count() == 0


def test_batch_scoring_equals_the_stream(spark, sf_dir):
    batch = jobs.score_headlines_batch_job(spark, sf_dir)
    stream = jobs.score_headline_stream_job(spark, sf_dir)
    assert Counter(map(tuple, batch.collect())) == Counter(map(tuple, stream.select(*batch.columns).collect()))


def test_end_to_end_series_laws(spark, sf_dir):
    series = jobs.headline_sentiment_end_to_end_job(spark, sf_dir)
    scored = jobs.score_headlines_batch_job(spark, sf_dir)
    minute = F.date_trunc("minute", "timestamp")
    per_minute = scored.groupBy(minute.alias("timestamp")).agg(F.count(F.lit(1)).alias("rows"))
    joined = series.join(per_minute, "timestamp", "left").fillna(0, ["rows"])
    assert joined.where(F.abs("net_sentiment") > F.col("rows")).count() == 0
    net = scored.agg(F.sum(F.when(F.col("sentiment") == "positive", 1).when(F.col("sentiment") == "negative", -1).otherwise(0))).first()[0]
    assert series.agg(F.sum("net_sentiment")).first()[0] == net
    bounds = scored.agg(F.min(minute), F.max(minute)).first()
    assert series.count() == int((bounds[1] - bounds[0]).total_seconds() // 60) + 1


def test_feed_chain_lands_the_batch_titles(spark, sf_dir):
    chained = jobs.feed_to_scored_stream_job(spark, sf_dir)
    landed = jobs.land_feed_headlines_job(spark, sf_dir)
    assert Counter(r.value for r in chained.collect()) == Counter(r.value for r in landed.collect())
    kpis = jobs.feed_headline_kpis_job(spark, sf_dir).first()
    assert kpis.total == landed.count() == kpis.n_positive + kpis.n_negative


def test_arrival_stamps_lie_within_the_run(spark, sf_dir):
    start = datetime.now(timezone.utc).replace(tzinfo=None)
    time.sleep(0.01)
    stamped = jobs.stamp_arrival_job(spark, sf_dir)
    end = datetime.now(timezone.utc).replace(tzinfo=None)
    lo, hi = stamped.agg(F.min("timestamp"), F.max("timestamp")).first()
    lines = spark.read.parquet(f"{sf_dir}/headline_lines.parquet")
    assert stamped.count() == lines.count()
    assert start <= lo.replace(tzinfo=None) <= hi.replace(tzinfo=None) <= end


def test_tf_idf_is_counts_times_idf(spark, sf_dir):
    weights = jobs.tf_idf_job(spark, sf_dir)
    idf = jobs.idf_weights_job(spark, sf_dir)
    assert idf.count() == 2000
    n_docs = jobs.balance_classes_job(spark, sf_dir).count()
    docs_per_bucket = weights.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    check = idf.join(docs_per_bucket, "bucket", "left").fillna(0, ["df"])
    assert check.where(F.col("df") != F.col("doc_freq")).count() == 0
    expected = F.log(F.lit(n_docs + 1.0) / (F.col("doc_freq") + 1))
    assert idf.where(F.abs(F.col("idf") - expected) > 1e-12).count() == 0
    bad = weights.join(idf, "bucket").where(F.abs(F.col("tf_idf") - F.col("n") * F.col("idf")) > 1e-9)
    assert bad.count() == 0
