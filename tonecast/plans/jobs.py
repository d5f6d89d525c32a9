"""Runnable jobs over a folder of tables.

Each job takes the session and the folder holding the Parquet tables
(``training_lines``, ``feed_polls``, ``headline_lines``,
``scored_headlines``, ``model_outputs``, ``stop_terms``) and returns a
DataFrame. Jobs that write — landed text, result tables, stream
checkpoints, fitted models — write under a fresh folder inside the shared
folder the session names in ``spark.checkpoint.dir``.

Training jobs fit the classifier anew and save it. Jobs that only score use
the one saved last, as long as the training table's files are unchanged.
"""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecast.functions.columns import clean_text, decode_prediction, to_event_time
from tonecast.operators import corpus, features, outlets, reports, terms
from tonecast.operators.bursts import news_bursts
from tonecast.operators.evaluation import cross_validate
from tonecast.operators.model import SentimentModel, decoded_sentiment, fitted_classes, predict_sentiment, train_model
from tonecast.operators.phrases import repeated_phrases
from tonecast.operators.stories import reworded_stories
from tonecast.plans.report import refresh_report
from tonecast.session import run_folder, stored
from tonecast.sources.feeds import drop_empty_headlines, extract_headlines, failed_feed_polls, landable_titles
from tonecast.sources.landing import read_landed_lines, write_headline_lines
from tonecast.sources.tables import read_labeled_lines, read_results, read_table, table_path
from tonecast.streaming.aggregates import (
    read_stream_kpis,
    read_stream_net_sentiment,
    start_stream_kpis,
    start_stream_net_sentiment,
)
from tonecast.streaming.jobs import (
    parquet_table_stream,
    read_headline_stream,
    read_numbered_batches,
    run_to_end,
    score_stream,
    select_results,
    stamp_arrival,
    start_feed_landing,
    write_numbered_batches,
    write_scored_stream,
)
from tonecast.streaming.stories import (
    read_landing_delays,
    read_story_lifetimes,
    start_landing_matches,
    start_story_tracking,
)

# Path and files of a training table, and where its model was saved.
_MODELS: dict[tuple[str, str, str], str] = {}
_MODELS_LOCK = Lock()


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.parse_labeled_lines(_table(spark, folder, "training_lines"))


def _usable(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.drop_unusable_labels(_parsed(spark, folder))


def _files_stamp(table: DataFrame) -> str:
    """A hash over the names, sizes and times of the files of ``table``."""
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return str(files.agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()[0])


def train_and_save(spark: SparkSession, folder: str) -> str:
    """Fit the classifier on ``folder``'s training lines; the path it was saved under."""
    lines = _table(spark, folder, "training_lines")
    key = (spark.sparkContext.applicationId, table_path(folder, "training_lines"), _files_stamp(lines))
    path = run_folder(spark, "model")
    train_model(lines).save(path)
    with _MODELS_LOCK:
        _MODELS[key] = path
    return path


def train_from_text_files(spark: SparkSession, path: str) -> str:
    """Fit the classifier on plain ``label,text`` files in ``path``, which need no
    line identifiers; the path it was saved under."""
    saved = run_folder(spark, "model")
    train_model(read_labeled_lines(spark, path, fmt="text"), order=None).save(saved)
    return saved


def fitted_model(spark: SparkSession, folder: str) -> SentimentModel:
    """The classifier of ``folder``'s training lines as they are now: the one
    saved last if their files have not changed since, else a new one."""
    lines = _table(spark, folder, "training_lines")
    key = (spark.sparkContext.applicationId, table_path(folder, "training_lines"), _files_stamp(lines))
    return SentimentModel.load(_MODELS.get(key) or train_and_save(spark, folder))


# ---- training lines -------------------------------------------------------


def read_labeled_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "training_lines").select("line_id", "value")


def parse_labeled_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return _parsed(spark, folder).select("line_id", "sentiment", "text")


def drop_unusable_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    return _usable(spark, folder).select("line_id", "sentiment", "text")


def rejected_training_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that cannot train, written apart from the training set and read back."""
    rejected = corpus.rejected_lines(_parsed(spark, folder)).select("line_id", "file_name", "line_no", "value")
    path = run_folder(spark, "rejected_training_lines")
    rejected.write.parquet(path)
    return spark.read.parquet(path)


def class_sizes_job(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.class_sizes(_usable(spark, folder))


def limit_per_class_job(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    return corpus.limit_per_class(_usable(spark, folder), n).select("line_id", "sentiment", "text")


def balance_classes_job(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.balance_classes(_usable(spark, folder)).select("line_id", "sentiment", "text")


def index_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.index_labels(_usable(spark, folder)).select("line_id", "sentiment", "label")


def _balanced_tf(spark: SparkSession, folder: str) -> tuple[int, DataFrame]:
    """The number of balanced training rows, and their term counts, stored."""
    usable = _usable(spark, folder)
    m = int(corpus.class_sizes(usable).first()["n_minority"])
    tf_rows = features.term_frequency_rows(corpus.balance_classes(usable, m=m), "line_id", "text")
    return 2 * m, stored(tf_rows, "term_frequencies")


def idf_weights_job(spark: SparkSession, folder: str) -> DataFrame:
    n, tf_rows = _balanced_tf(spark, folder)
    return features.idf_weights(spark, tf_rows, n)


def tf_idf_job(spark: SparkSession, folder: str) -> DataFrame:
    n, tf_rows = _balanced_tf(spark, folder)
    idf = features.idf_weights(spark, tf_rows, n)
    return features.tf_idf(tf_rows, idf).select("line_id", "bucket", "n", "tf_idf")


def train_sentiment_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the classifier; one row per class with its index and size."""
    model = SentimentModel.load(train_and_save(spark, folder))
    return fitted_classes(_table(spark, folder, "training_lines"), model)


# ---- headline text ------------------------------------------------------


def clean_text_job(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "headline_lines").select("line_id", clean_text("value").alias("cleaned_text"))


def tokenize_job(spark: SparkSession, folder: str) -> DataFrame:
    lines = features.add_cleaned_text(_table(spark, folder, "headline_lines").select("line_id", "value"), "value")
    return features.tokenize(lines).select("line_id", "words")


def hashed_term_frequencies_job(spark: SparkSession, folder: str) -> DataFrame:
    return features.term_frequency_rows(_table(spark, folder, "headline_lines"), "line_id", "value")


def to_event_time_job(spark: SparkSession, folder: str) -> DataFrame:
    return to_event_time(_table(spark, folder, "headline_lines"), "landed_at").select("line_id", "event_time")


def predict_sentiment_job(spark: SparkSession, folder: str) -> DataFrame:
    model = fitted_model(spark, folder)
    lines = _table(spark, folder, "headline_lines").select("line_id", "value")
    return predict_sentiment(lines, model).select("line_id", "prediction")


def score_headlines_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    model = fitted_model(spark, folder)
    lines = _table(spark, folder, "headline_lines")
    return score_stream(lines, model, time_col="landed_at", keep=("line_id",))


def headline_sentiment_end_to_end_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train, score landed lines by landing time, and the per-minute series with its trend."""
    train_and_save(spark, folder)
    return reports.minute_sentiment_series(score_headlines_batch_job(spark, folder))


def score_with_saved_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the classifier, then score with nothing but its path."""
    return score_with_saved_model(_table(spark, folder, "headline_lines"), train_and_save(spark, folder))


def score_with_saved_model(lines: DataFrame, path: str) -> DataFrame:
    """Score headline lines with the classifier saved under ``path``;
    ``n_rows`` is the class size it was fitted on."""
    model = SentimentModel.load(path)
    return score_stream(lines, model, time_col="landed_at", keep=("line_id",)).withColumn("n_rows", F.lit(model.n_rows).cast("long"))


def evaluate_sentiment_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall of the classifier on lines it was not trained on."""
    return cross_validate(_table(spark, folder, "training_lines"))


def score_headlines_three_way_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score headline lines as positive, negative or neutral."""
    model = train_model(_table(spark, folder, "training_lines"), classes=(*corpus.TRAINING_CLASSES, corpus.NEUTRAL))
    return score_stream(_table(spark, folder, "headline_lines"), model, time_col="landed_at", keep=("line_id",))


def score_distinct_stories_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score each title of the feed once, with when and how often polls listed it."""
    listed = landable_titles(_table(spark, folder, "feed_polls"), keep=("poll_id", "fetched_at")).distinct()
    stories = listed.groupBy("value").agg(
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"), F.count(F.lit(1)).alias("n_polls")
    )
    model = fitted_model(spark, folder)
    scored = predict_sentiment(stories, model).withColumn("sentiment", decoded_sentiment(model))
    return scored.select("value", "first_seen", "last_seen", "n_polls", "sentiment")


# ---- feed polls ---------------------------------------------------------


def extract_headlines_job(spark: SparkSession, folder: str) -> DataFrame:
    return extract_headlines(_table(spark, folder, "feed_polls"))


def drop_empty_headlines_job(spark: SparkSession, folder: str) -> DataFrame:
    return drop_empty_headlines(extract_headlines(_table(spark, folder, "feed_polls")))


def failed_feed_polls_job(spark: SparkSession, folder: str) -> DataFrame:
    return failed_feed_polls(_table(spark, folder, "feed_polls"))


def land_feed_headlines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land the titles of successful polls as text files and read them back as lines."""
    landing = run_folder(spark, "landing")
    write_headline_lines(landable_titles(_table(spark, folder, "feed_polls")), landing)
    return read_landed_lines(spark, landing)


def feed_headline_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    model = fitted_model(spark, folder)
    landed = land_feed_headlines_job(spark, folder)
    return reports.sentiment_kpis(score_stream(landed, model))


def land_feed_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    landing, checkpoint = run_folder(spark, "landing"), run_folder(spark, "checkpoint")
    run_to_end(start_feed_landing(parquet_table_stream(spark, folder, "feed_polls"), landing, checkpoint))
    return read_landed_lines(spark, landing)


def feed_to_scored_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land titles from streamed polls, then score the landed lines as a second stream."""
    model = fitted_model(spark, folder)
    landing = run_folder(spark, "landing")
    run_to_end(start_feed_landing(parquet_table_stream(spark, folder, "feed_polls"), landing, run_folder(spark, "checkpoint")))
    target = run_folder(spark, "results")
    scored = score_stream(read_headline_stream(spark, landing), model)
    run_to_end(write_scored_stream(scored, target, run_folder(spark, "checkpoint")))
    return _read_back(spark, target, scored).select("value", "sentiment")


# ---- streams of headline lines ------------------------------------------


def _read_back(spark: SparkSession, target: str, stream: DataFrame) -> DataFrame:
    """What ``stream`` has written to ``target``; no rows if it had none."""
    return spark.read.schema(stream.schema).parquet(target)


def read_headline_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    target = run_folder(spark, "lines")
    stream = parquet_table_stream(spark, folder, "headline_lines").select("line_id", "value")
    run_to_end(write_scored_stream(stream, target, run_folder(spark, "checkpoint")))
    return _read_back(spark, target, stream)


def stamp_arrival_job(spark: SparkSession, folder: str) -> DataFrame:
    target = run_folder(spark, "stamped")
    stream = stamp_arrival(parquet_table_stream(spark, folder, "headline_lines")).select("line_id", "timestamp")
    run_to_end(write_scored_stream(stream, target, run_folder(spark, "checkpoint")))
    return _read_back(spark, target, stream)


def score_headline_stream_into(
    spark: SparkSession, source: DataFrame, model: SentimentModel, target: str, checkpoint: str
) -> DataFrame:
    """Score a stream of headline-line rows by landing time, append them to
    ``target`` and read back all that it holds."""
    scored = score_stream(source, model, time_col="landed_at", keep=("line_id",))
    run_to_end(write_scored_stream(scored, target, checkpoint))
    return _read_back(spark, target, scored)


def score_headline_stream_by_arrival_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score landed lines stamped with processing time; ``n_batches`` counts the
    micro-batches that share a row's timestamp."""
    target = run_folder(spark, "results")
    scored = score_stream(parquet_table_stream(spark, folder, "headline_lines"), fitted_model(spark, folder), keep=("line_id",))
    run_to_end(write_numbered_batches(scored, target, run_folder(spark, "checkpoint")))
    return read_numbered_batches(spark, target, scored)


def score_headline_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    model = fitted_model(spark, folder)
    target = run_folder(spark, "results")
    lines = parquet_table_stream(spark, folder, "headline_lines")
    return score_headline_stream_into(spark, lines, model, target, run_folder(spark, "checkpoint"))


# ---- stories of the feed ------------------------------------------------


def story_lifetimes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Follow the polls as a stream: when each story entered the feed, left it and came back."""
    target = run_folder(spark, "sightings")
    run_to_end(start_story_tracking(parquet_table_stream(spark, folder, "feed_polls"), target, run_folder(spark, "checkpoint")))
    return read_story_lifetimes(spark, target)


def landing_delay_job(spark: SparkSession, folder: str) -> DataFrame:
    """Match streamed lines to streamed polls: how long after its poll each line landed."""
    target = run_folder(spark, "landing_matches")
    polls, lines = (parquet_table_stream(spark, folder, name) for name in ("feed_polls", "headline_lines"))
    run_to_end(start_landing_matches(polls, lines, target, run_folder(spark, "checkpoint")))
    return read_landing_delays(spark, target)


def reworded_stories_job(spark: SparkSession, folder: str) -> DataFrame:
    """Group the feed's titles that tell one story in slightly different words."""
    listed = landable_titles(_table(spark, folder, "feed_polls"), keep=("poll_id",)).distinct()
    return reworded_stories(stored(listed, "listed_titles"))


def trend_at_landing_job(spark: SparkSession, folder: str) -> DataFrame:
    """The sentiment trend that was known when each headline landed."""
    series = stored(reports.minute_sentiment_series(_results(spark, folder)), "series")
    return reports.trend_at_landing(_table(spark, folder, "headline_lines"), series)


# ---- scored results -----------------------------------------------------


def _results(spark: SparkSession, folder: str) -> DataFrame:
    return read_results(spark, table_path(folder, "scored_headlines"))


def read_results_job(spark: SparkSession, folder: str) -> DataFrame:
    return _results(spark, folder)


def write_headline_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    landing = run_folder(spark, "landing")
    write_headline_lines(_table(spark, folder, "scored_headlines"), landing)
    return read_landed_lines(spark, landing)


def write_scored_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    target = run_folder(spark, "results")
    stream = parquet_table_stream(spark, folder, "scored_headlines")
    run_to_end(write_scored_stream(stream, target, run_folder(spark, "checkpoint")))
    return _read_back(spark, target, stream).select("timestamp", "value", "sentiment", "source", "batch_id")


def filter_sentiment_job(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.filter_sentiment(_table(spark, folder, "scored_headlines"), "positive", "negative")


def sentiment_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sentiment_kpis(_results(spark, folder))


def sentiment_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sentiment_distribution(_results(spark, folder))


def net_sentiment_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.net_sentiment(_results(spark, folder))


def fill_time_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fill_time_gaps(reports.net_sentiment(_results(spark, folder)))


def sentiment_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.minute_sentiment_series(_results(spark, folder)).select("timestamp", "trend")


def minute_sentiment_series_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.minute_sentiment_series(_results(spark, folder))


def latest_headlines_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latest_headlines(_results(spark, folder))


def batch_positive_share_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.batch_positive_share(_table(spark, folder, "scored_headlines"))


def select_results_job(spark: SparkSession, folder: str) -> DataFrame:
    outputs = _table(spark, folder, "model_outputs")
    decoded = outputs.withColumn("timestamp", F.col("scored_at")).withColumn("sentiment", decode_prediction("prediction"))
    return select_results(decoded, keep=("row_id",))


def decode_prediction_job(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "model_outputs").select("row_id", decode_prediction("prediction").alias("sentiment"))


def stream_sentiment_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    target = run_folder(spark, "kpis")
    run_to_end(start_stream_kpis(parquet_table_stream(spark, folder, "scored_headlines"), target, run_folder(spark, "checkpoint")))
    return read_stream_kpis(spark, target)


def stream_net_sentiment_job(spark: SparkSession, folder: str) -> DataFrame:
    target = run_folder(spark, "net")
    run_to_end(
        start_stream_net_sentiment(parquet_table_stream(spark, folder, "scored_headlines"), target, run_folder(spark, "checkpoint"))
    )
    return read_stream_net_sentiment(spark, target)


def sentiment_subtotals_job(spark: SparkSession, folder: str) -> DataFrame:
    return outlets.sentiment_subtotals(_table(spark, folder, "scored_headlines"))


def news_bursts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The periods in which good or bad news came unusually thick."""
    return news_bursts(_results(spark, folder))


def fresh_headlines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store a sketch per outlet and day, then report different and new headlines from those alone."""
    sketches = stored(outlets.headline_sketches(_table(spark, folder, "scored_headlines")), "headline_sketches")
    return outlets.fresh_headlines(sketches)


# ---- terms --------------------------------------------------------------


def _terms_input(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return _table(spark, folder, "scored_headlines"), _table(spark, folder, "stop_terms")


def term_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return terms.term_counts(*_terms_input(spark, folder))


def fold_term_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    # Folding reads the counts twice.
    return terms.fold_term_variants(stored(terms.term_counts(*_terms_input(spark, folder)), "term_counts"))


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    return terms.collocations(*_terms_input(spark, folder))


def repeated_phrases_job(spark: SparkSession, folder: str) -> DataFrame:
    """Word sequences of any length that ten headlines or more share."""
    return repeated_phrases(_table(spark, folder, "scored_headlines"))


def top_terms_job(spark: SparkSession, folder: str) -> DataFrame:
    return terms.top_terms(*_terms_input(spark, folder))


def refresh_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """All report tables of one snapshot of the results as one long table."""
    return refresh_report(spark, table_path(folder, "scored_headlines"), _table(spark, folder, "stop_terms"))
