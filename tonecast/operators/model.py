"""The headline classifier: label indexing, fitting and prediction.

Training parses and filters the labelled lines, balances the two classes,
cleans the text and fits MLlib's tokenizer, hashed term counts, IDF and an
unregularised logistic regression as one pipeline. Scoring applies the same
stages, minus the label indexer, to a table or a stream. The cleaning rule
is a Column expression shared by both paths, so training and scoring can
never disagree on it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, StringIndexer, StringIndexerModel, Tokenizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecast.functions.columns import clean_text, decode_prediction
from tonecast.operators.corpus import TRAINING_CLASSES, filter_sentiment, limit_per_class, limit_per_class_by_text, parse_labeled_lines
from tonecast.operators.features import NUM_FEATURES, hashing_tf

_CLEANED_OR_EMPTY = "_cleaned_or_empty"

# Balanced training rows per partition during the fit. Every optimiser
# iteration is one pass over all partitions, so a small training set in
# many partitions pays the task overhead a hundred times over.
TRAINING_ROWS_PER_PARTITION = 250_000


@dataclass(frozen=True)
class SentimentModel:
    """A fitted pipeline and the class names of its indices.

    ``pipeline`` holds the label indexer first and the feature and
    classifier stages after it; ``n_rows`` is the size of each balanced
    class it was fitted on.
    """

    pipeline: PipelineModel
    n_rows: int

    @property
    def labels(self) -> tuple[str, ...]:
        indexer = self.pipeline.stages[0]
        assert isinstance(indexer, StringIndexerModel)
        return tuple(indexer.labels)

    @property
    def scorer(self) -> PipelineModel:
        """The stages that turn cleaned text into a prediction."""
        return PipelineModel(stages=self.pipeline.stages[1:])

    def save(self, path: str) -> None:
        """Save the pipeline and the class size under ``path``, which must be new."""
        self.pipeline.write().save(f"{path}/pipeline")
        spark = SparkSession.active()
        spark.createDataFrame([(self.n_rows,)], "n_rows long").coalesce(1).write.parquet(f"{path}/size")

    @staticmethod
    def load(path: str) -> "SentimentModel":
        """The model saved under ``path``; Spark's own error when there is none."""
        size = SparkSession.active().read.parquet(f"{path}/size").first()
        return SentimentModel(PipelineModel.load(f"{path}/pipeline"), size["n_rows"])


def label_indexer(input_col: str = "sentiment", output_col: str = "label") -> StringIndexer:
    """Labels numbered by falling frequency, ties by label; null labels skipped."""
    return StringIndexer(
        inputCol=input_col, outputCol=output_col, handleInvalid="skip", stringOrderType="frequencyDesc"
    )


def with_cleaned_text(df: DataFrame, text_col: str) -> DataFrame:
    """Add the cleaned text the tokenizer reads; null text counts as ``""``."""
    return df.withColumn(_CLEANED_OR_EMPTY, F.coalesce(clean_text(text_col), F.lit("")))


def logistic_regression(max_iter: int = 100) -> LogisticRegression:
    """Unregularised binary logistic regression over ``features`` and ``label``.

    The library's defaults for tolerance, intercept and standardisation;
    class 1 wins when its probability exceeds 0.5.
    """
    return LogisticRegression(
        featuresCol="features",
        labelCol="label",
        maxIter=max_iter,
        regParam=0.0,
        elasticNetParam=0.0,
        tol=1e-6,
        fitIntercept=True,
        standardization=True,
        threshold=0.5,
    )


def classifier_pipeline(num_features: int = NUM_FEATURES, max_iter: int = 100) -> Pipeline:
    """Label indexer, tokenizer, hashed counts, IDF and logistic regression."""
    return Pipeline(
        stages=[
            label_indexer(),
            Tokenizer(inputCol=_CLEANED_OR_EMPTY, outputCol="words"),
            hashing_tf("words", "rawFeatures", num_features),
            IDF(inputCol="rawFeatures", outputCol="features", minDocFreq=0),
            logistic_regression(max_iter),
        ]
    )


def training_rows(
    lines: DataFrame, order: str | None = "line_id", classes: Sequence[str] = TRAINING_CLASSES
) -> tuple[DataFrame, int]:
    """The rows of ``classes``, balanced, and the size of each class.

    Larger classes are cut by ``order``, an integer key, or without one by the
    lines' text.

    Raises ``ValueError`` when a class has no usable line.
    """
    usable = filter_sentiment(parse_labeled_lines(lines), *classes).where(F.col("text").isNotNull())
    sizes = [row["count"] for row in usable.groupBy("sentiment").count().collect()]
    if len(sizes) < len(classes):
        raise ValueError(f"cannot train: not every one of the classes {', '.join(classes)} has a usable line")
    cut = limit_per_class(usable, min(sizes), order=order) if order else limit_per_class_by_text(usable, min(sizes))
    return cut, min(sizes)


def train_model(
    lines: DataFrame, order: str | None = "line_id", num_features: int = NUM_FEATURES, classes: Sequence[str] = TRAINING_CLASSES
) -> SentimentModel:
    """Fit the classifier on the balanced lines of a labelled-lines table.

    The balanced rows are spread over partitions of about
    ``TRAINING_ROWS_PER_PARTITION`` rows each. The cleaned rows are kept in
    memory and on disk for the passes the indexer, IDF and the regression
    make over them, then released. More than two ``classes`` give one
    regression over all of them, which picks the most probable.
    """
    rows, m = training_rows(lines, order, classes)
    partitions = max(1, -(-len(classes) * m // TRAINING_ROWS_PER_PARTITION))
    prepared = (
        with_cleaned_text(rows.select("sentiment", "text"), "text")
        .repartition(partitions)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        fitted = classifier_pipeline(num_features).fit(prepared)
    finally:
        prepared.unpersist()
    return SentimentModel(fitted, m)


def predict_sentiment(df: DataFrame, model: SentimentModel, text_col: str = "value") -> DataFrame:
    """Add ``prediction``, the class index, to every row; works on streams too.

    Feature and probability columns are dropped again, so only the
    caller's columns and ``prediction`` come out.
    """
    scored = model.scorer.transform(with_cleaned_text(df, text_col))
    return scored.select(*df.columns, "prediction")


def decoded_sentiment(model: SentimentModel, prediction: str | Column = "prediction") -> Column:
    return decode_prediction(prediction, model.labels)


def fitted_classes(spark_df_source: DataFrame, model: SentimentModel) -> DataFrame:
    """One row per class the model knows: ``sentiment``, ``label`` and ``n_rows``."""
    spark = spark_df_source.sparkSession
    rows = [(name, float(i), model.n_rows) for i, name in enumerate(model.labels)]
    return spark.createDataFrame(rows, "sentiment string, label double, n_rows bigint")
