"""How well the headline classifier labels lines it was not trained on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonecast.functions.columns import clean_text
from tonecast.operators.corpus import TRAINING_CLASSES, drop_unusable_labels, filter_sentiment, parse_labeled_lines
from tonecast.operators.model import decoded_sentiment, predict_sentiment, train_model
from tonecast.session import stored

# Groups of texts that are dealt out to the folds.
_BUCKETS = 4096


def with_folds(df: DataFrame, text_col: str = "text", folds: int = 3) -> DataFrame:
    """Add ``fold``, 0 to ``folds - 1``; rows with equal cleaned text share one.

    Texts are hashed into a fixed number of buckets. The buckets, largest
    first, each go to the fold with the fewest rows so far, so the folds are
    of about one size unless a few texts make up most rows.
    """
    keyed = df.withColumn("_bucket", F.pmod(F.xxhash64(clean_text(text_col)), F.lit(_BUCKETS)).cast("int"))
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "_bucket").collect()
    filled, dealt = [0] * folds, []
    for row in sizes:
        fold = filled.index(min(filled))
        filled[fold] += row["n"]
        dealt.append((row["_bucket"], fold))
    table = df.sparkSession.createDataFrame(dealt, "_bucket int, fold int")
    return keyed.join(F.broadcast(table), "_bucket").drop("_bucket")


def cross_validate(lines: DataFrame, folds: int = 3) -> DataFrame:
    """``sentiment, n, n_predicted, n_correct, precision, recall`` per class.

    Every usable line of ``lines`` (``line_id, value``) is predicted once, by
    a classifier trained on the other folds. ``precision`` is null for a
    class that was never predicted. Raises ``ValueError`` when the other
    folds lack a class.
    """
    usable = filter_sentiment(drop_unusable_labels(parse_labeled_lines(lines)), *TRAINING_CLASSES)
    rows = stored(with_folds(usable.select("line_id", "value", "sentiment", "text"), folds=folds), "folds")
    predicted = []
    for fold in range(folds):
        model = train_model(rows.where(F.col("fold") != fold))
        held_out = predict_sentiment(rows.where(F.col("fold") == fold), model, "text")
        predicted.append(held_out.select("sentiment", decoded_sentiment(model).alias("predicted")))
    labelled, found = F.col("sentiment"), F.col("predicted")
    classes = [
        F.struct(
            F.lit(name).alias("sentiment"),
            F.count_if(labelled == name).alias("n"),
            F.count_if(found == name).alias("n_predicted"),
            F.count_if((labelled == name) & (found == name)).alias("n_correct"),
        )
        for name in TRAINING_CLASSES
    ]
    counts = reduce(DataFrame.unionByName, predicted).agg(F.array(*classes).alias("classes")).select(F.inline("classes"))
    return counts.select(
        "*", F.try_divide("n_correct", "n_predicted").alias("precision"), F.try_divide("n_correct", "n").alias("recall")
    )
