"""Text features of the classifier: tokens, hashed term counts and TF-IDF.

The transformers are MLlib's own, so the reports below use exactly the
features the classifier sees. Sparse vectors become ``(bucket, n)`` rows, one
per non-zero bucket, without leaving the JVM.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecast.functions.columns import clean_text

NUM_FEATURES = 2000


def add_cleaned_text(df: DataFrame, text_col: str, out: str = "cleaned_text") -> DataFrame:
    return df.withColumn(out, clean_text(text_col))


def tokenize(df: DataFrame, input_col: str = "cleaned_text", output_col: str = "words") -> DataFrame:
    """Lower-case and split at each single whitespace character.

    Leading and inner empty tokens stay and trailing ones go, so ``""``
    gives ``[""]`` and all-blank text ``[]``. Null text is read as ``""``.
    """
    tmp = f"_{input_col}_or_empty"
    filled = df.withColumn(tmp, F.coalesce(F.col(input_col), F.lit("")))
    return Tokenizer(inputCol=tmp, outputCol=output_col).transform(filled).drop(tmp)


def hashing_tf(input_col: str = "words", output_col: str = "rawFeatures", num_features: int = NUM_FEATURES) -> HashingTF:
    """Raw token counts in ``num_features`` MurmurHash3 buckets; collisions add up."""
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_features, binary=False)


def hashed_term_frequencies(
    df: DataFrame, words_col: str = "words", out: str = "rawFeatures", num_features: int = NUM_FEATURES
) -> DataFrame:
    """Add ``out``, the sparse vector of token counts in ``num_features`` buckets."""
    return hashing_tf(words_col, out, num_features).transform(df)


def vector_entries(df: DataFrame, vector_col: str, index_col: str = "bucket", value_col: str = "n") -> DataFrame:
    """One row per stored entry of a vector column, with ``index_col`` and ``value_col``.

    Explicit zeros of sparse vectors are kept; dense vectors give every index.
    """
    parsed = F.unwrap_udt(vector_col)
    indices = F.when(parsed.getField("type") == 0, parsed.getField("indices")).otherwise(
        F.sequence(F.lit(0), F.size(parsed.getField("values")) - 1)
    )
    rest = [c for c in df.columns if c != vector_col]
    entries = F.arrays_zip(indices.alias("i"), parsed.getField("values").alias("x"))
    return (
        df.select(*rest, F.explode(entries).alias("_e"))
        .select(*rest, F.col("_e.i").alias(index_col), F.col("_e.x").alias(value_col))
    )


def term_frequency_rows(
    df: DataFrame, key: str, text_col: str = "value", num_features: int = NUM_FEATURES
) -> DataFrame:
    """``key, bucket, n``: tokens of each row's cleaned text per hashed bucket."""
    feats = hashed_term_frequencies(tokenize(add_cleaned_text(df.select(key, text_col), text_col)), num_features=num_features)
    rows = vector_entries(feats.select(key, "rawFeatures"), "rawFeatures")
    return rows.select(key, F.col("bucket").cast("int"), F.col("n").cast("long"))


def idf_weights(
    spark: SparkSession, tf_rows: DataFrame, n_docs: Column | int, num_features: int = NUM_FEATURES
) -> DataFrame:
    """``bucket, doc_freq, idf`` for every bucket, ``idf = ln((N + 1) / (doc_freq + 1))``.

    ``tf_rows`` holds one row per document and used bucket; ``n_docs`` is N,
    the number of documents, including those without tokens. Unused buckets
    get ``doc_freq`` 0. This is MLlib's IDF formula with ``minDocFreq=0``.
    """
    n = n_docs if isinstance(n_docs, Column) else F.lit(int(n_docs))
    freq = tf_rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq"))
    buckets = spark.range(num_features).select(F.col("id").cast("int").alias("bucket"))
    return (
        buckets.join(freq, "bucket", "left")
        .select("bucket", F.coalesce("doc_freq", F.lit(0)).cast("long").alias("doc_freq"))
        .withColumn("idf", F.log((n.cast("double") + 1.0) / (F.col("doc_freq") + 1).cast("double")))
    )


def tf_idf(tf_rows: DataFrame, idf: DataFrame) -> DataFrame:
    """``n * idf`` per document and used bucket; no length normalisation.

    The idf table has one row per bucket, a size fixed by the feature width,
    so the join can broadcast it.
    """
    return tf_rows.join(F.broadcast(idf.select("bucket", "idf")), "bucket").select(
        *[c for c in tf_rows.columns if c != "n"], "n", (F.col("n") * F.col("idf")).alias("tf_idf")
    )
