"""The text-preparation operators applied to a folder of tables.

Each function takes the session and the folder that holds the Parquet tables
``documents`` (``doc_id, text, lang, source``), ``benchmark`` (``item_id,
text``), ``labels`` (``doc_id, quality``) and ``conversations`` (``conv_id,
turn, role, text``), works on the whole table and returns its full result.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecast.llm.chat_format import chat_texts
from tonecast.llm.decontaminate import contamination
from tonecast.llm.exact_dedup import exact_duplicates
from tonecast.llm.language_id import LanguageFilter, fit_language_filter, identify_languages
from tonecast.llm.licence_scan import licences
from tonecast.llm.packing import pack
from tonecast.llm.prefix_trie import conversation_sequences, ended_conversations, prefix_trie
from tonecast.llm.quality import fit_quality_model, score_quality
from tonecast.llm.secret_scan import secrets
from tonecast.llm.simhash import near_duplicates
from tonecast.llm.substring_dedup import without_repeats
from tonecast.llm.surrogates import with_surrogates
from tonecast.session import stored
from tonecast.sources.tables import read_table

SEQUENCE_LENGTH = 2048
VOCABULARY = "word_bpe_49k.json"
GOOD_SCORE = 0.7


def vocabulary_path() -> str:
    """The packing vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no model is fitted on."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 4 == 2


def fitted_languages(spark: SparkSession, folder: str) -> LanguageFilter:
    """The language filter fitted on the documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    return fit_language_filter(docs.where(~held_out(docs["doc_id"])))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack(read_table(spark, folder, "documents"), vocabulary_path(), SEQUENCE_LENGTH)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose fingerprints of 3-word shingles differ in at most 2 bits."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle=3, radius=2)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find equal texts; of each group the latest document is kept."""
    return exact_duplicates(read_table(spark, folder, "documents"), keep="largest")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find documents that repeat ten words in a row of a benchmark item."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.drop("hit", "items")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = identify_languages(docs, fitted_languages(spark, folder))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Replace personal data in every document.

    The key comes from the environment variable ``SURROGATE_KEY``; without
    one it is drawn anew, and surrogates then differ from run to run.
    """
    key = os.environ.get("SURROGATE_KEY", "").encode() or os.urandom(32)
    return with_surrogates(read_table(spark, folder, "documents"), hashlib.sha256(key).digest())


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Recognise the licence sentences of every document."""
    return licences(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; 0.7 and more counts as good."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    if docs.isEmpty():
        return docs.selectExpr("doc_id", "true AS held_out", "0D AS score", "0 AS predicted")
    model = fit_quality_model(docs, labels.where(~held_out(labels["doc_id"])))
    scored = score_quality(docs, model)
    good = (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", good)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find keys, tokens and other random strings in every document."""
    return secrets(read_table(spark, folder, "documents"))


def longest_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Render the conversations that are not the beginning of a longer one."""
    return chat_texts(read_table(spark, folder, "conversations"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every passage of 20 words or more that occurs earlier."""
    kept = without_repeats(read_table(spark, folder, "documents"), length=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def shared_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix trie of conversations, with a digest of those that end at each node."""
    sequences = stored(conversation_sequences(turns, conversations), "conversation_sequences")
    nodes = prefix_trie(sequences)
    # Nodes where no conversation ends get keys of their own, so that they are spread.
    ended = F.coalesce("sequence", F.concat_ws(":", "conv_id", "depth"))
    found = nodes.withColumn("sequence", ended).join(ended_conversations(sequences), "sequence", "left")
    return found.drop("sequence").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
