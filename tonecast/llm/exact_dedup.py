"""Exact deduplication by a tree merge of digest runs.

Each input partition is one sorted run of its documents' digests, reduced to
one record per text. In each round ``fan_in`` neighbouring runs are merged into
one; the merge brings equal digests together and keeps the preferred identifier
and the number of copies, until a single run is left. A merge is itself spread
over tasks by digest, so the last run is no bottleneck. Digests are SHA-256 over
the whole text and are only taken as equal together with an equal length
and an equal independent 64-bit hash.

A text that makes up a large share of all rows is one record per run before
anything meets, and its rows are told the outcome run by run, so no task
ever handles all copies of a text. Everything is built-in DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonecast.llm.tables import unused, without_ids
from tonecast.session import stored

# What two texts must share to count as equal.
_PROOF = ["digest", "size", "check"]


def digest_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its ``run`` (input partition), ``row`` and digests, stored sorted by digest."""
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    return stored(
        docs.select(
            docs[id_col].alias("id"),
            F.spark_partition_id().alias("run"),
            F.monotonically_increasing_id().alias("row"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.octet_length(text).alias("size"),
            F.xxhash64(text).alias("check"),
        ).sortWithinPartitions(*_PROOF),
        "digest_runs",
    )


def merge_runs(runs: DataFrame, keep: str = "smallest", fan_in: int = 4) -> DataFrame:
    """Merge all runs into one: per text its kept ``best`` (id, row) and ``copies``."""
    pick = {"smallest": F.min, "largest": F.max}[keep]
    merged = runs.groupBy("run", *_PROOF).agg(
        pick(F.struct("id", "row")).alias("best"), F.count(F.lit(1)).alias("copies")
    )
    left = (runs.agg(F.max("run")).first()[0] or 0) + 1
    while left > 1:
        merged = merged.groupBy(F.floor(F.col("run") / fan_in).cast("int").alias("run"), *_PROOF).agg(
            pick("best").alias("best"), F.sum("copies").alias("copies")
        )
        left = -(-left // fan_in)
    return merged.drop("run")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest", fan_in: int = 4
) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the ``keep`` (``"smallest"`` or
    ``"largest"``) identifier is kept. Null text counts as empty. A null
    identifier sorts before all others. Of rows that repeat both identifier
    and text, exactly one is kept. An empty table gives no rows; other
    columns of ``docs`` are ignored.
    """
    runs = digest_runs(docs, id_col, text_col)
    shared = merge_runs(runs, keep, fan_in).where(F.col("copies") > 1)
    # Tell each run about its shared texts: one record per run and text.
    held = runs.groupBy("run", *_PROOF).agg(F.lit(1).alias("_one")).drop("_one")
    told = held.join(shared, _PROOF)
    out = runs.join(told, ["run", *_PROOF], "left")
    alone = F.col("copies").isNull()
    return out.select(
        F.col("id").alias("doc_id"),
        F.when(alone, F.col("id")).otherwise(F.col("best.id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("best.row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest"
) -> DataFrame:
    """``docs`` with one row per distinct text, all columns unchanged.

    Rows are told apart by identifier; where identifiers repeat, by
    identifier and text.
    """
    decided = stored(exact_duplicates(docs, id_col, text_col, keep), "exact_duplicates")
    repeated = decided.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    if repeated.isEmpty():
        return without_ids(docs, decided.where(~F.col("kept")), id_col)
    # Identifiers repeat: decide by identifier and text together.
    kept = decided.where("kept").select(F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_sha"))
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    sha = unused(docs, "_sha")
    keyed = docs.withColumn(sha, F.sha2(text, 256))
    rows = keyed.join(kept, keyed[id_col].eqNullSafe(kept["_kept_id"]) & (keyed[sha] == kept["_kept_sha"]), "left_semi")
    return rows.dropDuplicates([id_col, sha]).drop(sha)

