"""Tables that a stream extends batch by batch, with each batch counted once.

A micro-batch that fails half-way is run again after a restart and writes its
rows anew. Every attempt therefore writes to folders of its own, and a small
record is added once all of them are complete. Readers take one recorded
attempt per batch, so they see neither half a batch nor one twice, and nothing
ever has to be deleted.

Where a table holds sums or other partial results, every so often a batch also
merges all results so far. Readers start from the last such batch, so the cost
of reading does not grow with the number of batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecast.session import at_once

_RECORD = "batch_id long, attempt string, merged boolean"
# Batches between two that merge all results so far.
MERGE_EVERY = 16


def _folder(target: str, name: str, batch_id: int, attempt: str) -> str:
    return f"{target}/{name}/{batch_id}-{attempt}"


def _missing(err: AnalysisException) -> bool:
    return err.getCondition() == "PATH_NOT_FOUND"


def committed(spark: SparkSession, target: str) -> list[tuple[int, str]]:
    """Number and attempt of every batch that readers need, in order."""
    try:
        records = spark.read.schema(_RECORD).parquet(f"{target}/commits")
    except AnalysisException as err:
        if _missing(err):
            return []
        raise
    base = records.where("merged").agg(F.max("batch_id")).first()[0] or 0
    needed = records.where(F.col("batch_id") >= base).groupBy("batch_id").agg(F.max(F.struct("merged", "attempt")).alias("last"))
    return sorted((row["batch_id"], row["last"]["attempt"]) for row in needed.collect())


def read_batches(spark: SparkSession, target: str, name: str, schema: str, batches: list[tuple[int, str]] | None = None) -> DataFrame:
    """All rows of table ``name`` in the ``committed`` batches; none if there are none."""
    batches = committed(spark, target) if batches is None else batches
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(_folder(target, name, *batch) for batch in batches))


def append_batch(target: str, batch_id: int, tables: Mapping[str, DataFrame], merged: bool = False) -> None:
    """Write one attempt at a batch of every table, then record it."""
    attempt = uuid.uuid4().hex
    at_once(*(partial(rows.write.parquet, _folder(target, name, batch_id, attempt)) for name, rows in tables.items()))
    spark = next(iter(tables.values())).sparkSession
    record = spark.createDataFrame([(batch_id, attempt, merged)], _RECORD)
    record.coalesce(1).write.mode("append").parquet(f"{target}/commits")


def append_results(
    target: str, batch_id: int, results: Mapping[str, DataFrame], merge: Callable[[str, DataFrame], DataFrame]
) -> None:
    """``append_batch`` for partial results. Every ``MERGE_EVERY`` batches, those of
    all earlier batches are added and combined by ``merge(name, rows)``."""
    due = batch_id > 0 and batch_id % MERGE_EVERY == 0
    if due:
        spark = next(iter(results.values())).sparkSession
        before = [batch for batch in committed(spark, target) if batch[0] < batch_id]
        add = lambda name, rows: rows.unionByName(read_batches(spark, target, name, _schema(rows), before))
        results = {name: merge(name, add(name, rows)) for name, rows in results.items()}
    append_batch(target, batch_id, results, merged=due)


def _schema(rows: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes)
