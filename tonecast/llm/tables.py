"""Joins shared by the text-preparation operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonecast.session import stored


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def broadcast_if_small(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows; else as it
    is, so that Spark shuffles both sides of the join."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def beside_texts(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """``df``, a table without texts, stored and made ready to be joined to one with texts.

    With at most ``rows`` rows it is sent to every task, and the texts stay where
    they are. Beyond that both sides are shuffled; only ``df`` is built into a
    hash table, so the texts are never sorted.
    """
    held = stored(df, "join_side")
    return F.broadcast(held) if held.limit(rows + 1).count() <= rows else held.hint("shuffle_hash")


def without_ids(docs: DataFrame, dropped: DataFrame, id_col: str) -> DataFrame:
    """``docs`` without the rows whose ``id_col`` is in ``dropped``'s first column.

    All columns of ``docs`` stay, whatever their names.
    """
    ids = beside_texts(dropped.select(dropped[dropped.columns[0]].alias("_dropped_id")))
    return docs.join(ids, docs[id_col].eqNullSafe(ids["_dropped_id"]), "left_anti")
