"""Chat formatting of logged conversations without their earlier snapshots.

Chat services log a conversation again after every turn, so most logged
conversations are the beginning of a longer one. A rolling hash over the
turns identifies every beginning; a conversation whose own hash is the
beginning of another is dropped by an anti-join, and only the longest ones
are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonecast.session import stored

START, END = "<|im_start|>", "<|im_end|>"


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """``conv, hashes``: per conversation the rolling hash after each turn, stored.

    ``turns`` has ``conv, turn, role, text``. Only hashes of the texts are
    shuffled.
    """
    digest = F.sha2(F.concat_ws("\x00", F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))), 256)
    said = turns.select("conv", F.struct("turn", digest.alias("digest")).alias("said"))
    ordered = said.groupBy("conv").agg(F.array_sort(F.collect_set("said")).alias("said"))
    start = F.struct(F.lit("").alias("last"), F.array().cast("array<string>").alias("all"))

    def roll(state: Column, said: Column) -> Column:
        now = F.sha2(F.concat(state["last"], said["digest"]), 256)
        return F.struct(now.alias("last"), F.concat(state["all"], F.array(now)).alias("all"))

    return stored(ordered.select("conv", F.aggregate("said", start, roll, lambda s: s["all"]).alias("hashes")), "turn_prefixes")


def longest_conversations(prefixes: DataFrame) -> DataFrame:
    """``conv, n_logged``: the conversations that begin no longer one; of equal
    ones the smallest identifier, with the number of equal ones."""
    whole = prefixes.groupBy(F.element_at("hashes", -1).alias("hash")).agg(
        F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_logged")
    )
    begun = prefixes.select(F.explode(F.slice("hashes", F.lit(1), F.size("hashes") - 1)).alias("hash")).distinct()
    return whole.join(begun, "hash", "left_anti").select("conv", "n_logged")


def chat_texts(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per longest conversation: ``conv_id, n_turns, n_logged, text``.

    Turns are rendered in order as ``<|im_start|>role``, the text and
    ``<|im_end|>``; these marks are broken up where a text or role itself holds them.
    A turn stored twice counts once; different turns with the same number
    follow in the order of role and text hash. Null role and text count as
    empty, a null turn number comes first. Turns without a conversation are
    dropped, as nothing says which belong together. An empty table gives no
    rows; other columns are ignored.
    """
    said = turns.select(
        turns[conv_col].alias("conv"), turns[turn_col].alias("turn"), turns[role_col].alias("role"), turns[text_col].alias("text")
    ).where(turns[conv_col].isNotNull())
    kept = longest_conversations(turn_prefixes(said))

    def clean(column: str) -> Column:
        return F.regexp_replace(F.coalesce(column, F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1| >")

    digest = F.sha2(F.concat_ws("\x00", F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))), 256)
    shown = F.concat(F.lit(START), clean("role"), F.lit("\n"), clean("text"), F.lit(END + "\n"))
    rendered = said.select("conv", F.struct("turn", digest.alias("digest"), shown.alias("shown")).alias("said"))
    texts = rendered.join(kept, "conv").groupBy("conv", "n_logged").agg(F.array_sort(F.collect_set("said")).alias("said"))
    return texts.select(
        F.col("conv").alias("conv_id"),
        F.size("said").cast("long").alias("n_turns"),
        "n_logged",
        F.array_join(F.transform("said", lambda s: s["shown"]), "").alias("text"),
    )
