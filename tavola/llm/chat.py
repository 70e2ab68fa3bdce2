"""Formats pairs of conversations, one preferred to the other, for preference training.

The turns that both conversations start with become the prompt, which is rendered once. What
follows is the chosen and the rejected completion. A loss mask marks the characters that the
assistant says, since a model learns only from its own turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conversations_of(turns: DataFrame) -> DataFrame:
    """One row per conversation, ``conv_id, turns``, from a table of turns (conv_id, turn, role, text).

    Turns without a number come first. Repeated rows count once; other turns of the same number
    are ordered by role and text.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return turns.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.array_sort(F.collect_set("t")).alias("t")).select(
        "conv_id", F.transform("t", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _rendered(turns: Column) -> Column:
    pieces = F.transform(turns, lambda t: F.concat(F.lit("<|im_start|>"), t["role"], F.lit("\n"), t["text"], F.lit("<|im_end|>\n")))
    return F.array_join(pieces, "")


def _learned(turns: Column) -> Column:
    """Where the assistant speaks in a rendered completion: structs ``start, stop`` in characters.

    A span covers the text and the end mark, which a model must learn to write.
    """
    start, role_end, end = len("<|im_start|>"), len("\n"), len("<|im_end|>")
    empty = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start int, stop int>>)").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        begin = state["at"] + start + F.length(turn["role"]) + role_end
        stop = begin + F.length(turn["text"]) + end
        span = F.array(F.struct(begin.alias("start"), stop.alias("stop")))
        return F.struct((stop + 1).alias("at"), F.when(turn["role"] == "assistant", F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, empty, add, lambda state: state["spans"])


def format_preferences(pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``chosen`` and ``rejected`` (arrays of role and text) rendered for training.

    Adds ``n_shared`` (turns in the prompt), ``prompt``, ``chosen_text``, ``chosen_mask``,
    ``rejected_text`` and ``rejected_mask``, replacing columns of these names. Null
    conversations are empty ones. If one conversation is the start of the other, its completion
    is empty; equal ones have only a prompt.
    """
    none = F.expr("cast(array() as array<struct<role string, text string>>)")
    ready = pairs.withColumns({side: F.coalesce(side, none) for side in ("chosen", "rejected")})
    differs = F.expr("array_position(transform(chosen, (t, i) -> i < size(rejected) and t <=> get(rejected, i)), false)")
    ready = ready.withColumn("n_shared", F.when(differs > 0, differs - 1).otherwise(F.size("chosen")).cast("int"))
    rest = {side: F.slice(side, F.col("n_shared") + 1, F.greatest(F.size(side) - F.col("n_shared"), F.lit(0))) for side in ("chosen", "rejected")}
    return ready.withColumns({"prompt": _rendered(F.slice("chosen", F.lit(1), F.col("n_shared")))}
                             | {f"{side}_text": _rendered(turns) for side, turns in rest.items()}
                             | {f"{side}_mask": _learned(turns) for side, turns in rest.items()})
