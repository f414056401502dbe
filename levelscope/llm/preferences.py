"""Preference pairs as training text.

A pair is two conversations, one chosen and one rejected.  The longest run of
turns that both begin with is rendered once, as the prompt; what follows is
rendered for each as a completion, with a mask that leaves only the assistant's
own words for training.  Everything runs in DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"
TURN_START, TURN_END = "<|{role}|>\n", "<|end|>\n"
TRAINED_ROLE = "assistant"


def common_turns(chosen: Column, rejected: Column) -> Column:
    """Number of turns that both conversations begin with."""
    differ = F.zip_with(chosen, rejected, lambda a, b: ~a.eqNullSafe(b))
    return F.when(F.array_contains(differ, True), F.array_position(differ, True) - 1).otherwise(
        F.size(differ)).cast("int")


def _head(turn: Column) -> Column:
    before, after = TURN_START.split("{role}")
    return F.concat(F.lit(before), F.coalesce(turn["role"], F.lit("")), F.lit(after))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(TURN_END))


def rendered(turns: Column) -> Column:
    """The turns' text: a role line, the words, and an end mark for each."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _body(t))), "")


def training_spans(turns: Column) -> Column:
    """(start, end) in characters of ``rendered(turns)`` that are trained on:
    the assistant's words with their end mark, not its role line."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(acc: Column, turn: Column) -> Column:
        begin = acc["at"] + F.char_length(_head(turn))
        end = begin + F.char_length(_body(turn))
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"].eqNullSafe(F.lit(TRAINED_ROLE)),
                                                F.concat(acc["spans"], span))
                        .otherwise(acc["spans"]).alias("spans"))
    return F.aggregate(turns, start, add)["spans"]


def format_preferences(pairs: DataFrame) -> DataFrame:
    """``pairs`` with its columns ``chosen`` and ``rejected`` (arrays of role and
    text) rendered.

    New columns: prompt, prompt_turns, chosen and rejected (text), and
    chosen_spans and rejected_spans (the masks).  A null conversation counts as
    empty, a null role or text as an empty one.  Equal conversations give two
    empty completions.  Other columns keep their values; those of these names
    are replaced.
    """
    names = ("prompt", "prompt_turns", "chosen", "rejected", "chosen_spans", "rejected_spans")
    keep = [c for c in pairs.columns if c not in names]
    empty = F.array().cast(TURNS)
    chosen = F.coalesce(F.col("chosen").cast(TURNS), empty)
    rejected = F.coalesce(F.col("rejected").cast(TURNS), empty)
    cut = pairs.select(*keep, chosen.alias("_chosen"), rejected.alias("_rejected"),
                       common_turns(chosen, rejected).alias("prompt_turns"))

    def rest(turns: str) -> Column:
        return F.slice(turns, F.col("prompt_turns") + 1, F.size(turns))
    return cut.select(
        *keep, "prompt_turns", rendered(F.slice("_chosen", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        rendered(rest("_chosen")).alias("chosen"), training_spans(rest("_chosen")).alias("chosen_spans"),
        rendered(rest("_rejected")).alias("rejected"),
        training_spans(rest("_rejected")).alias("rejected_spans"))
