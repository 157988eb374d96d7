"""Preference pairs for chat models: one prompt, two masked completions.

Everything is built from DataFrame functions on arrays of turns, so it runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rendered(turn: Column) -> Column:
    """One turn as text: its role on a line of its own, the text, and an end mark."""
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"),
                    F.coalesce(turn["text"], F.lit("")), F.lit("<|end|>\n"))


def common_turns(chosen: Column, rejected: Column) -> Column:
    """How many turns both conversations begin with."""
    same = F.zip_with(chosen, rejected, lambda a, b: a.isNotNull() & b.isNotNull()
                      & a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]))
    first = F.array_position(same, False)
    return F.when(first > 0, first - 1).otherwise(F.size(same)).cast("int")


def _completion(turns: Column, trained_role: str) -> Column:
    """The text of some turns and the character ranges that count in training."""
    start = F.struct(F.lit(0).alias("length"), F.array().cast("array<struct<start:int,end:int>>").alias("mask"))
    opening = lambda turn: F.length(F.coalesce(turn["role"], F.lit(""))) + 5

    def add(state: Column, turn: Column) -> Column:
        end = (state["length"] + F.length(rendered(turn))).cast("int")
        span = F.struct((state["length"] + opening(turn)).cast("int").alias("start"), (end - 1).cast("int").alias("end"))
        counts = F.coalesce(turn["role"] == trained_role, F.lit(False))
        return F.struct(end.alias("length"), F.when(counts, F.concat(state["mask"], F.array(span)))
                        .otherwise(state["mask"]).alias("mask"))

    return F.struct(F.array_join(F.transform(turns, rendered), "").alias("text"),
                    F.aggregate(turns, start, add)["mask"].alias("mask"))


def format_preferences(pairs: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Format ``pairs``, rows with ``chosen`` and ``rejected`` arrays of turns (role, text).

    The longest common beginning of the two becomes ``prompt``; the rest becomes ``chosen`` and
    ``rejected`` completions. ``chosen_mask`` and ``rejected_mask`` list the character ranges of each
    completion (end exclusive) that training counts: texts and end marks of ``trained_role``.
    ``prompt_turns`` is the number of shared turns. Other columns stay. A null conversation counts as
    one without turns, null roles and texts as empty; equal conversations give two empty completions.
    """
    none = F.array().cast("array<struct<role:string,text:string>>")
    turns = lambda name: F.coalesce(F.transform(name, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))), none)
    made = ("prompt_turns", "prompt", "chosen", "rejected", "chosen_mask", "rejected_mask")
    rest = lambda name: F.slice(name, F.col("prompt_turns") + 1, F.greatest(F.size(name) - F.col("prompt_turns"), F.lit(0)))
    return (pairs.withColumns({"chosen": turns("chosen"), "rejected": turns("rejected")})
            .withColumn("prompt_turns", common_turns(F.col("chosen"), F.col("rejected")))
            .withColumn("prompt", F.array_join(F.transform(F.slice("chosen", F.lit(1), F.col("prompt_turns")), rendered), ""))
            .withColumns({"chosen": _completion(rest("chosen"), trained_role), "rejected": _completion(rest("rejected"), trained_role)})
            .select(*(c for c in pairs.columns if c not in made), "prompt_turns", "prompt",
                    F.col("chosen.text").alias("chosen"), F.col("rejected.text").alias("rejected"),
                    F.col("chosen.mask").alias("chosen_mask"), F.col("rejected.mask").alias("rejected_mask")))
