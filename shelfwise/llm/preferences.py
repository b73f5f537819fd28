"""Format preference pairs of chat conversations for training.

A chosen and a rejected conversation usually share their first turns. The
longest common turn prefix is rendered once as the prompt, and what follows on
either side becomes a completion in segments, each marked as trained on or not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def common_turns(a: Column, b: Column) -> Column:
    """How many turns two conversations have in common from the start on; equal means equal role and text."""
    longest = F.greatest(F.size(a), F.size(b))
    differs = F.filter(F.sequence(F.lit(0), longest), lambda i: (i == longest) | ~F.get(a, i).eqNullSafe(F.get(b, i)))
    return F.array_min(differs)


def _head(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.coalesce(turn["role"], F.lit("")), F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(TURN_END))


def _segment(text: Column, trained: Column) -> Column:
    return F.struct(text.alias("text"), trained.alias("trained"))


def _completion(turns: Column, start: Column) -> Column:
    rest = F.slice(turns, start + 1, F.greatest(F.size(turns) - start, F.lit(0)))
    return F.flatten(F.transform(rest, lambda t: F.array(
        _segment(_head(t), F.lit(False)), _segment(_body(t), F.coalesce(t["role"] == TRAINED_ROLE, F.lit(False))))))


def format_preferences(pairs: DataFrame) -> DataFrame:
    """pair_id, prompt_turns, prompt, chosen and rejected for each row of ``pairs``.

    ``pairs`` holds pair_id and two arrays of turns (role, text), ``chosen`` and
    ``rejected``; a null array counts as empty. The completions are arrays of
    (text, trained); only the text of assistant turns, with its end mark, is
    trained on. Null roles and texts are rendered empty. Equal conversations
    give two empty completions. One conversation has to fit in a row.
    """
    none = F.array().cast(pairs.schema["chosen"].dataType)
    sides = pairs.select("pair_id", F.coalesce("chosen", none).alias("a"), F.coalesce("rejected", none).alias("b"))
    shared = sides.withColumn("prompt_turns", common_turns(F.col("a"), F.col("b")))
    prompt = F.transform(F.slice("a", F.lit(1), F.col("prompt_turns")), lambda t: F.concat(_head(t), _body(t)))
    return shared.select("pair_id", "prompt_turns", F.array_join(prompt, "").alias("prompt"),
                         _completion(F.col("a"), F.col("prompt_turns")).alias("chosen"),
                         _completion(F.col("b"), F.col("prompt_turns")).alias("rejected"))
