"""Preference pairs: a shared prompt and two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn is written; the text of an assistant's turn is what a model learns from.
OPENING, CLOSING, LEARNT = "<|{role}|>\n", "<|end|>\n", "assistant"


def _opening(role: Column) -> Column:
    before, after = OPENING.split("{role}")
    return F.concat(F.lit(before), role, F.lit(after))


def _written(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_opening(t["role"]), t["text"], F.lit(CLOSING))), "")


def _spans(turns: Column) -> Column:
    """Start and end, in characters of the written turns, of each text to learn from, with its end mark."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(done: Column, turn: Column) -> Column:
        first = done["at"] + F.length(_opening(turn["role"]))
        end = first + F.length(turn["text"]) + F.lit(len(CLOSING))
        span = F.array(F.struct(first.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == LEARNT, F.concat(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    return F.aggregate(turns, start, step, lambda done: done["spans"])


def preference_pairs(turns: DataFrame, pair: str = "pair_id") -> DataFrame:
    """One row per pair: ``prompt``, ``chosen``, ``rejected``, the spans to learn from, and ``n_shared`` turns.

    ``turns`` has the pair, ``side`` ("chosen" or "rejected"), ``turn``, ``role`` and ``text``.
    The prompt is the longest run of first turns that both sides share, written once; what
    follows on each side is its completion.  ``usable`` is false if a side has nothing to
    learn from after the prompt.  NULL texts are empty and NULL roles "unknown"; repeated rows
    count once, turns with one number follow each other by role and text, and rows of
    another side are ignored.
    """
    role, text = F.coalesce("role", F.lit("unknown")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), text.alias("text"))

    def side(name: str) -> Column:
        return F.transform(F.sort_array(F.collect_set(F.when(F.col("side") == name, turn))),
                           lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias(name)

    sides = turns.where(F.col("side").isin("chosen", "rejected")).groupBy(pair).agg(side("chosen"), side("rejected"))
    differs = F.array_position(F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b)), F.lit(False))
    shared = sides.withColumn("n_shared", F.when(differs > 0, differs - 1).otherwise(F.size("chosen")).cast("int"))
    after = {s: F.slice(s, F.col("n_shared") + 1, F.greatest(F.size(s) - F.col("n_shared"), F.lit(0))) for s in ("chosen", "rejected")}
    spans = {s: _spans(turns_) for s, turns_ in after.items()}
    return shared.select(
        pair, "n_shared", _written(F.slice("chosen", 1, F.col("n_shared"))).alias("prompt"),
        *(_written(turns_).alias(s) for s, turns_ in after.items()), *(x.alias(f"{s}_spans") for s, x in spans.items()),
        ((F.size(spans["chosen"]) > 0) & (F.size(spans["rejected"]) > 0)).alias("usable"))
