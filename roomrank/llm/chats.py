"""Logged conversations, reduced to the complete ones and rendered as training text.

A chat log often stores a conversation again after every turn. Each snapshot is
then the beginning of a longer one and adds nothing. A rolling hash over the
turns names every beginning of every conversation, so snapshots are found by
one anti-join, however many conversations share a first turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomrank.session import run_dir


def _ordered(turns: DataFrame) -> DataFrame:
    """``conv_id, position, role, text``: turns in order; a repeated row counts once, and rows without ``conv_id`` go."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    row = F.struct("turn", "role", "text")
    kept = turns.select("conv_id", "turn", "role", "text").filter("conv_id IS NOT NULL").withColumn("_same", row.eqNullSafe(F.lag(row).over(order)))
    return kept.filter("NOT _same").select("conv_id", F.row_number().over(order).alias("position"), "role", "text")


def _rolling(salt: str) -> Column:
    """Hash of all turns so far: the sum without carry of the turns' hashes, each taken with its position."""
    turn = F.xxhash64(F.lit(salt), "position", F.col("role").isNull(), F.col("text").isNull(), "role", "text")
    return F.bit_xor(turn).over(Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, 0))


def complete_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns`` of the conversations in ``turns(conv_id, turn, role, text)`` that no longer one begins with.

    Of equal conversations the one with the smallest ``conv_id`` stays. Turns
    are compared by role and text, nulls included.
    """
    path = run_dir(turns.sparkSession, "turn-prefixes")
    last = F.lead("position").over(Window.partitionBy("conv_id").orderBy("position")).isNull()
    prefixes = _ordered(turns).select("conv_id", "position", _rolling("a").alias("a"), _rolling("b").alias("b"), last.alias("last"))
    prefixes.write.parquet(path)
    stored = turns.sparkSession.read.parquet(path)
    whole = stored.filter("last").groupBy("a", "b", "position").agg(F.min("conv_id").alias("conv_id"))
    beginnings = stored.filter("NOT last").select("a", "b", "position").distinct()
    return whole.join(beginnings, ["a", "b", "position"], "left_anti").select("conv_id", F.col("position").cast("long").alias("n_turns"))


def rendered_conversations(turns: DataFrame, template: str = "<|im_start|>%s\n%s<|im_end|>\n") -> DataFrame:
    """``conv_id, n_turns, text``: each complete conversation as one text, ``template`` filled with role and text per turn.

    A null role or text is rendered empty.
    """
    turn = F.format_string(template, F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    joined = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("position", turn.alias("turn")))), lambda x: x["turn"]), "")
    texts = _ordered(turns).join(complete_conversations(turns), "conv_id").groupBy("conv_id", "n_turns").agg(joined.alias("text"))
    return texts
