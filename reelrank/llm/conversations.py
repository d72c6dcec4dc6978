"""Chat logs as training text, without the snapshots that a longer log contains.

A chat service that logs a conversation at every turn leaves many prefixes of
it.  Every turn gets a rolling hash of all turns up to it.  A conversation
whose last hash is also found inside a longer one is a snapshot and goes; of
equal conversations the one with the smallest id stays.  The rest is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.texts import stored


def _rolling(turns: DataFrame) -> DataFrame:
    """Each turn with its place ``n``, two 64-bit hashes of the turns up to it, and the ``length`` of its conversation."""
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Nulls are marked: xxhash64 passes over them.
    content = [F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    placed = turns.withColumn("n", F.row_number().over(in_order))
    return placed.select("*", *[F.bit_xor(F.xxhash64(F.lit(salt), "n", *content)).over(so_far).alias(name)
                                for name, salt in (("h1", 1), ("h2", 2))],
                         F.count("*").over(Window.partitionBy("conv_id")).alias("length"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The turns of conversations that are neither a prefix nor a later copy of another one.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read.  Repeated
    rows are one turn, turns without a number come last, and rows without a
    ``conv_id`` belong to no conversation and are left out.  Returns ``conv_id``,
    ``n`` (place from 1), ``role`` and ``text``.
    """
    rows = turns.select("conv_id", "turn", "role", "text").where("conv_id IS NOT NULL").distinct()
    hashed = stored(_rolling(rows), "turns")
    whole, inner = hashed.where("n = length"), hashed.where("n < length").select("n", "h1", "h2").distinct()
    kept = whole.groupBy("n", "h1", "h2").agg(F.min("conv_id").alias("conv_id")).join(inner, ["n", "h1", "h2"], "left_anti")
    return hashed.join(kept.select("conv_id"), "conv_id", "left_semi").select("conv_id", "n", "role", "text")


def rendered_turn(role: Column, text: Column) -> Column:
    """One turn between markers.  Markers inside the text are broken up, so that it cannot end its own turn."""
    plain = lambda c, missing: F.replace(F.coalesce(c, F.lit(missing)), F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|im_start|>"), plain(role, "unknown"), F.lit("\n"), plain(text, ""), F.lit("<|im_end|>\n"))


def render_conversations(turns: DataFrame) -> DataFrame:
    """One training text for each maximal conversation: ``conv_id``, ``n_turns`` and ``text``."""
    rows = maximal_conversations(turns).select("conv_id", F.struct("n", rendered_turn(F.col("role"), F.col("text")).alias("text")).alias("turn"))
    return rows.groupBy("conv_id").agg(F.count("*").alias("n_turns"), F.array_sort(F.collect_list("turn")).alias("turns")).select(
        "conv_id", "n_turns", F.array_join(F.col("turns.text"), "").alias("text"))
