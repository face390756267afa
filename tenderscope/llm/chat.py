"""Logged conversations, reduced to the longest snapshot of each and rendered as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderscope.llm.scratch import Scratch


def format_conversations(turns: DataFrame) -> DataFrame:
    """One rendered text for each conversation that is not the start of a longer one.

    `turns` has conv_id, turn, role and text. A log that is written after every reply holds
    each conversation many times over, as snapshots that grow. Every conversation whose
    turns (role and text) are the first turns of a longer one is dropped; of equal ones that
    with the smallest conv_id stays.

    Returns conv_id, n_turns, n_copies (equal conversations, itself included) and text, in
    which each turn reads `<|im_start|>role`, a line feed, its text, `<|im_end|>` and a line
    feed. Turns are ordered by turn, then role and text; repeated rows of one turn count
    once. A null role reads `unknown`, a null text is empty, and turns without number come
    first. Rows without conv_id are left out. Other columns are ignored.

    Rolling hashes (128 bits) of each conversation's first k turns are compared, not texts:
    a common first turn is one row on either side of the anti-join.
    """
    scratch = Scratch(turns.sparkSession, "chat")
    turns = turns.where("conv_id is not null").select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    numbered = turns.withColumn("k", F.row_number().over(in_order))
    # Hashes that include the turn's number, so their running xor depends on the order.
    marks = numbered.select("conv_id", "turn", "role", "text", "k", F.xxhash64("k", "role", "text").alias("x"), F.xxhash64("text", "role", "k", F.lit("second")).alias("y"))
    rolling = marks.select("conv_id", "k", F.bit_xor("x").over(so_far).alias("x"), F.bit_xor("y").over(so_far).alias("y"), F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("turn"), F.desc("role"), F.desc("text"))).alias("left"))
    prefixes = scratch.save(rolling, "prefixes", gathered=True)

    whole = prefixes.where("left = 1").groupBy("k", "x", "y").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    continued = prefixes.where("left > 1").select("k", "x", "y").distinct()
    longest = whole.join(continued, ["k", "x", "y"], "left_anti").select("conv_id", "n_copies")
    line = F.concat(F.lit("<|im_start|>"), "role", F.lit("\n"), "text", F.lit("<|im_end|>\n"))
    kept = turns.join(longest, "conv_id").groupBy("conv_id", "n_copies").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text", line.alias("line")))).alias("turns"))
    return kept.select("conv_id", F.size("turns").cast("long").alias("n_turns"), "n_copies", F.array_join("turns.line", "").alias("text"))
