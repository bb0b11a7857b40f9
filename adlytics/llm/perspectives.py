"""Render a conversation once from each participant's point of view.

The participant whose view it is speaks as the assistant, and only their turns
are trained on; all others are users, named in their turns. System turns keep
their role.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

SYSTEM = "system"
#: Turns in one rendered part, so that a conversation of any length is never held as a whole.
TURNS_IN_PART = 256
TURNS = "array<struct<turn:long,role:string,text:string>>"

_rendered = """
transform(turns, t -> named_struct(
  'head', concat('<|im_start|>', CASE WHEN t.role = speaker THEN 'assistant\n'
                                      WHEN t.role = '{system}' THEN 'system\n'
                                      ELSE concat('user\n', t.role, ': ') END),
  'body', concat(t.text, '<|im_end|>'),
  'own', t.role = speaker))
"""
_targets = """
aggregate(pieces, named_struct('at', 0L, 'spans', cast(array() AS array<struct<start:bigint,end:bigint>>)),
  (done, p) -> named_struct(
    'at', done.at + length(p.head) + length(p.body) + 1L,
    'spans', CASE WHEN p.own THEN concat(done.spans, array(named_struct(
        'start', done.at + length(p.head), 'end', done.at + length(p.head) + length(p.body)))) ELSE done.spans END),
  done -> done.spans)
"""


def rotate_perspectives(turns: DataFrame, turns_in_part: int = TURNS_IN_PART) -> DataFrame:
    """Take turns (conv_id, turn, role, text); return for each conversation and
    each of its speakers the rendered dialogue in parts:

    conv_id, speaker, first_turn, slice (these order the parts), text, and
    targets: the spans (start, end) of the text to train on, in characters.

    Turns are ordered by number, then role, then text; a repeated row is one
    turn. NULL numbers come last, a NULL role speaks as "unknown" and a NULL text is
    empty. A part holds the turns of a range of numbers; should a conversation
    have more turns than that in one range, each number has parts of its own.
    Chat markers inside texts are defused ("<|" becomes "< |"). System turns are nobody's view.
    """
    last = F.lit((1 << 63) - 1)
    clean = lambda column: F.replace(column, F.lit("<|"), F.lit("< |"))
    turns = turns.select(
        "conv_id", F.coalesce(F.col("turn").cast("long"), last).alias("turn"),
        clean(F.coalesce("role", F.lit("unknown"))).alias("role"), clean(F.coalesce("text", F.lit(""))).alias("text")).distinct()
    turns = turns.withColumn("range", F.floor(F.col("turn") / turns_in_part)).withColumn("_id", F.coalesce(F.col("conv_id").cast("string"), F.lit("")))
    crowded = (turns.groupBy("_id", "range").agg(F.count("*").alias("n")).where(F.col("n") > turns_in_part))
    placed = turns.join(crowded, ["_id", "range"], "left").withColumn(
        "first", F.when(F.col("n").isNull(), F.col("range")).otherwise(F.col("turn"))).withColumn(
        "slice", F.when(F.col("n").isNull(), 0).otherwise(
            F.pmod(F.xxhash64("role", "text"), F.ceil(F.col("n") / turns_in_part))))
    parts = placed.groupBy("conv_id", "range", "first", "slice").agg(
        F.min("turn").alias("first_turn"), F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    speakers = turns.where(F.col("role") != SYSTEM).select(F.col("conv_id").alias("_of"), F.col("role").alias("speaker")).distinct()
    views = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("_of")))
    return views.withColumn("pieces", F.expr(_rendered.format(system=SYSTEM))).select(
        "conv_id", "speaker", F.nullif("first_turn", last).alias("first_turn"), "slice",
        F.expr("array_join(transform(pieces, p -> concat(p.head, p.body, '\n')), '')").alias("text"),
        F.expr(_targets).alias("targets"))
