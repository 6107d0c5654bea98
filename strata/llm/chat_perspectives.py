"""Chat training data from every participant's point of view, in DataFrame functions.

Each conversation is told once per speaker. That speaker's turns become the
assistant's and carry the loss; all other speakers become users with names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: Turn numbers summed up together before the offsets of a conversation are added up.
TURNS_TOGETHER = 256


def _harmless(text: Column) -> Column:
    """``text`` with a space in every chat mark, so that it can't end its turn or begin another."""
    return F.replace(text, F.lit("<|im_"), F.lit("< |im_"))


def perspectives(turns: DataFrame) -> DataFrame:
    """Every conversation as a dialogue for each participant, a row per turn.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (who speaks) and ``text``. Returns
    ``conv_id``, ``speaker`` (whose perspective it is), ``turn``, ``place`` (from 0),
    ``role`` (``system``, ``assistant`` or ``user``), ``name`` (of a user), ``rendered``
    (the turn with its marks), ``start`` (where it begins in the dialogue), and
    ``target_start`` and ``target_end``, the part of the dialogue a model is trained on:
    text and end mark of the speaker's own turns, null for all others. Positions are
    code points; ``rendered`` joined by ``place`` is the dialogue.

    Turns come by number, null first, then by speaker and text. System turns belong to
    no participant; a conversation of system turns alone gives no rows. A null text
    counts as empty, a null role as a participant named ``unknown``, a null ``conv_id``
    as one more conversation. Chat marks in texts and names get a space, and so do
    line ends in names. Repeated turns repeat, and other columns are ignored. Offsets
    are summed over blocks of turn numbers first, so a very long conversation spreads
    over many tasks.
    """
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("who"),
                        _harmless(F.coalesce("text", F.lit(""))).alias("text"))
    speakers = said.where("who <> 'system'").select(F.col("conv_id").alias("_conv"), F.col(
        "who").alias("speaker")).distinct()
    own = F.col("who") == F.col("speaker")
    role = F.when(F.col("who") == "system", "system").when(own, "assistant").otherwise("user")
    name = F.when(role == "user", F.regexp_replace(_harmless(F.col("who")), r"[\r\n]+", " "))
    head = F.concat(F.lit(OPEN), role, F.coalesce(F.concat(F.lit(" name="), name), F.lit("")), F.lit("\n"))
    told = said.join(speakers, F.col("conv_id").eqNullSafe(F.col("_conv"))).select(
        "conv_id", "speaker", "turn", "who", F.floor(F.col("turn") / TURNS_TOGETHER).alias("block"),
        role.alias("role"), name.alias("name"), F.length(head).alias("head"),
        F.concat(head, "text", F.lit(CLOSE + "\n")).alias("rendered"))
    dialogue = ["conv_id", "speaker"]
    blocks = told.groupBy(*dialogue, "block").agg(F.count(F.lit(1)).alias("n"), F.sum(F.length("rendered")).alias("size"))
    earlier = Window.partitionBy(*dialogue).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        *[F.col(c).alias(f"_{c}") for c in (*dialogue, "block")],
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("places"),
        F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("sizes"))
    same = F.lit(True)
    for column in (*dialogue, "block"):
        same &= F.col(column).eqNullSafe(F.col(f"_{column}"))
    inside = Window.partitionBy(*dialogue, "block").orderBy("turn", "who", "rendered")
    start = F.col("sizes") + F.coalesce(F.sum(F.length("rendered")).over(
        inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    own = F.col("role") == "assistant"
    return told.join(blocks, same).withColumn("start", start).select(
        *dialogue, "turn", (F.col("places") + F.row_number().over(inside) - 1).alias("place"), "role", "name",
        "rendered", "start", F.when(own, F.col("start") + F.col("head")).alias("target_start"),
        F.when(own, F.col("start") + F.length("rendered") - 1).alias("target_end"))
