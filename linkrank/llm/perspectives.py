"""Dialogues retold from the side of each of their speakers.

A conversation of several speakers holds as many training examples as it has
participants: in each, one speaker is the assistant that the model learns to
be, and the others are users who go by their names. Only built-in functions
are used, and no conversation is gathered in one row: a perspective is one row
per turn, so its length does not matter. Joined in order of ``turn``, the
``segment`` texts are the rendered dialogue.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.components import saved

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
NAMELESS = "unknown"


def rotate_perspectives(turns: DataFrame, narrators: Sequence[str] = ("system",)) -> DataFrame:
    """One row per conversation, participant and turn.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` (the speaker) and
    ``text``. ``perspective`` is the participant who speaks as assistant.
    ``learn_from`` and ``learn_to`` bound the part of the segment that the
    model learns (the assistant's words with the closing mark, as offsets in
    characters); both are null in turns of others. ``narrators`` take no side
    and keep their role.

    A null speaker goes by ``unknown``, a null text is empty, and turns with a
    null ``conv_id`` form one conversation. Repeated turns are kept. Marks
    inside a text or a name are broken up, and line breaks in a name become
    spaces, so that neither can end its own turn.
    A conversation without participants has no perspective, and no rows.
    """
    speaker = F.coalesce("role", F.lit(NAMELESS))
    told = turns.select("conv_id", "turn", speaker.alias("speaker"), F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |")).alias("said"))
    # a name stands in the first line of a turn, and must not end it either
    named = F.regexp_replace(F.replace("speaker", F.lit("<|"), F.lit("< |")), "\\v+", " ")
    sides = told.where(~F.col("speaker").isin(*narrators)).select(F.col("conv_id").alias("side_id"), F.col("speaker").alias("perspective"))
    # written and read back, so that Spark can split a very long conversation
    sides = saved(sides.distinct(), "participants")
    own, narrated = F.col("speaker") == F.col("perspective"), F.col("speaker").isin(*narrators)
    head = F.when(own, F.lit("assistant")).when(narrated, named).otherwise(F.concat(F.lit("user name="), named))
    head = F.concat(F.lit(OPEN), head, F.lit("\n"))
    return told.join(sides, F.col("conv_id").eqNullSafe(F.col("side_id"))).select(
        "conv_id",
        "perspective",
        "turn",
        "speaker",
        F.concat(head, "said", F.lit(f"{CLOSE}\n")).alias("segment"),
        F.when(own, F.length(head)).alias("learn_from"),
        F.when(own, F.length(head) + F.length("said") + len(CLOSE)).alias("learn_to"),
    )
