"""Dialogues from every participant's point of view.

A conversation of several speakers gives one training dialogue per speaker: that
speaker's turns become the assistant's, all others' become those of named users,
and only the assistant's words and end marks are trained on.  System messages
belong to nobody and stand in every dialogue.

The result has one row per turn and perspective, ready to be written one after
another; no conversation is gathered in one place, however long it is.  The
speakers of each conversation are found by a distinct count that combines before
the shuffle, and joined back to its turns by an equal key, which adaptive
execution splits for a conversation that holds a large share of all turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.tables import read_text_table
from sitelens.session import staged

START, END = "<|im_start|>", "<|im_end|>"
#: Speaker of messages that are nobody's, and name of speakers without one.
SYSTEM, UNNAMED = "system", "unnamed"
#: Characters that can't stand in a name, in the order they are replaced.  Names that differ stay different.
ESCAPED = {"%": "%25", "_": "%5F", " ": "_", "\t": "%09", "\n": "%0A", "\v": "%0B", "\f": "%0C", "\r": "%0D",
           "<": "%3C", ">": "%3E", "|": "%7C"}


def _escaped(name: Column) -> Column:
    for character, written in ESCAPED.items():
        name = F.replace(name, F.lit(character), F.lit(written))
    return name


def perspectives(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                 speaker_col: str = "role", text_col: str = "text") -> DataFrame:
    """(conversation, perspective, turn, role, speaker, rendered, mask_start, mask_end) per turn and perspective.

    ``rendered`` is the turn as it stands in the dialogue; its characters from
    ``mask_start`` to before ``mask_end`` are trained on (none where both are 0).
    Marks of the format in a text lose their bars, so no text can end a turn.
    In names a space becomes ``_`` and other marks their code after ``%``.
    A null text is an empty message, and null or empty speakers share one name.
    Rows that repeat a turn are rendered each.  A conversation of system messages
    alone has no perspective and gives no rows.
    """
    speaker = F.when(F.trim(speaker_col) != "", F.trim(speaker_col)).otherwise(UNNAMED)
    said = turns.select(
        F.col(conversation_col).alias("conversation"), F.col(turn_col).alias("turn"),
        _escaped(F.coalesce(speaker, F.lit(UNNAMED))).alias("speaker"),
        F.regexp_replace(F.coalesce(text_col, F.lit("")), r"<\|(im_start|im_end)\|>", "<$1>").alias("text"))
    speakers = staged(said.where(F.col("speaker") != SYSTEM)
                      .select(F.col("conversation").alias("_in"), F.col("speaker").alias("perspective")).distinct(),
                      "speakers")
    role = (F.when(F.col("speaker") == SYSTEM, SYSTEM)
            .when(F.col("speaker") == F.col("perspective"), "assistant").otherwise("user"))
    name = F.when(F.col("role") == "user", F.concat(F.lit(" name="), "speaker")).otherwise("")
    head = F.concat(F.lit(START), "role", name, F.lit("\n"))
    trained = F.col("role") == "assistant"
    return (said.join(speakers, F.col("conversation").eqNullSafe(F.col("_in"))).withColumn("role", role)
            .withColumn("head", head).select(
                F.col("conversation").alias(conversation_col), "perspective", F.col("turn").alias("turn"), "role", "speaker",
                F.concat("head", "text", F.lit(f"{END}\n")).alias("rendered"),
                F.when(trained, F.char_length("head")).otherwise(0).alias("mask_start"),
                F.when(trained, F.char_length("head") + F.char_length("text") + len(END)).otherwise(0).alias("mask_end")))


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the point of view of each of its speakers."""
    return perspectives(read_text_table(spark, folder, "conversations"))
