"""Render multi-party conversations once from the perspective of each participant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_TURNS = 64
SYSTEM = "system"
UNNAMED = "unknown"


def _header(role: Column, assistant: Column) -> Column:
    """The line that opens a message: other speakers are users with their name."""
    return (
        F.when(role == assistant, F.lit("<|start|>assistant\n"))
        .when(role == SYSTEM, F.lit("<|start|>system\n"))
        .otherwise(F.concat(F.lit("<|start|>user name="), role, F.lit("\n")))
    )


def escape(text: Column) -> Column:
    """Keep marks inside a message from reading as marks of the format: ``<|`` becomes ``<||``."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("<||"))


def rotate_perspectives(conversations: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """One training text per conversation and participant, who speaks as the assistant.

    All other participants are users with their name, and system messages stay.
    Turns are numbered from 0. Each ``part_turns`` of them are rendered in a row of its own, for every
    participant of the conversation, so that no row gathers a conversation of any length:
    the texts of all parts, joined in order, are the rendering of the whole conversation.
    ``assistant_spans`` marks the characters of the part's text (from start, before end) to
    learn from: the participant's own messages with their end marks.

    Returns conv_id, part, speaker, n_turns, text, assistant_spans. A null role is the
    participant ``unknown``, a null text an empty message, turns without a number
    form a last part without a number, and exact repeats of a turn are rendered once.
    Turns with the same number are ordered by role and text. A turn without a ``conv_id`` is a
    conversation of its own. A conversation with only system messages or an empty table
    gives no rows; other columns are ignored.
    """
    turn = conversations["turn"].cast("long")
    role = F.regexp_replace(F.lower(F.trim(conversations["role"])), r"[\s<|>]+", "_")
    message = F.struct(
        turn.alias("turn"),
        F.coalesce(F.when(role != "", role), F.lit(UNNAMED)).alias("role"),
        escape(conversations["text"]).alias("text"),
    )
    turns = conversations.select(
        conversations["conv_id"],
        F.floor(turn / part_turns).alias("part"),
        message.alias("message"),
        F.when(conversations["conv_id"].isNull(), message).alias("alone"),
    )
    parts = turns.groupBy("conv_id", "part", "alone").agg(F.array_sort(F.collect_set("message")).alias("messages"))
    own = F.array_distinct(F.filter("messages.role", lambda name: name != SYSTEM))
    parts = parts.withColumn("own", own)
    # Only conversations of several parts need the participants of the other parts.
    whole = (
        parts.groupBy(F.col("conv_id").alias("whole_id"), "alone")
        .agg(F.count("*").alias("parts"), F.array_distinct(F.flatten(F.collect_set("own"))).alias("everyone"))
        .where("parts > 1")
    )
    joined = parts.join(whole, F.col("conv_id").eqNullSafe(F.col("whole_id")), "left")
    seen = joined.select(
        "conv_id",
        "part",
        F.size("messages").cast("long").alias("n_turns"),
        "messages",
        F.explode(F.array_sort(F.coalesce("everyone", "own"))).alias("speaker"),
    )
    rendered = F.transform(
        "messages",
        lambda m: F.struct(
            _header(m["role"], F.col("speaker")).alias("head"),
            F.concat(m["text"], F.lit("<|end|>\n")).alias("body"),
            (m["role"] == F.col("speaker")).alias("own"),
        ),
    )
    seen = seen.select("conv_id", "part", "speaker", "n_turns", rendered.alias("rendered"))
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() AS array<struct<start:int,end:int>>)").alias("spans"))

    def step(state: Column, message: Column) -> Column:
        begin = state["at"] + F.length(message["head"])
        end = begin + F.length(message["body"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(
            end.alias("at"), F.when(message["own"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans")
        )

    return seen.select(
        "conv_id",
        "part",
        "speaker",
        "n_turns",
        F.array_join(F.transform("rendered", lambda m: F.concat(m["head"], m["body"])), "").alias("text"),
        F.aggregate("rendered", start, step, lambda state: state["spans"]).alias("assistant_spans"),
    )
