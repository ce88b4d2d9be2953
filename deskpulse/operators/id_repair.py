"""Which employee an unreadable agent id means, if exactly one id is a single typing error away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import clean_text, parse_id

# Employee ids are 32-bit numbers; a text that is longer by more than one character is no slip of one.
LONGEST_ID = 10


def _with_deletions(text: Column) -> Column:
    """The text itself and every text left by deleting one of its characters."""
    without = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(text.substr(F.lit(1), i - 1), text.substr(i + 1, F.length(text))))
    return F.array_distinct(F.array_append(without, text))


def _swapped_neighbours(one: Column, other: Column) -> Column:
    """Whether the texts differ by one swap of neighbouring characters."""
    places = F.sequence(F.lit(1), F.greatest(F.length(one) - 1, F.lit(1)))
    swapped = lambda i: F.concat(one.substr(F.lit(1), i - 1), one.substr(i + 1, F.lit(1)), one.substr(i, F.lit(1)), one.substr(i + 2, F.length(one)))
    return (one != other) & F.exists(places, lambda i: swapped(i) == other)


def unreadable_agent_ids(call_feed: DataFrame, ticket_feed: DataFrame) -> DataFrame:
    """Agent id texts that are not numbers, with the landed call and ticket rows that hold them."""
    feeds = []
    for feed, calls in ((call_feed, 1), (ticket_feed, 0)):
        text = feed.where(parse_id("agent_id").isNull()).select(clean_text("agent_id").alias("agent_text"))
        feeds.append(text.where("agent_text IS NOT NULL").groupBy("agent_text").agg(
            F.sum(F.lit(calls)).alias("call_rows"), F.sum(F.lit(1 - calls)).alias("ticket_rows")
        ))
    return feeds[0].unionByName(feeds[1]).groupBy("agent_text").agg(F.sum("call_rows").alias("call_rows"), F.sum("ticket_rows").alias("ticket_rows"))


def agent_id_repair_proposals(call_feed: DataFrame, ticket_feed: DataFrame, roster: DataFrame) -> DataFrame:
    """The employees one typing error away from each unreadable agent id; a proposal if there is exactly one.

    An error inserts, deletes or replaces a character or swaps two neighbours. Two texts that
    close become equal once at most one character is deleted from each, so texts and employee
    ids meet in a join on what deletions leave of them, and only these pairs are compared.
    """
    texts = unreadable_agent_ids(call_feed, ticket_feed)
    short = texts.where(F.length("agent_text") <= LONGEST_ID + 1).select("agent_text", F.explode(_with_deletions(F.col("agent_text"))).alias("left"))
    number = F.col("employee_id").cast("string")
    ids = roster.select("employee_id", number.alias("number"), F.explode(_with_deletions(number)).alias("left"))
    one_edit = (F.levenshtein("agent_text", "number") == 1) | _swapped_neighbours(F.col("agent_text"), F.col("number"))
    pairs = short.join(ids, "left").where(one_edit).select("agent_text", "employee_id").distinct()
    found = pairs.groupBy("agent_text").agg(F.count("*").alias("candidates"), F.min("employee_id").alias("only"))
    return texts.join(found, "agent_text", "left").select(
        "agent_text",
        "call_rows",
        "ticket_rows",
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("only")).alias("suggested_agent_id"),
    )
