"""Published scores that later data changed.

The score of a business date is published at 07:00 UTC on the next day. Late, corrected and
re-sent rows change it afterwards. Every landed version of a call or ticket row belongs to the
published state, the current state, both or neither; one window over a row's versions tells
which, so that each feed is read and parsed once for both states.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import cleaning

PUBLISHED_HOUR_UTC = 7


def _published_at(day: Column) -> Column:
    """The instant at which the scores of a business date go out."""
    return F.timestamp_seconds((F.unix_date(day) + 1).cast("bigint") * 86400 + PUBLISHED_HOUR_UTC * 3600)


def _with_states(versions: DataFrame, keys: list[Column], day: str) -> DataFrame:
    """Add ``was_published`` and ``is_current``; versions in neither state are left out.

    A version was published if it had landed in time and no later one of the same key had.
    """
    following = F.lead("loaded_at").over(Window.partitionBy(*keys).orderBy("loaded_at", "raw_id"))
    due = _published_at(F.col(day))
    return (
        versions.withColumn("_next", following)
        .withColumns({
            "was_published": (F.col("loaded_at") < due) & (F.col("_next").isNull() | (F.col("_next") >= due)),
            "is_current": F.col("_next").isNull(),
        })
        .where(F.col("was_published") | F.col("is_current"))
        .drop("_next")
    )


def call_states(call_feed: DataFrame) -> DataFrame:
    """Clean call versions that were published or are current."""
    typed = cleaning.type_call_rows(call_feed).where(F.col("agent_id").isNotNull() & F.col("call_date").isNotNull())
    keys = [F.col("agent_id"), F.col("call_date")]
    return _with_states(cleaning.validate_calls(typed), keys, "call_date").select(
        *cleaning.CALL_COLUMNS, "was_published", "is_current"
    )


def ticket_states(ticket_feed: DataFrame) -> DataFrame:
    """Clean ticket versions that were published or are current.

    A ticket re-sent with another date may have been published on both dates, each by its own version.
    """
    versions = cleaning.check_ticket_sla(cleaning.ticket_versions(ticket_feed))
    return _with_states(versions, cleaning.ticket_version_key(), "ticket_date").select(
        *cleaning.TICKET_COLUMNS, "was_published", "is_current"
    )


def score_restatements(published: DataFrame, current: DataFrame) -> DataFrame:
    """Agent-days whose score differs between two sets of daily scores, or that only one of them has.

    Agent-days that only moved in rank are not listed.
    """
    keys = ["agent_sk", "date_sk"]

    def side(kpi: DataFrame, name: str) -> DataFrame:
        return kpi.select(
            *keys, F.col("agent_performance_score").alias(f"{name}_score"), F.col("rank_overall").alias(f"{name}_rank")
        )

    change = (
        F.when(F.col("published_score").isNull(), "added")
        .when(F.col("current_score").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        side(published, "published").join(side(current, "current"), keys, "full_outer")
        .where(~F.col("published_score").eqNullSafe(F.col("current_score")))
        .select(
            F.to_date(F.col("date_sk").cast("string"), "yyyyMMdd").alias("full_date"), "agent_sk", change.alias("change"),
            "published_score", "current_score", "published_rank", "current_rank",
        )
    )
