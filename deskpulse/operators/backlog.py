"""Open tickets at the end of each day, as they were known then.

A ticket version is in force from the day it landed until the day before the next
version of that ticket landed. An open version therefore raises the backlog on its
first day and lowers it when it is replaced. Only these changes are summed per
priority and day, so a ticket that stays open for months costs two rows, not one a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import utc_date
from .cleaning import ticket_version_key
from .common import attach_scalars

OPEN_STATUSES = ["OPEN", "IN PROGRESS"]


def _backlog_changes(versions: DataFrame) -> DataFrame:
    """Rises and falls of the open and the overdue tickets per day and priority."""
    landed = utc_date("loaded_at")
    order = Window.partitionBy(*ticket_version_key()).orderBy("loaded_at", "raw_id")
    in_force = versions.select(
        "priority", "status", landed.alias("_from"), F.lead(landed).over(order).alias("_until"),
        # the first day on which 24 hours for each day since the ticket date exceed the target
        F.date_add("ticket_date", (F.floor(F.col("sla_target_hrs") / 24) + 1).cast("int")).alias("_late"),
    ).where(F.col("status").isin(OPEN_STATUSES) & (F.col("_until").isNull() | (F.col("_from") < F.col("_until"))))
    overdue_from = F.when(F.col("_late").isNotNull(), F.greatest("_from", "_late"))
    becomes_overdue = F.col("_until").isNull() | (overdue_from < F.col("_until"))

    def change(day, is_open: int, is_overdue: int):
        return F.struct(day.alias("day"), F.lit(is_open).alias("open"), F.lit(is_overdue).alias("overdue"))

    changes = F.array(
        change(F.col("_from"), 1, 0),
        change(F.col("_until"), -1, 0),
        change(F.when(becomes_overdue, overdue_from), 0, 1),
        change(F.when(overdue_from.isNotNull() & becomes_overdue, F.col("_until")), 0, -1),
    )
    return (
        in_force.select("priority", F.inline(changes))
        .where(F.col("day").isNotNull())
        .groupBy("priority", "day")
        .agg(F.sum("open").alias("open"), F.sum("overdue").alias("overdue"))
    )


def open_backlog_by_day(versions: DataFrame) -> DataFrame:
    """Open and overdue tickets per day and priority, up to the last day on which tickets landed.

    ``versions`` holds every version of every ticket (``cleaning.ticket_versions``); rows
    without a ticket id are tickets of their own. A ticket is overdue once the days since its
    date exceed its SLA target. Versions that land later never change an earlier day.
    """
    last_day = versions.agg(F.max(utc_date("loaded_at")).alias("_last"))
    by_day = Window.partitionBy("priority").orderBy("day")
    levels = (
        attach_scalars(_backlog_changes(versions), last_day)
        .where(F.col("day") <= F.col("_last"))
        .select(
            "priority", "day", "_last",
            F.sum("open").over(by_day).alias("open_tickets"),
            F.sum("overdue").over(by_day).alias("overdue_tickets"),
            F.lead("day").over(by_day).alias("_next"),
        )
    )
    days = F.sequence(F.col("day"), F.coalesce(F.date_sub("_next", 1), F.col("_last")))
    return levels.where("open_tickets > 0").select(
        F.explode(days).alias("backlog_date"), "priority", "open_tickets", "overdue_tickets"
    )
