"""Time to resolution with open tickets counted: the Kaplan-Meier estimate per priority.

A mean over resolved tickets looks good while the slow ones are still open. Here an open
ticket counts as unresolved for as long as it has been open. Tickets are first counted
by their time, so what follows depends on the number of distinct times, not of tickets.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import as_date
from .backlog import OPEN_STATUSES
from .dimensions import PRIORITIES

# Shares at or below a limit by less than this are at the limit.
TOLERANCE = 1e-9
PERCENTILES = {"median_hrs": 0.5, "p75_hrs": 0.25, "p90_hrs": 0.1}


def ticket_times(clean_tickets: DataFrame, as_of: date | str) -> DataFrame:
    """Hours until each ticket was resolved, or for which it has been open on ``as_of``: (priority, hrs, is_open)."""
    day = F.lit(as_date(as_of))
    hours, open_for = F.col("resolution_time_hrs"), (F.datediff(day, "ticket_date") * 24).cast("decimal(12,2)")
    known = clean_tickets.where(F.col("is_valid") & (F.col("ticket_date") < day) & F.col("priority").isin([p[0].upper() for p in PRIORITIES]))
    is_open = hours.isNull() & F.col("status").isin(OPEN_STATUSES)
    return known.where(hours.isNotNull() | is_open).select(
        "priority", F.coalesce(hours.cast("decimal(12,2)"), open_for).alias("hrs"), hours.isNull().alias("is_open")
    )


def time_to_resolution(clean_tickets: DataFrame, as_of: date | str) -> DataFrame:
    """Tickets, open tickets, median, 75th and 90th percentile hours and the share resolved within the standard target.

    A percentile is NULL if too many tickets are still open to reach it.
    """
    counts = ticket_times(clean_tickets, as_of).groupBy("priority", "hrs").agg(
        F.count_if(~F.col("is_open")).alias("resolved"), F.count("*").alias("all")
    )
    later = Window.partitionBy("priority").orderBy(F.col("hrs").desc())
    until = Window.partitionBy("priority").orderBy("hrs")
    still = F.product(1 - F.col("resolved") / F.col("at_risk")).over(until)
    curve = counts.withColumn("at_risk", F.sum("all").over(later)).withColumn("unresolved", still)

    resolved_at = F.when(F.col("resolved") > 0, F.col("hrs"))
    percentiles = [
        F.min(F.when(F.col("unresolved") <= limit + TOLERANCE, resolved_at)).cast("decimal(6,2)").alias(name)
        for name, limit in PERCENTILES.items()
    ]
    target = F.create_map(*[F.lit(v) for p in PRIORITIES for v in (p[0].upper(), p[1])])[F.col("priority")]
    within = F.min(F.when(F.col("hrs") <= target, F.col("unresolved")))
    return curve.groupBy("priority").agg(
        F.sum("all").alias("tickets"),
        F.sum(F.col("all") - F.col("resolved")).alias("open_tickets"),
        *percentiles,
        (100 * (1 - F.coalesce(within, F.lit(1.0)))).alias("within_target_pct"),
    )
