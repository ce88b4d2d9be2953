"""Approximate aggregates: resolution-time percentiles, distinct active agents and heavy hitters.

Each uses a mergeable sketch or a map-side partial aggregate, so a month with
a third of all tickets on one agent still aggregates in parallel: the partial
state per task is fixed-size (quantile summary, HyperLogLog registers) or one
row per key, and only those states are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import month_start

QUANTILES = [0.5, 0.9, 0.99]
# Rank error of the quantile sketch is 1 / accuracy of the group size.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ distinct count.
DISTINCT_RSD = 0.01
KNOWN_PRIORITIES = ["CRITICAL", "HIGH", "MEDIUM", "LOW"]


def approx_resolution_percentiles(clean_tickets: DataFrame) -> DataFrame:
    """Approximate median, p90 and p99 of resolution hours per priority and month (valid tickets)."""
    rows = clean_tickets.where(
        F.col("is_valid") & F.col("resolution_time_hrs").isNotNull() & F.col("priority").isin(KNOWN_PRIORITIES)
    )
    q = F.percentile_approx("resolution_time_hrs", QUANTILES, PERCENTILE_ACCURACY)
    return (
        rows.groupBy("priority", month_start(F.col("ticket_date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "priority",
            "month",
            "n",
            *[F.col("_q")[i].cast("decimal(6,2)").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
        )
    )


def approx_distinct_agents(act: DataFrame) -> DataFrame:
    """Approximate distinct agents with a call or ticket per department and month (HyperLogLog++).

    ``act`` is the measure model's stacked activity (calls and tickets at agent-day grain).
    """
    return act.groupBy("department", "month").agg(
        F.approx_count_distinct("agent_id", DISTINCT_RSD).alias("active_agents")
    )


def heavy_hitter_agents(clean_tickets: DataFrame, share: float = 0.01) -> DataFrame:
    """Agents holding at least ``share`` of a month's ticket rows, with their row counts.

    Counts per (month, agent) use partial aggregation, so the hot agent's rows
    are combined inside each task before the shuffle; the result is exact,
    which meets any error bound an approximate sketch would be held to.
    """
    per_agent = clean_tickets.groupBy(month_start(F.col("ticket_date")).alias("month"), "agent_id").agg(
        F.count(F.lit(1)).alias("tickets")
    )
    month_rows = F.sum("tickets").over(Window.partitionBy("month"))
    return (
        per_agent.withColumn("_month_rows", month_rows)
        .where(F.col("tickets") >= F.col("_month_rows") * F.lit(share))
        .select("month", "agent_id", "tickets")
    )
