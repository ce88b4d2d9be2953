"""Distinct active agents over any range of dates, from small stored summaries.

A summary is the HyperLogLog sketch of the agents active in one department on one day.
Sketches merge without counting an agent twice, so a range is answered from the
summaries alone, whose number depends on departments and days, not on activity.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import as_date

# 2**14 registers: a standard error of 0.8 %, whatever the number of sketches merged.
LOG_REGISTERS = 14


def daily_agent_sketches(act: DataFrame) -> DataFrame:
    """One sketch of the active agents per department and day.

    ``act`` is the measure model's activity (:func:`~deskpulse.operators.measures.activity`),
    which has each agent at most twice a day. Unknown agents form the NULL department.
    """
    return act.groupBy("department", "day").agg(F.hll_sketch_agg("agent_id", F.lit(LOG_REGISTERS)).alias("agents"))


def active_agents_between(sketches: DataFrame, first: date | str, last: date | str) -> DataFrame:
    """Approximate distinct agents per department from ``first`` to ``last``, both included."""
    days = sketches.where(F.col("day").between(F.lit(as_date(first)), F.lit(as_date(last))))
    return days.groupBy("department").agg(F.hll_sketch_estimate(F.hll_union_agg("agents")).alias("active_agents"))


def rolling_active_agents(sketches: DataFrame, days: int = 28) -> DataFrame:
    """Approximate distinct agents per department in the ``days`` days up to each date with any activity."""
    ends = sketches.select(F.col("day").alias("period_end")).distinct()
    reached = sketches.select("department", "agents", F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("period_end"))
    return (
        reached.join(ends, "period_end")
        .groupBy("department", "period_end")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("agents")).alias("active_agents"))
    )
