"""Lasting changes of a department's call abandonment, found by cutting its days into steady periods."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import ratio, round_to
from .measures import roster_attributes

LEAST_DAYS = 7
# Cost of a further period, in units of the day-to-day variance times the logarithm of the number of days.
PERIOD_COST = 4.0
TOLERANCE = 1e-9


def period_starts(values: np.ndarray, weekdays: np.ndarray) -> list[int]:
    """Where the steady periods of a daily series begin.

    Weekday means are taken out first. The cuts minimise the squared distances from each
    period's mean plus a cost per period; of equal totals, fewest periods and earliest cuts win.
    """
    days = len(values)
    if days < 2 * LEAST_DAYS:
        return [0]
    level = values - np.array([values[weekdays == weekday].mean() for weekday in weekdays])
    cost = PERIOD_COST * np.mean(np.diff(level) ** 2) / 2 * np.log(days)
    sums, squares = (np.concatenate([[0.0], np.cumsum(part)]) for part in (level, level**2))
    # best[i] covers the first i days: total, number of periods, starts
    best: list[tuple[float, int, list[int]] | None] = [(0.0, 0, [])] + [None] * days
    for end in range(LEAST_DAYS, days + 1):
        for start in [0, *range(LEAST_DAYS, end - LEAST_DAYS + 1)]:
            before = best[start]
            if before is None:
                continue
            total = sums[end] - sums[start]
            spread = squares[end] - squares[start] - total * total / (end - start)
            found = (before[0] + max(0.0, spread) + cost, before[1] + 1, [*before[2], start])
            now = best[end]
            if now is None or found[0] < now[0] - TOLERANCE or (found[0] <= now[0] + TOLERANCE and found[1:] < now[1:]):
                best[end] = found
    return best[days][2]


def abandonment_level_periods(clean_calls: DataFrame, roster: DataFrame) -> DataFrame:
    """Periods of steady abandonment per department, with calls offered and the abandonment of each.

    Valid calls with no more abandoned than offered count. A department's series has one
    value per day, so it is small however many calls there are.
    """
    offered, abandoned = F.col("calls_offered").cast("bigint"), F.col("calls_abandoned").cast("bigint")
    per_agent = clean_calls.where(F.col("is_valid") & (abandoned <= offered)).select("agent_id", F.col("call_date").alias("day"), offered.alias("offered"), abandoned.alias("abandoned"))
    daily = per_agent.join(roster_attributes(roster), "agent_id", "left").groupBy("department", "day")
    daily = daily.agg(F.sum("offered").alias("offered"), F.sum("abandoned").alias("abandoned")).where("offered > 0")

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day", ignore_index=True)
        share = (series["abandoned"] * 100 / series["offered"]).to_numpy(float)
        starts = period_starts(share, pd.to_datetime(series["day"]).dt.weekday.to_numpy())
        series["period"] = np.searchsorted(starts, np.arange(len(series)), side="right")
        return series[["department", "day", "period", "offered", "abandoned"]]

    periods = daily.groupBy("department").applyInPandas(cut, "department string, day date, period int, offered bigint, abandoned bigint")
    return periods.groupBy("department", "period").agg(
        F.min("day").alias("from_date"), F.max("day").alias("to_date"),
        F.sum("offered").alias("calls_offered"), F.sum("abandoned").alias("abandoned"),
    ).select(
        "department", "from_date", "to_date", "calls_offered",
        round_to(ratio(F.col("abandoned") * 100, F.col("calls_offered")), 2, 7).alias("abandonment_pct"),
    )
