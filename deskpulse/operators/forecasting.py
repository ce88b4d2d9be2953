"""Forecasts and risk scores: smoothed daily calls, a weekday-aware volume forecast and SLA breach risk.

All three learn from aggregates the engine computes anyway. Daily series are
reduced to one row per department and day before any modelling, so a series
is bounded by the calendar (a few hundred days per department), never by the
number of feed rows. Only the exponential smoothing, which is a recursion over
a department's days, runs in Python, one department's series per
``applyInPandas`` call.
"""

from __future__ import annotations

from datetime import date

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import as_date
from .common import attach_scalars
from .measures import rollup

# Weight of the newest day in the exponential smoothing.
SMOOTHING_ALPHA = 0.3
# Days after which a day of history weighs half as much in the trend, and days forecast.
HALF_LIFE_DAYS = 28
FORECAST_DAYS = 28
# Pseudo-counts pulling a sparse group's breach rate toward its parent group's rate.
PRIOR_STRENGTH = 20.0
# Ticket columns that the breach risk reads.
RISK_COLUMNS = [
    "raw_id", "source_ticket_id", "agent_id", "ticket_date", "priority", "status", "resolution_time_hrs", "is_sla_met", "is_valid",
]


def daily_calls_by_department(act: DataFrame) -> DataFrame:
    """Calls offered per department and day, every day from the department's first to last call day.

    Days without calls are 0. NULL department (unknown agents) is its own series.
    """
    daily = rollup(act, ["department", "day"]).where(F.col("call_rows") > 0).select(
        "department", "day", F.col("offered").alias("calls_offered")
    )
    spans = daily.groupBy("department").agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    days = spans.select("department", F.explode(F.sequence("_first", "_last")).alias("day"))
    joined = days.join(
        daily.withColumnRenamed("department", "_dept").withColumnRenamed("day", "_day"),
        F.col("department").eqNullSafe(F.col("_dept")) & (F.col("day") == F.col("_day")),
        "left",
    )
    return joined.select(
        "department",
        F.col("day").alias("activity_date"),
        F.coalesce(F.col("calls_offered"), F.lit(0)).cast("bigint").alias("calls_offered"),
    )


def _smooth(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("activity_date")
    level = None
    levels = []
    for x in pdf["calls_offered"].astype(float):
        level = x if level is None else SMOOTHING_ALPHA * x + (1 - SMOOTHING_ALPHA) * level
        levels.append(level)
    return pdf.assign(smoothed=levels)


def smoothed_calls_forecast(act: DataFrame) -> DataFrame:
    """Exponentially smoothed daily calls per department; each level is the next day's forecast."""
    series = daily_calls_by_department(act)
    return series.groupBy("department").applyInPandas(
        _smooth, "department string, activity_date date, calls_offered bigint, smoothed double"
    )


def call_volume_forecast(act: DataFrame, horizon_days: int = FORECAST_DAYS, half_life_days: int = HALF_LIFE_DAYS) -> DataFrame:
    """Forecast daily calls offered per department for ``horizon_days`` after its last call day.

    Model per department: a straight-line trend fitted by least squares to all its
    days (deseasonalised), of which each weighs half as much as one
    ``half_life_days`` later, times a weekday factor (mean of
    that weekday over the mean of all days). Fitted from one aggregation of
    sums; forecast days are generated with ``sequence``.
    """
    return forecast_from_history(daily_calls_by_department(act), horizon_days, half_life_days)


def forecast_from_history(series: DataFrame, horizon_days: int = FORECAST_DAYS, half_life_days: int = HALF_LIFE_DAYS) -> DataFrame:
    """Weekday-aware trend forecast from a (department, activity_date, calls_offered) series."""
    by_dept = Window.partitionBy("department")
    s = series.select(
        "department",
        "activity_date",
        F.col("calls_offered").cast("double").alias("y"),
        F.dayofweek("activity_date").alias("weekday"),
        F.max("activity_date").over(by_dept).alias("_last"),
        F.avg(F.col("calls_offered").cast("double")).over(by_dept).alias("_mean"),
    )
    factors = s.groupBy("department", "weekday").agg(
        (F.avg("y") / F.first("_mean")).alias("weekday_factor")
    )
    factors = factors.withColumn(
        "weekday_factor", F.when(F.col("weekday_factor").isNull() | F.isnan("weekday_factor"), 1.0).otherwise(F.col("weekday_factor"))
    ).select(F.col("department").alias("_department"), F.col("weekday").alias("_weekday"), "weekday_factor")
    # Calls of unknown agents have no department and are forecast as one series.
    same_weekday = F.col("department").eqNullSafe(F.col("_department")) & (F.col("weekday") == F.col("_weekday"))
    recent = (
        s.join(factors, same_weekday)
        .select(
            "department",
            "_last",
            F.datediff("activity_date", "_last").cast("double").alias("t"),
            F.pow(F.lit(0.5), F.datediff("_last", "activity_date") / half_life_days).alias("w"),
            F.when(F.col("weekday_factor") > 0, F.col("y") / F.col("weekday_factor")).otherwise(F.col("y")).alias("d"),
        )
    )
    fit = recent.groupBy("department", "_last").agg(
        F.sum("w").alias("n"),
        F.sum(F.col("w") * F.col("t")).alias("st"),
        F.sum(F.col("w") * F.col("d")).alias("sd"),
        F.sum(F.col("w") * F.col("t") * F.col("d")).alias("std"),
        F.sum(F.col("w") * F.col("t") * F.col("t")).alias("stt"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("std") - F.col("st") * F.col("sd")) / denom).otherwise(0.0)
    model = fit.withColumn("slope", slope).select(
        "department", "_last", "slope", ((F.col("sd") - F.col("slope") * F.col("st")) / F.col("n")).alias("intercept")
    )
    days = model.select(
        "*", F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon_days))).alias("forecast_date")
    )
    return (
        days.withColumn("weekday", F.dayofweek("forecast_date"))
        .join(factors, same_weekday, "left")
        .select(
            "department",
            "forecast_date",
            F.date_format("forecast_date", "EEEE").alias("weekday_name"),
            (F.col("intercept") + F.col("slope") * F.datediff("forecast_date", "_last")).alias("trend_level"),
            F.coalesce(F.col("weekday_factor"), F.lit(1.0)).alias("weekday_factor"),
        )
        .withColumn(
            "forecast_calls_offered", F.greatest(F.col("trend_level") * F.col("weekday_factor"), F.lit(0.0))
        )
    )


# --------------------------------------------------------------------------- SLA breach risk


def _with_department(tickets: DataFrame, roster: DataFrame) -> DataFrame:
    depts = roster.select(F.col("employee_id").alias("agent_id"), F.upper(F.trim("department")).alias("department"))
    return tickets.join(depts, "agent_id", "left")


def breach_rates(labelled: DataFrame) -> DataFrame:
    """Smoothed breach rates learned from tickets with a known outcome.

    Hierarchy: overall -> priority -> priority and department -> priority and
    agent. Each level's rate is pulled toward its parent's by ``PRIOR_STRENGTH``
    pseudo-tickets, so a sparse agent falls back on the department's rate.
    Returns one row per (priority, department, agent_id) seen in training.
    """
    breach = F.when(F.col("is_sla_met"), 0).otherwise(1)
    base = labelled.groupBy("priority", "department", "agent_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(breach).alias("b")
    )
    overall = base.agg((F.sum("b") / F.sum("n")).alias("p_all"))
    prio = base.groupBy(F.col("priority").alias("_pp")).agg(F.sum("n").alias("n_p"), F.sum("b").alias("b_p"))
    dept = base.groupBy(F.col("priority").alias("_dp"), F.col("department").alias("_dd")).agg(
        F.sum("n").alias("n_d"), F.sum("b").alias("b_d")
    )
    m = F.lit(PRIOR_STRENGTH)
    rates = (
        attach_scalars(base, overall)
        .join(prio, F.col("priority").eqNullSafe(F.col("_pp")))
        .join(dept, F.col("priority").eqNullSafe(F.col("_dp")) & F.col("department").eqNullSafe(F.col("_dd")))
        .select("priority", "department", "agent_id", "n", "b", "n_p", "b_p", "n_d", "b_d", "p_all")
    )
    p_prio = (F.col("b_p") + m * F.col("p_all")) / (F.col("n_p") + m)
    p_dept = (F.col("b_d") + m * F.col("p_prio")) / (F.col("n_d") + m)
    p_agent = (F.col("b") + m * F.col("p_dept")) / (F.col("n") + m)
    return (
        rates.withColumn("p_prio", p_prio)
        .withColumn("p_dept", p_dept)
        .withColumn("p_agent", p_agent)
        .select("priority", "department", "agent_id", "p_all", "p_prio", "p_dept", "p_agent")
    )


def score_breach_risk(to_score: DataFrame, rates: DataFrame) -> DataFrame:
    """Breach probability of each ticket: the most specific learned rate available."""
    agent = rates.select(
        F.col("priority").alias("_ap"), F.col("department").alias("_ad"), F.col("agent_id").alias("_aa"),
        F.col("p_agent").alias("_p_agent"),
    )
    dept = rates.groupBy(F.col("priority").alias("_dp"), F.col("department").alias("_dd")).agg(
        F.first("p_dept").alias("_p_dept")
    )
    prio = rates.groupBy(F.col("priority").alias("_pp")).agg(F.first("p_prio").alias("_p_prio"))
    overall = rates.agg(F.first("p_all").alias("_p_all"))
    p, d = F.col("priority"), F.col("department")
    scored = (
        to_score.join(agent, p.eqNullSafe(F.col("_ap")) & d.eqNullSafe(F.col("_ad")) & (F.col("agent_id") == F.col("_aa")), "left")
        .join(dept, p.eqNullSafe(F.col("_dp")) & d.eqNullSafe(F.col("_dd")), "left")
        .join(prio, p.eqNullSafe(F.col("_pp")), "left")
    )
    scored = attach_scalars(scored, overall)
    return scored.select(
        *to_score.columns, F.coalesce("_p_agent", "_p_dept", "_p_prio", "_p_all").alias("breach_probability")
    )


def _has_known_outcome() -> Column:
    """Finished tickets with a valid resolution time, from which breach rates are learned."""
    return F.col("status").isin("RESOLVED", "CLOSED") & F.col("is_valid") & F.col("resolution_time_hrs").isNotNull()


def sla_breach_risk(clean_tickets: DataFrame, roster: DataFrame, as_of: date | str | None = None) -> DataFrame:
    """Score open tickets with the breach probability learned from tickets already resolved.

    Training rows: valid tickets with status resolved or closed and a resolution time
    (their SLA outcome is known), optionally only those dated before ``as_of``. Scored
    rows: tickets that are open or in progress, whatever their resolution time says.
    """
    tickets = _with_department(clean_tickets, roster)
    labelled = tickets.where(_has_known_outcome())
    if as_of is not None:
        labelled = labelled.where(F.col("ticket_date") < F.lit(as_date(as_of)))
    open_tickets = tickets.where(F.col("status").isin("OPEN", "IN PROGRESS"))
    scored = score_breach_risk(
        open_tickets.select("raw_id", "source_ticket_id", "agent_id", "ticket_date", "priority", "status", "department"),
        breach_rates(labelled),
    )
    return scored.withColumn(
        "risk_band",
        F.when(F.col("breach_probability") >= 0.5, "HIGH").when(F.col("breach_probability") >= 0.2, "MEDIUM").otherwise("LOW"),
    )


def breach_model_brier(clean_tickets: DataFrame, roster: DataFrame, split: date | str) -> DataFrame:
    """Held-out check: Brier score of the model and of the overall base rate on tickets dated from ``split``."""
    tickets = _with_department(clean_tickets, roster).where(_has_known_outcome())
    train = tickets.where(F.col("ticket_date") < F.lit(as_date(split)))
    test = tickets.where(F.col("ticket_date") >= F.lit(as_date(split)))
    rates = breach_rates(train)
    scored = score_breach_risk(test.select("agent_id", "priority", "department", "is_sla_met"), rates)
    base = rates.agg(F.first("p_all").alias("_base"))
    y = F.when(F.col("is_sla_met"), 0.0).otherwise(1.0)
    return attach_scalars(scored, base).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("breach_probability") - y) ** 2).alias("model_brier"),
        F.avg((F.col("_base") - y) ** 2).alias("base_rate_brier"),
    )
