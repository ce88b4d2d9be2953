"""Daily agent scoring: component scores, composite, band and ranks (the KPI fact).

Scores are stored facts of an agent-day, so they are computed from the call
and ticket facts, each component rounded half up to 2 places, and the
composite is the weighted sum of the rounded components. Ranks are per date
(and per date and department), so a rank window holds one day's agents and
the work spreads across dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_WEIGHTS, ScoreWeights
from ..functions.labels import performance_band
from ..functions.numeric import dec, ratio, round_to, truncated_mean

KPI_COLUMNS = [
    "agent_sk", "date_sk", "dept_sk", "call_handle_score", "csat_score_norm", "sla_compliance_score",
    "ticket_volume_score", "efficiency_score", "agent_performance_score", "performance_band",
    "rank_in_department", "rank_overall",
]


def call_scores(call_fact: DataFrame, weights: ScoreWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """Handle, CSAT and efficiency scores of each call-fact row.

    Handle = min(handle rate x 100, 100). CSAT = (call CSAT, or 3.0) / 5 x 100,
    not capped. Efficiency = min(target / handle time x 100, 100), and 100 for a
    handle time of 0.
    """
    aht = F.col("avg_handle_time_sec")
    efficiency = F.when(aht == 0, dec(100)).otherwise(
        F.least(ratio(F.lit(weights.handle_time_target_sec * 100), aht), dec(100))
    )
    csat = F.coalesce(F.col("csat_score"), dec(weights.missing_csat))
    return call_fact.select(
        "agent_sk",
        "date_sk",
        "dept_sk",
        round_to(F.least(F.col("handle_rate") * 100, dec(100)), 2, 5).alias("call_handle_score"),
        round_to(csat * 20, 2, 5).alias("csat_score_norm"),
        round_to(efficiency, 2, 5).alias("efficiency_score"),
    )


def ticket_scores(ticket_fact: DataFrame, weights: ScoreWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """SLA and volume scores per agent-day of the ticket fact.

    SLA = unweighted mean of the per-priority compliance rates x 100.
    Volume = min(resolved / target x 100, 100).
    """
    per_day = ticket_fact.groupBy("agent_sk", "date_sk").agg(
        F.sum(F.col("sla_compliance_rate") * 100).alias("_sla_sum"),
        F.count("sla_compliance_rate").alias("_sla_n"),
        F.sum("tickets_resolved").alias("_resolved"),
    )
    volume = F.least(ratio(F.col("_resolved") * 100, F.lit(weights.resolved_target)), dec(100))
    return per_day.select(
        "agent_sk",
        "date_sk",
        round_to(truncated_mean(F.col("_sla_sum"), F.col("_sla_n")), 2, 5).alias("sla_compliance_score"),
        round_to(volume, 2, 5).alias("ticket_volume_score"),
    )


def composite_scores(calls: DataFrame, tickets: DataFrame, weights: ScoreWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """Weighted composite of the rounded components, per call-scored agent-day.

    Agent-days without tickets take the no-ticket score for SLA and volume;
    agent-days without calls get no row.
    """
    no_ticket = dec(weights.no_ticket_score)
    joined = calls.join(tickets, ["agent_sk", "date_sk"], "left").select(
        "agent_sk",
        "date_sk",
        "dept_sk",
        "call_handle_score",
        "csat_score_norm",
        F.coalesce("sla_compliance_score", no_ticket).cast("decimal(5,2)").alias("sla_compliance_score"),
        F.coalesce("ticket_volume_score", no_ticket).cast("decimal(5,2)").alias("ticket_volume_score"),
        "efficiency_score",
    )
    score = (
        dec(weights.handle) * F.col("call_handle_score")
        + dec(weights.csat) * F.col("csat_score_norm")
        + dec(weights.sla) * F.col("sla_compliance_score")
        + dec(weights.volume) * F.col("ticket_volume_score")
        + dec(weights.efficiency) * F.col("efficiency_score")
    )
    return joined.withColumn("agent_performance_score", round_to(score, 2, 5)).withColumn(
        "performance_band", performance_band(F.col("agent_performance_score"))
    )


def rank_agents(scores: DataFrame) -> DataFrame:
    """Rank with gaps, best first, within each date and within each date and department."""
    best_first = F.col("agent_performance_score").desc()
    overall = Window.partitionBy("date_sk").orderBy(best_first)
    in_dept = Window.partitionBy("date_sk", "dept_sk").orderBy(best_first)
    return scores.withColumn("rank_in_department", F.rank().over(in_dept).cast("int")).withColumn(
        "rank_overall", F.rank().over(overall).cast("int")
    )


def score_agents_daily(call_fact: DataFrame, ticket_fact: DataFrame, weights: ScoreWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """The KPI fact: components, composite score, band and both ranks of every scored agent-day."""
    scored = composite_scores(call_scores(call_fact, weights), ticket_scores(ticket_fact, weights), weights)
    return rank_agents(scored).select(*KPI_COLUMNS)


def low_score_streaks(kpi: DataFrame, min_days: int = 3) -> DataFrame:
    """Runs of consecutive calendar days an agent was banded AT RISK or NEEDS WORK.

    Gaps-and-islands: among an agent's low-banded days, consecutive dates share
    ``date - row_number``. A window holds one agent's days only.
    """
    low = kpi.where(F.col("performance_band").isin("AT RISK", "NEEDS WORK")).select(
        "agent_sk",
        F.to_date(F.col("date_sk").cast("string"), "yyyyMMdd").alias("day"),
        "agent_performance_score",
    )
    order = Window.partitionBy("agent_sk").orderBy("day")
    islands = low.withColumn("_island", F.date_sub(F.col("day"), F.row_number().over(order)))
    return (
        islands.groupBy("agent_sk", "_island")
        .agg(
            F.min("day").alias("streak_start"),
            F.max("day").alias("streak_end"),
            F.count(F.lit(1)).cast("int").alias("days"),
            F.min("agent_performance_score").alias("worst_score"),
        )
        .where(F.col("days") >= min_days)
        .select("agent_sk", "streak_start", "streak_end", "days", F.col("worst_score").cast("decimal(5,2)"))
    )

