"""Alert datasets: SLA breach alert and its digest, abandonment and weighted handle-time alerts.

Alerts produce rows; delivering them (mail, chat) is outside the library. The
digest is written to an outbox table instead. Every alert aggregates first
(per agent, or per agent-day) and only then joins the roster, so the skewed
ticket feed is reduced map-side before any join.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ABANDONMENT_ALERT_PCT, SLA_ALERT_PCT
from ..functions.calendar import month_start
from ..functions.labels import AHT_ALERT_SEC
from ..functions.numeric import ratio, round_to
from ..functions.parsing import as_date
from .dimensions import department_key


def _ticket_counts(tickets: DataFrame, keys: list[str]) -> DataFrame:
    return tickets.groupBy(*keys).agg(
        F.count("source_ticket_id").alias("_with_id"),
        F.count_if(F.col("is_sla_met")).alias("_met"),
        F.count_if(~F.col("is_sla_met")).alias("_breached"),
    )


def _sla_alert_rows(per_agent: DataFrame, roster: DataFrame, keys: list[str]) -> DataFrame:
    """Merge agent counts by (name, department) as text, compute SLA % to 1 place, keep < 80."""
    names = roster.select(F.col("employee_id").alias("agent_id"), F.col("employee_name").alias("agent_name"), "department")
    grouped = per_agent.join(names, "agent_id").groupBy(*keys, "agent_name", "department").agg(
        F.sum("_with_id").alias("total_tickets"),
        F.sum("_breached").alias("breached_tickets"),
        F.sum("_met").alias("_met"),
    )
    pct = round_to(ratio(F.col("_met") * 100, F.col("total_tickets")), 1, 4)
    return (
        grouped.where(F.col("total_tickets") > 0)
        .withColumn("sla_compliance_pct", pct)
        .where(F.col("sla_compliance_pct") < SLA_ALERT_PCT)
        .select(*keys, "agent_name", "department", "total_tickets", "breached_tickets", "sla_compliance_pct")
    )


def sla_breach_alert(clean_tickets: DataFrame, roster: DataFrame, score_date: date | str) -> DataFrame:
    """Agents (by name and department) whose SLA compliance on ``score_date``, rounded to 1 place, is under 80%.

    Valid and invalid tickets count; tickets without an id count as met or
    breached but not in the total. Worst first.
    """
    day = clean_tickets.where(F.col("ticket_date") == F.lit(as_date(score_date)))
    return _sla_alert_rows(_ticket_counts(day, ["agent_id"]), roster, []).orderBy("sla_compliance_pct")


def sla_breach_alerts_by_day(clean_tickets: DataFrame, roster: DataFrame) -> DataFrame:
    """The SLA breach alert of every ticket date at once, with ``ticket_date`` as a column."""
    return _sla_alert_rows(_ticket_counts(clean_tickets, ["agent_id", "ticket_date"]), roster, ["ticket_date"])


def sla_alert_digest(alert: DataFrame, run_date: date | str) -> DataFrame:
    """One dated outbox message listing every alert row, or no row when the alert is empty."""
    block = F.format_string(
        "%s (%s): %d tickets, %d breached, SLA %s%%",
        F.col("agent_name"),
        F.coalesce(F.col("department"), F.lit("no department")),
        F.col("total_tickets"),
        F.col("breached_tickets"),
        F.col("sla_compliance_pct").cast("string"),
    )
    rows = alert.select(
        F.col("agent_name"),
        F.struct(F.col("sla_compliance_pct"), F.col("agent_name"), block.alias("text")).alias("_entry"),
    )
    day = as_date(run_date)
    header = f"SLA breach alert for {(day - timedelta(days=1)).isoformat()}"
    digest = rows.agg(
        F.count(F.lit(1)).alias("alert_count"),
        F.sort_array(F.collect_list("agent_name")).alias("agent_names"),
        F.array_join(F.transform(F.sort_array(F.collect_list("_entry")), lambda e: e["text"]), "\n").alias("_body"),
    )
    return digest.where(F.col("alert_count") > 0).select(
        F.lit(day).alias("run_date"),
        "alert_count",
        "agent_names",
        F.concat_ws("\n", F.lit(header), F.col("_body")).alias("message"),
    )


def _department_month(clean_calls: DataFrame, roster: DataFrame) -> DataFrame:
    """Valid calls per agent-month, then department (trimmed, upper case; NULL when unknown) and month."""
    per_agent = (
        clean_calls.where(F.col("is_valid"))
        .groupBy("agent_id", month_start(F.col("call_date")).alias("month"))
        .agg(
            F.sum(F.col("calls_offered").cast("bigint")).alias("calls_offered"),
            F.sum(F.col("calls_abandoned").cast("bigint")).alias("calls_abandoned"),
            F.sum(F.col("calls_handled").cast("bigint")).alias("calls_handled"),
            F.sum(F.col("avg_handle_time_sec").cast("bigint") * F.col("calls_handled").cast("bigint")).alias("_aht_x_handled"),
        )
    )
    depts = roster.select(F.col("employee_id").alias("agent_id"), department_key("department").alias("department"))
    return per_agent.join(depts, "agent_id", "left").groupBy("department", "month").agg(
        F.sum("calls_offered").alias("calls_offered"),
        F.sum("calls_abandoned").alias("calls_abandoned"),
        F.sum("calls_handled").alias("calls_handled"),
        F.sum("_aht_x_handled").alias("_aht_x_handled"),
    )


def abandonment_alert(clean_calls: DataFrame, roster: DataFrame) -> DataFrame:
    """Departments and months whose abandoned / offered exceeds 10% (valid calls only)."""
    pct = round_to(ratio(F.col("calls_abandoned") * 100, F.col("calls_offered")), 2, 7)
    return (
        _department_month(clean_calls, roster)
        .where(F.col("calls_offered") > 0)
        .select("department", "month", "calls_offered", "calls_abandoned", pct.alias("abandonment_pct"))
        .where(F.col("abandonment_pct") > ABANDONMENT_ALERT_PCT)
    )


def weighted_aht_alert(clean_calls: DataFrame, roster: DataFrame) -> DataFrame:
    """Departments and months whose handle time weighted by calls handled exceeds 360 s."""
    weighted = round_to(ratio(F.col("_aht_x_handled"), F.col("calls_handled")), 2, 12)
    return (
        _department_month(clean_calls, roster)
        .select("department", "month", "calls_handled", weighted.alias("weighted_aht_sec"))
        .where(F.col("weighted_aht_sec") > AHT_ALERT_SEC)
    )
