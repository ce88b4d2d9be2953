"""Gold fact loads: the call fact (agent-day) and the ticket fact (agent-day-priority).

Only valid clean rows enter a fact. Each row is keyed through the current
agent row, the date dimension and the employee's department; a row failing
any match is dropped. The agent lookup (agent id -> agent key and department
key) is resolved once at roster grain, so the large side is joined to one
small table instead of three.

The ticket fact pre-aggregates clean tickets to (agent, date, priority) before
the lookup joins: partial aggregation collapses a hot agent's rows map-side,
so the skewed escalation desk never reaches a join as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import ratio, round_to, truncated_mean
from .dimensions import department_key

CALL_FACT_COLUMNS = [
    "agent_sk", "date_sk", "dept_sk", "calls_offered", "calls_handled", "calls_abandoned",
    "avg_handle_time_sec", "avg_hold_time_sec", "csat_score", "abandonment_rate", "handle_rate",
]
TICKET_FACT_COLUMNS = [
    "agent_sk", "date_sk", "dept_sk", "priority_sk", "tickets_assigned", "tickets_resolved",
    "tickets_breached", "avg_resolution_hrs", "avg_sla_target_hrs", "avg_csat_rating", "sla_compliance_rate",
]


def agent_keys(agent_dim: DataFrame, roster: DataFrame, department_dim: DataFrame) -> DataFrame:
    """Agent id -> (agent_sk, dept_sk) through the current agent row and the employee's department.

    Roster-sized. The department dimension has one row per department, a
    business-bounded count, so it is broadcast.
    """
    current = agent_dim.where(F.col("is_current")).select("agent_id", "agent_sk")
    depts = department_dim.select(department_key("department_name").alias("_dkey"), "dept_sk")
    employee_dept = roster.select(
        F.col("employee_id").alias("agent_id"), department_key("department").alias("_dkey")
    ).join(F.broadcast(depts), "_dkey")
    return current.join(employee_dept.select("agent_id", "dept_sk"), "agent_id")


def date_keys(date_dim: DataFrame, column: str) -> DataFrame:
    """Date -> date_sk; one row per calendar day, broadcast-sized."""
    return F.broadcast(date_dim.select(F.col("full_date").alias(column), "date_sk"))


def load_call_fact(clean_calls: DataFrame, keys: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Call fact rows for every valid clean call that matches an agent, a date and a department."""
    valid = clean_calls.where(F.col("is_valid"))
    return (
        valid.join(keys, "agent_id")
        .join(date_keys(date_dim, "call_date"), "call_date")
        .select(*CALL_FACT_COLUMNS)
    )


def load_ticket_fact(
    clean_tickets: DataFrame, keys: DataFrame, date_dim: DataFrame, priority_dim: DataFrame
) -> DataFrame:
    """Ticket fact: valid tickets rolled up per agent, date, department and priority.

    Means ignore NULLs and are truncated at 6 decimals before rounding; the
    rating mean is rounded to 2 places and then to 1 (4.445 -> 4.45 -> 4.5).
    """
    priorities = F.broadcast(
        priority_dim.select(F.upper(F.col("priority_name")).alias("priority"), "priority_sk")
    )
    daily = (
        clean_tickets.where(F.col("is_valid"))
        .join(priorities, "priority")
        .groupBy("agent_id", "ticket_date", "priority_sk")
        .agg(
            F.count(F.lit(1)).alias("assigned"),
            F.count_if(F.col("status") == "RESOLVED").alias("resolved"),
            F.count_if(~F.col("is_sla_met")).alias("breached"),
            F.count_if(F.col("is_sla_met")).alias("met"),
            F.sum("resolution_time_hrs").alias("sum_hrs"),
            F.count("resolution_time_hrs").alias("n_hrs"),
            F.sum("sla_target_hrs").alias("sum_target"),
            F.count("sla_target_hrs").alias("n_target"),
            F.sum("csat_rating").alias("sum_rating"),
            F.count("csat_rating").alias("n_rating"),
        )
    )
    return (
        daily.join(keys, "agent_id")
        .join(date_keys(date_dim, "ticket_date"), "ticket_date")
        .select(
            "agent_sk",
            "date_sk",
            "dept_sk",
            "priority_sk",
            F.col("assigned").cast("int").alias("tickets_assigned"),
            F.col("resolved").cast("int").alias("tickets_resolved"),
            F.col("breached").cast("int").alias("tickets_breached"),
            round_to(truncated_mean(F.col("sum_hrs"), F.col("n_hrs")), 2, 6).alias("avg_resolution_hrs"),
            round_to(truncated_mean(F.col("sum_target"), F.col("n_target")), 2, 6).alias("avg_sla_target_hrs"),
            round_to(
                F.round(truncated_mean(F.col("sum_rating"), F.col("n_rating")), 2), 1, 3
            ).alias("avg_csat_rating"),
            round_to(ratio(F.col("met"), F.col("assigned")), 4, 5).alias("sla_compliance_rate"),
        )
    )
