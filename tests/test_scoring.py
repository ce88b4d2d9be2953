"""Daily scores, bands and ranks, and the score measure, on a hand-worked example day.

The example: ten agents on 2024-01-04, each with one resolved ticket; six met
their SLA and four did not. Expected values are worked out by hand from the
scoring formulas (components rounded half up to 2 places, then weighted).
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from conftest import call_rows, roster_rows, ticket_rows
from pyspark.sql import functions as F

from deskpulse.operators import measures, scoring
from deskpulse.plans import jobs
from deskpulse.sources.schemas import TABLES

# agent: (handled, offered, handle time, call CSAT, ticket met, ticket CSAT)
DAY = {
    104: (57, 58, 182, "4.8", True, "4.8"),
    110: (46, 47, 192, "4.7", True, "4.7"),
    102: (48, 50, 200, "4.6", True, "4.6"),
    107: (47, 49, 205, "4.5", True, "4.5"),
    101: (42, 44, 215, "4.4", True, "4.6"),
    106: (41, 43, 228, "4.1", True, "4.1"),
    108: (36, 38, 245, "4.0", False, "4.0"),
    103: (33, 37, 275, "3.7", False, "3.7"),
    105: (34, 40, 330, "3.1", False, "3.1"),
    109: (28, 34, 370, "2.9", False, "2.9"),
}
# agent: (handle, CSAT, SLA, efficiency, score, band, rank)
EXPECTED = {
    104: ("98.28", "96.00", "100.00", "100.00", "85.07", "HIGH", 1),
    110: ("97.87", "94.00", "100.00", "100.00", "84.47", "HIGH", 2),
    102: ("96.00", "92.00", "100.00", "100.00", "83.50", "HIGH", 3),
    107: ("95.92", "90.00", "100.00", "100.00", "82.98", "HIGH", 4),
    101: ("95.45", "88.00", "100.00", "100.00", "82.36", "HIGH", 5),
    106: ("95.35", "82.00", "100.00", "100.00", "80.84", "HIGH", 6),
    108: ("94.74", "80.00", "0.00", "97.96", "59.88", "NEEDS WORK", 7),
    103: ("89.19", "74.00", "0.00", "87.27", "55.39", "NEEDS WORK", 8),
    105: ("85.00", "62.00", "0.00", "72.73", "49.16", "NEEDS WORK", 9),
    109: ("82.35", "58.00", "0.00", "64.86", "46.32", "NEEDS WORK", 10),
}


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("example")
    calls = [
        {"agent_id": str(a), "calls_handled": str(h), "calls_offered": str(o), "calls_abandoned": str(o - h),
         "avg_handle_time_sec": str(t), "csat_score": c}
        for a, (h, o, t, c, _, _) in DAY.items()
    ]
    # Agent 101 also works 2024-01-05 without tickets.
    calls.append({"agent_id": "101", "call_date": "2024-01-05", "calls_handled": "44", "calls_offered": "46",
                  "calls_abandoned": "2", "avg_handle_time_sec": "208", "csat_score": "4.5"})
    tickets = [
        {"agent_id": str(a), "ticket_id": f"T{a}", "priority": "High", "sla_target_hrs": "8",
         "resolution_time_hrs": "5.0" if met else "9.5", "csat_rating": r}
        for a, (_, _, _, _, met, r) in DAY.items()
    ]
    roster = [{"employee_id": str(a), "employee_name": f"Agent {a}"} for a in list(DAY)]
    call_rows(spark, calls).write.parquet(str(root / "call_feed.parquet"))
    ticket_rows(spark, tickets).write.parquet(str(root / "ticket_feed.parquet"))
    roster_rows(spark, roster).write.parquet(str(root / "roster_extract.parquet"))
    spark.createDataFrame([], TABLES["dim_agent"].schema).write.parquet(str(root / "agent_dim.parquet"))
    spark.createDataFrame(
        [(1, "Billing", "Customer Service", None, Decimal("90.00"), None)], TABLES["dim_department"].schema
    ).write.parquet(str(root / "department_dim.parquet"))
    return str(root)


def test_worked_example_day(spark, example_dir):
    kpi = jobs.score_agents_daily(spark, example_dir).where(F.col("date_sk") == 20240104)
    agents = jobs.upsert_agent_dim(spark, example_dir).select("agent_sk", "agent_id")
    got = {r.agent_id: r for r in kpi.join(agents, "agent_sk").collect()}
    assert set(got) == set(EXPECTED)
    for agent, (handle, csat, sla, eff, score, band, rank) in EXPECTED.items():
        r = got[agent]
        assert (r.call_handle_score, r.csat_score_norm, r.sla_compliance_score, r.efficiency_score) == (
            Decimal(handle), Decimal(csat), Decimal(sla), Decimal(eff)), agent
        assert r.ticket_volume_score == Decimal("10.00")
        assert (r.agent_performance_score, r.performance_band, r.rank_overall, r.rank_in_department) == (
            Decimal(score), band, rank, rank), agent


def test_day_without_tickets_scores_fifty(spark, example_dir):
    kpi = jobs.score_agents_daily(spark, example_dir).where(F.col("date_sk") == 20240105).collect()
    assert len(kpi) == 1
    r = kpi[0]
    assert (r.sla_compliance_score, r.ticket_volume_score, r.agent_performance_score) == (
        Decimal("50.00"), Decimal("50.00"), Decimal("78.91"))


def test_measure_score_differs_from_daily_score(spark, example_dir):
    from deskpulse.plans.star import StarBuild
    from deskpulse.sources.tables import SourceTables

    act = StarBuild(SourceTables(spark, example_dir), jobs.ROSTER_AS_OF).activity
    rows = {(r.agent_id, str(r.day)): r for r in measures.agent_scores(act, ["agent_id", "day"]).collect()}
    assert rows[(101, "2024-01-04")].agent_performance_score == Decimal("83.36")  # ticket CSAT 4.6, not call CSAT
    assert rows[(101, "2024-01-05")].agent_performance_score == Decimal("38.91")  # no tickets: 0, not 50


def test_band_boundaries_and_ranks(spark):
    scores = spark.createDataFrame(
        [(i, 20240104, 1, Decimal(s)) for i, s in enumerate(["90.00", "89.99", "75.00", "60.00", "45.00", "44.99"])],
        "agent_sk bigint, date_sk int, dept_sk bigint, agent_performance_score decimal(5,2)",
    ).withColumn("performance_band", __import__("deskpulse.functions.labels", fromlist=["x"]).performance_band(
        F.col("agent_performance_score")))
    assert [r.performance_band for r in scores.orderBy("agent_sk").collect()] == [
        "STAR", "HIGH", "HIGH", "GOOD", "NEEDS WORK", "AT RISK"]

    tied = spark.createDataFrame(
        [(1, 20240104, 1, Decimal("90")), (2, 20240104, 1, Decimal("90")), (3, 20240104, 2, Decimal("80"))],
        "agent_sk bigint, date_sk int, dept_sk bigint, agent_performance_score decimal(5,2)",
    )
    ranked = {r.agent_sk: r for r in scoring.rank_agents(tied).collect()}
    assert [ranked[i].rank_overall for i in (1, 2, 3)] == [1, 1, 3]
    assert ranked[3].rank_in_department == 1
    dense = {r.agent_sk: r.d for r in measures.dense_rank_by_score(tied, ["date_sk"], "agent_performance_score", "d").collect()}
    assert [dense[i] for i in (1, 2, 3)] == [1, 1, 2]


def test_handle_time_zero_and_missing_csat(spark):
    fact = spark.createDataFrame(
        [(1, 20240104, 1, 0, None, Decimal("0.5000"))],
        "agent_sk bigint, date_sk int, dept_sk bigint, avg_handle_time_sec int, csat_score decimal(4,2), handle_rate decimal(5,4)",
    )
    r = scoring.call_scores(fact).first()
    assert (r.efficiency_score, r.csat_score_norm, r.call_handle_score) == (Decimal("100.00"), Decimal("60.00"), Decimal("50.00"))


def test_sla_score_is_mean_of_priority_rates(spark):
    # One Critical ticket met; three Low tickets breached: 50 in the daily score, 25 pooled.
    fact = spark.createDataFrame(
        [(1, 20240104, 1, 1, 1, 1, 0, Decimal("1.0000")), (1, 20240104, 1, 4, 3, 3, 3, Decimal("0.0000"))],
        "agent_sk bigint, date_sk int, dept_sk bigint, priority_sk int, tickets_assigned int, tickets_resolved int, "
        "tickets_breached int, sla_compliance_rate decimal(5,4)",
    )
    r = scoring.ticket_scores(fact).first()
    assert (r.sla_compliance_score, r.ticket_volume_score) == (Decimal("50.00"), Decimal("40.00"))
