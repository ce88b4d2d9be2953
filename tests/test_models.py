"""Queries without a SQL statement: checked against brute force, exact answers or held-out accuracy."""

from __future__ import annotations

import os
from datetime import date, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import roster_rows, ticket_rows
from deskpulse.operators import approx, cleaning, forecasting, measures
from deskpulse.plans import jobs
from deskpulse.plans.star import StarBuild
from deskpulse.sources.tables import SourceTables


@pytest.fixture(scope="module")
def mid_tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def model(spark, mid_tables):
    return StarBuild(SourceTables(spark, mid_tables), jobs.ROSTER_AS_OF)


def test_smoothing_matches_recursion(spark, model):
    got = forecasting.smoothed_calls_forecast(model.activity).toPandas()
    series = forecasting.daily_calls_by_department(model.activity).toPandas()
    for dept, part in series.groupby("department", dropna=False):
        level = None
        expected = []
        for x in part.sort_values("activity_date")["calls_offered"]:
            level = x if level is None else 0.3 * x + 0.7 * level
            expected.append(level)
        mine = got[(got.department.isna()) if pd.isna(dept) else (got.department == dept)].sort_values("activity_date")
        assert list(mine.calls_offered) == list(part.sort_values("activity_date").calls_offered)
        assert mine.smoothed.tolist() == pytest.approx(expected, rel=1e-9)
    # every day from a department's first to last call day is present, days without calls as 0
    spans = series.groupby("department", dropna=False).activity_date.agg(["min", "max", "count"])
    assert all((r["max"] - r["min"]).days + 1 == r["count"] for _, r in spans.iterrows())


def test_calls_without_a_department_are_forecast_too(spark):
    start = date(2024, 1, 1)
    days = [(name, start + timedelta(days=k), 100 + k) for name in (None, "BILLING") for k in range(28)]
    history = spark.createDataFrame(days, "department string, activity_date date, calls_offered bigint")
    found = forecasting.forecast_from_history(history, horizon_days=7).collect()
    by_department = {name: sorted((r.forecast_date, r.forecast_calls_offered) for r in found if r.department == name) for name in (None, "BILLING")}
    assert len(by_department[None]) == 7 and by_department[None] == by_department["BILLING"]


def test_volume_forecast_recovers_trend_and_weekdays(spark):
    # made-up history: 20 calls a day plus 0.5 a day of growth, doubled on Mondays
    start = date(2024, 1, 1)
    rows = []
    for i in range(84):
        d = start + timedelta(days=i)
        base = 20 + 0.5 * i
        rows.append(("A", d, int(round(base * (2.0 if d.weekday() == 0 else 1.0)))))
    history = spark.createDataFrame(rows, "department string, activity_date date, calls_offered bigint")
    out = {r.forecast_date: r for r in forecasting.forecast_from_history(history, horizon_days=14).collect()}
    assert len(out) == 14 and min(out) == start + timedelta(days=84)
    mondays = [r for d, r in out.items() if d.weekday() == 0]
    others = [r for d, r in out.items() if d.weekday() != 0]
    assert all(r.weekday_factor > 1.5 for r in mondays) and all(0.8 < r.weekday_factor < 1.0 for r in others)
    later = sorted(others, key=lambda r: r.forecast_date)
    assert later[-1].forecast_calls_offered > later[0].forecast_calls_offered  # the trend carries on


def test_breach_risk_beats_base_rate_on_held_out_days(spark, model):
    scores = forecasting.breach_model_brier(model.clean_tickets, model.roster, "2024-05-01").first()
    assert scores.n > 1000
    assert scores.model_brier <= scores.base_rate_brier
    open_scored = forecasting.sla_breach_risk(model.clean_tickets, model.roster)
    stats = open_scored.agg(F.count("*").alias("n"), F.min("breach_probability").alias("lo"),
                            F.max("breach_probability").alias("hi")).first()
    open_count = model.clean_tickets.where("status IN ('OPEN', 'IN PROGRESS')").count()
    assert stats.n == open_count and 0 <= stats.lo <= stats.hi <= 1


def test_breach_risk_goes_by_status_not_by_resolution_time(spark):
    tickets = cleaning.clean_tickets(ticket_rows(spark, [
        {"ticket_id": "TK-1", "status": "Closed", "resolution_time_hrs": "n/a"},
        {"ticket_id": "TK-2", "status": "Open", "resolution_time_hrs": "5"},
        {"ticket_id": "TK-3", "status": "Resolved", "resolution_time_hrs": "1"},
    ]))
    roster = cleaning.clean_roster(roster_rows(spark, [{"employee_id": "1"}]), "2024-07-01")
    assert [r.source_ticket_id for r in forecasting.sla_breach_risk(tickets, roster).collect()] == ["TK-2"]


def test_percentiles_within_rank_bound(spark, model):
    got = approx.approx_resolution_percentiles(model.clean_tickets).toPandas()
    rows = model.clean_tickets.where(
        F.col("is_valid") & F.col("resolution_time_hrs").isNotNull() & F.col("priority").isin(approx.KNOWN_PRIORITIES)
    ).select("priority", F.trunc("ticket_date", "month").alias("month"), "resolution_time_hrs").toPandas()
    for (prio, month), part in rows.groupby(["priority", "month"]):
        values = sorted(part.resolution_time_hrs)
        n = len(values)
        g = got[(got.priority == prio) & (got.month == month)].iloc[0]
        assert g.n == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = g[col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert v in values and lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_distinct_agents_and_heavy_hitters(spark, model):
    approx_rows = {(r.department, r.month): r.active_agents for r in approx.approx_distinct_agents(model.activity).collect()}
    exact = model.activity.groupBy("department", "month").agg(F.countDistinct("agent_id").alias("n")).collect()
    assert len(exact) == len(approx_rows)
    for r in exact:
        assert abs(approx_rows[(r.department, r.month)] - r.n) <= 0.05 * r.n

    hitters = {(r.month, r.agent_id): r.tickets for r in approx.heavy_hitter_agents(model.clean_tickets).collect()}
    counts = model.clean_tickets.groupBy(F.trunc("ticket_date", "month").alias("month"), "agent_id").count().toPandas()
    totals = counts.groupby("month")["count"].sum()
    for _, r in counts.iterrows():
        share = r["count"] / totals[r["month"]]
        if share >= 0.01:
            assert hitters[(r["month"], r["agent_id"])] == r["count"]
        if share < 0.009:
            assert (r["month"], r["agent_id"]) not in hitters


def test_report_pack_agrees_with_the_pages(spark, small_tables):
    pack = jobs.report_pack(spark, small_tables)
    company = {r.period_start: r.value for r in pack.where("page = 'executive' AND measure = 'company_score'").collect()}
    summary = {r.month: float(r.company_score) for r in jobs.executive_summary_by_month(spark, small_tables).collect()}
    assert company == summary
    board = {(r.period_start, r.agent_name): r.value for r in pack.where("page = 'leaderboard' AND measure = 'rank'").collect()}
    ranks = {(r.month, r.employee_name): float(r.agent_rank_overall) for r in jobs.measure_rank_overall(spark, small_tables).collect()}
    assert board == ranks
    weekly = measures.report_pack(StarBuild(SourceTables(spark, small_tables), jobs.ROSTER_AS_OF).activity, "week")
    starts = {r.period_start for r in weekly.select("period_start").distinct().collect()}
    assert starts and all(d.weekday() == 6 for d in starts)  # weeks start on Sunday
