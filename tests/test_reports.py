"""Edge cases of reports, measures, alerts and run-log queries, on small made-up rows."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from conftest import call_rows, roster_rows, ticket_rows, utc

from deskpulse.operators import alerts, backlog, cleaning, dimensions, measures


def test_month_over_month_skips_missing_month(spark):
    monthly = spark.createDataFrame(
        [("A", date(2024, 1, 1), 90.0), ("A", date(2024, 3, 1), 70.0), (None, date(2024, 2, 1), 50.0), (None, date(2024, 3, 1), 55.0)],
        "department string, month date, sla_compliance_pct double",
    )
    out = {(r.department, r.month): r for r in measures.sla_month_over_month(monthly).collect()}
    march = out[("A", date(2024, 3, 1))]
    assert march.sla_pct_last_month is None and march.sla_mom_change == 70.0 and march.score_trend_arrow == "▲ Improving"
    assert out[(None, date(2024, 3, 1))].sla_pct_last_month == 50.0


def test_alert_keeps_rounded_values_below_80(spark):
    # 4 of 5 met is exactly 80.0; 1,999 of 2,500 met rounds up to 80.0: neither alerts. 3 of 5 alerts.
    rows = []
    for agent, met, total in (("1", 4, 5), ("2", 1999, 2500), ("3", 3, 5)):
        rows += [{"agent_id": agent, "ticket_id": f"T{agent}-{i}", "ticket_date": "2024-03-05",
                  "resolution_time_hrs": "1.0" if i < met else "99.0"} for i in range(total)]
    tickets = cleaning.clean_tickets(ticket_rows(spark, rows))
    roster = cleaning.clean_roster(roster_rows(spark, [
        {"employee_id": a, "employee_name": f"Agent {a}"} for a in ("1", "2", "3")]), "2024-07-01")
    out = alerts.sla_breach_alert(tickets, roster, "2024-03-05").collect()
    assert [(r.agent_name, r.sla_compliance_pct) for r in out] == [("Agent 3", Decimal("60.0"))]
    digest = alerts.sla_alert_digest(alerts.sla_breach_alert(tickets, roster, "2024-03-05"), "2024-03-06").collect()
    assert digest[0].alert_count == 1 and digest[0].agent_names == ["Agent 3"] and "Agent 3" in digest[0].message
    empty = alerts.sla_alert_digest(alerts.sla_breach_alert(tickets, roster, "2024-03-04"), "2024-03-05")
    assert empty.count() == 0


def test_handle_time_means(spark):
    calls = spark.createDataFrame(
        [(1, date(2024, 1, 2), 10, 9, 1, 210, 5, None, Decimal("0.1"), Decimal("0.9"), True),
         (1, date(2024, 1, 3), 10, 9, 1, 211, 5, Decimal("4.00"), Decimal("0.1"), Decimal("0.9"), True)],
        "agent_id int, call_date date, calls_offered int, calls_handled int, calls_abandoned int, avg_handle_time_sec int, "
        "avg_hold_time_sec int, csat_score decimal(4,2), abandonment_rate decimal(5,4), handle_rate decimal(5,4), is_valid boolean",
    )
    tickets = cleaning.clean_tickets(ticket_rows(spark, []))
    roster = cleaning.clean_roster(roster_rows(spark, []), "2024-07-01")
    act = measures.activity(calls, tickets, roster)
    r = measures.call_measures(act, ["agent_id", "month"]).first()
    assert r.avg_handle_time_sec == 210.5 and r.aht_status == "GOOD" and r.avg_agent_score == 70.0


def test_backlog_shows_each_day_as_known_then(spark):
    versions = cleaning.ticket_versions(ticket_rows(spark, [
        # opened on the 4th with 8 hours to solve it, overdue from the 5th, re-sent as resolved on the 8th
        {"ticket_id": "A", "status": "Open", "sla_target_hrs": "8", "loaded_at": utc(2024, 1, 5, 6)},
        {"ticket_id": "A", "status": "Resolved", "loaded_at": utc(2024, 1, 8, 6)},
        # two rows without an id are two tickets; neither has a target, so neither is ever overdue
        {"ticket_id": None, "status": "In Progress", "sla_target_hrs": None, "loaded_at": utc(2024, 1, 7, 6)},
        {"ticket_id": None, "status": " open ", "sla_target_hrs": None, "loaded_at": utc(2024, 1, 7, 6)},
        # open and closed within a day: never in the backlog
        {"ticket_id": "B", "status": "Open", "loaded_at": utc(2024, 1, 6, 6)},
        {"ticket_id": "B", "status": "Closed", "loaded_at": utc(2024, 1, 6, 9)},
    ]))
    rows = {r.backlog_date.day: (r.open_tickets, r.overdue_tickets) for r in backlog.open_backlog_by_day(versions).collect()}
    assert rows == {5: (1, 1), 6: (1, 1), 7: (3, 1), 8: (2, 0)}


def test_transfer_leaves_earlier_days_with_the_old_department(spark):
    roster = cleaning.type_roster_rows(roster_rows(spark, [
        {"employee_id": "1", "department": "Billing", "modified_date": utc(2024, 1, 10, 9)},
        {"employee_id": "1", "department": "Sales", "modified_date": utc(2024, 2, 10, 9)},
    ]), "2024-07-01")
    calls = cleaning.clean_calls(call_rows(spark, [
        {"agent_id": agent, "call_date": day, "calls_offered": "10"}
        for agent, day in [("1", "2024-01-02"), ("1", "2024-02-09"), ("1", "2024-02-10"), ("2", "2024-02-10")]
    ]))
    tickets = cleaning.clean_tickets(ticket_rows(spark, []))
    worked = measures.results_as_worked(calls, tickets, dimensions.department_periods(roster))
    assert {(r.department, r.month.month, r.calls_offered) for r in worked.collect()} == {
        ("BILLING", 1, 10), ("BILLING", 2, 10), ("SALES", 2, 10), (None, 2, 10)}
