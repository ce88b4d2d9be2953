"""The morning delivery, catching up after an outage, and scores changed after their publication."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

import pytest
from conftest import call_rows, roster_rows, ticket_rows, utc

from deskpulse.operators import restatements
from deskpulse.plans import catch_up, delivery, loads
from deskpulse.sources.schemas import conform
from deskpulse.sources.warehouse import Warehouse

AGENTS = [{"employee_id": "101"}, {"employee_id": "102", "employee_name": "Agent Two"}]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "wh"))


def log_runs(warehouse, runs):
    """Log transform runs made up for the test: (day, status)."""
    rows = warehouse.spark.createDataFrame(
        [(i + 1, "transform_daily", day, status, 7, utc(day.year, day.month, day.day, 7, 5)) for i, (day, status) in enumerate(runs)],
        "audit_id bigint, pipeline_name string, run_date date, status string, records_loaded bigint, logged_at timestamp",
    )
    warehouse.append(conform(rows, "run_log"), "control", "run_log")


def messages(warehouse):
    return sorted((r["run_date"], r["report"], r["records_loaded"]) for r in delivery.read_messages(warehouse).collect())


@pytest.mark.parametrize("run_date, due", [
    (date(2024, 4, 1), {"daily": (date(2024, 3, 31), date(2024, 3, 31)), "weekly": (date(2024, 3, 24), date(2024, 3, 30)),
                        "monthly": (date(2024, 3, 1), date(2024, 3, 31))}),
    (date(2024, 3, 6), {"daily": (date(2024, 3, 5), date(2024, 3, 5))}),
    (date(2024, 3, 9), {}),
    (date(2024, 9, 1), {"monthly": (date(2024, 8, 1), date(2024, 8, 31))}),
    # The week over New Year ends on 31 December, and the next one begins on 1 January.
    (date(2025, 1, 6), {"daily": (date(2025, 1, 5), date(2025, 1, 5)), "weekly": (date(2025, 1, 1), date(2025, 1, 4))}),
])
def test_due_reports(run_date, due):
    assert delivery.due_reports(run_date) == due


def test_delivery_queues_one_message_per_report_and_ignores_late_rows(spark, warehouse):
    landed = {
        "call_feed": call_rows(spark, [
            {"call_date": "2024-03-31", "calls_offered": "50", "loaded_at": utc(2024, 4, 1, 6)},
            {"call_date": "2024-03-31", "calls_offered": "90", "loaded_at": utc(2024, 4, 1, 8)},
        ]),
        "ticket_feed": ticket_rows(spark, [
            {"ticket_date": "2024-03-31", "resolution_time_hrs": "20", "loaded_at": utc(2024, 4, 1, 6)},
        ]),
        "roster_extract": roster_rows(spark, AGENTS),
    }
    log_runs(warehouse, [(date(2024, 4, 1), "SUCCESS")])
    for _ in range(2):
        figures = delivery.deliver_due_reports(warehouse, "2024-04-01", landed).collect()
        # The last full week ended on Saturday, before the only activity.
        assert sorted((r["pack"], r["level"], r["calls_offered"], r["sla_breaches"]) for r in figures) == [
            (pack, level, 50, 1) for pack in ("daily", "monthly") for level in ("agent", "company", "department")
        ]
        assert messages(warehouse) == [(date(2024, 4, 1), report, 7) for report in ("daily", "monthly", "weekly")]
        alerts = warehouse.read("control", "outbox").collect()
        assert [(a["run_date"], a["agent_names"]) for a in alerts] == [(date(2024, 4, 1), ["Agent One"])]
    runs = warehouse.read("control", "run_log").where("pipeline_name = 'deliver_reports'").collect()
    assert [(r["status"], r["records_loaded"]) for r in runs] == [("SUCCESS", 6)] * 2


def test_no_report_without_a_successful_transform(spark, warehouse):
    log_runs(warehouse, [(date(2024, 4, 1), "FAILED")])
    for _ in range(2):
        assert delivery.deliver_due_reports(warehouse, "2024-04-01", {}).count() == 0
        assert messages(warehouse) == [(date(2024, 4, 1), delivery.FAILURE_NOTICE, None)]


def test_failed_delivery_is_logged_and_queues_nothing(spark, warehouse):
    log_runs(warehouse, [(date(2024, 4, 1), "SUCCESS")])
    with pytest.raises(KeyError):
        delivery.deliver_due_reports(warehouse, "2024-04-01", {"call_feed": call_rows(spark, [{}])})
    assert not warehouse.exists("control", "report_outbox")
    last = warehouse.read("control", "run_log").where("pipeline_name = 'deliver_reports'").first()
    assert last["status"] == "FAILED" and "ticket_feed" in last["error_message"]


def test_catch_up_resumes_after_a_stop(spark, warehouse, monkeypatch):
    days = [date(2024, 3, d) for d in (4, 5, 6, 7)]
    landed = {
        # Each load brings the day before; that of the 6th also brings 1 March, late.
        "call_feed": call_rows(spark, [
            {"call_date": f"2024-03-0{d.day - 1}", "loaded_at": utc(2024, 3, d.day, 6)} for d in days
        ] + [{"call_date": "2024-03-01", "loaded_at": utc(2024, 3, 6, 6)}]),
        "ticket_feed": ticket_rows(spark, []),
        "roster_extract": roster_rows(spark, AGENTS),
    }
    loads.init_warehouse(warehouse)
    log_runs(warehouse, list(zip(days, ["SUCCESS", "FAILED", "FAILED", "SUCCESS"])))
    assert catch_up.missed_days(warehouse) == days[1:3]

    score, scored = loads.score_dates, []

    def stop_at_second_step(wh, dates):
        if scored:
            raise RuntimeError("executor lost")
        scored.extend(dates)
        return score(wh, dates)

    monkeypatch.setattr(loads, "score_dates", stop_at_second_step)
    with pytest.raises(RuntimeError):
        catch_up.catch_up_missed_refreshes(warehouse, "2024-03-08", landed, days_per_step=1)
    assert scored == [date(2024, 3, 4)] and catch_up.missed_days(warehouse) == days[2:3]

    monkeypatch.setattr(loads, "score_dates", score)
    rest = catch_up.catch_up_missed_refreshes(warehouse, "2024-03-08", landed, days_per_step=1)
    assert sorted(r["date_sk"] for r in rest.collect()) == [20240301, 20240305]
    assert catch_up.missed_days(warehouse) == []
    assert catch_up.catch_up_missed_refreshes(warehouse, "2024-03-08", landed).count() == 0
    stored_dates = {r["date_sk"] for r in loads.read_fact(warehouse, "fact_agent_kpi").collect()}
    assert stored_dates == {20240301, 20240304, 20240305}


def test_versions_know_whether_they_were_published(spark):
    tickets = restatements.ticket_states(ticket_rows(spark, [
        # Published on the 4th, then moved to the 5th in time for that day's scores.
        {"ticket_id": "A", "ticket_date": "2024-01-04", "loaded_at": utc(2024, 1, 5, 6)},
        {"ticket_id": "A", "ticket_date": "2024-01-05", "loaded_at": utc(2024, 1, 6, 6)},
        # Replaced before the scores went out.
        {"ticket_id": "B", "ticket_date": "2024-01-04", "loaded_at": utc(2024, 1, 5, 5)},
        {"ticket_id": "B", "ticket_date": "2024-01-04", "loaded_at": utc(2024, 1, 5, 6)},
        # Late: exactly at the hour of publication.
        {"ticket_id": None, "ticket_date": "2024-01-04", "loaded_at": utc(2024, 1, 5, 7)},
        {"ticket_id": None, "ticket_date": "2024-01-04", "loaded_at": utc(2024, 1, 5, 6)},
    ]))
    states = {r["raw_id"]: (r["was_published"], r["is_current"]) for r in tickets.collect()}
    assert states == {1: (True, False), 2: (True, True), 4: (True, True), 5: (False, True), 6: (True, True)}


def test_restatements_leave_out_mere_rank_changes(spark):
    schema = "agent_sk bigint, date_sk int, agent_performance_score decimal(5,2), rank_overall int"
    before = spark.createDataFrame([(1, 20240104, D(80), 1), (2, 20240104, D(70), 2), (3, 20240104, D(60), 3)], schema)
    after = spark.createDataFrame([(1, 20240104, D(65), 2), (2, 20240104, D(70), 1), (4, 20240104, D(50), 3)], schema)
    rows = {r["agent_sk"]: r[2:] for r in restatements.score_restatements(before, after).collect()}
    assert rows == {
        1: ("changed", D(80), D(65), 1, 2), 3: ("removed", D(60), None, 3, None), 4: ("added", None, D(50), None, 3),
    }
