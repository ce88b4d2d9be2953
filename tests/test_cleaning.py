"""Typing, validation and de-duplication of the feeds, on small made-up rows with odd values."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from conftest import call_rows, roster_rows, ticket_rows, utc

from deskpulse.operators import cleaning


def _by(rows, key):
    return {r[key]: r for r in rows}


def test_call_parsing_and_notes(spark):
    feed = call_rows(spark, [
        {"agent_id": " 201 ", "calls_offered": "n/a", "calls_handled": "5"},      # offered unreadable -> 0, valid
        {"agent_id": "202", "calls_offered": "0", "calls_handled": "5"},          # handled above offered
        {"agent_id": "203", "calls_offered": "-1", "calls_handled": "5"},         # negative offered
        {"agent_id": "204", "calls_offered": "1", "calls_handled": "1", "calls_abandoned": "12"},  # rate >= 10
        {"agent_id": "205", "calls_offered": "4.5", "calls_handled": "1e2", "csat_score": "1e1"},
        {"agent_id": "206", "avg_handle_time_sec": "-5"},                          # efficiency would overflow
        {"agent_id": "207", "csat_score": "55"},                                   # CSAT out of range
        {"agent_id": "208", "call_date": "20240104"},
        {"agent_id": "209", "call_date": "1/4/2024"},
        {"agent_id": "210", "call_date": "2024-01-04T00:00:00"},
        {"agent_id": "abc"},
        {"agent_id": "211", "call_date": "2024-02-30"},
        {"agent_id": "212", "call_date": "yesterday"},
        {"agent_id": None},
        {"agent_id": "213", "call_date": ""},
        {"agent_id": "99999999999"},                                               # does not fit an int
    ])
    rows = _by(cleaning.clean_calls(feed).collect(), "agent_id")
    assert set(rows) == {201, 202, 203, 204, 205, 206, 207, 208, 209, 210}
    r = rows[201]
    assert (r.calls_offered, r.calls_handled, r.abandonment_rate, r.handle_rate, r.is_valid) == (0, 5, 0, 0, True)
    assert rows[202].validation_notes == "Handled > Offered" and not rows[202].is_valid
    assert rows[203].validation_notes == "Negative calls_offered"
    assert rows[204].validation_notes == "Out of range" and rows[204].abandonment_rate is None
    assert rows[204].handle_rate == Decimal("1.0000")
    assert (rows[205].calls_offered, rows[205].calls_handled, rows[205].csat_score) == (0, 0, None)
    assert rows[206].validation_notes == "Out of range"
    assert rows[207].validation_notes == "Out of range"
    assert {rows[a].call_date for a in (208, 209, 210)} == {date(2024, 1, 4)}
    assert rows[201].validation_notes == "OK"

    reasons = {r.raw_id: r.reason for r in cleaning.quarantine_rows(feed, ticket_rows(spark, [])).collect()}
    assert reasons[11] == "Invalid agent_id" and reasons[12] == "Invalid date format"
    assert reasons[13] == "Invalid date format" and reasons[14] == "Invalid agent_id"
    assert reasons[2] == "Handled > Offered" and 1 not in reasons


def test_rates_round_half_up(spark):
    feed = call_rows(spark, [
        {"agent_id": "1", "calls_offered": "8", "calls_handled": "1", "calls_abandoned": "1"},     # 0.125 exactly
        {"agent_id": "2", "calls_offered": "3", "calls_handled": "2", "calls_abandoned": "1"},     # 0.6667 / 0.3333
        {"agent_id": "3", "calls_offered": "20000", "calls_handled": "1", "calls_abandoned": "1"},  # 0.00005 -> 0.0001
    ])
    rows = _by(cleaning.clean_calls(feed).collect(), "agent_id")
    assert rows[1].abandonment_rate == Decimal("0.1250")
    assert (rows[2].handle_rate, rows[2].abandonment_rate) == (Decimal("0.6667"), Decimal("0.3333"))
    assert rows[3].abandonment_rate == Decimal("0.0001")


def test_latest_landed_version_wins(spark):
    feed = call_rows(spark, [
        {"raw_id": 1, "calls_offered": "40", "loaded_at": utc(2024, 1, 5, 6)},
        {"raw_id": 2, "calls_offered": "60", "loaded_at": utc(2024, 1, 9, 6)},   # later correction
        {"raw_id": 3, "calls_offered": "50", "loaded_at": utc(2024, 1, 7, 6)},
        {"raw_id": 4, "agent_id": "102", "calls_offered": "10", "loaded_at": utc(2024, 1, 5, 6)},
        {"raw_id": 5, "agent_id": "102", "calls_offered": "11", "loaded_at": utc(2024, 1, 5, 6)},  # same time, larger id
    ])
    rows = _by(cleaning.clean_calls(feed).collect(), "agent_id")
    assert rows[101].calls_offered == 60 and rows[101].raw_id == 2
    assert rows[102].raw_id == 5


def test_ticket_sla_rules(spark):
    feed = ticket_rows(spark, [
        {"ticket_id": "TK-1", "resolution_time_hrs": "24.0", "sla_target_hrs": "24"},        # exactly on target
        {"ticket_id": "TK-2", "resolution_time_hrs": None, "status": "Open"},               # open: not met, valid
        {"ticket_id": "TK-3", "resolution_time_hrs": "-1.0"},                              # met but invalid
        {"ticket_id": "TK-4", "priority": "  high ", "status": " resolved "},
        {"ticket_id": "TK-5", "resolution_time_hrs": "2.5 hrs", "sla_target_hrs": "4.0"},
        {"ticket_id": "TK-6", "resolution_time_hrs": "30", "sla_target_hrs": "24", "csat_rating": "9.9"},
        {"ticket_id": "TK-7", "csat_rating": "100.0", "priority": ""},         # does not fit decimal(3,1)
        {"ticket_id": " TK-8 ", "resolution_time_hrs": "1e1"},
        {"ticket_id": "", "agent_id": "101"},
        {"ticket_id": None, "agent_id": "101"},
        {"ticket_id": "TK-9", "agent_id": "x17"},
    ])
    rows = cleaning.clean_tickets(feed).collect()
    by_id = _by([r for r in rows if r.source_ticket_id], "source_ticket_id")
    assert by_id["TK-1"].is_sla_met and by_id["TK-1"].sla_breach_hrs == Decimal("0.00")
    assert not by_id["TK-2"].is_sla_met and by_id["TK-2"].is_valid and by_id["TK-2"].sla_breach_hrs == 0
    assert by_id["TK-3"].is_sla_met and not by_id["TK-3"].is_valid
    assert (by_id["TK-4"].priority, by_id["TK-4"].status) == ("HIGH", "RESOLVED")
    assert by_id["TK-5"].resolution_time_hrs is None and not by_id["TK-5"].is_sla_met
    assert by_id["TK-6"].sla_breach_hrs == Decimal("6.00") and by_id["TK-6"].csat_rating == Decimal("9.9")
    assert by_id["TK-7"].csat_rating is None and by_id["TK-7"].priority is None
    assert by_id["TK-8"].resolution_time_hrs is None
    assert "TK-9" not in by_id
    assert sum(1 for r in rows if r.source_ticket_id is None) == 2


def test_resent_ticket_replaces_earlier_version(spark):
    feed = ticket_rows(spark, [
        {"raw_id": 1, "ticket_id": "TK-1", "status": "Open", "resolution_time_hrs": None, "loaded_at": utc(2024, 1, 5, 6)},
        {"raw_id": 2, "ticket_id": "TK-1 ", "status": "Closed", "ticket_date": "2024-01-06", "loaded_at": utc(2024, 1, 8, 6)},
        {"raw_id": 3, "ticket_id": None, "loaded_at": utc(2024, 1, 8, 6)},
        {"raw_id": 4, "ticket_id": None, "loaded_at": utc(2024, 1, 8, 6)},
    ])
    rows = cleaning.clean_tickets(feed).collect()
    assert sorted(r.raw_id for r in rows) == [2, 3, 4]
    assert [r.ticket_date for r in rows if r.raw_id == 2] == [date(2024, 1, 6)]


def test_roster_latest_version_and_flags(spark):
    extract = roster_rows(spark, [
        {"employee_id": "101", "department": "Billing", "modified_date": utc(2024, 1, 1)},
        {"employee_id": "101 ", "department": "Tech Support", "modified_date": utc(2024, 3, 1), "is_active": "false"},
        {"employee_id": "102", "employee_name": "  Zoë  Ann ", "hire_date": "03/15/2023", "monthly_income": "confidential",
         "is_active": None},
        {"employee_id": "103", "department": None},
        {"employee_id": "10x"},
        {"employee_id": "104", "hire_date": None, "is_active": "TRUE", "monthly_income": "32000.005"},
    ])
    rows = _by(cleaning.clean_roster(extract, "2024-07-01").collect(), "employee_id")
    assert set(rows) == {101, 102, 104}
    assert rows[101].department == "Tech Support" and rows[101].is_active is False
    assert rows[102].employee_name == "Zoë  Ann" and rows[102].hire_date == date(2023, 3, 15)
    assert rows[102].monthly_income is None and rows[102].is_active is True
    assert rows[102].tenure_days == (date(2024, 7, 1) - date(2023, 3, 15)).days
    assert rows[104].tenure_days is None and rows[104].monthly_income == Decimal("32000.01")
