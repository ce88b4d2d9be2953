"""Reports that explain or repair: times to resolution, causes of SLA changes, level shifts, id repairs, distinct agents."""

from __future__ import annotations

import itertools
import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from conftest import call_rows, roster_rows, ticket_rows
from pyspark.sql import functions as F

from deskpulse.operators import activity_sketches, cleaning, id_repair, levels, measures, resolution, sla_causes


def test_open_tickets_count_in_the_time_to_resolution(spark):
    # worked by hand: of 5 tickets one is open for 24 h; S falls to 4/5 at 2 h, 3/5 at 4 h, 2/5 at 10 h, 0 at 30 h
    hours = ["2", "4", "10", None, "30"]
    rows = [{"priority": "Critical", "resolution_time_hrs": h, "status": "Open" if h is None else "Resolved", "ticket_date": "2024-06-30"} for h in hours]
    rows += [{"priority": "Low", "resolution_time_hrs": None, "status": "Closed", "ticket_date": "2024-06-30"}]
    rows += [{"priority": "High", "resolution_time_hrs": None, "status": "in progress", "ticket_date": "2024-06-01"}]
    tickets = cleaning.clean_tickets(ticket_rows(spark, rows))
    found = {r.priority: r for r in resolution.time_to_resolution(tickets, "2024-07-01").collect()}
    critical = found["CRITICAL"]
    assert (critical.tickets, critical.open_tickets, critical.median_hrs, critical.p75_hrs, critical.p90_hrs) == (5, 1, 10, 30, 30)
    assert critical.within_target_pct == pytest.approx(40)
    assert tuple(found["HIGH"]) == ("HIGH", 1, 1, None, None, None, 0.0) and "LOW" not in found


def test_causes_add_up_to_the_change(spark):
    draw, rows = random.Random(3), []
    for i in range(400):
        rows.append({
            "agent_id": str(draw.randrange(1, 5)), "priority": draw.choice(["High", "Low", "Critical", None]),
            "ticket_date": f"2024-0{draw.choice([1, 2, 4, 5])}-1{draw.randrange(9)}", "resolution_time_hrs": str(draw.randrange(1, 16)),
        })
    rows += [{"agent_id": "1", "priority": "P1", "ticket_date": "2024-05-20"}]
    roster = cleaning.clean_roster(roster_rows(spark, [{"employee_id": str(i), "department": f"D{i % 2}"} for i in range(1, 4)]), "2024-07-01")
    tickets = cleaning.clean_tickets(ticket_rows(spark, rows))
    causes = sla_causes.sla_change_causes(tickets, roster)
    sums = {(r.department, r.month): r.total for r in causes.groupBy("department", "month").agg(F.sum(F.expr("rate_effect + mix_effect")).alias("total")).collect()}
    monthly = measures.ticket_measures(measures.activity(None, tickets, roster), ["department", "month"])
    changes = {(r.department, r.month): r for r in measures.sla_month_over_month(monthly).collect() if r.sla_pct_last_month is not None}
    assert set(sums) == set(changes) and len(sums) == 6
    for key, total in sums.items():
        assert float(total) == pytest.approx(changes[key].sla_mom_change, abs=1e-5)


def best_cuts(values, weekdays):
    """The same optimum by trying every way to cut a short series."""
    n = len(values)
    level = np.array([v - np.mean([x for x, w in zip(values, weekdays) if w == day]) for v, day in zip(values, weekdays)])
    cost = 4 * np.mean(np.diff(level) ** 2) / 2 * math.log(n)
    options = []
    for count in range(0, n // 7):
        for cuts in itertools.combinations(range(7, n - 6), count):
            starts = [0, *cuts, n]
            if all(b - a >= 7 for a, b in itertools.pairwise(starts)):
                options.append((sum(((level[a:b] - level[a:b].mean()) ** 2).sum() + cost for a, b in itertools.pairwise(starts)), count, cuts))
    least = min(option[0] for option in options)
    return [0, *min(option[1:] for option in options if option[0] <= least + 1e-9)[1]]


def test_periods_are_the_best_cuts():
    random_state = np.random.default_rng(2)
    for n in (5, 13, 14, 20, 27, 34):
        weekdays = np.arange(n) % 7
        values = random_state.normal(5, 0.3, n) + np.where(np.arange(n) >= n // 2, random_state.choice([0, 1.5]), 0)
        assert levels.period_starts(values, weekdays) == (best_cuts(values, weekdays) if n >= 14 else [0])


def test_shifts_are_found_and_weekday_patterns_are_not(spark):
    rows = []
    for agent in ("1", "2"):
        for i in range(84):
            day = date(2024, 1, 1) + timedelta(days=i)
            abandoned = [2, 2, 3, 2, 4, 7, 8][day.weekday()] + (4 if agent == "2" and i >= 50 else 0) + i % 2
            rows.append({"agent_id": agent, "call_date": day.isoformat(), "calls_offered": "100", "calls_handled": "80", "calls_abandoned": str(abandoned)})
    roster = cleaning.clean_roster(roster_rows(spark, [{"employee_id": i, "department": f"D{i}"} for i in ("1", "2")]), "2024-07-01")
    found = levels.abandonment_level_periods(cleaning.clean_calls(call_rows(spark, rows)), roster).collect()
    starts = {name: sorted(r.from_date for r in found if r.department == name) for name in ("D1", "D2")}
    assert starts == {"D1": [date(2024, 1, 1)], "D2": [date(2024, 1, 1), date(2024, 1, 1) + timedelta(days=50)]}
    assert sum(r.calls_offered for r in found) == 100 * len(rows)


def one_edit(text: str, number: str) -> bool:
    letters = "0123456789"
    edits = {text[:i] + text[i + 1 :] for i in range(len(text))}
    edits |= {text[:i] + c + text[i:] for i in range(len(text) + 1) for c in letters}
    edits |= {text[:i] + c + text[i + 1 :] for i in range(len(text)) for c in letters}
    edits |= {text[:i] + text[i + 1] + text[i] + text[i + 2 :] for i in range(len(text) - 1)}
    return number in edits


def test_repairs_equal_comparing_all_ids(spark):
    draw = random.Random(8)
    ids = sorted({draw.randrange(1, 3000) for _ in range(150)})
    texts = {"".join(draw.choice("0123456789Ox ") for _ in range(draw.randrange(1, 6))).strip() for _ in range(300)} | {"x" * 5000, "12-", "é"}
    texts = sorted(t for t in texts if t and not t.isdigit())
    calls = call_rows(spark, [{"agent_id": t} for t in texts] + [{"agent_id": f" {texts[0]} "}, {"agent_id": None}, {"agent_id": " "}, {"agent_id": "7"}])
    roster = cleaning.clean_roster(roster_rows(spark, [{"employee_id": str(i)} for i in ids]), "2024-07-01")
    found = {r.agent_text: tuple(r)[1:] for r in id_repair.agent_id_repair_proposals(calls, ticket_rows(spark, [{"agent_id": texts[1]}]), roster).collect()}
    expected = {}
    for k, text in enumerate(texts):
        near = [i for i in ids if one_edit(text, str(i))] if len(text) < 20 else []
        expected[text] = (2 if k == 0 else 1, int(k == 1), len(near), near[0] if len(near) == 1 else None)
    assert found == expected


def test_any_range_is_answered_from_daily_sketches(spark):
    days = spark.range(60_000).selectExpr(
        "cast(id % 7000 AS int) agent_id", "date_add(DATE'2024-01-01', cast(pmod(hash(id), 40) AS int)) day", "nullif(concat('D', id % 7000 % 3), 'D2') department"
    )
    sketches = activity_sketches.daily_agent_sketches(days)
    for first, last in ((date(2024, 1, 3), date(2024, 1, 9)), (date(2024, 1, 1), date(2024, 2, 9))):
        exact = {r.department: r.n for r in days.where(F.col("day").between(first, last)).groupBy("department").agg(F.count_distinct("agent_id").alias("n")).collect()}
        found = {r.department: r.active_agents for r in activity_sketches.active_agents_between(sketches, first, last).collect()}
        assert set(found) == set(exact) == {"D0", "D1", None}
        assert all(abs(found[name] - n) <= 0.03 * n for name, n in exact.items())
    rolling = {(r.department, r.period_end): r.active_agents for r in activity_sketches.rolling_active_agents(sketches, 7).collect()}
    week = {r.department: r.active_agents for r in activity_sketches.active_agents_between(sketches, "2024-01-14", "2024-01-20").collect()}
    assert {name: rolling[name, date(2024, 1, 20)] for name in week} == week
    assert max(day for _, day in rolling) == date(2024, 2, 9)
