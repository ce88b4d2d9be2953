"""Catching up after an outage: the work of every daily transform that never succeeded."""

from __future__ import annotations

import time
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import as_date, utc_date
from ..operators import runlog
from ..sources.schemas import spec
from ..sources.warehouse import Warehouse
from . import loads

# Missed days whose dates are scored and logged together. A stop repeats at most one such step.
DAYS_PER_STEP = 7


def missed_days(warehouse: Warehouse) -> list[date]:
    """The days of the run log on which the transform never succeeded, oldest first."""
    log = warehouse.read("control", "run_log", spec("run_log").schema)
    return sorted(r["run_date"] for r in runlog.transform_days_to_rerun(log).select("run_date").collect())


def catch_up_missed_refreshes(warehouse: Warehouse, as_of: date | str, landed: dict[str, DataFrame] | None = None,
                              days_per_step: int = DAYS_PER_STEP) -> DataFrame:
    """Do what the missed daily transforms owe; return the KPI rows of the dates they owed.

    A missed day owes the cleaning of its load, and the scores of the date before it and of every
    date that its load brought late rows for. All rows landed so far count, so the scores are
    current ones. ``landed`` gives the raw tables as for :func:`~deskpulse.plans.loads.daily_refresh`;
    the roster and the dimensions are brought up to ``as_of``.

    Each step stores the facts and KPI rows of its dates and then logs a SUCCESS for its days. A run
    after a stop finds only the remaining days, and one without missed days changes nothing.
    """
    missed = missed_days(warehouse)
    if not missed:
        return loads.read_scores(warehouse, [])
    source = landed or {t: loads.read_raw(warehouse, t) for t in ("call_feed", "ticket_feed", "roster_extract")}
    scored: set[date] = set()
    for at in range(0, len(missed), days_per_step):
        days = missed[at:at + days_per_step]
        started = time.monotonic()
        try:
            if at == 0:
                _clean_loads(warehouse, source, missed)
                loads.refresh_dimensions(warehouse, source["roster_extract"], as_date(as_of))
            owed = runlog.dates_owed(source["call_feed"], source["ticket_feed"], days)
            rest = sorted(set().union(*owed.values()) - scored)
            if rest:
                loads.score_dates(warehouse, rest)
                scored.update(rest)
            rows = {day: loads.read_scores(warehouse, sorted(owed[day])).count() for day in days}
        except Exception as err:
            loads.log_run(warehouse, loads.TRANSFORM_PIPELINE, days[0], "FAILED", None, str(err), started)
            raise
        for day in days:
            loads.log_run(warehouse, loads.TRANSFORM_PIPELINE, day, "SUCCESS", rows[day], None, started)
    return loads.read_scores(warehouse, sorted(scored))


def _clean_loads(warehouse: Warehouse, source: dict[str, DataFrame], days: list[date]) -> None:
    """Store the clean and the quarantined rows that landed on the given days."""
    calls, tickets = (source[feed].where(utc_date("loaded_at").isin(days)) for feed in ("call_feed", "ticket_feed"))
    loads.backfill_clean(warehouse, calls, tickets)
