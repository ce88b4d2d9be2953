"""The morning delivery: figures of the reports due today, and the messages that announce them."""

from __future__ import annotations

import time
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import as_date, utc_instant
from ..operators import cleaning, measures, runlog
from ..sources.schemas import spec
from ..sources.warehouse import Warehouse, stored
from . import loads
from .star import latest_tickets_on

FAILURE_NOTICE = "failure notice"
FIGURES_SCHEMA = (
    "pack string, period_start date, level string, subject string, calls_offered bigint, calls_handled bigint, "
    "abandonment_rate_pct double, avg_handle_time_sec double, sla_compliance_pct double, avg_csat_score double, "
    "tickets_resolved bigint, sla_breaches bigint, score decimal(7,2), band string, score_rank int, run_date date"
)


def _period_start(day: date, pack: str) -> date:
    """First day of the pack's period that holds ``day``; weeks start on Sunday and on 1 January."""
    if pack == "weekly":
        return max(day - timedelta(days=day.isoweekday() % 7), date(day.year, 1, 1))
    return day.replace(day=1) if pack == "monthly" else day


def due_reports(run_date: date) -> dict[str, tuple[date, date]]:
    """First and last day of each report due: daily on weekdays, weekly on Mondays, monthly on the 1st.

    A report covers the last period that ended before ``run_date``.
    """
    due = {"daily": run_date.isoweekday() <= 5, "weekly": run_date.isoweekday() == 1, "monthly": run_date.day == 1}
    ends = {pack: _period_start(run_date, pack) - timedelta(days=1) for pack, is_due in due.items() if is_due}
    return {pack: (_period_start(end, pack), end) for pack, end in ends.items()}


def deliver_due_reports(warehouse: Warehouse, run_date: date | str, landed: dict[str, DataFrame] | None = None) -> DataFrame:
    """Store the figures of the reports due on ``run_date``, queue their messages and return the figures.

    Without a successful transform that day, one failure notice is queued and no report. With one, the
    SLA alert digest is queued too if it names agents. Only rows landed before 07:00 UTC count, so
    that later corrections leave a delivered report alone. A rerun replaces the day's figures and
    messages. The run is logged.
    """
    day = as_date(run_date)
    started = time.monotonic()
    try:
        log = warehouse.read("control", "run_log", spec("run_log").schema)
        transform = runlog.report_readiness(log, day)
        if transform.isEmpty():
            _queue_failure_notice(warehouse, day)
            rows = 0
        else:
            source = landed or {t: loads.read_raw(warehouse, t) for t in ("call_feed", "ticket_feed", "roster_extract")}
            rows = _deliver(warehouse, day, transform, source)
    except Exception as err:
        loads.log_run(warehouse, runlog.DELIVERY_PIPELINE, day, "FAILED", None, str(err), started)
        raise
    loads.log_run(warehouse, runlog.DELIVERY_PIPELINE, day, "SUCCESS", rows, None, started)
    return read_figures(warehouse, day)


def read_figures(warehouse: Warehouse, run_date: date) -> DataFrame:
    """The figures delivered on one day."""
    figures = warehouse.read_or_empty("gold", "report_figures", FIGURES_SCHEMA)
    return figures.where(F.col("run_date") == F.lit(run_date)).drop("run_date")


def read_messages(warehouse: Warehouse) -> DataFrame:
    """Queued report messages: run_date, report, period, time and row count of the transform, text."""
    return warehouse.read("control", "report_outbox")


def _deliver(warehouse: Warehouse, day: date, transform: DataFrame, source: dict[str, DataFrame]) -> int:
    cutoff = utc_instant(loads.transform_cutoff(day))
    call_feed, ticket_feed, roster_extract = (
        source[t].where(F.col("loaded_at") < cutoff) for t in ("call_feed", "ticket_feed", "roster_extract")
    )
    due = due_reports(day)
    yesterday = day - timedelta(days=1)
    first = min([yesterday, *(start for start, _ in due.values())])
    days = [first + timedelta(days=i) for i in range((day - first).days)]

    roster = stored(cleaning.clean_roster(roster_extract, day), "delivery-roster")
    versions = cleaning.check_ticket_sla(cleaning.ticket_versions(ticket_feed))
    tickets = stored(latest_tickets_on(versions, days).select(*cleaning.TICKET_COLUMNS), "delivery-tickets")
    calls = cleaning.clean_calls(call_feed).where(F.col("call_date").isin(days))

    is_due = F.lit(False)
    for pack, (start, _) in due.items():
        is_due |= (F.col("pack") == pack) & (F.col("period_start") == F.lit(start))
    figures = measures.manager_packs(measures.activity(calls, tickets, roster), list(due) or ["daily"]).where(is_due)
    warehouse.replace_partitions(figures.withColumn("run_date", F.lit(day)), "gold", "report_figures", "run_date", [day])

    _queue_reports(warehouse, day, transform, due)
    loads.send_sla_digest(warehouse, tickets, roster, day)
    return read_figures(warehouse, day).count()


def _queue(warehouse: Warehouse, day: date, messages: DataFrame) -> None:
    """Make the day's messages exactly these."""
    rows = messages.select(
        "report", "period_start", "period_end", "transform_logged_at", "records_loaded", "message", F.lit(day).alias("run_date")
    )
    warehouse.replace_partitions(rows, "control", "report_outbox", "run_date", [day])


def _queue_reports(warehouse: Warehouse, day: date, transform: DataFrame, due: dict[str, tuple[date, date]]) -> None:
    reports = warehouse.spark.createDataFrame(
        [(pack, start, end) for pack, (start, end) in due.items()], "report string, period_start date, period_end date"
    )
    text = F.format_string(
        "The %s report for %s to %s is ready. Data loaded at %s UTC: %d rows.",
        "report", F.col("period_start").cast("string"), F.col("period_end").cast("string"),
        F.date_format(F.to_utc_timestamp("transform_logged_at", F.current_timezone()), "yyyy-MM-dd HH:mm"), "records_loaded",
    )
    run = transform.select(F.col("logged_at").alias("transform_logged_at"), "records_loaded")
    _queue(warehouse, day, reports.crossJoin(F.broadcast(run)).withColumn("message", text))


def _queue_failure_notice(warehouse: Warehouse, day: date) -> None:
    text = f"No reports on {day.isoformat()}: the daily transform has not succeeded."
    notice = warehouse.spark.createDataFrame(
        [(FAILURE_NOTICE, None, None, None, None, text)],
        "report string, period_start date, period_end date, transform_logged_at timestamp, records_loaded bigint, message string",
    )
    _queue(warehouse, day, notice)
