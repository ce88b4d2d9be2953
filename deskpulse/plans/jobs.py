"""Ready-to-run jobs: each takes a Spark session and a folder of input tables and returns a DataFrame.

A job fixes the business parameters of one report or load (the day scored,
the day the roster is valid for) and composes the operators over the raw
inputs in that folder. Jobs that change stored state (loads, reloads, marks,
outbox) live in :mod:`deskpulse.plans.loads`.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import (
    activity_sketches,
    alerts,
    approx,
    backlog,
    cleaning,
    dimensions,
    facts,
    forecasting,
    id_repair,
    levels,
    measures,
    quality,
    reports,
    resolution,
    restatements,
    runlog,
    scoring,
    sla_causes,
)
from ..functions.parsing import utc_date, utc_instant
from ..sources.schemas import conform, spec
from ..sources.tables import SourceTables
from ..sources.warehouse import Warehouse, scratch_dir, stored
from . import catch_up, delivery, loads
from .star import StarBuild

# Business parameters of the standard runs.
ROSTER_AS_OF = date(2024, 7, 1)  # the roster, dimensions and tenure are as of this day
SCORE_DATE = date(2024, 3, 5)  # "yesterday" of the daily reports
RUN_DATE = date(2024, 3, 6)  # the day of the daily load
EXTRACT_CUTOFF = datetime(2024, 4, 1, tzinfo=timezone.utc)  # cutoff of the incremental extracts
DELIVERY_DATE = date(2024, 4, 1)  # a Monday and the first of a month, so every report is due
RESCORE = (date(2024, 2, 1), date(2024, 4, 30))  # first and last date scored again


def star(spark: SparkSession, tables_dir: str, business_date: date | None = None) -> StarBuild:
    return StarBuild(SourceTables(spark, tables_dir), ROSTER_AS_OF, business_date=business_date)


# --------------------------------------------------------------------------- clean layer


def clean_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the clean call table (every load, bad rows quarantined); return its current rows."""
    wh = _warehouse(spark, "clean-calls")
    loads.store_clean_calls(wh, SourceTables(spark, tables_dir).call_feed)
    return loads.current_clean_calls(wh).select(*cleaning.CALL_COLUMNS)


def clean_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the clean ticket table (every load, bad rows quarantined); return its current rows."""
    wh = _warehouse(spark, "clean-tickets")
    loads.store_clean_tickets(wh, SourceTables(spark, tables_dir).ticket_feed)
    return loads.current_clean_tickets(wh).select(*cleaning.TICKET_COLUMNS)


def clean_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the current roster as a new version of the clean roster table and return it."""
    wh = _warehouse(spark, "clean-roster")
    wh.write_version(conform(star(spark, tables_dir).roster, "roster"), "clean", "roster")
    return wh.read("clean", "roster", spec("roster").schema)


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every dropped or flagged feed row with its reason and return them."""
    src = SourceTables(spark, tables_dir)
    wh = _warehouse(spark, "quarantine")
    loads.store_quarantine(wh, src.call_feed, src.ticket_feed)
    return loads.read_quarantine(wh)


def call_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = SourceTables(spark, tables_dir)
    return quality.call_quality_summary(cleaning.clean_calls(cleaning.call_batch(src.call_feed, RUN_DATE)))


def ticket_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = SourceTables(spark, tables_dir)
    return quality.ticket_quality_summary(cleaning.clean_tickets(cleaning.call_batch(src.ticket_feed, RUN_DATE)))


def feed_constraint_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = star(spark, tables_dir)
    return quality.feed_constraint_audit(s.call_feed, s.ticket_feed, s.roster_extract, s.roster)


def landed_row_fates(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = star(spark, tables_dir)
    return quality.landed_row_fates(s.call_feed, s.ticket_feed, s.agent_keys, s.date_dim, s.priority_dim)


def late_rows_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = SourceTables(spark, tables_dir)
    return runlog.late_rows_by_date(src.call_feed, src.ticket_feed, RUN_DATE)


def agent_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = SourceTables(spark, tables_dir)
    return dimensions.agent_history_scd2(cleaning.type_roster_rows(src.roster_extract, ROSTER_AS_OF))


# --------------------------------------------------------------------------- dimensions, facts, scores


def _upserted(spark: SparkSession, tables_dir: str, table: str, prior: DataFrame, new: DataFrame) -> DataFrame:
    """Store the prior dimension, then the upserted one as the next version; return the current version."""
    wh = _warehouse(spark, f"upsert-{table}")
    wh.write_version(conform(prior, table), "gold", table)
    wh.write_version(conform(new, table), "gold", table)
    return wh.read("gold", table, spec(table).schema)


def upsert_agent_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = star(spark, tables_dir)
    return _upserted(spark, tables_dir, "dim_agent", s.sources.agent_dim, s.agent_dim)


def upsert_department_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = star(spark, tables_dir)
    return _upserted(spark, tables_dir, "dim_department", s.sources.department_dim, s.department_dim)


def _stored_fact(spark: SparkSession, purpose: str, table: str, rows: DataFrame, columns: list[str]) -> DataFrame:
    """Write a fact partitioned by business date (replacing the dates present) and read it back."""
    wh = _warehouse(spark, purpose)
    s = spec(table)
    wh.overwrite_partitions(conform(rows, table), s.layer, s.name, list(s.partition_by))
    return loads.read_fact(wh, table).select(*columns)


def load_call_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored_fact(spark, "call-fact", "fact_calls", star(spark, tables_dir).call_fact, facts.CALL_FACT_COLUMNS)


def load_ticket_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored_fact(spark, "ticket-fact", "fact_tickets", star(spark, tables_dir).ticket_fact, facts.TICKET_FACT_COLUMNS)


def call_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.call_scores(star(spark, tables_dir).call_fact)


def ticket_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.ticket_scores(star(spark, tables_dir).ticket_fact)


def score_agents_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored_fact(spark, "kpi-fact", "fact_agent_kpi", star(spark, tables_dir).kpi, scoring.KPI_COLUMNS)


def score_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agent-days whose score changed after 07:00 UTC on the next day."""
    s = star(spark, tables_dir)
    calls = stored(restatements.call_states(s.call_feed), "call-states")
    tickets = stored(restatements.ticket_states(s.ticket_feed), "ticket-states")
    keys = stored(s.agent_keys, "agent-keys")

    def scores(state: str) -> DataFrame:
        return scoring.score_agents_daily(
            facts.load_call_fact(calls.where(state), keys, s.date_dim),
            facts.load_ticket_fact(tickets.where(state), keys, s.date_dim, s.priority_dim),
        )

    return restatements.score_restatements(scores("was_published"), scores("is_current"))


def low_score_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.low_score_streaks(star(spark, tables_dir).kpi)


# --------------------------------------------------------------------------- reports


def top_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = star(spark, tables_dir, SCORE_DATE)
    return reports.top_agents(s.kpi, s.agent_dim, s.department_dim, SCORE_DATE)


def agent_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = star(spark, tables_dir)
    return reports.agent_leaderboard(s.kpi, s.agent_dim, s.department_dim)


def at_risk_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = star(spark, tables_dir)
    return reports.at_risk_agents(s.kpi, s.agent_dim, s.department_dim, s.date_dim)


def department_sla_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = star(spark, tables_dir)
    return reports.department_sla_summary(s.ticket_fact, s.department_dim, s.date_dim)


def monthly_performance_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = star(spark, tables_dir)
    return reports.monthly_performance_trend(s.kpi, s.department_dim, s.date_dim)


def call_performance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = star(spark, tables_dir)
    return reports.call_performance_summary(s.call_fact, s.department_dim, s.date_dim)


def busiest_agents_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.busiest_agents_by_month(star(spark, tables_dir).clean_tickets)


def department_headcount_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = star(spark, tables_dir)
    return reports.department_headcount_gap(s.department_dim, s.roster)


def sla_target_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sla_target_mismatch(star(spark, tables_dir).clean_tickets)


def open_backlog_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backlog.open_backlog_by_day(cleaning.ticket_versions(SourceTables(spark, tables_dir).ticket_feed))


def time_to_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long tickets take to resolve, open ones included, as known on ``ROSTER_AS_OF``."""
    known = StarBuild(SourceTables(spark, tables_dir), ROSTER_AS_OF, loaded_before=utc_instant(ROSTER_AS_OF))
    return resolution.time_to_resolution(known.clean_tickets, ROSTER_AS_OF)


def sla_change_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = star(spark, tables_dir)
    return sla_causes.sla_change_causes(s.clean_tickets, s.roster)


def abandonment_level_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = star(spark, tables_dir)
    return levels.abandonment_level_periods(s.clean_calls, s.roster)


def agent_id_repair_proposals(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = star(spark, tables_dir)
    return id_repair.agent_id_repair_proposals(s.call_feed, s.ticket_feed, s.roster)


def active_agents_last_28_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store one sketch of the active agents per department and day, and answer every 28 days from these."""
    wh = _warehouse(spark, "agent-sketches")
    wh.overwrite(activity_sketches.daily_agent_sketches(star(spark, tables_dir).activity).coalesce(1), "gold", "agent_sketches")
    return activity_sketches.rolling_active_agents(wh.read("gold", "agent_sketches"), 28)


# --------------------------------------------------------------------------- alerts


def sla_breach_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = star(spark, tables_dir, SCORE_DATE)
    return alerts.sla_breach_alert(s.clean_tickets, s.roster, SCORE_DATE)


def abandonment_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = star(spark, tables_dir)
    return alerts.abandonment_alert(s.clean_calls, s.roster)


def weighted_aht_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = star(spark, tables_dir)
    return alerts.weighted_aht_alert(s.clean_calls, s.roster)


# --------------------------------------------------------------------------- run log


def run_log_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runlog.run_log_summary(SourceTables(spark, tables_dir).run_log)


def transform_days_to_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runlog.transform_days_to_rerun(SourceTables(spark, tables_dir).run_log)


def report_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runlog.report_readiness(SourceTables(spark, tables_dir).run_log, RUN_DATE)


# --------------------------------------------------------------------------- measures


def call_measures_by_agent_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.call_measures(star(spark, tables_dir).call_activity, ["agent_id", "month"])


def ticket_measures_by_department_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.ticket_measures(star(spark, tables_dir).ticket_activity, ["department", "month"])


def at_risk_agent_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.at_risk_agent_count(star(spark, tables_dir).call_activity)


def active_agent_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.active_agent_count(star(spark, tables_dir).roster)


def agent_measure_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.agent_scores(star(spark, tables_dir).activity, ["agent_id", "month"])


def department_pooled_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    act = star(spark, tables_dir).activity
    agents = measures.pooled_scores(act, ["agent_id", "month", "department"], "agent_performance_score")
    pools = measures.pooled_scores(act, ["department", "month"], "department_avg_score").select(
        F.col("department").alias("_pool"), F.col("month").alias("_month"), "department_avg_score"
    )
    joined = agents.join(
        pools, F.col("department").eqNullSafe(F.col("_pool")) & (F.col("month") == F.col("_month")), "left"
    )
    return joined.select(
        "agent_id", "month", "department", "agent_performance_score", "department_avg_score",
        (F.col("agent_performance_score") - F.col("department_avg_score")).cast("decimal(8,2)").alias("score_vs_dept_avg"),
    )


def company_score_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    act = star(spark, tables_dir).activity
    agents = measures.pooled_scores(act, ["agent_id", "month"], "agent_performance_score")
    company = measures.pooled_scores(act, ["month"], "company_avg_score")
    return agents.join(F.broadcast(company), "month", "left").select(
        "agent_id", "month", "agent_performance_score", "company_avg_score",
        (F.col("agent_performance_score") - F.col("company_avg_score")).cast("decimal(8,2)").alias("score_vs_company_avg"),
    )


def sla_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.sla_month_over_month(ticket_measures_by_department_month(spark, tables_dir))


def csat_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.csat_month_over_month(ticket_measures_by_department_month(spark, tables_dir))


def _named_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star(spark, tables_dir).activity.where(F.col("employee_name").isNotNull())


def measure_rank_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores = measures.pooled_scores(_named_activity(spark, tables_dir), ["employee_name", "month"], "score")
    return measures.dense_rank_by_score(scores, ["month"], "score", "agent_rank_overall")


def measure_rank_in_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores = measures.pooled_scores(
        _named_activity(spark, tables_dir), ["department", "employee_name", "month"], "score"
    )
    return measures.dense_rank_by_score(scores, ["department", "month"], "score", "agent_rank_in_department")


def top_performer_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores = measures.pooled_scores(_named_activity(spark, tables_dir), ["employee_name", "month"], "score")
    return measures.top_by_score(scores, "month", "employee_name", "score", "top_performer_name").select(
        "month", "top_performer_name", "score"
    )


def top_department_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    act = star(spark, tables_dir).activity.where(F.col("department").isNotNull())
    scores = measures.pooled_scores(act, ["department", "month"], "score")
    return measures.top_by_score(scores, "month", "department", "score", "top_department").select(
        "month", "top_department", "score"
    )


def star_agent_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    act = star(spark, tables_dir).activity
    per_agent = measures.rollup(act, ["month", "agent_id"]).where(F.col("call_rows") > 0)
    scored = measures.with_score(per_agent)
    return scored.groupBy("month").agg(F.count_if(F.col("agent_performance_score") >= 90).alias("star_agents"))


def breaches_month_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.breaches_month_to_date(star(spark, tables_dir).ticket_activity)


def weekly_department_pack(spark: SparkSession, tables_dir: str) -> DataFrame:
    pack = measures.period_pack(star(spark, tables_dir).activity, ["department", "year_number", "week_number"])
    return pack.drop("avg_handle_time_sec")


def department_daily_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    pack = measures.period_pack(star(spark, tables_dir).activity, ["department", "day"])
    return pack.withColumnRenamed("day", "activity_date")


def executive_summary_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.executive_summary(star(spark, tables_dir).activity)


def department_results_as_worked(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = star(spark, tables_dir)
    periods = dimensions.department_periods(cleaning.type_roster_rows(s.roster_extract, ROSTER_AS_OF))
    return measures.results_as_worked(s.clean_calls, s.clean_tickets, periods)


def daily_and_weekly_report_packs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.manager_packs(star(spark, tables_dir).activity)


# --------------------------------------------------------------------------- approximate and models


def approx_resolution_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_resolution_percentiles(star(spark, tables_dir).clean_tickets)


def approx_distinct_agents_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_agents(star(spark, tables_dir).activity)


def heavy_hitter_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.heavy_hitter_agents(star(spark, tables_dir).clean_tickets)


def smoothed_calls_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasting.smoothed_calls_forecast(star(spark, tables_dir).call_activity)


def call_volume_forecast_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasting.call_volume_forecast(star(spark, tables_dir).call_activity)


def sla_breach_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learning and scoring read the tickets several times, so these are cleaned once and stored."""
    s = star(spark, tables_dir)
    tickets = stored(s.clean_tickets.select(*forecasting.RISK_COLUMNS), "risk-tickets")
    return forecasting.sla_breach_risk(tickets, s.roster)


# --------------------------------------------------------------------------- stateful jobs
# Each runs against a new warehouse under the session's shared folder and
# returns what it stored, read back from that warehouse.


def _warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, scratch_dir(spark, purpose))


def init_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.init_warehouse(_warehouse(spark, "init-warehouse"))


def ingest_call_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _warehouse(spark, "ingest-calls")
    loads.land_feed(wh, SourceTables(spark, tables_dir).call_feed, "call_feed")
    return loads.read_raw(wh, "call_feed")


def ingest_ticket_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _warehouse(spark, "ingest-tickets")
    loads.land_feed(wh, SourceTables(spark, tables_dir).ticket_feed, "ticket_feed")
    return loads.read_raw(wh, "ticket_feed")


def reload_silver_calls_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _warehouse(spark, "reload-calls")
    return loads.reload_clean_calls(wh, SourceTables(spark, tables_dir).call_feed, RUN_DATE)


def reload_silver_tickets_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _warehouse(spark, "reload-tickets")
    return loads.reload_clean_tickets(wh, SourceTables(spark, tables_dir).ticket_feed, RUN_DATE)


def reload_call_fact_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _warehouse(spark, "reload-call-fact")
    s = star(spark, tables_dir)
    key = int(SCORE_DATE.strftime("%Y%m%d"))
    loads.reload_fact_days(wh, s.call_fact.where(F.col("date_sk") == key), "fact_calls", [SCORE_DATE])
    return loads.read_fact(wh, "fact_calls").where(F.col("date_sk") == key).select(*facts.CALL_FACT_COLUMNS)


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = SourceTables(spark, tables_dir)
    wh = _warehouse(spark, "daily-refresh")
    loads.bootstrap(
        wh, src.call_feed, src.ticket_feed, src.roster_extract, src.agent_dim, src.department_dim, RUN_DATE, land_raw=False
    )
    landed = {"call_feed": src.call_feed, "ticket_feed": src.ticket_feed, "roster_extract": src.roster_extract}
    return loads.daily_refresh(wh, RUN_DATE, landed)


def rescore_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the clean tables and dimensions, then score the dates of ``RESCORE`` again."""
    s = star(spark, tables_dir)
    wh = _warehouse(spark, "rescore")
    loads.init_warehouse(wh)
    loads.write_clean_calls(wh, s.call_feed)
    loads.write_clean_tickets(wh, s.ticket_feed)
    wh.write_version(conform(s.sources.agent_dim, "dim_agent"), "gold", "dim_agent")
    wh.write_version(conform(s.sources.department_dim, "dim_department"), "gold", "dim_department")
    loads.refresh_dimensions(wh, s.roster_extract, ROSTER_AS_OF)
    return loads.rescore_date_range(wh, *RESCORE)


def catch_up_missed_refreshes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start from the loads whose transform succeeded, then do the work of those that never did."""
    src = SourceTables(spark, tables_dir)
    wh = _warehouse(spark, "catch-up")
    loads.init_warehouse(wh)
    wh.append(conform(src.run_log, "run_log"), "control", "run_log")
    wh.write_version(conform(src.agent_dim, "dim_agent"), "gold", "dim_agent")
    wh.write_version(conform(src.department_dim, "dim_department"), "gold", "dim_department")
    was_refreshed = ~utc_date("loaded_at").isin(catch_up.missed_days(wh))
    loads.write_clean_calls(wh, src.call_feed.where(was_refreshed))
    loads.write_clean_tickets(wh, src.ticket_feed.where(was_refreshed))
    return catch_up.catch_up_missed_refreshes(wh, ROSTER_AS_OF, _landed(src))


def deliver_due_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store and announce the reports due on ``DELIVERY_DATE``; return their figures."""
    src = SourceTables(spark, tables_dir)
    wh = _warehouse(spark, "delivery")
    wh.append(conform(src.run_log, "run_log"), "control", "run_log")
    return delivery.deliver_due_reports(wh, DELIVERY_DATE, _landed(src))


def _landed(src: SourceTables) -> dict[str, DataFrame]:
    return {"call_feed": src.call_feed, "ticket_feed": src.ticket_feed, "roster_extract": src.roster_extract}


def extract_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = SourceTables(spark, tables_dir)
    wh = _warehouse(spark, "extract")
    wh.write_version(conform(src.source_marks, "source_marks"), "control", "source_marks")
    sources = {name: getattr(src, table) for name, (table, _) in loads.EXTRACTS.items()}
    return loads.extract_sources(wh, sources, EXTRACT_CUTOFF)


def extract_roster_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = SourceTables(spark, tables_dir)
    wh = _warehouse(spark, "roster-extract")
    wh.write_version(conform(src.source_marks, "source_marks"), "control", "source_marks")
    loads.extract_roster(wh, src.roster_extract, EXTRACT_CUTOFF)
    return loads.read_raw(wh, "roster_extract").drop("load_date")


def advance_watermarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = SourceTables(spark, tables_dir)
    wh = _warehouse(spark, "watermarks")
    wh.write_version(conform(src.source_marks, "source_marks"), "control", "source_marks")
    return loads.advance_marks(wh, src.run_log)


def sla_alert_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = star(spark, tables_dir, RUN_DATE - timedelta(days=1))
    return loads.send_sla_digest(_warehouse(spark, "outbox"), s.clean_tickets, s.roster, RUN_DATE)


def report_pack(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.report_pack(star(spark, tables_dir).activity, "month")
