"""Plan shape and invariance: JVM-side execution, broadcast dimensions, pushed filters, stable results."""

from __future__ import annotations

from pyspark.sql import functions as F

from deskpulse.operators import cleaning
from deskpulse.plans import jobs
from deskpulse.sources.tables import SourceTables


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_core_chain_stays_in_the_jvm(spark, small_tables, capsys):
    for name in ("score_agents_daily", "top_agents", "agent_measure_score", "sla_breach_alert", "department_sla_summary"):
        df = getattr(jobs, name)(spark, small_tables)
        df.collect()  # the adaptive plan shows its generated-code stages once executed
        plan = _plan(df, capsys)
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan, name
        assert "codegen id" in plan, name


def test_bounded_dimensions_are_broadcast(spark, small_tables, capsys):
    plan = _plan(jobs.call_performance_summary(spark, small_tables), capsys)
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan


def test_landing_day_filter_reaches_the_scan(spark, small_tables, capsys):
    feed = SourceTables(spark, small_tables).call_feed
    plan = _plan(cleaning.call_batch(feed, "2024-03-06"), capsys)
    scan = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert scan and any("loaded_at" in line for line in scan)


def test_measures_of_one_feed_do_not_read_the_other(spark, small_tables, capsys):
    calls_only = [jobs.call_measures_by_agent_month, jobs.at_risk_agent_count, jobs.call_volume_forecast_model]
    tickets_only = [jobs.ticket_measures_by_department_month, jobs.sla_month_over_month, jobs.csat_month_over_month,
                    jobs.breaches_month_to_date]
    for job in calls_only:
        plan = _plan(job(spark, small_tables), capsys)
        assert "call_feed" in plan and "ticket_feed" not in plan
    for job in tickets_only:
        plan = _plan(job(spark, small_tables), capsys)
        assert "ticket_feed" in plan and "call_feed" not in plan and "ticket_type" not in plan


def test_all_pages_of_the_report_pack_share_one_scan_of_each_feed(spark, small_tables, capsys):
    plan = _plan(jobs.report_pack(spark, small_tables), capsys)
    scans = [line for line in plan.splitlines() if line.startswith("Location:")]
    assert [sum(f"{feed}.parquet" in line for line in scans) for feed in ("call_feed", "ticket_feed")] == [1, 1]


def test_results_do_not_depend_on_partitioning(spark, small_tables):
    rows = {}
    for parts in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        rows[parts] = sorted(tuple(r) for r in jobs.score_agents_daily(spark, small_tables).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert rows["3"] == rows["11"]
