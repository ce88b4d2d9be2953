"""Stored state: partition replacement, reruns, empty reloads, versions, the daily refresh and watermarks."""

from __future__ import annotations

import os
import uuid
from datetime import date, datetime, timezone

import pytest
from conftest import call_rows, roster_rows, ticket_rows, utc
from pyspark.sql import functions as F

from deskpulse.plans import jobs, loads
from deskpulse.plans.star import StarBuild
from deskpulse.functions.parsing import utc_instant
from deskpulse.sources.schemas import spec
from deskpulse.sources.tables import SourceTables
from deskpulse.sources.warehouse import Warehouse


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / f"wh-{uuid.uuid4().hex[:8]}"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_replace_partitions_is_exact_and_repeatable(spark, warehouse):
    df = spark.createDataFrame([(1, 20240101), (2, 20240101), (3, 20240102)], "v int, date_sk int")
    warehouse.replace_partitions(df, "gold", "t", "date_sk", [20240101, 20240102])
    new = spark.createDataFrame([(9, 20240101), (8, 20240103)], "v int, date_sk int")
    warehouse.replace_partitions(new, "gold", "t", "date_sk", [20240101])
    warehouse.replace_partitions(new, "gold", "t", "date_sk", [20240101])  # rerun
    assert _rows(warehouse.read("gold", "t")) == [(3, 20240102), (9, 20240101)]
    warehouse.replace_partitions(new, "gold", "t", "date_sk", [20240102])  # no rows for that date: cleared
    assert _rows(warehouse.read("gold", "t")) == [(9, 20240101)]


def test_versions_switch_only_after_complete_write(spark, warehouse):
    df = spark.createDataFrame([(1,)], "x int")
    assert warehouse.write_version(df, "gold", "dim") == 1
    assert warehouse.write_version(df.union(df), "gold", "dim") == 2
    assert warehouse.current_version("gold", "dim") == 2 and warehouse.read("gold", "dim").count() == 2


def test_clean_batch_reload_and_landing_are_repeatable(spark, warehouse):
    feed = call_rows(spark, [
        {"agent_id": "1", "loaded_at": utc(2024, 3, 6, 6)},
        {"agent_id": "1", "loaded_at": utc(2024, 3, 6, 6, 30), "calls_offered": "70"},
        {"agent_id": "2", "loaded_at": utc(2024, 3, 5, 6)},
    ])
    first = _rows(loads.reload_clean_calls(warehouse, feed, "2024-03-06"))
    again = _rows(loads.reload_clean_calls(warehouse, feed, "2024-03-06"))
    other = loads.reload_clean_calls(warehouse, feed, "2024-03-05")
    assert first == again and len(first) == 1 and first[0][2] == 70 and other.count() == 1
    empty = loads.reload_clean_calls(warehouse, feed.where("false"), "2024-03-06")
    assert empty.count() == 0
    assert loads.read_clean(warehouse, "calls").count() == 1  # the 2024-03-05 batch is untouched

    loads.land_feed(warehouse, feed, "call_feed")
    loads.land_feed(warehouse, feed, "call_feed")
    raw = loads.read_raw(warehouse, "call_feed")
    assert raw.count() == 3 and _rows(raw.drop("load_date")) == _rows(feed.select(*raw.drop("load_date").columns))


def test_second_file_of_a_day_is_added(spark, warehouse):
    rows = call_rows(spark, [{"agent_id": str(k), "loaded_at": utc(2024, 3, 6, 6)} for k in (1, 2)])
    for agent in ("1", "2", "1"):
        loads.land_feed(warehouse, rows.where(F.col("agent_id") == agent), "call_feed")
    assert sorted(r.agent_id for r in loads.read_raw(warehouse, "call_feed").collect()) == ["1", "2"]


def test_refresh_of_another_year_scores_its_days(spark, warehouse):
    calls = call_rows(spark, [{"agent_id": "1", "call_date": "2025-01-05", "loaded_at": utc(2025, 1, 6, 6)}])
    tickets = ticket_rows(spark, [{"agent_id": "1", "ticket_date": "2025-01-05", "loaded_at": utc(2025, 1, 6, 6)}])
    roster = roster_rows(spark, [{"employee_id": "1"}])
    dims = [spark.createDataFrame([], spec(name).schema) for name in ("dim_agent", "dim_department")]
    loads.bootstrap(warehouse, calls, tickets, roster, *dims, date(2025, 1, 6))
    assert [r.date_sk for r in loads.daily_refresh(warehouse, "2025-01-06").select("date_sk").collect()] == [20250105]


def test_init_warehouse_is_repeatable(spark, warehouse):
    catalogue = loads.init_warehouse(warehouse)
    loads.init_warehouse(warehouse)
    assert catalogue.count() == 17
    assert loads.read_fact(warehouse, "dim_priority").count() == 4
    marks = warehouse.read("control", "source_marks").collect()
    assert {r.last_run_status for r in marks} == {"INIT"} and len(marks) == 3


def test_daily_refresh_matches_model_and_reruns_unchanged(spark, warehouse, small_tables):
    src = SourceTables(spark, small_tables)
    run = date(2024, 3, 6)
    loads.bootstrap(warehouse, src.call_feed, src.ticket_feed, src.roster_extract, src.agent_dim, src.department_dim, run)
    first = _rows(loads.daily_refresh(warehouse, run))
    second = _rows(loads.daily_refresh(warehouse, run))
    assert first == second and first

    model = StarBuild(src, run, loaded_before=utc_instant(loads.transform_cutoff(run)))
    touched = {r[1] for r in first}
    expected = _rows(model.kpi.where(F.col("date_sk").isin(sorted(touched))))
    assert first == expected
    log = warehouse.read("control", "run_log").collect()
    assert [r.status for r in log] == ["SUCCESS", "SUCCESS"] and log[0].records_loaded == len(first)
    assert {r.audit_id for r in log} == {1, 2}


def test_failed_step_is_logged_and_stops(spark, warehouse):
    # a warehouse that was never set up: reading the raw layer fails in the first step
    with pytest.raises(Exception):
        loads.daily_refresh(warehouse, date(2024, 3, 6))
    log = warehouse.read("control", "run_log").collect()
    assert [r.status for r in log] == ["FAILED"] and log[0].error_message


def test_roster_extract_moves_mark_only_on_success(spark, warehouse):
    with pytest.raises(FileNotFoundError):
        loads.extract_roster(warehouse, roster_rows(spark, []), datetime(2024, 4, 1, tzinfo=timezone.utc))
    loads.init_warehouse(warehouse)
    source = roster_rows(spark, [{"employee_id": "1", "modified_date": utc(2024, 2, 1)},
                                 {"employee_id": "2", "modified_date": utc(2024, 5, 1)}])
    broken = source.withColumn("employee_name", F.raise_error(F.lit("source unavailable")).cast("string"))
    with pytest.raises(Exception):
        loads.extract_roster(warehouse, broken, datetime(2024, 4, 1, tzinfo=timezone.utc))
    mark = lambda: {r.pipeline_name: r for r in warehouse.read("control", "source_marks").collect()}["employee_extract"]
    assert mark().last_run_status == "INIT"
    loads.extract_roster(warehouse, source, datetime(2024, 4, 1, tzinfo=timezone.utc))
    assert (mark().last_run_status, mark().records_processed) == ("SUCCESS", 1)
    assert mark().last_successful_run.replace(tzinfo=timezone.utc) == datetime(2024, 4, 1, tzinfo=timezone.utc)


def test_missing_marks_table_is_an_error(spark, warehouse, small_tables):
    with pytest.raises(FileNotFoundError):
        loads.advance_marks(warehouse, SourceTables(spark, small_tables).run_log)


def test_stateful_jobs_use_the_shared_folder(spark, small_tables):
    out = jobs.init_warehouse(spark, small_tables)
    assert out.count() == 17
    assert spark.sparkContext.getCheckpointDir()
    assert os.path.basename(small_tables) == "sf0.001"


def test_retry_after_a_failed_mark_stores_no_row_twice(spark, warehouse, monkeypatch):
    loads.init_warehouse(warehouse)
    changed = {"employee_id": "1", "modified_date": utc(2024, 2, 1), "loaded_at": utc(2024, 2, 2)}
    hr = roster_rows(spark, [changed, changed, {"employee_id": "2", "modified_date": utc(2024, 5, 1)}])
    calls = call_rows(spark, [{"agent_id": "1", "loaded_at": utc(2024, 2, 2)}])
    sources, cutoff = {"employee_extract": hr, "call_extract": calls}, datetime(2024, 4, 1, tzinfo=timezone.utc)
    with monkeypatch.context() as broken:
        broken.setattr(loads.runlog, "marks_after_extract", lambda *_: (_ for _ in ()).throw(OSError("disk full")))
        with pytest.raises(OSError):
            loads.extract_sources(warehouse, sources, cutoff)
    marks = {r.pipeline_name: r for r in loads.extract_sources(warehouse, sources, cutoff).collect()}
    # the repeated HR row counts twice, in the source and in the raw table
    assert [r.employee_id for r in loads.read_raw(warehouse, "roster_extract").collect()] == ["1", "1"]
    assert loads.read_raw(warehouse, "call_feed").count() == 1
    assert (marks["employee_extract"].records_processed, marks["ticket_extract"].last_run_status) == (2, "INIT")
    log = warehouse.read("control", "run_log").orderBy("audit_id").collect()
    assert [(r.status, r.records_loaded, r.error_message) for r in log] == [("FAILED", None, "disk full"), ("SUCCESS", 3, None)]


def test_rescoring_moves_and_clears_dates(spark, warehouse):
    loads.init_warehouse(warehouse)
    loads.refresh_dimensions(warehouse, roster_rows(spark, [{"employee_id": "1"}]), date(2024, 7, 1))
    days = ["2023-12-31", "2024-01-01"]
    loads.write_clean_calls(warehouse, call_rows(spark, [{"agent_id": "1", "call_date": d} for d in days]))
    scored = lambda: sorted(r.date_sk for r in loads.rescore_date_range(warehouse, *days).collect())
    assert scored() == scored() == [20231231, 20240101]
    # the same load again, now without the first date
    loads.write_clean_calls(warehouse, call_rows(spark, [{"agent_id": "1", "call_date": days[1]}]))
    assert scored() == [20240101]


def test_corrected_load_clears_its_quarantine(spark, warehouse):
    day = date(2024, 3, 6)
    feed = call_rows(spark, [{"agent_id": a, "loaded_at": utc(2024, 3, d, 6)} for a, d in (("x", 5), ("y", 6), ("1", 6))])
    loads.store_quarantine(warehouse, feed, None)
    loads.store_quarantine(warehouse, feed.where("agent_id = 'y'"), None, day)
    assert sorted(r.raw_id for r in loads.read_quarantine(warehouse).collect()) == [1, 2]
    loads.store_quarantine(warehouse, feed.where("agent_id = '1'"), None, day)
    assert [r.raw_id for r in loads.read_quarantine(warehouse).collect()] == [1]


def test_marks_after_an_extract_lose_no_rows(spark, warehouse):
    loads.init_warehouse(warehouse)
    calls = call_rows(spark, [{"agent_id": str(d), "loaded_at": utc(2024, 2, d)} for d in (1, 2, 3, 4)])
    for day in (2, 3, 4):
        loads.extract_sources(warehouse, {"call_extract": calls}, datetime(2024, 2, day, tzinfo=timezone.utc))
        loads.advance_marks(warehouse, warehouse.read("control", "run_log"))
    assert sorted(r.agent_id for r in loads.read_raw(warehouse, "call_feed").collect()) == ["1", "2", "3", "4"]
