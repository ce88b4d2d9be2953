"""Large feeds are sorted and shuffled only where a step needs it; all rows are made up for the tests."""

from __future__ import annotations

import os
from datetime import date

from conftest import roster_rows, ticket_rows, utc
from pyspark.sql import functions as F

from deskpulse.operators import cleaning
from deskpulse.plans import jobs, loads
from deskpulse.sources import warehouse as storage
from deskpulse.sources.warehouse import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _tickets(spark):
    return ticket_rows(spark, [
        {"raw_id": 1, "ticket_id": "T1", "status": "Open", "loaded_at": utc(2024, 1, 5, 6)},
        {"raw_id": 2, "ticket_id": "T1", "status": "Resolved", "loaded_at": utc(2024, 1, 5, 6)},
        {"raw_id": 3, "ticket_id": "T2", "status": "Open", "loaded_at": utc(2024, 1, 6, 6)},
        {"raw_id": 4, "ticket_id": None, "status": "Resolved", "loaded_at": utc(2024, 1, 6, 6)},
    ])


def test_latest_versions_are_not_sorted_before_the_shuffle(spark):
    latest = cleaning.keep_latest_ticket(cleaning.ticket_versions(_tickets(spark)))
    assert "WindowGroupLimit" not in _plan(latest)
    assert {r.raw_id for r in latest.collect()} == {2, 3, 4}


def test_a_first_landing_is_not_compared_with_stored_rows(spark, tmp_path, monkeypatch):
    wh, plans = Warehouse(spark, str(tmp_path / "wh")), []
    append = Warehouse.append
    monkeypatch.setattr(Warehouse, "append", lambda self, df, *rest: plans.append(_plan(df)) or append(self, df, *rest))
    loads.land_feed(wh, _tickets(spark), "ticket_feed")
    loads.land_feed(wh, _tickets(spark), "ticket_feed")
    assert ["Join" in plan for plan in plans] == [False, True]
    assert sorted(r.raw_id for r in loads.read_raw(wh, "ticket_feed").collect()) == [1, 2, 3, 4]


def test_landed_files_are_stored_without_a_shuffle(spark, tmp_path, monkeypatch):
    wh, shuffled = Warehouse(spark, str(tmp_path / "wh")), []
    rebalanced = storage._rebalanced
    monkeypatch.setattr(storage, "_rebalanced", lambda df, by: shuffled.append(by) or rebalanced(df, by))
    for _ in range(2):
        loads.land_feed(wh, _tickets(spark).withColumn("landed_file", F.lit("a")), "ticket_feed")
    assert shuffled == []
    assert sorted(r.raw_id for r in loads.read_raw(wh, "ticket_feed").collect()) == [1, 2, 3, 4]


def _last_write(spark) -> str:
    """Plan of the last statement that wrote files."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(10_000)
    done = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [done.apply(i).physicalPlanDescription() for i in range(done.size())]
    return [plan for plan in plans if "InsertIntoHadoopFsRelationCommand" in plan][-1]


def test_rows_are_not_sorted_by_partition_before_they_are_stored(spark, tmp_path):
    wh, setting = Warehouse(spark, str(tmp_path / "wh")), "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    days = spark.range(100).selectExpr("id", "date_add(DATE'2024-01-01', CAST(id % 50 AS INT)) AS day")
    wanted = sorted({r.day for r in days.collect()})
    writes = [
        lambda: wh.append(days, "raw", "a", ["day"]),
        lambda: wh.append_by_day(days, "raw", "b", "day"),
        lambda: wh.replace_partitions(days, "raw", "c", "day", wanted),
        lambda: wh.overwrite_partitions(days, "raw", "d", ["day"]),
    ]
    for table, write in zip("abcd", writes, strict=True):
        write()
        assert "Sort" not in _last_write(spark)
        # 50 partitions are more than a task keeps open, and all rows are there
        assert sorted(map(tuple, wh.read("raw", table).select("id", "day").collect())) == sorted(map(tuple, days.collect()))
    assert spark.conf.get(setting) == before


def test_clean_ticket_versions_are_shuffled_once_when_stored(spark, tmp_path, monkeypatch):
    wh, plans = Warehouse(spark, str(tmp_path / "wh")), []
    append = Warehouse.append_by_day
    monkeypatch.setattr(Warehouse, "append_by_day", lambda self, df, *rest: plans.append(_plan(df)) or append(self, df, *rest))
    loads.write_clean_tickets(wh, _tickets(spark))
    assert "Exchange" not in plans[0]
    assert {r.raw_id for r in loads.current_clean_tickets(wh).collect()} == {2, 3, 4}


def test_breach_risk_cleans_the_tickets_once(spark, tmp_path):
    _tickets(spark).write.parquet(os.path.join(tmp_path, "ticket_feed.parquet"))
    roster_rows(spark, [{"employee_id": "101"}]).write.parquet(os.path.join(tmp_path, "roster_extract.parquet"))
    risk = jobs.sla_breach_risk_model(spark, str(tmp_path))
    assert "ticket_feed.parquet" not in _plan(risk)
    assert [r.raw_id for r in risk.collect()] == [3]


def test_tickets_sent_once_are_not_shuffled_to_find_the_latest_versions(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    loads.write_clean_tickets(wh, _tickets(spark))
    for words in (cleaning.RESENT_WORDS, 1):  # with one word, tickets share bits
        monkeypatch.setattr(cleaning, "RESENT_WORDS", words)
        current = loads.current_clean_tickets(wh)
        once, again = (current._jdf.queryExecution().optimizedPlan().children().apply(i).toString() for i in (0, 1))
        assert "_later" in again and "_later" not in once
        assert {r.raw_id for r in current.collect()} == {2, 3, 4}
