"""Streaming queries on small made-up landing files: restarts, late versions and replayed batches."""

from __future__ import annotations

import os
import uuid
from datetime import date

import pytest
from conftest import  ticket_rows, utc
from pyspark.sql import functions as F
from deskpulse.plans import loads
from deskpulse.sources.schemas import spec
from deskpulse.sources.warehouse import Warehouse
from deskpulse.streaming import  run_alarms


@pytest.fixture
def base(tmp_path):
    return str(tmp_path / f"stream-{uuid.uuid4().hex[:8]}")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _write_calls(df, folder):
    df.coalesce(1).write.mode("append").json(folder)


def _write_tickets(df, folder):
    (df.coalesce(1).write.mode("append").option("header", True).option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder))


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_ticket_text_round_trips_through_csv(spark, base):
    # made-up ticket text with commas, quotes, a line break, padding and an empty value
    odd = 'Printer "jam", then\na  reboot ' + "x" * 3000
    feed = ticket_rows(spark, [
        {"raw_id": 1, "ticket_type": odd, "priority": " High "},
        {"raw_id": 2, "ticket_type": "", "csat_rating": None},
        {"raw_id": 3, "ticket_type": None, "status": "  "},
    ])
    folder = os.path.join(base, "landing")
    _write_tickets(feed, folder)
    assert _rows(loads.read_landed_tickets(spark, folder)) == _rows(feed)


def test_one_alarm_per_missing_run(spark, base):
    # made-up log; 2024-01-05 is a Friday
    def row(number, pipeline, run_date, status, day, hour, minute=0, error=None):
        return number, pipeline, date(2024, 1, run_date), status, None, error, 1, utc(2024, 1, day, hour, minute)

    transform = run_alarms.TRANSFORM_PIPELINE
    waves = [
        [row(1, transform, 4, "SUCCESS", 4, 8, 30), row(2, transform, 5, "FAILED", 5, 7, error="disk"), row(3, transform, 5, "FAILED", 5, 8, error="net")],
        [row(4, transform, 5, "SUCCESS", 5, 9), row(5, transform, 4, "FAILED", 5, 10, error="late")],
        [row(6, "deliver_reports", 10, "SUCCESS", 10, 8, 30)],
        [row(7, "deliver_reports", 10, "SUCCESS", 10, 8, 31)],
    ]
    schema = spec("run_log").schema
    wh = Warehouse(spark, os.path.join(base, "wh"))
    folder, counts = os.path.join(base, "log"), []

    def run(checkpoint):
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
        _run(run_alarms.store_alarms(run_alarms.missing_run_alarms(stream, date(2024, 1, 4)), wh, os.path.join(base, checkpoint)))
        return sorted((r.run_date.day, r.attempts, r.last_error) for r in run_alarms.read_alarms(wh).collect())

    for wave in waves:
        rows = spark.createDataFrame([(*r, None) for r in wave], schema)
        rows.coalesce(1).write.mode("append").parquet(folder)
        counts.append(run("checkpoint"))
    assert counts[0] == []
    assert counts[1] == [(5, 2, "net")]
    assert counts[2] == [(5, 2, "net"), (8, 0, None), (9, 0, None)]
    assert counts[3] == [*counts[2], (10, 0, None)]
    assert run("checkpoint") == run("checkpoint-new") == counts[3]
