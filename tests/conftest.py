"""Shared fixtures: one local Spark session and builders of small made-up feed rows."""

from __future__ import annotations

import os
import sys
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from deskpulse.sources.tables import CALL_FEED_SCHEMA, ROSTER_EXTRACT_SCHEMA, TICKET_FEED_SCHEMA


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("deskpulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def utc(*parts) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def call_rows(spark, rows: list[dict]):
    """Call feed rows; unspecified text columns get ordinary values, ids and landing times are numbered."""
    out = []
    for i, r in enumerate(rows):
        base = {
            "raw_id": i + 1, "agent_id": "101", "call_date": "2024-01-04", "calls_offered": "50",
            "calls_handled": "48", "calls_abandoned": "2", "avg_handle_time_sec": "200",
            "avg_hold_time_sec": "30", "csat_score": "4.5", "loaded_at": utc(2024, 1, 5, 6) + timedelta(seconds=i),
            "source_file": "landing/calls/2024-01-05/call_metrics.json",
        }
        base.update(r)
        out.append(tuple(base[f.name] for f in CALL_FEED_SCHEMA.fields))
    return spark.createDataFrame(out, CALL_FEED_SCHEMA)


def ticket_rows(spark, rows: list[dict]):
    out = []
    for i, r in enumerate(rows):
        base = {
            "raw_id": i + 1, "ticket_id": f"TK-{i + 1}", "agent_id": "101", "ticket_date": "2024-01-04",
            "priority": "High", "ticket_type": "Billing Error", "status": "Resolved", "resolution_time_hrs": "5.0",
            "sla_target_hrs": "8", "csat_rating": "4.5", "loaded_at": utc(2024, 1, 5, 6) + timedelta(seconds=i),
            "source_file": "landing/tickets/2024-01-05/tickets.csv",
        }
        base.update(r)
        out.append(tuple(base[f.name] for f in TICKET_FEED_SCHEMA.fields))
    return spark.createDataFrame(out, TICKET_FEED_SCHEMA)


def roster_rows(spark, rows: list[dict]):
    out = []
    for i, r in enumerate(rows):
        base = {
            "employee_id": "101", "employee_name": "Agent One", "department": "Billing", "job_role": "Care Agent",
            "hire_date": "2020-01-01", "monthly_income": "30000", "is_active": "1",
            "modified_date": utc(2023, 12, 1, 9) + timedelta(seconds=i), "loaded_at": utc(2023, 12, 2, 6) + timedelta(seconds=i),
        }
        base.update(r)
        out.append(tuple(base[f.name] for f in ROSTER_EXTRACT_SCHEMA.fields))
    return spark.createDataFrame(out, ROSTER_EXTRACT_SCHEMA)
