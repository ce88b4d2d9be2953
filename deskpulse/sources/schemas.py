"""Typed schemas of the warehouse's fifteen tables, with their column defaults.

One registry drives table creation (:func:`deskpulse.plans.loads.init_warehouse`)
and schema enforcement on write (:func:`conform`): every write is cast to the
registered types, and a missing column takes its default, so a table's schema
cannot drift with the data.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import CALL_FEED_SCHEMA, ROSTER_EXTRACT_SCHEMA, TICKET_FEED_SCHEMA


_SIMPLE_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
    "array<string>": T.ArrayType(T.StringType()),
}


def _type(text: str) -> T.DataType:
    if text.startswith("decimal("):
        precision, scale = text[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[text]


def _schema(columns: str) -> T.StructType:
    """A schema from ``"name type, name type, ..."`` (types as in the list above, plus ``decimal(p,s)``)."""
    fields = []
    for part in re.split(r",\s*(?![0-9]+\))", columns.strip()):
        name, type_text = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _type(type_text.strip()), True))
    return T.StructType(fields)


@dataclass(frozen=True)
class TableSpec:
    layer: str
    name: str
    schema: T.StructType
    partition_by: tuple[str, ...] = ()
    # Column defaults as SQL literals, applied when a write lacks the column.
    defaults: dict[str, str] = field(default_factory=dict)
    versioned: bool = False


def _with(schema: T.StructType, *extra: str) -> T.StructType:
    out = T.StructType(list(schema.fields))
    for ddl in extra:
        for f in _schema(ddl).fields:
            out = out.add(f)
    return out


TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in [
        # raw layer: landed text, partitioned by landing day and file
        TableSpec("raw", "call_feed", _with(CALL_FEED_SCHEMA, "load_date date, landed_file string"), ("load_date", "landed_file")),
        TableSpec("raw", "ticket_feed", _with(TICKET_FEED_SCHEMA, "load_date date, landed_file string"), ("load_date", "landed_file")),
        TableSpec("raw", "roster_extract", _with(ROSTER_EXTRACT_SCHEMA, "load_date date"), ("load_date",)),
        # control layer
        TableSpec(
            "control",
            "run_log",
            _schema(
                "audit_id bigint, pipeline_name string, run_date date, status string, records_loaded bigint, "
                "error_message string, duration_sec int, logged_at timestamp, cutoff timestamp"
            ),
        ),
        TableSpec(
            "control",
            "source_marks",
            _schema(
                "pipeline_name string, last_successful_run timestamp, last_run_status string, "
                "records_processed bigint, updated_at timestamp"
            ),
            defaults={"last_run_status": "'INIT'", "records_processed": "0"},
            versioned=True,
        ),
        # clean layer
        TableSpec(
            "clean",
            "calls",
            _schema(
                "agent_id int, call_date date, calls_offered int, calls_handled int, calls_abandoned int, "
                "avg_handle_time_sec int, avg_hold_time_sec int, csat_score decimal(4,2), "
                "abandonment_rate decimal(5,4), handle_rate decimal(5,4), is_valid boolean, "
                "validation_notes string, raw_id bigint, loaded_at timestamp, load_date date"
            ),
            ("load_date",),
            defaults={
                "calls_offered": "0", "calls_handled": "0", "calls_abandoned": "0",
                "avg_handle_time_sec": "0", "avg_hold_time_sec": "0", "is_valid": "true",
            },
        ),
        TableSpec(
            "clean",
            "tickets",
            _schema(
                "raw_id bigint, source_ticket_id string, agent_id int, priority string, "
                "ticket_type string, status string, resolution_time_hrs decimal(6,2), sla_target_hrs decimal(6,2), "
                "csat_rating decimal(3,1), is_sla_met boolean, sla_breach_hrs decimal(6,2), is_valid boolean, "
                "loaded_at timestamp, load_date date, load_run bigint, ticket_date date"
            ),
            ("ticket_date",),
            defaults={"is_sla_met": "false", "sla_breach_hrs": "0", "is_valid": "true"},
        ),
        TableSpec(
            "clean",
            "roster",
            _schema(
                "employee_id int, employee_name string, department string, job_role string, hire_date date, "
                "monthly_income decimal(10,2), is_active boolean, tenure_days int, modified_date timestamp"
            ),
            defaults={"is_active": "true"},
            versioned=True,
        ),
        # gold layer: dimensions
        TableSpec(
            "gold",
            "dim_agent",
            _schema(
                "agent_sk bigint, agent_id bigint, agent_name string, department string, job_role string, "
                "hire_date date, tenure_days int, tenure_band string, monthly_income decimal(10,2), "
                "is_active boolean, effective_from date, is_current boolean"
            ),
            defaults={"is_active": "true", "is_current": "true"},
            versioned=True,
        ),
        TableSpec(
            "gold",
            "dim_date",
            _schema(
                "date_sk int, full_date date, day_of_week int, day_name string, is_weekday boolean, "
                "week_number int, month_number int, month_name string, quarter_number int, "
                "quarter_label string, year_number int"
            ),
            ("year_number",),
        ),
        TableSpec(
            "gold",
            "dim_department",
            _schema(
                "dept_sk bigint, department_name string, business_unit string, team_lead string, "
                "sla_target_pct decimal(5,2), headcount_target int"
            ),
            defaults={"business_unit": "'Customer Service'", "sla_target_pct": "90.00"},
            versioned=True,
        ),
        TableSpec(
            "gold",
            "dim_priority",
            _schema("priority_sk int, priority_name string, sla_hours int, priority_weight decimal(3,2)"),
        ),
        # gold layer: facts, partitioned by business date
        TableSpec(
            "gold",
            "fact_calls",
            _schema(
                "agent_sk bigint, dept_sk bigint, calls_offered int, calls_handled int, calls_abandoned int, "
                "avg_handle_time_sec int, avg_hold_time_sec int, csat_score decimal(4,2), "
                "abandonment_rate decimal(5,4), handle_rate decimal(5,4), date_sk int"
            ),
            ("date_sk",),
        ),
        TableSpec(
            "gold",
            "fact_tickets",
            _schema(
                "agent_sk bigint, dept_sk bigint, priority_sk int, tickets_assigned int, tickets_resolved int, "
                "tickets_breached int, avg_resolution_hrs decimal(6,2), avg_sla_target_hrs decimal(6,2), "
                "avg_csat_rating decimal(3,1), sla_compliance_rate decimal(5,4), date_sk int"
            ),
            ("date_sk",),
            defaults={"tickets_assigned": "0", "tickets_resolved": "0", "tickets_breached": "0"},
        ),
        TableSpec(
            "gold",
            "fact_agent_kpi",
            _schema(
                "agent_sk bigint, dept_sk bigint, call_handle_score decimal(5,2), csat_score_norm decimal(5,2), "
                "sla_compliance_score decimal(5,2), ticket_volume_score decimal(5,2), efficiency_score decimal(5,2), "
                "agent_performance_score decimal(5,2), performance_band string, rank_in_department int, "
                "rank_overall int, date_sk int"
            ),
            ("date_sk",),
        ),
    ]
}

# Tables outside the fifteen: rows set aside by cleaning, and messages waiting for delivery.
EXTRA_TABLES: dict[str, TableSpec] = {
    "quarantine": TableSpec(
        "clean",
        "quarantine",
        _schema("raw_id bigint, reason string, loaded_at timestamp, feed string, load_date date"),
        ("feed", "load_date"),
    ),
    "outbox": TableSpec(
        "control",
        "outbox",
        _schema("alert_count bigint, agent_names array<string>, message string, run_date date"),
        ("run_date",),
    ),
}


def spec(name: str) -> TableSpec:
    return TABLES.get(name) or EXTRA_TABLES[name]


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast ``df`` to the registered schema of table ``name``, filling missing columns with defaults."""
    s = spec(name)
    cols: list[Column] = []
    for f in s.schema.fields:
        if f.name in df.columns:
            c = F.col(f.name)
        elif f.name in s.defaults:
            c = F.expr(s.defaults[f.name])
        else:
            c = F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)
