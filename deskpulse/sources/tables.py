"""Schemas of the landed inputs and a reader for a folder of Parquet tables.

Feeds are always read with an explicit schema in which every business column
is text: types are never inferred, and a source that starts sending numbers
in a new spelling cannot change a column's type. Only the landing metadata
(row id, landing time, file) is typed.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


CALL_BUSINESS_COLUMNS = [
    "agent_id", "call_date", "calls_offered", "calls_handled", "calls_abandoned",
    "avg_handle_time_sec", "avg_hold_time_sec", "csat_score",
]
TICKET_BUSINESS_COLUMNS = [
    "ticket_id", "agent_id", "ticket_date", "priority", "ticket_type", "status",
    "resolution_time_hrs", "sla_target_hrs", "csat_rating",
]
ROSTER_BUSINESS_COLUMNS = [
    "employee_id", "employee_name", "department", "job_role", "hire_date", "monthly_income", "is_active",
]

CALL_FEED_SCHEMA = T.StructType(
    [T.StructField("raw_id", T.LongType(), True)]
    + _text(*CALL_BUSINESS_COLUMNS)
    + [T.StructField("loaded_at", T.TimestampType(), True), T.StructField("source_file", T.StringType(), True)]
)
TICKET_FEED_SCHEMA = T.StructType(
    [T.StructField("raw_id", T.LongType(), True)]
    + _text(*TICKET_BUSINESS_COLUMNS)
    + [T.StructField("loaded_at", T.TimestampType(), True), T.StructField("source_file", T.StringType(), True)]
)
ROSTER_EXTRACT_SCHEMA = T.StructType(
    _text(*ROSTER_BUSINESS_COLUMNS)
    + [T.StructField("modified_date", T.TimestampType(), True), T.StructField("loaded_at", T.TimestampType(), True)]
)

SCHEMAS = {
    "call_feed": CALL_FEED_SCHEMA,
    "ticket_feed": TICKET_FEED_SCHEMA,
    "roster_extract": ROSTER_EXTRACT_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; the feeds and the roster extract with their all-text schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


@dataclass
class SourceTables:
    """The landed inputs of one warehouse, read lazily from a folder of Parquet tables."""

    spark: SparkSession
    root: str

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        df = read_table(self.spark, self.root, name)
        self.__dict__[name] = df
        return df
