"""An alarm for every working day whose transform did not succeed in time.

The run log is watched as a stream. Nobody logs a run that never happened, so every
logged row, of whatever pipeline, also tells the time: once it is past a day's deadline,
that day is decided. What is known of undecided days is the stream's keyed state, one
small record for the watched pipeline, and survives restarts with the checkpoint.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import date, datetime, time, timedelta, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..operators.runlog import TRANSFORM_PIPELINE
from ..sources.warehouse import Warehouse

REPORTS_DUE = time(8, 30)
ALARMS = "run_alarms"
ALARM_SCHEMA = "run_date date, deadline timestamp, attempts bigint, last_error string"


def _deadline(day: date) -> datetime:
    return datetime.combine(day, REPORTS_DUE, tzinfo=timezone.utc)


class Watch:
    """Decides working days in order; ``runs`` has attempts, success and last error of undecided days."""

    def __init__(self, next_day: date, runs: dict[str, list] | None = None):
        self.next_day, self.runs = next_day, runs or {}

    def see(self, logged_at: datetime, run_date: date | None, status: str, error: str | None) -> Iterator[tuple]:
        """Take in one row of the log, in order; ``run_date`` is None for other pipelines. Yields alarms."""
        while _deadline(self.next_day) < logged_at:
            attempts, succeeded, last_error = self.runs.pop(self.next_day.isoformat(), [0, False, None])
            if self.next_day.weekday() < 5 and not succeeded:
                yield self.next_day, _deadline(self.next_day), attempts, last_error
            self.next_day += timedelta(days=1)
        if run_date is not None and run_date >= self.next_day:
            attempts, succeeded, _ = self.runs.get(run_date.isoformat(), [0, False, None])
            self.runs[run_date.isoformat()] = [attempts + 1, succeeded or status == "SUCCESS", error]


def missing_run_alarms(run_log: DataFrame, since: date, pipeline: str = TRANSFORM_PIPELINE) -> DataFrame:
    """A stream of alarms: working days from ``since`` on without a success of ``pipeline`` by 08:30 UTC.

    ``run_log`` streams the log in the order of ``logged_at``. attempts and last_error are those
    up to the deadline. A later success withdraws no alarm.
    """

    def decide(_key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(parts)).sort_values(["micros", "audit_id"])
        watch = Watch(date.fromisoformat(state.get[0]), json.loads(state.get[1])) if state.exists else Watch(since)
        alarms = []
        for row in rows.itertuples():
            logged = datetime.fromtimestamp(row.micros // 1_000_000, timezone.utc) + timedelta(microseconds=row.micros % 1_000_000)
            alarms += watch.see(logged, row.run_date if row.watched else None, row.status, row.error_message)
        state.update((watch.next_day.isoformat(), json.dumps(watch.runs)))
        yield pd.DataFrame(
            [(day, int(deadline.timestamp()), attempts, error) for day, deadline, attempts, error in alarms],
            columns=["run_date", "deadline", "attempts", "last_error"],
        )

    rows = run_log.select(
        F.lit(pipeline).alias("pipeline"), (F.col("pipeline_name") == pipeline).alias("watched"),
        "audit_id", "run_date", "status", "error_message", F.unix_micros("logged_at").alias("micros"),
    )
    alarms = rows.groupBy("pipeline").applyInPandasWithState(
        decide, "run_date date, deadline bigint, attempts bigint, last_error string", "next_day string, runs string",
        "append", GroupStateTimeout.NoTimeout,
    )
    return alarms.withColumn("deadline", F.timestamp_seconds("deadline"))


def store_alarms(alarms: DataFrame, warehouse: Warehouse, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start storing alarms, one per day: a batch that is replayed replaces its own alarms."""

    def on_batch(batch: DataFrame, _batch_id: int) -> None:
        warehouse.overwrite_partitions(batch, "control", ALARMS, ["run_date"])

    writer = alarms.writeStream.foreachBatch(on_batch).outputMode("append").option("checkpointLocation", checkpoint_dir).queryName("store_run_alarms")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_alarms(warehouse: Warehouse) -> DataFrame:
    schema = warehouse.spark.createDataFrame([], ALARM_SCHEMA).schema
    return warehouse.read_or_empty("control", ALARMS, schema).select(*schema.fieldNames())
