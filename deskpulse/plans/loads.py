"""Stateful loads: landing, clean-batch reloads, fact-day reloads, the daily refresh and control tables.

Every load here is repeatable: running it twice with the same inputs leaves
the same stored tables (see :class:`~deskpulse.sources.warehouse.Warehouse`
for the write patterns). The daily refresh writes the audit row last and the
stored state of each step before the next step reads it, so a failure stops
the run with the earlier steps' tables intact and the watermark unmoved.
"""

from __future__ import annotations

import time
from datetime import date, datetime, time as dtime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import as_date, landed_on, utc_date, utc_instant
from ..operators import alerts, cleaning, dimensions, facts, runlog, scoring
from ..sources.files import as_roster_extract
from ..sources.schemas import EXTRA_TABLES, TABLES, conform, spec
from ..sources.tables import TICKET_FEED_SCHEMA
from ..sources.warehouse import Warehouse
from .ticket_table import TicketTable

TRANSFORM_PIPELINE = runlog.TRANSFORM_PIPELINE
# Hour (UTC) by which the morning's feeds have landed and the transform starts.
TRANSFORM_HOUR_UTC = 7


# --------------------------------------------------------------------------- warehouse setup


def init_warehouse(warehouse: Warehouse) -> DataFrame:
    """Create the raw, clean, gold and control layers with every typed table.

    Existing tables are left alone. The priority dimension is seeded with its
    four rows and the watermark table with one row per source at 2024-01-01
    (status ``INIT``). Returns a catalogue: layer, table, columns, partitioning.
    """
    spark = warehouse.spark
    for s in list(TABLES.values()) + list(EXTRA_TABLES.values()):
        if warehouse.exists(s.layer, s.name):
            continue
        if s.name == "dim_priority":
            rows = conform(dimensions.build_priority_dim(spark), s.name)
        elif s.name == "source_marks":
            rows = initial_source_marks(spark)
        else:
            rows = spark.createDataFrame([], s.schema)
        if s.versioned:
            warehouse.write_version(rows, s.layer, s.name)
        else:
            warehouse.overwrite(rows, s.layer, s.name, list(s.partition_by))
    catalogue = [
        (s.layer, s.name, len(s.schema.fields), ",".join(s.partition_by) or None, s.versioned)
        for s in list(TABLES.values()) + list(EXTRA_TABLES.values())
    ]
    return spark.createDataFrame(
        catalogue, "layer string, table_name string, column_count int, partitioned_by string, versioned boolean"
    )


INITIAL_MARK = datetime(2024, 1, 1, tzinfo=timezone.utc)
MARKED_SOURCES = ["call_extract", "ticket_extract", "employee_extract"]


def initial_source_marks(spark: SparkSession) -> DataFrame:
    """One mark per source at 2024-01-01 00:00 UTC, status INIT, nothing processed."""
    rows = spark.createDataFrame([(n,) for n in MARKED_SOURCES], "pipeline_name string")
    return conform(
        rows.select(
            "pipeline_name",
            utc_instant(INITIAL_MARK).alias("last_successful_run"),
            F.lit("INIT").alias("last_run_status"),
            F.lit(0).cast("bigint").alias("records_processed"),
            utc_instant(INITIAL_MARK).alias("updated_at"),
        ),
        "source_marks",
    )


# --------------------------------------------------------------------------- landing


# In landed CSV an unquoted empty field is NULL and a quoted "" is empty text;
# the conventional \N also reads as NULL.
NULL_MARKER = "\\N"


def read_landed_tickets(spark: SparkSession, path: str) -> DataFrame:
    """Landed ticket CSV files with a header row, every business column read as text.

    Quoted fields may span lines, so long free-text ticket types stay whole;
    surrounding spaces are kept because the raw layer stores text as landed.
    The header must list the columns in schema order, or the read fails.
    """
    return (
        spark.read.schema(TICKET_FEED_SCHEMA)
        .option("header", True)
        .option("enforceSchema", False)
        .option("nullValue", NULL_MARKER)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


# Landed-file value of rows that come from a table rather than from landed files.
WHOLE_TABLE = "(table)"


def land_feed(warehouse: Warehouse, landed: DataFrame, table: str) -> None:
    """Store landed rows in the raw layer, unchanged, partitioned by landing day and landed file.

    ``landed`` may carry a ``landed_file`` column naming the file each row was
    read from (the streaming readers add it). Each landed file owns its own
    partitions, so landing the same files again replaces them with identical rows
    instead of adding duplicates, whatever the rows' own ``source_file`` text says
    (it may be missing). Rows read from a table are appended unless the raw layer
    already has their ``raw_id`` for that landing day.
    """
    s = spec(table)
    rows = landed.withColumn("load_date", utc_date("loaded_at"))
    if "landed_file" not in landed.columns:
        there = warehouse.read_or_empty(s.layer, s.name, s.schema).select("load_date", "raw_id")
        if not there.isEmpty():  # a first landing has nothing to compare, so its rows are shuffled only for the write
            rows = rows.join(there, ["load_date", "raw_id"], "left_anti")
        rows = rows.withColumn("landed_file", F.lit(WHOLE_TABLE))
        warehouse.append(conform(rows, table), s.layer, s.name, list(s.partition_by))
        return
    # a task reads whole files or blocks of one, so its rows are grouped by landed file already
    warehouse.overwrite_partitions(conform(rows, table), s.layer, s.name, list(s.partition_by), grouped=True)


def land_files(warehouse: Warehouse, rows: DataFrame, table: str) -> None:
    """Land the rows of delivered files (see :mod:`~deskpulse.sources.files`) that are not in the raw table yet."""
    s = spec(table)
    there = warehouse.read_or_empty(s.layer, s.name, s.schema)
    new = rows.join(F.broadcast(there.select("landed_file").distinct()), "landed_file", "left_anti")
    last_id = there.agg(F.coalesce(F.max("raw_id"), F.lit(0)).alias("n")).first()["n"]
    land_feed(warehouse, new.withColumn("raw_id", F.col("raw_id") + last_id), table)


def read_raw(warehouse: Warehouse, table: str) -> DataFrame:
    """The raw table as landed: the feed's own columns plus the landing date."""
    s = spec(table)
    return warehouse.read(s.layer, s.name, s.schema).select(*[c for c in s.schema.fieldNames() if c != "landed_file"])


# --------------------------------------------------------------------------- clean batches


def reload_clean_calls(warehouse: Warehouse, raw_calls: DataFrame, load_date: date | str) -> DataFrame:
    """Rebuild the clean call rows of one load date (de-duplicated within that batch only)."""
    day = as_date(load_date)
    batch = cleaning.clean_calls(raw_calls.where(landed_on("loaded_at", day)))
    warehouse.replace_partitions(conform(batch.withColumn("load_date", F.lit(day)), "calls"), "clean", "calls", "load_date", [day])
    return read_clean(warehouse, "calls").where(F.col("load_date") == F.lit(day)).drop("load_date")


def reload_clean_tickets(warehouse: Warehouse, raw_tickets: DataFrame, load_date: date | str) -> DataFrame:
    """Rebuild the clean ticket rows of one load date (ticket ids de-duplicated within that batch only)."""
    day = as_date(load_date)
    batch = cleaning.clean_tickets(raw_tickets.where(landed_on("loaded_at", day))).withColumn("load_date", F.lit(day))
    tickets = TicketTable(warehouse)
    tickets.add(batch, [day])
    return tickets.versions().where(F.col("load_date") == F.lit(day)).select(*cleaning.TICKET_COLUMNS)


def backfill_clean(warehouse: Warehouse, raw_calls: DataFrame, raw_tickets: DataFrame) -> None:
    """Clean every load date of the raw layer in one pass.

    Calls are de-duplicated within their load, tickets when they are read (see :func:`write_clean_tickets`).
    """
    store_clean_calls(warehouse, raw_calls)
    store_clean_tickets(warehouse, raw_tickets)


def store_clean_calls(warehouse: Warehouse, raw_calls: DataFrame) -> None:
    """Write the clean call rows of every load date present, and their quarantined rows."""
    write_clean_calls(warehouse, raw_calls)
    store_quarantine(warehouse, raw_calls, None)


def write_clean_calls(warehouse: Warehouse, raw_calls: DataFrame) -> None:
    """Write the clean call rows of every load date present."""
    calls = keep_latest_per_load(cleaning.validate_calls(_typed_calls(raw_calls)), ["agent_id", "call_date"])
    warehouse.overwrite_partitions(conform(calls, "calls"), "clean", "calls", ["load_date"])


def store_clean_tickets(warehouse: Warehouse, raw_tickets: DataFrame) -> None:
    """Write the clean ticket rows of every load date present, and their quarantined rows."""
    write_clean_tickets(warehouse, raw_tickets)
    store_quarantine(warehouse, None, raw_tickets)


def write_clean_tickets(warehouse: Warehouse, raw_tickets: DataFrame) -> None:
    """Write the clean ticket versions of every load date present.

    The table keeps versions, and every reader takes the latest one of all loads. That choice also settles
    repeats within a load, so the rows are shuffled once here, by business date, and not by ticket as well.
    """
    versions = cleaning.check_ticket_sla(cleaning.ticket_versions(raw_tickets))
    TicketTable(warehouse).add(versions.select(*cleaning.TICKET_COLUMNS, utc_date("loaded_at").alias("load_date")))


def store_quarantine(warehouse: Warehouse, raw_calls: DataFrame | None, raw_tickets: DataFrame | None,
                     day: date | None = None) -> None:
    """Write the dropped or flagged rows of the given feeds, partitioned by feed and load date.

    With ``day`` the rows are those of one load, and a feed without bad rows that day is cleared.
    """
    spark = warehouse.spark
    empty_calls = spark.createDataFrame([], spec("call_feed").schema).drop("load_date")
    empty_tickets = spark.createDataFrame([], spec("ticket_feed").schema).drop("load_date")
    bad = cleaning.quarantine_rows(
        raw_calls if raw_calls is not None else empty_calls,
        raw_tickets if raw_tickets is not None else empty_tickets,
    ).withColumn("load_date", utc_date("loaded_at"))
    bad = conform(bad, "quarantine")
    if day is None:
        warehouse.overwrite_partitions(bad, "clean", "quarantine", ["feed", "load_date"])
        return
    for feed in ("calls", "tickets"):
        rows = bad.where(F.col("feed") == feed).drop("feed")
        warehouse.replace_partitions(rows, "clean", f"quarantine/feed={feed}", "load_date", [day])


def read_quarantine(warehouse: Warehouse) -> DataFrame:
    s = spec("quarantine")
    return warehouse.read(s.layer, s.name, s.schema).select("feed", "raw_id", "reason", "loaded_at")


def _typed_calls(raw_calls: DataFrame) -> DataFrame:
    return cleaning.type_call_rows(raw_calls).where(
        F.col("agent_id").isNotNull() & F.col("call_date").isNotNull()
    ).withColumn("load_date", utc_date("loaded_at"))


def keep_latest_per_load(df: DataFrame, keys: list[str]) -> DataFrame:
    """Batch-wise de-duplication: the latest version of each key within each load date."""
    return cleaning.keep_latest(df, ["load_date", *keys])


def read_clean(warehouse: Warehouse, table: str) -> DataFrame:
    s = spec(table)
    return warehouse.read(s.layer, s.name, s.schema).select(*s.schema.fieldNames())


def current_clean_calls(warehouse: Warehouse) -> DataFrame:
    """Clean calls across all loads: the latest landed version of each agent-day."""
    return cleaning.keep_latest(read_clean(warehouse, "calls"), ["agent_id", "call_date"]).drop("load_date")


def current_clean_tickets(warehouse: Warehouse) -> DataFrame:
    """Clean tickets across all loads: the latest landed version of each ticket id."""
    return TicketTable(warehouse).current().drop("load_date")


# --------------------------------------------------------------------------- facts by business date


def reload_fact_days(warehouse: Warehouse, rows: DataFrame, table: str, days: list[date]) -> None:
    """Replace the stored business dates ``days`` of a fact table with ``rows`` (other dates untouched)."""
    s = spec(table)
    warehouse.replace_partitions(conform(rows, table), s.layer, s.name, "date_sk", _date_keys(days))


def _date_keys(days: list[date]) -> list[int]:
    return sorted({int(d.strftime("%Y%m%d")) for d in days})


def read_fact(warehouse: Warehouse, table: str) -> DataFrame:
    s = spec(table)
    return warehouse.read(s.layer, s.name, s.schema)


# --------------------------------------------------------------------------- daily refresh


def transform_cutoff(run_date: date) -> datetime:
    return datetime.combine(run_date, dtime(TRANSFORM_HOUR_UTC), tzinfo=timezone.utc)


def bootstrap(warehouse: Warehouse, landed_calls: DataFrame, landed_tickets: DataFrame, landed_roster: DataFrame,
              agent_dim: DataFrame, department_dim: DataFrame, run_date: date, land_raw: bool = True) -> None:
    """Prepare a new warehouse for ``run_date``: tables, earlier clean batches, prior dimensions.

    Rows landed on or after ``run_date`` 07:00 UTC are not part of the state
    the refresh of ``run_date`` may see. With ``land_raw`` the raw rows are
    also stored in the warehouse's raw layer; without it the refresh is given
    the landed tables directly (see :func:`daily_refresh`).
    """
    init_warehouse(warehouse)
    cutoff = utc_instant(transform_cutoff(run_date))
    calls = landed_calls.where(F.col("loaded_at") < cutoff)
    tickets = landed_tickets.where(F.col("loaded_at") < cutoff)
    if land_raw:
        land_feed(warehouse, calls, "call_feed")
        land_feed(warehouse, tickets, "ticket_feed")
        roster = conform(landed_roster.where(F.col("loaded_at") < cutoff).withColumn("load_date", utc_date("loaded_at")), "roster_extract")
        warehouse.overwrite(roster, "raw", "roster_extract", ["load_date"])
    earlier = utc_instant(datetime.combine(run_date, dtime(0), tzinfo=timezone.utc))
    backfill_clean(warehouse, calls.where(F.col("loaded_at") < earlier), tickets.where(F.col("loaded_at") < earlier))
    warehouse.write_version(conform(agent_dim, "dim_agent"), "gold", "dim_agent")
    warehouse.write_version(conform(department_dim, "dim_department"), "gold", "dim_department")


def daily_refresh(warehouse: Warehouse, run_date: date | str, landed: dict[str, DataFrame] | None = None) -> DataFrame:
    """The daily transform for ``run_date``; returns the KPI rows written.

    The feeds and roster are read from the warehouse's raw layer, or from
    ``landed`` (``call_feed``, ``ticket_feed``, ``roster_extract``) when the
    landed tables live elsewhere; only rows landed before 07:00 UTC count.

    Steps, each stored before the next reads it: clean the day's load (and
    quarantine its bad rows); clean the roster; upsert the agent and department
    dimensions; add the calendar years of the dates to load; reload the
    call and ticket facts and the KPI fact for yesterday and for every business
    date that received late rows in the day's load. One audit row is appended:
    SUCCESS with the number of KPI rows, or FAILED with the error, after which
    the remaining steps do not run.
    """
    day = as_date(run_date)
    started = time.monotonic()
    try:
        source = landed or {t: read_raw(warehouse, t) for t in ("call_feed", "ticket_feed", "roster_extract")}
        cutoff = utc_instant(transform_cutoff(day))
        raw_calls = source["call_feed"].where(F.col("loaded_at") < cutoff)
        raw_tickets = source["ticket_feed"].where(F.col("loaded_at") < cutoff)
        raw_roster = source["roster_extract"].where(F.col("loaded_at") < cutoff)

        reload_clean_calls(warehouse, raw_calls, day)
        reload_clean_tickets(warehouse, raw_tickets, day)
        store_quarantine(warehouse, raw_calls.where(landed_on("loaded_at", day)), raw_tickets.where(landed_on("loaded_at", day)), day)
        refresh_dimensions(warehouse, raw_roster, day)
        touched = dates_to_score(raw_calls, raw_tickets, day)
        scored = score_dates(warehouse, touched)
    except Exception as err:
        log_run(warehouse, TRANSFORM_PIPELINE, day, "FAILED", None, str(err), started)
        raise
    log_run(warehouse, TRANSFORM_PIPELINE, day, "SUCCESS", scored, None, started)
    return read_scores(warehouse, touched)


def refresh_dimensions(warehouse: Warehouse, raw_roster: DataFrame, day: date) -> None:
    """Store the current roster and new versions of the agent and department dimensions."""
    warehouse.write_version(conform(cleaning.clean_roster(raw_roster, day), "roster"), "clean", "roster")
    roster = read_clean(warehouse, "roster")
    agents = dimensions.upsert_agent_dim(read_fact(warehouse, "dim_agent"), roster, day)
    warehouse.write_version(conform(agents, "dim_agent"), "gold", "dim_agent")
    departments = dimensions.upsert_department_dim(read_fact(warehouse, "dim_department"), roster)
    warehouse.write_version(conform(departments, "dim_department"), "gold", "dim_department")


def score_dates(warehouse: Warehouse, days: list[date]) -> int:
    """Replace the facts and KPI rows of business dates from the stored clean tables; return the KPI rows written.

    A date that no longer has rows is cleared; other dates are untouched.
    """
    ensure_date_dim(warehouse, {d.year for d in days})
    date_dim = read_fact(warehouse, "dim_date")
    keys = facts.agent_keys(
        read_fact(warehouse, "dim_agent"), read_clean(warehouse, "roster"), read_fact(warehouse, "dim_department")
    )
    calls = current_clean_calls(warehouse).where(F.col("call_date").isin(days))
    tickets = TicketTable(warehouse).current_on(days)
    reload_fact_days(warehouse, facts.load_call_fact(calls, keys, date_dim), "fact_calls", days)
    ticket_fact = facts.load_ticket_fact(tickets, keys, date_dim, read_fact(warehouse, "dim_priority"))
    reload_fact_days(warehouse, ticket_fact, "fact_tickets", days)

    on_days = F.col("date_sk").isin(_date_keys(days))
    kpi = scoring.score_agents_daily(
        read_fact(warehouse, "fact_calls").where(on_days), read_fact(warehouse, "fact_tickets").where(on_days)
    )
    reload_fact_days(warehouse, kpi, "fact_agent_kpi", days)
    return read_scores(warehouse, days).count()


def read_scores(warehouse: Warehouse, days: list[date]) -> DataFrame:
    """Stored KPI rows of the given business dates."""
    return read_fact(warehouse, "fact_agent_kpi").where(F.col("date_sk").isin(_date_keys(days))).select(*scoring.KPI_COLUMNS)


def rescore_date_range(warehouse: Warehouse, first: date | str, last: date | str) -> DataFrame:
    """Score every business date from ``first`` to ``last`` again, as after a change of rules; return their KPI rows.

    Reads the stored clean tables and dimensions, not the raw feeds. The run is logged.
    """
    start, end = as_date(first), as_date(last)
    days = [start + timedelta(days=i) for i in range((end - start).days + 1)]
    today = datetime.now(timezone.utc).date()
    started = time.monotonic()
    try:
        scored = score_dates(warehouse, days)
    except Exception as err:
        log_run(warehouse, runlog.RESCORE_PIPELINE, today, "FAILED", None, str(err), started)
        raise
    log_run(warehouse, runlog.RESCORE_PIPELINE, today, "SUCCESS", scored, None, started)
    return read_scores(warehouse, days)


def first_load(warehouse: Warehouse, call_files: DataFrame, ticket_files: DataFrame, roster_file: DataFrame,
               agent_dim: DataFrame, department_dim: DataFrame, run_date: date, first: date, last: date) -> DataFrame:
    """Fill a new warehouse from delivered files and score every business date from ``first`` to ``last``.

    The files are read with :mod:`~deskpulse.sources.files`; the dimensions are those of an earlier system.
    """
    init_warehouse(warehouse)
    warehouse.write_version(conform(agent_dim, "dim_agent"), "gold", "dim_agent")
    warehouse.write_version(conform(department_dim, "dim_department"), "gold", "dim_department")
    land_files(warehouse, call_files, "call_feed")
    land_files(warehouse, ticket_files, "ticket_feed")
    backfill_clean(warehouse, read_raw(warehouse, "call_feed"), read_raw(warehouse, "ticket_feed"))
    refresh_dimensions(warehouse, as_roster_extract(roster_file), run_date)
    return rescore_date_range(warehouse, first, last)


def dates_to_score(raw_calls: DataFrame, raw_tickets: DataFrame, run_date: date) -> list[date]:
    """Yesterday plus every business date that received late rows in the load of ``run_date``.

    The late-date list is one small aggregate of one day's load; it is
    collected because it decides which partitions the refresh rewrites.
    """
    late = runlog.late_rows_by_date(raw_calls, raw_tickets, run_date).select("business_date")
    days = {r.business_date for r in late.collect()}
    days.add(run_date - timedelta(days=1))
    return sorted(days)


def ensure_date_dim(warehouse: Warehouse, years: set[int]) -> None:
    """Add the calendar of each of ``years`` that is not loaded yet."""
    stored = read_fact(warehouse, "dim_date")
    loaded = {r.year_number for r in stored.select("year_number").distinct().collect()}
    for year in sorted(years - loaded):
        days = dimensions.build_date_dim(warehouse.spark, date(year, 1, 1), date(year, 12, 31))
        warehouse.replace_partitions(conform(days, "dim_date"), "gold", "dim_date", "year_number", [year])


def log_run(warehouse: Warehouse, pipeline: str, run_date: date, status: str, records: int | None,
            error: str | None, started: float, cutoff: datetime | None = None) -> None:
    """Append one audit row; the id is the next number after the log's largest.

    ``cutoff`` is the time up to which an extract took rows.
    """
    spark = warehouse.spark
    s = spec("run_log")
    log = warehouse.read_or_empty(s.layer, s.name, s.schema)
    next_id = log.agg(F.coalesce(F.max("audit_id"), F.lit(0)).alias("m")).first()["m"] + 1
    row = spark.createDataFrame(
        [(next_id, pipeline, run_date, status, records, error, int(time.monotonic() - started))],
        "audit_id bigint, pipeline_name string, run_date date, status string, records_loaded bigint, "
        "error_message string, duration_sec int",
    ).withColumns({"logged_at": F.current_timestamp(), "cutoff": utc_instant(cutoff) if cutoff else F.lit(None)})
    warehouse.append(conform(row, "run_log"), s.layer, s.name)


# --------------------------------------------------------------------------- control tables


# Raw table and time column of each source that the extract reads.
EXTRACTS = {
    "call_extract": ("call_feed", "loaded_at"),
    "ticket_extract": ("ticket_feed", "loaded_at"),
    runlog.EMPLOYEE_SOURCE: ("roster_extract", "modified_date"),
}


def read_marks(warehouse: Warehouse) -> DataFrame:
    """The marks table; a missing one is an error, never an empty start."""
    s = spec("source_marks")
    if not warehouse.exists(s.layer, s.name):
        raise FileNotFoundError("the source marks table does not exist; initialise the warehouse first")
    return warehouse.read(s.layer, s.name, s.schema)


def extract_sources(warehouse: Warehouse, sources: dict[str, DataFrame], cutoff: datetime) -> DataFrame:
    """Append what is new in each source up to ``cutoff`` to the raw tables; return the advanced marks.

    ``sources`` holds the rows of each source by its name in the marks table. The marks move
    in one step after all rows are stored, so a failed run leaves them; the next run
    leaves out the rows that the failed one had stored. Every run is logged.
    """
    started = time.monotonic()
    day = as_date(cutoff.date())
    try:
        marks = read_marks(warehouse)
        at = {r["pipeline_name"]: r["at"] for r in marks.select("pipeline_name", F.unix_micros("last_successful_run").alias("at")).collect()}
        taken = {}
        for name in [n for n in sources if n in at]:
            table, changed = EXTRACTS[name]
            rows = runlog.rows_since_mark(sources[name], changed, marks, name, cutoff)
            taken[name] = rows.count()
            _append_extract(warehouse, rows, table, runlog.after_mark(changed, at[name]))
        new_marks = runlog.marks_after_extract(marks, cutoff, taken, datetime.now(timezone.utc))
        warehouse.write_version(conform(new_marks, "source_marks"), "control", "source_marks")
    except Exception as err:
        log_run(warehouse, runlog.EXTRACT_PIPELINE, day, "FAILED", None, str(err), started)
        raise
    log_run(warehouse, runlog.EXTRACT_PIPELINE, day, "SUCCESS", sum(taken.values()), None, started, cutoff)
    return read_marks(warehouse)


def _append_extract(warehouse: Warehouse, rows: DataFrame, table: str, after_mark: Column) -> None:
    """Append extracted rows, less those that a failed run stored after the same mark (repeats counted)."""
    s = spec(table)
    left_over = warehouse.read_or_empty(s.layer, s.name, s.schema).where(after_mark).select(*rows.columns)
    if not left_over.isEmpty():
        rows = rows.exceptAll(left_over)
    rows = rows.withColumns({"load_date": utc_date("loaded_at"), "landed_file": F.lit(WHOLE_TABLE)})
    warehouse.append(conform(rows, table), s.layer, s.name, list(s.partition_by))


def extract_roster(warehouse: Warehouse, hr_source: DataFrame, cutoff: datetime) -> DataFrame:
    """The extract run of the HR source alone."""
    return extract_sources(warehouse, {runlog.EMPLOYEE_SOURCE: hr_source}, cutoff)


def advance_marks(warehouse: Warehouse, run_log: DataFrame) -> DataFrame:
    """Write the marks advanced by the extract runs in ``run_log`` as a new version; returns them.

    A missing marks table is an error, never an empty start.
    """
    marks = read_marks(warehouse)
    warehouse.write_version(conform(runlog.advance_watermarks(marks, run_log), "source_marks"), "control", "source_marks")
    return read_marks(warehouse)


def send_sla_digest(warehouse: Warehouse, clean_tickets: DataFrame, roster: DataFrame, run_date: date | str) -> DataFrame:
    """Build yesterday's SLA alert digest and put it in the outbox (nothing when no agent is flagged).

    The outbox is partitioned by run date and the day's partition is replaced,
    so a rerun leaves one message, not two.
    """
    day = as_date(run_date)
    alert = alerts.sla_breach_alert(clean_tickets, roster, day - timedelta(days=1))
    digest = alerts.sla_alert_digest(alert, day)
    s = spec("outbox")
    warehouse.replace_partitions(conform(digest, "outbox"), s.layer, s.name, "run_date", [day])
    return warehouse.read(s.layer, s.name, s.schema).where(F.col("run_date") == F.lit(day)).select(*s.schema.fieldNames())

