"""Raw-to-clean transforms: typing, validation and de-duplication of the feeds.

Each feed is typed in one projection (so every text is parsed once), rows
whose key cannot be parsed are dropped, the rest are validated and the latest
landed version of each key wins. Rows that are dropped or flagged are also
returned by :func:`quarantine_rows` with the reason, so nothing is lost silently.

De-duplication is a window per business key: Spark shuffles by
the key only, and keys are small (an agent-day, a ticket id), so no single key
can concentrate the feed in one task. Ticket rows without an id are never
de-duplicated and skip the window entirely, so a flood of id-less rows does not
land in one partition.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import dec, ratio
from ..functions.parsing import (
    as_date,
    landed_on,
    clean_text,
    parse_business_date,
    parse_decimal,
    parse_flag,
    parse_id,
    parse_int,
    parse_roster_date,
)

CALL_COLUMNS = [
    "agent_id", "call_date", "calls_offered", "calls_handled", "calls_abandoned",
    "avg_handle_time_sec", "avg_hold_time_sec", "csat_score", "abandonment_rate",
    "handle_rate", "is_valid", "validation_notes", "raw_id", "loaded_at",
]

TICKET_COLUMNS = [
    "raw_id", "source_ticket_id", "agent_id", "ticket_date", "priority", "ticket_type",
    "status", "resolution_time_hrs", "sla_target_hrs", "csat_rating", "is_sla_met",
    "sla_breach_hrs", "is_valid", "loaded_at",
]

ROSTER_COLUMNS = [
    "employee_id", "employee_name", "department", "job_role", "hire_date",
    "monthly_income", "is_active", "tenure_days", "modified_date",
]

# Validation notes of a clean call row, in the order they are tested.
NOTE_NEGATIVE_OFFERED = "Negative calls_offered"
NOTE_HANDLED_OVER_OFFERED = "Handled > Offered"
NOTE_OUT_OF_RANGE = "Out of range"
NOTE_OK = "OK"

# Reasons for a quarantined row that cleaning drops.
REASON_BAD_AGENT = "Invalid agent_id"
REASON_BAD_DATE = "Invalid date format"
REASON_NEGATIVE_HOURS = "Negative resolution_time_hrs"

# Words of 64 bits in the filter that finds tickets sent more than once; each is a row of two numbers that every executor gets.
RESENT_WORDS = 1 << 20


def _latest_first() -> list[Column]:
    return [F.col("loaded_at").desc(), F.col("raw_id").desc()]


def keep_latest(df: DataFrame, keys: list[str | Column]) -> DataFrame:
    """One row per key: latest ``loaded_at``, then largest ``raw_id``.

    The latest row is the one with none before it. A filter on ``row_number`` would say the same, but
    for that Spark also sorts all rows before the shuffle, which spills and drops hardly any of them.
    """
    w = Window.partitionBy(*keys).orderBy(*_latest_first())
    return df.withColumn("_later", F.lag(F.lit(True)).over(w)).where("_later IS NULL").drop("_later")


# --------------------------------------------------------------------------- calls


def _with_call_keys(feed: DataFrame) -> DataFrame:
    return feed.withColumns({"agent_id": parse_id("agent_id"), "call_date": parse_business_date("call_date")})


def type_call_rows(feed: DataFrame) -> DataFrame:
    """Parse every landed call row; keys that fail to parse are NULL, nothing is dropped.

    Adds the parsed-but-not-zero-filled counts (``_offered`` ...), used by the
    validation rules, which look at values before zero-filling.
    """
    return _type_call_values(_with_call_keys(feed))


def _type_call_values(keyed: DataFrame) -> DataFrame:
    return keyed.select(
        "raw_id",
        "loaded_at",
        "agent_id",
        "call_date",
        parse_int("calls_offered").alias("_offered"),
        parse_int("calls_handled").alias("_handled"),
        parse_int("calls_abandoned").alias("_abandoned"),
        parse_int("avg_handle_time_sec").alias("_aht"),
        parse_int("avg_hold_time_sec").alias("_hold"),
        parse_decimal("csat_score", 4, 2).alias("csat_score"),
    )


def validate_calls(typed: DataFrame) -> DataFrame:
    """Zero-fill counts, compute the two rates and the validation note of each typed call row."""
    offered = F.coalesce(F.col("_offered"), F.lit(0))
    handled = F.coalesce(F.col("_handled"), F.lit(0))
    abandoned = F.coalesce(F.col("_abandoned"), F.lit(0))

    def rate(numerator: Column) -> Column:
        exact = F.when(offered > 0, ratio(numerator, offered)).otherwise(dec(0))
        return F.round(exact, 4)

    out = typed.select(
        "*",
        offered.alias("calls_offered"),
        handled.alias("calls_handled"),
        abandoned.alias("calls_abandoned"),
        F.coalesce(F.col("_aht"), F.lit(0)).alias("avg_handle_time_sec"),
        F.coalesce(F.col("_hold"), F.lit(0)).alias("avg_hold_time_sec"),
        rate(abandoned).alias("_abandonment_rate"),
        rate(handled).alias("_handle_rate"),
    )
    out_of_range = (
        (F.abs("_abandonment_rate") >= 10)
        | (F.abs("_handle_rate") >= 10)
        | (F.col("csat_score") >= 50)
        | F.col("_aht").between(-24, -1)
    )
    note = (
        F.when(F.col("_offered") < 0, NOTE_NEGATIVE_OFFERED)
        .when(F.col("_handled") > F.col("_offered"), NOTE_HANDLED_OVER_OFFERED)
        .when(out_of_range, NOTE_OUT_OF_RANGE)
        .otherwise(NOTE_OK)
    )
    return out.select(
        "*",
        F.col("_abandonment_rate").try_cast("decimal(5,4)").alias("abandonment_rate"),
        F.col("_handle_rate").try_cast("decimal(5,4)").alias("handle_rate"),
        note.alias("validation_notes"),
    ).withColumn("is_valid", F.col("validation_notes") == NOTE_OK)


def clean_calls(feed: DataFrame) -> DataFrame:
    """Clean call table: one typed, validated row per (agent_id, call_date).

    Rows whose agent or date does not parse are dropped; flagged rows stay with
    ``is_valid`` false and their note. The latest landed version of an agent-day wins.
    Only the keys are parsed before the one shuffle, so the other columns are parsed
    by all tasks even if the feed is a single row group.
    """
    keyed = _with_call_keys(feed).where(F.col("agent_id").isNotNull() & F.col("call_date").isNotNull())
    typed = _type_call_values(keyed.repartition("agent_id", "call_date"))
    return keep_latest(validate_calls(typed), ["agent_id", "call_date"]).select(*CALL_COLUMNS)


def call_batch(feed: DataFrame, load_date: date | str) -> DataFrame:
    """Feed rows landed on one UTC date (the rows of one daily load)."""
    return feed.where(landed_on("loaded_at", load_date))


# --------------------------------------------------------------------------- tickets


def type_ticket_rows(feed: DataFrame) -> DataFrame:
    """Parse and normalise every landed ticket row; nothing is dropped here."""
    return _type_ticket_values(_with_ticket_id(feed))


def _with_ticket_id(feed: DataFrame) -> DataFrame:
    return feed.withColumn("source_ticket_id", clean_text("ticket_id"))


def _type_ticket_values(keyed: DataFrame) -> DataFrame:
    hours = parse_decimal("resolution_time_hrs", 6, 2)
    target = parse_decimal("sla_target_hrs", 6, 2)
    return keyed.select(
        "raw_id",
        "source_ticket_id",
        parse_id("agent_id").alias("agent_id"),
        parse_business_date("ticket_date").alias("ticket_date"),
        F.upper(clean_text("priority")).alias("priority"),
        clean_text("ticket_type").alias("ticket_type"),
        F.upper(clean_text("status")).alias("status"),
        hours.alias("resolution_time_hrs"),
        target.alias("sla_target_hrs"),
        parse_decimal("csat_rating", 3, 1).alias("csat_rating"),
        "loaded_at",
    )


def check_ticket_sla(typed: DataFrame) -> DataFrame:
    """SLA met / breach hours / validity of typed tickets. Status is ignored.

    Met when hours <= the row's own target; a NULL on either side is not met.
    Only a negative resolution time makes a ticket invalid.
    """
    hours, target = F.col("resolution_time_hrs"), F.col("sla_target_hrs")
    return typed.select(
        "*",
        F.coalesce(hours <= target, F.lit(False)).alias("is_sla_met"),
        F.when(hours > target, (hours - target).try_cast("decimal(6,2)"))
        .otherwise(dec("0.00"))
        .cast("decimal(6,2)")
        .alias("sla_breach_hrs"),
        F.coalesce(hours >= 0, F.lit(True)).alias("is_valid"),
    )


def clean_tickets(feed: DataFrame) -> DataFrame:
    """Clean ticket table: typed, SLA-checked tickets, latest version of each ticket id.

    Rows whose agent or date does not parse are dropped. Rows without a ticket
    id all stay. Invalid rows (negative hours) stay, flagged. The feed is shuffled
    once, by ticket id (rows without one by their own number), and parsed after that.
    """
    keyed = _with_ticket_id(feed).repartition(*ticket_version_key())
    typed = check_ticket_sla(_type_ticket_values(keyed)).where(
        F.col("agent_id").isNotNull() & F.col("ticket_date").isNotNull()
    )
    return keep_latest_ticket(typed).select(*TICKET_COLUMNS)


def ticket_versions(feed: DataFrame) -> DataFrame:
    """Every typed version of every ticket; rows whose agent or date does not parse are dropped."""
    return type_ticket_rows(feed).where(F.col("agent_id").isNotNull() & F.col("ticket_date").isNotNull())


def ticket_version_key() -> list[Column]:
    """De-duplication key of a ticket row: its id, or the row itself when it has no id.

    Rows without an id each form their own group (keyed by their unique
    ``raw_id``), so they all survive and are spread by hash like any other key
    instead of meeting in one NULL group.
    """
    return [F.col("source_ticket_id"), F.when(F.col("source_ticket_id").isNull(), F.col("raw_id"))]


def keep_latest_ticket(df: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """The latest landed version of each ticket id; rows without an id are all kept."""
    return keep_latest(df, [*(extra_keys or []), *ticket_version_key()])


def latest_stored_tickets(versions: DataFrame) -> DataFrame:
    """The same rows as :func:`keep_latest_ticket`, for versions that are cheap to read several times.

    Few tickets are sent again. Only hashes of the ticket ids are shuffled to find these; a filter of fixed
    size then tells which rows may have another version, and only those are shuffled and compared. A ticket
    that shares its bit with a re-sent one is compared too, which changes nothing.
    """
    key = F.xxhash64(*ticket_version_key())
    slot = F.pmod(key, F.lit(64 * RESENT_WORDS))
    word, bit = F.shiftright(slot, 6), F.expr("shiftleft(1L, CAST(_slot % 64 AS INT))")
    same = Window.partitionBy("_key").orderBy("_key")
    resent = (
        versions.select(key.alias("_key")).withColumn("_again", F.lag(F.lit(True)).over(same)).where("_again")
        .select(F.pmod("_key", F.lit(64 * RESENT_WORDS)).alias("_slot"))
        .groupBy(F.shiftright("_slot", 6).alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    )
    marked = versions.withColumns({"_slot": slot, "_word": word}).join(F.broadcast(resent), "_word", "left")
    is_resent = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
    once = marked.where(~is_resent).select(*versions.columns)
    return once.unionByName(keep_latest_ticket(marked.where(is_resent).select(*versions.columns)))


# --------------------------------------------------------------------------- roster


def type_roster_rows(extract: DataFrame, run_date: date | str) -> DataFrame:
    """Parse every roster version; rows without a valid id, name or department are dropped."""
    hire = parse_roster_date("hire_date")
    return extract.select(
        parse_id("employee_id").alias("employee_id"),
        clean_text("employee_name").alias("employee_name"),
        clean_text("department").alias("department"),
        clean_text("job_role").alias("job_role"),
        hire.alias("hire_date"),
        parse_decimal("monthly_income", 10, 2).alias("monthly_income"),
        parse_flag("is_active").alias("is_active"),
        F.datediff(F.lit(as_date(run_date)), hire).alias("tenure_days"),
        "modified_date",
        "loaded_at",
    ).where(
        F.col("employee_id").isNotNull() & F.col("employee_name").isNotNull() & F.col("department").isNotNull()
    )


def clean_roster(extract: DataFrame, run_date: date | str) -> DataFrame:
    """Current roster: one row per employee, the version with the latest ``modified_date``.

    ``tenure_days`` is counted to ``run_date``. A missing or unknown active flag means active.
    """
    typed = type_roster_rows(extract, run_date)
    w = Window.partitionBy("employee_id").orderBy(F.col("modified_date").desc(), F.col("loaded_at").desc())
    return (
        typed.withColumn("_version", F.row_number().over(w))
        .where("_version = 1")
        .select(*ROSTER_COLUMNS)
    )


# --------------------------------------------------------------------------- quarantine


def _drop_reason(agent: str, day: str) -> Column:
    return F.when(F.col(agent).isNull(), REASON_BAD_AGENT).when(F.col(day).isNull(), REASON_BAD_DATE)


def quarantine_rows(call_feed: DataFrame, ticket_feed: DataFrame) -> DataFrame:
    """Every landed row that cleaning drops or flags, with the first reason that applies.

    Applied before de-duplication: a flagged row is listed even when a later
    version supersedes it. Columns: feed, raw_id, reason, loaded_at.
    """
    calls = validate_calls(type_call_rows(call_feed)).select(
        F.lit("calls").alias("feed"),
        "raw_id",
        F.coalesce(
            _drop_reason("agent_id", "call_date"),
            F.when(F.col("validation_notes") != NOTE_OK, F.col("validation_notes")),
        ).alias("reason"),
        "loaded_at",
    )
    tickets = check_ticket_sla(type_ticket_rows(ticket_feed)).select(
        F.lit("tickets").alias("feed"),
        "raw_id",
        F.coalesce(
            _drop_reason("agent_id", "ticket_date"),
            F.when(~F.col("is_valid"), F.lit(REASON_NEGATIVE_HOURS)),
        ).alias("reason"),
        "loaded_at",
    )
    return calls.unionByName(tickets).where(F.col("reason").isNotNull())
