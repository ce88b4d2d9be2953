"""Dimension loads: agent (type-1 upsert), department, date and priority; agent type-2 history.

Upserts are expressed as joins that produce the whole new dimension, because
Parquet has no ``MERGE``: the caller writes the result to a new version and
never overwrites the version it read. Surrogate keys of existing members never
change; new members get ``max(key) + rank`` from :func:`append_keys`, which
ranks without pulling all new members into a single task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import date_key, day_name, month_name, quarter_label, sunday_week_number
from ..functions.labels import tenure_band
from ..functions.numeric import dec
from ..functions.parsing import as_date, utc_date
from .common import attach_scalars

AGENT_DIM_COLUMNS = [
    "agent_sk", "agent_id", "agent_name", "department", "job_role", "hire_date", "tenure_days",
    "tenure_band", "monthly_income", "is_active", "effective_from", "is_current",
]
DEPARTMENT_DIM_COLUMNS = [
    "dept_sk", "department_name", "business_unit", "team_lead", "sla_target_pct", "headcount_target",
]
DATE_DIM_COLUMNS = [
    "date_sk", "full_date", "day_of_week", "day_name", "is_weekday", "week_number", "month_number",
    "month_name", "quarter_number", "quarter_label", "year_number",
]

# Defaults of a department created from the roster.
DEFAULT_BUSINESS_UNIT = "Customer Service"
DEFAULT_SLA_TARGET_PCT = "90.00"

# Ticket priorities: name, SLA hours and weight.
PRIORITIES = [("Critical", 4, "1.00"), ("High", 8, "0.75"), ("Medium", 24, "0.50"), ("Low", 72, "0.25")]

# Attributes a type-1 upsert overwrites on the current agent row (NULLs included).
AGENT_TYPE1_COLUMNS = [
    "agent_name", "department", "job_role", "tenure_days", "tenure_band", "monthly_income", "is_active",
]


# Consecutive ids that are numbered together.
KEY_RANGE = 10_000


def append_keys(new_rows: DataFrame, order_col: str, offset: Column | int, key_name: str) -> DataFrame:
    """Give each new row ``offset + rank by order_col`` as ``key_name`` (ranks 1, 2, ...).

    ``order_col`` must be unique among ``new_rows``. Rows are numbered within ranges
    of the column's own values (10,000 consecutive numbers, or texts with the same
    first two characters), and a running sum of the ranges' sizes gives where each
    range starts. Both depend on the values alone, not on how Spark partitions them.
    """
    value = F.col(order_col)
    if new_rows.schema[order_col].dataType.typeName() == "string":
        key_range = F.substring(value, 1, 2)
    else:
        key_range = F.floor(value / KEY_RANGE)
    ranged = new_rows.withColumn("_range", key_range)
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    offset_col = offset if isinstance(offset, Column) else F.lit(offset)
    position = F.row_number().over(Window.partitionBy("_range").orderBy(order_col))
    return (
        ranged.withColumn("_pos", position)
        .join(starts, "_range")
        .withColumn(key_name, (offset_col + F.col("_before") + F.col("_pos")).cast("bigint"))
        .drop("_range", "_pos", "_before")
    )


def _max_key(dim: DataFrame, key: str) -> DataFrame:
    """One-row frame holding the largest existing key (0 for an empty dimension)."""
    return dim.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint").alias("_max_key"))


# --------------------------------------------------------------------------- agent


def upsert_agent_dim(agent_dim: DataFrame, roster: DataFrame, run_date: date | str) -> DataFrame:
    """Type-1 upsert of the clean roster into the agent dimension; returns the whole new dimension.

    A current row of a roster employee takes the roster's attributes (NULLs
    overwrite); key, agent id, hire date, effective date and current flag stay.
    Non-current rows and agents absent from the roster are unchanged. Roster
    employees without a current row are added as current with fresh keys.
    """
    src = roster.select(
        F.col("employee_id").cast("bigint").alias("agent_id"),
        F.col("employee_name").alias("agent_name"),
        "department",
        "job_role",
        "hire_date",
        F.col("tenure_days").cast("int").alias("tenure_days"),
        tenure_band(F.col("tenure_days")).alias("tenure_band"),
        F.col("monthly_income").cast("decimal(10,2)").alias("monthly_income"),
        "is_active",
    )
    current = agent_dim.where(F.col("is_current"))
    history = agent_dim.where(~F.col("is_current"))

    src_prefixed = src.select([F.col(c).alias(f"src_{c}") for c in src.columns])
    joined = current.join(src_prefixed, current["agent_id"] == src_prefixed["src_agent_id"], "left")
    matched = F.col("src_agent_id").isNotNull()
    updated_current = joined.select(
        *[
            (F.when(matched, F.col(f"src_{c}")).otherwise(F.col(c)) if c in AGENT_TYPE1_COLUMNS else F.col(c)).alias(c)
            for c in AGENT_DIM_COLUMNS
        ]
    )

    new_members = src.join(current.select("agent_id"), "agent_id", "left_anti")
    max_key = _max_key(agent_dim, "agent_sk")
    added = append_keys(attach_scalars(new_members, max_key), "agent_id", F.col("_max_key"), "agent_sk")
    added = added.select(
        "agent_sk", "agent_id", "agent_name", "department", "job_role", "hire_date", "tenure_days",
        "tenure_band", "monthly_income", "is_active",
        F.lit(as_date(run_date)).alias("effective_from"),
        F.lit(True).alias("is_current"),
    )
    return conform_agent_dim(history).unionByName(conform_agent_dim(updated_current)).unionByName(
        conform_agent_dim(added)
    )


def conform_agent_dim(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("agent_sk").cast("bigint"),
        F.col("agent_id").cast("bigint"),
        F.col("agent_name").cast("string"),
        F.col("department").cast("string"),
        F.col("job_role").cast("string"),
        F.col("hire_date").cast("date"),
        F.col("tenure_days").cast("int"),
        F.col("tenure_band").cast("string"),
        F.col("monthly_income").cast("decimal(10,2)"),
        F.col("is_active").cast("boolean"),
        F.col("effective_from").cast("date"),
        F.col("is_current").cast("boolean"),
    )


# --------------------------------------------------------------------------- department


def department_key(name: Column | str) -> Column:
    """Matching key of a department name: trimmed, upper case."""
    c = F.col(name) if isinstance(name, str) else name
    return F.upper(F.trim(c))


def upsert_department_dim(department_dim: DataFrame, roster: DataFrame) -> DataFrame:
    """Upsert the roster's non-NULL departments (matched ignoring case); returns the whole dimension.

    Matched rows get the default business unit and SLA target and keep key, name,
    team lead and headcount target. Unmatched roster departments are added once,
    spelled as their smallest spelling, with fresh keys.
    """
    roster_depts = (
        roster.where(F.col("department").isNotNull())
        .groupBy(department_key("department").alias("_dkey"))
        .agg(F.min("department").alias("department_name"))
    )
    existing = department_dim.withColumn("_dkey", department_key("department_name"))
    matched = existing.join(roster_depts.select("_dkey").withColumn("_hit", F.lit(True)), "_dkey", "left")
    updated = matched.select(
        "dept_sk",
        "department_name",
        F.when(F.col("_hit"), F.lit(DEFAULT_BUSINESS_UNIT)).otherwise(F.col("business_unit")).alias("business_unit"),
        "team_lead",
        F.when(F.col("_hit"), dec(DEFAULT_SLA_TARGET_PCT)).otherwise(F.col("sla_target_pct")).alias("sla_target_pct"),
        "headcount_target",
    )
    new_depts = roster_depts.join(existing.select("_dkey"), "_dkey", "left_anti")
    max_key = _max_key(department_dim, "dept_sk")
    added = append_keys(
        attach_scalars(new_depts, max_key), "department_name", F.col("_max_key"), "dept_sk"
    ).select(
        "dept_sk",
        "department_name",
        F.lit(DEFAULT_BUSINESS_UNIT).alias("business_unit"),
        F.lit(None).cast("string").alias("team_lead"),
        dec(DEFAULT_SLA_TARGET_PCT).alias("sla_target_pct"),
        F.lit(None).cast("int").alias("headcount_target"),
    )
    return conform_department_dim(updated).unionByName(conform_department_dim(added))


def conform_department_dim(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("dept_sk").cast("bigint"),
        F.col("department_name").cast("string"),
        F.col("business_unit").cast("string"),
        F.col("team_lead").cast("string"),
        F.col("sla_target_pct").cast("decimal(5,2)"),
        F.col("headcount_target").cast("int"),
    )


# --------------------------------------------------------------------------- date and priority


def build_date_dim(spark: SparkSession, start: date | str, end: date | str) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with calendar attributes.

    Sunday is weekday 1; names are in full; quarters read ``Q1 2024``.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(as_date(start)), F.lit(as_date(end)))).alias("full_date")
    )
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_sk"),
        d,
        F.dayofweek(d).alias("day_of_week"),
        day_name(d).alias("day_name"),
        (~F.dayofweek(d).isin(1, 7)).alias("is_weekday"),
        sunday_week_number(d).alias("week_number"),
        F.month(d).alias("month_number"),
        month_name(d).alias("month_name"),
        F.quarter(d).alias("quarter_number"),
        quarter_label(d).alias("quarter_label"),
        F.year(d).alias("year_number"),
    )


def build_priority_dim(spark: SparkSession) -> DataFrame:
    """The four ticket priorities with keys 1 to 4, SLA hours and weight."""
    rows = [(i + 1, name, hours, weight) for i, (name, hours, weight) in enumerate(PRIORITIES)]
    return spark.createDataFrame(
        rows, "priority_sk int, priority_name string, sla_hours int, weight string"
    ).select(
        "priority_sk", "priority_name", "sla_hours", F.col("weight").cast("decimal(3,2)").alias("priority_weight")
    )


# --------------------------------------------------------------------------- type-2 history


HISTORY_ATTRIBUTES = ["employee_name", "department", "job_role", "monthly_income", "is_active"]


def agent_history_scd2(typed_roster: DataFrame) -> DataFrame:
    """Type-2 history of each employee from all roster versions.

    ``typed_roster`` holds every parsed roster version (see
    ``cleaning.type_roster_rows``). Exact repeats count once; a version whose
    tracked attributes equal the previous kept version is merged into it; each
    kept version is valid from its ``modified_date`` to the next one's.
    """
    return _numbered_history(typed_roster).drop("version_number")


def department_periods(typed_roster: DataFrame) -> DataFrame:
    """The department each agent worked in, as periods of days: from ``from_day`` until before ``until_day``.

    The version in force at the end of a day (UTC) counts for the whole day. The first
    period has no start and the last no end, so every day lies in exactly one period.
    """
    return _numbered_history(typed_roster).select(
        F.col("employee_id").alias("agent_id"),
        department_key("department").alias("department"),
        F.when(F.col("version_number") > 1, utc_date("valid_from")).alias("from_day"),
        utc_date("valid_to").alias("until_day"),
    )


def _numbered_history(typed_roster: DataFrame) -> DataFrame:
    versions = typed_roster.select("employee_id", *HISTORY_ATTRIBUTES, "modified_date", "loaded_at").distinct()
    order = Window.partitionBy("employee_id").orderBy("modified_date", "loaded_at")
    prev_same = None
    for c in HISTORY_ATTRIBUTES:
        same = F.lag(F.col(c)).over(order).eqNullSafe(F.col(c))
        prev_same = same if prev_same is None else (prev_same & same)
    first = F.row_number().over(order) == 1
    kept = versions.withColumn("_keep", first | ~F.coalesce(prev_same, F.lit(False))).where("_keep")
    return kept.select(
        "employee_id",
        *HISTORY_ATTRIBUTES,
        F.col("modified_date").alias("valid_from"),
        F.lead("modified_date").over(order).alias("valid_to"),
        F.row_number().over(order).alias("version_number"),
    ).withColumn("is_current", F.col("valid_to").isNull())
