"""Dimension loads: tenure bands, type-1 upsert, department upsert, calendar, keys and type-2 history."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from conftest import roster_rows, utc
from pyspark.sql import functions as F

from deskpulse.functions.labels import tenure_band
from deskpulse.operators import cleaning, dimensions
from deskpulse.sources.schemas import TABLES, spec


def test_tenure_bands(spark):
    df = spark.createDataFrame([(364,), (365,), (1095,), (1825,), (None,)], "d int")
    assert [r.b for r in df.select(tenure_band(F.col("d")).alias("b")).collect()] == ["<1yr", "1-3yr", "3-5yr", "5+yr", "5+yr"]


def test_date_dimension_2024(spark):
    d = {r.full_date: r for r in dimensions.build_date_dim(spark, "2024-01-01", "2024-12-31").collect()}
    assert len(d) == 366
    assert d[date(2024, 1, 6)].week_number == 1 and d[date(2024, 1, 7)].week_number == 2
    assert d[date(2024, 12, 31)].week_number == 53
    jan7 = d[date(2024, 1, 7)]
    assert (jan7.day_of_week, jan7.day_name, jan7.is_weekday, jan7.date_sk) == (1, "Sunday", False, 20240107)
    assert (d[date(2024, 2, 14)].quarter_label, d[date(2024, 2, 14)].month_name) == ("Q1 2024", "February")


def _agent_dim(spark, rows):
    return spark.createDataFrame(rows, TABLES["dim_agent"].schema)


def test_type1_upsert_keeps_keys_and_history(spark):
    dim = _agent_dim(spark, [
        (1, 101, "Old Name", "Billing", "Trainee", date(2020, 1, 1), 100, "<1yr", Decimal("1.00"), True, date(2020, 1, 1), True),
        (2, 101, "Older Name", "Billing", "Trainee", date(2020, 1, 1), 50, "<1yr", Decimal("1.00"), True, date(2019, 1, 1), False),
        (5, 105, "Absent", "Billing", "Lead", date(2015, 1, 1), 9, "<1yr", Decimal("1.00"), True, date(2015, 1, 1), True),
    ])
    roster = cleaning.clean_roster(roster_rows(spark, [
        {"employee_id": "101", "employee_name": "New Name", "department": "Tech", "job_role": None, "hire_date": "2021-05-05"},
        {"employee_id": "103", "employee_name": "Hire B"},
        {"employee_id": "102", "employee_name": "Hire A"},
    ]), "2024-07-01")
    out = {(r.agent_sk): r for r in dimensions.upsert_agent_dim(dim, roster, "2024-07-01").collect()}
    assert set(out) == {1, 2, 5, 6, 7}
    assert (out[1].agent_name, out[1].department, out[1].job_role, out[1].hire_date) == ("New Name", "Tech", None, date(2020, 1, 1))
    assert out[2].agent_name == "Older Name" and out[5].agent_name == "Absent"
    assert (out[6].agent_id, out[7].agent_id) == (102, 103)
    assert out[6].effective_from == date(2024, 7, 1) and out[6].is_current


def test_department_upsert(spark):
    dims = spark.createDataFrame(
        [(1, "Billing Desk", "Growth", "Lead A", Decimal("85.00"), 10), (4, "Retention", "Growth", None, Decimal("95.00"), None)],
        TABLES["dim_department"].schema,
    )
    roster = cleaning.clean_roster(roster_rows(spark, [
        {"employee_id": "1", "department": "BILLING DESK"},
        {"employee_id": "2", "department": "social care"},
        {"employee_id": "3", "department": "Social Care"},
    ]), "2024-07-01")
    out = {r.dept_sk: r for r in dimensions.upsert_department_dim(dims, roster).collect()}
    assert (out[1].business_unit, out[1].sla_target_pct, out[1].team_lead, out[1].headcount_target) == (
        "Customer Service", Decimal("90.00"), "Lead A", 10)
    assert (out[4].business_unit, out[4].sla_target_pct) == ("Growth", Decimal("95.00"))
    assert out[5].department_name == "Social Care" and len(out) == 3


def test_append_keys_are_dense_across_partitions(spark):
    new = spark.range(0, 500).select((F.col("id") * 7 % 1000).alias("k")).distinct()
    keyed = dimensions.append_keys(new, "k", 40, "sk").collect()
    by_key = sorted(keyed, key=lambda r: r.k)
    assert [r.sk for r in by_key] == list(range(41, 41 + len(by_key)))


def test_new_agents_get_the_largest_key_plus_their_rank(spark):
    ids = spark.range(1, 20_001).select((F.col("id") * 37).alias("n"))
    roster = cleaning.clean_roster(ids.select(
        F.col("n").cast("string").alias("employee_id"), F.lit("Name").alias("employee_name"), F.lit("Billing").alias("department"),
        F.lit("Agent").alias("job_role"), F.lit("01/02/2023").alias("hire_date"), F.lit("100").alias("monthly_income"),
        F.lit("1").alias("is_active"), F.current_timestamp().alias("modified_date"), F.current_timestamp().alias("loaded_at"),
    ), "2024-07-01")
    before = spark.createDataFrame([], spec("dim_agent").schema)
    for partitions in ("8", "50"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        rows = dimensions.upsert_agent_dim(before, roster, "2024-07-01").select("agent_id", "agent_sk").collect()
        assert sorted((r.agent_id, r.agent_sk) for r in rows) == [(37 * k, k) for k in range(1, 20_001)]
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_type2_history(spark):
    extract = roster_rows(spark, [
        {"employee_id": "7", "department": "Billing", "modified_date": utc(2024, 1, 1)},
        {"employee_id": "7", "department": "Billing", "modified_date": utc(2024, 1, 1)},   # exact repeat
        {"employee_id": "7", "department": "Billing", "modified_date": utc(2024, 2, 1)},   # no tracked change
        {"employee_id": "7", "department": "Tech", "modified_date": utc(2024, 3, 1)},
        {"employee_id": "7", "department": "Billing", "modified_date": utc(2024, 4, 1)},
    ])
    rows = sorted(dimensions.agent_history_scd2(cleaning.type_roster_rows(extract, "2024-07-01")).collect(), key=lambda r: r.valid_from)
    assert [r.department for r in rows] == ["Billing", "Tech", "Billing"]
    assert rows[0].valid_to == rows[1].valid_from and rows[-1].valid_to is None and rows[-1].is_current
