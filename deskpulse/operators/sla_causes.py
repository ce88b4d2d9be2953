"""Why a department's SLA compliance changed: better handling, or another mix of tickets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import month_start
from .measures import roster_attributes


def _half_up(value: Column) -> Column:
    """Six places, half up; rounding to 12 places first removes the noise of binary fractions."""
    return F.round(value.cast("decimal(30,12)"), 6).cast("decimal(12,6)")


def sla_change_causes(clean_tickets: DataFrame, roster: DataFrame) -> DataFrame:
    """Split each monthly change of a department's SLA compliance over its priorities.

    The rate effect of a priority is the change of its own compliance, weighted by its mean
    share of the tickets. The mix effect is the change of its share, weighted by how far its
    mean compliance lies from the department's. Together they add up to the change. A
    priority missing in one month has no share there and the compliance of the other month.
    Months without tickets in the calendar month before are left out.
    """
    per_agent = clean_tickets.groupBy("agent_id", month_start(F.col("ticket_date")).alias("month"), "priority").agg(
        F.count("*").alias("n"), F.count_if("is_sla_met").alias("met")
    )
    months = per_agent.join(roster_attributes(roster), "agent_id", "left").groupBy("department", "month", "priority")
    months = months.agg(F.sum("n").alias("n"), F.sum("met").alias("met"))

    # each month's counts appear once as this month's and once, a month later, as the previous one's
    names, none = ["n1", "met1", "n0", "met0"], F.lit(0).cast("bigint")

    def counts(month: Column, *values: Column) -> Column:
        return F.struct(month.alias("month"), *[value.alias(name) for name, value in zip(names, values, strict=True)])

    n, met = F.col("n"), F.col("met")
    now, then = counts(F.col("month"), n, met, none, none), counts(F.add_months("month", 1), none, none, n, met)
    both = months.select("department", "priority", F.inline(F.array(now, then))).groupBy("department", "month", "priority")
    both = both.agg(*[F.sum(name).alias(name) for name in names])
    of_month = Window.partitionBy("department", "month")
    both = both.select("*", *[F.sum(name).over(of_month).alias(f"all_{name}") for name in names]).where("all_n1 > 0 AND all_n0 > 0")

    share1, share0 = F.col("n1") / F.col("all_n1"), F.col("n0") / F.col("all_n0")
    found1, found0 = (F.try_divide(F.col(met) * 100.0, F.col(n)) for met, n in (("met1", "n1"), ("met0", "n0")))
    rate1, rate0 = F.coalesce(found1, found0), F.coalesce(found0, found1)
    whole1, whole0 = F.col("all_met1") * 100.0 / F.col("all_n1"), F.col("all_met0") * 100.0 / F.col("all_n0")
    return both.select(
        "department",
        "month",
        "priority",
        F.col("n1").alias("tickets"),
        _half_up((rate1 - rate0) * (share1 + share0) / 2).alias("rate_effect"),
        _half_up((share1 - share0) * ((rate1 + rate0) / 2 - (whole1 + whole0) / 2)).alias("mix_effect"),
    )
