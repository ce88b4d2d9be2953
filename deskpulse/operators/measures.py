"""Dashboard measures evaluated at any grain: department, agent, name, day, week or month.

A measure is a named aggregate whose value depends on the grain and filters a
report picks. Here every measure is derived from additive partial aggregates:

1. Each feed is reduced to one row per (agent_id, day) of sums and counts. The
   call table already has that grain; tickets are aggregated map-side first, so a
   hot agent's tickets collapse before any shuffle.
2. Agent-day partials of both feeds are stacked (``unionByName``) and left-joined
   to the roster at agent grain for department and name.
3. A report groups the stacked partials by its grain in one aggregation and
   applies the measure formulas below to the sums.

Calls and tickets are never joined row by row, which would multiply counts,
and no full outer join on nullable keys is needed: a grain with only calls
simply has zero ticket partials. ``div0`` ratios are 0 on an empty
denominator; plain means are NULL there and read as 0 when composed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import AT_RISK_HANDLE_RATE, BREACH_COST_USD, DEFAULT_WEIGHTS, ScoreWeights
from ..functions.calendar import month_start, period_start, sunday_week_number
from ..functions.labels import (
    aht_status,
    performance_band,
    score_colour,
    sla_bar_colour,
    sla_status_label,
    sla_traffic_light,
    trend_arrow,
)
from ..functions.numeric import dec, div0, div0_double, round_to
from .dimensions import department_key

CALL_PARTIALS = ["offered", "handled", "abandoned", "aht_sum", "call_rows", "csat_points", "low_handle_days"]
TICKET_PARTIALS = ["tickets", "met", "resolved", "rating_sum", "rating_n", "tickets_with_id"]
PARTIALS = CALL_PARTIALS + TICKET_PARTIALS


def call_partials(clean_calls: DataFrame) -> DataFrame:
    """Agent-day call partials; the clean call table is already one row per agent-day."""
    return clean_calls.select(
        "agent_id",
        F.col("call_date").alias("day"),
        F.col("calls_offered").cast("bigint").alias("offered"),
        F.col("calls_handled").cast("bigint").alias("handled"),
        F.col("calls_abandoned").cast("bigint").alias("abandoned"),
        F.col("avg_handle_time_sec").cast("bigint").alias("aht_sum"),
        F.lit(1).cast("bigint").alias("call_rows"),
        (F.coalesce(F.col("csat_score"), dec(3)) * 20).cast("decimal(20,2)").alias("csat_points"),
        F.when(F.col("handle_rate") < dec(AT_RISK_HANDLE_RATE), 1).otherwise(0).cast("bigint").alias("low_handle_days"),
    )


def ticket_partials(clean_tickets: DataFrame) -> DataFrame:
    """Agent-day ticket partials (pre-aggregated, so skewed agents shrink map-side)."""
    return clean_tickets.groupBy("agent_id", F.col("ticket_date").alias("day")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("is_sla_met")).alias("met"),
        F.count_if(F.col("status") == "RESOLVED").alias("resolved"),
        F.sum("csat_rating").cast("decimal(20,1)").alias("rating_sum"),
        F.count("csat_rating").alias("rating_n"),
        F.count("source_ticket_id").alias("tickets_with_id"),
    )


def _zero(name: str) -> Column:
    if name == "csat_points":
        return dec("0.00").cast("decimal(20,2)").alias(name)
    if name == "rating_sum":
        return dec("0.0").cast("decimal(20,1)").alias(name)
    return F.lit(0).cast("bigint").alias(name)


def stacked_partials(calls: DataFrame | None, tickets: DataFrame | None) -> DataFrame:
    """Call and ticket agent-day partials in one frame, the other side's columns zero; a side may be left out."""
    sides = []
    if calls is not None:
        zeros = [_zero(n) for n in TICKET_PARTIALS]
        sides.append(call_partials(calls).select("agent_id", "day", *CALL_PARTIALS, *zeros))
    if tickets is not None:
        zeros = [_zero(n) for n in CALL_PARTIALS]
        sides.append(ticket_partials(tickets).select("agent_id", "day", *zeros, *TICKET_PARTIALS))
    return reduce(DataFrame.unionByName, sides)


def roster_attributes(roster: DataFrame) -> DataFrame:
    """Agent id -> department (trimmed, upper case) and employee name."""
    return roster.select(
        F.col("employee_id").alias("agent_id"),
        department_key("department").alias("department"),
        F.col("employee_name"),
    )


def activity(calls: DataFrame | None, tickets: DataFrame | None, roster: DataFrame) -> DataFrame:
    """Stacked agent-day partials with department, name and period columns.

    Measures of one feed leave the other out, so that it is never read.

    Unknown agents keep NULL department and name. Periods: ``month`` (first day),
    ``year_number`` / ``week_number`` (Sunday weeks) and the day itself.
    """
    stacked = stacked_partials(calls, tickets)
    return stacked.join(roster_attributes(roster), "agent_id", "left").select(
        "*",
        month_start(F.col("day")).alias("month"),
        F.year("day").alias("year_number"),
        sunday_week_number(F.col("day")).alias("week_number"),
    )


def rollup(act: DataFrame, by: list[str | Column]) -> DataFrame:
    """Sum every partial at the grain ``by`` (NULL keys form their own group)."""
    return act.groupBy(*by).agg(*[F.sum(n).alias(n) for n in PARTIALS])


# --------------------------------------------------------------------------- measure formulas


def abandonment_rate_pct(p=F.col) -> Column:
    return div0_double(p("abandoned") * 100, p("offered"))


def avg_handle_time_sec(p=F.col) -> Column:
    """Plain (unweighted) mean of daily handle times; NULL without calls."""
    return F.when(p("call_rows") > 0, p("aht_sum").cast("double") / p("call_rows"))


def sla_compliance_pct(p=F.col) -> Column:
    return div0_double(p("met") * 100, p("tickets"))


def avg_csat_score(p=F.col) -> Column:
    """Mean ticket rating; NULL without ratings."""
    return F.when(p("rating_n") > 0, p("rating_sum").cast("double") / p("rating_n"))


def sla_breaches(p=F.col) -> Column:
    return p("tickets") - p("met")


def breach_cost(p=F.col) -> Column:
    return (sla_breaches(p) * BREACH_COST_USD).cast("bigint")


def resolution_rate_pct(p=F.col) -> Column:
    return div0_double(p("resolved") * 100, p("tickets"))


def score_components(p=F.col, weights: ScoreWeights = DEFAULT_WEIGHTS) -> dict[str, Column]:
    """The five rounded components of the score measure, as exact decimals (7,2)."""
    handle = F.least(div0(p("handled") * 100, p("offered")), dec(100))
    # rating_sum has one decimal place, so rating_sum x 20 is a whole number and the ratio is exact.
    csat = F.when(p("rating_n") > 0, div0(p("rating_sum") * 20, p("rating_n")))
    sla = div0(p("met") * 100, p("tickets"))
    efficiency = F.least(div0(p("call_rows") * (weights.handle_time_target_sec * 100), p("aht_sum")), dec(100))
    volume = F.least(p("resolved") * (100 // weights.resolved_target), F.lit(100))
    return {
        "call_handle_score": round_to(handle, 2, 7),
        "csat_score_normalized": round_to(csat, 2, 7),
        "sla_compliance_score": round_to(sla, 2, 7),
        "efficiency_score": round_to(efficiency, 2, 7),
        "volume_score": round_to(volume.cast("decimal(20,0)"), 2, 7),
    }


def agent_performance_score(components: dict[str, Column], weights: ScoreWeights = DEFAULT_WEIGHTS) -> Column:
    """Weighted composite of the rounded components, missing components read as 0."""
    z = dec(0)
    total = (
        dec(weights.handle) * F.coalesce(components["call_handle_score"], z)
        + dec(weights.csat) * F.coalesce(components["csat_score_normalized"], z)
        + dec(weights.sla) * F.coalesce(components["sla_compliance_score"], z)
        + dec(weights.efficiency) * F.coalesce(components["efficiency_score"], z)
        + dec(weights.volume) * F.coalesce(components["volume_score"], z)
    )
    return round_to(total, 2, 7)


def with_score(rolled: DataFrame, name: str = "agent_performance_score") -> DataFrame:
    """Add the score measure computed on each row's pooled partials."""
    return rolled.withColumn(name, agent_performance_score(score_components()))


# --------------------------------------------------------------------------- report-shaped measures


def call_measures(act: DataFrame, by: list[str]) -> DataFrame:
    """Call volumes, abandonment, handle time with status and mean normalised call CSAT."""
    r = rollup(act, by).where(F.col("call_rows") > 0)
    aht = avg_handle_time_sec()
    return r.select(
        *by,
        F.col("offered").alias("total_calls_offered"),
        F.col("handled").alias("total_calls_handled"),
        abandonment_rate_pct().alias("abandonment_rate_pct"),
        aht.alias("avg_handle_time_sec"),
        (aht / 60).alias("avg_handle_time_min"),
        aht_status(F.coalesce(aht, F.lit(0.0))).alias("aht_status"),
        (F.col("csat_points").cast("double") / F.col("call_rows")).alias("avg_agent_score"),
    )


def ticket_measures(act: DataFrame, by: list[str]) -> DataFrame:
    """SLA compliance with labels and colours, satisfaction, resolutions, breaches and cost."""
    r = rollup(act, by).where(F.col("tickets") > 0)
    pct = sla_compliance_pct()
    return r.select(
        *by,
        pct.alias("sla_compliance_pct"),
        round_to(div0(F.col("met") * 100, F.col("tickets")), 2, 5).alias("sla_compliance_score"),
        avg_csat_score().alias("avg_csat_score"),
        F.col("resolved").alias("total_tickets_resolved"),
        sla_breaches().alias("total_sla_breaches"),
        breach_cost().alias("estimated_breach_cost"),
        resolution_rate_pct().alias("resolution_rate_pct"),
        sla_status_label(pct).alias("sla_status_label"),
        sla_traffic_light(pct).alias("sla_traffic_light"),
        sla_bar_colour(pct).alias("sla_bar_color"),
    )


def agent_scores(act: DataFrame, by: list[str]) -> DataFrame:
    """Score measure with its components, band and colour for every group with activity."""
    r = rollup(act, by).where((F.col("call_rows") > 0) | (F.col("tickets") > 0))
    comps = score_components()
    score = agent_performance_score(comps)
    return r.select(
        *by,
        comps["call_handle_score"].alias("call_handle_score"),
        comps["csat_score_normalized"].alias("csat_score_normalized"),
        comps["sla_compliance_score"].alias("sla_compliance_score"),
        comps["efficiency_score"].alias("efficiency_score"),
        score.alias("agent_performance_score"),
        performance_band(score).alias("measure_band"),
        score_colour(score).alias("score_color"),
    )


def pooled_scores(act: DataFrame, by: list[str], name: str) -> DataFrame:
    """Score measure recomputed on the pooled rows of each group (not a mean of scores)."""
    r = rollup(act, by).where((F.col("call_rows") > 0) | (F.col("tickets") > 0))
    return r.select(*by, agent_performance_score(score_components()).alias(name))


def at_risk_agent_count(act: DataFrame) -> DataFrame:
    """Distinct agents per department and month with a day's handle rate below 80%."""
    per_agent = rollup(act, ["department", "month", "agent_id"]).where(F.col("call_rows") > 0)
    return per_agent.groupBy("department", "month").agg(
        F.count_if(F.col("low_handle_days") > 0).alias("at_risk_agents")
    )


def active_agent_count(roster: DataFrame) -> DataFrame:
    """Active employees per department (trimmed, upper case) on the roster, activity or not."""
    return roster.groupBy(department_key("department").alias("department")).agg(
        F.count_if(F.col("is_active")).alias("active_agents")
    )


def month_over_month(monthly: DataFrame, value: str, keys: list[str]) -> DataFrame:
    """Attach the same keys' value one calendar month earlier (NULL when that month is absent).

    A self-join on ``add_months(month, -1)``, not ``lag``: a missing month must
    give NULL rather than the month before it.
    """
    prior = monthly.select(
        *[F.col(k).alias(f"_prior_{k}") for k in keys],
        F.add_months(F.col("month"), 1).alias("_prior_month"),
        F.col(value).alias(f"{value}_last_month"),
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_prior_{k}")) for k in keys] + [F.col("month") == F.col("_prior_month")]
    return monthly.join(prior, cond, "left").drop(*[f"_prior_{k}" for k in keys], "_prior_month")


def sla_month_over_month(dept_month_tickets: DataFrame) -> DataFrame:
    base = dept_month_tickets.select("department", "month", F.col("sla_compliance_pct").alias("sla_pct"))
    mom = month_over_month(base, "sla_pct", ["department"])
    change = F.col("sla_pct") - F.coalesce(F.col("sla_pct_last_month"), F.lit(0.0))
    return mom.select(
        "department", "month", "sla_pct", "sla_pct_last_month",
        change.alias("sla_mom_change"), trend_arrow(change).alias("score_trend_arrow"),
    )


def csat_month_over_month(dept_month_tickets: DataFrame) -> DataFrame:
    base = dept_month_tickets.select("department", "month", F.col("avg_csat_score").alias("avg_csat"))
    mom = month_over_month(base, "avg_csat", ["department"]).withColumnRenamed("avg_csat_last_month", "csat_last_month")
    change = F.coalesce(F.col("avg_csat"), F.lit(0.0)) - F.coalesce(F.col("csat_last_month"), F.lit(0.0))
    return mom.select("department", "month", "avg_csat", "csat_last_month", change.alias("csat_mom_change"))


def dense_rank_by_score(scores: DataFrame, partition: list[str], score: str, name: str) -> DataFrame:
    """Dense rank, highest score first, within ``partition`` (a month, or a department-month)."""
    w = Window.partitionBy(*partition).orderBy(F.col(score).desc())
    return scores.withColumn(name, F.dense_rank().over(w).cast("int"))


def top_by_score(scores: DataFrame, group: str, label: str, score: str, out_label: str) -> DataFrame:
    """Per ``group``: the label with the highest score, ties to the smallest label."""
    best = F.min_by(F.struct(F.col(label), F.col(score)), F.struct(-F.col(score), F.col(label)))
    return (
        scores.where(F.col(score).isNotNull())
        .groupBy(group)
        .agg(best.alias("_best"))
        .select(group, F.col("_best").getField(label).alias(out_label), F.col("_best").getField(score).alias(score))
    )


def breaches_month_to_date(act: DataFrame) -> DataFrame:
    """Running count of not-met tickets per department from the 1st of the month to each ticket day."""
    daily = rollup(act, ["department", "month", "day"]).where(F.col("tickets") > 0)
    w = Window.partitionBy("department", "month").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "department",
        F.col("day").alias("ticket_date"),
        F.sum(sla_breaches()).over(w).alias("tickets_breached_mtd"),
    )


def period_pack(act: DataFrame, by: list[str]) -> DataFrame:
    """Department page at any period grain: calls, abandonment, handle time, tickets, SLA, resolutions."""
    r = rollup(act, by).where((F.col("call_rows") > 0) | (F.col("tickets") > 0))
    return r.select(
        *by,
        F.col("offered").alias("calls_offered"),
        F.col("handled").alias("calls_handled"),
        abandonment_rate_pct().alias("abandonment_rate_pct"),
        avg_handle_time_sec().alias("avg_handle_time_sec"),
        F.col("tickets").alias("tickets"),
        sla_compliance_pct().alias("sla_compliance_pct"),
        F.col("resolved").alias("tickets_resolved"),
    )


def executive_summary(act: DataFrame) -> DataFrame:
    """Company-wide monthly page over all agents, known or not, with the company score."""
    r = rollup(act, ["month"]).where((F.col("call_rows") > 0) | (F.col("tickets") > 0))
    return r.select(
        "month",
        F.col("offered").alias("total_calls_offered"),
        F.col("handled").alias("total_calls_handled"),
        abandonment_rate_pct().alias("abandonment_rate_pct"),
        avg_handle_time_sec().alias("avg_handle_time_sec"),
        sla_compliance_pct().alias("sla_compliance_pct"),
        avg_csat_score().alias("avg_csat_score"),
        F.col("resolved").alias("total_tickets_resolved"),
        sla_breaches().alias("total_sla_breaches"),
        breach_cost().alias("estimated_breach_cost"),
        agent_performance_score(score_components()).alias("company_score"),
    )


def results_as_worked(calls: DataFrame, tickets: DataFrame, department_periods: DataFrame) -> DataFrame:
    """Monthly results of the department each agent worked in on the day.

    ``department_periods`` comes from :func:`~deskpulse.operators.dimensions.department_periods`. A later
    transfer leaves earlier months alone; agents the roster never named form a NULL department. The
    feeds are reduced to agent-days first, so a busy agent joins as one row per day.
    """
    periods = department_periods.withColumnRenamed("agent_id", "_agent")
    day = F.col("day")
    worked = (
        (F.col("agent_id") == F.col("_agent"))
        & (F.col("from_day").isNull() | (day >= F.col("from_day")))
        & (F.col("until_day").isNull() | (day < F.col("until_day")))
    )
    days = stacked_partials(calls, tickets).join(periods, worked, "left").withColumn("month", month_start(day))
    return rollup(days, ["department", "month"]).select(
        "department",
        "month",
        F.col("offered").alias("calls_offered"),
        F.col("handled").alias("calls_handled"),
        "tickets",
        sla_breaches().alias("sla_breaches"),
        agent_performance_score(score_components()).alias("score"),
    )


def manager_packs(act: DataFrame, packs: Sequence[str] = ("daily", "weekly")) -> DataFrame:
    """Figures of the daily, weekly and monthly management reports: company, departments and agents.

    Weeks start on Sunday, the first of a year on 1 January. Each agent-day counts once in
    each combination of pack and level; scores come from the pooled activity and are ranked
    within their pack, period and level.
    """
    day = F.col("day")
    all_starts = {
        "daily": day, "weekly": F.greatest(period_start(day, "week"), F.trunc(day, "year")), "monthly": month_start(day),
    }
    starts = {pack: all_starts[pack] for pack in packs}
    subjects = {"company": F.lit(None), "department": F.col("department"), "agent": F.col("agent_id")}
    cells = F.array(*[
        F.struct(
            F.lit(pack).alias("pack"), start.alias("period_start"),
            F.lit(level).alias("level"), subject.cast("string").alias("subject"),
        )
        for pack, start in starts.items()
        for level, subject in subjects.items()
    ])
    keys = ["pack", "period_start", "level", "subject"]
    pooled = rollup(act.select(F.explode(cells).alias("_cell"), *PARTIALS).select("_cell.*", *PARTIALS), keys)
    figures = with_score(pooled, "score").select(
        *keys,
        F.col("offered").alias("calls_offered"),
        F.col("handled").alias("calls_handled"),
        abandonment_rate_pct().alias("abandonment_rate_pct"),
        avg_handle_time_sec().alias("avg_handle_time_sec"),
        sla_compliance_pct().alias("sla_compliance_pct"),
        avg_csat_score().alias("avg_csat_score"),
        F.col("resolved").alias("tickets_resolved"),
        sla_breaches().alias("sla_breaches"),
        "score",
        performance_band(F.col("score")).alias("band"),
    )
    return dense_rank_by_score(figures, ["pack", "period_start", "level"], "score", "score_rank")


# --------------------------------------------------------------------------- report pack

PACK_COLUMNS = ["page", "period", "period_start", "department", "agent_name", "measure", "value", "label"]


def _page(name: str, shown: Column, measures_: dict[str, Column], label: Column | None = None) -> Column:
    """The entries of one page for a row of pooled activity; NULL where the page doesn't show the row."""
    text = (label if label is not None else F.lit(None)).cast("string")
    entries = [
        F.struct(F.lit(name).alias("page"), F.lit(measure).alias("measure"), value.cast("double").alias("value"), text.alias("label"))
        for measure, value in measures_.items()
    ]
    return F.when(shown, F.array(*entries))


def report_pack(act: DataFrame, period: str = "month") -> DataFrame:
    """The numbers behind the leaderboard, executive, call and ticket pages for a day, week or month.

    * leaderboard: each employee name's pooled score measure and dense rank in the period (label: band);
    * executive: company-wide volumes, rates, breach cost and the company score;
    * call: per department call volumes, abandonment and handle time (label: handle-time status);
    * ticket: per department SLA compliance, satisfaction, resolutions and breaches (label: SLA status).

    All pages come from one aggregation, in which each agent-day counts for the company, its
    department and its employee name; so each feed is read once.
    """
    none = F.lit(None).cast("string")
    subjects = [("company", none, none), ("department", F.col("department"), none), ("name", none, F.col("employee_name"))]
    cells = F.array(*[
        F.struct(F.lit(level).alias("level"), department.alias("department"), name.alias("agent_name"))
        for level, department, name in subjects
    ])
    keys = ["period_start", "level", "department", "agent_name"]
    cell = act.select(period_start(F.col("day"), period).alias("period_start"), F.explode(cells).alias("_cell"), *PARTIALS)
    named = cell.select("period_start", "_cell.*", *PARTIALS).where("level != 'name' OR agent_name IS NOT NULL")
    pooled = with_score(rollup(named, keys).where((F.col("call_rows") > 0) | (F.col("tickets") > 0)), "score")
    ranked = dense_rank_by_score(pooled, ["period_start", "level"], "score", "rank")

    level = F.col("level")
    service = {
        "sla_compliance_pct": sla_compliance_pct(), "avg_csat_score": avg_csat_score(), "tickets_resolved": F.col("resolved"),
        "sla_breaches": sla_breaches(), "estimated_breach_cost": breach_cost(),
    }
    calls = {
        "calls_offered": F.col("offered"), "calls_handled": F.col("handled"),
        "abandonment_rate_pct": abandonment_rate_pct(), "avg_handle_time_sec": avg_handle_time_sec(),
    }
    pages = F.array(
        _page("leaderboard", level == "name", {"agent_performance_score": F.col("score"), "rank": F.col("rank")}, performance_band(F.col("score"))),
        _page("executive", level == "company", {**calls, **service, "company_score": F.col("score")}),
        _page("call", (level == "department") & (F.col("call_rows") > 0), {**calls, "calls_abandoned": F.col("abandoned")},
              aht_status(F.coalesce(avg_handle_time_sec(), F.lit(0.0)))),
        _page("ticket", (level == "department") & (F.col("tickets") > 0),
              {"tickets": F.col("tickets"), **service, "resolution_rate_pct": resolution_rate_pct()}, sla_status_label(sla_compliance_pct())),
    )
    entries = ranked.select(*keys, F.inline(F.flatten(F.array_compact(pages)))).withColumn("period", F.lit(period))
    return entries.select(*PACK_COLUMNS)
