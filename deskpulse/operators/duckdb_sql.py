"""The queries restated in plain SQL (DuckDB dialect), as an independent check of the DataFrame code.

Each constant is one self-contained statement over the input tables,
registered as views under their own names (``call_feed``, ``ticket_feed``,
``roster_extract``, ``agent_dim``, ``department_dim``, ``run_log``,
``source_marks``). The statements are written separately from the Spark
code, with their own text parsing and integer-exact rounding, so a bug in one
shows up as a difference. ``ORACLE_SQL`` maps query names to statements.

Rounding: a non-negative ratio a / b is rounded half up to m places as
``(2 * a * 10^m + b) // (2 * b)`` in integers; negatives round away from zero.
"""

from __future__ import annotations


def _half_up(num: str, den: str, places: int) -> str:
    """Exact a/b rounded half away from zero to ``places`` decimals, as a DECIMAL(38, places)."""
    scale = 10**places
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    whole = f"sign({n}) * sign({d}) * ((2 * abs({n}) * {scale} + abs({d})) // (2 * abs({d})))"
    return f"(CAST({whole} AS DECIMAL(38,0)) * CAST(1 AS DECIMAL(38,{places})) / {scale})"


def _dec(text: str, precision: int, scale: int) -> str:
    return (
        f"CASE WHEN regexp_full_match({text}, '-?[0-9]+([.][0-9]+)?') "
        f"THEN TRY_CAST(ROUND(TRY_CAST({text} AS DECIMAL(38,18)), {scale}) AS DECIMAL({precision},{scale})) END"
    )


def _int(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN TRY_CAST({text} AS INTEGER) END"


def _id(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[0-9]+') THEN TRY_CAST({text} AS INTEGER) END"


def _business_date(text: str) -> str:
    return (
        f"CAST(CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({text}, '%Y-%m-%d') "
        f"WHEN regexp_full_match({text}, '[0-9]{{8}}') THEN try_strptime({text}, '%Y%m%d') "
        f"WHEN regexp_full_match({text}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({text}, '%m/%d/%Y') END AS DATE)"
    )


def _trunc6_round(sum_expr: str, count_expr: str, places: int, precision: int, scale_of_sum: int) -> str:
    """Mean truncated toward zero at 6 decimals, then rounded half up to ``places``."""
    factor = 10 ** (6 - scale_of_sum)
    q = f"(CAST({sum_expr} * {10 ** scale_of_sum} AS HUGEINT) * {factor} // ({count_expr}))"
    return f"CAST(ROUND(CAST({q} AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)), {places}) AS DECIMAL({precision},{places}))"


# --------------------------------------------------------------------------- clean layer

def clean_calls_ctes(source: str = "call_feed") -> str:
    return f"""
call_text AS (
  SELECT raw_id, loaded_at, trim(agent_id) AS a, regexp_replace(trim(call_date), '[T ].*$', '') AS d,
         trim(calls_offered) AS o, trim(calls_handled) AS h, trim(calls_abandoned) AS ab,
         trim(avg_handle_time_sec) AS t, trim(avg_hold_time_sec) AS hd, trim(csat_score) AS c
  FROM {source}),
call_typed AS (
  SELECT raw_id, loaded_at, {_id('a')} AS agent_id, {_business_date('d')} AS call_date,
         {_int('o')} AS p_offered, {_int('h')} AS p_handled, {_int('ab')} AS p_abandoned,
         {_int('t')} AS p_aht, {_int('hd')} AS p_hold, {_dec('c', 4, 2)} AS csat_score
  FROM call_text),
call_filled AS (
  SELECT *, coalesce(p_offered, 0) AS calls_offered, coalesce(p_handled, 0) AS calls_handled,
         coalesce(p_abandoned, 0) AS calls_abandoned, coalesce(p_aht, 0) AS avg_handle_time_sec,
         coalesce(p_hold, 0) AS avg_hold_time_sec
  FROM call_typed WHERE agent_id IS NOT NULL AND call_date IS NOT NULL),
call_rated AS (
  SELECT *,
    CASE WHEN calls_offered > 0 THEN sign(calls_abandoned) * ((2 * abs(CAST(calls_abandoned AS HUGEINT)) * 10000 + calls_offered) // (2 * calls_offered)) ELSE 0 END AS ab_e4,
    CASE WHEN calls_offered > 0 THEN sign(calls_handled) * ((2 * abs(CAST(calls_handled AS HUGEINT)) * 10000 + calls_offered) // (2 * calls_offered)) ELSE 0 END AS h_e4
  FROM call_filled),
call_noted AS (
  SELECT *, CASE WHEN p_offered < 0 THEN 'Negative calls_offered'
                 WHEN p_handled > p_offered THEN 'Handled > Offered'
                 WHEN abs(ab_e4) >= 100000 OR abs(h_e4) >= 100000 OR csat_score >= 50 OR p_aht BETWEEN -24 AND -1 THEN 'Out of range'
                 ELSE 'OK' END AS validation_notes
  FROM call_rated),
clean_calls AS (
  SELECT agent_id, call_date, calls_offered, calls_handled, calls_abandoned, avg_handle_time_sec, avg_hold_time_sec,
         csat_score,
         CASE WHEN abs(ab_e4) < 100000 THEN CAST(CAST(ab_e4 AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(38,4)) AS DECIMAL(5,4)) END AS abandonment_rate,
         CASE WHEN abs(h_e4) < 100000 THEN CAST(CAST(h_e4 AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(38,4)) AS DECIMAL(5,4)) END AS handle_rate,
         validation_notes = 'OK' AS is_valid, validation_notes, raw_id, CAST(loaded_at AS TIMESTAMPTZ) AS loaded_at
  FROM call_noted
  QUALIFY row_number() OVER (PARTITION BY agent_id, call_date ORDER BY loaded_at DESC, raw_id DESC) = 1)
"""

def clean_tickets_ctes(source: str = "ticket_feed") -> str:
    return f"""
ticket_text AS (
  SELECT raw_id, loaded_at, NULLIF(trim(ticket_id), '') AS source_ticket_id, trim(agent_id) AS a,
         regexp_replace(trim(ticket_date), '[T ].*$', '') AS d, upper(NULLIF(trim(priority), '')) AS priority,
         NULLIF(trim(ticket_type), '') AS ticket_type, upper(NULLIF(trim(status), '')) AS status,
         trim(resolution_time_hrs) AS rh, trim(sla_target_hrs) AS st, trim(csat_rating) AS cr
  FROM {source}),
ticket_typed AS (
  SELECT raw_id, loaded_at, source_ticket_id, {_id('a')} AS agent_id, {_business_date('d')} AS ticket_date,
         priority, ticket_type, status, {_dec('rh', 6, 2)} AS resolution_time_hrs, {_dec('st', 6, 2)} AS sla_target_hrs,
         {_dec('cr', 3, 1)} AS csat_rating
  FROM ticket_text),
ticket_checked AS (
  SELECT raw_id, source_ticket_id, agent_id, ticket_date, priority, ticket_type, status, resolution_time_hrs,
         sla_target_hrs, csat_rating, coalesce(resolution_time_hrs <= sla_target_hrs, false) AS is_sla_met,
         CAST(CASE WHEN resolution_time_hrs > sla_target_hrs THEN TRY_CAST(resolution_time_hrs - sla_target_hrs AS DECIMAL(6,2)) ELSE 0 END AS DECIMAL(6,2)) AS sla_breach_hrs,
         coalesce(resolution_time_hrs >= 0, true) AS is_valid, loaded_at
  FROM ticket_typed WHERE agent_id IS NOT NULL AND ticket_date IS NOT NULL),
clean_tickets AS (
  SELECT * FROM ticket_checked WHERE source_ticket_id IS NULL
  UNION ALL
  SELECT * FROM (SELECT * FROM ticket_checked WHERE source_ticket_id IS NOT NULL
                 QUALIFY row_number() OVER (PARTITION BY source_ticket_id ORDER BY loaded_at DESC, raw_id DESC) = 1))
"""


def clean_roster_ctes(run_date: str, source: str = "roster_extract") -> str:
    return f"""
roster_typed AS (
  SELECT {_id('trim(employee_id)')} AS employee_id, NULLIF(trim(employee_name), '') AS employee_name,
         NULLIF(trim(department), '') AS department, NULLIF(trim(job_role), '') AS job_role,
         CAST(CASE WHEN regexp_full_match(trim(hire_date), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(trim(hire_date), '%Y-%m-%d')
                   WHEN regexp_full_match(trim(hire_date), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime(trim(hire_date), '%m/%d/%Y') END AS DATE) AS hire_date,
         {_dec('trim(monthly_income)', 10, 2)} AS monthly_income,
         CASE WHEN lower(trim(is_active)) IN ('0', 'false') THEN false ELSE true END AS is_active,
         modified_date, loaded_at
  FROM {source}),
clean_roster AS (
  SELECT employee_id, employee_name, department, job_role, hire_date, monthly_income, is_active,
         CAST(date_diff('day', hire_date, DATE '{run_date}') AS INTEGER) AS tenure_days, modified_date
  FROM roster_typed
  WHERE employee_id IS NOT NULL AND employee_name IS NOT NULL AND department IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY modified_date DESC, loaded_at DESC) = 1)
"""


ROSTER_RUN_DATE = "2024-07-01"

CLEAN_CALLS_CTES = clean_calls_ctes()
CLEAN_TICKETS_CTES = clean_tickets_ctes()
CLEAN_CALLS_SQL = f"WITH {CLEAN_CALLS_CTES} SELECT * FROM clean_calls"
CLEAN_TICKETS_SQL = f"WITH {CLEAN_TICKETS_CTES} SELECT * FROM clean_tickets"
CLEAN_ROSTER_SQL = f"WITH {clean_roster_ctes(ROSTER_RUN_DATE)} SELECT * FROM clean_roster"

# --------------------------------------------------------------------------- dimensions and facts

def star_ctes(run_date: str = ROSTER_RUN_DATE, cutoff: str | None = None, calls: str = "call_feed",
              tickets: str = "ticket_feed") -> str:
    """Clean layer, upserted dimensions, facts and daily scores; optionally only rows landed before ``cutoff``."""
    landed = f"WHERE loaded_at < TIMESTAMPTZ '{cutoff}'" if cutoff else ""
    return f"""
cf AS (SELECT * FROM {calls} {landed}),
tf AS (SELECT * FROM {tickets} {landed}),
rf AS (SELECT * FROM roster_extract {landed}),
{clean_calls_ctes("cf")},
{clean_tickets_ctes("tf")},
{clean_roster_ctes(run_date, "rf")},
roster_src AS (
  SELECT CAST(employee_id AS BIGINT) AS agent_id, employee_name, department, job_role, hire_date, tenure_days,
         CASE WHEN tenure_days < 365 THEN '<1yr' WHEN tenure_days < 1095 THEN '1-3yr'
              WHEN tenure_days < 1825 THEN '3-5yr' ELSE '5+yr' END AS tenure_band,
         monthly_income, is_active
  FROM clean_roster),
agent_dim_new AS (
  SELECT * FROM agent_dim WHERE NOT is_current
  UNION ALL
  SELECT d.agent_sk, d.agent_id,
         CASE WHEN r.agent_id IS NULL THEN d.agent_name ELSE r.employee_name END,
         CASE WHEN r.agent_id IS NULL THEN d.department ELSE r.department END,
         CASE WHEN r.agent_id IS NULL THEN d.job_role ELSE r.job_role END,
         d.hire_date,
         CASE WHEN r.agent_id IS NULL THEN d.tenure_days ELSE r.tenure_days END,
         CASE WHEN r.agent_id IS NULL THEN d.tenure_band ELSE r.tenure_band END,
         CASE WHEN r.agent_id IS NULL THEN d.monthly_income ELSE r.monthly_income END,
         CASE WHEN r.agent_id IS NULL THEN d.is_active ELSE r.is_active END,
         d.effective_from, d.is_current
  FROM agent_dim d LEFT JOIN roster_src r ON r.agent_id = d.agent_id
  WHERE d.is_current
  UNION ALL
  SELECT (SELECT coalesce(max(agent_sk), 0) FROM agent_dim) + row_number() OVER (ORDER BY agent_id),
         agent_id, employee_name, department, job_role, hire_date, tenure_days, tenure_band, monthly_income,
         is_active, DATE '{run_date}', true
  FROM roster_src WHERE agent_id NOT IN (SELECT agent_id FROM agent_dim WHERE is_current)),
roster_depts AS (
  SELECT upper(department) AS dkey, min(department) AS department_name FROM clean_roster GROUP BY 1),
dept_dim_new AS (
  SELECT dept_sk, department_name,
         CASE WHEN upper(trim(department_name)) IN (SELECT dkey FROM roster_depts) THEN 'Customer Service' ELSE business_unit END AS business_unit,
         team_lead,
         CAST(CASE WHEN upper(trim(department_name)) IN (SELECT dkey FROM roster_depts) THEN 90.00 ELSE sla_target_pct END AS DECIMAL(5,2)) AS sla_target_pct,
         headcount_target
  FROM department_dim
  UNION ALL
  SELECT (SELECT max(dept_sk) FROM department_dim) + row_number() OVER (ORDER BY department_name),
         department_name, 'Customer Service', NULL, CAST(90.00 AS DECIMAL(5,2)), NULL
  FROM roster_depts WHERE dkey NOT IN (SELECT upper(trim(department_name)) FROM department_dim)),
agent_keys AS (
  SELECT CAST(a.agent_id AS INTEGER) AS agent_id, a.agent_sk, d.dept_sk
  FROM agent_dim_new a
  JOIN clean_roster r ON r.employee_id = a.agent_id
  JOIN dept_dim_new d ON upper(trim(d.department_name)) = upper(r.department)
  WHERE a.is_current),
call_fact AS (
  SELECT k.agent_sk, CAST(strftime(c.call_date, '%Y%m%d') AS INTEGER) AS date_sk, k.dept_sk, c.calls_offered,
         c.calls_handled, c.calls_abandoned, c.avg_handle_time_sec, c.avg_hold_time_sec, c.csat_score,
         c.abandonment_rate, c.handle_rate
  FROM clean_calls c JOIN agent_keys k ON k.agent_id = c.agent_id
  WHERE c.is_valid AND year(c.call_date) = 2024),
ticket_fact AS (
  SELECT k.agent_sk, CAST(strftime(t.ticket_date, '%Y%m%d') AS INTEGER) AS date_sk, k.dept_sk, p.priority_sk,
         CAST(count(*) AS INTEGER) AS tickets_assigned,
         CAST(count(*) FILTER (WHERE t.status = 'RESOLVED') AS INTEGER) AS tickets_resolved,
         CAST(count(*) FILTER (WHERE NOT t.is_sla_met) AS INTEGER) AS tickets_breached,
         {_trunc6_round('sum(t.resolution_time_hrs)', 'count(t.resolution_time_hrs)', 2, 6, 2)} AS avg_resolution_hrs,
         {_trunc6_round('sum(t.sla_target_hrs)', 'count(t.sla_target_hrs)', 2, 6, 2)} AS avg_sla_target_hrs,
         CAST(ROUND({_trunc6_round('sum(t.csat_rating)', 'count(t.csat_rating)', 2, 6, 1)}, 1) AS DECIMAL(3,1)) AS avg_csat_rating,
         CAST({_half_up('count(*) FILTER (WHERE t.is_sla_met)', 'count(*)', 4)} AS DECIMAL(5,4)) AS sla_compliance_rate
  FROM clean_tickets t
  JOIN (VALUES (1, 'CRITICAL'), (2, 'HIGH'), (3, 'MEDIUM'), (4, 'LOW')) p(priority_sk, pname) ON p.pname = t.priority
  JOIN agent_keys k ON k.agent_id = t.agent_id
  WHERE t.is_valid AND year(t.ticket_date) = 2024
  GROUP BY ALL),
call_scores AS (
  SELECT agent_sk, date_sk, dept_sk,
         CAST(ROUND(least(handle_rate * 100, 100), 2) AS DECIMAL(5,2)) AS call_handle_score,
         CAST(ROUND(coalesce(csat_score, 3.0) * 20, 2) AS DECIMAL(5,2)) AS csat_score_norm,
         CAST(CASE WHEN avg_handle_time_sec = 0 THEN 100
                   ELSE least({_half_up('24000', 'abs(avg_handle_time_sec)', 2)} * sign(avg_handle_time_sec), 100) END AS DECIMAL(5,2)) AS efficiency_score
  FROM call_fact),
ticket_scores AS (
  SELECT agent_sk, date_sk,
         {_trunc6_round('sum(sla_compliance_rate) * 100', 'count(sla_compliance_rate)', 2, 5, 4)} AS sla_compliance_score,
         CAST(least(sum(tickets_resolved) * 10, 100) AS DECIMAL(5,2)) AS ticket_volume_score
  FROM ticket_fact GROUP BY agent_sk, date_sk),
scored AS (
  SELECT c.agent_sk, c.date_sk, c.dept_sk, c.call_handle_score, c.csat_score_norm,
         CAST(coalesce(t.sla_compliance_score, 50) AS DECIMAL(5,2)) AS sla_compliance_score,
         CAST(coalesce(t.ticket_volume_score, 50) AS DECIMAL(5,2)) AS ticket_volume_score,
         c.efficiency_score
  FROM call_scores c LEFT JOIN ticket_scores t ON t.agent_sk = c.agent_sk AND t.date_sk = c.date_sk),
composite AS (
  SELECT *, CAST(ROUND(0.25 * call_handle_score + 0.25 * csat_score_norm + 0.20 * sla_compliance_score
                       + 0.15 * ticket_volume_score + 0.15 * efficiency_score, 2) AS DECIMAL(5,2)) AS agent_performance_score
  FROM scored),
kpi AS (
  SELECT agent_sk, date_sk, dept_sk, call_handle_score, csat_score_norm, sla_compliance_score, ticket_volume_score,
         efficiency_score, agent_performance_score,
         CASE WHEN agent_performance_score >= 90 THEN 'STAR' WHEN agent_performance_score >= 75 THEN 'HIGH'
              WHEN agent_performance_score >= 60 THEN 'GOOD' WHEN agent_performance_score >= 45 THEN 'NEEDS WORK'
              ELSE 'AT RISK' END AS performance_band,
         CAST(rank() OVER (PARTITION BY date_sk, dept_sk ORDER BY agent_performance_score DESC) AS INTEGER) AS rank_in_department,
         CAST(rank() OVER (PARTITION BY date_sk ORDER BY agent_performance_score DESC) AS INTEGER) AS rank_overall
  FROM composite)
"""


STAR_CTES = star_ctes()

UPSERT_AGENT_DIM_SQL = f"WITH {STAR_CTES} SELECT * FROM agent_dim_new"
UPSERT_DEPARTMENT_DIM_SQL = f"WITH {STAR_CTES} SELECT * FROM dept_dim_new"
LOAD_CALL_FACT_SQL = f"WITH {STAR_CTES} SELECT * FROM call_fact"
LOAD_TICKET_FACT_SQL = f"WITH {STAR_CTES} SELECT * FROM ticket_fact"
CALL_SCORES_SQL = f"WITH {STAR_CTES} SELECT * FROM call_scores"
TICKET_SCORES_SQL = f"WITH {STAR_CTES} SELECT * FROM ticket_scores"
SCORE_AGENTS_DAILY_SQL = f"WITH {STAR_CTES} SELECT * FROM kpi"
TOP_AGENTS_SQL = f"""WITH {STAR_CTES}
SELECT a.agent_id, a.agent_name, d.department_name, k.agent_performance_score, k.performance_band, k.rank_overall
FROM kpi k JOIN agent_dim_new a ON a.agent_sk = k.agent_sk JOIN dept_dim_new d ON d.dept_sk = k.dept_sk
WHERE k.date_sk = 20240305
ORDER BY k.rank_overall, a.agent_id LIMIT 10"""

# --------------------------------------------------------------------------- measure model

def model_ctes(landed: str = "") -> str:
    """Clean calls and tickets with the roster's department and name; ``landed`` may restrict the rows read."""
    calls, tickets, roster = (f"(SELECT * FROM {t} {landed})" for t in ("call_feed", "ticket_feed", "roster_extract"))
    return f"""
{clean_calls_ctes(calls)},
{clean_tickets_ctes(tickets)},
{clean_roster_ctes(ROSTER_RUN_DATE, roster)},
calls_m AS (
  SELECT c.*, upper(r.department) AS department, r.employee_name, CAST(date_trunc('month', c.call_date) AS DATE) AS month
  FROM clean_calls c LEFT JOIN clean_roster r ON r.employee_id = c.agent_id),
tickets_m AS (
  SELECT t.*, upper(r.department) AS department, r.employee_name, CAST(date_trunc('month', t.ticket_date) AS DATE) AS month
  FROM clean_tickets t LEFT JOIN clean_roster r ON r.employee_id = t.agent_id)
"""


MODEL_CTES = model_ctes()


def _pooled(keys: list[str], where: str = "TRUE", calls: str = "calls_m", tickets: str = "tickets_m") -> str:
    """Calls and tickets aggregated separately at ``keys`` and full-outer joined (NULL keys match)."""
    k = ", ".join(keys)
    on = " AND ".join(f"ca.{c} IS NOT DISTINCT FROM ta.{c}" for c in keys)
    pick = ", ".join(f"coalesce(ca.{c}, ta.{c}) AS {c}" for c in keys)
    return f"""
SELECT {pick},
       coalesce(ca.o, 0) AS o, coalesce(ca.h, 0) AS h, coalesce(ca.ab, 0) AS ab, coalesce(ca.aht_sum, 0) AS aht_sum,
       coalesce(ca.n_calls, 0) AS n_calls, coalesce(ta.n_t, 0) AS n_t, coalesce(ta.met, 0) AS met,
       coalesce(ta.res, 0) AS res, ta.rs AS rs, coalesce(ta.rn, 0) AS rn
FROM (SELECT {k}, sum(calls_offered) AS o, sum(calls_handled) AS h, sum(calls_abandoned) AS ab,
             sum(avg_handle_time_sec) AS aht_sum, count(*) AS n_calls
      FROM {calls} WHERE {where} GROUP BY ALL) ca
FULL JOIN (SELECT {k}, count(*) AS n_t, count(*) FILTER (WHERE is_sla_met) AS met,
                  count(*) FILTER (WHERE status = 'RESOLVED') AS res, sum(csat_rating) AS rs, count(csat_rating) AS rn
           FROM {tickets} WHERE {where} GROUP BY ALL) ta ON {on}"""


HANDLE = f"CAST(least(CASE WHEN o = 0 THEN 0 ELSE {_half_up('h * 100', 'o', 2)} END, 100) AS DECIMAL(7,2))"
CSAT = f"CAST(CASE WHEN rn > 0 THEN {_half_up('rs * 20', 'rn', 2)} END AS DECIMAL(7,2))"
SLA = f"CAST(CASE WHEN n_t = 0 THEN 0 ELSE {_half_up('met * 100', 'n_t', 2)} END AS DECIMAL(7,2))"
EFFICIENCY = f"CAST(least(CASE WHEN aht_sum = 0 THEN 0 ELSE {_half_up('24000 * n_calls', 'aht_sum', 2)} END, 100) AS DECIMAL(7,2))"
VOLUME = "CAST(least(res * 10, 100) AS DECIMAL(7,2))"
SCORE = (
    f"CAST(ROUND(0.25 * {HANDLE} + 0.25 * coalesce({CSAT}, 0) + 0.20 * {SLA} + 0.15 * {EFFICIENCY} + 0.15 * {VOLUME}, 2) AS DECIMAL(7,2))"
)


def _band(x: str) -> str:
    return (f"CASE WHEN {x} >= 90 THEN 'STAR' WHEN {x} >= 75 THEN 'HIGH' WHEN {x} >= 60 THEN 'GOOD' "
            f"WHEN {x} >= 45 THEN 'NEEDS WORK' ELSE 'AT RISK' END")


def _cuts(x: str, hi: str, mid: str, lo: str) -> str:
    return f"CASE WHEN {x} >= 90 THEN '{hi}' WHEN {x} >= 80 THEN '{mid}' ELSE '{lo}' END"


CALL_MEASURES_BY_AGENT_MONTH_SQL = f"""WITH {MODEL_CTES}
SELECT agent_id, month, CAST(sum(calls_offered) AS BIGINT) AS total_calls_offered,
       CAST(sum(calls_handled) AS BIGINT) AS total_calls_handled,
       CASE WHEN sum(calls_offered) = 0 THEN 0.0 ELSE sum(calls_abandoned) * 100.0 / sum(calls_offered) END AS abandonment_rate_pct,
       avg(avg_handle_time_sec) AS avg_handle_time_sec, avg(avg_handle_time_sec) / 60 AS avg_handle_time_min,
       CASE WHEN avg(avg_handle_time_sec) <= 240 THEN 'GOOD' WHEN avg(avg_handle_time_sec) <= 360 THEN 'WARNING' ELSE 'OVER TARGET' END AS aht_status,
       avg(CAST(coalesce(csat_score, 3) * 20 AS DOUBLE)) AS avg_agent_score
FROM calls_m GROUP BY agent_id, month"""

TICKET_MEASURES_BY_DEPARTMENT_MONTH_SQL = f"""WITH {MODEL_CTES},
g AS (SELECT department, month, count(*) AS n, count(*) FILTER (WHERE is_sla_met) AS met,
             count(*) FILTER (WHERE status = 'RESOLVED') AS res, avg(CAST(csat_rating AS DOUBLE)) AS csat
      FROM tickets_m GROUP BY department, month),
p AS (SELECT *, met * 100.0 / n AS pct FROM g)
SELECT department, month, pct AS sla_compliance_pct, CAST({_half_up('met * 100', 'n', 2)} AS DECIMAL(5,2)) AS sla_compliance_score,
       csat AS avg_csat_score, res AS total_tickets_resolved, n - met AS total_sla_breaches,
       CAST((n - met) * 150 AS BIGINT) AS estimated_breach_cost, res * 100.0 / n AS resolution_rate_pct,
       {_cuts('pct', 'ON TARGET', 'WARNING', 'BREACH RISK')} AS sla_status_label,
       {_cuts('pct', 'Green', 'Yellow', 'Red')} AS sla_traffic_light,
       {_cuts('pct', '#1DB954', '#FF9800', '#F44336')} AS sla_bar_color
FROM p"""

AT_RISK_AGENT_COUNT_SQL = f"""WITH {MODEL_CTES}
SELECT department, month, count(DISTINCT CASE WHEN handle_rate < 0.80 THEN agent_id END) AS at_risk_agents
FROM calls_m GROUP BY department, month"""

ACTIVE_AGENT_COUNT_SQL = f"""WITH {clean_roster_ctes(ROSTER_RUN_DATE)}
SELECT upper(department) AS department, count(*) FILTER (WHERE is_active) AS active_agents
FROM clean_roster GROUP BY 1"""

AGENT_MEASURE_SCORE_SQL = f"""WITH {MODEL_CTES}, j AS ({_pooled(['agent_id', 'month'])})
SELECT agent_id, month, {HANDLE} AS call_handle_score, {CSAT} AS csat_score_normalized, {SLA} AS sla_compliance_score,
       {EFFICIENCY} AS efficiency_score, {SCORE} AS agent_performance_score, {_band(SCORE)} AS measure_band,
       CASE WHEN {SCORE} >= 90 THEN '#1DB954' WHEN {SCORE} >= 75 THEN '#4CAF50' WHEN {SCORE} >= 60 THEN '#2196F3'
            WHEN {SCORE} >= 45 THEN '#FF9800' ELSE '#F44336' END AS score_color
FROM j"""

DEPARTMENT_POOLED_SCORE_SQL = f"""WITH {MODEL_CTES},
agent_dept AS (SELECT DISTINCT agent_id, department FROM (SELECT agent_id, department FROM calls_m UNION ALL SELECT agent_id, department FROM tickets_m)),
a AS (SELECT agent_id, month, {SCORE} AS s FROM ({_pooled(['agent_id', 'month'])})),
d AS (SELECT department, month, {SCORE} AS s FROM ({_pooled(['department', 'month'])}))
SELECT a.agent_id, a.month, ad.department, a.s AS agent_performance_score, d.s AS department_avg_score,
       CAST(a.s - d.s AS DECIMAL(8,2)) AS score_vs_dept_avg
FROM a JOIN agent_dept ad ON ad.agent_id = a.agent_id
LEFT JOIN d ON d.department IS NOT DISTINCT FROM ad.department AND d.month = a.month"""

COMPANY_SCORE_COMPARISON_SQL = f"""WITH {MODEL_CTES},
a AS (SELECT agent_id, month, {SCORE} AS s FROM ({_pooled(['agent_id', 'month'])})),
c AS (SELECT month, {SCORE} AS s FROM ({_pooled(['month'])}))
SELECT a.agent_id, a.month, a.s AS agent_performance_score, c.s AS company_avg_score,
       CAST(a.s - c.s AS DECIMAL(8,2)) AS score_vs_company_avg
FROM a LEFT JOIN c ON c.month = a.month"""

SLA_MONTH_OVER_MONTH_SQL = f"""WITH {MODEL_CTES},
g AS (SELECT department, month, count(*) FILTER (WHERE is_sla_met) * 100.0 / count(*) AS sla_pct FROM tickets_m GROUP BY ALL),
j AS (SELECT g.department, g.month, g.sla_pct, p.sla_pct AS sla_pct_last_month
      FROM g LEFT JOIN g p ON p.department IS NOT DISTINCT FROM g.department AND p.month = CAST(g.month - INTERVAL 1 MONTH AS DATE))
SELECT *, sla_pct - coalesce(sla_pct_last_month, 0) AS sla_mom_change,
       CASE WHEN sla_pct - coalesce(sla_pct_last_month, 0) > 2 THEN '▲ Improving'
            WHEN sla_pct - coalesce(sla_pct_last_month, 0) < -2 THEN '▼ Declining' ELSE '► Stable' END AS score_trend_arrow
FROM j"""

CSAT_MONTH_OVER_MONTH_SQL = f"""WITH {MODEL_CTES},
g AS (SELECT department, month, avg(CAST(csat_rating AS DOUBLE)) AS avg_csat FROM tickets_m GROUP BY ALL),
j AS (SELECT g.department, g.month, g.avg_csat, p.avg_csat AS csat_last_month
      FROM g LEFT JOIN g p ON p.department IS NOT DISTINCT FROM g.department AND p.month = CAST(g.month - INTERVAL 1 MONTH AS DATE))
SELECT *, coalesce(avg_csat, 0) - coalesce(csat_last_month, 0) AS csat_mom_change FROM j"""

MEASURE_RANK_OVERALL_SQL = f"""WITH {MODEL_CTES},
s AS (SELECT employee_name, month, {SCORE} AS score FROM ({_pooled(['employee_name', 'month'], 'employee_name IS NOT NULL')}))
SELECT employee_name, month, score, CAST(dense_rank() OVER (PARTITION BY month ORDER BY score DESC) AS INTEGER) AS agent_rank_overall
FROM s"""

MEASURE_RANK_IN_DEPARTMENT_SQL = f"""WITH {MODEL_CTES},
s AS (SELECT department, employee_name, month, {SCORE} AS score
      FROM ({_pooled(['department', 'employee_name', 'month'], 'employee_name IS NOT NULL')}))
SELECT department, employee_name, month, score,
       CAST(dense_rank() OVER (PARTITION BY department, month ORDER BY score DESC) AS INTEGER) AS agent_rank_in_department
FROM s"""

TOP_PERFORMER_BY_MONTH_SQL = f"""WITH {MODEL_CTES},
s AS (SELECT employee_name, month, {SCORE} AS score FROM ({_pooled(['employee_name', 'month'], 'employee_name IS NOT NULL')}))
SELECT month, employee_name AS top_performer_name, score FROM s
QUALIFY row_number() OVER (PARTITION BY month ORDER BY score DESC, employee_name) = 1"""

TOP_DEPARTMENT_BY_MONTH_SQL = f"""WITH {MODEL_CTES},
s AS (SELECT department, month, {SCORE} AS score FROM ({_pooled(['department', 'month'], 'department IS NOT NULL')}))
SELECT month, department AS top_department, score FROM s
QUALIFY row_number() OVER (PARTITION BY month ORDER BY score DESC, department) = 1"""

STAR_AGENT_COUNT_SQL = f"""WITH {MODEL_CTES},
s AS (SELECT agent_id, month, n_calls, {SCORE} AS score FROM ({_pooled(['agent_id', 'month'])}))
SELECT month, count(*) FILTER (WHERE score >= 90) AS star_agents FROM s WHERE n_calls > 0 GROUP BY month"""

BREACHES_MONTH_TO_DATE_SQL = f"""WITH {MODEL_CTES},
d AS (SELECT department, ticket_date, month, count(*) FILTER (WHERE NOT is_sla_met) AS b FROM tickets_m GROUP BY ALL)
SELECT department, ticket_date,
       CAST(sum(b) OVER (PARTITION BY department, month ORDER BY ticket_date ROWS UNBOUNDED PRECEDING) AS BIGINT) AS tickets_breached_mtd
FROM d"""

WEEKLY_DEPARTMENT_PACK_SQL = f"""WITH {MODEL_CTES},
cw AS (SELECT *, year(call_date) AS year_number,
              CAST((dayofyear(call_date) + dayofweek(make_date(year(call_date), 1, 1)) - 1) // 7 + 1 AS INTEGER) AS week_number FROM calls_m),
tw AS (SELECT *, year(ticket_date) AS year_number,
              CAST((dayofyear(ticket_date) + dayofweek(make_date(year(ticket_date), 1, 1)) - 1) // 7 + 1 AS INTEGER) AS week_number FROM tickets_m),
ca AS (SELECT department, year_number, week_number, sum(calls_offered) AS o, sum(calls_handled) AS h, sum(calls_abandoned) AS ab FROM cw GROUP BY ALL),
ta AS (SELECT department, year_number, week_number, count(*) AS n, count(*) FILTER (WHERE is_sla_met) AS met,
              count(*) FILTER (WHERE status = 'RESOLVED') AS res FROM tw GROUP BY ALL)
SELECT coalesce(ca.department, ta.department) AS department, CAST(coalesce(ca.year_number, ta.year_number) AS INTEGER) AS year_number,
       coalesce(ca.week_number, ta.week_number) AS week_number, CAST(coalesce(o, 0) AS BIGINT) AS calls_offered,
       CAST(coalesce(h, 0) AS BIGINT) AS calls_handled,
       CASE WHEN coalesce(o, 0) = 0 THEN 0.0 ELSE ab * 100.0 / o END AS abandonment_rate_pct,
       coalesce(n, 0) AS tickets, CASE WHEN coalesce(n, 0) = 0 THEN 0.0 ELSE met * 100.0 / n END AS sla_compliance_pct,
       coalesce(res, 0) AS tickets_resolved
FROM ca FULL JOIN ta ON ca.department IS NOT DISTINCT FROM ta.department AND ca.year_number = ta.year_number AND ca.week_number = ta.week_number"""

DEPARTMENT_DAILY_DASHBOARD_SQL = f"""WITH {MODEL_CTES},
ca AS (SELECT department, call_date AS activity_date, sum(calls_offered) AS o, sum(calls_handled) AS h, sum(calls_abandoned) AS ab,
              avg(avg_handle_time_sec) AS aht FROM calls_m GROUP BY ALL),
ta AS (SELECT department, ticket_date AS activity_date, count(*) AS n, count(*) FILTER (WHERE is_sla_met) AS met,
              count(*) FILTER (WHERE status = 'RESOLVED') AS res FROM tickets_m GROUP BY ALL)
SELECT coalesce(ca.department, ta.department) AS department, coalesce(ca.activity_date, ta.activity_date) AS activity_date,
       CAST(coalesce(o, 0) AS BIGINT) AS calls_offered, CAST(coalesce(h, 0) AS BIGINT) AS calls_handled,
       CASE WHEN coalesce(o, 0) = 0 THEN 0.0 ELSE ab * 100.0 / o END AS abandonment_rate_pct, aht AS avg_handle_time_sec,
       coalesce(n, 0) AS tickets, CASE WHEN coalesce(n, 0) = 0 THEN 0.0 ELSE met * 100.0 / n END AS sla_compliance_pct,
       coalesce(res, 0) AS tickets_resolved
FROM ca FULL JOIN ta ON ca.department IS NOT DISTINCT FROM ta.department AND ca.activity_date = ta.activity_date"""

EXECUTIVE_SUMMARY_BY_MONTH_SQL = f"""WITH {MODEL_CTES},
ca AS (SELECT month, sum(calls_offered) AS o, sum(calls_handled) AS h, sum(calls_abandoned) AS ab, avg(avg_handle_time_sec) AS aht
       FROM calls_m GROUP BY month),
ta AS (SELECT month, count(*) AS n, count(*) FILTER (WHERE is_sla_met) AS met, avg(CAST(csat_rating AS DOUBLE)) AS csat,
              count(*) FILTER (WHERE status = 'RESOLVED') AS res FROM tickets_m GROUP BY month),
s AS (SELECT month, {SCORE} AS company_score FROM ({_pooled(['month'])}))
SELECT coalesce(ca.month, ta.month) AS month, CAST(coalesce(o, 0) AS BIGINT) AS total_calls_offered,
       CAST(coalesce(h, 0) AS BIGINT) AS total_calls_handled,
       CASE WHEN coalesce(o, 0) = 0 THEN 0.0 ELSE ab * 100.0 / o END AS abandonment_rate_pct, aht AS avg_handle_time_sec,
       CASE WHEN coalesce(n, 0) = 0 THEN 0.0 ELSE met * 100.0 / n END AS sla_compliance_pct, csat AS avg_csat_score,
       coalesce(res, 0) AS total_tickets_resolved, coalesce(n - met, 0) AS total_sla_breaches,
       CAST(coalesce(n - met, 0) * 150 AS BIGINT) AS estimated_breach_cost, s.company_score
FROM ca FULL JOIN ta ON ca.month = ta.month JOIN s ON s.month = coalesce(ca.month, ta.month)"""

# --------------------------------------------------------------------------- reports over the star schema

DEPARTMENT_SLA_SUMMARY_SQL = f"""WITH {STAR_CTES}
SELECT d.department_name, strftime(make_date(f.date_sk // 10000, f.date_sk // 100 % 100, 1), '%B') AS month_name,
       CAST(f.date_sk // 10000 AS INTEGER) AS year_number,
       CAST(sum(tickets_assigned) AS BIGINT) AS total_tickets, CAST(sum(tickets_resolved) AS BIGINT) AS total_resolved,
       CAST(sum(tickets_breached) AS BIGINT) AS total_breached,
       {_trunc6_round('sum(sla_compliance_rate) * 100', 'count(sla_compliance_rate)', 2, 5, 4)} AS sla_compliance_pct,
       {_trunc6_round('sum(avg_resolution_hrs)', 'count(avg_resolution_hrs)', 2, 6, 2)} AS avg_resolution_hrs,
       {_trunc6_round('sum(avg_csat_rating)', 'count(avg_csat_rating)', 2, 4, 1)} AS avg_csat
FROM ticket_fact f JOIN dept_dim_new d ON d.dept_sk = f.dept_sk
GROUP BY 1, 2, 3"""

MONTHLY_PERFORMANCE_TREND_SQL = f"""WITH {STAR_CTES},
m AS (
  SELECT d.department_name, CAST(k.date_sk // 10000 AS INTEGER) AS year_number,
         strftime(make_date(k.date_sk // 10000, k.date_sk // 100 % 100, 1), '%B') AS month_name,
         CAST(k.date_sk // 100 % 100 AS INTEGER) AS month_number,
         CAST(sum(agent_performance_score) * 100 AS HUGEINT) * 10000 // count(agent_performance_score) AS mean_e6,
         {_trunc6_round('sum(csat_score_norm)', 'count(csat_score_norm)', 2, 5, 2)} AS avg_csat_score,
         {_trunc6_round('sum(sla_compliance_score)', 'count(sla_compliance_score)', 2, 5, 2)} AS avg_sla_score,
         count(DISTINCT k.agent_sk) AS active_agents,
         count(*) FILTER (WHERE performance_band = 'STAR') AS star_agents,
         count(*) FILTER (WHERE performance_band = 'AT RISK') AS at_risk_agents
  FROM kpi k JOIN dept_dim_new d ON d.dept_sk = k.dept_sk GROUP BY 1, 2, 3, 4)
SELECT department_name, year_number, month_name, month_number,
       CAST(ROUND(CAST(mean_e6 AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)), 2) AS DECIMAL(5,2)) AS avg_score,
       avg_csat_score, avg_sla_score, active_agents, star_agents, at_risk_agents,
       CAST(ROUND(CAST(mean_e6 - lag(mean_e6) OVER (PARTITION BY department_name ORDER BY year_number, month_number) AS DECIMAL(38,0))
                  * CAST(0.000001 AS DECIMAL(38,6)), 2) AS DECIMAL(6,2)) AS mom_score_change
FROM m"""

CALL_PERFORMANCE_SUMMARY_SQL = f"""WITH {STAR_CTES}
SELECT d.department_name, strftime(make_date(f.date_sk // 10000, f.date_sk // 100 % 100, 1), '%B') AS month_name,
       CAST(sum(calls_offered) AS BIGINT) AS total_calls_offered, CAST(sum(calls_handled) AS BIGINT) AS total_calls_handled,
       CAST(sum(calls_abandoned) AS BIGINT) AS total_abandoned,
       {_trunc6_round('sum(abandonment_rate) * 100', 'count(abandonment_rate)', 2, 5, 4)} AS avg_abandonment_pct,
       {_trunc6_round('sum(handle_rate) * 100', 'count(handle_rate)', 2, 5, 4)} AS avg_handle_rate_pct,
       CAST(sum(avg_handle_time_sec) // count(avg_handle_time_sec) AS INTEGER) AS avg_handle_time_sec,
       {_trunc6_round('sum(csat_score)', 'count(csat_score)', 2, 4, 2)} AS avg_csat_score
FROM call_fact f JOIN dept_dim_new d ON d.dept_sk = f.dept_sk
GROUP BY 1, 2"""

AGENT_LEADERBOARD_SQL = f"""WITH {STAR_CTES}
SELECT a.agent_name, d.department_name, k.agent_performance_score, k.performance_band, k.rank_overall, k.rank_in_department,
       k.call_handle_score, k.csat_score_norm, k.sla_compliance_score, k.ticket_volume_score, k.efficiency_score
FROM kpi k JOIN agent_dim_new a ON a.agent_sk = k.agent_sk JOIN dept_dim_new d ON d.dept_sk = k.dept_sk
WHERE a.is_active"""

AT_RISK_AGENTS_SQL = f"""WITH {STAR_CTES}
SELECT a.agent_name, d.department_name, k.agent_performance_score, k.sla_compliance_score, k.csat_score_norm,
       k.call_handle_score, k.performance_band, CAST(strptime(CAST(k.date_sk AS VARCHAR), '%Y%m%d') AS DATE) AS full_date
FROM kpi k JOIN agent_dim_new a ON a.agent_sk = k.agent_sk JOIN dept_dim_new d ON d.dept_sk = k.dept_sk
WHERE a.is_active AND k.performance_band IN ('AT RISK', 'NEEDS WORK')"""

LOW_SCORE_STREAKS_SQL = f"""WITH {STAR_CTES},
low AS (SELECT agent_sk, CAST(strptime(CAST(date_sk AS VARCHAR), '%Y%m%d') AS DATE) AS day, agent_performance_score
        FROM kpi WHERE performance_band IN ('AT RISK', 'NEEDS WORK')),
isl AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY agent_sk ORDER BY day) AS INTEGER) AS grp FROM low)
SELECT agent_sk, min(day) AS streak_start, max(day) AS streak_end, CAST(count(*) AS INTEGER) AS days,
       min(agent_performance_score) AS worst_score
FROM isl GROUP BY agent_sk, grp HAVING count(*) >= 3"""

BUSIEST_AGENTS_BY_MONTH_SQL = f"""WITH {CLEAN_TICKETS_CTES},
g AS (SELECT CAST(date_trunc('month', ticket_date) AS DATE) AS month, agent_id, count(*) AS tickets FROM clean_tickets GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY tickets DESC, agent_id) AS INTEGER) AS rank,
             sum(tickets) OVER (PARTITION BY month) AS total FROM g)
SELECT month, rank, agent_id, tickets, CAST({_half_up('tickets * 100', 'total', 2)} AS DECIMAL(5,2)) AS share_pct
FROM r WHERE rank <= 5"""

# --------------------------------------------------------------------------- alerts

SLA_BREACH_ALERT_SQL = f"""WITH {CLEAN_TICKETS_CTES}, {clean_roster_ctes(ROSTER_RUN_DATE)},
g AS (SELECT r.employee_name AS agent_name, r.department, count(t.source_ticket_id) AS total_tickets,
             count(*) FILTER (WHERE NOT t.is_sla_met) AS breached_tickets, count(*) FILTER (WHERE t.is_sla_met) AS met
      FROM clean_tickets t JOIN clean_roster r ON r.employee_id = t.agent_id
      WHERE t.ticket_date = DATE '2024-03-05' GROUP BY 1, 2),
p AS (SELECT *, CAST({_half_up('met * 100', 'total_tickets', 1)} AS DECIMAL(4,1)) AS sla_compliance_pct FROM g WHERE total_tickets > 0)
SELECT agent_name, department, total_tickets, breached_tickets, sla_compliance_pct FROM p WHERE sla_compliance_pct < 80"""

_DEPT_MONTH_CALLS = f"""WITH {CLEAN_CALLS_CTES}, {clean_roster_ctes(ROSTER_RUN_DATE)},
g AS (SELECT upper(r.department) AS department, CAST(date_trunc('month', c.call_date) AS DATE) AS month,
             CAST(sum(calls_offered) AS BIGINT) AS calls_offered, CAST(sum(calls_abandoned) AS BIGINT) AS calls_abandoned,
             CAST(sum(calls_handled) AS BIGINT) AS calls_handled,
             sum(CAST(avg_handle_time_sec AS HUGEINT) * calls_handled) AS aht_x
      FROM clean_calls c LEFT JOIN clean_roster r ON r.employee_id = c.agent_id WHERE c.is_valid GROUP BY 1, 2)"""

ABANDONMENT_ALERT_SQL = f"""{_DEPT_MONTH_CALLS},
p AS (SELECT *, CAST({_half_up('calls_abandoned * 100', 'calls_offered', 2)} AS DECIMAL(7,2)) AS abandonment_pct FROM g WHERE calls_offered > 0)
SELECT department, month, calls_offered, calls_abandoned, abandonment_pct FROM p WHERE abandonment_pct > 10"""

WEIGHTED_AHT_ALERT_SQL = f"""{_DEPT_MONTH_CALLS},
p AS (SELECT *, CAST({_half_up('aht_x', 'calls_handled', 2)} AS DECIMAL(12,2)) AS weighted_aht_sec FROM g WHERE calls_handled <> 0)
SELECT department, month, calls_handled, weighted_aht_sec FROM p WHERE weighted_aht_sec > 360"""

# --------------------------------------------------------------------------- run log and control tables

RUN_LOG_SUMMARY_SQL = """
SELECT pipeline_name, run_date, count(*) AS attempts, count(*) FILTER (WHERE status = 'FAILED') AS failures,
       arg_max_null(status, (logged_at, audit_id)) AS final_status,
       CAST(arg_max_null(records_loaded, (logged_at, audit_id)) FILTER (WHERE status = 'SUCCESS') AS BIGINT) AS records_loaded,
       CAST(sum(duration_sec) AS BIGINT) AS total_duration_sec
FROM run_log GROUP BY pipeline_name, run_date"""

TRANSFORM_DAYS_TO_RERUN_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY)) AS DATE) AS run_date FROM run_log),
t AS (SELECT run_date, count(*) AS attempts, count(*) FILTER (WHERE status = 'SUCCESS') AS ok,
             arg_max_null(error_message, (logged_at, audit_id)) AS last_error
      FROM run_log WHERE pipeline_name = 'transform_daily' GROUP BY run_date)
SELECT d.run_date, CAST(coalesce(t.attempts, 0) AS BIGINT) AS attempts, t.last_error
FROM days d LEFT JOIN t ON t.run_date = d.run_date WHERE coalesce(t.ok, 0) = 0"""

REPORT_READINESS_SQL = """
SELECT audit_id, run_date, CAST(records_loaded AS BIGINT) AS records_loaded, logged_at FROM run_log
WHERE pipeline_name = 'transform_daily' AND run_date = DATE '2024-03-06' AND status = 'SUCCESS'
ORDER BY logged_at DESC, audit_id DESC LIMIT 1"""

ADVANCE_WATERMARKS_SQL = """
WITH runs AS (
  SELECT m.pipeline_name, r.audit_id, r.status, r.records_loaded, r.logged_at
  FROM source_marks m JOIN run_log r ON r.pipeline_name = 'extract_sources'
       AND (m.last_successful_run IS NULL OR r.logged_at > m.last_successful_run)
  WHERE m.pipeline_name IN ('call_extract', 'ticket_extract', 'employee_extract')),
agg AS (
  SELECT pipeline_name,
         arg_max_null(logged_at, (logged_at, audit_id)) FILTER (WHERE status = 'SUCCESS') AS ok_at,
         arg_max_null(records_loaded, (logged_at, audit_id)) FILTER (WHERE status = 'SUCCESS') AS ok_rows,
         arg_max_null(status, (logged_at, audit_id)) AS last_status, max(logged_at) AS last_at
  FROM runs GROUP BY pipeline_name)
SELECT m.pipeline_name,
       CASE WHEN a.ok_at IS NOT NULL THEN a.ok_at ELSE m.last_successful_run END AS last_successful_run,
       CASE WHEN a.last_at IS NOT NULL THEN a.last_status ELSE m.last_run_status END AS last_run_status,
       CAST(CASE WHEN a.ok_at IS NOT NULL THEN a.ok_rows ELSE m.records_processed END AS BIGINT) AS records_processed,
       CASE WHEN a.last_at IS NOT NULL THEN a.last_at ELSE m.updated_at END AS updated_at
FROM source_marks m LEFT JOIN agg a ON a.pipeline_name = m.pipeline_name"""

EXTRACT_ROSTER_INCREMENTAL_SQL = """
SELECT r.* FROM roster_extract r,
     (SELECT last_successful_run AS mark FROM source_marks WHERE pipeline_name = 'employee_extract') m
WHERE r.modified_date <= TIMESTAMPTZ '2024-04-01 00:00:00+00' AND (m.mark IS NULL OR r.modified_date > m.mark)"""

LATE_ROWS_BY_DATE_SQL = f"""
WITH c AS (SELECT {_business_date("regexp_replace(trim(call_date), '[T ].*$', '')")} AS d, {_id('trim(agent_id)')} AS a
           FROM call_feed WHERE CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) = DATE '2024-03-06'),
t AS (SELECT {_business_date("regexp_replace(trim(ticket_date), '[T ].*$', '')")} AS d, {_id('trim(agent_id)')} AS a
      FROM ticket_feed WHERE CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) = DATE '2024-03-06'),
cl AS (SELECT d, count(*) AS n FROM c WHERE a IS NOT NULL AND d < DATE '2024-03-05' GROUP BY d),
tl AS (SELECT d, count(*) AS n FROM t WHERE a IS NOT NULL AND d < DATE '2024-03-05' GROUP BY d)
SELECT coalesce(cl.d, tl.d) AS business_date, coalesce(cl.n, 0) AS late_call_rows, coalesce(tl.n, 0) AS late_ticket_rows
FROM cl FULL JOIN tl ON cl.d = tl.d"""

# --------------------------------------------------------------------------- data quality

CALL_QUALITY_SUMMARY_SQL = f"""WITH {clean_calls_ctes("(SELECT * FROM call_feed WHERE CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) = DATE '2024-03-06')")}
SELECT count(*) AS total_rows, CAST(sum(CASE WHEN is_valid THEN 1 ELSE 0 END) AS BIGINT) AS valid_rows,
       CAST(sum(CASE WHEN NOT is_valid THEN 1 ELSE 0 END) AS BIGINT) AS invalid_rows FROM clean_calls"""

TICKET_QUALITY_SUMMARY_SQL = f"""WITH {clean_tickets_ctes("(SELECT * FROM ticket_feed WHERE CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) = DATE '2024-03-06')")}
SELECT count(*) AS total_rows, CAST(sum(CASE WHEN is_valid THEN 1 ELSE 0 END) AS BIGINT) AS valid_rows,
       CAST(sum(CASE WHEN is_sla_met THEN 1 ELSE 0 END) AS BIGINT) AS sla_met,
       CAST(sum(CASE WHEN NOT is_sla_met THEN 1 ELSE 0 END) AS BIGINT) AS sla_breached FROM clean_tickets"""

QUARANTINE_BAD_ROWS_SQL = f"""WITH {CLEAN_CALLS_CTES}, {CLEAN_TICKETS_CTES},
calls_all AS (SELECT raw_id, loaded_at, agent_id, call_date,
                     {_int('o')} AS p_offered, {_int('h')} AS p_handled, {_int('ab')} AS p_abandoned, {_int('t')} AS p_aht,
                     {_dec('c', 4, 2)} AS csat FROM call_text, LATERAL (SELECT {_id('a')} AS agent_id, {_business_date('d')} AS call_date)),
calls_r AS (SELECT *, coalesce(p_offered, 0) AS o2, coalesce(p_handled, 0) AS h2, coalesce(p_abandoned, 0) AS a2 FROM calls_all),
calls_q AS (SELECT 'calls' AS feed, raw_id,
              CASE WHEN agent_id IS NULL THEN 'Invalid agent_id' WHEN call_date IS NULL THEN 'Invalid date format'
                   WHEN p_offered < 0 THEN 'Negative calls_offered' WHEN p_handled > p_offered THEN 'Handled > Offered'
                   WHEN (o2 > 0 AND ((2 * abs(CAST(a2 AS HUGEINT)) * 10000 + o2) // (2 * o2) >= 100000))
                     OR (o2 > 0 AND ((2 * abs(CAST(h2 AS HUGEINT)) * 10000 + o2) // (2 * o2) >= 100000))
                     OR csat >= 50 OR p_aht BETWEEN -24 AND -1 THEN 'Out of range' END AS reason, loaded_at
            FROM calls_r),
tickets_q AS (SELECT 'tickets' AS feed, raw_id,
                CASE WHEN agent_id IS NULL THEN 'Invalid agent_id' WHEN ticket_date IS NULL THEN 'Invalid date format'
                     WHEN resolution_time_hrs < 0 THEN 'Negative resolution_time_hrs' END AS reason, loaded_at
              FROM ticket_typed)
SELECT * FROM calls_q WHERE reason IS NOT NULL UNION ALL SELECT * FROM tickets_q WHERE reason IS NOT NULL"""

# --------------------------------------------------------------------------- loads and history

_LOADED_0306 = "CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) = DATE '2024-03-06'"

INGEST_CALL_FEED_SQL = """
SELECT raw_id, agent_id, call_date, calls_offered, calls_handled, calls_abandoned, avg_handle_time_sec,
       avg_hold_time_sec, csat_score, loaded_at, source_file, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_date
FROM call_feed"""

INGEST_TICKET_FEED_SQL = """
SELECT raw_id, ticket_id, agent_id, ticket_date, priority, ticket_type, status, resolution_time_hrs, sla_target_hrs,
       csat_rating, loaded_at, source_file, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_date
FROM ticket_feed"""

RELOAD_SILVER_CALLS_BATCH_SQL = (
    f"WITH {clean_calls_ctes(f'(SELECT * FROM call_feed WHERE {_LOADED_0306})')} SELECT * FROM clean_calls"
)
RELOAD_SILVER_TICKETS_BATCH_SQL = (
    f"WITH {clean_tickets_ctes(f'(SELECT * FROM ticket_feed WHERE {_LOADED_0306})')} SELECT * FROM clean_tickets"
)
RELOAD_CALL_FACT_DAY_SQL = f"WITH {STAR_CTES} SELECT * FROM call_fact WHERE date_sk = 20240305"

_REFRESH_CTES = star_ctes("2024-03-06", "2024-03-06 07:00:00+00")
DAILY_REFRESH_SQL = f"""WITH {_REFRESH_CTES},
late AS (
  SELECT d FROM (
    SELECT {_business_date("regexp_replace(trim(call_date), '[T ].*$', '')")} AS d, {_id('trim(agent_id)')} AS a
    FROM cf WHERE {_LOADED_0306}
    UNION ALL
    SELECT {_business_date("regexp_replace(trim(ticket_date), '[T ].*$', '')")} AS d, {_id('trim(agent_id)')} AS a
    FROM tf WHERE {_LOADED_0306})
  WHERE a IS NOT NULL AND d < DATE '2024-03-05'),
touched AS (SELECT DISTINCT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_sk FROM late UNION SELECT 20240305)
SELECT * FROM kpi WHERE date_sk IN (SELECT date_sk FROM touched)"""

AGENT_HISTORY_SCD2_SQL = f"""WITH {clean_roster_ctes(ROSTER_RUN_DATE)},
v AS (SELECT DISTINCT employee_id, employee_name, department, job_role, monthly_income, is_active, modified_date, loaded_at
      FROM roster_typed WHERE employee_id IS NOT NULL AND employee_name IS NOT NULL AND department IS NOT NULL),
f AS (SELECT *, row_number() OVER w = 1 OR NOT (
          lag(employee_name) OVER w IS NOT DISTINCT FROM employee_name AND lag(department) OVER w IS NOT DISTINCT FROM department
          AND lag(job_role) OVER w IS NOT DISTINCT FROM job_role AND lag(monthly_income) OVER w IS NOT DISTINCT FROM monthly_income
          AND lag(is_active) OVER w IS NOT DISTINCT FROM is_active) AS keep
      FROM v WINDOW w AS (PARTITION BY employee_id ORDER BY modified_date, loaded_at)),
k AS (SELECT * FROM f WHERE keep)
SELECT employee_id, employee_name, department, job_role, monthly_income, is_active, modified_date AS valid_from,
       lead(modified_date) OVER (PARTITION BY employee_id ORDER BY modified_date, loaded_at) AS valid_to,
       lead(modified_date) OVER (PARTITION BY employee_id ORDER BY modified_date, loaded_at) IS NULL AS is_current
FROM k"""

FEED_CONSTRAINT_AUDIT_SQL = f"""WITH {CLEAN_CALLS_CTES}, {CLEAN_TICKETS_CTES}, {clean_roster_ctes(ROSTER_RUN_DATE)},
c AS (SELECT * FROM call_typed WHERE agent_id IS NOT NULL AND call_date IS NOT NULL),
t AS (SELECT * FROM ticket_typed WHERE agent_id IS NOT NULL AND ticket_date IS NOT NULL),
r AS (SELECT * FROM roster_typed WHERE employee_id IS NOT NULL AND employee_name IS NOT NULL AND department IS NOT NULL)
SELECT 'calls_agent_day_unique' AS rule, (SELECT count(*) FROM (SELECT 1 FROM c GROUP BY agent_id, call_date HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'tickets_id_not_null', (SELECT count(*) FROM t WHERE source_ticket_id IS NULL)
UNION ALL SELECT 'tickets_id_unique', (SELECT count(*) FROM (SELECT 1 FROM t WHERE source_ticket_id IS NOT NULL GROUP BY source_ticket_id HAVING count(*) > 1))
UNION ALL SELECT 'calls_agent_in_roster', (SELECT count(*) FROM c WHERE agent_id NOT IN (SELECT employee_id FROM clean_roster))
UNION ALL SELECT 'tickets_agent_in_roster', (SELECT count(*) FROM t WHERE agent_id NOT IN (SELECT employee_id FROM clean_roster))
UNION ALL SELECT 'roster_id_unique', (SELECT count(*) FROM (SELECT 1 FROM r GROUP BY employee_id HAVING count(*) > 1))"""

RESCORE_DATE_RANGE_SQL = f"WITH {STAR_CTES} SELECT * FROM kpi WHERE date_sk BETWEEN 20240201 AND 20240430"

DEPARTMENT_HEADCOUNT_GAP_SQL = f"""WITH {STAR_CTES}
SELECT d.dept_sk, d.department_name, count(r.employee_id) AS active_agents, d.headcount_target,
       count(r.employee_id) - d.headcount_target AS headcount_gap
FROM dept_dim_new d LEFT JOIN clean_roster r ON upper(trim(d.department_name)) = upper(r.department) AND r.is_active
GROUP BY d.dept_sk, d.department_name, d.headcount_target"""

SLA_TARGET_MISMATCH_SQL = f"""WITH {CLEAN_TICKETS_CTES}
SELECT t.priority, CAST(date_trunc('month', t.ticket_date) AS DATE) AS month, count(*) AS tickets,
       count(*) FILTER (WHERE t.sla_target_hrs <> p.hours) AS mismatched_tickets
FROM clean_tickets t JOIN (VALUES ('CRITICAL', 4), ('HIGH', 8), ('MEDIUM', 24), ('LOW', 72)) p(priority, hours)
     ON p.priority = t.priority
GROUP BY 1, 2"""

# every day looks up the latest version of every ticket landed by then
OPEN_BACKLOG_BY_DAY_SQL = f"""WITH {CLEAN_TICKETS_CTES},
v AS (SELECT *, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS landed, coalesce(source_ticket_id, 'row ' || raw_id) AS ticket
      FROM ticket_typed WHERE agent_id IS NOT NULL AND ticket_date IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(landed), max(landed), INTERVAL 1 DAY)) AS DATE) AS backlog_date FROM v),
known AS (SELECT d.backlog_date, v.ticket, arg_max(v.raw_id, (v.loaded_at, v.raw_id)) AS raw_id
          FROM days d JOIN v ON v.landed <= d.backlog_date GROUP BY 1, 2)
SELECT k.backlog_date, v.priority, count(*) AS open_tickets,
       count(*) FILTER (WHERE 24 * (k.backlog_date - v.ticket_date) > v.sla_target_hrs) AS overdue_tickets
FROM known k JOIN v ON v.raw_id = k.raw_id WHERE v.status IN ('OPEN', 'IN PROGRESS') GROUP BY 1, 2"""

LANDED_ROW_FATES_SQL = f"""WITH {STAR_CTES},
fates AS (
  SELECT 'calls' AS feed, t.loaded_at,
         CASE WHEN t.agent_id IS NULL OR t.call_date IS NULL THEN 'dropped' WHEN c.raw_id IS NULL THEN 'superseded'
              WHEN NOT c.is_valid THEN 'invalid'
              WHEN year(t.call_date) = 2024 AND t.agent_id IN (SELECT agent_id FROM agent_keys) THEN 'in fact'
              ELSE 'unmatched' END AS fate
  FROM call_typed t LEFT JOIN clean_calls c ON c.raw_id = t.raw_id
  UNION ALL
  SELECT 'tickets', t.loaded_at,
         CASE WHEN t.agent_id IS NULL OR t.ticket_date IS NULL THEN 'dropped' WHEN c.raw_id IS NULL THEN 'superseded'
              WHEN NOT c.is_valid THEN 'invalid'
              WHEN year(t.ticket_date) = 2024 AND t.priority IN ('CRITICAL', 'HIGH', 'MEDIUM', 'LOW')
                   AND t.agent_id IN (SELECT agent_id FROM agent_keys) THEN 'in fact'
              ELSE 'unmatched' END
  FROM ticket_typed t LEFT JOIN clean_tickets c ON c.raw_id = t.raw_id)
SELECT feed, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_date, fate, count(*) AS landed_rows FROM fates GROUP BY 1, 2, 3"""

DEPARTMENT_RESULTS_AS_WORKED_SQL = f"""WITH {MODEL_CTES},
versions AS (SELECT employee_id, upper(department) AS department, modified_date, loaded_at FROM roster_typed
             WHERE employee_id IS NOT NULL AND employee_name IS NOT NULL AND department IS NOT NULL),
agent_days AS (SELECT agent_id, call_date AS day FROM clean_calls UNION SELECT agent_id, ticket_date FROM clean_tickets),
worked AS (
  SELECT a.agent_id, a.day,
         coalesce(arg_max(v.department, (v.modified_date, v.loaded_at))
                    FILTER (WHERE CAST(v.modified_date AT TIME ZONE 'UTC' AS DATE) <= a.day),
                  arg_min(v.department, (v.modified_date, v.loaded_at))) AS department
  FROM agent_days a LEFT JOIN versions v ON v.employee_id = a.agent_id GROUP BY 1, 2),
calls_w AS (SELECT c.* EXCLUDE (department), w.department FROM calls_m c
            JOIN worked w ON w.agent_id = c.agent_id AND w.day = c.call_date),
tickets_w AS (SELECT t.* EXCLUDE (department), w.department FROM tickets_m t
              JOIN worked w ON w.agent_id = t.agent_id AND w.day = t.ticket_date)
SELECT department, month, CAST(o AS BIGINT) AS calls_offered, CAST(h AS BIGINT) AS calls_handled, n_t AS tickets,
       n_t - met AS sla_breaches, {SCORE} AS score
FROM ({_pooled(['department', 'month'], calls='calls_w', tickets='tickets_w')})"""


def _packs(source: str, day: str, monthly: bool = False) -> str:
    """Each activity row once per pack and level."""
    sunday = f"{day} - CAST(dayofweek({day}) AS INTEGER)"
    starts = {"daily": day, "weekly": f"CASE WHEN year({sunday}) < year({day}) THEN make_date(year({day}), 1, 1) ELSE {sunday} END"}
    if monthly:
        starts["monthly"] = "month"
    subjects = {"company": "NULL", "department": "department", "agent": "agent_id"}
    return " UNION ALL ".join(
        f"SELECT *, '{pack}' AS pack, {start} AS period_start, '{level}' AS level, CAST({subject} AS VARCHAR) AS subject FROM {source}"
        for pack, start in starts.items() for level, subject in subjects.items()
    )


def _report_packs(model: str, monthly: bool = False) -> str:
    return f"""WITH {model},
calls_p AS ({_packs('calls_m', 'call_date', monthly)}),
tickets_p AS ({_packs('tickets_m', 'ticket_date', monthly)}),
g AS (SELECT *, {SCORE} AS score
      FROM ({_pooled(['pack', 'period_start', 'level', 'subject'], calls='calls_p', tickets='tickets_p')}))
SELECT pack, period_start, level, subject, CAST(o AS BIGINT) AS calls_offered, CAST(h AS BIGINT) AS calls_handled,
       CASE WHEN o = 0 THEN 0.0 ELSE ab * 100.0 / o END AS abandonment_rate_pct,
       CASE WHEN n_calls > 0 THEN aht_sum / n_calls END AS avg_handle_time_sec,
       CASE WHEN n_t = 0 THEN 0.0 ELSE met * 100.0 / n_t END AS sla_compliance_pct,
       CASE WHEN rn > 0 THEN CAST(rs AS DOUBLE) / rn END AS avg_csat_score, res AS tickets_resolved, n_t - met AS sla_breaches,
       score, {_band('score')} AS band,
       CAST(dense_rank() OVER (PARTITION BY pack, period_start, level ORDER BY score DESC) AS INTEGER) AS score_rank
FROM g"""


DAILY_AND_WEEKLY_REPORT_PACKS_SQL = _report_packs(MODEL_CTES)

# The reports due on Monday 1 April 2024.
DELIVER_DUE_REPORTS_SQL = f"""SELECT * FROM ({_report_packs(model_ctes("WHERE loaded_at < TIMESTAMPTZ '2024-04-01 07:00:00+00'"), monthly=True)})
WHERE (pack, period_start) IN (('daily', DATE '2024-03-31'), ('weekly', DATE '2024-03-24'), ('monthly', DATE '2024-03-01'))
  AND EXISTS (SELECT 1 FROM run_log WHERE pipeline_name = 'transform_daily' AND run_date = DATE '2024-04-01' AND status = 'SUCCESS')"""

CATCH_UP_MISSED_REFRESHES_SQL = f"""WITH {STAR_CTES},
missed AS (SELECT run_date FROM ({TRANSFORM_DAYS_TO_RERUN_SQL})),
landed AS (
  SELECT loaded_at, {_business_date("regexp_replace(trim(call_date), '[T ].*$', '')")} AS d, {_id('trim(agent_id)')} AS a FROM call_feed
  UNION ALL
  SELECT loaded_at, {_business_date("regexp_replace(trim(ticket_date), '[T ].*$', '')")}, {_id('trim(agent_id)')} FROM ticket_feed),
owed AS (
  SELECT run_date - 1 AS d FROM missed
  UNION
  SELECT l.d FROM landed l JOIN missed m ON CAST(l.loaded_at AT TIME ZONE 'UTC' AS DATE) = m.run_date
  WHERE l.a IS NOT NULL AND l.d < m.run_date - 1)
SELECT * FROM kpi WHERE date_sk IN (SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) FROM owed)"""

# Rows landed before 07:00 UTC on the day after their own date, less those replaced by then.
_DUE = "CAST(({d} + 1) AS TIMESTAMP) + INTERVAL 7 HOUR"
_CALLS_IN_TIME = f"""(SELECT * FROM call_feed WHERE (loaded_at AT TIME ZONE 'UTC')
  < {_DUE.format(d=_business_date("regexp_replace(trim(call_date), '[T ].*$', '')"))})"""
_TICKETS_IN_TIME = f"""(
  WITH v AS (SELECT raw_id, NULLIF(trim(ticket_id), '') AS id, loaded_at AT TIME ZONE 'UTC' AS at,
                    {_business_date("regexp_replace(trim(ticket_date), '[T ].*$', '')")} AS d
             FROM ticket_feed WHERE {_id('trim(agent_id)')} IS NOT NULL),
  replaced AS (SELECT a.raw_id FROM v a JOIN v b ON a.id = b.id AND (b.at, b.raw_id) > (a.at, a.raw_id)
               WHERE b.d IS NOT NULL AND b.at < {_DUE.format(d='a.d')})
  SELECT f.* REPLACE (CASE WHEN v.id IS NULL THEN NULL ELSE f.ticket_id || '/' || f.raw_id END AS ticket_id)
  FROM ticket_feed f JOIN v ON v.raw_id = f.raw_id
  WHERE v.at < {_DUE.format(d='v.d')} AND v.raw_id NOT IN (SELECT raw_id FROM replaced))"""
SCORE_RESTATEMENTS_SQL = f"""
WITH now AS (WITH {STAR_CTES} SELECT * FROM kpi),
before AS (WITH {star_ctes(calls=_CALLS_IN_TIME, tickets=_TICKETS_IN_TIME)} SELECT * FROM kpi)
SELECT CAST(strptime(CAST(date_sk AS VARCHAR), '%Y%m%d') AS DATE) AS full_date, agent_sk,
       CASE WHEN b.agent_performance_score IS NULL THEN 'added' WHEN n.agent_performance_score IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.agent_performance_score AS published_score, n.agent_performance_score AS current_score,
       b.rank_overall AS published_rank, n.rank_overall AS current_rank
FROM before b FULL JOIN now n USING (date_sk, agent_sk)
WHERE b.agent_performance_score IS DISTINCT FROM n.agent_performance_score"""

TIME_TO_RESOLUTION_SQL = f"""WITH {clean_tickets_ctes("(SELECT * FROM ticket_feed WHERE loaded_at < TIMESTAMPTZ '2024-07-01 00:00:00+00')")},
t AS (SELECT priority, coalesce(resolution_time_hrs, 24 * (DATE '2024-07-01' - ticket_date)) AS hrs,
             resolution_time_hrs IS NOT NULL AS done
      FROM clean_tickets
      WHERE is_valid AND ticket_date < DATE '2024-07-01' AND priority IN ('CRITICAL', 'HIGH', 'MEDIUM', 'LOW')
        AND (resolution_time_hrs IS NOT NULL OR status IN ('OPEN', 'IN PROGRESS'))),
u AS (SELECT DISTINCT priority, hrs FROM t WHERE done),
k AS (SELECT u.priority, u.hrs, count(*) FILTER (WHERE done AND t.hrs = u.hrs) AS resolved, count(*) AS at_risk
      FROM u JOIN t ON t.priority = u.priority AND t.hrs >= u.hrs GROUP BY ALL),
s AS (SELECT *, product(1 - resolved / at_risk) OVER (PARTITION BY priority ORDER BY hrs) AS unresolved FROM k),
q AS (SELECT priority, min(hrs) FILTER (WHERE unresolved <= 0.5 + 1e-9) AS median_hrs,
             min(hrs) FILTER (WHERE unresolved <= 0.25 + 1e-9) AS p75_hrs, min(hrs) FILTER (WHERE unresolved <= 0.1 + 1e-9) AS p90_hrs,
             min(unresolved) FILTER (WHERE hrs <= CASE priority WHEN 'CRITICAL' THEN 4 WHEN 'HIGH' THEN 8 WHEN 'MEDIUM' THEN 24 ELSE 72 END) AS late
      FROM s GROUP BY priority)
SELECT c.priority, c.tickets, c.open_tickets, median_hrs, p75_hrs, p90_hrs, 100 * (1 - coalesce(late, 1)) AS within_target_pct
FROM (SELECT priority, count(*) AS tickets, count(*) FILTER (WHERE NOT done) AS open_tickets FROM t GROUP BY priority) c
LEFT JOIN q ON q.priority = c.priority"""

SLA_CHANGE_CAUSES_SQL = f"""WITH {CLEAN_TICKETS_CTES}, {clean_roster_ctes(ROSTER_RUN_DATE)},
t AS (SELECT upper(trim(r.department)) AS department, date_trunc('month', ticket_date)::DATE AS month, priority, is_sla_met
      FROM clean_tickets LEFT JOIN clean_roster r ON r.employee_id = agent_id),
d AS (SELECT department, month, count(*)::DOUBLE AS n, 100.0 * count(*) FILTER (WHERE is_sla_met) / count(*) AS r FROM t GROUP BY ALL),
p AS (SELECT department, month, priority, count(*) AS n, 100.0 * count(*) FILTER (WHERE is_sla_met) / count(*) AS r FROM t GROUP BY ALL),
m AS (SELECT a.department, a.month, a.n AS n1, a.r AS r1, b.n AS n0, b.r AS r0
      FROM d a JOIN d b ON b.department IS NOT DISTINCT FROM a.department AND b.month + INTERVAL 1 MONTH = a.month),
k AS (SELECT DISTINCT m.*, p.priority FROM m JOIN p ON p.department IS NOT DISTINCT FROM m.department
      AND (p.month = m.month OR p.month + INTERVAL 1 MONTH = m.month)),
e AS (SELECT k.*, coalesce(x.n, 0) AS tickets, coalesce(x.n, 0) / k.n1 AS s1, coalesce(y.n, 0) / k.n0 AS s0,
             coalesce(x.r, y.r) AS x1, coalesce(y.r, x.r) AS x0
      FROM k LEFT JOIN p x ON x.department IS NOT DISTINCT FROM k.department AND x.month = k.month AND x.priority IS NOT DISTINCT FROM k.priority
      LEFT JOIN p y ON y.department IS NOT DISTINCT FROM k.department AND y.month + INTERVAL 1 MONTH = k.month
           AND y.priority IS NOT DISTINCT FROM k.priority)
SELECT department, month, priority, tickets,
       CAST(round(CAST((x1 - x0) * (s1 + s0) / 2 AS DECIMAL(30,12)), 6) AS DECIMAL(12,6)) AS rate_effect,
       CAST(round(CAST((s1 - s0) * ((x1 + x0) / 2 - (r1 + r0) / 2) AS DECIMAL(30,12)), 6) AS DECIMAL(12,6)) AS mix_effect
FROM e"""

AGENT_ID_REPAIR_PROPOSALS_SQL = f"""WITH {clean_roster_ctes(ROSTER_RUN_DATE)},
f AS (SELECT trim(agent_id) AS agent_text, 1 AS c, 0 AS t FROM call_feed WHERE {_id('trim(agent_id)')} IS NULL
      UNION ALL SELECT trim(agent_id), 0, 1 FROM ticket_feed WHERE {_id('trim(agent_id)')} IS NULL),
g AS (SELECT agent_text, sum(c) AS call_rows, sum(t) AS ticket_rows FROM f WHERE agent_text <> '' GROUP BY agent_text)
SELECT agent_text, call_rows, ticket_rows, count(employee_id) AS candidates,
       CASE WHEN count(employee_id) = 1 THEN min(employee_id) END AS suggested_agent_id
FROM g LEFT JOIN clean_roster ON damerau_levenshtein(agent_text, CAST(employee_id AS VARCHAR)) = 1 GROUP BY ALL"""

DAILY_RANKS_SQL = f"""WITH {STAR_CTES}
SELECT strptime(CAST(date_sk AS VARCHAR), '%Y%m%d')::DATE AS full_date, agent_sk, agent_name, department_name,
       agent_performance_score, performance_band, rank_overall, rank_in_department
FROM kpi JOIN agent_dim_new USING (agent_sk) JOIN dept_dim_new USING (dept_sk) WHERE is_active"""

MISSING_RUN_ALARMS_SQL = """
WITH d AS (SELECT unnest(generate_series(DATE '2024-01-02', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS run_date),
w AS (SELECT run_date, (CAST(run_date AS VARCHAR) || ' 08:30:00+00')::TIMESTAMPTZ AS deadline FROM d WHERE isodow(run_date) < 6),
r AS (SELECT w.run_date, w.deadline, l.* EXCLUDE (run_date) FROM w LEFT JOIN run_log l
      ON l.run_date = w.run_date AND l.pipeline_name = 'transform_daily' AND l.logged_at <= w.deadline)
SELECT run_date, deadline, count(audit_id) AS attempts, arg_max(error_message, (logged_at, audit_id)) AS last_error
FROM r WHERE deadline < (SELECT max(logged_at) FROM run_log)
GROUP BY run_date, deadline HAVING count(*) FILTER (WHERE status = 'SUCCESS') = 0"""

ORACLE_SQL: dict[str, str] = {
    "deliver_due_reports": DELIVER_DUE_REPORTS_SQL,
    "catch_up_missed_refreshes": CATCH_UP_MISSED_REFRESHES_SQL,
    "score_restatements": SCORE_RESTATEMENTS_SQL,
    "time_to_resolution": TIME_TO_RESOLUTION_SQL,
    "sla_change_causes": SLA_CHANGE_CAUSES_SQL,
    "agent_id_repair_proposals": AGENT_ID_REPAIR_PROPOSALS_SQL,
    "rescore_date_range": RESCORE_DATE_RANGE_SQL,
    "department_headcount_gap": DEPARTMENT_HEADCOUNT_GAP_SQL,
    "sla_target_mismatch": SLA_TARGET_MISMATCH_SQL,
    "open_backlog_by_day": OPEN_BACKLOG_BY_DAY_SQL,
    "landed_row_fates": LANDED_ROW_FATES_SQL,
    "department_results_as_worked": DEPARTMENT_RESULTS_AS_WORKED_SQL,
    "daily_and_weekly_report_packs": DAILY_AND_WEEKLY_REPORT_PACKS_SQL,
    "clean_calls": CLEAN_CALLS_SQL,
    "clean_tickets": CLEAN_TICKETS_SQL,
    "clean_roster": CLEAN_ROSTER_SQL,
    "upsert_agent_dim": UPSERT_AGENT_DIM_SQL,
    "upsert_department_dim": UPSERT_DEPARTMENT_DIM_SQL,
    "load_call_fact": LOAD_CALL_FACT_SQL,
    "load_ticket_fact": LOAD_TICKET_FACT_SQL,
    "call_scores": CALL_SCORES_SQL,
    "ticket_scores": TICKET_SCORES_SQL,
    "score_agents_daily": SCORE_AGENTS_DAILY_SQL,
    "top_agents": TOP_AGENTS_SQL,
    "call_measures_by_agent_month": CALL_MEASURES_BY_AGENT_MONTH_SQL,
    "ticket_measures_by_department_month": TICKET_MEASURES_BY_DEPARTMENT_MONTH_SQL,
    "at_risk_agent_count": AT_RISK_AGENT_COUNT_SQL,
    "active_agent_count": ACTIVE_AGENT_COUNT_SQL,
    "agent_measure_score": AGENT_MEASURE_SCORE_SQL,
    "department_pooled_score": DEPARTMENT_POOLED_SCORE_SQL,
    "company_score_comparison": COMPANY_SCORE_COMPARISON_SQL,
    "sla_month_over_month": SLA_MONTH_OVER_MONTH_SQL,
    "csat_month_over_month": CSAT_MONTH_OVER_MONTH_SQL,
    "measure_rank_overall": MEASURE_RANK_OVERALL_SQL,
    "measure_rank_in_department": MEASURE_RANK_IN_DEPARTMENT_SQL,
    "top_performer_by_month": TOP_PERFORMER_BY_MONTH_SQL,
    "top_department_by_month": TOP_DEPARTMENT_BY_MONTH_SQL,
    "star_agent_count": STAR_AGENT_COUNT_SQL,
    "breaches_month_to_date": BREACHES_MONTH_TO_DATE_SQL,
    "weekly_department_pack": WEEKLY_DEPARTMENT_PACK_SQL,
    "department_daily_dashboard": DEPARTMENT_DAILY_DASHBOARD_SQL,
    "executive_summary_by_month": EXECUTIVE_SUMMARY_BY_MONTH_SQL,
    "department_sla_summary": DEPARTMENT_SLA_SUMMARY_SQL,
    "monthly_performance_trend": MONTHLY_PERFORMANCE_TREND_SQL,
    "call_performance_summary": CALL_PERFORMANCE_SUMMARY_SQL,
    "agent_leaderboard": AGENT_LEADERBOARD_SQL,
    "at_risk_agents": AT_RISK_AGENTS_SQL,
    "low_score_streaks": LOW_SCORE_STREAKS_SQL,
    "busiest_agents_by_month": BUSIEST_AGENTS_BY_MONTH_SQL,
    "sla_breach_alert": SLA_BREACH_ALERT_SQL,
    "abandonment_alert": ABANDONMENT_ALERT_SQL,
    "weighted_aht_alert": WEIGHTED_AHT_ALERT_SQL,
    "run_log_summary": RUN_LOG_SUMMARY_SQL,
    "transform_days_to_rerun": TRANSFORM_DAYS_TO_RERUN_SQL,
    "report_readiness": REPORT_READINESS_SQL,
    "advance_watermarks": ADVANCE_WATERMARKS_SQL,
    "extract_roster_incremental": EXTRACT_ROSTER_INCREMENTAL_SQL,
    "late_rows_by_date": LATE_ROWS_BY_DATE_SQL,
    "call_quality_summary": CALL_QUALITY_SUMMARY_SQL,
    "ticket_quality_summary": TICKET_QUALITY_SUMMARY_SQL,
    "quarantine_bad_rows": QUARANTINE_BAD_ROWS_SQL,
    "ingest_call_feed": INGEST_CALL_FEED_SQL,
    "ingest_ticket_feed": INGEST_TICKET_FEED_SQL,
    "reload_silver_calls_batch": RELOAD_SILVER_CALLS_BATCH_SQL,
    "reload_silver_tickets_batch": RELOAD_SILVER_TICKETS_BATCH_SQL,
    "reload_call_fact_day": RELOAD_CALL_FACT_DAY_SQL,
    "daily_refresh": DAILY_REFRESH_SQL,
    "agent_history_scd2": AGENT_HISTORY_SCD2_SQL,
    "feed_constraint_audit": FEED_CONSTRAINT_AUDIT_SQL,
}
