"""Expected-result SQL (DuckDB dialect) for the project forecast jobs, used to test them.

As-of date 2024-11-15, so the billable cutoff (the Sunday on or before it) is
2024-11-10 and the current fiscal quarter starts 2024-11-01. Fiscal quarters are
computed here with month arithmetic rather than date truncation, and parent
chains with a recursive walk rather than pointer jumping, so the statements check
the Spark jobs by an independent route.
"""

# Start of the fiscal quarter (February, May, August, November) holding work_date.
_QUARTER = """make_date(
    CAST(((year(work_date) * 12 + month(work_date) - 2) - (year(work_date) * 12 + month(work_date) - 2) % 3 + 1) // 12 AS BIGINT),
    CAST(((year(work_date) * 12 + month(work_date) - 2) - (year(work_date) * 12 + month(work_date) - 2) % 3 + 1) % 12 + 1 AS BIGINT),
    1)"""

_BILLABLE = "billable AND ((kind = 'actual' AND work_date < DATE '2024-11-10') OR (kind = 'forecast' AND work_date >= DATE '2024-11-10'))"

_MEASURES = (
    "actual_hours",
    "forecast_hours",
    "hard_hours",
    "soft_hours",
    "hard_revenue",
    "soft_revenue",
    "forecast_revenue",
    "billable_hours",
    "billable_revenue",
    "deferred_revenue",
    "expenses",
)


def _sum(value: str, condition: str) -> str:
    return f"CAST(COALESCE(SUM({value}) FILTER (WHERE {condition}), 0) AS DECIMAL(28,2))"


FORECAST_QUARTERLY_TOTALS = f"""
SELECT project_id, quarter_start,
       {_sum('hours', "kind = 'actual'")} AS actual_hours,
       {_sum('hours', "kind = 'forecast'")} AS forecast_hours,
       {_sum('hours', "kind = 'forecast' AND booking = 'hard'")} AS hard_hours,
       {_sum('hours', "kind = 'forecast' AND booking = 'soft'")} AS soft_hours,
       {_sum('revenue', "kind = 'forecast' AND booking = 'hard'")} AS hard_revenue,
       {_sum('revenue', "kind = 'forecast' AND booking = 'soft'")} AS soft_revenue,
       {_sum('revenue', "kind = 'forecast'")} AS forecast_revenue,
       {_sum('hours', _BILLABLE)} AS billable_hours,
       {_sum('revenue', _BILLABLE)} AS billable_revenue,
       {_sum('deferred_revenue', 'TRUE')} AS deferred_revenue,
       {_sum('expenses', 'TRUE')} AS expenses
FROM (SELECT *, {_QUARTER} AS quarter_start FROM project_entries) e
GROUP BY project_id, quarter_start
"""

FORECAST_QUARTER_SPINE = f"""
SELECT p.project_id, CAST(g.q AS DATE) AS quarter_start,
       {', '.join(f'CAST(COALESCE(t.{m}, 0) AS DECIMAL(28,2)) AS {m}' for m in _MEASURES)}
FROM projects p
CROSS JOIN generate_series(TIMESTAMP '2019-11-01', TIMESTAMP '2026-11-01', INTERVAL 3 MONTH) AS g(q)
LEFT JOIN ({FORECAST_QUARTERLY_TOTALS}) t
  ON t.project_id = p.project_id AND t.quarter_start = CAST(g.q AS DATE)
"""

FORECAST_EAC = f"""
SELECT p.project_id, DATE '2024-11-10' AS cutoff,
       CAST(COALESCE((SELECT SUM(e.hours) FROM project_entries e
                      WHERE e.project_id = p.project_id AND {_BILLABLE.replace('billable', 'e.billable').replace('kind', 'e.kind').replace('work_date', 'e.work_date')}), 0)
            AS DECIMAL(28,2)) AS eac_hours
FROM projects p
"""

FORECAST_EAC_HISTORY = """
WITH dates AS (
  SELECT CAST(q AS DATE) AS quarter_start, CAST(q AS DATE) - CAST(dayofweek(CAST(q AS DATE)) AS INTEGER) AS cutoff
  FROM range(DATE '2020-02-01', DATE '2024-11-02', INTERVAL 3 MONTH) t(q)
),
known AS (
  SELECT quarter_start, project_id,
         CAST(COALESCE(SUM(hours) FILTER (billable AND kind = 'actual' AND work_date < cutoff), 0) AS DECIMAL(28,2)) AS delivered_hours,
         CAST(COALESCE(SUM(hours) FILTER (billable AND kind = 'forecast' AND work_date >= cutoff), 0) AS DECIMAL(28,2)) AS planned
  FROM dates JOIN project_entries ON entered_at < CAST(quarter_start AS TIMESTAMPTZ)
  WHERE project_id IN (SELECT project_id FROM projects)
  GROUP BY quarter_start, project_id
),
estimates AS (SELECT quarter_start, project_id, delivered_hours, CAST(delivered_hours + planned AS DECIMAL(28,2)) AS eac_hours FROM known)
SELECT quarter_start, project_id, delivered_hours, eac_hours,
       CASE WHEN eac_hours <> 0 THEN CAST(delivered_hours AS DOUBLE) / CAST(eac_hours AS DOUBLE) END AS percent_complete,
       CAST(eac_hours - LAG(eac_hours) OVER (PARTITION BY project_id ORDER BY quarter_start) AS DECIMAL(38,2)) AS eac_change
FROM estimates
"""

PROJECT_BUDGET_RUNOUT = f"""
WITH used AS (
  SELECT project_id, work_date, SUM(COALESCE(hours, 0)) OVER (PARTITION BY project_id ORDER BY work_date) AS used
  FROM project_entries WHERE {_BILLABLE}
),
found AS (
  SELECT p.project_id, p.budget_hours, p.end_date,
         (SELECT MIN(work_date) FROM used u WHERE u.project_id = p.project_id AND u.used > p.budget_hours) AS runs_out_on,
         (SELECT arg_max(used, work_date) FROM used u WHERE u.project_id = p.project_id AND u.work_date <= p.end_date) AS used_at_end
  FROM projects p WHERE p.budget_hours > 0
)
SELECT project_id, budget_hours, end_date, runs_out_on,
       CAST(CASE WHEN end_date IS NOT NULL THEN budget_hours - COALESCE(used_at_end, 0) END AS DECIMAL(38,2)) AS left_at_end,
       CAST(end_date - runs_out_on AS BIGINT) AS days_short
FROM found
"""

FORECAST_RUNNING_TOTALS = f"""
SELECT project_id, quarter_start, billable_hours,
       CAST(SUM(billable_hours) OVER (PARTITION BY project_id ORDER BY quarter_start) AS DECIMAL(38,2)) AS running_hours,
       deferred_revenue,
       CAST(SUM(deferred_revenue) OVER (PARTITION BY project_id ORDER BY quarter_start) AS DECIMAL(38,2))
         AS running_deferred_revenue
FROM ({FORECAST_QUARTER_SPINE}) s
"""

FORECAST_PERCENT_COMPLETE = f"""
SELECT r.project_id, r.quarter_start, r.running_hours, e.eac_hours,
       CASE WHEN e.eac_hours = 0 THEN NULL
            ELSE CAST(r.running_hours AS DOUBLE) / CAST(e.eac_hours AS DOUBLE) END AS percent_complete
FROM ({FORECAST_RUNNING_TOTALS}) r JOIN ({FORECAST_EAC}) e ON r.project_id = e.project_id
"""

CHECK_NOT_GREATER_THAN_ONE = f"SELECT * FROM ({FORECAST_PERCENT_COMPLETE}) p WHERE percent_complete > 1"

CHECK_SUM_MATCHES = f"""
SELECT * FROM ({FORECAST_QUARTERLY_TOTALS}) t
WHERE forecast_revenue <> hard_revenue + soft_revenue
"""

FORECAST_PARENT_ATTRIBUTES = """
SELECT c.project_id,
       CASE WHEN c.project_type = 'integration child' AND c.parent_id IS NOT NULL THEN c.parent_id
            ELSE c.project_id END AS parent_child_key,
       CASE WHEN c.project_type = 'integration child' AND c.parent_id IS NOT NULL AND p.geo IS NOT NULL THEN p.geo
            ELSE c.geo END AS reported_geo
FROM projects c LEFT JOIN projects p ON p.project_id = c.parent_id
"""

FORECAST_PARENT_ROLLUP = f"""
SELECT a.parent_child_key,
       CAST(COUNT(DISTINCT a.project_id) FILTER (WHERE a.project_id <> a.parent_child_key) AS BIGINT) AS children,
       CAST(COALESCE(SUM(e.hours) FILTER (WHERE a.project_id <> a.parent_child_key AND e.kind = 'actual'
                                          AND e.billable AND e.approved), 0) AS DECIMAL(28,2)) AS rolled_actual_hours,
       CAST(COALESCE(SUM(e.hours) FILTER (WHERE e.kind = 'forecast' AND e.billable), 0) AS DECIMAL(28,2))
         AS rolled_forecast_hours
FROM ({FORECAST_PARENT_ATTRIBUTES}) a LEFT JOIN project_entries e ON e.project_id = a.project_id
GROUP BY a.parent_child_key
"""

FORECAST_USD_RATES = """
SELECT project_id, client_currency, hourly_rate, base_rate,
       CASE WHEN base_rate = 0 THEN NULL ELSE CAST(hourly_rate AS DOUBLE) / CAST(base_rate AS DOUBLE) END
         AS hourly_rate_usd
FROM projects
"""

FORECAST_BUDGET_PROGRESS = """
SELECT p.project_id, p.budget_hours,
       CAST(COALESCE(d.h, 0) AS DECIMAL(28,2)) AS delivered_hours,
       CASE WHEN p.budget_hours = 0 THEN NULL
            ELSE CAST(COALESCE(d.h, 0) AS DOUBLE) / CAST(p.budget_hours AS DOUBLE) END AS budget_used,
       CAST(DATEDIFF('day', DATE '2024-11-15', p.end_date) AS BIGINT) AS days_to_expiry
FROM projects p
LEFT JOIN (SELECT project_id, SUM(hours) AS h FROM project_entries
           WHERE kind = 'actual' AND billable AND work_date <= DATE '2024-11-15'
           GROUP BY project_id) d
  ON d.project_id = p.project_id
"""

# Relative quarter labels of the wide report and their quarter starts for as_of 2024-11-15.
_WIDE = (
    ("prev", "2024-08-01"),
    ("curr", "2024-11-01"),
    ("plus1", "2025-02-01"),
    ("plus2", "2025-05-01"),
    ("plus3", "2025-08-01"),
    ("plus4", "2025-11-01"),
    ("plus5", "2026-02-01"),
    ("plus6", "2026-05-01"),
    ("plus7", "2026-08-01"),
)

FORECAST_WIDE = f"""
SELECT p.project_id,
       {', '.join(f"CAST(COALESCE(SUM(t.billable_hours) FILTER (WHERE t.quarter_start = DATE '{d}'), 0) AS DECIMAL(28,2)) AS hours_{label}" for label, d in _WIDE)},
       {', '.join(f"CAST(COALESCE(SUM(t.billable_revenue) FILTER (WHERE t.quarter_start = DATE '{d}'), 0) AS DECIMAL(28,2)) AS revenue_{label}" for label, d in _WIDE)}
FROM projects p LEFT JOIN ({FORECAST_QUARTERLY_TOTALS}) t ON t.project_id = p.project_id
GROUP BY p.project_id
"""

FORECAST_LONG = " UNION ALL ".join(
    f"SELECT project_id, DATE '{d}' AS quarter_start, hours_{label} AS hours, revenue_{label} AS revenue FROM ({FORECAST_WIDE}) w{i}"
    for i, (label, d) in enumerate(_WIDE)
)

FORECAST_GEO_QUARTERLY_USD = f"""
SELECT a.reported_geo, e.quarter_start,
       CAST(SUM(e.hours) AS DECIMAL(28,2)) AS billable_hours,
       SUM(CASE WHEN p.base_rate <> 0 THEN CAST(e.revenue AS DOUBLE) / CAST(p.base_rate AS DOUBLE) END)
         AS billable_revenue_usd
FROM (SELECT *, {_QUARTER} AS quarter_start FROM project_entries WHERE {_BILLABLE}) e
JOIN projects p ON p.project_id = e.project_id
JOIN ({FORECAST_PARENT_ATTRIBUTES}) a ON a.project_id = e.project_id
GROUP BY a.reported_geo, e.quarter_start
"""

_WALK = """
WITH RECURSIVE walk(start_id, cur_id, depth, path) AS (
  SELECT project_id, project_id, 0, [project_id] FROM projects
  UNION ALL
  SELECT w.start_id, p.parent_id, w.depth + 1, list_append(w.path, p.parent_id)
  FROM walk w JOIN projects p ON p.project_id = w.cur_id
  WHERE p.parent_id IS NOT NULL AND p.parent_id <> p.project_id
    AND p.parent_id IN (SELECT project_id FROM projects)
    AND {follow}
    AND NOT list_contains(w.path, p.parent_id)
),
last_step AS (
  SELECT start_id, arg_max(cur_id, depth) AS end_id, MAX(depth) AS depth FROM walk GROUP BY start_id
),
ends AS (
  SELECT l.start_id, l.end_id, l.depth,
         (p.parent_id IS NOT NULL AND p.parent_id <> p.project_id
          AND p.parent_id IN (SELECT project_id FROM projects) AND {end_follow}) AS in_cycle
  FROM last_step l JOIN projects p ON p.project_id = l.end_id
)
"""

PROJECT_HIERARCHY_ROOTS = (
    _WALK.format(follow="TRUE", end_follow="TRUE")
    + """
SELECT start_id AS project_id,
       CASE WHEN in_cycle THEN NULL ELSE end_id END AS root_id,
       CAST(CASE WHEN in_cycle THEN NULL ELSE depth END AS BIGINT) AS depth,
       in_cycle
FROM ends
"""
)

FORECAST_ROLLUP_MULTILEVEL = (
    _WALK.format(follow="p.project_type = 'integration child'", end_follow="p.project_type = 'integration child'")
    + """
, members AS (SELECT start_id AS project_id, end_id AS reporting_id FROM ends WHERE NOT in_cycle)
SELECT m.reporting_id,
       CAST(COUNT(DISTINCT m.project_id) AS BIGINT) AS members,
       CAST(COALESCE(SUM(e.hours) FILTER (WHERE m.project_id <> m.reporting_id AND e.kind = 'actual'
                                          AND e.billable AND e.approved), 0) AS DECIMAL(28,2)) AS rolled_actual_hours,
       CAST(COALESCE(SUM(e.hours) FILTER (WHERE e.kind = 'forecast' AND e.billable), 0) AS DECIMAL(28,2))
         AS rolled_forecast_hours
FROM members m LEFT JOIN project_entries e ON e.project_id = m.project_id
GROUP BY m.reporting_id
"""
)

_FORECAST_COUNTS = f"""
WITH counts AS (
  SELECT 1 AS pos, 'not_null_quarterly_project_id' AS check_name, 'forecast_quarterly_totals' AS model, 'error' AS severity,
         (SELECT COUNT(*) FROM ({FORECAST_QUARTERLY_TOTALS}) t WHERE project_id IS NULL) AS failures
  UNION ALL
  SELECT 2, 'unique_long_project_quarter', 'forecast_long', 'error',
         (SELECT COUNT(*) FROM (SELECT project_id, quarter_start FROM ({FORECAST_LONG}) l
                                WHERE project_id IS NOT NULL AND quarter_start IS NOT NULL
                                GROUP BY project_id, quarter_start HAVING COUNT(*) > 1) u)
  UNION ALL
  SELECT 3, 'not_greater_than_one_percent_complete', 'forecast_percent_complete', 'error',
         (SELECT COUNT(*) FROM ({CHECK_NOT_GREATER_THAN_ONE}) g)
  UNION ALL
  SELECT 4, 'sum_matches_quarterly_revenue', 'forecast_quarterly_totals', 'error',
         (SELECT COUNT(*) FROM ({CHECK_SUM_MATCHES}) s)
  UNION ALL
  SELECT 5, 'not_less_than_zero_entry_hours', 'project_entries', 'warn',
         (SELECT COUNT(*) FROM project_entries WHERE hours < 0)
)
"""

FORECAST_CHECK_SUITE = (
    _FORECAST_COUNTS
    + """
SELECT check_name, model, severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM counts
"""
)

FORECAST_GATED_PUBLISH = (
    _FORECAST_COUNTS
    + """
SELECT check_name, model, severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status,
       (SELECT COUNT(*) FROM counts WHERE severity = 'error' AND failures > 0) = 0 AS published
FROM counts
"""
)

PROJECT_RECORD_CHECKS = """
WITH counts AS (
  SELECT 'not_null_project_id' AS check_name, COUNT(*) AS failures FROM projects WHERE project_id IS NULL
  UNION ALL SELECT 'not_null_project_code', COUNT(*) FROM projects WHERE project_code IS NULL
  UNION ALL SELECT 'not_null_project_type', COUNT(*) FROM projects WHERE project_type IS NULL
  UNION ALL SELECT 'unique_project_id', COUNT(*) FROM
    (SELECT project_id FROM projects WHERE project_id IS NOT NULL GROUP BY project_id HAVING COUNT(*) > 1) i
  UNION ALL SELECT 'unique_project_code', COUNT(*) FROM
    (SELECT project_code FROM projects WHERE project_code IS NOT NULL GROUP BY project_code HAVING COUNT(*) > 1) c
)
SELECT check_name, 'projects' AS model, 'error' AS severity, failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM counts
"""

# Entries with the project they are reported on; ``counted`` follows the rule for parents with and without children.
_REPORTED = f"""
WITH members AS (
  SELECT a.project_id, a.parent_child_key AS key, p.base_rate,
         bool_or(a.project_id <> a.parent_child_key) OVER (PARTITION BY a.parent_child_key) AS has_children
  FROM ({FORECAST_PARENT_ATTRIBUTES}) a JOIN projects p ON p.project_id = a.project_id
),
reported AS (
  SELECT m.key, {_QUARTER} AS quarter_start, e.kind, e.booking, e.hours,
         CAST(e.revenue AS DOUBLE) / NULLIF(m.base_rate, 0) AS revenue,
         CAST(e.expenses AS DOUBLE) / NULLIF(m.base_rate, 0) AS expenses,
         CAST(e.deferred_revenue AS DOUBLE) / NULLIF(m.base_rate, 0) AS deferred,
         COALESCE(({_BILLABLE}) AND (e.kind = 'forecast' OR NOT m.has_children
                                     OR (e.approved AND m.project_id <> m.key)), FALSE) AS counted
  FROM members m JOIN project_entries e ON e.project_id = m.project_id
)
"""

FORECAST_PARENT_COMPLETION = (
    _REPORTED
    + f"""
, grid AS (
  SELECT key, quarter FROM (SELECT DISTINCT key FROM members) k, (VALUES {', '.join(f"(DATE '{d}')" for _, d in _WIDE)}) q(quarter)
),
sums AS (
  SELECT g.key, g.quarter,
         COALESCE(SUM(hours) FILTER (WHERE counted AND quarter_start = quarter), 0) AS billable_hours,
         COALESCE(SUM(hours) FILTER (WHERE counted AND quarter_start <= quarter), 0) AS running_hours,
         COALESCE(SUM(hours) FILTER (WHERE counted), 0) AS eac_hours,
         COALESCE(SUM(revenue) FILTER (WHERE counted AND quarter_start = quarter), 0) AS revenue_usd,
         COALESCE(SUM(expenses) FILTER (WHERE quarter_start = quarter), 0) AS expenses_usd,
         COALESCE(SUM(deferred) FILTER (WHERE quarter_start = quarter), 0) AS deferred_usd,
         COALESCE(SUM(deferred) FILTER (WHERE quarter_start <= quarter), 0) AS running_deferred_usd
  FROM grid g LEFT JOIN reported r ON r.key = g.key
  GROUP BY g.key, g.quarter
)
SELECT key AS parent_child_key, quarter AS quarter_start, CAST(billable_hours AS DECIMAL(28,2)) AS billable_hours,
       CAST(running_hours AS DECIMAL(38,2)) AS running_hours, CAST(eac_hours AS DECIMAL(28,2)) AS eac_hours,
       CAST(running_hours AS DOUBLE) / NULLIF(CAST(eac_hours AS DOUBLE), 0) AS percent_complete,
       revenue_usd, expenses_usd, deferred_usd, running_deferred_usd
FROM sums
"""
)

FORECAST_REVENUE_OUTLOOK = (
    _REPORTED
    + """
SELECT k.key AS parent_child_key,
       COALESCE(SUM(deferred) FILTER (WHERE quarter_start = DATE '2024-11-01'), 0) AS deferred_usd,
       COALESCE(SUM(revenue) FILTER (WHERE counted AND kind = 'forecast' AND quarter_start = DATE '2024-11-01'), 0) AS remaining_usd,
       COALESCE(SUM(revenue) FILTER (WHERE counted AND kind = 'forecast' AND booking = 'hard'
                                     AND quarter_start = DATE '2024-11-01'), 0) AS remaining_hard_usd,
       COALESCE(SUM(revenue) FILTER (WHERE counted AND kind = 'forecast' AND quarter_start > DATE '2024-11-01'), 0) AS future_usd
FROM (SELECT DISTINCT key FROM members) k LEFT JOIN reported r ON r.key = k.key
GROUP BY k.key
"""
)

STAGED_ENTRIES = """
SELECT entry_id, project_id, work_date, kind, hours, revenue,
       DATE '1970-01-01' + CAST(floor(epoch(entered_at) / 86400) AS INTEGER) AS entered_date
FROM project_entries
"""
