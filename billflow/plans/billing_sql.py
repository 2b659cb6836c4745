"""Expected-result SQL (DuckDB dialect) for the billing jobs, used to test them.

Each constant computes what the job of the same name returns, over the raw tables
registered as views under their own names. The statements follow the plain
definitions (for example, the dimension joins first and aggregates after), so they
check the Spark plans, which are arranged for scale, by an independent route.
"""

INVOICE_FACT = """
SELECT organization_id, status,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS amount,
       CAST(SUM(payment_amount) AS DECIMAL(28,2)) AS payment_amount
FROM invoices
GROUP BY organization_id, status
"""

INVOICE_FACT_BY_PERIOD = """
SELECT organization_id, status,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS amount,
       CAST(SUM(payment_amount) AS DECIMAL(28,2)) AS payment_amount
FROM invoices
WHERE invoice_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY organization_id, status
"""

SOURCE_SCAN = "SELECT * FROM invoices"

INVOICE_CURRENT = """
SELECT * EXCLUDE (version_rank) FROM (
  SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) AS version_rank FROM invoices
) v
WHERE version_rank = 1
"""

INVOICE_FACT_CURRENT = f"""
SELECT organization_id, status,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS amount,
       CAST(SUM(payment_amount) AS DECIMAL(28,2)) AS payment_amount
FROM ({INVOICE_CURRENT}) c
GROUP BY organization_id, status
"""

RECEIVABLES_AGING = f"""
SELECT organization_id, currency, COUNT(*) AS invoices,
       CAST(COALESCE(SUM(due) FILTER (age <= 30), 0) AS DECIMAL(38,2)) AS due_0_30,
       CAST(COALESCE(SUM(due) FILTER (age BETWEEN 31 AND 60), 0) AS DECIMAL(38,2)) AS due_31_60,
       CAST(COALESCE(SUM(due) FILTER (age BETWEEN 61 AND 90), 0) AS DECIMAL(38,2)) AS due_61_90,
       CAST(COALESCE(SUM(due) FILTER (age > 90), 0) AS DECIMAL(38,2)) AS due_over_90,
       CAST(COALESCE(SUM(due), 0) AS DECIMAL(38,2)) AS due_total
FROM (SELECT *, amount - COALESCE(payment_amount, 0) AS due, DATE '2025-01-01' - invoice_date AS age
      FROM ({INVOICE_CURRENT}) c WHERE status IN ('open', 'pending')) u
GROUP BY organization_id, currency
"""

PAYMENT_MATCHING = f"""
WITH unpaid AS (SELECT * FROM ({INVOICE_CURRENT}) c WHERE status IN ('open', 'pending') AND amount IS NOT NULL),
placed AS (
  SELECT *, SUM(COALESCE(payment_amount, 0) - LEAST(amount, 0)) OVER (PARTITION BY organization_id, currency) AS credit,
         COALESCE(SUM(GREATEST(amount, 0)) OVER (PARTITION BY organization_id, currency ORDER BY invoice_date, invoice_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
  FROM unpaid
)
SELECT invoice_id, organization_id, currency, invoice_date, amount,
       CAST(GREATEST(LEAST(credit - earlier, amount), 0) AS DECIMAL(38,2)) AS settled,
       CAST(amount - GREATEST(LEAST(credit - earlier, amount), 0) AS DECIMAL(38,2)) AS remaining
FROM placed WHERE amount > 0
"""

RECEIVABLES_MONTH_ENDS = """
WITH ends AS (SELECT last_day(CAST(d AS DATE)) AS month_end FROM range(DATE '2019-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(d)),
known AS (
  SELECT month_end, i.*, row_number() OVER (PARTITION BY month_end, invoice_id ORDER BY loaded_at DESC) AS place
  FROM ends JOIN invoices i ON i.loaded_at < CAST(month_end + 1 AS TIMESTAMPTZ)
),
unpaid AS (
  SELECT *, amount - COALESCE(payment_amount, 0) AS due, month_end - invoice_date AS age
  FROM known WHERE place = 1 AND status IN ('open', 'pending')
)
SELECT month_end, currency, COUNT(DISTINCT COALESCE(organization_id, -1)) AS organizations, COUNT(*) AS invoices,
       CAST(COALESCE(SUM(due) FILTER (age <= 30), 0) AS DECIMAL(38,2)) AS due_0_30,
       CAST(COALESCE(SUM(due) FILTER (age BETWEEN 31 AND 60), 0) AS DECIMAL(38,2)) AS due_31_60,
       CAST(COALESCE(SUM(due) FILTER (age BETWEEN 61 AND 90), 0) AS DECIMAL(38,2)) AS due_61_90,
       CAST(COALESCE(SUM(due) FILTER (age > 90), 0) AS DECIMAL(38,2)) AS due_over_90,
       CAST(COALESCE(SUM(due), 0) AS DECIMAL(38,2)) AS due_total
FROM unpaid GROUP BY month_end, currency
"""

INVOICES_TO_COME = """
WITH first_loads AS (
  SELECT invoice_id, arg_min(invoice_date, loaded_at) AS issued, MIN(loaded_at) AS loaded_at FROM invoices GROUP BY invoice_id
),
arrivals AS (
  SELECT CAST(date_trunc('month', issued) AS DATE) AS issue_month,
         GREATEST(date_diff('month', date_trunc('month', issued), CAST(loaded_at AS TIMESTAMP)), 0) AS delay
  FROM first_loads WHERE loaded_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' AND issued < DATE '2025-01-01'
),
months AS (
  SELECT issue_month, COUNT(*) AS arrived, date_diff('month', issue_month, DATE '2024-12-01') AS age FROM arrivals GROUP BY issue_month
),
delays AS (SELECT CAST(d AS BIGINT) AS d FROM range(0, (SELECT MAX(age) FROM months)) t(d)),
factors AS (
  SELECT d, COUNT(*) FILTER (delay <= d + 1) AS later, COUNT(*) FILTER (delay <= d) AS now
  FROM delays JOIN months ON age > d JOIN arrivals USING (issue_month) GROUP BY d
),
expected AS (
  SELECT issue_month, arrived,
         arrived * COALESCE((SELECT PRODUCT(CASE WHEN now = 0 THEN 1 ELSE later / now END) FROM factors WHERE d >= age), 1) AS expected
  FROM months
)
SELECT issue_month, arrived, CAST(expected AS DOUBLE) AS expected, CAST(arrived / expected AS DOUBLE) AS share_arrived FROM expected
"""

DATE_RANGE_FILTER = """
SELECT * FROM invoices
WHERE loaded_at BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00' AND TIMESTAMPTZ '2024-01-31 00:00:00+00'
"""

ORGANIZATION_INVOICE_JOIN = """
SELECT o.organization_id, o.first_payment_date, o.last_payment_date, o.legal_entity_country_code,
       o.count_total_contracts_active, o.created_date, i.invoice_id, i.transaction_id, i.status,
       i.amount, i.payment_amount, i.currency, i.invoice_date, i.loaded_at
FROM organizations o LEFT JOIN invoices i ON o.organization_id = i.organization_id
"""

_DIMENSION = """
SELECT o.organization_id,
       MIN(o.first_payment_date) AS first_payment_date,
       MAX(o.last_payment_date) AS last_payment_date,
       o.legal_entity_country_code, o.count_total_contracts_active, o.created_date,
       {counts},
       {recency}
FROM organizations o LEFT JOIN invoices i ON o.organization_id = i.organization_id
GROUP BY o.organization_id, o.legal_entity_country_code, o.count_total_contracts_active, o.created_date
"""

_FANNED_COUNTS = """CAST(COUNT(i.invoice_id) AS BIGINT) AS num_invoices,
       CAST(COUNT(i.transaction_id) AS BIGINT) AS num_transactions"""

_RECENCY = """CAST(DATEDIFF('day', DATE '2025-01-01', MIN(o.first_payment_date)) AS BIGINT) AS days_since_first_payment,
       CAST(DATEDIFF('day', DATE '2025-01-01', MIN(o.last_payment_date)) AS BIGINT) AS days_since_last_payment"""

ORGANIZATION_DIMENSION = _DIMENSION.format(counts=_FANNED_COUNTS, recency=_RECENCY)

ORGANIZATION_DIMENSION_ELAPSED = _DIMENSION.format(
    counts=_FANNED_COUNTS,
    recency="""CAST(DATEDIFF('day', MIN(o.first_payment_date), DATE '2025-01-01') AS BIGINT) AS days_since_first_payment,
       CAST(DATEDIFF('day', MAX(o.last_payment_date), DATE '2025-01-01') AS BIGINT) AS days_since_last_payment""",
)

ORGANIZATION_DIMENSION_DISTINCT = """
SELECT d.organization_id, d.first_payment_date, d.last_payment_date, d.legal_entity_country_code,
       d.count_total_contracts_active, d.created_date,
       CAST(COALESCE(c.n_inv, 0) AS BIGINT) AS num_invoices,
       CAST(COALESCE(c.n_tx, 0) AS BIGINT) AS num_transactions,
       d.days_since_first_payment, d.days_since_last_payment
FROM ({dimension}) d
LEFT JOIN (SELECT organization_id, COUNT(invoice_id) AS n_inv, COUNT(transaction_id) AS n_tx
           FROM invoices GROUP BY organization_id) c
  ON d.organization_id = c.organization_id
""".format(dimension=ORGANIZATION_DIMENSION)

PAYMENT_RECENCY = """
SELECT organization_id,
       CAST(DATEDIFF('day', DATE '2025-01-01', MIN(first_payment_date)) AS BIGINT) AS days_since_first_payment,
       CAST(DATEDIFF('day', DATE '2025-01-01', MIN(last_payment_date)) AS BIGINT) AS days_since_last_payment
FROM organizations
GROUP BY organization_id
"""

_TOTALS = """
SELECT organization_id,
       CAST(SUM(CASE WHEN status IN ('refunded', 'failed', 'open', 'credited', 'cancelled') THEN amount ELSE 0 END)
            AS DECIMAL(38,2)) AS total_positive,
       CAST(SUM(CASE WHEN status IN ('paid', 'processing') THEN amount ELSE 0 END) AS DECIMAL(38,2)) AS total_negative
FROM ({fact}) fact
GROUP BY organization_id
"""

BALANCE_TOTALS = _TOTALS.format(fact=INVOICE_FACT)

BALANCE_RATIOS = """
SELECT organization_id, total_positive, total_negative,
       CASE WHEN total_positive IS NULL OR total_negative IS NULL THEN NULL
            WHEN total_positive = 0 THEN 0.0
            ELSE CAST(total_negative AS DOUBLE) / CAST(total_positive AS DOUBLE) END AS decrease_ratio,
       CASE WHEN total_positive IS NULL OR total_negative IS NULL THEN NULL
            WHEN total_negative = 0 THEN 0.0
            ELSE CAST(total_positive AS DOUBLE) / CAST(total_negative AS DOUBLE) END AS increase_ratio
FROM ({totals}) t
""".format(totals=BALANCE_TOTALS)

_REPORT = """
SELECT organization_id, total_positive, total_negative,
       CAST(total_positive - total_negative AS DECIMAL(38,2)) AS net_change,
       CASE WHEN total_positive <> 0
                 AND CAST(total_negative AS DOUBLE) / CAST(total_positive AS DOUBLE) > 0.5
                 THEN 'Significant Decrease'
            WHEN total_negative <> 0
                 AND CAST(total_positive AS DOUBLE) / CAST(total_negative AS DOUBLE) > 0.5
                 THEN 'Significant Increase'
       END AS change_status
FROM ({totals}) t
"""

BALANCE_REPORT = _REPORT.format(totals=BALANCE_TOTALS)
# The same over any rows with organization, status and amount, to be filled in as ``fact``.
BALANCE_REPORT_OVER = _REPORT.format(totals=_TOTALS)

BALANCE_REPORT_BY_PERIOD = _REPORT.format(totals=_TOTALS.format(fact=INVOICE_FACT_BY_PERIOD))

BALANCE_ALERTS = f"SELECT * FROM ({BALANCE_REPORT}) r WHERE change_status IS NOT NULL"

BALANCE_VALIDATION = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS organizations_reported,
       CAST(COUNT(*) FILTER (WHERE change_status = 'Significant Decrease') AS BIGINT) AS decreases,
       CAST(COUNT(*) FILTER (WHERE change_status = 'Significant Increase') AS BIGINT) AS increases,
       CAST(COUNT(*) FILTER (WHERE change_status IS NULL) AS BIGINT) AS unlabelled,
       COUNT(*) > 0 AS alert
FROM ({BALANCE_REPORT}) r
"""

CHECK_NOT_NULL = f"SELECT * FROM ({INVOICE_FACT}) f WHERE organization_id IS NULL"

CHECK_UNIQUE = f"""
SELECT organization_id, CAST(COUNT(*) AS BIGINT) AS n_records
FROM ({INVOICE_FACT}) f
WHERE organization_id IS NOT NULL
GROUP BY organization_id
HAVING COUNT(*) > 1
"""

_ACCEPTED = "('paid', 'processing', 'refunded', 'failed', 'cancelled', 'credited', 'open', 'pending', 'skipped')"

CHECK_ACCEPTED_VALUES = f"""
SELECT status AS value_field, CAST(COUNT(*) AS BIGINT) AS n_records
FROM ({INVOICE_FACT}) f
WHERE status IS NOT NULL AND status NOT IN {_ACCEPTED}
GROUP BY status
"""

CHECK_NOT_LESS_THAN_ZERO = "SELECT invoice_id, amount FROM invoices WHERE amount < 0"

CHECK_DATE_FORMAT = """
SELECT cnt FROM (
  SELECT CAST(COUNT(*) AS BIGINT) AS cnt
  FROM invoice_landing
  WHERE invoice_date IS NOT NULL
    AND NOT (regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND TRY_CAST(invoice_date AS DATE) IS NOT NULL)
) c
WHERE cnt > 0
"""

_SUITE = f"""
WITH fact AS ({INVOICE_FACT}), dim AS ({ORGANIZATION_DIMENSION}),
counts AS (
  SELECT 1 AS pos, 'not_null_invoices_organization_id' AS check_name, 'invoices' AS model,
         (SELECT COUNT(*) FROM fact WHERE organization_id IS NULL) AS failures
  UNION ALL
  SELECT 2, '{{unique_fact_name}}', 'invoices',
         (SELECT COUNT(*) FROM (SELECT {{unique_fact_keys}} FROM fact WHERE {{unique_fact_present}}
                                GROUP BY {{unique_fact_keys}} HAVING COUNT(*) > 1) u)
  UNION ALL
  SELECT 3, 'accepted_values_invoices_status', 'invoices',
         (SELECT COUNT(DISTINCT status) FROM fact WHERE status IS NOT NULL AND status NOT IN {_ACCEPTED})
  UNION ALL
  SELECT 4, 'not_null_organizations_organization_id', 'organizations',
         (SELECT COUNT(*) FROM dim WHERE organization_id IS NULL)
  UNION ALL
  SELECT 5, 'unique_organizations_organization_id', 'organizations',
         (SELECT COUNT(*) FROM (SELECT organization_id FROM dim WHERE organization_id IS NOT NULL
                                GROUP BY organization_id HAVING COUNT(*) > 1) u)
)
"""

CHECK_SUITE = (
    _SUITE.format(
        unique_fact_name="unique_invoices_organization_id",
        unique_fact_keys="organization_id",
        unique_fact_present="organization_id IS NOT NULL",
    )
    + """
SELECT check_name, model, 'error' AS severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM counts
"""
)

GATED_PUBLISH = (
    _SUITE.format(
        unique_fact_name="unique_invoices_organization_id_status",
        unique_fact_keys="organization_id, status",
        unique_fact_present="organization_id IS NOT NULL AND status IS NOT NULL",
    )
    + """
SELECT check_name, model, 'error' AS severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status,
       (SELECT COUNT(*) FROM counts WHERE failures > 0) = 0 AS published
FROM counts
"""
)

CHECK_HISTORY = f"""
SELECT 'checks-2025-01-01' AS run_id, DATE '2025-01-01' AS run_date,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS run_at, s.*
FROM ({CHECK_SUITE}) s
"""

DAILY_BILLING_REFRESH = f"""
SELECT DATE '2025-01-01' AS run_date,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM ({INVOICE_FACT}) f) AS fact_rows,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM ({ORGANIZATION_DIMENSION}) d) AS dimension_rows,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM ({GATED_PUBLISH}) g WHERE status = 'fail') AS failed_error_checks,
       CAST(0 AS BIGINT) AS warned_checks,
       (SELECT COUNT(*) > 0 FROM ({BALANCE_REPORT}) r) AS balance_alert,
       (SELECT COUNT(*) = 0 FROM ({GATED_PUBLISH}) g WHERE status = 'fail') AS published
"""

STATUS_CURRENCY_SUMMARY = """
SELECT status, currency, CAST(COUNT(*) AS BIGINT) AS invoice_rows, CAST(COUNT(DISTINCT invoice_id) AS BIGINT) AS invoices,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS amount, CAST(SUM(payment_amount) AS DECIMAL(28,2)) AS payment_amount
FROM invoices
GROUP BY status, currency
"""

TABLE_PATTERN_SCAN = """
SELECT 'project_entries' AS table_name, project_id, entry_id, work_date, kind, booking, billable, approved, hours,
       revenue, deferred_revenue, expenses, entered_at,
       NULL::VARCHAR AS project_code, NULL::BIGINT AS parent_id, NULL::VARCHAR AS project_type,
       NULL::VARCHAR AS project_name, NULL::VARCHAR AS project_state, NULL::VARCHAR AS geo,
       NULL::VARCHAR AS client_currency, NULL::DECIMAL(18,6) AS base_rate, NULL::DECIMAL(18,2) AS hourly_rate,
       NULL::DECIMAL(18,2) AS budget_hours, NULL::DECIMAL(18,2) AS budget_revenue, NULL::DATE AS end_date
FROM project_entries
UNION ALL
SELECT 'projects', project_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       project_code, parent_id, project_type, project_name, project_state, geo, client_currency, base_rate,
       hourly_rate, budget_hours, budget_revenue, end_date
FROM projects
"""

CHECK_COUNTRY_CODE_FORMAT = """
SELECT legal_entity_country_code AS value_field, CAST(COUNT(*) AS BIGINT) AS n_records
FROM organizations
WHERE legal_entity_country_code IS NOT NULL AND NOT regexp_full_match(legal_entity_country_code, '[A-Z]{2}')
GROUP BY legal_entity_country_code
"""

LATE_INVOICE_LOADS = """
SELECT organization_id, CAST(date_trunc('month', invoice_date) AS DATE) AS issue_month,
       CAST(COUNT(*) AS BIGINT) AS late_rows, CAST(MAX(delay) AS BIGINT) AS max_delay_days,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS late_amount
FROM (SELECT *, DATEDIFF('day', invoice_date, CAST(timezone('UTC', loaded_at) AS DATE)) AS delay FROM invoices) i
WHERE delay >= 20
GROUP BY organization_id, date_trunc('month', invoice_date)
"""

# Each invoice's latest load by a run, signed by the side of its status.
_KNOWN = """
SELECT organization_id, CASE WHEN status IN ('refunded', 'failed', 'open', 'credited', 'cancelled') THEN amount
                             WHEN status IN ('paid', 'processing') THEN -amount END AS amount
FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) AS version_rank
      FROM invoices WHERE loaded_at <= TIMESTAMPTZ '{run}') v
WHERE version_rank = 1
"""

BALANCE_CHANGE_BETWEEN_RUNS = f"""
WITH balances AS (
  SELECT organization_id, COALESCE(SUM(p), 0) AS previous_balance, COALESCE(SUM(c), 0) AS current_balance
  FROM (SELECT organization_id, amount AS p, NULL AS c FROM ({_KNOWN.format(run="2024-12-01 08:00:00+00")}) a
        UNION ALL SELECT organization_id, NULL, amount FROM ({_KNOWN.format(run="2025-01-01 08:00:00+00")}) b) s
  GROUP BY organization_id
)
SELECT organization_id, CAST(previous_balance AS DECIMAL(38,2)) AS previous_balance,
       CAST(current_balance AS DECIMAL(38,2)) AS current_balance,
       CAST(current_balance - previous_balance AS DECIMAL(38,2)) AS balance_change
FROM balances WHERE 2 * abs(current_balance - previous_balance) > abs(previous_balance)
"""

_CONFLICTING = f"""
SELECT organization_id FROM ({ORGANIZATION_DIMENSION}) d GROUP BY organization_id HAVING COUNT(*) > 1
"""

QUARANTINED_PUBLISH = f"""
WITH sorted_invoices AS (
  SELECT organization_id, status, CASE
    WHEN organization_id IS NULL THEN 'not_null_invoices_organization_id'
    WHEN status NOT IN {_ACCEPTED} THEN 'accepted_values_invoices_status'
    ELSE 'accepted' END AS reason
  FROM invoices
),
sorted_organizations AS (
  SELECT organization_id, CASE WHEN organization_id IN ({_CONFLICTING})
    THEN 'unique_organizations_organization_id' ELSE 'accepted' END AS reason
  FROM organizations
)
SELECT 'invoices' AS model, reason, (SELECT COUNT(*) FROM sorted_invoices s WHERE s.reason = r.reason) AS source_rows,
       CASE WHEN reason = 'accepted' THEN (SELECT COUNT(*) FROM (
         SELECT DISTINCT organization_id, status FROM sorted_invoices s WHERE s.reason = 'accepted') f) END AS published_rows
FROM (VALUES ('accepted'), ('not_null_invoices_organization_id'), ('accepted_values_invoices_status')) r(reason)
UNION ALL
SELECT 'organizations', reason, (SELECT COUNT(*) FROM sorted_organizations s WHERE s.reason = r.reason),
       CASE WHEN reason = 'accepted' THEN (SELECT COUNT(DISTINCT organization_id) FROM sorted_organizations s WHERE s.reason = 'accepted') END
FROM (VALUES ('accepted'), ('unique_organizations_organization_id')) r(reason)
"""

# The distance is exact here; profiles estimate it.
INVOICE_AMOUNT_DRIFT = """
WITH loads AS (
  SELECT CAST(date_trunc('month', timezone('UTC', loaded_at)) AS DATE) AS run_month,
         unnest([{'c': 'amount', 'v': amount}, {'c': 'payment_amount', 'v': payment_amount}]) AS cell
  FROM invoices
),
runs AS (
  SELECT cell.c AS column_name, run_month, COUNT(*) AS rows, COUNT(*) - COUNT(cell.v) AS nulls, COUNT(cell.v) AS n FROM loads GROUP BY ALL
),
pairs AS (
  SELECT *, LAG(run_month) OVER w AS month_before, LAG(n) OVER w AS n_before FROM runs WINDOW w AS (PARTITION BY column_name ORDER BY run_month)
),
steps AS (
  SELECT p.column_name, p.run_month, l.cell.v AS v,
         SUM(CASE WHEN l.run_month = p.run_month THEN 1.0 / p.n ELSE -1.0 / p.n_before END) AS step
  FROM pairs p JOIN loads l ON l.cell.c = p.column_name AND l.run_month IN (p.run_month, p.month_before)
  WHERE l.cell.v IS NOT NULL AND p.n > 0 AND p.n_before > 0 GROUP BY ALL
),
apart AS (SELECT *, ABS(SUM(step) OVER (PARTITION BY column_name, run_month ORDER BY v)) AS apart FROM steps)
SELECT p.column_name, p.run_month, p.rows, p.nulls, MAX(apart) AS distance
FROM pairs p LEFT JOIN apart a ON a.column_name = p.column_name AND a.run_month = p.run_month
WHERE p.month_before IS NOT NULL
GROUP BY ALL
"""
