"""What the jobs return, restated as plain SQL over the raw feeds.

Each constant is a self-contained query in the DuckDB dialect over tables
registered under the feed names (``raw_customers``, ``raw_transactions``,
...). They are written independently of the Spark plans -- a different
formulation of the same rules, with exact means in integer hundredths -- so
running both over the same feeds checks one against the other. Jobs whose
result is partly open (generated ids) or sequential (the change feed) have
no statement here and are checked by other tests.
"""

from __future__ import annotations

# Conformed feeds: accepted customers, and the original (earliest, untied)
# version of each fact that passes its table's rules.
CONFORMED_CTE = """
customers_ok AS (
    SELECT lower(customer_id) AS customer_id, full_name, gender, age, country, city,
           signup_date, acquisition_channel
    FROM raw_customers
    WHERE coalesce(length(full_name) <= 255, true) AND coalesce(length(gender) <= 50, true)
      AND coalesce(length(country) <= 100, true) AND coalesce(length(city) <= 100, true)
      AND coalesce(length(acquisition_channel) <= 100, true) AND coalesce(age >= 18, true)
),
tx_versions AS (SELECT DISTINCT * FROM raw_transactions),
tx_originals AS (
    SELECT v.* FROM tx_versions v
    JOIN (SELECT transaction_id, min(created_at) AS first_at FROM tx_versions GROUP BY 1) f
      ON v.transaction_id = f.transaction_id AND v.created_at = f.first_at
    QUALIFY count(*) OVER (PARTITION BY v.transaction_id) = 1
),
payments AS (
    SELECT transaction_id, lower(customer_id) AS customer_id, transaction_date, amount,
           payment_status, subscription_type, created_at
    FROM tx_originals
    WHERE customer_id IS NOT NULL
      AND lower(customer_id) IN (SELECT customer_id FROM customers_ok)
      AND transaction_date BETWEEN DATE '2024-01-01' AND DATE '2027-12-31'
      AND coalesce(amount >= 0, true)
      AND coalesce(length(payment_status) <= 50, true)
      AND coalesce(length(subscription_type) <= 100, true)
),
act_versions AS (SELECT DISTINCT * FROM raw_customer_activity),
act_originals AS (
    SELECT v.* FROM act_versions v
    JOIN (SELECT activity_id, min(created_at) AS first_at FROM act_versions GROUP BY 1) f
      ON v.activity_id = f.activity_id AND v.created_at = f.first_at
    QUALIFY count(*) OVER (PARTITION BY v.activity_id) = 1
),
sessions AS (
    SELECT activity_id, lower(customer_id) AS customer_id, activity_date,
           session_duration_minutes, login_count, feature_used, created_at
    FROM act_originals WHERE coalesce(length(feature_used) <= 255, true)
),
tk_versions AS (SELECT DISTINCT * FROM raw_support_tickets),
tk_originals AS (
    SELECT v.* FROM tk_versions v
    JOIN (SELECT ticket_id, min(created_at) AS first_at FROM tk_versions GROUP BY 1) f
      ON v.ticket_id = f.ticket_id AND v.created_at = f.first_at
    QUALIFY count(*) OVER (PARTITION BY v.ticket_id) = 1
),
tickets AS (
    SELECT ticket_id, lower(customer_id) AS customer_id, ticket_date, issue_category,
           priority_level, resolution_status, resolution_hours, created_at
    FROM tk_originals
    WHERE coalesce(length(issue_category) <= 255, true)
      AND coalesce(length(priority_level) <= 50, true)
      AND coalesce(length(resolution_status) <= 50, true)
)
"""

# Rollups, summary and features. Means are rounded half away from zero in
# integer hundredths: sign(s) * ((2*|s| + n) div (2*n)) for s hundredths.
FEATURES_CTE = CONFORMED_CTE + """,
act_rollup AS (
    SELECT customer_id, max(activity_date) AS last_activity_date,
           sum(session_duration_minutes)::HUGEINT * 100 AS s, count(session_duration_minutes) AS n
    FROM sessions WHERE customer_id IS NOT NULL GROUP BY 1
),
sup_rollup AS (
    SELECT customer_id, count(*) AS support_ticket_count
    FROM tickets WHERE customer_id IS NOT NULL GROUP BY 1
),
pay_rollup AS (
    SELECT customer_id, count(*) FILTER (WHERE payment_status = 'FAILED') AS failed_payments,
           CAST(sum(amount) * 100 AS HUGEINT) AS s, count(amount) AS n
    FROM payments GROUP BY 1
),
activity_means AS (
    SELECT customer_id, last_activity_date,
           CASE WHEN n > 0 THEN CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(18,0)) * 0.01 END
               AS avg_session_duration
    FROM act_rollup
),
payment_means AS (
    SELECT customer_id, failed_payments,
           CASE WHEN n > 0 THEN CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(18,0)) * 0.01 END
               AS avg_monthly_spend
    FROM pay_rollup
),
summary AS (
    SELECT c.customer_id,
           coalesce(DATE '2026-10-01' - a.last_activity_date, 999) AS inactivity_days,
           coalesce(t.support_ticket_count, 0) AS support_ticket_count,
           coalesce(p.failed_payments, 0) AS failed_payments,
           coalesce(p.avg_monthly_spend, 0) AS avg_monthly_spend,
           coalesce(a.avg_session_duration, 0) AS avg_session_duration
    FROM customers_ok c
    LEFT JOIN activity_means a USING (customer_id)
    LEFT JOIN sup_rollup t USING (customer_id)
    LEFT JOIN payment_means p USING (customer_id)
),
scored AS (
    SELECT *, least(10000, 35 * inactivity_days + 1500 * failed_payments
                           + 1000 * support_ticket_count) AS score_h
    FROM summary
),
features AS (
    SELECT customer_id, inactivity_days, avg_monthly_spend, failed_payments,
           support_ticket_count, avg_session_duration, score_h,
           CAST(score_h AS DECIMAL(18,0)) * 0.01 AS churn_risk_score,
           CASE WHEN score_h >= 8000 THEN 'HIGH RISK' WHEN score_h >= 5000 THEN 'MEDIUM RISK'
                ELSE 'LOW RISK' END AS risk_level
    FROM scored
)
"""

ACTIVITY_ROLLUP = "WITH " + FEATURES_CTE + """
SELECT customer_id, last_activity_date, avg_session_duration FROM activity_means
"""

SUPPORT_ROLLUP = "WITH " + FEATURES_CTE + """
SELECT customer_id, support_ticket_count FROM sup_rollup
"""

PAYMENT_ROLLUP = "WITH " + FEATURES_CTE + """
SELECT customer_id, failed_payments, avg_monthly_spend FROM payment_means
"""

CUSTOMER_RISK_SUMMARY = "WITH " + FEATURES_CTE + """
SELECT customer_id, inactivity_days, support_ticket_count, failed_payments,
       avg_monthly_spend, avg_session_duration
FROM summary
"""

CHURN_SCORE = "WITH " + FEATURES_CTE + """
SELECT customer_id, churn_risk_score FROM features
"""

RISK_BAND = "WITH " + FEATURES_CTE + """
SELECT customer_id, churn_risk_score, risk_level FROM features
"""

# Probability p = min(score, 100) / 100; loss = spend * p to cents, half away
# from zero, computed on integers: spend_cents * score_h / 10000.
REVENUE_AT_RISK = "WITH " + FEATURES_CTE + """
SELECT customer_id,
       CAST(sign(score_h) * ((2 * abs(score_h) + 100) // 200) AS DECIMAL(18,0)) * 0.01
           AS predicted_churn_probability,
       CAST(sign(loss) * ((2 * abs(loss) + 10000) // 20000) AS DECIMAL(18,0)) * 0.01
           AS estimated_monthly_revenue_loss
FROM (SELECT customer_id, score_h,
             CAST(avg_monthly_spend * 100 AS HUGEINT) * least(score_h, 10000) AS loss
      FROM features)
"""

CHOOSE_INTERVENTION = "WITH " + FEATURES_CTE + """
SELECT customer_id,
       CASE WHEN failed_payments >= 2 THEN 'PAYMENT RETRY CAMPAIGN'
            WHEN inactivity_days >= 30 THEN 'CUSTOMER RE-ENGAGEMENT'
            WHEN support_ticket_count >= 5 THEN 'PRIORITY SUPPORT ESCALATION'
            ELSE 'LOYALTY RETENTION OFFER' END AS intervention_type,
       CASE WHEN risk_level = 'HIGH RISK' THEN 'CRITICAL' ELSE 'HIGH' END AS intervention_priority
FROM features WHERE risk_level <> 'LOW RISK'
"""

EXECUTIVE_DASHBOARD = "WITH " + FEATURES_CTE + """
SELECT risk_level, count(*) AS customer_count,
       CAST(sign(sum(score_h)) * ((2 * abs(sum(score_h)) + count(*)) // (2 * count(*)))
            AS DECIMAL(18,0)) * 0.01 AS avg_risk_score,
       sum(avg_monthly_spend) AS monthly_revenue_exposure,
       sum(avg_monthly_spend) * 12 AS annual_revenue_exposure
FROM features GROUP BY risk_level
"""

AT_RISK_CUSTOMERS = "WITH " + FEATURES_CTE + """
SELECT row_number() OVER (ORDER BY churn_risk_score DESC, customer_id) AS position,
       customer_id, risk_level, churn_risk_score, inactivity_days, failed_payments,
       support_ticket_count, avg_monthly_spend
FROM features WHERE risk_level IN ('HIGH RISK', 'MEDIUM RISK')
"""

INTERVENTION_QUEUE = """
SELECT row_number() OVER (
           ORDER BY CASE intervention_priority WHEN 'CRITICAL' THEN 1 WHEN 'HIGH' THEN 2
                                               WHEN 'NORMAL' THEN 3 ELSE 4 END,
                    intervention_id) AS position,
       intervention_id, customer_id, intervention_type, intervention_priority,
       intervention_status, created_at
FROM retention_interventions
"""

SUPPORT_ESCALATIONS = "WITH " + CONFORMED_CTE + """
SELECT ticket_id, customer_id, 'SUPPORT ESCALATION' AS intervention_type,
       'CRITICAL' AS intervention_priority, 'OPEN' AS intervention_status,
       'High-priority support ticket detected on ' || strftime(ticket_date, '%Y-%m-%d')
           AS generated_reason
FROM tickets WHERE priority_level = 'HIGH' AND customer_id IS NOT NULL
"""

_SUPPRESSORS = """,
suppressors AS (
    SELECT lower(customer_id) AS customer_id,
           bool_or(intervention_type = 'SUPPORT ESCALATION') AS has_escalation
    FROM retention_interventions WHERE intervention_status IN ('PENDING', 'OPEN')
    GROUP BY 1
),
chosen AS (
    SELECT customer_id,
           CASE WHEN failed_payments >= 2 THEN 'PAYMENT RETRY CAMPAIGN'
                WHEN inactivity_days >= 30 THEN 'CUSTOMER RE-ENGAGEMENT'
                WHEN support_ticket_count >= 5 THEN 'PRIORITY SUPPORT ESCALATION'
                ELSE 'LOYALTY RETENTION OFFER' END AS intervention_type
    FROM features WHERE risk_level <> 'LOW RISK'
)
"""

ESCALATION_SUPPRESSION_REPORT = "WITH " + FEATURES_CTE + _SUPPRESSORS + """
SELECT c.intervention_type, count(*) AS chosen,
       count(*) FILTER (WHERE s.customer_id IS NULL) AS queued,
       count(*) FILTER (WHERE s.has_escalation) AS suppressed_by_escalation,
       count(*) FILTER (WHERE NOT s.has_escalation) AS suppressed_other
FROM chosen c LEFT JOIN suppressors s USING (customer_id)
GROUP BY 1
"""

HEADLINE_KPIS = "WITH " + FEATURES_CTE + _SUPPRESSORS + """,
scored_totals AS (
    SELECT count(*) AS customers_scored,
           count(*) FILTER (WHERE risk_level = 'HIGH RISK') AS high_risk,
           count(*) FILTER (WHERE risk_level = 'MEDIUM RISK') AS medium_risk,
           coalesce(sum(avg_monthly_spend) FILTER (WHERE risk_level <> 'LOW RISK'), 0) * 12
               AS annual_exposure
    FROM features
),
queue_after AS (
    SELECT intervention_type FROM retention_interventions
    UNION ALL
    SELECT c.intervention_type FROM chosen c
    WHERE c.customer_id NOT IN (SELECT customer_id FROM suppressors)
)
SELECT customers_scored, high_risk,
       CAST((2000 * high_risk + customers_scored) // (2 * customers_scored) AS DECIMAL(18,0)) * 0.1
           AS high_risk_pct,
       medium_risk,
       CAST((2000 * medium_risk + customers_scored) // (2 * customers_scored) AS DECIMAL(18,0)) * 0.1
           AS medium_risk_pct,
       annual_exposure,
       (SELECT count(*) FILTER (WHERE intervention_type <> 'SUPPORT ESCALATION') FROM queue_after)
           AS batch_actions,
       (SELECT count(*) FILTER (WHERE intervention_type = 'SUPPORT ESCALATION') FROM queue_after)
           AS event_actions
FROM scored_totals
"""

MONTHLY_PAYMENT_HEALTH = "WITH " + CONFORMED_CTE + """
SELECT date_trunc('month', transaction_date)::DATE AS month, count(*) AS attempts,
       count(*) FILTER (WHERE payment_status = 'FAILED') AS failed,
       (count(*) FILTER (WHERE payment_status = 'FAILED'))::DOUBLE / count(*) AS failure_rate,
       sum(amount) AS amount_total, count(DISTINCT customer_id) AS paying_customers
FROM payments GROUP BY 1
"""

SCAN_DATE_RANGE = "WITH " + CONFORMED_CTE + """
SELECT transaction_id, customer_id, transaction_date, amount, payment_status, subscription_type
FROM payments WHERE transaction_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'
"""

QUEUE_BACKLOG_AGING = """
SELECT intervention_status, intervention_priority, count(*) AS actions,
       count(DISTINCT lower(customer_id)) AS customers, min(created_at) AS oldest_created_at,
       DATE '2026-10-01' - min(created_at)::DATE AS max_age_days
FROM retention_interventions GROUP BY 1, 2
"""

AB_OFFER_OUTCOMES = """
WITH o AS (SELECT DISTINCT * FROM intervention_outcomes),
joined AS (
    SELECT q.intervention_type, o.variant, o.outcome, o.revenue_90d
    FROM o JOIN retention_interventions q USING (intervention_id)
),
per_variant AS (
    SELECT intervention_type, variant, count(*) AS assigned,
           count(outcome) AS settled,
           count(*) FILTER (WHERE outcome = 'RETAINED') AS retained,
           CASE WHEN count(outcome) > 0
                THEN (count(*) FILTER (WHERE outcome = 'RETAINED'))::DOUBLE / count(outcome) END
               AS retention_rate,
           sum(revenue_90d) FILTER (WHERE outcome IS NOT NULL) AS revenue_90d_total
    FROM joined GROUP BY 1, 2
)
SELECT p.intervention_type, p.variant, p.assigned, p.settled, p.retained, p.retention_rate,
       p.retention_rate - c.retention_rate AS lift, p.revenue_90d_total
FROM per_variant p
LEFT JOIN per_variant c ON c.intervention_type = p.intervention_type AND c.variant = 'control'
"""

HOT_ACCOUNT_ACTIVITY_SHARE = "WITH " + CONFORMED_CTE + """,
known AS (SELECT * FROM sessions WHERE customer_id IS NOT NULL)
SELECT customer_id, count(*) AS sessions,
       count(*)::DOUBLE / (SELECT count(*) FROM known) AS fraction,
       avg(session_duration_minutes::DOUBLE) AS avg_minutes
FROM known GROUP BY 1
HAVING count(*)::DOUBLE / (SELECT count(*) FROM known) >= 0.01
"""

RISK_BY_SEGMENT = "WITH " + FEATURES_CTE + """
SELECT nullif(lower(trim(c.acquisition_channel)), '') AS channel,
       nullif(lower(trim(c.country)), '') AS country,
       f.risk_level, count(*) AS customers, sum(f.avg_monthly_spend) AS monthly_revenue_exposure
FROM features f JOIN customers_ok c USING (customer_id)
GROUP BY 1, 2, 3
"""

# Point-in-time bands: customers signed up before the date (or undated),
# dated facts before it.
_HISTORY = """,
dates AS (SELECT unnest(generate_series(DATE '2024-02-01', DATE '2026-10-01', INTERVAL 1 MONTH))::DATE
          AS as_of),
grid AS (
    SELECT d.as_of, c.customer_id FROM dates d JOIN customers_ok c
      ON c.signup_date IS NULL OR c.signup_date < d.as_of
),
h_act AS (
    SELECT g.as_of, g.customer_id, max(s.activity_date) AS last_date,
           sum(s.session_duration_minutes)::HUGEINT AS ms, count(s.session_duration_minutes) AS mn
    FROM grid g JOIN sessions s ON s.customer_id = g.customer_id AND s.activity_date < g.as_of
    GROUP BY 1, 2
),
h_tk AS (
    SELECT g.as_of, g.customer_id, count(*) AS tickets
    FROM grid g JOIN tickets t ON t.customer_id = g.customer_id AND t.ticket_date < g.as_of
    GROUP BY 1, 2
),
h_pay AS (
    SELECT g.as_of, g.customer_id, count(*) FILTER (WHERE p.payment_status = 'FAILED') AS failed,
           CAST(sum(p.amount) * 100 AS HUGEINT) AS s, count(p.amount) AS n
    FROM grid g JOIN payments p ON p.customer_id = g.customer_id AND p.transaction_date < g.as_of
    GROUP BY 1, 2
),
h_scored AS (
    SELECT g.as_of, g.customer_id,
           least(10000, 35 * coalesce(g.as_of - a.last_date, 999) + 1500 * coalesce(p.failed, 0)
                        + 1000 * coalesce(t.tickets, 0)) AS score_h,
           coalesce(CASE WHEN p.n > 0 THEN CAST(sign(p.s) * ((2 * abs(p.s) + p.n) // (2 * p.n))
                                                AS DECIMAL(18,0)) * 0.01 END, 0) AS spend
    FROM grid g
    LEFT JOIN h_act a USING (as_of, customer_id)
    LEFT JOIN h_tk t USING (as_of, customer_id)
    LEFT JOIN h_pay p USING (as_of, customer_id)
),
h_banded AS (
    SELECT *, CASE WHEN score_h >= 8000 THEN 'HIGH RISK' WHEN score_h >= 5000 THEN 'MEDIUM RISK'
                   ELSE 'LOW RISK' END AS risk_level
    FROM h_scored
)
"""

BACKFILL_RISK_TREND = "WITH " + CONFORMED_CTE + _HISTORY + """
SELECT as_of, risk_level, count(*) AS customer_count,
       CAST(sign(sum(score_h)) * ((2 * abs(sum(score_h)) + count(*)) // (2 * count(*)))
            AS DECIMAL(18,0)) * 0.01 AS avg_risk_score,
       sum(spend) AS monthly_revenue_exposure
FROM h_banded GROUP BY 1, 2
"""

BAND_MIGRATION = "WITH " + CONFORMED_CTE + _HISTORY + """
SELECT coalesce(b.risk_level, 'NEW') AS from_band, a.risk_level AS to_band, count(*) AS customers
FROM h_banded a
LEFT JOIN h_banded b ON b.customer_id = a.customer_id AND b.as_of = DATE '2026-07-01'
WHERE a.as_of = DATE '2026-10-01'
GROUP BY 1, 2
"""

SCORE_BACKTEST_BY_BAND = "WITH " + CONFORMED_CTE + _HISTORY + """
SELECT h.risk_level, count(*) AS labelled, sum(l.churned) AS churned,
       sum(l.churned)::DOUBLE / count(*) AS churn_rate
FROM h_banded h JOIN churn_labels l ON lower(l.customer_id) = h.customer_id
WHERE h.as_of = DATE '2026-07-01'
GROUP BY 1
"""

CHECK_UNIQUE_KEYS = """
WITH v AS (
    SELECT 'raw_transactions' AS table_name, transaction_id AS key_value, c
    FROM (SELECT *, count(*) AS c FROM raw_transactions GROUP BY ALL)
    WHERE transaction_id IS NOT NULL
    UNION ALL
    SELECT 'raw_customer_activity', activity_id, c
    FROM (SELECT *, count(*) AS c FROM raw_customer_activity GROUP BY ALL)
    WHERE activity_id IS NOT NULL
    UNION ALL
    SELECT 'raw_support_tickets', ticket_id, c
    FROM (SELECT *, count(*) AS c FROM raw_support_tickets GROUP BY ALL)
    WHERE ticket_id IS NOT NULL
)
SELECT table_name, key_value, count(*) AS distinct_versions, sum(c) AS copies
FROM v GROUP BY 1, 2 HAVING count(*) >= 2
"""

DQ_NEGATIVE_AMOUNTS_COUNT = """
SELECT count(*) AS violations FROM (SELECT DISTINCT * FROM raw_transactions) WHERE amount < 0
"""

DQ_ORPHAN_TRANSACTIONS_COUNT = """
SELECT count(*) AS violations FROM (SELECT DISTINCT * FROM raw_transactions) t
WHERE t.customer_id IS NULL
   OR lower(t.customer_id) NOT IN (SELECT lower(customer_id) FROM raw_customers)
"""

WEIGHTED_REVENUE_AT_RISK = "WITH " + FEATURES_CTE + """,
priced AS (
    SELECT risk_level, score_h, avg_monthly_spend,
           CAST(avg_monthly_spend * 100 AS HUGEINT) * least(score_h, 10000) AS loss,
           sign(score_h) * ((2 * abs(score_h) + 100) // 200) AS prob_h
    FROM features
)
SELECT risk_level, count(*) AS customers,
       sum(CAST(sign(loss) * ((2 * abs(loss) + 10000) // 20000) AS DECIMAL(18,0)) * 0.01)
           AS expected_monthly_loss,
       sum(avg_monthly_spend) AS monthly_revenue_exposure,
       CAST(sign(sum(prob_h)) * ((2 * abs(sum(prob_h)) + count(*)) // (2 * count(*)))
            AS DECIMAL(18,0)) * 0.01 AS avg_churn_probability
FROM priced GROUP BY 1
"""

FAILED_PAYMENT_RECOVERY = "WITH " + CONFORMED_CTE + """,
recovered AS (
    SELECT f.transaction_id, f.customer_id, f.transaction_date AS failed_on, f.amount,
           (SELECT min(s.transaction_date) FROM payments s
            WHERE s.customer_id = f.customer_id AND s.payment_status = 'SUCCESS'
              AND s.transaction_date >= f.transaction_date) AS recovered_on
    FROM payments f WHERE f.payment_status = 'FAILED'
)
SELECT *, recovered_on - failed_on AS days_to_recover FROM recovered
"""

MONTHLY_REVENUE_MOVEMENTS = "WITH " + CONFORMED_CTE + """,
months AS (
    SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2026-09-01', INTERVAL 1 MONTH)) AS DATE) AS month
),
paid AS (
    SELECT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, sum(amount) AS amount
    FROM payments WHERE payment_status = 'SUCCESS' GROUP BY 1, 2
),
grid AS (
    SELECT m.month, c.customer_id, coalesce(p.amount, 0) AS now
    FROM months m CROSS JOIN (SELECT DISTINCT customer_id FROM paid) c
    LEFT JOIN paid p ON p.month = m.month AND p.customer_id = c.customer_id
),
steps AS (
    SELECT month, now, coalesce(lag(now) OVER w, 0) AS before, coalesce(sum(now) OVER (
               PARTITION BY customer_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ), 0) AS ever
    FROM grid WINDOW w AS (PARTITION BY customer_id ORDER BY month)
)
SELECT m.month, coalesce(sum(before), 0) AS opening,
       coalesce(sum(now) FILTER (ever = 0), 0) AS new_revenue,
       coalesce(sum(now) FILTER (before = 0 AND ever > 0), 0) AS returning,
       coalesce(sum(now - before) FILTER (before > 0 AND now > before), 0) AS expansion,
       coalesce(sum(before - now) FILTER (now > 0 AND now < before), 0) AS contraction,
       coalesce(sum(before) FILTER (now = 0), 0) AS lost, coalesce(sum(now), 0) AS closing
FROM months m LEFT JOIN steps s ON s.month = m.month GROUP BY 1
"""

SIGNUP_COHORT_RETENTION = "WITH " + CONFORMED_CTE + """,
members AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', signup_date) AS DATE) AS signup_month
    FROM customers_ok WHERE signup_date IS NOT NULL
),
months AS (
    SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2026-09-01', INTERVAL 1 MONTH)) AS DATE)
           AS active_month
),
used AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', activity_date) AS DATE) AS active_month FROM sessions
)
SELECT m.signup_month, a.active_month, count(*) AS cohort_customers, count(u.customer_id) AS active_customers,
       count(u.customer_id)::DOUBLE / count(*) AS active_share
FROM members m JOIN months a ON a.active_month >= m.signup_month
LEFT JOIN used u ON u.customer_id = m.customer_id AND u.active_month = a.active_month
GROUP BY 1, 2
"""
