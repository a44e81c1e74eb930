"""Every job with a fully determined result equals its SQL restatement,
on the regular feeds and on the feeds with nulls, repeats and odd values."""

from __future__ import annotations

import os

import pytest

from churnwise.plans import analytics, expected_sql, ingest, nightly
from tests.compare import diff, rows_of
from tests.conftest import data_dir, duck

CASES = {
    "activity_rollup": (nightly.activity_rollup, expected_sql.ACTIVITY_ROLLUP),
    "support_rollup": (nightly.support_rollup, expected_sql.SUPPORT_ROLLUP),
    "payment_rollup": (nightly.payment_rollup, expected_sql.PAYMENT_ROLLUP),
    "customer_risk_summary": (nightly.customer_risk_summary, expected_sql.CUSTOMER_RISK_SUMMARY),
    "churn_score": (nightly.churn_score, expected_sql.CHURN_SCORE),
    "risk_band": (nightly.risk_band, expected_sql.RISK_BAND),
    "revenue_at_risk": (nightly.revenue_at_risk, expected_sql.REVENUE_AT_RISK),
    "choose_intervention": (nightly.choose_intervention, expected_sql.CHOOSE_INTERVENTION),
    "executive_dashboard": (nightly.executive_dashboard, expected_sql.EXECUTIVE_DASHBOARD),
    "at_risk_customers": (nightly.at_risk_customers, expected_sql.AT_RISK_CUSTOMERS),
    "intervention_queue": (nightly.intervention_queue, expected_sql.INTERVENTION_QUEUE),
    "support_escalations": (nightly.support_escalations, expected_sql.SUPPORT_ESCALATIONS),
    "escalation_suppression_report": (
        nightly.escalation_suppression_report, expected_sql.ESCALATION_SUPPRESSION_REPORT,
    ),
    "headline_kpis": (nightly.headline_kpis, expected_sql.HEADLINE_KPIS),
    "monthly_payment_health": (ingest.monthly_payment_health, expected_sql.MONTHLY_PAYMENT_HEALTH),
    "scan_date_range": (ingest.scan_date_range, expected_sql.SCAN_DATE_RANGE),
    "check_unique_keys": (ingest.check_unique_keys, expected_sql.CHECK_UNIQUE_KEYS),
    "queue_backlog_aging": (analytics.queue_backlog_aging, expected_sql.QUEUE_BACKLOG_AGING),
    "ab_offer_outcomes": (analytics.ab_offer_outcomes, expected_sql.AB_OFFER_OUTCOMES),
    "hot_account_activity_share": (
        analytics.hot_account_activity_share, expected_sql.HOT_ACCOUNT_ACTIVITY_SHARE,
    ),
    "risk_by_segment": (analytics.risk_by_segment, expected_sql.RISK_BY_SEGMENT),
    "backfill_risk_trend": (analytics.backfill_risk_trend, expected_sql.BACKFILL_RISK_TREND),
    "band_migration": (analytics.band_migration, expected_sql.BAND_MIGRATION),
    "score_backtest_by_band": (analytics.score_backtest_by_band, expected_sql.SCORE_BACKTEST_BY_BAND),
    "failed_payment_recovery": (analytics.failed_payment_recovery, expected_sql.FAILED_PAYMENT_RECOVERY),
    "monthly_revenue_movements": (
        analytics.monthly_revenue_movements, expected_sql.MONTHLY_REVENUE_MOVEMENTS,
    ),
    "signup_cohort_retention": (analytics.signup_cohort_retention, expected_sql.SIGNUP_COHORT_RETENTION),
    "weighted_revenue_at_risk": (nightly.weighted_revenue_at_risk, expected_sql.WEIGHTED_REVENUE_AT_RISK),
}

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, name, folder):
    path = data_dir(folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} feeds")
    job, sql = CASES[name]
    got = job(spark, path)
    expected = duck(path).execute(sql)
    assert [d[0] for d in expected.description] == got.columns
    left, right = rows_of(got.collect()), rows_of(expected.fetchall())
    assert left == right, diff(left, right)
