"""Scoring, banding, pricing and action rules on hand-worked vectors."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from churnwise.operators import rollups, scoring
from churnwise.sources.schemas import RAW_TRANSACTIONS

SUMMARY_SCHEMA = (
    "customer_id string, inactivity_days int, support_ticket_count bigint, failed_payments bigint, "
    "avg_monthly_spend decimal(12,2), avg_session_duration decimal(10,2)"
)

RUN_TS = dt.datetime(2026, 10, 1, 2)


def test_score_never_falls_when_a_signal_rises(spark):
    rng = random.Random(7)
    base = [(rng.randint(-5, 400), rng.randint(0, 9), rng.randint(0, 9)) for _ in range(300)]
    rows = []
    for i, (d, f, t) in enumerate(base):
        for j, (dd, df, dt_) in enumerate([(0, 0, 0), (1, 0, 0), (0, 1, 0), (0, 0, 1)]):
            rows.append((f"{i}:{j}", d + dd, t + dt_, f + df, Decimal("1.00"), Decimal("1.00")))
    scores = {
        r["customer_id"]: r["churn_risk_score"]
        for r in scoring.churn_score(spark.createDataFrame(rows, SUMMARY_SCHEMA)).collect()
    }
    for i in range(len(base)):
        for j in (1, 2, 3):
            assert scores[f"{i}:{j}"] >= scores[f"{i}:0"]


def _pay(tid, customer, amount, status):
    return (tid, customer, dt.date(2025, 1, 1), None if amount is None else Decimal(amount), status,
            "Basic", dt.datetime(2025, 1, 1))


def test_spend_mean_is_exact(spark):
    # Made-up payments: a half cent that must round up, and a tiny mean that
    # six-place intermediate rounding would push to a cent.
    rows = [_pay("1", "a", "10.00", "SUCCESS"), _pay("2", "a", "10.01", "FAILED"),
            _pay("3", "a", None, "failed")]
    rows += [_pay("z0", "b", "100.00", "SUCCESS")] + [
        _pay(f"z{i}", "b", "0.00", "SUCCESS") for i in range(1, 20001)
    ]
    got = {
        r["customer_id"]: r
        for r in rollups.payment_rollup(spark.createDataFrame(rows, RAW_TRANSACTIONS)).collect()
    }
    assert got["a"]["avg_monthly_spend"] == Decimal("10.01")
    assert got["a"]["failed_payments"] == 1
    assert got["b"]["avg_monthly_spend"] == Decimal("0.00")


def test_run_time_is_kept_whatever_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        summary = spark.createDataFrame([("a", 1, 0, 0, Decimal("1.00"), Decimal("1.00"))], SUMMARY_SCHEMA)
        row = scoring.feature_table(summary, RUN_TS).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row["feature_generated_at"] == RUN_TS
