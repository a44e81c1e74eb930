"""Each data-quality check passes on clean input and fails on a bad one."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from churnwise.operators import quality as qa
from churnwise.plans import quality
from tests.conftest import data_dir

FEATURES = "customer_id string, churn_risk_score decimal(5,2), risk_level string"
REVENUE = "customer_id string, predicted_churn_probability decimal(5,2)"
QUEUE = "intervention_id bigint, customer_id string, intervention_priority string"
PAYMENTS = "transaction_id string, customer_id string, amount decimal(12,2), transaction_date date"
CUSTOMERS = "customer_id string"


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_feature_coverage(spark):
    dim = spark.createDataFrame([("A",), ("b",)], CUSTOMERS)
    full = spark.createDataFrame([("a", Decimal("1"), "LOW RISK"), ("b", Decimal("1"), "LOW RISK")], FEATURES)
    part = spark.createDataFrame([("a", Decimal("1"), "LOW RISK")], FEATURES)
    assert one(qa.dq_feature_coverage(dim, full))["passed"]
    bad = one(qa.dq_feature_coverage(dim, part))
    assert (bad["passed"], bad["violations"]) == (False, 1)


@pytest.mark.parametrize(
    "scores, passed, violations",
    [(["0.00", "100.00"], True, 0), (["-0.35"], False, 1), ([], False, 0), ([None], False, 0)],
)
def test_score_range(spark, scores, passed, violations):
    df = spark.createDataFrame(
        [(str(i), None if s is None else Decimal(s), "LOW RISK") for i, s in enumerate(scores)], FEATURES
    )
    row = one(qa.dq_score_range(df))
    assert (row["passed"], row["violations"]) == (passed, violations)


@pytest.mark.parametrize(
    "probs, passed, violations", [(["0.00", "1.00"], True, 0), (["1.01", "0.5"], False, 1), ([], False, 0)]
)
def test_probability_range(spark, probs, passed, violations):
    df = spark.createDataFrame([(str(i), Decimal(p)) for i, p in enumerate(probs)], REVENUE)
    row = one(qa.dq_probability_range(df))
    assert (row["passed"], row["violations"]) == (passed, violations)


def test_domains_let_null_pass_but_not_other_case(spark):
    levels = spark.createDataFrame(
        [("a", Decimal(1), None), ("b", Decimal(1), "HIGH RISK"), ("c", Decimal(1), "high risk")], FEATURES
    )
    row = one(qa.dq_risk_level_domain(levels))
    assert (row["passed"], row["violations"]) == (False, 1)
    queue = spark.createDataFrame([(1, "a", None), (2, "b", "NORMAL"), (3, "c", "Critical")], QUEUE)
    row = one(qa.dq_priority_domain(queue))
    assert (row["passed"], row["violations"]) == (False, 1)


def test_unique_customer_counts_keys(spark):
    df = spark.createDataFrame(
        [("a", Decimal(1), "LOW RISK")] * 3 + [("b", Decimal(1), "LOW RISK")] * 2
        + [("c", Decimal(1), "LOW RISK")],
        FEATURES,
    )
    row = one(qa.dq_unique_customer(df))
    assert (row["passed"], row["violations"]) == (False, 2)


def test_orphans_and_negative_amounts_count_distinct_rows(spark):
    customers = spark.createDataFrame([("A",)], CUSTOMERS)
    day = dt.date(2025, 1, 1)
    payments = spark.createDataFrame(
        [("1", "a", Decimal("1"), day), ("1", "a", Decimal("1"), day), ("2", None, Decimal("0"), day),
         ("3", "zz", Decimal("-1"), day), ("3", "zz", Decimal("-1"), day), ("4", "a", None, day)],
        PAYMENTS,
    )
    assert one(qa.dq_orphan_transactions(payments, customers))["violations"] == 2
    assert one(qa.dq_negative_amounts(payments))["violations"] == 1


def test_audit_coverage_compares_totals(spark):
    audit = spark.createDataFrame([("x",)], "record_reference string")
    dim = spark.createDataFrame([("a",), ("b",), ("c",)], CUSTOMERS)
    row = one(qa.dq_audit_coverage(audit, dim))
    assert (row["passed"], row["violations"]) == (False, 2)
    assert one(qa.dq_audit_coverage(dim, audit))["passed"]


def test_month_coverage(spark):
    payments = spark.createDataFrame(
        [("1", "a", Decimal(1), dt.date(2024, 1, 5)), ("2", "a", Decimal(1), dt.date(2024, 3, 31))], PAYMENTS
    )
    row = one(qa.dq_month_coverage(payments, dt.date(2024, 1, 1), dt.date(2024, 3, 1)))
    assert (row["passed"], row["violations"]) == (False, 1)


def test_report_lists_all_ten_and_strict_names_lowest_failure(spark):
    path = data_dir("sf0.01")
    report = quality.quality_report(spark, path).orderBy("ordinal").collect()
    assert [r["ordinal"] for r in report] == list(range(1, 11))
    assert [r["check_id"] for r in report] == [
        "feature_coverage", "score_range", "probability_range", "risk_level_domain",
        "priority_domain", "unique_customer", "orphan_transactions", "negative_amounts",
        "audit_coverage", "month_coverage",
    ]
    failing = [r["ordinal"] for r in report if not r["passed"]]
    assert failing, "the delivered feeds carry orphans and negative amounts"
    with pytest.raises(qa.QualityCheckFailed, match=f"check {min(failing)} failed"):
        quality.quality_report(spark, path, strict=True)


def test_declared_rules_report_and_strict_mode(spark):
    # Made-up payments: a missing customer, an over-long status, and a clean row twice.
    rows = [
        ("t1", None, dt.date(2025, 1, 1), Decimal("1"), "SUCCESS", "Basic", dt.datetime(2025, 1, 1)),
        ("t2", "c", dt.date(2025, 1, 1), Decimal("1"), "S" * 51, "Basic", dt.datetime(2025, 1, 1)),
        ("t3", "c", dt.date(2025, 1, 1), Decimal("1"), "SUCCESS", "Basic", dt.datetime(2025, 1, 1)),
        ("t3", "c", dt.date(2025, 1, 1), Decimal("1"), "SUCCESS", "Basic", dt.datetime(2025, 1, 1)),
    ]
    from churnwise.sources.schemas import RAW_TRANSACTIONS

    feeds = {"raw_transactions": spark.createDataFrame(rows, RAW_TRANSACTIONS)}
    got = sorted(tuple(r) for r in qa.check_constraints(feeds).collect())
    assert got == [
        ("raw_transactions", "t1", "customer_id:not_null"),
        ("raw_transactions", "t2", "payment_status:max_length"),
    ]
    with pytest.raises(qa.QualityCheckFailed):
        qa.check_constraints(feeds, strict=True)


def test_unique_keys_against_batch_and_store(spark):
    from churnwise.operators.keys import check_unique_keys

    # Made-up batch: a repeated copy, two versions of one key, NULL keys, and a stored key.
    batch = spark.createDataFrame(
        [("a", 1), ("a", 1), ("b", 1), ("b", 2), (None, 1), (None, 2), ("s", 1)], "k string, v int"
    )
    stored = spark.createDataFrame([("s", 9)], "k string, v int")
    alone = {r["key_value"]: (r["distinct_versions"], r["copies"]) for r in check_unique_keys(batch, "k").collect()}
    assert alone == {"b": (2, 2)}
    with_store = {r["key_value"]: r["already_stored"] for r in check_unique_keys(batch, "k", stored).collect()}
    assert with_store == {"b": False, "s": True}
