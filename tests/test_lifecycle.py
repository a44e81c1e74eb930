"""Revenue, cohort and record histories on a few made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from churnwise.operators import changes as ch
from churnwise.operators import lifecycle as lc
from churnwise.plans import changes as change_jobs
from churnwise.sources.schemas import CUSTOMER_CHANGES, RAW_CUSTOMERS
from tests.compare import diff, rows_of
from tests.conftest import data_dir

D = dt.date
PAYMENTS = "transaction_id string, customer_id string, transaction_date date, amount decimal(12,2), payment_status string"


def payment(tid, customer, day, amount, status):
    return tid, customer, day, None if amount is None else Decimal(amount), status


@pytest.fixture
def customers(spark):
    return spark.createDataFrame([("A", D(2024, 1, 5)), ("b", D(2024, 2, 1))], "customer_id string, signup_date date")


def test_recovery_is_the_next_success_from_the_day_on(spark, customers):
    rows = [
        payment("t1", "a", D(2024, 1, 2), "5", "FAILED"),
        payment("t2", "a", D(2024, 1, 2), None, "SUCCESS"),
        payment("t3", "a", D(2024, 1, 3), "6", "FAILED"),
        payment("t4", "a", D(2024, 1, 4), "7", "FAILED"),
        payment("t5", "a", D(2024, 1, 9), "7", "SUCCESS"),
        payment("t6", "a", D(2024, 1, 10), "7", "FAILED"),
        payment("t7", "a", D(2024, 1, 11), "7", "success"),
        payment("t8", "stranger", D(2024, 1, 1), "7", "FAILED"),
    ]
    got = lc.failed_payment_recovery(spark.createDataFrame(rows, PAYMENTS), customers)
    assert {r["transaction_id"]: (r["recovered_on"], r["days_to_recover"]) for r in got.collect()} == {
        "t1": (D(2024, 1, 2), 0), "t3": (D(2024, 1, 9), 6), "t4": (D(2024, 1, 9), 5), "t6": (None, None),
    }


def test_revenue_movements_explain_each_month(spark, customers):
    rows = [
        payment("t1", "a", D(2024, 1, 2), "10", "SUCCESS"),
        payment("t2", "a", D(2024, 2, 2), "15", "SUCCESS"),
        payment("t3", "b", D(2024, 2, 3), "8", "SUCCESS"),
        payment("t4", "b", D(2024, 3, 3), "5", "SUCCESS"),
        payment("t5", "a", D(2024, 4, 3), "4", "SUCCESS"),
        payment("t6", "a", D(2024, 4, 3), "99", "FAILED"),
        payment("t7", "a", D(2024, 7, 3), "99", "SUCCESS"),
    ]
    got = lc.monthly_revenue_movements(
        spark.createDataFrame(rows, PAYMENTS), customers, D(2024, 1, 1), D(2024, 6, 1)
    )
    assert [tuple(int(v) for v in r[1:]) for r in got.orderBy("month").collect()] == [
        # opening, new, returning, expansion, contraction, lost, closing
        (0, 10, 0, 0, 0, 0, 10),
        (10, 8, 0, 5, 0, 0, 23),
        (23, 0, 0, 0, 3, 15, 5),
        (5, 0, 4, 0, 0, 5, 4),
        (4, 0, 0, 0, 0, 4, 0),
        (0, 0, 0, 0, 0, 0, 0),
    ]


def test_cohorts_have_a_row_for_every_later_month(spark, customers):
    sessions = spark.createDataFrame(
        [("a", D(2024, 1, 9)), ("A", D(2024, 1, 30)), ("a", D(2024, 3, 31)), ("b", D(2024, 1, 1)), ("x", D(2024, 2, 1))],
        "customer_id string, activity_date date",
    )
    got = lc.signup_cohort_retention(customers, sessions, D(2024, 1, 1), D(2024, 3, 1))
    assert {(r[0].month, r[1].month): tuple(r[2:]) for r in got.collect()} == {
        (1, 1): (1, 1, 1.0), (1, 2): (1, 0, 0.0), (1, 3): (1, 1, 1.0), (2, 2): (1, 0, 0.0), (2, 3): (1, 0, 0.0),
    }


def test_cohorts_keep_paying_without_using(spark, customers):
    sessions = spark.createDataFrame([("a", D(2024, 1, 9))], "customer_id string, activity_date date")
    rows = [
        payment("t1", "A", D(2024, 1, 2), "10", "SUCCESS"),
        payment("t2", "a", D(2024, 3, 2), "15", "SUCCESS"),
        payment("t3", "a", D(2024, 3, 2), "99", "FAILED"),
        payment("t4", "a", D(2024, 3, 3), None, "SUCCESS"),
        payment("t5", "b", D(2024, 3, 3), "8", "SUCCESS"),
        payment("t6", "b", D(2024, 1, 3), "8", "SUCCESS"),  # before sign-up
        payment("t7", "stranger", D(2024, 1, 3), "8", "SUCCESS"),
    ]
    got = lc.revenue_cohorts(customers, sessions, spark.createDataFrame(rows, PAYMENTS), D(2024, 1, 1), D(2024, 3, 1))
    assert {(r[0].month, r[1].month): (r[2], r[3], int(r[4]), r[5]) for r in got.collect()} == {
        (1, 1): (1, 1.0, 10, 1.0), (1, 2): (1, 0.0, 0, 0.0), (1, 3): (1, 0.0, 15, 1.5),
        (2, 2): (1, 0.0, 0, None), (2, 3): (1, 0.0, 8, None),
    }


def test_response_counts_the_days_on_both_sides(spark, customers):
    at = dt.datetime(2024, 3, 1, 23, 59)
    actions = [
        (1, "A", "x", at), (2, "a", None, at + dt.timedelta(days=30)), (3, "b", "x", at), (4, "a", "x", dt.datetime(2024, 9, 1)),
        (5, "stranger", "x", at),
    ]
    days = [D(2024, 1, 30), D(2024, 1, 31), D(2024, 2, 29), D(2024, 3, 1), D(2024, 3, 2), D(2024, 3, 31), D(2024, 4, 1), None]
    sessions = [("a", day) for day in days] + [("b", D(2024, 3, 2)), ("B", D(2024, 3, 2)), (None, D(2024, 3, 2))]
    payments = [payment(f"t{n}", "a", day, "1", "SUCCESS") for n, day in enumerate(days)] + [
        payment("u1", "a", D(2024, 3, 2), "50", "FAILED"), payment("u2", "stranger", D(2024, 3, 2), "50", "SUCCESS"),
    ]
    got = lc.action_response(
        spark.createDataFrame(actions, "intervention_id long, customer_id string, intervention_type string, created_at timestamp_ntz"),
        customers, spark.createDataFrame(sessions, "customer_id string, activity_date date"),
        spark.createDataFrame(payments, PAYMENTS), D(2024, 8, 31),
    )
    assert {r[0]: (r[1], r[2], r[3], r[4], int(r[5]), int(r[6]), r[7]) for r in got.collect()} == {
        1: ("a", "x", 2, 2, 2, 2, False),
        2: ("a", None, 2, 1, 2, 1, False),
        3: ("b", "x", 0, 2, 0, 0, True),
        5: ("stranger", "x", 0, 0, 0, 0, False),
    }


def test_each_applied_change_ends_a_version(spark):
    landed = spark.createDataFrame(
        [(c, None, None, None, None, f"{c}-0", None, None, None) for c in ("A", "b")], RAW_CUSTOMERS
    )

    def change(seq, op, old, new):
        at = dt.datetime(2026, 1, seq)
        return seq, op, old, new, None, None, None, None, f"{new}-{seq}", None, None, "test", at

    feed = [
        change(1, "UPDATE", "a", "a"),
        change(2, "UPDATE", "a", "c"),
        change(3, "DELETE", "c", None),
        change(4, "INSERT", None, "C"),
        change(5, "INSERT", None, "b"),  # exists already: no version
    ]
    outcomes = ch.change_outcomes(landed, spark.createDataFrame(feed, CUSTOMER_CHANGES))
    got = ch.dimension_history(landed, outcomes).select("customer_id", "from_seq", "to_seq", "city").collect()
    assert {tuple(r) for r in got} == {
        ("a", None, 1, "A-0"), ("a", 1, 2, "a-1"), ("c", 2, 3, "c-2"), ("c", 4, None, "C-4"), ("b", None, None, "b-0"),
    }


def test_open_versions_are_the_current_customers(spark):
    folder = data_dir("sf0.01")
    current = change_jobs.apply_customer_changes(spark, folder)
    open_versions = change_jobs.customer_dimension_history(spark, folder).where("to_seq IS NULL")
    left, right = rows_of(open_versions.select(*current.columns).collect()), rows_of(current.collect())
    assert left == right, diff(left, right)
