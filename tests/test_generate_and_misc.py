"""Generators, the time-decayed score, text-feed landing and the command line."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from churnwise.operators import analytics as an
from churnwise.operators import conform as cf
from churnwise.operators import generate as gen
from churnwise.sources.feeds import read_feed
from churnwise.sources.schemas import RAW_TICKETS, RAW_TRANSACTIONS
from tests.compare import rows_of

AS_OF = dt.date(2026, 10, 1)


def test_generated_sample_matches_the_demo_proportions(spark):
    customers = gen.generate_customers(spark, 500, AS_OF)
    facts = gen.generate_facts(customers, AS_OF)
    keyed = cf.accepted_rows(cf.with_customer_keys(cf.conform_customers(customers)))
    stress = gen.inject_cohort(keyed, AS_OF)
    assert customers.count() == 500
    assert (facts.payments.count(), facts.sessions.count(), facts.tickets.count()) == (2500, 4000, 1000)
    assert (stress.sessions.count(), stress.payments.count(), stress.tickets.count()) == (62, 248, 270)
    p = facts.payments.agg(
        F.min("amount"), F.max("amount"), F.min("transaction_date"), F.max("transaction_date"),
        F.avg((F.col("payment_status") == "FAILED").cast("double")),
    ).first()
    assert Decimal("10") <= p[0] and p[1] <= Decimal("210")
    assert p[2] >= AS_OF - dt.timedelta(days=180) and p[3] <= AS_OF
    assert 0.08 < p[4] < 0.16
    assert facts.sessions.agg(F.max("session_duration_minutes")).first()[0] <= 60
    ids = facts.payments.select("transaction_id").distinct().count()
    assert ids == 2500


def test_generation_does_not_depend_on_partitioning(spark):
    customers = gen.generate_customers(spark, 300, AS_OF)
    one = gen.generate_facts(customers.repartition(1), AS_OF, seed=3).union()
    many = gen.generate_facts(customers.repartition(7), AS_OF, seed=3).union()
    assert rows_of(one.collect()) == rows_of(many.collect())
    other = gen.generate_facts(customers, AS_OF, seed=4).union()
    assert rows_of(one.collect()) != rows_of(other.collect())


def test_decayed_score_weighs_recent_signals_more(spark):
    # Made-up customers: the same failures and tickets, recent for one, old for the other.
    summary = spark.createDataFrame(
        [("recent", 10), ("old", 10)], "customer_id string, inactivity_days int"
    )
    recent, old = AS_OF - dt.timedelta(days=5), AS_OF - dt.timedelta(days=400)
    payments = spark.createDataFrame(
        [(f"p{i}", c, d, Decimal("9.99"), "FAILED", "Basic", dt.datetime(2025, 1, 1))
         for i, (c, d) in enumerate([("recent", recent)] * 2 + [("old", old)] * 2)],
        RAW_TRANSACTIONS,
    )
    tickets = spark.createDataFrame(
        [(f"t{i}", c, d, "Billing", "LOW", "OPEN", None, dt.datetime(2025, 1, 1))
         for i, (c, d) in enumerate([("recent", recent), ("old", old)])],
        RAW_TICKETS,
    )
    got = {r["customer_id"]: r for r in an.decayed_score(summary, payments, tickets, AS_OF).collect()}
    assert got["recent"]["decayed_churn_score"] > got["old"]["decayed_churn_score"]
    assert got["recent"]["decayed_failed_payments"] == pytest.approx(2 * 0.5 ** (5 / 90))


def test_text_feeds_load_with_declared_types_or_fail(spark):
    folder = tempfile.mkdtemp(prefix="churnwise-csv-")
    path = os.path.join(folder, "raw_support_tickets")
    os.makedirs(path)
    header = "ticket_id,customer_id,ticket_date,issue_category,priority_level,resolution_status,resolution_hours,created_at\n"
    with open(os.path.join(path, "part-0.csv"), "w") as f:
        f.write(header + "t1,c1,2025-01-02,Billing,HIGH,OPEN,4,2025-01-02 10:00:00\n")
    rows = read_feed(spark, folder, "raw_support_tickets", fmt="csv").collect()
    assert rows[0]["ticket_date"] == dt.date(2025, 1, 2) and rows[0]["resolution_hours"] == 4
    with open(os.path.join(path, "part-1.csv"), "w") as f:
        f.write(header + "t2,c1,not-a-date,Billing,HIGH,OPEN,4,2025-01-02 10:00:00\n")
    with pytest.raises(Exception):
        read_feed(spark, folder, "raw_support_tickets", fmt="csv").collect()
