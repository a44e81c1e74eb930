"""Successive deliveries and strict loads, on a few made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from churnwise.plans.deliveries import load_table, nightly_runs_by_session_delivery, run_delivery, store_delivery
from churnwise.plans.nightly import conform_feeds, land_feed, queue_table
from churnwise.sources import store
from churnwise.sources.feeds import Feeds, load_feeds
from churnwise.sources.schemas import (
    FEED_SCHEMAS, INTERVENTIONS, RAW_ACTIVITY, RAW_CUSTOMERS, RAW_TICKETS, RAW_TRANSACTIONS,
)
from tests.conftest import data_dir

NOON = dt.datetime(2026, 9, 1, 12)


def customer(cid):
    return cid, None, None, 40, None, None, None, None, NOON


def failed(tid, cid, created=NOON):
    return tid, cid, dt.date(2026, 9, 1), Decimal(10), "FAILED", None, created


def delivery(spark, customers, payments, tickets=()):
    return Feeds(
        customers=spark.createDataFrame([customer(c) for c in customers], RAW_CUSTOMERS),
        transactions=spark.createDataFrame(payments, RAW_TRANSACTIONS),
        activity=spark.createDataFrame([], RAW_ACTIVITY),
        tickets=spark.createDataFrame([(t, c, None, None, None, None, None, NOON) for t, c in tickets], RAW_TICKETS),
        queue=None,
    )


def test_later_deliveries_add_to_what_is_stored(spark, tmp_path):
    warehouse = str(tmp_path)
    first = delivery(spark, ["a"], [failed("p1", "A"), failed("p2", "b")], [("t1", "a")])
    earlier = dt.datetime(2026, 8, 1)
    second = delivery(
        spark, ["A", "b"],
        # p1 is stored already, so its new version for b is set aside; p2 now has its customer.
        [failed("p1", "b", earlier), failed("p2", "b"), failed("p3", "a")],
        [("t1", "b"), ("t2", "b")],
    )
    run_delivery(spark, first, warehouse, dt.date(2026, 10, 1))
    for _ in range(2):
        run_delivery(spark, second, warehouse, dt.date(2026, 10, 8))
    features = store.read_snapshot(spark, f"{warehouse}/customer_churn_features").collect()
    assert {r["customer_id"]: (r["failed_payments"], r["support_ticket_count"]) for r in features} == {
        "a": (2, 1), "b": (1, 1),
    }
    queue = store.read_appended(spark, queue_table(warehouse), INTERVENTIONS).collect()
    assert sorted((r["customer_id"], r["created_at"].day) for r in queue) == [("a", 1), ("b", 8)]


def test_nights_read_one_sum_per_customer_and_delivery(spark, tmp_path):
    for day, n in (("1", 5), ("2", 7)):
        payments = [failed(f"{day}-{i}", "a") for i in range(n)]
        stored = store_delivery(delivery(spark, ["a"], payments), str(tmp_path), day)
    assert sorted(r.failed_payments for r in stored.payments.collect()) == [5, 7]


def test_a_load_with_one_bad_row_is_refused_whole(spark, tmp_path):
    def load(rows, schema, name, case):
        path = f"{tmp_path}/{case}"
        counts = load_table(spark.createDataFrame(rows, schema), name, path, "load")
        assert store.read_appended(spark, path, schema).count() == counts[2]
        return counts

    good, undated = failed("p1", "a"), ("p2", "a", None, None, None, None, None)
    assert load([good, good], RAW_TRANSACTIONS, "raw_transactions", "good") == (2, 0, 2)
    assert load([good, undated], RAW_TRANSACTIONS, "raw_transactions", "undated") == (2, 1, 0)
    assert load([], RAW_TRANSACTIONS, "raw_transactions", "empty") == (0, 0, 0)
    ids = [customer("a"), customer("A"), customer("b"), customer("b")]
    assert load(ids, RAW_CUSTOMERS, "raw_customers", "repeated") == (4, 2, 0)
    actions = [(1, "a", "x", "HIGH", "OPEN", None, NOON), (2, "a", None, None, None, None, NOON)]
    assert load(actions, INTERVENTIONS, "retention_interventions", "actions") == (2, 0, 2)
    actions.append((3, "a", "x", "High", "OPEN", None, NOON))
    assert load(actions, INTERVENTIONS, "retention_interventions", "priority") == (3, 1, 0)


def test_a_mean_too_long_for_its_column_stops_the_night(spark, tmp_path):
    first_day = dt.date(2026, 10, 1)
    # Made-up sessions; the long ones belong to nobody known.
    lengths = {1: [200_000_000], 2: [5], 3: [5, 5]}
    rows = [
        (f"s{day}-{n}", "stranger", first_day, minutes, 1, None, dt.datetime(2026, 10, 1), first_day + dt.timedelta(days=day))
        for day, each in lengths.items() for n, minutes in enumerate(each)
    ]
    daily = spark.createDataFrame(rows, FEED_SCHEMAS["daily_customer_activity"])
    first = load_feeds(spark, data_dir("sf0.001"))
    for _ in range(2):  # the second time, all nights are over
        got = nightly_runs_by_session_delivery(spark, first, daily, str(tmp_path), first_day)
        nights = {(r["run_date"].day, r["features_as_of"].day) for r in got.select("run_date", "features_as_of").distinct().collect()}
        assert nights == {(1, 1), (2, 1), (3, 1), (4, 4)}


def test_landed_tickets_are_written_once(spark, tmp_path):
    feeds = delivery(spark, ["a"], [], [("t1", "A"), ("t2", "b")])
    landed = land_feed("tickets", conform_feeds(feeds), str(tmp_path), "first")
    assert sorted((r.ticket_id, r.customer_id, r.accepted) for r in landed.collect()) == [("t1", "a", True), ("t2", "b", True)]
    assert not (tmp_path / "conformed").exists()


def test_a_first_delivery_is_written_once(spark, tmp_path):
    feeds = delivery(spark, ["a"], [failed("p1", "A"), failed("p2", "b")], [("t1", "a")])
    stored = store_delivery(feeds, str(tmp_path), "20261001")
    assert [r.customer_id for r in stored.customers.collect()] == ["a"]
    assert [(r.customer_id, r.failed_payments) for r in stored.payments.collect()] == [("a", 1)]
    assert not (tmp_path / "conformed").exists()
