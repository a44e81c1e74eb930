"""Conformance rules: versions, reasons, and the accepted-only fast path."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from churnwise.operators import conform as cf
from churnwise.sources.feeds import load_feeds
from churnwise.sources.schemas import RAW_ACTIVITY, RAW_CUSTOMERS, RAW_TRANSACTIONS
from tests.compare import diff, rows_of
from tests.conftest import data_dir

T0 = dt.datetime(2025, 1, 1, 8, 0, 0)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_fast_path_equals_annotated_accepted_rows(spark, folder):
    feeds = load_feeds(spark, data_dir(folder))
    dimension = cf.accepted_customers(feeds.customers)
    pairs = [
        (cf.accepted_transactions(feeds.transactions, dimension),
         cf.accepted_rows(cf.conform_transactions(feeds.transactions, dimension))),
        (cf.accepted_activity(feeds.activity), cf.accepted_rows(cf.conform_activity(feeds.activity))),
        (cf.accepted_tickets(feeds.tickets), cf.accepted_rows(cf.conform_tickets(feeds.tickets))),
    ]
    for fast, annotated in pairs:
        assert fast.columns == annotated.columns
        left, right = rows_of(fast.collect()), rows_of(annotated.collect())
        assert left == right, diff(left, right)


def _session(aid, customer, created, minutes=10, feature="Dashboard"):
    return (aid, customer, dt.date(2025, 1, 1), minutes, 1, feature, created)


def test_versions_copies_ties_and_later_versions(spark):
    # Made-up sessions: copies, a later correction, a tie and an over-long value.
    rows = [
        _session("a", "C1", T0), _session("a", "C1", T0),
        _session("b", "c2", T0), _session("b", "c2", T0 + dt.timedelta(hours=1), minutes=99),
        _session("t", "c3", T0, minutes=1), _session("t", "c3", T0, minutes=2),
        _session("long", "c4", T0, feature="x" * 256),
        _session("ok255", "c4", T0, feature="é" * 255),
    ]
    raw = spark.createDataFrame(rows, RAW_ACTIVITY)
    got = {
        (r["activity_id"], r["session_duration_minutes"]): (r["accepted"], r["reasons"], r["customer_id"])
        for r in cf.conform_activity(raw).collect()
    }
    assert got[("a", 10)] == (True, [], "c1")
    assert got[("b", 10)] == (True, [], "c2")
    assert got[("b", 99)] == (False, ["duplicate_key"], "c2")
    assert got[("t", 1)][:2] == (False, ["duplicate_key"])
    assert got[("t", 2)][:2] == (False, ["duplicate_key"])
    assert got[("long", 10)][:2] == (False, ["too_long"])
    assert got[("ok255", 10)][:2] == (True, [])
    assert len(got) == 7
    fast = {r["activity_id"] for r in cf.accepted_activity(raw).collect()}
    assert fast == {"a", "b", "ok255"}


def test_ties_are_found_whatever_the_session_time_zone(spark):
    # Made-up versions on either side of a daylight-saving gap in New York.
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        raw = spark.createDataFrame(
            [
                _session("g", "c", dt.datetime(2024, 3, 10, 2, 30), minutes=1),
                _session("g", "c", dt.datetime(2024, 3, 10, 3, 30), minutes=2),
            ],
            RAW_ACTIVITY,
        )
        kept = cf.accepted_activity(raw).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [(r["activity_id"], r["session_duration_minutes"]) for r in kept] == [("g", 1)]


def _customer(cid, name="Ann", age=30, country="Kenya"):
    return (cid, name, "F", age, country, "Nairobi", dt.date(2024, 1, 1), "Organic", T0)


def test_customer_reasons_in_order_and_keys_dense(spark):
    # Made-up customers breaking no, one or both rules.
    raw = spark.createDataFrame(
        [
            _customer("OK-1"), _customer("ok-2", age=None), _customer("kid", age=17),
            _customer("both", name="n" * 256, age=12), _customer("edge", country="c" * 100),
        ],
        RAW_CUSTOMERS,
    )
    rows = {r["customer_id"]: r for r in cf.with_customer_keys(cf.conform_customers(raw)).collect()}
    assert rows["both"]["reasons"] == ["too_long", "age_under_18"]
    assert rows["kid"]["reasons"] == ["age_under_18"]
    assert rows["ok-1"]["accepted"] and rows["ok-2"]["accepted"] and rows["edge"]["accepted"]
    assert sorted(r["customer_sk"] for r in rows.values() if r["accepted"]) == [1, 2, 3]
    assert all(r["customer_sk"] is None and r["customer_status"] is None
               for r in rows.values() if not r["accepted"])
    assert rows["ok-1"]["customer_status"] == "ACTIVE"


def _payment(tid, customer, date, amount, status="SUCCESS"):
    return (tid, customer, date, None if amount is None else Decimal(amount), status, "Basic", T0)


def test_transaction_reasons(spark):
    # Made-up payments, each breaking the rules named in its id.
    customers = spark.createDataFrame([_customer("k1")], RAW_CUSTOMERS)
    raw = spark.createDataFrame(
        [
            _payment("fine", "K1", dt.date(2024, 1, 1), "0.00"),
            _payment("null_customer", None, dt.date(2025, 1, 1), "1.00"),
            _payment("unknown", "zz", dt.date(2025, 1, 1), "1.00"),
            _payment("null_date", "k1", None, "1.00"),
            _payment("early", "k1", dt.date(2023, 12, 31), "1.00"),
            _payment("late", "k1", dt.date(2028, 1, 1), "1.00"),
            _payment("last_day", "k1", dt.date(2027, 12, 31), None),
            _payment("refund", "k1", dt.date(2025, 1, 1), "-0.01"),
        ],
        RAW_TRANSACTIONS,
    )
    annotated = cf.conform_transactions(raw, cf.accepted_customers(customers))
    got = {r["transaction_id"]: r["reasons"] for r in annotated.collect()}
    assert got == {
        "fine": [], "null_customer": ["null_customer"], "unknown": ["unknown_customer"],
        "null_date": ["null_date"], "early": ["date_outside_calendar"],
        "late": ["date_outside_calendar"], "last_day": [], "refund": ["negative_amount"],
    }
    months = {r["transaction_id"]: r["month"] for r in annotated.collect()}
    assert months["fine"] == dt.date(2024, 1, 1) and months["null_date"] is None


def test_quarantine_report_counts_each_reason(spark):
    from churnwise.plans import nightly

    path = data_dir("odd")
    report = {(r["feed"], r["reason"]): r["rows"] for r in nightly.quarantine_report(spark, path).collect()}
    feeds = load_feeds(spark, path)
    annotated = cf.conform_transactions(feeds.transactions, cf.accepted_customers(feeds.customers))
    for reason in ("duplicate_key", "unknown_customer", "negative_amount", "date_outside_calendar"):
        expected = annotated.where(f"array_contains(reasons, '{reason}')").count()
        assert report.get(("raw_transactions", reason), 0) == expected


def test_versions_move_once(spark, capsys):
    rows = spark.createDataFrame([("a", 1, 2), ("a", 1, 2), ("a", 2, 1)], "id string, created_at int, n int")
    marked = cf.mark_versions(rows, "id")
    marked.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert sorted((r.n, r._duplicate) for r in marked.collect()) == [(1, True), (2, False)]
