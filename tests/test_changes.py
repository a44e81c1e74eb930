"""The change feed applied by Spark equals a plain sequential replay."""

from __future__ import annotations

import datetime as dt

import pytest

from churnwise.operators import changes as ch
from churnwise.operators import conform as cf
from churnwise.sources.feeds import load_feeds
from churnwise.sources.schemas import CUSTOMER_ATTRIBUTES, CUSTOMER_CHANGES, RAW_CUSTOMERS
from tests.conftest import data_dir


def replay(initial: dict[str, tuple], changes: list[dict]) -> tuple[dict[int, str], dict[str, tuple]]:
    """Apply distinct changes one by one in seq order."""
    rows = dict(initial)
    outcomes = {}
    seen = set()
    for c in sorted(changes, key=lambda c: c["seq"]):
        if c["seq"] in seen:
            continue
        seen.add(c["seq"])
        old = c["old_customer_id"].lower() if c["old_customer_id"] else None
        new = c["customer_id"].lower() if c["customer_id"] else None
        attrs = tuple(c[a] for a in CUSTOMER_ATTRIBUTES)
        op = c["op"]
        if op == "INSERT":
            if new is None:
                outcomes[c["seq"]] = "missing_key"
            elif new in rows:
                outcomes[c["seq"]] = "key_conflict"
            else:
                rows[new] = attrs
                outcomes[c["seq"]] = "applied"
        elif op == "DELETE":
            if old is None or old not in rows:
                outcomes[c["seq"]] = "missing_key"
            else:
                del rows[old]
                outcomes[c["seq"]] = "applied"
        else:
            if old is None or old not in rows or new is None:
                outcomes[c["seq"]] = "missing_key"
            elif new != old and new in rows:
                outcomes[c["seq"]] = "key_conflict"
            else:
                del rows[old]
                rows[new] = attrs
                outcomes[c["seq"]] = "applied"
    return outcomes, rows


def check(spark, dimension, changes):
    initial = {
        r["customer_id"].lower(): tuple(r[a] for a in CUSTOMER_ATTRIBUTES)
        for r in dimension.collect()
    }
    expected_outcomes, expected_rows = replay(initial, [r.asDict() for r in changes.collect()])
    outcomes = ch.change_outcomes(dimension, changes)
    got_outcomes = {r["seq"]: r["outcome"] for r in outcomes.select("seq", "outcome").collect()}
    assert got_outcomes == expected_outcomes
    got_rows = {
        r["customer_id"]: tuple(r[a] for a in CUSTOMER_ATTRIBUTES)
        for r in ch.apply_customer_changes(dimension, outcomes).collect()
    }
    assert got_rows == expected_rows
    audit = ch.audit_changes(outcomes).collect()
    assert sorted(r["seq"] for r in audit) == sorted(
        s for s, o in expected_outcomes.items() if o == "applied"
    )
    return outcomes


@pytest.mark.parametrize("folder", ["odd", "sf0.01", "sf0.1"])
def test_feed_matches_replay(spark, folder):
    feeds = load_feeds(spark, data_dir(folder))
    dimension = cf.accepted_rows(cf.conform_customers(feeds.customers))
    check(spark, dimension, feeds.changes)


def _customer(cid):
    return (cid, f"name {cid}", "F", 30, "Kenya", "Nairobi", dt.date(2024, 1, 1), "Organic", None)


def _change(seq, op, old, new, name=None):
    return (seq, op, old, new, name, None, 40, None, None, None, None, "tester", dt.datetime(2026, 7, 1))


def test_key_moves_and_conflicts(spark):
    # Made-up customers and changes exercising chains of key changes.
    dimension = spark.createDataFrame([_customer(k) for k in ("a", "b", "c")], RAW_CUSTOMERS)
    changes = spark.createDataFrame(
        [
            _change(1, "UPDATE", "a", "d", "moved a"),
            _change(2, "INSERT", None, "a", "new a"),
            _change(3, "UPDATE", "d", "b", "blocked"),
            _change(4, "DELETE", "b", None),
            _change(5, "UPDATE", "d", "b", "moved d"),
            _change(5, "UPDATE", "d", "b", "moved d"),
            _change(6, "UPDATE", "x", "y"),
            _change(7, "INSERT", None, "C"),
            _change(8, "DELETE", "d", None),
            _change(9, "UPDATE", "B", "b", "same row"),
            _change(10, "INSERT", None, None),
            _change(11, "UPDATE", "c", None),
            _change(12, "DELETE", None, None),
        ],
        CUSTOMER_CHANGES,
    )
    outcomes = check(spark, dimension, changes)
    got = {r["seq"]: r["outcome"] for r in outcomes.collect()}
    assert got == {
        1: "applied", 2: "applied", 3: "key_conflict", 4: "applied", 5: "applied",
        6: "missing_key", 7: "key_conflict", 8: "missing_key", 9: "applied",
        10: "missing_key", 11: "missing_key", 12: "missing_key",
    }


def test_insert_update_delete_of_one_key_logs_three_rows(spark):
    # Made-up customer history.
    dimension = spark.createDataFrame([_customer("a")], RAW_CUSTOMERS)
    changes = spark.createDataFrame(
        [_change(1, "INSERT", None, "k"), _change(2, "UPDATE", "k", "k"), _change(3, "DELETE", "k", None)],
        CUSTOMER_CHANGES,
    )
    audit = ch.audit_changes(ch.change_outcomes(dimension, changes)).orderBy("seq").collect()
    assert [(r["operation_type"], r["record_reference"]) for r in audit] == [
        ("INSERT", "k"), ("UPDATE", "k"), ("DELETE", "k"),
    ]
    assert all(r["table_name"] == "dim_customers" for r in audit)


def test_update_keeps_explicit_nulls(spark):
    # Made-up customer whose update blanks every attribute.
    dimension = spark.createDataFrame([_customer("a")], RAW_CUSTOMERS)
    changes = spark.createDataFrame(
        [(1, "UPDATE", "a", "a", None, None, None, None, None, None, None, "t", dt.datetime(2026, 7, 1))],
        CUSTOMER_CHANGES,
    )
    row = ch.apply_customer_changes(dimension, ch.change_outcomes(dimension, changes)).first()
    assert row["customer_id"] == "a"
    assert all(row[a] is None for a in CUSTOMER_ATTRIBUTES)


def test_column_defaults_fill_only_omitted_columns(spark):
    from churnwise.config import DEFAULT_RUN_TS
    from churnwise.plans.changes import apply_column_defaults

    rows = apply_column_defaults(spark, data_dir("odd")).collect()
    changes = load_feeds(spark, data_dir("odd")).changes
    inserts = {r["seq"]: r for r in changes.where("op = 'INSERT'").collect()}
    assert sorted(r["seq"] for r in rows) == sorted(inserts)
    for r in rows:
        assert r["customer_status"] == "ACTIVE" and r["created_at"] == DEFAULT_RUN_TS
        assert (r["customer_id"], r["age"]) == (inserts[r["seq"]]["customer_id"], inserts[r["seq"]]["age"])
