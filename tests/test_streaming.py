"""Streams drained across restarts equal their batch counterparts."""

from __future__ import annotations

import datetime as dt
import os
import re
import shutil
import tempfile
import time
import zlib

import pyarrow as pa
import pyarrow.parquet as pq

from churnwise.operators import changes as ch
from churnwise.plans.nightly import conform_feeds, summary_from
from churnwise.config import DEFAULT_AS_OF
from churnwise.sources.feeds import load_feeds
from churnwise.sources.schemas import RAW_ACTIVITY, RAW_TICKETS
from churnwise.streaming import audit, summary
from tests.compare import diff, rows_of
from tests.conftest import data_dir

SOURCE = "sf0.01"


def _split(table: pa.Table, key: str, parts: int) -> list[pa.Table]:
    buckets = [zlib.crc32((v or "").encode()) % parts for v in table.column(key).to_pylist()]
    return [table.filter(pa.array([b == i for b in buckets])) for i in range(parts)]


def _drop(folder: str, name: str, piece: pa.Table, index: int) -> None:
    os.makedirs(os.path.join(folder, name), exist_ok=True)
    pq.write_table(piece, os.path.join(folder, name, f"part-{index}.parquet"))
    time.sleep(0.05)


def _feeds_folder() -> str:
    folder = tempfile.mkdtemp(prefix="churnwise-stream-feeds-")
    shutil.copyfile(os.path.join(data_dir(SOURCE), "raw_customers.parquet"), os.path.join(folder, "raw_customers.parquet"))
    return folder


def _source(name: str) -> pa.Table:
    return pq.read_table(os.path.join(data_dir(SOURCE), f"{name}.parquet"))


def test_audit_stream_out_of_order_equals_batch(spark):
    folder, warehouse = _feeds_folder(), tempfile.mkdtemp(prefix="churnwise-stream-wh-")
    changes = _source("customer_changes")
    seqs = changes.column("seq").to_pylist()
    median = sorted(seqs)[len(seqs) // 2]
    late = changes.filter(pa.array([s > median for s in seqs]))
    early = changes.filter(pa.array([s <= median for s in seqs]))
    feeds = load_feeds(spark, data_dir(SOURCE))
    dimension = conform_feeds(feeds).dimension
    _drop(folder, "customer_changes", late, 0)
    audit.stream_customer_audit(spark, folder, dimension, warehouse, max_files_per_trigger=1)
    _drop(folder, "customer_changes", early, 1)
    got = audit.stream_customer_audit(spark, folder, dimension, warehouse, max_files_per_trigger=1)
    batch = ch.audit_changes(ch.change_outcomes(dimension, feeds.changes))
    left, right = rows_of(got.collect()), rows_of(batch.collect())
    assert left == right, diff(left, right)


def test_summary_stream_across_restart_equals_batch(spark):
    folder, warehouse = _feeds_folder(), tempfile.mkdtemp(prefix="churnwise-stream-wh-")
    feeds = {
        "raw_customer_activity": "activity_id",
        "raw_support_tickets": "ticket_id",
        "raw_transactions": "transaction_id",
    }
    pieces = {name: _split(_source(name), key, 2) for name, key in feeds.items()}
    for name in feeds:
        _drop(folder, name, pieces[name][0], 0)
    dimension = conform_feeds(load_feeds(spark, data_dir(SOURCE))).dimension
    summary.stream_risk_summary(spark, folder, dimension, warehouse, DEFAULT_AS_OF, 1)
    for name in feeds:
        _drop(folder, name, pieces[name][1], 1)
    got = summary.stream_risk_summary(spark, folder, dimension, warehouse, DEFAULT_AS_OF, 1)
    batch = summary_from(conform_feeds(load_feeds(spark, data_dir(SOURCE))), DEFAULT_AS_OF)
    left, right = rows_of(got.collect()), rows_of(batch.collect())
    assert left == right, diff(left, right)


def test_late_change_retracts_an_audited_one(spark):
    # Made-up change history delivered out of order in two files.
    from churnwise.sources.schemas import CUSTOMER_CHANGES, RAW_CUSTOMERS
    import datetime as dt

    folder, warehouse = tempfile.mkdtemp(prefix="churnwise-feeds-"), tempfile.mkdtemp(prefix="churnwise-wh-")
    dimension = spark.createDataFrame(
        [("a", "A", "F", 30, "Kenya", "Nairobi", dt.date(2024, 1, 1), "Organic", dt.datetime(2024, 1, 1))],
        RAW_CUSTOMERS,
    )

    def change(seq, op, old, new):
        return (seq, op, old, new, None, None, None, None, None, None, None, "t", dt.datetime(2026, 7, 1))

    arrow = pa.schema(
        [("seq", pa.int64())] + [(c, pa.string()) for c in ("op", "old_customer_id", "customer_id",
                                                          "full_name", "gender")]
        + [("age", pa.int32()), ("country", pa.string()), ("city", pa.string()),
           ("signup_date", pa.date32()), ("acquisition_channel", pa.string()),
           ("changed_by", pa.string()), ("changed_at", pa.timestamp("us"))]
    )
    names = [f.name for f in CUSTOMER_CHANGES.fields]

    def write(rows, index):
        table = pa.Table.from_pylist([dict(zip(names, r)) for r in rows], schema=arrow)
        _drop(folder, "customer_changes", table, index)

    write([change(4, "INSERT", None, "k"), change(6, "UPDATE", "b", "c")], 0)
    audit.stream_customer_audit(spark, folder, dimension, warehouse, max_files_per_trigger=1)
    write([change(3, "INSERT", None, "k"), change(5, "UPDATE", "a", "b")], 1)
    got = audit.stream_customer_audit(spark, folder, dimension, warehouse, max_files_per_trigger=1)
    # seq 3 claims k first, so seq 4 conflicts; seq 5 moves a to b, so seq 6 applies.
    assert sorted(r["seq"] for r in got.collect()) == [3, 5, 6]


def _tickets(spark, *rows):
    """Made-up tickets: id, customer, priority and the day of September they were created."""
    return spark.createDataFrame(
        [(t, c, dt.date(2026, 9, 1), "Billing", p, "Open", None, dt.datetime(2026, 9, day)) for t, c, p, day in rows], RAW_TICKETS)


def test_sums_follow_withdrawn_sessions(spark, tmp_path):
    def sessions(*rows):  # made-up sessions: id, day of the session, minutes and day of creation
        return spark.createDataFrame(
            [(a, "C", dt.date(2026, 9, day), minutes, 1, None, dt.datetime(2026, 9, made)) for a, day, minutes, made in rows], RAW_ACTIVITY)

    for epoch, batch in enumerate([[("s1", 20, 90, 25), ("s2", 10, 30, 25)], [("s1", 5, 10, 24)]]):
        summary.fold_batch("activity", sessions(*batch), epoch, str(tmp_path))
    dimension = spark.createDataFrame([("c",)], "customer_id string")
    found = summary.current_summary(spark, dimension, str(tmp_path), dt.date(2026, 10, 1)).first()
    assert (found.inactivity_days, found.avg_session_duration) == (21, 20)
