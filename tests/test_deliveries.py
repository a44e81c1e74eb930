"""New data in a feeds folder reaches every stored table, and reruns add nothing."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from churnwise.plans import ingest, quality
from churnwise.plans.nightly import nightly_retention_run
from churnwise.session import delivery_id, warehouse_for
from churnwise.sources import store
from churnwise.streaming import summary
from tests.conftest import data_dir


@pytest.fixture
def feeds() -> str:
    folder = tempfile.mkdtemp(prefix="churnwise-deliveries-")
    for name in os.listdir(data_dir("sf0.001")):
        if name.startswith(("raw_", "retention_")):
            shutil.copyfile(os.path.join(data_dir("sf0.001"), name), os.path.join(folder, name))
    return folder


def _add(folder: str, feed: str, key: str, **columns) -> int:
    """Deliver every distinct row of a feed once more, made up as new ids."""
    path = os.path.join(folder, f"{feed}.parquet")
    old = pq.read_table(path)
    new = old.set_column(old.schema.get_field_index(key), key, pc.binary_join_element_wise(old[key], "new", "-"))
    for name, value in columns.items():
        at = new.schema.get_field_index(name)
        new = new.set_column(at, name, pa.array([value] * len(new), new.schema.field(name).type))
    pq.write_table(pa.concat_tables([old, new]), path)
    return len(new)


def _stored(spark, folder: str, table: str, key: str) -> list[str]:
    path = f"{warehouse_for(spark, folder)}/{table}"
    schema = spark.createDataFrame([], f"{key} string").schema
    return [row[0] for row in store.read_appended(spark, path, schema).collect()]


def test_changed_feeds_are_loaded_and_reruns_add_nothing(spark, feeds):
    before = nightly_retention_run(spark, feeds).agg({"support_ticket_count": "sum", "failed_payments": "sum"}).first()
    range_before = ingest.scan_date_range(spark, feeds).count()
    old_ids = _stored(spark, feeds, "fact_support_interactions", "ticket_id")
    _add(feeds, "raw_support_tickets", "ticket_id")
    _add(feeds, "raw_transactions", "transaction_id", payment_status="FAILED", transaction_date=dt.date(2026, 2, 1))
    after = nightly_retention_run(spark, feeds).agg({"support_ticket_count": "sum", "failed_payments": "sum"}).first()
    assert after["sum(support_ticket_count)"] == 2 * before["sum(support_ticket_count)"]
    assert after["sum(failed_payments)"] > before["sum(failed_payments)"]
    assert ingest.scan_date_range(spark, feeds).count() > range_before
    ids = _stored(spark, feeds, "fact_support_interactions", "ticket_id")
    assert len(ids) == len(set(ids)) == 2 * len(old_ids)
    nightly_retention_run(spark, feeds)
    assert sorted(_stored(spark, feeds, "fact_support_interactions", "ticket_id")) == sorted(ids)


def test_delivery_id_follows_the_files(spark, feeds):
    first = delivery_id(spark, feeds)
    assert first == delivery_id(spark, f"file://{feeds}")
    _add(feeds, "raw_support_tickets", "ticket_id")
    assert delivery_id(spark, feeds) != first


def test_remote_warehouse_does_not_depend_on_the_working_folder(spark, monkeypatch):
    here = warehouse_for(spark, "s3a://bucket/feeds")
    monkeypatch.chdir(tempfile.mkdtemp(prefix="churnwise-elsewhere-"))
    assert warehouse_for(spark, "s3a://bucket/feeds/") == here


def test_far_out_scores_are_reported(spark, feeds):
    _add(feeds, "raw_customer_activity", "activity_id", activity_date=dt.date(2040, 1, 1))
    row = quality.dq_score_range(spark, feeds).first()
    assert not row["passed"] and row["violations"] > 0


def test_rejected_rows_are_set_aside_once(spark, feeds):
    def set_aside() -> int:
        ingest.conform_transactions(spark, feeds)
        path = f"{warehouse_for(spark, feeds)}/quarantine/transactions"
        return store.read_appended(spark, path, spark.createDataFrame([], "transaction_id string").schema).count()

    first = set_aside()
    before = delivery_id(spark, feeds)
    os.utime(os.path.join(feeds, "raw_customers.parquet"), (1, 1))
    assert delivery_id(spark, feeds) != before and set_aside() == first > 0
