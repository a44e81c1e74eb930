"""The nightly run publishes validated snapshots and queues actions once."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from churnwise.operators import quality as qa
from churnwise.plans import nightly
from churnwise.sources import store
from churnwise.sources.feeds import load_feeds
from churnwise.sources.schemas import INTERVENTIONS
from tests.compare import rows_of
from tests.conftest import data_dir


def test_rerun_changes_nothing_and_appends_no_action(spark):
    warehouse = tempfile.mkdtemp(prefix="churnwise-nightly-")
    feeds = load_feeds(spark, data_dir("sf0.001"))
    first = nightly.run_nightly(spark, feeds, warehouse, "load-1")
    queued = store.read_appended(spark, nightly.queue_table(warehouse), INTERVENTIONS).count()
    assert queued == first.new_actions.count() > 0
    second = nightly.run_nightly(spark, feeds, warehouse, "load-1")
    assert store.read_appended(spark, nightly.queue_table(warehouse), INTERVENTIONS).count() == queued
    cols = [c for c in first.features.columns if c != "feature_id"]
    assert rows_of(first.features.select(cols).collect()) == rows_of(second.features.select(cols).collect())
    ids = [r[0] for r in second.features.select("feature_id").collect()]
    assert len(set(ids)) == len(ids)
    assert first.features.count() == first.revenue.count() == first.summary.count()


def test_queue_after_run_suppresses_the_next_run(spark):
    warehouse = tempfile.mkdtemp(prefix="churnwise-nightly-")
    feeds = load_feeds(spark, data_dir("sf0.001"))
    first = nightly.run_nightly(spark, feeds, warehouse, "load-1")
    later = nightly.run_nightly(
        spark, feeds, warehouse, "load-1", as_of=dt.date(2026, 10, 2), run_ts=dt.datetime(2026, 10, 2, 2)
    )
    queued = {r[0] for r in first.new_actions.select("customer_id").collect()}
    again = {r[0] for r in later.new_actions.select("customer_id").collect()}
    assert queued and not (queued & again)
    first_ids = {r[0] for r in first.new_actions.select("intervention_id").collect()}
    assert all(r[0] > max(first_ids) for r in later.new_actions.select("intervention_id").collect())


def test_scores_outside_range_fail_the_run_and_keep_the_last_snapshot(spark):
    warehouse = tempfile.mkdtemp(prefix="churnwise-nightly-")
    feeds = load_feeds(spark, data_dir("sf0.001"))
    nightly.run_nightly(spark, feeds, warehouse, "load-1")
    table = f"{warehouse}/customer_churn_features"
    before = store.current_version(spark, table)
    # An as_of before most sessions makes inactivity negative.
    with pytest.raises(qa.QualityCheckFailed):
        nightly.run_nightly(spark, feeds, warehouse, "load-1", as_of=dt.date(2024, 1, 2))
    assert store.current_version(spark, table) == before
    current = store.read_snapshot(spark, table)
    assert current.agg(F.min("churn_risk_score")).first()[0] >= 0
