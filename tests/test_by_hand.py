"""Reports, rollups, profiles and exports against values worked out by hand."""

from __future__ import annotations

import csv
import datetime as dt
import glob
from decimal import Decimal

from churnwise.operators import reports, rollups
from churnwise.plans.ingest import feed_profile
from churnwise.sources import store
from churnwise.sources.schemas import INTERVENTIONS, RAW_ACTIVITY, RAW_TICKETS

NOON = dt.datetime(2026, 9, 1, 12, 0, 0, 5)


def test_activity_rollup(spark):
    day = dt.date(2026, 9, 1)
    rows = [("a1", "A", day, 10, 1, None, NOON), ("a2", "a", None, 11, 1, None, NOON), ("a3", "a", day.replace(day=9), None, 1, None, NOON),
            ("a4", "a", day, 11, 1, None, NOON), ("a5", None, day, 99, 1, None, NOON), ("a6", "b", None, None, 1, None, NOON)]
    found = {r.customer_id: tuple(r)[1:] for r in rollups.activity_rollup(spark.createDataFrame(rows, RAW_ACTIVITY)).collect()}
    assert found["a"] == (dt.date(2026, 9, 9), Decimal("10.67"))  # 32 minutes in three sessions
    assert found["b"][0] is None and found["b"][1] is None


def test_executive_dashboard_and_its_export(spark, tmp_path):
    rows = [("HIGH RISK", "90.00", "10.10"), ("HIGH RISK", "85.01", "0.05"), ("LOW RISK", "0.00", "1000.00")]
    features = spark.createDataFrame([(b, Decimal(s), Decimal(m)) for b, s, m in rows],
                                     "risk_level string, churn_risk_score decimal(5,2), avg_monthly_spend decimal(12,2)")
    dashboard = reports.executive_dashboard(features)
    # 87.505 rounds away from zero; a year is twelve months.
    assert sorted(map(tuple, dashboard.collect())) == [
        ("HIGH RISK", 2, Decimal("87.51"), Decimal("10.15"), Decimal("121.80")),
        ("LOW RISK", 1, Decimal("0.00"), Decimal("1000.00"), Decimal("12000.00"))]
    store.export_csv(reports.dashboard_csv_rows(dashboard).orderBy("risk_level").coalesce(1), f"{tmp_path}/csv")
    (name,) = glob.glob(f"{tmp_path}/csv/*.csv")
    with open(name, newline="") as file:
        assert list(csv.reader(file)) == [
            ["risk_level", "customers", "avg_score", "monthly_exposure", "annual_exposure"],
            ["HIGH RISK", "2", "87.51", "10.15", "121.80"], ["LOW RISK", "1", "0.00", "1000.00", "12000.00"]]


def test_exported_times_keep_microseconds(spark, tmp_path):
    store.export_csv(spark.createDataFrame([(1, NOON)], "id int, at timestamp_ntz"), f"{tmp_path}/csv")
    text = "".join(open(name).read() for name in glob.glob(f"{tmp_path}/csv/*.csv"))
    assert "1,2026-09-01 12:00:00.000005" in text


def test_intervention_queue(spark):
    rows = [(5, "NORMAL"), (4, "CRITICAL"), (3, "HIGH"), (2, "Critical"), (9, "CRITICAL")]
    queue = spark.createDataFrame([(i, "c", "x", p, None, None, NOON) for i, p in rows], INTERVENTIONS)
    found = sorted((r.position, r.intervention_id) for r in reports.intervention_queue(queue).collect())
    assert found == [(1, 4), (2, 9), (3, 3), (4, 5), (5, 2)]


def test_feed_profile(spark):
    one, two = ("t1", "a", None, None, None, None, None, NOON), ("t1", "b", None, None, None, None, None, NOON)
    three, none = ("t2", "b", None, None, None, None, None, NOON), (None, "b", None, None, None, None, None, NOON)
    rows = spark.createDataFrame([one, one, two, three, three, none, none], RAW_TICKETS)
    assert tuple(feed_profile("raw_support_tickets", rows).first()) == ("raw_support_tickets", 7, 4, 2, 1)
