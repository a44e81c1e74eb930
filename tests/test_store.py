"""Storage: versioned snapshots, once-only appends and the monthly store."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnwise.operators import quality as qa
from churnwise.operators.calendar import month_calendar
from churnwise.sources import store
from churnwise.sources.schemas import RAW_TRANSACTIONS


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="churnwise-store-")


def test_snapshot_replace_keeps_old_readers_and_skips_failed_versions(spark, folder):
    table = os.path.join(folder, "snap")
    first = store.replace_snapshot(spark.range(5), table, "r1")
    held = store.read_snapshot(spark, table)
    store.replace_snapshot(spark.range(3), table, "r1")
    assert held.count() == 5 and first.count() == 5
    assert store.read_snapshot(spark, table).count() == 3

    def reject(df):
        raise qa.QualityCheckFailed("bad")

    with pytest.raises(qa.QualityCheckFailed):
        store.replace_snapshot(spark.range(7), table, "r2", validate=reject)
    assert store.read_snapshot(spark, table).count() == 3


def test_append_once(spark, folder):
    table = os.path.join(folder, "log")
    rows = spark.range(4).withColumn("v", F.col("id") * 2)
    assert store.append_once(rows, table, "b1")
    assert not store.append_once(rows, table, "b1")
    store.append_once(spark.range(2).withColumn("v", F.lit(0)), table, "b2")
    got = store.read_appended(spark, table, rows.schema)
    assert got.count() == 6
    assert store.read_appended(spark, table, rows.schema, exclude_batch="b1").count() == 2


def test_monthly_store_reads_only_overlapping_months(spark, folder):
    table = os.path.join(folder, "payments")
    days = [dt.date(2025, m, 15) for m in range(1, 13)] + [dt.date(2026, m, 1) for m in range(1, 7)]
    rows = spark.createDataFrame(
        [(f"t{i}", "c", d, Decimal("1.00"), "SUCCESS", "Basic", dt.datetime(2025, 1, 1))
         for i, d in enumerate(days)],
        RAW_TRANSACTIONS,
    )
    assert store.write_monthly(rows, table, "transaction_date", "load-1")
    assert not store.write_monthly(rows, table, "transaction_date", "load-1")
    quarter = store.scan_date_range(
        spark, table, RAW_TRANSACTIONS, "transaction_date", dt.date(2026, 1, 1), dt.date(2026, 3, 31)
    )
    assert quarter.count() == 3
    months = {
        os.path.basename(os.path.dirname(p))
        for p in quarter.select(F.input_file_name()).distinct().collect()
        for p in p
    }
    assert months == {"month=2026-01-01", "month=2026-02-01", "month=2026-03-01"}
    plan = quarter._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "month" in plan


def test_month_calendar(spark):
    cal = month_calendar(spark, dt.date(2024, 1, 1), dt.date(2027, 12, 1)).orderBy("month_start").collect()
    assert len(cal) == 48
    assert (cal[0]["label"], cal[-1]["label"]) == ("2024_01", "2027_12")
    assert cal[-1]["month_end"] == dt.date(2028, 1, 1)


def test_tables_of_a_run_are_published_together(spark, tmp_path):
    rows = spark.createDataFrame([(1,)], "n int")
    snapshot, log = f"{tmp_path}/totals", f"{tmp_path}/actions"
    store.replace_snapshot(rows, snapshot, "run0")
    store.append_once(rows, log, "batch0")
    staged = [store.stage_snapshot(rows.union(rows), snapshot, "run1"), store.stage_batch(rows, log, "batch1")]

    def seen():
        return store.read_snapshot(spark, snapshot).count(), store.read_appended(spark, log, rows.schema).count()

    assert seen() == (1, 1) and not store.is_committed(spark, f"{log}/_batches", "batch1")
    store.publish(spark, str(tmp_path), staged)
    assert seen() == (2, 2) and not store.append_once(rows, log, "batch1")
    assert store.current_version(spark, snapshot, until_run="run0").startswith("run0-")
