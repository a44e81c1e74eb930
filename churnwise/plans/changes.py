"""Jobs over the customer change feed: apply, audit and the whole capture job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions import norm_id, timestamp_ntz

from churnwise.config import DEFAULT_RUN_TS
from churnwise.operators import carry
from churnwise.operators import changes as ch
from churnwise.operators import conform as cf
from churnwise.operators.keys import apply_defaults, dimension_defaults
from churnwise.plans.nightly import conform_feeds
from churnwise.session import delivery_id, materialize, warehouse_for
from churnwise.sources import audit_log, store
from churnwise.sources.feeds import load_feeds

# Audit ids: a change-feed row uses its seq; the INSERT row written when a
# landed customer enters the dimension uses this base plus its customer_sk.
LANDING_AUDIT_BASE = 1 << 40
# Actor named in the audit rows of landed customers.
LOADER = "churnwise_loader"


def landing_audit_rows(dimension: DataFrame, actor: str, run_ts: dt.datetime) -> DataFrame:
    """One INSERT audit row per customer landed into the dimension."""
    return dimension.select(
        (F.lit(LANDING_AUDIT_BASE) + F.col("customer_sk")).alias("audit_id"),
        F.lit(None).cast("bigint").alias("seq"),
        F.lit("dim_customers").alias("table_name"),
        F.lit("INSERT").alias("operation_type"),
        F.lit(actor).alias("changed_by"),
        timestamp_ntz(run_ts).alias("changed_at"),
        F.col("customer_id").alias("record_reference"),
    )


def log_landed_customers(dimension: DataFrame, warehouse: str, load_id: str) -> None:
    """Log the landing of customers that no earlier delivery has landed; their
    audit ids go on after the last one given."""
    batch = f"landing-{load_id}"
    rows = landing_audit_rows(dimension, LOADER, DEFAULT_RUN_TS)
    logged = audit_log.landings(dimension.sparkSession, warehouse, exclude_batch=batch)
    last = logged.agg(F.coalesce(F.max("audit_id") - LANDING_AUDIT_BASE, F.lit(0)).cast("bigint")).first()[0]
    new = rows.join(logged.select("record_reference"), "record_reference", "left_anti")
    audit_log.append_landings(new.withColumn("audit_id", F.col("audit_id") + last), warehouse, batch)


def _outcomes(spark: SparkSession, feeds_dir: str) -> tuple[DataFrame, DataFrame]:
    feeds = load_feeds(spark, feeds_dir)
    dimension = cf.accepted_rows(cf.conform_customers(feeds.customers))
    return dimension, ch.change_outcomes(dimension, feeds.changes)


def apply_customer_changes(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The customer dimension after applying the change feed in seq order."""
    dimension, outcomes = _outcomes(spark, feeds_dir)
    return ch.apply_customer_changes(dimension, outcomes)


def customer_dimension_history(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every version of each customer record with its period of validity."""
    dimension, outcomes = _outcomes(spark, feeds_dir)
    return ch.dimension_history(dimension, outcomes)


def audit_changes(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """One audit row per change that touched a customer row."""
    _, outcomes = _outcomes(spark, feeds_dir)
    return ch.audit_changes(outcomes)


def customer_change_capture(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Validate and apply the change feed, publish the new dimension
    snapshot, quarantine rejected changes and append the audit rows once.
    Returns each distinct change with its outcome."""
    warehouse = warehouse_for(spark, feeds_dir)
    batch = f"changes-{delivery_id(spark, feeds_dir)}"
    dimension, outcomes = _outcomes(spark, feeds_dir)
    outcomes = store.replace_snapshot(outcomes, f"{warehouse}/staging/change_outcomes", batch)
    store.replace_snapshot(
        ch.apply_customer_changes(dimension, outcomes), f"{warehouse}/dim_customers_current", batch
    )
    audit_log.append_changes(ch.audit_changes(outcomes), outcomes, warehouse, batch)
    store.append_once(
        outcomes.where(F.col("outcome") != ch.APPLIED).drop("_old", "_new"),
        f"{warehouse}/quarantine/customer_changes",
        batch,
    )
    return ch.change_capture_report(outcomes)


def carry_changes_to_facts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Store payments, sessions and tickets under the keys that their customers
    have after the change feed, without those of deleted customers. Returns each
    landed customer with its final key and the facts it had at the start.

    The feeds as delivered are the starting point every time, so running it again
    stores the same rows.
    """
    warehouse, run_id = warehouse_for(spark, feeds_dir), f"carried-{delivery_id(spark, feeds_dir)}"
    feeds = load_feeds(spark, feeds_dir)
    c = conform_feeds(feeds)
    dimension = materialize(c.dimension.select(norm_id("customer_id").alias("customer_id")).distinct())
    moved = materialize(carry.final_keys(dimension, ch.change_outcomes(dimension, feeds.changes)))
    report = dimension.join(moved.withColumn("_moved", F.lit(True)), "customer_id", "left").select(
        "customer_id", F.when(F.col("_moved"), F.col("final_customer_id")).otherwise(F.col("customer_id")).alias("final_customer_id"))
    for name, rows in {"transactions": c.payments, "sessions": c.sessions, "tickets": c.support}.items():
        rows = materialize(rows)
        store.replace_snapshot(carry.carry_to_facts(rows, moved), f"{warehouse}/carried/{name}", run_id)
        counts = rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias(name))
        report = report.join(counts, "customer_id", "left").withColumn(name, F.coalesce(name, F.lit(0)).cast("bigint"))
    return report


def apply_column_defaults(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Distinct INSERT changes entering the dimension, with the table
    defaults for the columns they omit (status and load time)."""
    changes = load_feeds(spark, feeds_dir).changes
    inserts = changes.where(F.col("op") == "INSERT").dropDuplicates(["seq"]).select(
        "seq", "customer_id", "age"
    )
    filled = apply_defaults(inserts, dimension_defaults(DEFAULT_RUN_TS))
    return filled.select("seq", "customer_id", "age", "customer_status", "created_at")
