"""Jobs that land, check, conform and store the raw feeds."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.config import DEFAULT_AS_OF, DEFAULT_RUN_TS, STORE_FIRST_MONTH, STORE_LAST_MONTH
from churnwise.operators import conform as cf
from churnwise.operators import keys as ky
from churnwise.operators import quality as qa
from churnwise.operators.calendar import month_calendar
from churnwise.plans.changes import log_landed_customers
from churnwise.operators.interventions import support_escalations
from churnwise.plans.nightly import conform_feeds, land_feed, quarantine, summary_from
from churnwise.session import delivery_id, warehouse_for
from churnwise.sources import store
from churnwise.sources.feeds import load_feeds, read_feed
from churnwise.sources.schemas import FEED_KEYS, RAW_FEEDS, RAW_TRANSACTIONS



def feed_profile(name: str, df: DataFrame) -> DataFrame:
    """``feed, rows_read, distinct_rows, null_keys, repeated_keys`` of one
    landed feed, from one grouped pass over its distinct rows."""
    key = FEED_KEYS[name]
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = versions.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("_versions")
    )
    totals = versions.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows_read"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_copies"))), F.lit(0)).alias("null_keys"),
    )
    repeated = per_key.agg(F.count_if(F.col("_versions") >= 2).alias("repeated_keys"))
    return totals.crossJoin(repeated).select(
        F.lit(name).alias("feed"),
        F.col("rows_read").cast("bigint"),
        F.col("distinct_rows").cast("bigint"),
        F.col("null_keys").cast("bigint"),
        F.col("repeated_keys").cast("bigint"),
    )


def land_raw_feeds(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Read the four raw feeds with their declared schemas, land each as a
    staging snapshot (a rerun replaces it) and profile what was landed."""
    warehouse = warehouse_for(spark, feeds_dir)
    load_id = delivery_id(spark, feeds_dir)
    profiles = []
    for name in RAW_FEEDS:
        landed = store.replace_snapshot(
            read_feed(spark, feeds_dir, name), f"{warehouse}/staging/{name}", load_id
        )
        profiles.append(feed_profile(name, landed))
    return reduce(DataFrame.unionByName, profiles)


def conform_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Conform landed customers: publish the accepted dimension, quarantine
    rule breakers with reasons and append one INSERT audit row per accepted
    customer that the log does not have yet."""
    warehouse = warehouse_for(spark, feeds_dir)
    load_id = delivery_id(spark, feeds_dir)
    annotated = store.replace_snapshot(
        cf.with_customer_keys(cf.conform_customers(load_feeds(spark, feeds_dir).customers)),
        f"{warehouse}/conformed/customers",
        load_id,
    )
    dimension = cf.accepted_rows(annotated)
    store.replace_snapshot(dimension, f"{warehouse}/dim_customers", load_id)
    quarantine(annotated, warehouse, "customers", load_id)
    log_landed_customers(dimension, warehouse, load_id)
    return annotated


def _conform_fact(spark: SparkSession, feeds_dir: str, name: str) -> DataFrame:
    warehouse = warehouse_for(spark, feeds_dir)
    load_id = delivery_id(spark, feeds_dir)
    return land_feed(name, conform_feeds(load_feeds(spark, feeds_dir)), warehouse, load_id)


def conform_transactions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Conform payments: store accepted ones by month, quarantine the rest."""
    return _conform_fact(spark, feeds_dir, "transactions")


def conform_activity(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Conform sessions: append accepted ones to the fact, quarantine the rest."""
    return _conform_fact(spark, feeds_dir, "activity")


def conform_tickets(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Conform tickets: append accepted ones to the fact, quarantine the rest."""
    return _conform_fact(spark, feeds_dir, "tickets")


def check_constraints(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Declared-rule violations of the four landed feeds."""
    return qa.check_constraints({name: read_feed(spark, feeds_dir, name) for name in RAW_FEEDS})


def check_unique_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Key conflicts of each fact feed taken as a batch against an empty store."""
    parts = []
    for name in ("raw_transactions", "raw_customer_activity", "raw_support_tickets"):
        conflicts = ky.check_unique_keys(read_feed(spark, feeds_dir, name), FEED_KEYS[name])
        parts.append(
            conflicts.select(F.lit(name).alias("table_name"), "key_value", "distinct_versions", "copies")
        )
    return reduce(DataFrame.unionByName, parts)


def assign_surrogate_keys(spark: SparkSession, feeds_dir: str, start: int = 1000) -> DataFrame:
    """Surrogate ids for accepted sessions, continuing after ``start``."""
    sessions = conform_feeds(load_feeds(spark, feeds_dir)).sessions.select("activity_id")
    return ky.assign_surrogate_keys(sessions, ["activity_id"], "activity_sk", start=start)


def _stored_payments(spark: SparkSession, feeds_dir: str) -> str:
    """Write the accepted payments into the monthly store (idempotent) and
    return its path."""
    path = f"{warehouse_for(spark, feeds_dir)}/fact_transactions"
    payments = conform_feeds(load_feeds(spark, feeds_dir)).payments
    store.write_monthly(payments.drop("month"), path, "transaction_date", delivery_id(spark, feeds_dir))
    return path


def write_monthly_transactions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Store accepted payments by month and report each calendar month's
    rows and amount, plus a NULL-month row for payments rejected only for a
    date outside the calendar."""
    path = _stored_payments(spark, feeds_dir)
    stored = store.scan_date_range(
        spark, path, RAW_TRANSACTIONS, "transaction_date",
        STORE_FIRST_MONTH, dt.date(STORE_LAST_MONTH.year, 12, 31),
    )
    per_month = stored.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount_total")
    )
    calendar = month_calendar(spark, STORE_FIRST_MONTH, STORE_LAST_MONTH).select(
        F.col("month_start").alias("month")
    )
    months = calendar.join(per_month, "month", "left").select(
        "month",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("amount_total", F.lit(0)).cast("decimal(38,2)").alias("amount_total"),
    )
    annotated = conform_feeds(load_feeds(spark, feeds_dir)).transactions
    outside = annotated.where(F.col("reasons") == F.array(F.lit("date_outside_calendar"))).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("amount_total"),
    ).select(F.lit(None).cast("date").alias("month"), "rows", "amount_total")
    return months.unionByName(outside)


def scan_date_range(
    spark: SparkSession, feeds_dir: str,
    lo: dt.date = dt.date(2026, 1, 1), hi: dt.date = dt.date(2026, 3, 31),
) -> DataFrame:
    """Stored payments dated ``lo``..``hi`` (inclusive), reading only the
    month partitions the range overlaps."""
    path = _stored_payments(spark, feeds_dir)
    return store.scan_date_range(spark, path, RAW_TRANSACTIONS, "transaction_date", lo, hi).select(
        "transaction_id", "customer_id", "transaction_date", "amount", "payment_status",
        "subscription_type",
    )


def monthly_payment_health(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per month with payments: attempts, failures, failure rate, amount
    total and distinct paying customers."""
    payments = conform_feeds(load_feeds(spark, feeds_dir)).payments
    return payments.groupBy("month").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("payment_status") == "FAILED").alias("failed"),
        (F.count_if(F.col("payment_status") == "FAILED") / F.count(F.lit(1))).cast("double").alias(
            "failure_rate"
        ),
        F.sum("amount").cast("decimal(38,2)").alias("amount_total"),
        F.countDistinct("customer_id").alias("paying_customers"),
    )


def replace_snapshot(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Publish the customer risk summary twice under one run id and return
    the current snapshot: the rerun replaces the table, it never grows."""
    table = f"{warehouse_for(spark, feeds_dir)}/snapshots/mv_customer_risk_summary"
    run_id = f"{DEFAULT_AS_OF:%Y%m%d}-{delivery_id(spark, feeds_dir)}"
    summary = summary_from(conform_feeds(load_feeds(spark, feeds_dir)), DEFAULT_AS_OF)
    for _ in range(2):
        store.replace_snapshot(summary, table, run_id)
    return store.read_snapshot(spark, table)


def append_rows_once(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Append the support escalations of the ticket feed to an action queue
    twice under one batch id (a retried batch) and return the queue: it
    holds every escalation once."""
    table = f"{warehouse_for(spark, feeds_dir)}/appends/escalations"
    batch = f"escalations-{delivery_id(spark, feeds_dir)}"
    rows = support_escalations(conform_feeds(load_feeds(spark, feeds_dir)).support)
    for _ in range(2):
        store.append_once(rows, table, batch)
    return store.read_appended(spark, table, rows.schema, batch_prefix=batch)
