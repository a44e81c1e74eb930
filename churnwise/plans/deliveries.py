"""Successive deliveries in one warehouse, and loads that refuse bad rows.

``run_delivery`` adds a delivery to what the warehouse holds and runs the
nightly job over all of it. Of an id delivered again, the row stored first
stays. ``load_table`` takes a whole load or none of it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.config import DEFAULT_AS_OF, DEFAULT_CONFIG, DEFAULT_RUN_TS, RetentionConfig
from churnwise.functions import norm_id
from churnwise.operators import conform as cf
from churnwise.operators import quality as qa
from churnwise.plans.nightly import publish_run, queue_table
from churnwise.operators import rollups
from churnwise.session import delivery_id, materialize, warehouse_for
from churnwise.sources import store
from churnwise.sources.feeds import Feeds, load_feeds, read_feed
from churnwise.sources.schemas import FEED_KEYS, INTERVENTIONS, LATER_FEEDS, RAW_FEEDS

STORED_BEFORE = "stored_before"
_NIGHTS = (
    "run_date date, customer_id string, features_as_of date, inactivity_days int, avg_monthly_spend decimal(12,2), "
    "failed_payments int, support_ticket_count int, avg_session_duration decimal(10,2), churn_risk_score decimal(5,2), "
    "risk_level string"
)


#: What is summed up per customer when a delivery is stored.
_SUMS = {"transactions": rollups.payment_sums, "activity": rollups.session_sums, "tickets": rollups.support_rollup}


def _store(annotated: DataFrame, warehouse: str, name: str, key: str, load_id: str) -> DataFrame:
    """Store a delivery's accepted rows with new ids and quarantine the rest; returns
    all customers stored so far or, of facts, the sums per customer of each delivery."""
    spark, table = annotated.sparkSession, f"{warehouse}/stored/{name}"
    marked, schema = annotated, annotated.schema
    if store.has_batches(spark, table, exclude_batch=load_id):
        annotated = store.replace_snapshot(annotated, f"{warehouse}/conformed/{name}", load_id)
        stored = cf.accepted_rows(store.read_appended(spark, table, schema, exclude_batch=load_id))
        # Only the delivery's own ids are looked up, so the history is never shuffled.
        delivered = annotated.where("accepted").select(key).distinct()
        known = materialize(stored.join(delivered, key, "left_semi").select(key).distinct().withColumn("_known", F.lit(True)))
        repeated = F.col("accepted") & F.col("_known").isNotNull()
        reasons = F.when(repeated, F.array(F.lit(STORED_BEFORE))).otherwise(F.col("reasons"))
        marked = annotated.join(known, key, "left").withColumns({"reasons": reasons, "accepted": F.col("accepted") & ~repeated})
        marked = marked.select(*annotated.columns)
    # Rejected rows are stored too, marked as such, so a delivery is written as soon as it is judged.
    store.append_once(marked, table, load_id)
    marked = store.read_batch(spark, table, schema, load_id)
    store.append_once(cf.rejected_rows(marked), f"{warehouse}/quarantine/{name}", load_id)
    if name not in _SUMS:
        return cf.accepted_rows(store.read_appended(spark, table, schema))
    sums = _SUMS[name](cf.accepted_rows(marked))
    store.append_once(sums, f"{warehouse}/sums/{name}", load_id)
    return store.read_appended(spark, f"{warehouse}/sums/{name}", sums.schema)


@dataclass(frozen=True)
class Stored:
    """What the deliveries of a warehouse have brought so far: the accepted customers,
    and sums per customer and delivery of the accepted facts."""

    customers: DataFrame
    payments: DataFrame
    sessions: DataFrame
    tickets: DataFrame


def store_sessions(activity: DataFrame, warehouse: str, run_id: str) -> DataFrame:
    """Store delivered sessions; returns the sums of all stored so far."""
    return _store(cf.conform_activity(activity), warehouse, "activity", "activity_id", run_id)


def store_delivery(feeds: Feeds, warehouse: str, run_id: str) -> Stored:
    """Store a delivery of all four feeds; returns everything stored so far."""
    customers = _store(cf.conform_customers(feeds.customers), warehouse, "customers", "customer_id", run_id)
    payments = cf.conform_transactions(feeds.transactions, customers)
    return Stored(
        customers,
        _store(payments, warehouse, "transactions", "transaction_id", run_id),
        store_sessions(feeds.activity, warehouse, run_id),
        _store(cf.conform_tickets(feeds.tickets), warehouse, "tickets", "ticket_id", run_id),
    )


def _run_id(as_of: dt.date) -> str:
    return f"{as_of:%Y%m%d}"


def _is_complete(spark: SparkSession, warehouse: str, as_of: dt.date) -> bool:
    return store.is_committed(spark, f"{queue_table(warehouse)}/_batches", f"nightly-{_run_id(as_of)}")


def run_stored(
    stored: Stored, queue: DataFrame | None, warehouse: str, as_of: dt.date, config: RetentionConfig = DEFAULT_CONFIG
) -> None:
    """The nightly job over everything stored. It publishes nothing and raises
    ``QualityCheckFailed`` when a mean session length outgrows its column or a
    score lies outside its range."""
    rollups.check_session_means(stored.sessions)
    summary = rollups.risk_signals(
        stored.customers, rollups.activity_from_sums(stored.sessions), rollups.support_from_sums(stored.tickets),
        rollups.payments_from_sums(stored.payments), as_of)
    run_ts = dt.datetime.combine(as_of, DEFAULT_RUN_TS.time())
    publish_run(summary.sparkSession, summary, queue, warehouse, _run_id(as_of), run_ts, config)


def run_delivery(
    spark: SparkSession,
    feeds: Feeds,
    warehouse: str,
    as_of: dt.date,
    config: RetentionConfig = DEFAULT_CONFIG,
) -> None:
    """Store the delivery of day ``as_of`` and run the nightly job over
    everything stored. A delivery whose run is complete changes nothing."""
    if not _is_complete(spark, warehouse, as_of):
        run_stored(store_delivery(feeds, warehouse, _run_id(as_of)), feeds.queue, warehouse, as_of, config)


def nightly_runs_by_session_delivery(
    spark: SparkSession, first: Feeds, daily: DataFrame, warehouse: str, first_day: dt.date
) -> DataFrame:
    """Run the nightly job on ``first_day`` and again after each day's delivery of
    sessions (``delivered_on``); returns the feature table as it stood after each
    run, with the day of the run that wrote it.

    A run that fails a check is logged in ``refused_runs`` and leaves the features
    of the last good run. Its sessions stay stored and count in later runs. Nights
    that are over, refused ones included, are not run again.
    """
    days = daily.select("delivered_on").distinct().where("delivered_on IS NOT NULL").collect()  # one value a delivery
    stored, refused = store_delivery(first, warehouse, _run_id(first_day)), f"{warehouse}/refused_runs"
    table, nights = f"{warehouse}/customer_churn_features", spark.createDataFrame([], _NIGHTS)
    for day in [first_day, *sorted(row[0] for row in days)]:
        run_id = _run_id(day)
        if day != first_day:
            delivered = daily.where(F.col("delivered_on") == F.lit(day)).drop("delivered_on")
            stored = replace(stored, sessions=store_sessions(delivered, warehouse, run_id))
        if not _is_complete(spark, warehouse, day) and not store.is_committed(spark, f"{refused}/_batches", run_id):
            try:
                run_stored(stored, first.queue, warehouse, day)
            except qa.QualityCheckFailed as failed:
                store.append_once(spark.createDataFrame([(day, str(failed))], "run_date date, reason string"), refused, run_id)
        version = store.current_version(spark, table, until_run=run_id)
        if version is not None:
            features = spark.read.parquet(f"{table}/version={version}").withColumns({
                "run_date": F.lit(day), "features_as_of": F.to_date(F.lit(version[:8]), "yyyyMMdd")})
            nights = nights.union(features.select(*[F.col(f.name).cast(f.dataType) for f in nights.schema]))
    return nights


def nightly_run_with_long_sessions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The features after each night of the days that follow the first delivery, on
    some of which sessions are too long for their column."""
    warehouse = f"{warehouse_for(spark, feeds_dir)}/daily_sessions/{delivery_id(spark, feeds_dir)}"
    daily = read_feed(spark, feeds_dir, "daily_customer_activity")
    return nightly_runs_by_session_delivery(spark, load_feeds(spark, feeds_dir), daily, warehouse, DEFAULT_AS_OF)


def multi_delivery_nightly_run(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Run the first delivery and every later one, in date order, on one
    warehouse and queue; returns the last features with the action that the
    runs queued for each customer."""
    warehouse = f"{warehouse_for(spark, feeds_dir)}/deliveries/{delivery_id(spark, feeds_dir)}"
    first = load_feeds(spark, feeds_dir)
    later = {attr: read_feed(spark, feeds_dir, name) for attr, name in LATER_FEEDS.items()}
    days = reduce(DataFrame.union, [df.select("delivered_on") for df in later.values()]).distinct()
    run_delivery(spark, first, warehouse, DEFAULT_AS_OF)
    # One value for each delivery.
    for day in sorted(r[0] for r in days.where("delivered_on IS NOT NULL").collect()):
        frames = {a: df.where(F.col("delivered_on") == F.lit(day)).drop("delivered_on") for a, df in later.items()}
        run_delivery(spark, Feeds(queue=first.queue, **frames), warehouse, day)
    features = store.read_snapshot(spark, f"{warehouse}/customer_churn_features")
    queued = store.read_appended(spark, queue_table(warehouse), INTERVENTIONS, batch_prefix="nightly-").select(
        norm_id("customer_id").alias("customer_id"),
        F.to_date("created_at").alias("queued_on"),
        F.col("intervention_type").alias("queued_type"),
    )
    return features.join(queued, "customer_id", "left").select(
        "customer_id", "inactivity_days", "avg_monthly_spend", "failed_payments", "support_ticket_count",
        "avg_session_duration", "churn_risk_score", "risk_level", "queued_on", "queued_type",
    )


def load_table(rows: DataFrame, name: str, table_path: str, load_id: str) -> tuple[int, int, int]:
    """Write a load to its declared table unless any row breaks a rule;
    returns the rows offered, breaking and written."""
    offered, breaking = qa.count_breaking_rows(rows, name)
    if breaking:
        return offered, breaking, 0
    store.append_once(rows, table_path, load_id)
    return offered, 0, offered


def strict_table_load(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Offer each feed and the action queue to its empty table, as one load
    that is refused whole when any row breaks a rule."""
    load_id = delivery_id(spark, feeds_dir)
    tables = f"{warehouse_for(spark, feeds_dir)}/strict/{load_id}"
    report = [
        (name, *load_table(read_feed(spark, feeds_dir, name), name, f"{tables}/{name}", load_id))
        for name in (*RAW_FEEDS, "retention_interventions")
    ]
    counts = [T.StructField(c, T.LongType()) for c in ("rows_offered", "rows_breaking", "rows_written")]
    return spark.createDataFrame(report, T.StructType([T.StructField("table_name", T.StringType()), *counts]))
