"""The nightly retention run and the reports built on its feature table.

``nightly_features`` is the lazy plan (conform, roll up, score, band): one
Spark job per consumer, nothing written. ``run_nightly`` is the production
job: it lands conformed rows and quarantine, publishes validated snapshots
of the summary, the features and the revenue at risk, and appends new
actions to the queue exactly once. A rerun with the same inputs and
parameters publishes the same snapshots again and finds its landing and
queue batches already recorded, so it adds nothing.

Functions taking ``(spark, feeds_dir)`` are the runnable jobs: they read the
feeds from a folder and return the result as a DataFrame.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from churnwise.config import DEFAULT_AS_OF, DEFAULT_CONFIG, DEFAULT_RUN_TS, RetentionConfig
from churnwise.functions import norm_id
from churnwise.operators import conform as cf
from churnwise.operators import interventions as iv
from churnwise.operators import reports as rp
from churnwise.operators import rollups, scoring
from churnwise.operators.quality import assert_in_range
from churnwise.session import delivery_id, materialize, warehouse_for
from churnwise.sources import facts, queue, store
from churnwise.sources.feeds import Feeds, load_feeds
from churnwise.sources.schemas import INTERVENTIONS


class Conformed:
    """The four feeds after conformance, as lazy plans built on first use.

    ``customers``, ``transactions``, ``activity`` and ``tickets`` hold every
    distinct landed row annotated with ``accepted`` and ``reasons`` (for
    quarantine and reports); ``dimension``, ``payments``, ``sessions`` and
    ``support`` hold only the accepted rows, planned without annotating the
    rejected ones (one shuffle per feed fewer). ``any_payments`` also holds
    payments of unknown customers, for sums that are matched with them later.
    ``activity_versions`` and ``ticket_versions`` are ``activity`` and ``tickets``
    with the hash of each row as delivered, for the fact tables.
    """

    def __init__(self, build: dict) -> None:
        self._build, self._built = build, {}

    def _get(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._build[name]()
        return self._built[name]

    customers = property(lambda self: self._get("customers"))
    transactions = property(lambda self: self._get("transactions"))
    activity = property(lambda self: self._get("activity"))
    tickets = property(lambda self: self._get("tickets"))
    dimension = property(lambda self: self._get("dimension"))
    payments = property(lambda self: self._get("payments"))
    any_payments = property(lambda self: self._get("any_payments"))
    sessions = property(lambda self: self._get("sessions"))
    support = property(lambda self: self._get("support"))
    activity_versions = property(lambda self: self._get("activity_versions"))
    ticket_versions = property(lambda self: self._get("ticket_versions"))


def conform_feeds(feeds: Feeds) -> Conformed:
    """Lazy conformance of the four feeds (nothing runs until a view is used)."""
    c: Conformed = Conformed({})
    c._build.update(
        customers=lambda: cf.conform_customers(feeds.customers),
        transactions=lambda: cf.conform_transactions(feeds.transactions, c.dimension),
        activity=lambda: cf.conform_activity(feeds.activity),
        tickets=lambda: cf.conform_tickets(feeds.tickets),
        dimension=lambda: cf.accepted_rows(c.customers),
        payments=lambda: cf.accepted_transactions(feeds.transactions, c.dimension),
        any_payments=lambda: cf.accepted_transactions(feeds.transactions, None),
        sessions=lambda: cf.accepted_activity(feeds.activity),
        support=lambda: cf.accepted_tickets(feeds.tickets),
        activity_versions=lambda: cf.conform_activity(feeds.activity, with_version=True),
        ticket_versions=lambda: cf.conform_tickets(feeds.tickets, with_version=True),
    )
    return c


def summary_from(conformed: Conformed, as_of: dt.date) -> DataFrame:
    """The risk summary of conformed feeds on ``as_of``."""
    return rollups.customer_risk_summary(
        conformed.dimension, conformed.sessions, conformed.support, conformed.any_payments, as_of
    )


def nightly_features(
    feeds: Feeds,
    as_of: dt.date = DEFAULT_AS_OF,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    config: RetentionConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The feature table of a nightly run, as a lazy plan (without the
    ``feature_id`` that only the published snapshot carries)."""
    return scoring.feature_table(summary_from(conform_feeds(feeds), as_of), run_ts, config)


@dataclass(frozen=True)
class NightlyOutputs:
    summary: DataFrame
    features: DataFrame
    revenue: DataFrame
    new_actions: DataFrame


def land_conformed(conformed: Conformed, warehouse: str, load_id: str) -> Conformed:
    """Land one delivery; returns its accepted rows, read back.

    Each annotated feed is written once, and all else starts from that copy:
    rejected rows go to quarantine with their reasons, customers to the
    dimension snapshot, payments to the monthly store, and sessions and
    tickets to their fact tables. Landing the same delivery again adds nothing.
    Tickets are read back from the support fact, which live jobs fill too.
    """
    accepted = {}
    for name in ("customers", "transactions", "activity", "tickets"):
        annotated = land_feed(name, conformed, warehouse, load_id)
        accepted[name] = cf.accepted_rows(annotated)
    support = facts.read_facts(annotated.sparkSession, fact_table(warehouse, "tickets"), accepted["tickets"].schema, "ticket_id")
    return Conformed(
        {
            "customers": lambda: conformed.customers,
            "transactions": lambda: conformed.transactions,
            "activity": lambda: conformed.activity,
            "tickets": lambda: conformed.tickets,
            "dimension": lambda: accepted["customers"],
            "payments": lambda: accepted["transactions"],
            "any_payments": lambda: accepted["transactions"],
            "sessions": lambda: accepted["activity"],
            "support": lambda: support,
        }
    )


def land_feed(name: str, conformed: Conformed, warehouse: str, load_id: str) -> DataFrame:
    """Land one feed of a delivery; returns its annotated rows, read back."""
    if name in ("activity", "tickets"):
        versions, key = (conformed.activity_versions, "activity_id") if name == "activity" else (conformed.ticket_versions, "ticket_id")
        annotated = facts.store_conformed(versions, fact_table(warehouse, name), key, load_id).drop(cf.VERSION)
    else:
        annotated = cf.with_customer_keys(conformed.customers) if name == "customers" else conformed.transactions
        annotated = store.replace_snapshot(annotated, f"{warehouse}/conformed/{name}", load_id)
        store_accepted(name, annotated, warehouse, load_id)
    quarantine(annotated, warehouse, name, load_id)
    return annotated


def quarantine(annotated: DataFrame, warehouse: str, name: str, load_id: str) -> None:
    """Set rejected rows aside with their reasons, each once however often it is
    delivered."""
    key = annotated.columns[0]
    ignoring = ("accepted", "reasons")
    store.append_unseen(cf.rejected_rows(annotated), f"{warehouse}/quarantine/{name}", key, load_id, ignoring)


def fact_table(warehouse: str, name: str) -> str:
    """Path of the fact that a feed's accepted rows are stored in."""
    table = {"transactions": "fact_transactions", "activity": "fact_customer_activity", "tickets": "fact_support_interactions"}[name]
    return f"{warehouse}/{table}"


def store_accepted(name: str, annotated: DataFrame, warehouse: str, load_id: str) -> None:
    """Put accepted customers or payments where the warehouse keeps them."""
    rows = cf.accepted_rows(annotated)
    if name == "customers":
        store.replace_snapshot(rows, f"{warehouse}/dim_customers", load_id)
    else:
        store.write_monthly(rows.drop("month"), fact_table(warehouse, name), "transaction_date", load_id)


def queue_table(warehouse: str) -> str:
    """Path of the warehouse's action queue."""
    return queue.path(warehouse)


def run_nightly(
    spark: SparkSession,
    feeds: Feeds,
    warehouse: str,
    load_id: str,
    as_of: dt.date = DEFAULT_AS_OF,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    config: RetentionConfig = DEFAULT_CONFIG,
) -> NightlyOutputs:
    """The whole nightly job; see the module docstring.

    The queue that suppresses repeats is the delivered queue plus every
    batch appended to the warehouse queue except this run's own, so a rerun
    computes the same new actions and its append replaces itself.
    """
    run_id = f"{as_of:%Y%m%d}-{load_id}"
    landed = land_conformed(conform_feeds(feeds), warehouse, load_id)
    return publish_run(spark, summary_from(landed, as_of), feeds.queue, warehouse, run_id, run_ts, config)


def publish_run(
    spark: SparkSession,
    summary: DataFrame,
    delivered_queue: DataFrame | None,
    warehouse: str,
    run_id: str,
    run_ts: dt.datetime,
    config: RetentionConfig,
) -> NightlyOutputs:
    """Publish the summary, features, revenue at risk and new actions of one run
    together, or none of them when a check fails. ``delivered_queue`` is the
    delivered queue, if any; standing actions in the warehouse, those of live
    jobs included, suppress repeats too."""
    staged_summary = store.stage_snapshot(summary, f"{warehouse}/mv_customer_risk_summary", run_id)
    summary = staged_summary.rows
    staged_features = store.stage_snapshot(
        scoring.with_feature_ids(scoring.feature_table(summary, run_ts, config)),
        f"{warehouse}/customer_churn_features",
        run_id,
        validate=lambda df: assert_in_range(df, "churn_risk_score", 0, 100),
    )
    features = staged_features.rows
    revenue = store.stage_snapshot(
        scoring.revenue_at_risk(features),
        f"{warehouse}/revenue_at_risk",
        run_id,
        validate=lambda df: assert_in_range(df, "predicted_churn_probability", 0, 1),
    )
    batch = f"nightly-{run_id}"
    earlier = queue.read(spark, warehouse, exclude_batch=batch).select(*INTERVENTIONS.names)
    standing = earlier if delivered_queue is None else delivered_queue.unionByName(earlier)
    start_id = queue.last_nightly_id(standing)
    actions = iv.new_interventions(features, standing, run_ts, start_id=start_id, rules=config.rules)
    # Materialize before appending: evaluated after the append, the
    # anti-join would see the new rows and come out empty.
    actions = materialize(actions)
    staged = [staged_summary, staged_features, revenue]
    if not store.is_committed(spark, f"{queue_table(warehouse)}/_batches", batch):
        staged.append(queue.stage(actions, warehouse, batch))
    store.publish(spark, warehouse, staged)
    return NightlyOutputs(summary, features, revenue.rows, actions)


# --- runnable jobs over a feeds folder -------------------------------------


def nightly_retention_run(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Run the nightly job on the feeds in ``feeds_dir``; returns the
    published feature table."""
    feeds = load_feeds(spark, feeds_dir)
    out = run_nightly(spark, feeds, warehouse_for(spark, feeds_dir), delivery_id(spark, feeds_dir))
    return out.features


def _features(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return nightly_features(load_feeds(spark, feeds_dir))


def executive_dashboard(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Customers, mean score and revenue exposure per risk band."""
    return rp.executive_dashboard(_features(spark, feeds_dir))


def at_risk_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Medium- and high-risk customers, highest score first, numbered."""
    return rp.at_risk_customers(_features(spark, feeds_dir))


def intervention_queue(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The retention team's work list, critical first, numbered."""
    return rp.intervention_queue(load_feeds(spark, feeds_dir).queue)


def headline_kpis(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """KPIs over the features and the queue after the run's append."""
    feeds = load_feeds(spark, feeds_dir)
    features = nightly_features(feeds)
    actions = iv.new_interventions(features, feeds.queue, DEFAULT_RUN_TS)
    return rp.headline_kpis(features, feeds.queue.unionByName(actions))


def customer_risk_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """One risk-signal row per accepted customer."""
    return summary_from(conform_feeds(load_feeds(spark, feeds_dir)), DEFAULT_AS_OF)


def activity_rollup(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Latest session date and exact mean session length per customer."""
    return rollups.activity_rollup(conform_feeds(load_feeds(spark, feeds_dir)).sessions)


def support_rollup(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Accepted tickets per customer."""
    return rollups.support_rollup(conform_feeds(load_feeds(spark, feeds_dir)).support)


def payment_rollup(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Failed payments and exact mean amount per customer."""
    conformed = conform_feeds(load_feeds(spark, feeds_dir))
    customers = conformed.dimension.select(norm_id("customer_id").alias("customer_id"))
    return rollups.payment_rollup(conformed.any_payments).join(customers, "customer_id", "left_semi")


def churn_score(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The fixed-weight churn score of every customer."""
    summary = customer_risk_summary(spark, feeds_dir)
    return scoring.churn_score(summary).select("customer_id", "churn_risk_score")


def risk_band(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every customer's score and risk band."""
    return _features(spark, feeds_dir).select("customer_id", "churn_risk_score", "risk_level")


def revenue_at_risk(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Churn probability and monthly revenue loss per customer."""
    return scoring.revenue_at_risk(_features(spark, feeds_dir))


def choose_intervention(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The action and priority chosen for each medium- or high-risk customer."""
    return iv.choose_intervention(_features(spark, feeds_dir))


def new_interventions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Actions the nightly run queues: chosen ones not already pending or open."""
    feeds = load_feeds(spark, feeds_dir)
    return iv.new_interventions(nightly_features(feeds), feeds.queue, DEFAULT_RUN_TS)


def escalation_suppression_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per action type: chosen, queued and suppressed (by cause)."""
    feeds = load_feeds(spark, feeds_dir)
    return iv.escalation_suppression_report(nightly_features(feeds), feeds.queue)


def support_escalations(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """One critical escalation per accepted ticket of priority exactly HIGH."""
    return iv.support_escalations(conform_feeds(load_feeds(spark, feeds_dir)).support)


def weighted_revenue_at_risk(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Probability-weighted and unweighted monthly exposure per band."""
    features = _features(spark, feeds_dir)
    return rp.weighted_revenue_at_risk(features, scoring.revenue_at_risk(features))


def quarantine_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rejected landed rows per feed and reason."""
    c = conform_feeds(load_feeds(spark, feeds_dir))
    return rp.quarantine_report(
        {
            "raw_customers": c.customers,
            "raw_transactions": c.transactions,
            "raw_customer_activity": c.activity,
            "raw_support_tickets": c.tickets,
        }
    )


def export_report_csvs(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Publish the summary, at-risk list and queue as CSV in a new folder
    under the warehouse's ``exports``; returns the summary file's rows."""
    feeds = load_feeds(spark, feeds_dir)
    warehouse = warehouse_for(spark, feeds_dir)
    load_id = delivery_id(spark, feeds_dir)
    features = store.replace_snapshot(nightly_features(feeds), f"{warehouse}/exports/_features", load_id)
    out = f"{warehouse}/exports/{load_id}-{uuid.uuid4().hex[:12]}"
    summary = rp.dashboard_csv_rows(rp.executive_dashboard(features))
    store.export_csv(summary.orderBy("risk_level"), f"{out}/executive_summary")
    store.export_csv(rp.at_risk_customers(features).orderBy("position"), f"{out}/at_risk_customers")
    store.export_csv(rp.intervention_queue(feeds.queue).orderBy("position"), f"{out}/intervention_queue")
    return summary


__all__ = [
    "Conformed",
    "NightlyOutputs",
    "conform_feeds",
    "nightly_features",
    "run_nightly",
]
