"""Analysis jobs: history, segments, backlog, experiments, sketches and the
learned churn model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from churnwise.config import DEFAULT_AS_OF, STORE_FIRST_MONTH
from churnwise.operators import analytics as an
from churnwise.operators import lifecycle as lc
from churnwise.operators import model as ml
from churnwise.operators import periods, timeline
from churnwise.operators.history import month_starts, point_in_time_summary
from churnwise.plans.nightly import conform_feeds, nightly_features, summary_from
from churnwise.session import delivery_id, materialize, warehouse_for
from churnwise.sources import store
from churnwise.sources.feeds import load_feeds

# The backfill scores the first day of every month of the feeds' span.
BACKFILL_FIRST = dt.date(2024, 2, 1)
BACKFILL_LAST = DEFAULT_AS_OF
# Quarter-end snapshots compared by the band migration.
MIGRATION_FROM = dt.date(2026, 7, 1)
MIGRATION_TO = dt.date(2026, 10, 1)
# The day after the churn labels' snapshot.
LABEL_AS_OF = dt.date(2026, 7, 1)
# The last month that the feeds cover in full.
LAST_FULL_MONTH = dt.date(2026, 9, 1)
# The last day of actions whose following month the feeds cover in full.
LAST_ACTION_DAY = dt.date(2026, 8, 31)


def banded_history(spark: SparkSession, feeds_dir: str, dates: list[dt.date]) -> DataFrame:
    """Scored and banded point-in-time summaries of every customer."""
    c = conform_feeds(load_feeds(spark, feeds_dir))
    summary = point_in_time_summary(c.dimension, c.sessions, c.support, c.payments, dates)
    return an.banded(summary)


def backfill_risk_trend(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The executive dashboard as of the first day of each month."""
    dates = month_starts(BACKFILL_FIRST, BACKFILL_LAST)
    return an.risk_trend(banded_history(spark, feeds_dir, dates))


def band_migration(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Customers moving between bands from one quarter-end to the next."""
    history = banded_history(spark, feeds_dir, [MIGRATION_FROM, MIGRATION_TO])
    return an.band_migration(history, MIGRATION_FROM, MIGRATION_TO)


def score_backtest_by_band(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Observed churn rate per band, scored the day after the label snapshot."""
    labels = load_feeds(spark, feeds_dir).labels
    return an.score_backtest(banded_history(spark, feeds_dir, [LABEL_AS_OF]), labels)


def risk_by_segment(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Bands and monthly exposure by acquisition channel and country."""
    feeds = load_feeds(spark, feeds_dir)
    return an.risk_by_segment(nightly_features(feeds), conform_feeds(feeds).dimension)


def queue_backlog_aging(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Size and age of the action backlog by status and priority."""
    return an.queue_backlog_aging(load_feeds(spark, feeds_dir).queue, DEFAULT_AS_OF)


def ab_offer_outcomes(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Retention of offer variants against control, per action type."""
    feeds = load_feeds(spark, feeds_dir)
    return an.offer_outcomes(feeds.outcomes, feeds.queue)


def hot_account_activity_share(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Customers holding at least 1% of the sessions, such as machine accounts."""
    return an.hot_accounts(conform_feeds(load_feeds(spark, feeds_dir)).sessions, share=0.01)


def approx_active_customers_by_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Estimated distinct active customers and exact sessions per month."""
    return an.active_customers_by_month(conform_feeds(load_feeds(spark, feeds_dir)).sessions)


def approx_spend_quantiles_by_band(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of mean spend per band."""
    return an.spend_quantiles_by_band(nightly_features(load_feeds(spark, feeds_dir)))


def time_decayed_churn_score(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """A churn score whose failures and tickets fade with a 90-day half-life."""
    feeds = load_feeds(spark, feeds_dir)
    c = conform_feeds(feeds)
    return an.decayed_score(summary_from(c, DEFAULT_AS_OF), c.payments, c.support, DEFAULT_AS_OF)


def label_snapshot_training_set(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Signals on the label snapshot's next day, with the observed churn."""
    feeds = load_feeds(spark, feeds_dir)
    c = conform_feeds(feeds)
    summary = point_in_time_summary(c.dimension, c.sessions, c.support, c.payments, [LABEL_AS_OF])
    return ml.training_set(an.banded(summary), feeds.labels)


def churn_probability_model(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Fit the churn model on the label snapshot and score every customer of
    the nightly run with today's signals."""
    train = materialize(label_snapshot_training_set(spark, feeds_dir))
    model = ml.fit_churn_model(train)
    return ml.churn_probability(model, nightly_features(load_feeds(spark, feeds_dir)))


def churn_model_calibration(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Observed churn rate per tenth of the learned probability for labelled
    customers at the label snapshot: are the probabilities calibrated, not
    only well ranked?"""
    train = materialize(label_snapshot_training_set(spark, feeds_dir))
    model = ml.fit_churn_model(train)
    scored = ml.churn_probability(model, train).join(train.select("customer_id", "label"), "customer_id")
    return ml.calibration(scored)


def failed_payment_recovery(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every failed payment and the day its customer next paid."""
    c = conform_feeds(load_feeds(spark, feeds_dir))
    return lc.failed_payment_recovery(c.any_payments, c.dimension)


def monthly_revenue_movements(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each month's revenue change by new, returning, growing, shrinking and
    lost customers."""
    c = conform_feeds(load_feeds(spark, feeds_dir))
    return lc.monthly_revenue_movements(c.any_payments, c.dimension, STORE_FIRST_MONTH, LAST_FULL_MONTH)


def signup_cohort_retention(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Share of each month's new customers who use the product in later months."""
    c = conform_feeds(load_feeds(spark, feeds_dir))
    return lc.signup_cohort_retention(c.dimension, c.sessions, STORE_FIRST_MONTH, LAST_FULL_MONTH)


def revenue_cohorts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """What each month's new customers pay in every later month, and how many of
    them stay."""
    c = conform_feeds(load_feeds(spark, feeds_dir))
    return lc.revenue_cohorts(c.dimension, c.sessions, c.any_payments, STORE_FIRST_MONTH, LAST_FULL_MONTH)


def action_response(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Use and payments in the 30 days before and after each retention action."""
    feeds = load_feeds(spark, feeds_dir)
    c = conform_feeds(feeds)
    return lc.action_response(feeds.queue, c.dimension, c.sessions, c.any_payments, LAST_ACTION_DAY)


def kpis_for_any_period(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Active customers and typical payments of every run of full months, from one
    stored summary per month."""
    c = conform_feeds(load_feeds(spark, feeds_dir))
    table = f"{warehouse_for(spark, feeds_dir)}/monthly_summaries"
    stored = store.replace_snapshot(periods.monthly_summaries(c.sessions, c.payments), table, delivery_id(spark, feeds_dir))
    return periods.period_kpis(spark, stored, STORE_FIRST_MONTH, LAST_FULL_MONTH)


def customer_timeline(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Store every customer's dated history in order of customer and date."""
    feeds = load_feeds(spark, feeds_dir)
    c = conform_feeds(feeds)
    events = timeline.customer_timeline(c.dimension, c.payments, c.sessions, c.support, feeds.queue)
    return timeline.store_timeline(events, f"{warehouse_for(spark, feeds_dir)}/customer_timeline", delivery_id(spark, feeds_dir))
