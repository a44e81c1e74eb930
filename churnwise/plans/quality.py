"""The data-quality checks of a nightly run, as runnable jobs.

``quality_report`` builds the feature table once (checkpointed, as five
checks read it) and reports all ten checks; each ``dq_*`` job runs one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import changes as ch
from churnwise.operators import quality as qa
from churnwise.operators import scoring
from churnwise.plans.nightly import conform_feeds, nightly_features
from churnwise.sources.feeds import Feeds, load_feeds
from churnwise.session import materialize

# The months the payment feeds span, each of which must hold a payment.
EXPECTED_FIRST_MONTH = dt.date(2024, 1, 1)
EXPECTED_LAST_MONTH = dt.date(2026, 9, 1)


def audit_coverage_inputs(feeds: Feeds) -> tuple[DataFrame, DataFrame]:
    """What the audit-coverage check counts: one row per landing INSERT and
    per applied change, and the dimension after the changes. Only row counts
    matter, so no audit ids are assigned."""
    dimension = conform_feeds(feeds).dimension
    outcomes = ch.change_outcomes(dimension, feeds.changes)
    audit = dimension.select(F.lit(1).alias("row")).unionByName(
        ch.audit_changes(outcomes).select(F.lit(1).alias("row"))
    )
    return audit, ch.apply_customer_changes(dimension, outcomes)


def all_checks(feeds: Feeds, features: DataFrame) -> list[DataFrame]:
    """The ten checks in report order, sharing one feature table."""
    conformed = conform_feeds(feeds)
    audit, dimension = audit_coverage_inputs(feeds)
    return [
        qa.dq_feature_coverage(conformed.dimension, features),
        qa.dq_score_range(features),
        qa.dq_probability_range(scoring.revenue_at_risk(features)),
        qa.dq_risk_level_domain(features),
        qa.dq_priority_domain(feeds.queue),
        qa.dq_unique_customer(features),
        qa.dq_orphan_transactions(feeds.transactions, feeds.customers),
        qa.dq_negative_amounts(feeds.transactions),
        qa.dq_audit_coverage(audit, dimension),
        qa.dq_month_coverage(conformed.payments, EXPECTED_FIRST_MONTH, EXPECTED_LAST_MONTH),
    ]


def quality_report(spark: SparkSession, feeds_dir: str, strict: bool = False) -> DataFrame:
    """All ten checks after a nightly run; strict mode raises on a failure."""
    feeds = load_feeds(spark, feeds_dir)
    features = materialize(nightly_features(feeds))
    return qa.quality_report(all_checks(feeds, features), strict=strict)


def dq_feature_coverage(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every accepted customer has a feature row."""
    feeds = load_feeds(spark, feeds_dir)
    return qa.dq_feature_coverage(conform_feeds(feeds).dimension, nightly_features(feeds))


def dq_score_range(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Scores lie in [0, 100] and at least one exists."""
    return qa.dq_score_range(nightly_features(load_feeds(spark, feeds_dir)))


def dq_probability_range(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Probabilities lie in [0, 1] and at least one exists."""
    features = nightly_features(load_feeds(spark, feeds_dir))
    return qa.dq_probability_range(scoring.revenue_at_risk(features))


def dq_risk_level_domain(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Bands are one of the three labels."""
    return qa.dq_risk_level_domain(nightly_features(load_feeds(spark, feeds_dir)))


def dq_priority_domain(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Queued priorities are CRITICAL, HIGH or NORMAL."""
    return qa.dq_priority_domain(load_feeds(spark, feeds_dir).queue)


def dq_unique_customer(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """No customer has two feature rows."""
    return qa.dq_unique_customer(nightly_features(load_feeds(spark, feeds_dir)))


def dq_orphan_transactions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Incoming payments of unknown customers."""
    feeds = load_feeds(spark, feeds_dir)
    return qa.dq_orphan_transactions(feeds.transactions, feeds.customers)


def dq_negative_amounts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Incoming payments with negative amounts."""
    return qa.dq_negative_amounts(load_feeds(spark, feeds_dir).transactions)


def dq_audit_coverage(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The audit log holds at least as many rows as the dimension."""
    audit, dimension = audit_coverage_inputs(load_feeds(spark, feeds_dir))
    return qa.dq_audit_coverage(audit, dimension)


def dq_month_coverage(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every month of the feeds' span holds an accepted payment."""
    payments = conform_feeds(load_feeds(spark, feeds_dir)).payments
    return qa.dq_month_coverage(payments, EXPECTED_FIRST_MONTH, EXPECTED_LAST_MONTH)
