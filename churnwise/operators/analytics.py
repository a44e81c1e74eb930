"""Analyses over the feature table, the queue, outcomes and history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.config import DEFAULT_CONFIG, RetentionConfig
from churnwise.functions import dec, exact_mean, norm_id
from churnwise.operators.scoring import band_expr, score_expr

# White space removed around segment names.
_SPACE = " \t\n\r\f\u000b"


def _segment(col: str) -> Column:
    """Trimmed, lower-cased segment name; empty text becomes NULL."""
    cleaned = F.lower(F.btrim(F.col(col), F.lit(_SPACE)))
    return F.when(cleaned != "", cleaned)


def banded(summary: DataFrame, config: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Score and band a (possibly point-in-time) summary."""
    return summary.withColumn("churn_risk_score", score_expr(config.weights)).withColumn(
        "risk_level", band_expr(config.cutoffs)
    )


def risk_trend(banded_history: DataFrame) -> DataFrame:
    """Per ``(as_of, risk_level)``: customers, exact mean score and summed spend."""
    return banded_history.groupBy("as_of", "risk_level").agg(
        F.count(F.lit(1)).alias("customer_count"),
        exact_mean("churn_risk_score", input_type="decimal(5,2)").cast("decimal(38,2)").alias(
            "avg_risk_score"
        ),
        F.sum("avg_monthly_spend").cast("decimal(38,2)").alias("monthly_revenue_exposure"),
    )


def band_migration(banded_history: DataFrame, before: dt.date, after: dt.date) -> DataFrame:
    """Customers per ``(from_band, to_band)`` between two dates; ``from_band``
    is ``NEW`` for customers not banded on the earlier date. One aggregate
    pairs each customer's two bands, so no self-join is needed."""
    pairs = (
        banded_history.where(F.col("as_of").isin(before, after))
        .groupBy("customer_id")
        .agg(
            F.max(F.when(F.col("as_of") == F.lit(before), F.col("risk_level"))).alias("from_band"),
            F.max(F.when(F.col("as_of") == F.lit(after), F.col("risk_level"))).alias("to_band"),
        )
        .where(F.col("to_band").isNotNull())
    )
    return pairs.groupBy(
        F.coalesce("from_band", F.lit("NEW")).alias("from_band"), "to_band"
    ).agg(F.count(F.lit(1)).alias("customers"))


def score_backtest(banded_snapshot: DataFrame, labels: DataFrame) -> DataFrame:
    """Observed churn per band: labelled customers, churned and churn rate."""
    joined = banded_snapshot.join(
        labels.select(norm_id("customer_id").alias("customer_id"), "churned"), "customer_id"
    )
    return joined.groupBy("risk_level").agg(
        F.count(F.lit(1)).alias("labelled"),
        F.sum("churned").cast("bigint").alias("churned"),
        (F.sum("churned") / F.count(F.lit(1))).cast("double").alias("churn_rate"),
    )


def risk_by_segment(features: DataFrame, dimension: DataFrame) -> DataFrame:
    """Customers and monthly exposure per (channel, country, band); segment
    names ignore case and surrounding white space, and empty means NULL."""
    segments = dimension.select(
        norm_id("customer_id").alias("customer_id"),
        _segment("acquisition_channel").alias("channel"),
        _segment("country").alias("country"),
    )
    joined = features.select("customer_id", "risk_level", "avg_monthly_spend").join(
        segments, "customer_id"
    )
    return joined.groupBy("channel", "country", "risk_level").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("avg_monthly_spend").cast("decimal(38,2)").alias("monthly_revenue_exposure"),
    )


def queue_backlog_aging(queue: DataFrame, as_of: dt.date) -> DataFrame:
    """Per stored (status, priority): actions, distinct customers, oldest
    action and its age in days on ``as_of``."""
    return queue.groupBy("intervention_status", "intervention_priority").agg(
        F.count(F.lit(1)).alias("actions"),
        F.countDistinct(norm_id("customer_id")).alias("customers"),
        F.min("created_at").alias("oldest_created_at"),
        F.datediff(F.lit(as_of), F.to_date(F.min("created_at"))).cast("int").alias("max_age_days"),
    )


def offer_outcomes(outcomes: DataFrame, queue: DataFrame) -> DataFrame:
    """Retention by action type and variant, with the lift over the same
    type's control group; settled rows only count towards rates and revenue."""
    joined = outcomes.distinct().join(
        queue.select("intervention_id", "intervention_type"), "intervention_id"
    )
    settled = F.col("outcome").isNotNull()
    per_variant = joined.groupBy("intervention_type", "variant").agg(
        F.count(F.lit(1)).alias("assigned"),
        F.count_if(settled).alias("settled"),
        F.count_if(F.col("outcome") == "RETAINED").alias("retained"),
        F.sum(F.when(settled, F.col("revenue_90d"))).cast("decimal(38,2)").alias("revenue_90d_total"),
    ).withColumn(
        "retention_rate",
        F.when(F.col("settled") > 0, F.col("retained") / F.col("settled")).cast("double"),
    )
    control = per_variant.where(F.col("variant") == "control").select(
        "intervention_type", F.col("retention_rate").alias("_control_rate")
    )
    return per_variant.join(control, "intervention_type", "left").select(
        "intervention_type", "variant", "assigned", "settled", "retained", "retention_rate",
        (F.col("retention_rate") - F.col("_control_rate")).alias("lift"),
        "revenue_90d_total",
    )


def hot_accounts(sessions: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of the sessions with a customer.

    The total is a one-row aggregate joined to the per-customer counts, so
    nothing runs in a single task.
    """
    known = sessions.where(F.col("customer_id").isNotNull())
    per_customer = known.groupBy(norm_id("customer_id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg(F.col("session_duration_minutes").cast("double")).alias("avg_minutes"),
    )
    total = known.agg(F.count(F.lit(1)).alias("_total"))
    return (
        per_customer.crossJoin(F.broadcast(total))
        .withColumn("fraction", (F.col("sessions") / F.col("_total")).cast("double"))
        .where(F.col("fraction") >= share)
        .select("customer_id", "sessions", "fraction", "avg_minutes")
    )


def active_customers_by_month(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: an HyperLogLog++ estimate of distinct active customers and
    the exact session count.

    ``rsd`` 0.01 gives 2**14 registers (standard error about 0.86%), so about
    98% of months fall within 2% and a 5% miss is a six-sigma event; halving
    ``rsd`` quadruples the sketch each task carries and shuffles.
    """
    dated = sessions.where(F.col("customer_id").isNotNull() & F.col("activity_date").isNotNull())
    return dated.groupBy(F.trunc("activity_date", "month").alias("month")).agg(
        F.approx_count_distinct(norm_id("customer_id"), rsd).alias("active_customers"),
        F.count(F.lit(1)).alias("sessions"),
    )


def spend_quantiles_by_band(features: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per band: customers and approximate median and 90th percentile of the
    mean spend (rank error at most 1/accuracy of the band size)."""
    q = F.percentile_approx("avg_monthly_spend", [0.5, 0.9], accuracy)
    return features.groupBy("risk_level").agg(
        F.count(F.lit(1)).alias("customers"), q.alias("_q")
    ).select(
        "risk_level", "customers",
        F.col("_q")[0].cast("decimal(12,2)").alias("p50_spend"),
        F.col("_q")[1].cast("decimal(12,2)").alias("p90_spend"),
    )


def decayed_score(
    summary: DataFrame,
    payments: DataFrame,
    tickets: DataFrame,
    as_of: dt.date,
    half_life_days: int = 90,
    config: RetentionConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """A churn score whose failures and tickets fade with age.

    Each dated failure or ticket weighs ``0.5 ** (age_days / half_life)``
    (capped at 1 for dates after ``as_of``); undated ones cannot be aged and
    do not count. Inactivity already measures recency and keeps its weight.
    The weighted counts replace the plain counts in the fixed-weight score,
    which is then banded with the usual cutoffs.
    """

    def weight(date_col: str) -> Column:
        age = F.datediff(F.lit(as_of), F.col(date_col))
        return F.least(F.lit(1.0), F.pow(F.lit(0.5), age / F.lit(float(half_life_days))))

    failed = (
        payments.where((F.col("payment_status") == "FAILED") & F.col("transaction_date").isNotNull())
        .groupBy(norm_id("customer_id").alias("customer_id"))
        .agg(F.sum(weight("transaction_date")).alias("decayed_failed_payments"))
    )
    raised = (
        tickets.where(F.col("customer_id").isNotNull() & F.col("ticket_date").isNotNull())
        .groupBy(norm_id("customer_id").alias("customer_id"))
        .agg(F.sum(weight("ticket_date")).alias("decayed_support_tickets"))
    )
    joined = (
        summary.select("customer_id", "inactivity_days")
        .join(failed, "customer_id", "left")
        .join(raised, "customer_id", "left")
        .fillna(0.0, ["decayed_failed_payments", "decayed_support_tickets"])
    )
    w = config.weights
    raw = (
        dec(w.per_inactive_day, 10, 4) * F.col("inactivity_days").cast("decimal(12,0)")
        + dec(w.per_failed_payment, 10, 4) * F.col("decayed_failed_payments").cast("decimal(20,6)")
        + dec(w.per_support_ticket, 10, 4) * F.col("decayed_support_tickets").cast("decimal(20,6)")
    )
    scored = joined.withColumn(
        "churn_risk_score", F.least(dec(w.cap, 10, 4), F.round(raw, 2)).cast("decimal(5,2)")
    )
    return scored.select(
        "customer_id", "inactivity_days", "decayed_failed_payments", "decayed_support_tickets",
        F.col("churn_risk_score").alias("decayed_churn_score"),
        band_expr(config.cutoffs).alias("risk_level"),
    )
