"""Churn score, risk band and revenue at risk, in exact decimal arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.config import (
    DEFAULT_CONFIG,
    HIGH_RISK,
    LOW_RISK,
    MEDIUM_RISK,
    BandCutoffs,
    RetentionConfig,
    ScoreWeights,
)
from churnwise.functions import dec, timestamp_ntz
from churnwise.operators.keys import assign_surrogate_keys


def score_expr(weights: ScoreWeights = ScoreWeights()) -> Column:
    """min(cap, round(w_days*days + w_fail*failures + w_ticket*tickets, 2)).

    Activity dated after ``as_of`` gives a negative score, which the run's
    range check then rejects; one too low for the column shows its lowest value. Spend and session length do
    not count.
    """
    raw = (
        dec(weights.per_inactive_day, 10, 4) * F.col("inactivity_days").cast("decimal(12,0)")
        + dec(weights.per_failed_payment, 10, 4) * F.col("failed_payments").cast("decimal(20,0)")
        + dec(weights.per_support_ticket, 10, 4)
        * F.col("support_ticket_count").cast("decimal(20,0)")
    )
    return F.greatest(dec("-999.99", 10, 4), F.least(dec(weights.cap, 10, 4), F.round(raw, 2))).cast("decimal(5,2)")


def band_expr(cutoffs: BandCutoffs = BandCutoffs(), score: str = "churn_risk_score") -> Column:
    """HIGH RISK from the high cutoff, MEDIUM RISK from the medium one, else LOW RISK."""
    s = F.col(score)
    return (
        F.when(s >= dec(cutoffs.high, 5, 2), F.lit(HIGH_RISK))
        .when(s >= dec(cutoffs.medium, 5, 2), F.lit(MEDIUM_RISK))
        .otherwise(F.lit(LOW_RISK))
    )


def churn_score(summary: DataFrame, weights: ScoreWeights = ScoreWeights()) -> DataFrame:
    """Adds ``churn_risk_score decimal(5,2)`` to a risk summary."""
    return summary.withColumn("churn_risk_score", score_expr(weights))


def risk_band(scored: DataFrame, cutoffs: BandCutoffs = BandCutoffs()) -> DataFrame:
    """Adds ``risk_level``: HIGH from 80, MEDIUM from 50, else LOW (both inclusive)."""
    return scored.withColumn("risk_level", band_expr(cutoffs))


def feature_table(
    summary: DataFrame, run_ts: dt.datetime, config: RetentionConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The feature store row of every summarized customer.

    Counts are narrowed to int, the score and band are added and
    ``feature_generated_at`` is the run time. ``with_feature_ids`` adds the
    row id where the table is published.
    """
    score = score_expr(config.weights)
    # One projection: the band is computed from the score expression itself,
    # which keeps the plan shallow (each extra step re-analyzes it).
    band = (
        F.when(score >= dec(config.cutoffs.high, 5, 2), F.lit(HIGH_RISK))
        .when(score >= dec(config.cutoffs.medium, 5, 2), F.lit(MEDIUM_RISK))
        .otherwise(F.lit(LOW_RISK))
    )
    return summary.select(
        "customer_id",
        "inactivity_days",
        "avg_monthly_spend",
        F.col("failed_payments").cast("int").alias("failed_payments"),
        F.col("support_ticket_count").cast("int").alias("support_ticket_count"),
        "avg_session_duration",
        score.alias("churn_risk_score"),
        band.alias("risk_level"),
        timestamp_ntz(run_ts).alias("feature_generated_at"),
    )


def with_feature_ids(features: DataFrame) -> DataFrame:
    """Prefix the feature rows with a dense ``feature_id`` ordered by customer."""
    with_ids = assign_surrogate_keys(features, ["customer_id"], "feature_id")
    return with_ids.select("feature_id", *features.columns)


def revenue_at_risk(features: DataFrame, cap: int = 100) -> DataFrame:
    """``customer_id, predicted_churn_probability, estimated_monthly_revenue_loss``.

    With p = min(score, cap) / 100 exactly, the probability is p to two
    places and the loss is spend times the *unrounded* p, to two places.
    Every customer is priced, low risk included.
    """
    p = F.least(F.col("churn_risk_score"), dec(cap, 5, 2)) / dec(100, 3, 0)
    return features.select(
        "customer_id",
        F.round(p, 2).cast("decimal(5,2)").alias("predicted_churn_probability"),
        F.round(F.col("avg_monthly_spend") * p, 2).cast("decimal(12,2)").alias(
            "estimated_monthly_revenue_loss"
        ),
    )
