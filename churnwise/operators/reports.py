"""Reports over the feature table and the action queue."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.config import HIGH_RISK, MEDIUM_RISK, SUPPORT_ESCALATION
from churnwise.functions import exact_mean, priority_rank
from churnwise.operators.ordering import global_position

AT_RISK = (HIGH_RISK, MEDIUM_RISK)


def executive_dashboard(features: DataFrame) -> DataFrame:
    """Per risk band: customers, exact mean score, and summed spend as monthly
    and (times 12) annual exposure. Exposure is not weighted by probability;
    empty bands are absent."""
    monthly = F.sum("avg_monthly_spend")
    return features.groupBy("risk_level").agg(
        F.count(F.lit(1)).alias("customer_count"),
        exact_mean("churn_risk_score", input_type="decimal(5,2)").cast("decimal(38,2)").alias(
            "avg_risk_score"
        ),
        monthly.cast("decimal(38,2)").alias("monthly_revenue_exposure"),
        (monthly * 12).cast("decimal(38,2)").alias("annual_revenue_exposure"),
    )


def at_risk_customers(features: DataFrame, limit: int | None = None) -> DataFrame:
    """Medium- and high-risk customers, highest score first (ties by id),
    numbered by ``position``. ``limit`` keeps the first rows of that order."""
    rows = features.where(F.col("risk_level").isin(*AT_RISK)).select(
        "customer_id", "risk_level", "churn_risk_score", "inactivity_days", "failed_payments",
        "support_ticket_count", "avg_monthly_spend",
    )
    ranked = global_position(
        rows, [F.col("churn_risk_score").desc(), F.col("customer_id").asc()]
    ).withColumn("position", F.col("position").cast("int"))
    if limit is not None:
        ranked = ranked.where(F.col("position") <= limit)
    return ranked.select(
        "position", "customer_id", "risk_level", "churn_risk_score", "inactivity_days",
        "failed_payments", "support_ticket_count", "avg_monthly_spend",
    )


def intervention_queue(queue: DataFrame, statuses: list[str] | None = None) -> DataFrame:
    """The work list: CRITICAL, HIGH, NORMAL, then any other priority, each by id.

    ``statuses`` optionally keeps only actions in those statuses.
    """
    rows = queue
    if statuses is not None:
        rows = rows.where(F.col("intervention_status").isin(*statuses))
    rows = rows.withColumn("_rank", priority_rank("intervention_priority"))
    ranked = global_position(rows, [F.col("_rank").asc(), F.col("intervention_id").asc()])
    return ranked.select(
        F.col("position").cast("bigint").alias("position"), "intervention_id", "customer_id",
        "intervention_type", "intervention_priority", "intervention_status", "created_at",
    )


def headline_kpis(features: DataFrame, queue: DataFrame) -> DataFrame:
    """One row: customers scored, high and medium counts and shares (one
    place), annual exposure of those two bands, and actions by origin."""
    level = F.col("risk_level")
    at_risk_spend = F.when(level.isin(*AT_RISK), F.col("avg_monthly_spend"))
    scored = features.agg(
        F.count(F.lit(1)).alias("customers_scored"),
        F.count_if(level == HIGH_RISK).alias("high_risk"),
        F.count_if(level == MEDIUM_RISK).alias("medium_risk"),
        (F.coalesce(F.sum(at_risk_spend), F.lit(0)) * 12).cast("decimal(38,2)").alias(
            "annual_exposure"
        ),
    )
    actions = queue.agg(
        F.count_if(F.col("intervention_type") != SUPPORT_ESCALATION).alias("batch_actions"),
        F.count_if(F.col("intervention_type") == SUPPORT_ESCALATION).alias("event_actions"),
    )

    def pct(col: str):
        share = F.try_divide(
            F.col(col).cast("decimal(20,0)") * F.lit(100), F.col("customers_scored").cast("decimal(20,0)")
        )
        return F.round(share, 1).cast("decimal(5,1)")

    return scored.crossJoin(actions).select(
        "customers_scored",
        "high_risk",
        pct("high_risk").alias("high_risk_pct"),
        "medium_risk",
        pct("medium_risk").alias("medium_risk_pct"),
        "annual_exposure",
        "batch_actions",
        "event_actions",
    )


def weighted_revenue_at_risk(features: DataFrame, revenue: DataFrame) -> DataFrame:
    """Per risk band: customers, the probability-weighted monthly loss (sum of
    estimated losses), the unweighted exposure, and the exact mean churn
    probability to two places."""
    joined = features.select("customer_id", "risk_level", "avg_monthly_spend").join(
        revenue, "customer_id"
    )
    return joined.groupBy("risk_level").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("estimated_monthly_revenue_loss").cast("decimal(38,2)").alias("expected_monthly_loss"),
        F.sum("avg_monthly_spend").cast("decimal(38,2)").alias("monthly_revenue_exposure"),
        exact_mean("predicted_churn_probability", input_type="decimal(5,2)")
        .cast("decimal(38,2)")
        .alias("avg_churn_probability"),
    )


def quarantine_report(annotated: dict[str, DataFrame]) -> DataFrame:
    """Rejected rows per feed and reason; a row with several reasons counts
    under each of them."""
    parts = [
        df.where("NOT accepted").select(F.lit(feed).alias("feed"), F.explode("reasons").alias("reason"))
        for feed, df in annotated.items()
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("feed", "reason").agg(
        F.count(F.lit(1)).alias("rows")
    )


def dashboard_csv_rows(dashboard: DataFrame) -> DataFrame:
    """The executive summary as text under the export headers; decimals keep
    exactly two places and have no thousands separator."""

    def money(col: str):
        return F.col(col).cast("decimal(38,2)").cast("string")

    return dashboard.select(
        "risk_level",
        F.col("customer_count").cast("string").alias("customers"),
        money("avg_risk_score").alias("avg_score"),
        money("monthly_revenue_exposure").alias("monthly_exposure"),
        money("annual_revenue_exposure").alias("annual_exposure"),
    )
