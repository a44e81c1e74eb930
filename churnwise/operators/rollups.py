"""Per-customer feature rollups over the accepted facts (all history).

Each rollup is one grouped aggregate on the lower-case customer id. The
aggregates are algebraic (count, max, sum), so Spark combines them map-side
before the shuffle; a customer holding a large share of the rows (such as a
machine account) therefore costs one partial row per input partition, not a
hot reducer. The summary aggregates first and joins after, so facts never
multiply customer rows.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.config import NO_ACTIVITY_DAYS
from churnwise.functions import exact_mean, norm_id
from churnwise.operators.quality import assert_in_range

#: The largest value of a ``decimal(10,2)`` column.
LONGEST_MEAN = Decimal("99999999.99")


def activity_rollup(sessions: DataFrame) -> DataFrame:
    """``customer_id, last_activity_date, avg_session_duration``.

    Latest session date (NULL if every date is NULL) and the exact mean of
    the non-NULL session minutes, negative and huge values included.
    """
    return (
        sessions.where(F.col("customer_id").isNotNull())
        .groupBy(norm_id("customer_id").alias("customer_id"))
        .agg(
            F.max("activity_date").alias("last_activity_date"),
            exact_mean("session_duration_minutes").cast("decimal(10,2)").alias(
                "avg_session_duration"
            ),
        )
    )


def check_session_means(sums: DataFrame) -> None:
    """Raise when any customer's mean session length, known customer or not, does
    not fit its column. ``sums`` are the ``session_sums`` of all deliveries."""
    means = sums.groupBy("customer_id").agg(_mean("minutes_sum", "minutes_n").cast("decimal(20,2)").alias("avg_session_duration"))
    assert_in_range(means, "avg_session_duration", -LONGEST_MEAN, LONGEST_MEAN)


def support_rollup(tickets: DataFrame) -> DataFrame:
    """``customer_id, support_ticket_count``: every ticket, any priority or status."""
    return (
        tickets.where(F.col("customer_id").isNotNull())
        .groupBy(norm_id("customer_id").alias("customer_id"))
        .agg(F.count(F.lit(1)).alias("support_ticket_count"))
    )


def payment_rollup(payments: DataFrame) -> DataFrame:
    """``customer_id, failed_payments, avg_monthly_spend``.

    Failures are statuses exactly ``FAILED``. The spend is the exact mean
    amount per payment attempt, failed attempts included.
    """
    return (
        payments.where(F.col("customer_id").isNotNull())
        .groupBy(norm_id("customer_id").alias("customer_id"))
        .agg(
            F.count_if(F.col("payment_status") == "FAILED").alias("failed_payments"),
            exact_mean("amount").cast("decimal(12,2)").alias("avg_monthly_spend"),
        )
    )


# The sums below, one row per customer, add up over deliveries, so a night after a small
# delivery need not read the whole history again.


def session_sums(sessions: DataFrame) -> DataFrame:
    """``customer_id, last_activity_date, minutes_sum, minutes_n``."""
    minutes = F.col("session_duration_minutes").cast("decimal(12,2)")
    return _per_customer(sessions, F.max("activity_date").alias("last_activity_date"),
                         F.sum(minutes).alias("minutes_sum"), F.count(minutes).alias("minutes_n"))


def payment_sums(payments: DataFrame) -> DataFrame:
    """``customer_id, failed_payments, amount_sum, amount_n``."""
    return _per_customer(payments, F.count_if(F.col("payment_status") == "FAILED").alias("failed_payments"),
                         F.sum("amount").alias("amount_sum"), F.count("amount").alias("amount_n"))


def _per_customer(rows: DataFrame, *sums: Column) -> DataFrame:
    return rows.where(F.col("customer_id").isNotNull()).groupBy(norm_id("customer_id").alias("customer_id")).agg(*sums)


def _mean(total: str, n: str) -> Column:
    """As ``exact_mean``, from sums of several deliveries."""
    return F.round(F.try_divide(F.sum(total).cast("decimal(22,2)"), F.sum(n)), 2)


def activity_from_sums(sums: DataFrame) -> DataFrame:
    """``activity_rollup`` from the ``session_sums`` of all deliveries."""
    return sums.groupBy("customer_id").agg(
        F.max("last_activity_date").alias("last_activity_date"),
        _mean("minutes_sum", "minutes_n").cast("decimal(10,2)").alias("avg_session_duration"))


def support_from_sums(sums: DataFrame) -> DataFrame:
    """``support_rollup`` from those of all deliveries."""
    return sums.groupBy("customer_id").agg(F.sum("support_ticket_count").alias("support_ticket_count"))


def payments_from_sums(sums: DataFrame) -> DataFrame:
    """``payment_rollup`` from the ``payment_sums`` of all deliveries."""
    return sums.groupBy("customer_id").agg(
        F.sum("failed_payments").alias("failed_payments"),
        _mean("amount_sum", "amount_n").cast("decimal(12,2)").alias("avg_monthly_spend"))


def customer_risk_summary(
    dimension: DataFrame,
    sessions: DataFrame,
    tickets: DataFrame,
    payments: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """``risk_signals`` of a customer dimension and its accepted facts."""
    return risk_signals(dimension, activity_rollup(sessions), support_rollup(tickets), payment_rollup(payments), as_of)


def risk_signals(
    dimension: DataFrame, activity: DataFrame, support: DataFrame, payments: DataFrame, as_of: dt.date
) -> DataFrame:
    """One signal row per dimension customer, any status, from the three rollups.

    Inactivity is ``as_of`` minus the last session date, or 999 without one;
    missing counts are 0 and missing means 0.00. Facts of ids outside the
    dimension drop out.
    """
    customers = dimension.select(norm_id("customer_id").alias("customer_id"))
    joined = (
        customers.join(activity, "customer_id", "left")
        .join(support, "customer_id", "left")
        .join(payments, "customer_id", "left")
    )
    zero = F.lit(0).cast("decimal(12,2)")
    return joined.select(
        "customer_id",
        F.coalesce(
            F.datediff(F.lit(as_of), F.col("last_activity_date")), F.lit(NO_ACTIVITY_DAYS)
        ).cast("int").alias("inactivity_days"),
        F.coalesce("support_ticket_count", F.lit(0)).cast("bigint").alias("support_ticket_count"),
        F.coalesce("failed_payments", F.lit(0)).cast("bigint").alias("failed_payments"),
        F.coalesce("avg_monthly_spend", zero).cast("decimal(12,2)").alias("avg_monthly_spend"),
        F.coalesce("avg_session_duration", zero).cast("decimal(10,2)").alias(
            "avg_session_duration"
        ),
    )
