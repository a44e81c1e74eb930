"""How customers' revenue and use develop: recovery of failed payments,
monthly revenue movements, retention and revenue of sign-up cohorts, and what
customers do after a retention action.

A customer may hold any share of the payments or sessions, so each report
first reduces the facts to one row per customer and day or month. What a
window or join then sees of one customer is bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions import month_of, norm_id
from churnwise.operators.calendar import month_calendar

MONEY_TOTAL = "decimal(38,2)"


def _known(rows: DataFrame, dimension: DataFrame) -> DataFrame:
    customers = dimension.select(norm_id("customer_id").alias("customer_id"))
    return rows.join(customers, "customer_id", "left_semi")


def failed_payment_recovery(payments: DataFrame, dimension: DataFrame) -> DataFrame:
    """Every ``FAILED`` payment with the day the customer next paid.

    ``recovered_on`` is the first day, the failure's own included, with a
    ``SUCCESS`` of the same customer, and ``days_to_recover`` the days until
    then; both are NULL while nothing was paid. Failures find their day's row
    by customer and date, so one customer's failures spread over many tasks.
    """
    status = F.col("payment_status")
    days = payments.where(status.isin("FAILED", "SUCCESS")).groupBy("customer_id", "transaction_date").agg(
        F.max(status == "SUCCESS").alias("_paid"), F.max(status == "FAILED").alias("_failed")
    )
    from_that_day = (
        Window.partitionBy("customer_id")
        .orderBy(F.col("transaction_date").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    next_paid = F.last(F.when(F.col("_paid"), F.col("transaction_date")), ignorenulls=True)
    recovery = (
        _known(days, dimension)
        .withColumn("recovered_on", next_paid.over(from_that_day))
        .where("_failed")
        .select("customer_id", "transaction_date", "recovered_on")
    )
    return payments.where(status == "FAILED").join(recovery, ["customer_id", "transaction_date"]).select(
        "transaction_id",
        "customer_id",
        F.col("transaction_date").alias("failed_on"),
        "amount",
        "recovered_on",
        F.datediff("recovered_on", "transaction_date").alias("days_to_recover"),
    )


def monthly_revenue_movements(
    payments: DataFrame, dimension: DataFrame, first: dt.date, last: dt.date
) -> DataFrame:
    """Why subscription revenue changed, for each month ``first``..``last``.

    A customer's revenue is the sum of their ``SUCCESS`` payments of a month.
    ``opening + new_revenue + returning + expansion - contraction - lost``
    equals ``closing``, and ``closing`` is the next month's ``opening``.
    """
    revenue = (
        payments.where((F.col("payment_status") == "SUCCESS") & (F.col("transaction_date") >= F.lit(first)))
        .groupBy("customer_id", month_of("transaction_date").alias("month"))
        .agg(F.sum("amount").alias("now"))
        .where("now > 0")
    )
    history = Window.partitionBy("customer_id").orderBy("month")
    steps = _known(revenue, dimension).select(
        "month",
        "now",
        F.lag("month").over(history).alias("before_month"),
        F.lag("now").over(history).alias("before"),
        F.lead("month").over(history).alias("after_month"),
    )
    following = F.add_months("month", 1).cast("date")
    stayed = F.col("before_month") == F.add_months("month", -1)
    change = F.col("now") - F.col("before")
    # Each customer month counts in its own month and, as opening or lost
    # revenue, in the following one.
    own = {
        "new_revenue": F.when(F.col("before_month").isNull(), F.col("now")),
        "returning": F.when(~stayed, F.col("now")),
        "expansion": F.when(stayed & (change > 0), change),
        "contraction": F.when(stayed & (change < 0), -change),
        "closing": F.col("now"),
    }
    later = {
        "opening": F.col("now"),
        "lost": F.when(F.coalesce(F.col("after_month") != following, F.lit(True)), F.col("now")),
    }
    names = ("opening", "new_revenue", "returning", "expansion", "contraction", "lost", "closing")

    def entry(month: Column, values: dict[str, Column]) -> Column:
        amounts = [values.get(n, F.lit(None)).cast(MONEY_TOTAL).alias(n) for n in names]
        return F.struct(month.alias("month"), *amounts)

    entries = steps.select(F.inline(F.array(entry(F.col("month"), own), entry(following, later))))
    totals = entries.groupBy("month").agg(*[F.sum(n).alias(n) for n in names])
    months = month_calendar(payments.sparkSession, first, last).select(F.col("month_start").alias("month"))
    return months.join(totals, "month", "left").select(
        "month", *[F.coalesce(n, F.lit(0)).cast(MONEY_TOTAL).alias(n) for n in names]
    )


def _cohort_members(dimension: DataFrame) -> DataFrame:
    return (
        dimension.where("signup_date IS NOT NULL")
        .select(norm_id("customer_id").alias("customer_id"), month_of("signup_date").alias("signup_month"))
        .distinct()
    )


def signup_cohort_retention(
    dimension: DataFrame, sessions: DataFrame, first: dt.date, last: dt.date
) -> DataFrame:
    """Share of each month's new customers with a session in every later month.

    One row per sign-up month and month from then on, within ``first``..``last``;
    months without any session of the cohort are there with zero.
    """
    members = _cohort_members(dimension)
    in_use = (
        sessions.where(F.col("activity_date").between(F.lit(first), F.last_day(F.lit(last))))
        .select(norm_id("customer_id").alias("customer_id"), month_of("activity_date").alias("active_month"))
        .distinct()
    )
    active = (
        members.join(in_use, "customer_id")
        .where("active_month >= signup_month")
        .groupBy("signup_month", "active_month")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    start = F.greatest(F.col("signup_month"), F.lit(first))
    cohorts = (
        members.groupBy("signup_month")
        .agg(F.count(F.lit(1)).alias("cohort_customers"))
        .where(F.col("signup_month") <= F.lit(last))
        .withColumn("active_month", F.explode(F.sequence(start, F.lit(last), F.expr("INTERVAL 1 MONTH"))))
    )
    users = F.coalesce("active_customers", F.lit(0)).cast("bigint")
    return cohorts.join(active, ["signup_month", "active_month"], "left").select(
        "signup_month",
        "active_month",
        "cohort_customers",
        users.alias("active_customers"),
        (users / F.col("cohort_customers")).alias("active_share"),
    )


def revenue_cohorts(
    dimension: DataFrame, sessions: DataFrame, payments: DataFrame, first: dt.date, last: dt.date
) -> DataFrame:
    """What each month's new customers pay in every later month, beside the
    share of them who use the product.

    Has the rows of ``signup_cohort_retention``. ``revenue`` sums the cohort's
    ``SUCCESS`` payments of the month, users or not, and is 0.00 without any;
    ``revenue_kept`` is its ratio to the cohort's first month listed, NULL if
    nothing was paid then.
    """
    paid = (
        payments.where(F.col("payment_status") == "SUCCESS")
        .groupBy(norm_id("customer_id").alias("customer_id"), month_of("transaction_date").alias("active_month"))
        .agg(F.sum("amount").alias("paid"))
    )
    revenue = _cohort_members(dimension).join(paid, "customer_id").groupBy("signup_month", "active_month").agg(
        F.sum("paid").alias("revenue")
    )
    rows = signup_cohort_retention(dimension, sessions, first, last).join(
        revenue, ["signup_month", "active_month"], "left"
    )
    rows = rows.withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast(MONEY_TOTAL))
    at_first = F.first("revenue").over(Window.partitionBy("signup_month").orderBy("active_month")).cast("double")
    return rows.select(
        "signup_month",
        "active_month",
        "cohort_customers",
        "active_share",
        "revenue",
        F.try_divide(F.col("revenue").cast("double"), at_first).alias("revenue_kept"),
    )


def action_response(
    actions: DataFrame, dimension: DataFrame, sessions: DataFrame, payments: DataFrame, last: dt.date, days: int = 30
) -> DataFrame:
    """Each action created by the day ``last`` with its customer's sessions and
    ``SUCCESS`` payments in the ``days`` before and after its own day.

    ``came_back`` tells that only the days after have sessions. Facts are
    summed per customer and day, and actions look their day up there, so a
    customer with very many facts or actions never multiplies them. Payments
    of unknown customers and undated facts do not count.
    """
    def day(column: str) -> Column:
        return F.unix_date(F.to_date(column)).alias("day")

    customer = norm_id("customer_id").alias("customer_id")
    used = sessions.where("activity_date IS NOT NULL").groupBy(customer, day("activity_date")).agg(
        F.count(F.lit(1)).alias("sessions")
    )
    paid = (
        payments.where((F.col("payment_status") == "SUCCESS") & F.col("transaction_date").isNotNull())
        .groupBy(customer, day("transaction_date"))
        .agg(F.sum("amount").alias("paid"))
    )
    listed = actions.where(F.to_date("created_at") <= F.lit(last)).select(
        "intervention_id", customer, "intervention_type", day("created_at")
    )
    by_day = (
        used.unionByName(_known(paid, dimension), allowMissingColumns=True)
        .unionByName(listed.select("customer_id", "day").distinct(), allowMissingColumns=True)
        .groupBy("customer_id", "day")
        .agg(F.sum("sessions").alias("sessions"), F.sum("paid").alias("paid"))
    )
    around = Window.partitionBy("customer_id").orderBy("day")
    spans = {"before": around.rangeBetween(-days, -1), "after": around.rangeBetween(1, days)}
    totals = by_day.select(
        "customer_id",
        "day",
        *[F.coalesce(F.sum("sessions").over(w), F.lit(0)).alias(f"sessions_{name}") for name, w in spans.items()],
        *[F.coalesce(F.sum("paid").over(w), F.lit(0)).cast(MONEY_TOTAL).alias(f"paid_{name}") for name, w in spans.items()],
    )
    return listed.join(totals, ["customer_id", "day"]).select(
        "intervention_id",
        "customer_id",
        "intervention_type",
        "sessions_before",
        "sessions_after",
        "paid_before",
        "paid_after",
        ((F.col("sessions_before") == 0) & (F.col("sessions_after") > 0)).alias("came_back"),
    )
