"""Figures for any run of months, from one stored summary per month.

Distinct customers and quantiles can't be added up, but their sketches can. So the
facts are read once for each month, and every period is answered from at most one row
per month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions import norm_id
from churnwise.operators.calendar import month_calendar

#: log2 of the counters in a customer sketch (about 0.8 % error), and the size of a
#: quantile sketch (ranks within about 0.2 %; fewer payments are kept exactly).
CUSTOMER_BITS, QUANTILE_SIZE = 14, 2000


def monthly_summaries(sessions: DataFrame, payments: DataFrame) -> DataFrame:
    """``month``, a sketch of its ``customers`` with a session, the number of
    ``payments`` with an amount and a sketch of their ``amounts`` in cents."""
    active = sessions.where("customer_id IS NOT NULL AND activity_date IS NOT NULL").groupBy(
        F.trunc("activity_date", "month").alias("month")).agg(F.hll_sketch_agg(norm_id("customer_id"), F.lit(CUSTOMER_BITS)).alias("customers"))
    paid = payments.where("amount IS NOT NULL AND transaction_date IS NOT NULL").groupBy(
        F.trunc("transaction_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"), F.kll_sketch_agg_bigint((F.col("amount") * 100).cast("long"), F.lit(QUANTILE_SIZE)).alias("amounts"))
    return active.join(paid, "month", "full")


def period_kpis(spark: SparkSession, summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Active customers, payments and their median and 90th percentile for every
    period from a month to the same or a later one within ``first..last``."""
    months = month_calendar(spark, first, last).select(F.col("month_start").alias("from_month"))
    ends = F.explode(F.sequence("from_month", F.lit(last), F.expr("interval 1 month"))).alias("to_month")
    periods = months.select("from_month", ends)
    # The months of a period are listed, so that they are found by equality.
    inside = periods.select("*", F.explode(F.sequence("from_month", "to_month", F.expr("interval 1 month"))).alias("month"))
    merged = inside.join(summaries, "month", "left").groupBy("from_month", "to_month").agg(
        F.hll_union_agg("customers").alias("customers"), F.coalesce(F.sum("payments"), F.lit(0)).alias("payments"),
        F.kll_merge_agg_bigint("amounts", F.lit(QUANTILE_SIZE)).alias("amounts"))

    def quantile(share: float):
        cents = F.kll_sketch_get_quantile_bigint("amounts", F.lit(share))
        return F.when(F.col("payments") > 0, (cents.cast("decimal(20,0)") / 100)).cast("decimal(12,2)")

    return merged.select(
        "from_month", "to_month", F.coalesce(F.hll_sketch_estimate("customers"), F.lit(0)).alias("active_customers"), "payments",
        quantile(0.5).alias("median_amount"), quantile(0.9).alias("p90_amount"))
