"""Risk signals as they stood on past dates.

Re-running the nightly summary once per past date would rescan every fact
per date. Instead each fact is tagged with the first requested date it
counts for (the smallest ``as_of`` after its own date), facts are
pre-aggregated per ``(customer, that date)``, and a running window per
customer accumulates the partial sums up to each requested date. Every
customer contributes at most two rows per requested date to that window, so
a customer holding millions of facts costs no more than any other once the
map-side pre-aggregation has run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.config import NO_ACTIVITY_DAYS
from churnwise.functions import norm_id

# Partial aggregates per (customer, date) and their types.
_PARTIAL_TYPES = {
    "last_date": "date", "minutes_sum": "decimal(22,2)", "minutes_n": "bigint",
    "tickets": "bigint", "failed": "bigint", "amount_sum": "decimal(22,2)", "amount_n": "bigint",
}
_PARTIALS = tuple(_PARTIAL_TYPES)


def _first_as_of(dates: Column, col: str) -> Column:
    """The smallest requested date strictly after the fact's date (NULL for
    an undated fact or one on or after every requested date)."""
    return F.array_min(F.filter(dates, lambda d: d > F.col(col)))


def _partials(df: DataFrame, dates: Column, date_col: str, **aggs: Column) -> DataFrame:
    tagged = (
        df.where(F.col("customer_id").isNotNull() & F.col(date_col).isNotNull())
        .withColumn("_as_of", _first_as_of(dates, date_col))
        .where(F.col("_as_of").isNotNull())
    )
    grouped = tagged.groupBy(
        norm_id("customer_id").alias("customer_id"), F.col("_as_of").alias("as_of")
    ).agg(*[expr.alias(name) for name, expr in aggs.items()])
    return grouped.select(
        "customer_id", "as_of",
        *[(F.col(p) if p in aggs else F.lit(None)).cast(t).alias(p) for p, t in _PARTIAL_TYPES.items()],
    )


def point_in_time_summary(
    dimension: DataFrame,
    sessions: DataFrame,
    tickets: DataFrame,
    payments: DataFrame,
    as_of_dates: Sequence[dt.date],
) -> DataFrame:
    """The risk summary of every dimension customer on every requested date.

    On date ``a`` a customer counts when signed up before ``a`` (or with no
    signup date), and only facts dated before ``a`` count; undated facts
    never do. Columns: ``as_of`` and the summary columns.
    """
    dates = F.array(*[F.lit(d) for d in sorted(set(as_of_dates))])
    dec = "decimal(12,2)"
    parts = (
        _partials(
            sessions, dates, "activity_date",
            last_date=F.max("activity_date"),
            minutes_sum=F.sum(F.col("session_duration_minutes").cast(dec)),
            minutes_n=F.count("session_duration_minutes"),
        )
        .unionByName(_partials(tickets, dates, "ticket_date", tickets=F.count(F.lit(1))))
        .unionByName(
            _partials(
                payments, dates, "transaction_date",
                failed=F.count_if(F.col("payment_status") == "FAILED"),
                amount_sum=F.sum(F.col("amount").cast(dec)),
                amount_n=F.count("amount"),
            )
        )
        .withColumn("_grid", F.lit(False))
    )
    grid = (
        dimension.select(
            norm_id("customer_id").alias("customer_id"),
            F.explode(
                F.filter(
                    dates,
                    lambda d: F.col("signup_date").isNull() | (F.col("signup_date") < d),
                )
            ).alias("as_of"),
        )
        .withColumns({p: F.lit(None).cast(t) for p, t in _PARTIAL_TYPES.items()})
        .withColumn("_grid", F.lit(True))
    )
    rows = parts.unionByName(grid, allowMissingColumns=False)
    # Partial rows at a date come before the grid row of that date: their
    # facts are dated before it.
    upto = (
        Window.partitionBy("customer_id")
        .orderBy("as_of", "_grid")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = rows.select(
        "customer_id", "as_of", "_grid",
        F.max("last_date").over(upto).alias("last_date"),
        F.sum("minutes_sum").over(upto).cast("decimal(24,2)").alias("minutes_sum"),
        F.sum("minutes_n").over(upto).alias("minutes_n"),
        F.sum("tickets").over(upto).alias("tickets"),
        F.sum("failed").over(upto).alias("failed"),
        F.sum("amount_sum").over(upto).cast("decimal(24,2)").alias("amount_sum"),
        F.sum("amount_n").over(upto).alias("amount_n"),
    ).where("_grid")
    zero = F.lit(0).cast("decimal(12,2)")

    def mean(total: str, n: str, out: str) -> Column:
        return F.coalesce(F.round(F.try_divide(F.col(total), F.col(n)), 2), zero).cast(out)

    return running.select(
        "as_of",
        "customer_id",
        F.coalesce(F.datediff("as_of", "last_date"), F.lit(NO_ACTIVITY_DAYS)).cast("int").alias(
            "inactivity_days"
        ),
        F.coalesce("tickets", F.lit(0)).cast("bigint").alias("support_ticket_count"),
        F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed_payments"),
        mean("amount_sum", "amount_n", "decimal(12,2)").alias("avg_monthly_spend"),
        mean("minutes_sum", "minutes_n", "decimal(10,2)").alias("avg_session_duration"),
    )


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of the months from ``first`` to ``last`` inclusive."""
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out
