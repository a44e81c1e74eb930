"""Keeping the per-customer risk summary current from streaming fact feeds.

Each fact feed (sessions, tickets, payments) is its own stream. A micro-batch
conforms its rows and stores them as facts in which the version of an id created
first counts, whichever arrives first. What the batch changed goes into per-customer
sums: rows that now stand are added, rows that an earlier version rules out are taken
off again. Sessions are summed by day, so that the last day with a session is known
after one is taken off.

The sums are appended as the epoch's batch, and a replayed epoch finds or
replaces its own, so no fact is counted twice across restarts. They are
totalled on reading. The summary itself is the dimension joined to the three
totals, with the nightly defaults, so it matches the batch summary exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.config import NO_ACTIVITY_DAYS
from churnwise.functions import norm_id
from churnwise.operators import conform as cf
from churnwise.session import materialize
from churnwise.sources import facts, store
from churnwise.streaming.common import run_to_end, stream_feed

# kind -> (feed, id column)
FEEDS = {
    "activity": ("raw_customer_activity", "activity_id"),
    "tickets": ("raw_support_tickets", "ticket_id"),
    "payments": ("raw_transactions", "transaction_id"),
}
# A customer may be delivered after the payment; the summary drops payments whose
# customer never comes.
CONFORM = {
    "activity": lambda raw: cf.conform_activity(raw, with_version=True),
    "tickets": lambda raw: cf.conform_tickets(raw, with_version=True),
    "payments": lambda raw: cf.conform_transactions(raw, None, with_version=True),
}


def _paths(warehouse: str, kind: str) -> dict[str, str]:
    base = f"{warehouse}/stream/summary"
    return {
        "facts": f"{base}/facts_{kind}",
        "state": f"{base}/state_{kind}",
        "checkpoint": f"{base}/checkpoints/{kind}",
    }


# Columns and types of each state table, after the customer.
_SUM, _N = T.DecimalType(24, 2), T.LongType()
STATE_COLUMNS = {
    "activity": {"activity_date": T.DateType(), "sessions": _N, "minutes_sum": _SUM, "minutes_n": _N},
    "tickets": {"tickets": _N},
    "payments": {"failed": _N, "amount_sum": _SUM, "amount_n": _N},
}


def _sums(kind: str, rows: DataFrame, sign: int) -> DataFrame:
    """Per-customer sums of rows that are added (1) or taken off (-1)."""
    keyed = rows.where(F.col("customer_id").isNotNull()).withColumn("customer_id", norm_id("customer_id"))
    found = {
        "activity": {
            "sessions": F.count(F.lit(1)),
            "minutes_sum": F.sum(F.col("session_duration_minutes").cast("decimal(12,2)")),
            "minutes_n": F.count("session_duration_minutes"),
        },
        "tickets": {"tickets": F.count(F.lit(1))},
        "payments": {
            "failed": F.count_if(F.col("payment_status") == "FAILED"),
            "amount_sum": F.sum("amount"),
            "amount_n": F.count("amount"),
        },
    }[kind]
    by = ["customer_id", *(c for c in STATE_COLUMNS[kind] if c not in found)]
    return keyed.groupBy(*by).agg(*[(e * sign).cast(STATE_COLUMNS[kind][n]).alias(n) for n, e in found.items()])


def fold_batch(kind: str, batch: DataFrame, epoch: int, warehouse: str) -> None:
    """One micro-batch: conform, store, and add what changed to the sums."""
    _, key = FEEDS[kind]
    paths, tag = _paths(warehouse, kind), f"{kind}-{epoch}"
    conformed = CONFORM[kind](batch)

    def add_up(change: facts.Change) -> None:
        sums = _sums(kind, change.added, 1)
        if not change.withdrawn.isEmpty():
            schema = cf.accepted_rows(conformed).schema
            stored = store.read_appended(batch.sparkSession, paths["facts"], schema, exclude_batch=tag)
            gone = stored.join(change.withdrawn, [key, "created_at"], "left_semi")
            sums = sums.unionByName(_sums(kind, gone, -1))
        store.append_once(sums, paths["state"], tag)

    facts.store_conformed(conformed, paths["facts"], key, tag, add_up)


def _state(spark: SparkSession, warehouse: str, kind: str) -> DataFrame:
    """The sums of all recorded batches, totalled per customer."""
    cols = STATE_COLUMNS[kind]
    schema = T.StructType([T.StructField("customer_id", T.StringType()), *(T.StructField(c, t) for c, t in cols.items())])
    parts = store.read_appended(spark, _paths(warehouse, kind)["state"], schema)

    def totals(names: list[str]) -> list[Column]:
        return [F.sum(c).cast(cols[c]).alias(c) for c in names]

    if kind != "activity":
        return parts.groupBy("customer_id").agg(*totals(list(cols)))
    days = parts.groupBy("customer_id", "activity_date").agg(*totals(["sessions", "minutes_sum", "minutes_n"]))
    last = F.max(F.when(F.col("sessions") > 0, F.col("activity_date"))).alias("last_date")
    return days.groupBy("customer_id").agg(last, *totals(["minutes_sum", "minutes_n"]))


def current_summary(
    spark: SparkSession, dimension: DataFrame, warehouse: str, as_of: dt.date
) -> DataFrame:
    """The risk summary from the streamed state, with the nightly defaults."""
    customers = dimension.select(norm_id("customer_id").alias("customer_id"))
    for kind in STATE_COLUMNS:
        customers = customers.join(_state(spark, warehouse, kind), "customer_id", "left")
    zero = F.lit(0).cast("decimal(12,2)")

    def mean(total: str, n: str, out: str) -> Column:
        return F.coalesce(
            F.round(F.try_divide(F.col(total).cast("decimal(24,2)"), F.col(n).cast("bigint")), 2), zero
        ).cast(out)

    return customers.select(
        "customer_id",
        F.coalesce(
            F.datediff(F.lit(as_of), F.col("last_date").cast("date")), F.lit(NO_ACTIVITY_DAYS)
        ).cast("int").alias("inactivity_days"),
        F.coalesce(F.col("tickets").cast("bigint"), F.lit(0)).cast("bigint").alias("support_ticket_count"),
        F.coalesce(F.col("failed").cast("bigint"), F.lit(0)).cast("bigint").alias("failed_payments"),
        mean("amount_sum", "amount_n", "decimal(12,2)").alias("avg_monthly_spend"),
        mean("minutes_sum", "minutes_n", "decimal(10,2)").alias("avg_session_duration"),
    )


def stream_risk_summary(
    spark: SparkSession,
    feeds_dir: str,
    dimension: DataFrame,
    warehouse: str,
    as_of: dt.date,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Drain the three fact streams into the summary state; returns the summary."""
    dimension = materialize(dimension)
    for kind, (feed, _) in FEEDS.items():
        run_to_end(
            stream_feed(spark, feeds_dir, feed, max_files_per_trigger),
            lambda batch, epoch, kind=kind: fold_batch(kind, batch, epoch, warehouse),
            _paths(warehouse, kind)["checkpoint"],
        )
    return current_summary(spark, dimension, warehouse, as_of)
