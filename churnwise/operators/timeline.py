"""Everything a customer did, and every action taken, as one dated history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.functions import norm_id
from churnwise.operators.ordering import sliced_by_order
from churnwise.sources import store

#: Rows are found by the least and greatest customer and date of a row group, so
#: groups are kept small.
ROW_GROUP_BYTES = 8 << 20


def customer_timeline(dimension: DataFrame, payments: DataFrame, sessions: DataFrame, tickets: DataFrame, actions: DataFrame) -> DataFrame:
    """Dated events of known customers: ``customer_id, position, happened_on, kind,
    source_id, detail``.

    Positions count from 1 by date, kind and source id. They come from one global
    order cut into slices, so a customer with a large share of all events is spread
    over many tasks. Each task returns its slices in order of customer and position.
    """
    sources = [
        (payments, "payment", F.col("transaction_date"), "transaction_id", "payment_status"),
        (sessions, "session", F.col("activity_date"), "activity_id", "feature_used"),
        (tickets, "ticket", F.col("ticket_date"), "ticket_id", "priority_level"),
        (actions, "action", F.to_date("created_at"), "intervention_id", "intervention_type"),
    ]
    events = None
    for rows, kind, date, source, detail in sources:
        part = rows.select(norm_id("customer_id").alias("customer_id"), date.alias("happened_on"), F.lit(kind).alias("kind"),
                           F.col(source).cast("string").alias("source_id"), F.col(detail).alias("detail"))
        events = part if events is None else events.unionByName(part)
    known = dimension.select(norm_id("customer_id").alias("customer_id"))
    events = events.where("happened_on IS NOT NULL").join(known, "customer_id", "left_semi")
    order = [F.col(c) for c in ("customer_id", "happened_on", "kind", "source_id", "detail")]
    sliced = sliced_by_order(events, order)
    within = F.row_number().over(Window.partitionBy("_slice", "customer_id").orderBy(*order[1:]))
    return (
        sliced.repartition(F.col("_slice")).withColumn("_rank", within)
        .join(F.broadcast(_earlier_events(sliced)), ["_slice", "customer_id"], "left")
        .select("customer_id", (F.col("_rank") + F.coalesce("_earlier", F.lit(0))).alias("position"),
                "happened_on", "kind", "source_id", "detail"))


def _earlier_events(sliced: DataFrame) -> DataFrame:
    """How many events earlier slices hold of a customer whose history goes on in a
    slice. Only a slice's first customer can be one, so there are few rows."""
    firsts = sliced.groupBy("_slice").agg(F.min("customer_id").alias("customer_id")).select("customer_id").distinct()
    counts = sliced.join(F.broadcast(firsts), "customer_id", "left_semi").groupBy("customer_id", "_slice").count()
    earlier = Window.partitionBy("customer_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("_slice", "customer_id", F.sum("count").over(earlier).alias("_earlier"))


def store_timeline(timeline: DataFrame, path: str, run_id: str) -> DataFrame:
    """Publish what ``customer_timeline`` returns, in its order of customer and date;
    returns it as stored."""
    return store.replace_snapshot(timeline, path, run_id, options={"parquet.block.size": str(ROW_GROUP_BYTES)})


def look_up(spark: SparkSession, path: str, customer_id: str, first: dt.date, last: dt.date) -> DataFrame:
    """A customer's events from ``first`` to ``last``, oldest first."""
    mine = F.col("customer_id") == customer_id.lower()
    return store.read_snapshot(spark, path).where(mine & F.col("happened_on").between(F.lit(first), F.lit(last))).orderBy("position")
