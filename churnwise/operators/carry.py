"""Carrying changes of customer keys, and deletions, through to stored facts.

A customer's record may move from key to key any number of times. Its moves form
a chain in which every step knows only the next one. Each round lets all steps
skip to where their next step leads, so a chain of n moves takes about log2(n)
rounds, and no chain is ever walked in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions import norm_id
from churnwise.operators.changes import APPLIED
from churnwise.session import materialize


def _departures(outcomes: DataFrame) -> DataFrame:
    """``seq, key, to, next`` of every applied change that takes a record away from
    its key: ``to`` is the new key, NULL for a delete, and ``next`` the seq of the
    change that takes the record away from there, NULL if none does."""
    leaves = outcomes.where(F.col("outcome") == APPLIED).where(
        (F.col("op") == "DELETE") | ((F.col("op") == "UPDATE") & (F.col("_old") != F.col("_new")))
    ).select("seq", F.col("_old").alias("key"), F.when(F.col("op") == "UPDATE", F.col("_new")).alias("to"))
    # A key holds one record at a time, so what leaves it next after an arrival
    # is the record that arrived.
    events = leaves.select("key", "seq", F.lit(True).alias("leaves")).unionByName(
        leaves.where("to IS NOT NULL").select(F.col("to").alias("key"), "seq", F.lit(False).alias("leaves"))
    )
    later = Window.partitionBy("key").orderBy(F.col("seq").desc()).rowsBetween(Window.unboundedPreceding, -1)
    leaving = F.last(F.when(F.col("leaves"), F.col("seq")), ignorenulls=True).over(later)
    arrivals = events.withColumn("next", leaving).where("NOT leaves AND next IS NOT NULL").select("seq", "next")
    return leaves.join(arrivals, "seq", "left")


def final_keys(dimension: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``customer_id, final_customer_id`` of every customer of ``dimension`` whose
    record leaves its key, given the outcomes of all changes; the final key is NULL
    if the record was deleted. Records inserted later under a freed key have no row."""
    steps = materialize(_departures(outcomes).select("seq", "key", "to", "next"))
    # Nothing can take a customer's key before the customer has left it.
    first = steps.groupBy(F.col("key").alias("customer_id")).agg(F.min("seq").alias("seq")).join(
        dimension.select(norm_id("customer_id").alias("customer_id")), "customer_id", "left_semi"
    )
    links = steps.select("seq", "to", "next")
    while links.where("next IS NOT NULL").limit(1).count():
        ahead = links.select(F.col("seq").alias("next"), F.col("to").alias("_to"), F.col("next").alias("_next"))
        moved = F.col("next").isNotNull()
        links = materialize(links.join(ahead, "next", "left").select(
            "seq",
            F.when(moved, F.col("_to")).otherwise(F.col("to")).alias("to"),
            F.col("_next").alias("next"),
        ))
    return first.join(links, "seq").select("customer_id", F.col("to").alias("final_customer_id"))


def carry_to_facts(facts: DataFrame, moved: DataFrame) -> DataFrame:
    """``facts`` under their customers' final keys, without those of deleted
    customers. Rows of other ids, or without one, stay as they are."""
    keys = moved.select(F.col("customer_id").alias("_from"), "final_customer_id")
    joined = facts.join(keys, norm_id(facts["customer_id"]) == F.col("_from"), "left")
    kept = joined.where("_from IS NULL OR final_customer_id IS NOT NULL")
    return kept.withColumn("customer_id", F.coalesce("final_customer_id", "customer_id")).select(*facts.columns)
