"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every
    node of the two columns of ``links``, whatever they are called.

    Each step points every node's larger neighbours, then its smaller ones,
    at the smallest node in its neighbourhood, so chains shrink by about half
    a step and groups end as stars (the large-star, small-star method). Links
    stay distributed; each step writes them once. Links with a null end and
    links of a node to itself are ignored.
    """
    first, second = links.columns
    pairs = links.select(F.greatest(first, second).alias("node"), F.least(first, second).alias("component"))
    pairs = materialize(pairs.where(
        F.col(first).isNotNull() & F.col(second).isNotNull() & (F.col("node") != F.col("component"))).distinct())
    before = None
    while True:
        print_of = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "component"))).first()
        if print_of == before or not print_of[0]:
            return pairs.unionByName(pairs.select(F.col("component").alias("node"), "component")).distinct()
        before = print_of
        pairs = materialize(_to_smallest(_to_smallest(pairs, larger=True), larger=False))


def _to_smallest(pairs: DataFrame, larger: bool) -> DataFrame:
    """One half step: relink each node's larger (or smaller) neighbours and
    the node itself to the smallest node around it."""
    around = pairs.toDF("node", "other")
    if larger:
        around = around.unionByName(pairs.select(F.col("component").alias("node"), F.col("node").alias("other")))
    lowest = around.groupBy("node").agg(F.min("other").alias("lowest"))
    lowest = lowest.select("node", F.least("node", "lowest").alias("lowest"))
    linked = around.join(lowest, "node")
    if larger:
        linked = linked.where(F.col("other") > F.col("node")).select(F.col("other").alias("node"), "lowest")
    else:
        linked = linked.select(F.col("other").alias("node"), "lowest").unionByName(lowest)
    return linked.where(F.col("node") != F.col("lowest")).toDF("node", "component").distinct()
