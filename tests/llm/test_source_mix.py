"""Mixing sources against plain versions."""

from __future__ import annotations

import collections
import random

from pyspark.sql import functions as F

from churnwise.llm import source_mix


def plain_flow(groups: dict, quotas: dict, most: int) -> tuple[int, int]:
    """Tokens brought and their cost, one token at a time over the cheapest path."""
    flow, taken, left, cost = collections.Counter(), dict.fromkeys(groups, 0), dict(quotas), 0
    while True:
        price = {g: (taken[g] // size, (g,)) for g, size in groups.items() if size and taken[g] < most * size}
        for _ in range(2 * len(groups) + 2):
            for g in groups:
                for s in g:
                    if g in price and price[g][0] < price.get(s, (99,))[0]:
                        price[s] = (price[g][0], (*price[g][1], s))
                    if flow[g, s] and s in price and price[s][0] < price.get(g, (99,))[0]:
                        price[g] = (price[s][0], (*price[s][1], g))
        open_sources = [s for s in quotas if left[s] and s in price]
        if not open_sources:
            return sum(taken.values()), cost
        end = min(open_sources, key=lambda s: price[s][0])
        path = price[end][1]
        for a, b in zip(path, path[1:]):
            flow[(a, b) if isinstance(a, tuple) else (b, a)] += 1 if isinstance(a, tuple) else -1
        taken[path[0]] += 1
        left[end] -= 1
        cost += price[end][0]


def test_flow_is_cheapest():
    pick = random.Random(3)
    for _ in range(150):
        names = "abcd"[:pick.randint(1, 4)]
        groups = {tuple(sorted(pick.sample(names, pick.randint(1, len(names))))): pick.randint(0, 6) for _ in range(5)}
        quotas = {s: pick.randint(0, 20) for s in names}
        taken = source_mix.min_cost_flow(groups, quotas, 3)
        cost = sum(sum(min(max(taken[g] - k * size, 0), size) * k for k in range(3)) for g, size in groups.items())
        assert (sum(taken.values()), cost) == plain_flow(groups, quotas, 3)


def test_targets(spark):
    rows = spark.createDataFrame([(100, 5.0), (10, 5.0), (100, 1.0)], "size long, weight double")
    assert [r.target for r in source_mix.source_targets(rows, 210, 3).collect()] == [150.0, 30.0, 30.0]
    small = source_mix.source_targets(rows.where("size = 10"), 10, 3).collect()
    assert [r.target for r in small] == [10.0]


def test_overlapping_sources(spark):
    """Two linked sets, a source of its own and one without words."""
    pick = random.Random(8)
    kinds = [["a"], ["a", "b"], ["b"], ["c", "d"], ["d", None], ["e"]]
    rows = [(i, kinds[i % 6], pick.randint(1, 30)) for i in range(3000)] + [(3000, ["z"], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, sources array<string>, n long")
    found = source_mix.mix_sources(docs, F.col("sources"), F.col("n"), F.col("doc_id")).select("doc.*", "copies", "target").collect()
    assert len(found) == len(rows) and all(0 <= r.copies <= 3 for r in found)
    target = {s: t for r in found for s, t in zip(sorted(r.sources, key=lambda s: (s is None, s or "")), r.target)}
    total = sum(n for _, _, n in rows)
    assert abs(sum(r.copies * r.n for r in found) - min(total * 3, sum(target.values()))) < 200


def test_very_many_sources(spark):
    """100,000 sources, and none is left out."""
    docs = spark.range(300_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 100_000).alias("source"),
                                       F.lit("one two three").alias("text"))
    mixed = source_mix.mix_sources(docs, F.array("source"), source_mix.word_count(), F.col("doc_id"))
    row = mixed.agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.count(F.lit(1)).alias("n"), F.max("copies").alias("most")).first()
    assert row.n == 300_000 and abs(row.taken - 900_000) < 150_000 and row.most <= 3


def test_resampled_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "s", 7), (2, None, None, 8), (None, "c", "s", 9), (1, "a b", "s", 7)],
                                 "doc_id long, text string, source string, size int")
    kept = source_mix.resample(docs)
    assert kept.columns == docs.columns and {tuple(r) for r in kept.collect()} <= {tuple(r) for r in docs.collect()}
    assert source_mix.resample(docs.limit(0)).count() == 0
