"""Vector search against comparing every pair."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from churnwise.llm import vector_search as vs

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(rows: dict, k: int) -> dict:
    ids = sorted(rows)
    units = np.array([rows[i] for i in ids], np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    nearest = {}
    for at, name in enumerate(ids):
        if name % 50 == 0:
            scores = units @ units[at]
            nearest[name] = sorted((-round(s, 9), i) for s, i in zip(scores, ids) if i != name)[:k]
    return nearest


def test_neighbours_of_clustered_and_repeated_vectors(spark):
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(20, 24))
    rows = {i: (centres[i % 20] + 0.3 * pick.normal(size=24)).tolist() for i in range(3000)}
    rows |= {i: rows[50] for i in range(3000, 3400)}  # many copies of one vector
    rows[3450] = (-10 * centres.sum(axis=0)).tolist()  # far from all others
    odd = [(None, rows[1]), (9001, None), (9050, [0.0] * 24), (9002, [math.nan] * 24), (9003, [1.0, None] * 12), (9004, [math.inf] * 24),
           (9005, []), (9100, [1.0, 2.0])]
    given = spark.createDataFrame([(i, v, 1) for i, v in [*rows.items(), *odd, (50, rows[50])]], SCHEMA).repartition(5)
    found: dict = {}
    for r in vs.nearest_vectors(given, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((-round(r.score, 9), r.vec_id))
    want = plain(rows, 5)
    assert found.keys() == want.keys() and all(len(v) == 5 for v in found.values())
    assert found[50] == want[50] == [(-1.0, i) for i in range(3000, 3005)]
    assert sum(len(set(found[q]) & set(want[q])) for q in want) >= 0.9 * 5 * len(want)


def test_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0], 0), (1, [1.0, 1.0], 0), (2, [-1.0, 0.0], 0)], SCHEMA)
    found = vs.nearest_vectors(rows, F.col("vec_id") % 50 == 0).orderBy("rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id, round(r.score, 6)) for r in found] == [(0, 1, 1, 0.707107), (0, 2, 2, -1.0)]
    assert vs.nearest_vectors(rows.limit(1), F.col("vec_id") % 50 == 0).count() == 0
    assert vs.nearest_vectors(rows.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_index_finds_every_code_within_the_radius():
    pick = np.random.default_rng(1)
    codes = pick.integers(0, 2**63, 4000, dtype=np.uint64) & pick.integers(0, 2**63, 4000, dtype=np.uint64)
    for radius in (0, 3, 9, 20, 27, 64):
        index = vs.CodeIndex(codes, 64, radius)
        for code in codes[:20]:
            assert index.within(code).tolist() == np.flatnonzero(np.bitwise_count(codes ^ code) <= radius).tolist()
