"""Key changes and deletions carried to facts, against a plain replay."""

from __future__ import annotations

import random

import pytest

from churnwise.operators import carry
from churnwise.plans import changes as jobs
from churnwise.session import warehouse_for
from churnwise.sources import store
from tests.conftest import data_dir

OUTCOMES = "seq long, op string, _old string, _new string, outcome string"


def _replay(keys: list[str], changes: list[tuple]) -> tuple[dict, list[tuple]]:
    """Where each starting record ends, and every change with its outcome."""
    at, outcomes = {k: k for k in keys}, []  # key -> name of the record there, None if inserted later
    ends = {k: k for k in keys}
    for seq, op, old, new in changes:
        if op == "INSERT":
            applied = new not in at
            if applied:
                at[new] = None
        else:
            applied = old in at and (op == "DELETE" or new == old or new not in at)
            if applied:
                record = at.pop(old)
                if op == "UPDATE":
                    at[new] = record
                if record is not None:
                    ends[record] = new if op == "UPDATE" else None
        outcomes.append((seq, op, old, new, "applied" if applied else "missing_key"))
    return ends, outcomes


@pytest.mark.parametrize("seed", range(3))
def test_final_keys_follow_every_record(spark, seed):
    pick = random.Random(seed)
    names = [f"k{n}" for n in range(12)]
    changes = []
    for seq in range(150):
        op = pick.choices(["INSERT", "UPDATE", "DELETE"], [2, 8, 1])[0]
        changes.append((seq, op, None if op == "INSERT" else pick.choice(names), None if op == "DELETE" else pick.choice(names)))
    ends, outcomes = _replay(names[:6], changes)
    pick.shuffle(outcomes)
    dimension = spark.createDataFrame([(k.upper(),) for k in names[:6]], "customer_id string")
    found = {r[0]: r[1] for r in carry.final_keys(dimension, spark.createDataFrame(outcomes, OUTCOMES)).collect()}
    assert {k: found.get(k, k) for k in names[:6]} == ends


def test_a_chain_of_many_moves(spark):
    moves = [(n, "UPDATE", f"k{n}", f"k{n + 1}", "applied") for n in range(1000)]
    dimension = spark.createDataFrame([("k0",)], "customer_id string")
    found = carry.final_keys(dimension, spark.createDataFrame(moves, OUTCOMES))
    assert [tuple(r) for r in found.collect()] == [("k0", "k1000")]


def test_facts_follow_their_customers(spark):
    facts = spark.createDataFrame([(1, "A"), (2, "b"), (3, None), (4, "other"), (5, "a")], "id long, customer_id string")
    moved = spark.createDataFrame([("a", "z"), ("b", None)], "customer_id string, final_customer_id string")
    assert sorted(map(tuple, carry.carry_to_facts(facts, moved).collect())) == [(1, "z"), (3, None), (4, "other"), (5, "z")]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_no_payment_is_left_without_its_customer(spark, name):
    folder = data_dir(name)
    rows = jobs.carry_changes_to_facts(spark, folder).collect()
    final = [r["final_customer_id"] for r in rows if r["final_customer_id"]]
    assert len(final) == len(set(final))
    stored = store.read_snapshot(spark, f"{warehouse_for(spark, folder)}/carried/transactions")
    current = jobs.apply_customer_changes(spark, folder)
    assert stored.join(current, "customer_id", "left_anti").count() == 0
    assert stored.count() == sum(r["transactions"] for r in rows if r["final_customer_id"])
