"""The Merkle manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from churnwise.llm import merkle


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf its siblings from the bottom up."""
    at, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for leaf, node in enumerate(at):
            run = node - node % 8
            proofs[leaf] += nodes[run:node] + nodes[node + 1:run + 8]
        at = [node // 8 for node in at]
        nodes = [h(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def plain(rows: list[tuple]) -> dict:
    groups: dict = {}
    for lang, doc, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(lang, []).append((doc, leaf))
    trees = {lang: climb([leaf for _, leaf in members]) for lang, members in groups.items()}
    root, over = climb([tree[0] for tree in trees.values()])
    return {(lang, doc, leaf): (subroot, root, h(*proof, *above))
            for (lang, members), (subroot, proofs), above in zip(groups.items(), trees.values(), over)
            for (doc, leaf), proof in zip(members, proofs)}


@pytest.mark.parametrize("height", [1, 2, 4])
def test_roots_and_proofs(spark, height):
    pick = random.Random(height)
    sizes = {None: 3, "en": 700, "é": 65, "de": 64, "zh": 1, "": 9, **{f"x{i}": 2 for i in range(20)}}
    rows = [(lang, pick.choice([i, None] if i < 2 else [i]), h(str(pick.random()))) for lang, n in sizes.items() for i in range(n)]
    given = spark.createDataFrame(rows, "lang string, doc_id long, leaf string").repartition(4)
    given = given.withColumn("claimed", F.when(F.col("doc_id") % 3 == 0, F.sha2("leaf", 256)).otherwise(F.col("leaf")))
    found = merkle.prove_rows(given, "lang", "doc_id", "leaf", "claimed", height).collect()
    assert {(r.lang, r.doc_id, r.leaf): (r.subroot, r.root, r.proof_sha256) for r in found} == plain(rows)
    assert len(found) == len(rows)
    assert all(r.verified == (r.doc_id is None or r.doc_id % 3 != 0) == (r.folded_root == r.root) for r in found)


def test_no_rows_and_one_row(spark):
    one = spark.createDataFrame([(None, 1, h("a"), h("a"))], "lang string, doc_id long, leaf string, claimed string")
    found = merkle.prove_rows(one, "lang", "doc_id", "leaf", "claimed").first()
    assert (found.subroot, found.root, found.proof_sha256, found.verified) == (h("a"), h("a"), h(""), True)
    assert merkle.prove_rows(one.limit(0), "lang", "doc_id", "leaf", "claimed").count() == 0


def test_row_digest(spark):
    rows = spark.createDataFrame([(1, "Größe"), (None, None)], "n long, text string")
    assert [r[0] for r in rows.select(merkle.row_digest(["n", "text"])).collect()] == [h("1:1", "7:Größe"), h("--")]


def test_nodes_have_their_own_places():
    for levels in range(1, 6):
        places = sorted(p for depth in range(levels) for p in merkle.addresses(levels, depth).tolist())
        assert places == list(range(merkle.tree_size(levels)))
