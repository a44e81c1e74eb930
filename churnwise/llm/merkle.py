"""A Merkle manifest of a dataset: one root over all rows, and a proof for each.

Rows are leaves, grouped (for example by language) and ordered within their
group. Up to eight neighbours at a time are hashed into their parent until one
node of the group remains, and the groups' nodes are joined likewise.

A tree is kept as aligned subtrees of four levels, one row each. Inside one, nodes
lie in van Emde Boas order: the subtree is split at half its height, its top part
stored first and then every part below, each laid out the same way. So a path from
leaf to root stays within few neighbouring stretches whatever the size of a page.
The subtrees' roots are the leaves of the next layer, up to the last root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.operators.ordering import global_position
from churnwise.session import materialize

FAN = 8
#: Levels above the leaves in one stored subtree: 4,096 leaves at most.
HEIGHT = 4


def row_digest(columns: list[str]) -> F.Column:
    """SHA-256 of the columns, each as its length in bytes, a colon and its
    value, or a dash where it is null."""
    parts = [F.coalesce(F.concat(F.octet_length(F.col(c).cast("string")).cast("string"), F.lit(":"), F.col(c).cast("string")),
                        F.lit("-")) for c in columns]
    return F.sha2(F.concat(*parts), 256)


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree_size(levels: int) -> int:
    return (FAN**levels - 1) // (FAN - 1)


@lru_cache(maxsize=64)
def addresses(levels: int, depth: int) -> np.ndarray:
    """Where a complete tree of ``levels`` stores its nodes of one depth, from
    left to right, when it is halved again and again."""
    if levels == 1:
        return np.zeros(1, np.int64)
    top = levels // 2
    if depth < top:
        return addresses(top, depth)
    bottom = levels - top
    starts = tree_size(top) + np.arange(FAN**top) * tree_size(bottom)
    return (starts[:, None] + addresses(bottom, depth - top)[None, :]).ravel()


def heights(nodes: int) -> int:
    """Levels to climb until one of ``nodes`` neighbours remains."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // FAN), levels + 1
    return levels


def build_subtree(leaves: list[str], height: int) -> tuple[bytes, str]:
    """Hash ``leaves`` up ``height`` levels; the nodes as stored, and the root.
    Places of missing nodes stay zero."""
    stored = np.zeros((tree_size(height + 1), 32), np.uint8)
    nodes = leaves
    for depth in range(height, -1, -1):
        at = addresses(height + 1, depth)[:len(nodes)]
        stored[at] = np.frombuffer(bytes.fromhex("".join(nodes)), np.uint8).reshape(-1, 32)
        if depth:
            nodes = [_hash("".join(nodes[i:i + FAN])) for i in range(0, len(nodes), FAN)]
    return stored.tobytes(), nodes[0]


def leaf_paths(stored: bytes, height: int, leaves: int) -> list[list[tuple[str, str]]]:
    """For each leaf of a stored subtree, the siblings before and after its
    ancestor on every level, from the leaf up."""
    table = np.frombuffer(stored, np.uint8).reshape(-1, 32)
    levels, count = [], leaves
    for depth in range(height, 0, -1):
        digests = table[addresses(height + 1, depth)[:count]].tobytes().hex()
        level = []
        for node in range(count):
            run = node - node % FAN
            level.append((digests[64 * run:64 * node], digests[64 * (node + 1):64 * min(run + FAN, count)]))
        levels.append(level)
        count = -(-count // FAN)
    return [[level[leaf // FAN**up] for up, level in enumerate(levels)] for leaf in range(leaves)]


def _build(batches: Iterable[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            members, nodes = batch.column("members")[row], batch.column("nodes")[row].as_py()
            height = min(most, heights(nodes))
            stored, root = build_subtree(members.values.field("digest").to_pylist(), height)
            one = batch.slice(row, 1)
            yield pa.RecordBatch.from_arrays(
                [*one.columns, pa.array([height], pa.int32()), pa.array([stored], pa.binary()), pa.array([root])],
                names=[*one.schema.names, "height", "tree", "root"])


def grow(leaves: DataFrame, height: int = HEIGHT) -> list[DataFrame]:
    """The layers of subtrees over ``leaves`` (``tree_no``; ``place`` in it from 0;
    ``nodes``, the leaves of that tree; ``digest``; and a struct ``entry``).

    Each layer has one row a subtree, with at most ``8**height`` ``members``, and is
    written once. The last layer of a tree holds its root.
    """
    layers: list[DataFrame] = []
    size = FAN**height
    while True:
        members = F.array_sort(F.collect_list(F.struct("place", "digest", *(["entry"] if not layers else []))))
        blocks = leaves.groupBy("tree_no", F.floor(F.col("place") / size).alias("block")).agg(
            F.max("nodes").alias("nodes"), members.alias("members"))
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in blocks.schema)
        layer = materialize(blocks.mapInArrow(lambda batches: _build(batches, height), f"{schema}, height int, tree binary, root string"))
        layers.append(layer)
        leaves = layer.where(F.col("nodes") > size).select(
            "tree_no", F.col("block").alias("place"), F.ceil(F.col("nodes") / size).alias("nodes"), F.col("root").alias("digest"))
        if leaves.isEmpty():
            return layers


def tree_roots(layers: list[DataFrame], height: int = HEIGHT) -> DataFrame:
    """``tree_no`` and ``root`` of every tree."""
    return reduce(DataFrame.union, [layer.where(F.col("nodes") <= FAN**height).select("tree_no", "root") for layer in layers])


_PATH = "array<struct<before:string,after:string>>"


def _descend(batches: Iterable[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Each subtree's leaves with their whole path to the root of all."""
    for batch in batches:
        for row in batch.to_pylist():
            paths = leaf_paths(row["tree"], row["height"], row["size"])
            above = [(step["before"], step["after"]) for step in row["above"]]
            first = row["block"] * FAN**most
            full = [[{"before": b, "after": a} for b, a in (*path, *above)] for path in paths]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["tree_no"]] * len(full), pa.int64()), pa.array(range(first, first + len(full)), pa.int64()),
                 pa.array(full, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))],
                names=["tree_no", "block", "above"])


def leaves_with_paths(subtrees: DataFrame, height: int) -> DataFrame:
    """``tree_no``, place (``block``) and path ``above`` of all leaves of subtrees."""
    return subtrees.select("tree_no", "block", "height", "tree", F.size("members").alias("size"), "above").mapInArrow(
        lambda batches: _descend(batches, height), f"tree_no long, block long, above {_PATH}")


def subtree_paths(layers: list[DataFrame], above_trees: DataFrame, height: int = HEIGHT) -> DataFrame:
    """The lowest layer with the path ``above`` each subtree's root, given the path
    above every tree (``tree_no, above``)."""
    known: DataFrame | None = None
    size = FAN**height
    for layer in reversed(layers):
        tops = layer.where(F.col("nodes") <= size).join(above_trees, "tree_no")
        if known is not None:
            tops = tops.unionByName(layer.where(F.col("nodes") > size).join(known, ["tree_no", "block"]))
        if layer is layers[0]:
            return tops
        known = leaves_with_paths(tops, height)
    raise ValueError("a tree has at least one layer")


def _prove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            members = batch.column("members")[row].values
            claims = members.field("entry").field("_claimed").to_pylist()
            above = [(s["before"], s["after"]) for s in batch.column("above")[row].as_py()]
            tail = "".join(b + a for b, a in above)
            proofs, folded = [], []
            for path, node in zip(leaf_paths(batch.column("tree")[row].as_py(), batch.column("height")[row].as_py(), len(claims)), claims):
                proofs.append(_hash("".join([b + a for b, a in path]) + tail))
                for left, right in (*path, *above):
                    node = _hash(left + node + right)
                folded.append(node)
            entries = members.field("entry")
            yield pa.RecordBatch.from_arrays(
                [entries, members.field("digest"), pa.array([batch.column("tree_no")[row].as_py()] * len(claims), pa.int64()),
                 pa.array(proofs), pa.array(folded)], names=["entry", "leaf", "tree_no", "proof_sha256", "folded_root"])


def prove_rows(rows: DataFrame, group: str, order: str, leaf: str, claimed: str, height: int = HEIGHT) -> DataFrame:
    """Build the manifest of ``rows`` and check what each is ``claimed`` to be.

    ``leaf`` holds each row's digest as recorded and ``claimed`` the digest of the
    row as found later. Rows go by ``order`` within their ``group``, null first, ties
    by digest; groups by their UTF-8 bytes, null first. The other columns are kept.

    Adds ``subroot`` of the group, ``root`` of all, ``proof_sha256`` (the hash of the
    row's siblings from the leaf to the root), ``folded_root``, recomputed from
    ``claimed`` and the siblings, and ``verified``, whether that is the root.
    """
    kept = [c for c in rows.columns if c not in (leaf, claimed)]
    entry = F.struct(*[F.col(c) for c in kept], F.col(claimed).alias("_claimed"))
    slim = rows.select(F.col(group).alias("_group"), F.col(order).alias("_order"), F.col(leaf).alias("digest"), entry.alias("entry"))
    placed = materialize(global_position(slim, [F.col("_group"), F.col("_order"), F.col("digest")], "_at"))
    groups = placed.groupBy("_group").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("nodes"))
    groups = materialize(global_position(groups, [F.col("_group")], "tree_no"))
    leaves = placed.join(groups.withColumnRenamed("_group", "_tree_group"), F.col("_group").eqNullSafe(F.col("_tree_group")))
    layers = grow(leaves.select("tree_no", (F.col("_at") - F.col("_first")).alias("place"), "nodes", "digest", "entry"), height)

    # The groups' roots are the leaves of one more tree.
    roots = tree_roots(layers, height)
    crown = grow(roots.join(groups.select("tree_no", F.lit(groups.count()).alias("nodes")), "tree_no").select(
        F.lit(0).cast("long").alias("tree_no"), (F.col("tree_no") - 1).alias("place"), "nodes", F.col("root").alias("digest"),
        F.struct(F.col("tree_no").alias("group_no")).alias("entry")), height)
    spark = rows.sparkSession
    nothing = spark.range(1).select(F.col("id").alias("tree_no"), F.array().cast(_PATH).alias("above"))
    above_trees = leaves_with_paths(subtree_paths(crown, nothing, height), height).select((F.col("block") + 1).alias("tree_no"), "above")

    entry_sql = slim.schema["entry"].dataType.simpleString()
    proven = subtree_paths(layers, above_trees, height).select("tree_no", "height", "tree", "members", "above").mapInArrow(
        _prove, f"entry {entry_sql}, leaf string, tree_no long, proof_sha256 string, folded_root string")
    top = tree_roots(crown, height).select("root")
    subroots = roots.withColumnRenamed("root", "subroot").crossJoin(F.broadcast(top))  # one row
    return proven.join(subroots, "tree_no").select(
        *[F.col(f"entry.{c}").alias(c) for c in kept], "leaf", "subroot", "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
