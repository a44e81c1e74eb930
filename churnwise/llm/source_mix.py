"""Mixing overlapping sources to target weights as a minimum-cost flow.

Documents are grouped by the set of sources they belong to. Their tokens are
routed to the sources' quotas at least cost, where each further repetition of
the same documents costs more than the one before; so nothing is repeated
while fresh text could fill the quota. Documents are then selected in a
seeded order until each group's share is filled.

A source that shares no document takes its quota from its own group. The others
fall into sets linked by common documents; each set has a flow of its own.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.text import WORD, text_or_empty
from churnwise.operators.components import connected_components
from churnwise.operators.ordering import global_position
from churnwise.session import materialize

#: A plan of more rows than this is joined by a shuffle instead of a broadcast.
BROADCAST_ROWS = 200_000


def word_count(text_column: str = "text") -> Column:
    """Words of a text; 0 for null."""
    return F.regexp_count(text_or_empty(text_column), F.lit(WORD)).cast("long")


def source_targets(sources: DataFrame, total: int, max_repeats: int) -> DataFrame:
    """Add ``target``: ``total`` shared out by ``weight``, no part above
    ``max_repeats`` times its source's ``size``; what is cut off there is shared
    out again. Only the amount for each unit of weight is searched for."""
    unit, most = 0.0, F.col("size") * max_repeats
    while True:
        full = most < F.col("weight") * F.lit(unit)
        row = sources.agg(F.sum(F.when(full, most)).alias("cut"), F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        found = (total - (row["cut"] or 0)) / row["weight"] if row["weight"] else math.inf
        if found <= unit or found == math.inf:
            return sources.withColumn("target", F.least(F.col("weight") * F.lit(max(unit, found)), most.cast("double")))
        unit = found


def min_cost_flow(groups: dict[tuple, int], quotas: dict[str | None, int], max_repeats: int) -> dict[tuple, int]:
    """Tokens to take from each group (a tuple of sources) so that quotas are
    filled as far as possible at the least cost. The first ``size`` tokens of
    a group cost 0 each, the next 1 each, then 2, up to ``max_repeats``.

    All that is free is taken first, diverting earlier flow where that helps,
    then all that costs 1, and so on: what a cheaper pass could not bring to a
    source, a later one does not make reachable.
    """
    members: dict = {}
    flow: dict = {source: {} for source in quotas}
    spare, left = dict.fromkeys(groups, 0), dict(quotas)
    for group in groups:
        members[group] = list(group)
    for _ in range(max_repeats):
        for group, size in groups.items():
            spare[group] += size
        while True:
            # Steps from a group with tokens to spare, over sources that give theirs back.
            depth = {g: 0 for g in groups if spare[g]}
            queue, reached = deque(depth), False
            while queue:
                node = queue.popleft()
                for near in members.get(node, ()) if isinstance(node, tuple) else flow[node]:
                    if near not in depth:
                        depth[near] = depth[node] + 1
                        reached = reached or (not isinstance(near, tuple) and left[near] > 0)
                        queue.append(near)
            if not reached:
                break
            untried = {n: iter(members[n] if isinstance(n, tuple) else list(flow[n])) for n in depth}
            for start in [g for g in groups if spare[g]]:
                path = [start]
                while path and spare[start]:
                    end = path[-1]
                    if not isinstance(end, tuple) and left[end] > 0:
                        back = [flow[path[i]].get(path[i + 1], 0) for i in range(1, len(path) - 1, 2)]
                        amount = min([spare[start], left[end], *back])
                        for i in range(0, len(path) - 1, 2):
                            flow[path[i + 1]][path[i]] = flow[path[i + 1]].get(path[i], 0) + amount
                        for i in range(1, len(path) - 1, 2):
                            flow[path[i]][path[i + 1]] -= amount
                            if not flow[path[i]][path[i + 1]]:
                                del flow[path[i]][path[i + 1]]
                        spare[start] -= amount
                        left[end] -= amount
                        if amount:
                            path = [start] if back else path[:1]
                            continue
                    step = next((n for n in untried[end] if depth.get(n) == depth[end] + 1
                                 and (isinstance(end, tuple) or flow[end].get(n))), None)
                    if step is None:
                        path.pop()
                    else:
                        path.append(step)
    return {g: max_repeats * size - spare[g] for g, size in groups.items()}


def _linked_flows(shared: DataFrame, max_repeats: int) -> DataFrame:
    """``group_no`` and ``taken`` of groups whose sources (``parts``, with number
    and target) are linked by common documents; one task for each linked set."""
    pairs = F.transform(F.sequence(F.lit(1), F.size("parts")), lambda i: F.struct(
        F.element_at("parts", 1)["source_no"].alias("a"), F.element_at("parts", i)["source_no"].alias("b")))
    links = shared.where(F.size("parts") > 1).select(F.explode(pairs).alias("link")).select("link.a", "link.b")
    sets = connected_components(links)

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        # Sources of one group alone differ from it by being plain numbers.
        names = [tuple(int(p["source_no"]) for p in parts) for parts in rows["parts"]]
        quotas = {int(p["source_no"]): round(p["target"]) for parts in rows["parts"] for p in parts}
        taken = min_cost_flow(dict(zip(names, map(int, rows["size"]))), quotas, max_repeats)
        return pd.DataFrame({"group_no": rows["group_no"], "taken": [taken[n] for n in names]})

    placed = shared.withColumn("node", F.element_at("parts", 1)["source_no"]).join(sets, "node")
    return placed.groupBy("component").applyInPandas(solve, "group_no long, taken long")


def _checked_broadcast(rows: DataFrame) -> DataFrame:
    """``rows``, to be broadcast if they are few."""
    return F.broadcast(rows) if rows.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else rows


def plan_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """How often to take documents, one row per group of sources: ``members``,
    ``repeats`` for all of its documents and ``extra_until``, the seeded order
    up to which a document is taken once more (null: none), and the sources'
    ``source_size`` and ``target``, in the order of ``members``.

    ``docs`` has ``members`` (array of sources), ``size`` and ``order``, a
    seeded number. Sources take the weights in turn, ordered by code point,
    null last.
    """
    groups = materialize(docs.groupBy("members").agg(F.sum("size").alias("size")).withColumn("group_no", F.monotonically_increasing_id()))
    parts = groups.select("group_no", F.posexplode("members").alias("place", "source"), "size", (F.size("members") > 1).alias("shared"))
    sources = parts.groupBy("source").agg(F.sum("size").alias("size"), F.max("shared").alias("shared"))
    sources = global_position(sources, [F.col("source").isNull(), F.col("source")], "source_no")
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("source_no") - 1) % len(weights) + 1).cast("int"))
    total = groups.agg(F.sum("size")).first()[0] or 0
    sources = source_targets(materialize(sources.withColumn("weight", turn)), total, max_repeats)
    of_source = sources.select(F.col("source").alias("named"), "source_no", F.col("size").alias("source_size"), "target", F.col("shared").alias("linked"))
    known = parts.join(of_source, F.col("source").eqNullSafe(F.col("named"))).groupBy("group_no", "size").agg(
        F.array_sort(F.collect_list(F.struct("place", "source_no", "source_size", "target"))).alias("parts"), F.max("linked").alias("linked"))
    known = materialize(known)
    own = F.least(F.rint(F.col("parts")[0]["target"]).cast("long"), max_repeats * F.col("size"))
    flows = known.where("NOT linked").select("group_no", own.alias("taken"))
    if not (shared := known.where("linked")).isEmpty():
        flows = flows.unionByName(_linked_flows(shared, max_repeats))
    share = F.when(F.col("size") > 0, F.col("taken"))
    plan = materialize(groups.join(known.drop("size"), "group_no", "left").join(flows, "group_no", "left").select(
        "members", F.coalesce(F.floor(share / F.col("size")), F.lit(0)).alias("repeats"), F.coalesce(share % F.col("size"), F.lit(0)).alias("rest"),
        F.col("parts.source_size").alias("source_size"), F.col("parts.target").alias("target")))

    # The seeded order is cut into 65,536 slices; only the slice in which a
    # group's share ends is looked at document by document.
    partly = plan.where("rest > 0").select(F.col("members").alias("group"), "rest")
    sliced = docs.join(_checked_broadcast(partly), F.col("members").eqNullSafe(F.col("group"))).withColumn("slice", F.shiftright("order", 48))
    so_far = Window.partitionBy("group").orderBy("slice")
    ends = (sliced.groupBy("group", "slice", "rest").agg(F.sum("size").alias("size"))
            .withColumn("until", F.sum("size").over(so_far))
            .where("until > rest AND until - size <= rest")
            .select(F.col("group").alias("ended"), F.col("slice").alias("last_slice"), (F.col("until") - F.col("size")).alias("before")))
    last = sliced.join(ends, F.col("group").eqNullSafe(F.col("ended")) & (F.col("slice") == F.col("last_slice")))
    until = F.col("before") + F.sum("size").over(Window.partitionBy("group").orderBy("order"))
    cuts = (last.withColumn("until", until)
            # A document that crosses the line is taken if more than half of it lies before.
            .withColumn("inside", F.col("until") - F.col("size") / 2 <= F.col("rest"))
            .groupBy("group").agg(F.max(F.when(F.col("inside"), F.col("order"))).alias("inside_until"),
                                  F.min("last_slice").alias("last_slice"))
            .select("group", F.coalesce("inside_until", F.shiftleft(F.col("last_slice").cast("long"), 48) - 1).alias("extra_until")))
    return plan.join(cuts, F.col("members").eqNullSafe(F.col("group")), "left").drop("group", "rest")


def mix_sources(docs: DataFrame, members: Column, size: Column, row_id: Column,
                weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, seed: int = 7) -> DataFrame:
    """``doc`` (a struct of the columns of ``docs``), ``size``, ``copies``
    (how often the mix takes it), ``source_size`` and ``target``.

    ``members`` is the array of a document's sources; null is a source too.
    A source whose documents all have size 0 gets none of them. The same ids,
    sizes and seed give the same mix; rows that share an id are taken alike.
    An empty table gives no rows.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       F.array_sort(F.array_distinct(members)).alias("members"), size.alias("size"),
                       F.xxhash64(F.lit(seed), row_id).alias("order"))
    plan = plan_mix(materialize(rows.drop("doc")), weights, max_repeats).withColumnRenamed("members", "planned")
    extra = F.coalesce((F.col("order") <= F.col("extra_until")).cast("long"), F.lit(0))
    # If the plan is small, texts need not move to meet it.
    return rows.join(_checked_broadcast(materialize(plan)), F.col("members").eqNullSafe(F.col("planned"))).select(
        "doc", "size", (F.col("repeats") + extra).alias("copies"), "source_size", "target")


def resample(docs: DataFrame, source_column: str = "source", text_column: str = "text", id_column: str = "doc_id",
             weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, seed: int = 7) -> DataFrame:
    """``docs`` as the mix takes them: some rows once, some several times,
    some not at all; all columns unchanged."""
    mixed = mix_sources(docs, F.array(source_column), word_count(text_column), F.col(id_column), weights, max_repeats, seed)
    taken = mixed.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return taken.select(*[F.col("doc").getField(c).alias(c) for c in docs.columns])
