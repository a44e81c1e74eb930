"""Nearest neighbours by cosine, through binary codes indexed in parts.

A rotation learned from a sample turns each vector into a code whose bits differ
in few places where vectors point the same way. Codes are cut into parts, and each
part has its own index. Two codes that differ in at most ``radius`` bits differ in
at most their share of it in some part, so probing every part for all values that
near finds every such code; those found are ranked by the vectors themselves.

The radius is measured, not guessed: a sample of vectors is compared with all rows,
and the radius is what holds the wanted share of their true neighbours. Queries
that find too few neighbours within it search again with twice the radius.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.session import materialize

#: Bytes of vectors that one task indexes at a time.
BLOCK_BYTES = 1 << 28
#: Blocks at least, so that small tables use several tasks.
FEWEST_BLOCKS = 16


def learn_rotation(sample: np.ndarray, bits: int, rounds: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Centre and rotation whose signs lose least of the sample: principal axes,
    then turned in rounds towards the nearest corners of a cube."""
    centre = sample.mean(axis=0)
    spread = np.linalg.eigh(np.cov(sample - centre, rowvar=False).reshape(sample.shape[1], -1))[1][:, ::-1][:, :bits]
    flat = (sample - centre) @ spread
    turn = np.linalg.qr(np.random.default_rng(7).normal(size=(bits, bits)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
        turn = (left @ right).T
    return centre, spread @ turn


def binary_codes(units: np.ndarray, centre: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    signs = (units - centre) @ rotation > 0
    return signs @ (np.uint64(1) << np.arange(signs.shape[1], dtype=np.uint64))


def _values_within(width: int, radius: int) -> np.ndarray:
    values = np.arange(1 << width, dtype=np.uint64)
    return values[np.bitwise_count(values) <= radius]


def plan_parts(bits: int, radius: int, rows: int) -> list[tuple[int, int, int]]:
    """``(shift, width, radius)`` of each part, as cheap to probe as possible. If a
    code differs in ``parts * near + rest`` bits, then it differs in at most ``near``
    in one of the first ``rest + 1`` parts, or in fewer in one of the others."""
    best, plan = math.inf, []
    for parts in range(-(-bits // 16), bits + 1):
        near, rest = divmod(radius, parts)
        edges = [bits * i // parts for i in range(parts + 1)]
        parts_now = [(a, b - a, min(near - (i > rest), b - a)) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
        parts_now = [p for p in parts_now if p[2] >= 0]
        cost = sum(sum(math.comb(w, d) for d in range(r + 1)) * (1 + rows / 2**w) for _, w, r in parts_now)
        if cost < best:
            best, plan = cost, parts_now
    return plan


class CodeIndex:
    """All codes of a block, sorted once for each part."""

    def __init__(self, codes: np.ndarray, bits: int, radius: int) -> None:
        self.codes, self.radius, self.parts = codes, radius, []
        for shift, width, near in plan_parts(bits, radius, len(codes)):
            values = (codes >> np.uint64(shift)) & np.uint64((1 << width) - 1)
            order = np.argsort(values, kind="stable").astype(np.int32)
            starts = np.searchsorted(values[order], np.arange((1 << width) + 1, dtype=np.uint64))
            self.parts.append((np.uint64(shift), np.uint64((1 << width) - 1), _values_within(width, near), order, starts))

    def within(self, code: np.uint64) -> np.ndarray:
        """Places of all codes that differ from ``code`` in at most ``radius`` bits."""
        found = []
        for shift, mask, changes, order, starts in self.parts:
            probes = (((code >> shift) & mask) ^ changes).astype(np.int64)
            first, sizes = starts[probes], starts[probes + 1] - starts[probes]
            ends = np.cumsum(sizes)
            places = order[np.repeat(first - ends + sizes, sizes) + np.arange(ends[-1])]
            found.append(places[np.bitwise_count(self.codes[places] ^ code) <= self.radius])
        return np.unique(np.concatenate(found))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _units(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def distinct_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Each different vector once, with its ``k + 1`` smallest ids: no query needs
    more of its copies. Rows without an id, and vectors that are null, zero or hold
    null or non-finite values, take no part; nor do those of a rare length."""
    embedding = F.col("embedding")
    sound = (F.col("vec_id").isNotNull() & ~F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
             & F.exists(embedding, lambda x: x != 0))
    rows = vectors.select("vec_id", "embedding").where(sound)
    size = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    place = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    few = rows.where(F.size("embedding") == (size["size"] if size else 0)).withColumn("place", place).where(F.col("place") <= k + 1)
    return few.groupBy("embedding").agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))


def measured_radius(distinct: DataFrame, sample: np.ndarray, centre: np.ndarray, rotation: np.ndarray, k: int, share: float) -> int:
    """Bits within which ``share`` of the sample's true neighbours lie, found by
    comparing the sample with every row."""
    sample_codes, size = binary_codes(sample, centre, rotation), sample.shape[1]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _units(_matrix(batch.column(0), size))
            scores, codes = sample @ units.T, binary_codes(units, centre, rotation)
            scores[scores > 1 - 1e-12] = -2  # the vector itself
            top = np.argsort(-scores, axis=1)[:, :k]
            bits = np.bitwise_count(codes[top] ^ sample_codes[:, None]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(sample)), top.shape[1])), pa.array(np.take_along_axis(scores, top, 1).ravel()),
                 pa.array(bits.ravel())], names=["sample", "score", "bits"])

    near = distinct.select("embedding").mapInArrow(run, "sample long, score double, bits int").where("score > -2")
    best = near.withColumn("rank", F.row_number().over(Window.partitionBy("sample").orderBy(F.desc("score"), "bits")))
    return best.where(F.col("rank") <= k).agg(F.percentile("bits", share)).first()[0]


def _search(batches: Iterable[pa.RecordBatch], size: int, centre: np.ndarray, rotation: np.ndarray, radius: int, k: int
            ) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors, each followed by the queries that it must answer."""
    held: list[tuple] = []
    index, units, ids, block = None, None, None, None
    for batch in batches:
        blocks, asks = (batch.column(c).to_numpy() for c in ("block", "asks"))
        edges = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(asks) != 0)) + 1
        out: list[tuple] = []
        for start, end in zip([0, *edges], [*edges, len(blocks)]):
            vectors = _matrix(batch.column("embedding").slice(start, end - start), size)
            if not asks[start]:
                if index is not None or blocks[start] != block:
                    held, index, block = [], None, blocks[start]
                held.append((vectors, batch.column("ids").slice(start, end - start)))
                continue
            if blocks[start] != block:
                continue  # a block without vectors
            if index is None:
                units = np.concatenate([v for v, _ in held])
                ids = pa.chunked_array([i for _, i in held])
                held = []
                codes = np.concatenate([binary_codes(_units(units[i:i + 65536]), centre, rotation) for i in range(0, len(units), 65536)])
                index = CodeIndex(codes, rotation.shape[1], radius)
            wide = _units(vectors)
            names = batch.column("query_id").slice(start, end - start).to_pylist()
            for name, unit, code in zip(names, wide, binary_codes(wide, centre, rotation)):
                near = index.within(code)
                if not len(near):
                    continue
                found = units[near].astype(np.float64)
                scores = (found @ unit) / np.sqrt(np.einsum("ij,ij->i", found, found))
                if len(near) > k + 1:
                    least = np.partition(scores, -k - 1)[-k - 1]
                    near, scores = near[scores >= least], scores[scores >= least]
                pairs = [(-s, i) for s, place in zip(scores.tolist(), near.tolist()) for i in ids[place].as_py() if i != name]
                out += [(name, i, -s) for s, i in sorted(set(pairs))[:k]]
        if out:
            columns = zip(*out)
            yield pa.RecordBatch.from_arrays([pa.array(next(columns), pa.int64()), pa.array(next(columns), pa.int64()),
                                              pa.array(next(columns), pa.float64())], names=["query_id", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, share: float = 0.97, bits: int = 64,
                    sample_rows: int = 8192, measured_rows: int = 256) -> DataFrame:
    """The ``k`` nearest other rows of every query row in ``vectors`` (``vec_id,
    embedding``; other columns are ignored), by cosine.

    ``share`` of the true neighbours lie within the radius searched; the rotation is
    learned from ``sample_rows`` vectors and the radius measured with
    ``measured_rows`` of them against all rows. Returns ``query_id, rank, vec_id,
    score``: nearest first, ties to the smaller id, fewer rows if there are fewer
    others. Of query rows with the same id, the least vector asks.
    """
    spark, empty = vectors.sparkSession, "query_id long, rank int, vec_id long, score double"
    distinct = materialize(distinct_vectors(vectors, k))
    sample = distinct.select("embedding").orderBy(F.xxhash64("embedding")).limit(sample_rows).toPandas()["embedding"]
    if not len(sample):
        return spark.createDataFrame([], empty)
    units = _units(np.stack(sample.to_numpy()))
    size = units.shape[1]
    centre, rotation = learn_rotation(units, min(bits, size, 64)) if len(units) > 1 else (np.zeros(size), np.eye(size)[:, :64])
    radius = measured_radius(distinct, units[:measured_rows], centre, rotation, k, share)
    radius = rotation.shape[1] if radius is None else math.ceil(radius)

    blocks = max(FEWEST_BLOCKS, math.ceil(distinct.count() * size * 4 / BLOCK_BYTES))
    stored = distinct.select(
        F.pmod(F.xxhash64("embedding"), F.lit(blocks)).cast("int").alias("block"), F.lit(None).cast("long").alias("query_id"), "embedding", "ids")
    queries = vectors.where(is_query).join(distinct.select("embedding"), "embedding", "left_semi").groupBy(
        F.col("vec_id").alias("query_id")).agg(F.min("embedding").alias("embedding")).where("query_id IS NOT NULL")
    asking, answers = materialize(queries), []
    while True:
        asked = asking.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "query_id", "embedding",
                              F.lit(None).cast("array<long>").alias("ids"))
        dealt = stored.unionByName(asked).repartition(4 * blocks, "block").sortWithinPartitions("block", "query_id")
        found = dealt.withColumn("asks", F.col("query_id").isNotNull().cast("int")).mapInArrow(
            lambda batches, radius=radius: _search(batches, size, centre, rotation, radius, k), "query_id long, vec_id long, score double")
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        ranked = materialize(found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
        if radius >= rotation.shape[1]:
            answers.append(ranked)
            break
        full = ranked.where(F.col("rank") == k).select("query_id")
        answers.append(ranked.join(full, "query_id", "left_semi"))
        asking = materialize(asking.join(full, "query_id", "left_anti"))
        if asking.isEmpty():
            break
        radius = min(2 * radius + 1, rotation.shape[1])
    result = answers[0]
    for more in answers[1:]:
        result = result.unionByName(more)
    return result
