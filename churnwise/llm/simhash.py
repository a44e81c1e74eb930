"""Near-duplicates by SimHash, found through deletion-variant signatures.

Fingerprints that differ in few bits are cut into so few segments that one
segment differs in at most one bit. Every segment is indexed once per bit
with that bit left out, so any such pair meets under an equal key, far more
selective than a whole shorter segment. Pairs that meet are then verified.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.operators.components import connected_components
from churnwise.session import materialize

#: Fingerprints under one key that are compared at once; a larger group is
#: first divided by variants of its remaining bits.
GROUP = 1 << 13


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The majority of each bit over the hashes of all word shingles, of the
    text with A-Z in lower case; 0 for a text without words."""
    import xxhash

    words = text.encode("utf-8").lower().split() if text else []  # bytes.lower changes A-Z alone
    if not words:
        return 0
    hashed = partial(xxhash.xxh64_intdigest, seed=42)
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(hashed, shingles), np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):  # bounded memory for very long texts
        bits = np.unpackbits(hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and its ``fingerprint`` as a signed 64-bit integer."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in rows.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(found)], names=["doc_id", "fingerprint"])

    return docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(run, "doc_id long, fingerprint long")


def _keys(values: np.ndarray, start: int, bits: int, segments: int) -> np.ndarray:
    """The index keys of each value, one row per value: ``bits`` bits from
    ``start`` on (going round) are cut into segments, and each segment is
    taken once without each of its bits. A key also tells segment and bit."""
    start %= 64
    turned = (values >> np.uint64(start)) | (values << np.uint64(64 - start)) if start else values
    width, found = bits // segments, []
    for k in range(segments):
        size = width if k < segments - 1 else bits - k * width
        segment = (turned >> np.uint64(k * width)) & np.uint64((1 << size) - 1)
        bit = np.arange(size, dtype=np.uint64)
        found.append((segment[:, None] & ~(np.uint64(1) << bit)) | (bit + np.uint64(64 * k) << np.uint64(size)))
    return np.concatenate(found, axis=1)


def _forest(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect whatever values are connected by ``max_bits`` or
    fewer differing bits: one fewer than there are values at most."""
    links = []
    while len(values) > 1:
        reached, values = [values[0]], values[1:]
        while reached and len(values):
            one = reached.pop()
            near = np.bitwise_count(values ^ one) <= max_bits
            links += [(one, other) for other in values[near]]
            reached += list(values[near])
            values = values[~near]
    return links


def _group_links(keys: np.ndarray, values: np.ndarray, max_bits: int) -> np.ndarray:
    """The different links within the groups of equal (sorted) keys."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
    sizes = np.diff(np.r_[starts, len(keys)])
    twos = starts[sizes == 2]
    a, b = values[twos], values[twos + 1]
    near = np.bitwise_count(a ^ b) <= max_bits
    links = [np.stack([a[near], b[near]], axis=1)]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        links.append(np.array(_forest(values[start:start + size], max_bits), np.uint64).reshape(-1, 2))
    return np.unique(np.concatenate(links), axis=0)


def similar_links(distinct: DataFrame, max_bits: int = 3, group: int = GROUP) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints in the only column of
    ``distinct`` that differ in ``max_bits`` (7 at most) or fewer bits,
    directly or through others. A group of many similar fingerprints gets a
    link for each member, not for each pair.

    Fingerprints under one key are compared within a task. A key that more
    than ``group`` of them share is divided once more, by variants of the
    bits outside its segment, which leaves too few free bits for large groups.
    """
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must lie between 0 and 7")
    segments = max(2, max_bits // 2 + 1)
    width = 64 // segments

    def entries(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(values, keys.shape[1]).view(np.int64))],
            names=["key", "value"])

    def indexed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            values = rows.column(0).to_numpy().view(np.uint64)
            yield entries(_keys(values, 0, 64, segments), values)

    def divided(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            group, values = (rows.column(c).to_numpy().view(np.uint64) for c in ("key", "value"))
            for k in range(segments):
                size = width if k < segments - 1 else 64 - k * width
                mine = (group >> np.uint64(size + 6)) == k
                keys = _keys(values[mine], k * width + size, 64 - size, segments)
                yield entries(keys * np.uint64(0x9E3779B97F4A7C15) ^ group[mine][:, None], values[mine])

    def met(batches: Iterable[pa.RecordBatch], limit: float) -> Iterator[pa.RecordBatch]:
        def out(a: np.ndarray, b: np.ndarray, key: int | None = None) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([key] * len(a), pa.int64()), *(pa.array(np.array(x).view(np.int64)) for x in (a, b))],
                names=["key", "a", "b"])

        keys, values, large = np.empty(0, np.int64), np.empty(0, np.uint64), None
        for rows in chain(batches, [None]):
            if rows is not None:
                keys = np.concatenate([keys, rows.column("key").to_numpy()])
                values = np.concatenate([values, rows.column("value").to_numpy().view(np.uint64)])
            if not len(keys):
                continue
            if large is not None:  # the rest of a group that is divided later
                n = np.searchsorted(keys, large, "right")
                yield out(values[:n], values[:n], large)
                keys, values = keys[n:], values[n:]
            # The last group may go on in the next batch.
            whole = np.searchsorted(keys, keys[-1]) if rows is not None and len(keys) else len(keys)
            links = _group_links(keys[:whole], values[:whole], max_bits)
            yield out(links[:, 0], links[:, 1])
            keys, values = keys[whole:], values[whole:]
            if len(keys) > limit:
                large = int(keys[0])
                yield out(values, values, large)
                keys, values = keys[:0], values[:0]

    def matched(dealt: DataFrame, limit: float) -> DataFrame:
        return (dealt.repartition("key").sortWithinPartitions("key")
                .mapInArrow(lambda batches: met(batches, limit), "key long, a long, b long"))

    entry = "key long, value long"
    found = materialize(matched(distinct.mapInArrow(indexed, entry), group))
    links = found.where("key IS NULL").select("a", "b")
    large = found.where("key IS NOT NULL").select("key", F.col("a").alias("value"))
    if not large.isEmpty():
        links = links.unionByName(matched(large.mapInArrow(divided, entry), float("inf")).select("a", "b"))
    return links.distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, its ``fingerprint`` in hexadecimal
    and ``component_id``, the smallest id among the documents that it is
    linked to, directly or through others, itself included.

    Documents without words (null, empty or blank text) share fingerprint 0
    and are linked like any others. Null ids are passed over when a component
    is named; one without any id is named null. Other columns are not read.
    """
    prints = materialize(fingerprints(docs, shingle, id_column, text_column))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(similar_links(distinct.select("fingerprint"), max_bits))
    linked = linked.join(distinct, linked["node"] == distinct["fingerprint"]).select("node", "component", "first_id")
    names = linked.groupBy("component").agg(F.min("first_id").alias("linked_id"))
    linked = linked.join(names, "component").select(F.col("node").alias("fingerprint"), "linked_id")
    groups = distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("linked_id", "first_id").alias("component_id"))
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """``docs`` with one document for each component: the one of smallest id.
    Documents without an id all stay."""
    groups = near_duplicates(docs, shingle, max_bits, id_column, text_column)
    dropped = groups.where("doc_id != component_id").select(F.col("doc_id").alias(id_column))
    return docs.join(dropped, id_column, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
