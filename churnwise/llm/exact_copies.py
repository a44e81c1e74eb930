"""Exact duplicates found by inserting whole texts into compressed tries.

Every task first merges the copies among its own rows in a Patricia trie, so
a text that makes up a third of the corpus leaves each task once. The merged
texts are dealt out by length and content hash, and tries over those
partitions name the final owner of each text. Texts are compared byte by
byte; the hash only decides where they meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.llm.text import text_or_empty

#: Bytes of text that a trie holds before it hands over its largest subtrees,
#: and what a string costs beside its text.
TRIE_BYTES, _NODE_BYTES = 64 << 20, 200


class _Node:
    __slots__ = ("label", "children", "owner")

    def __init__(self, label: bytes, children: dict | None = None, owner: tuple | None = None) -> None:
        self.label, self.children, self.owner = label, children or {}, owner


def _shared(label: bytes, data: bytes, at: int) -> int:
    """Length of the common prefix of ``label`` and ``data`` from ``at``."""
    low, high = 0, len(label)
    while low < high:
        middle = (low + high + 1) // 2
        if data.startswith(label[:middle], at):
            low = middle
        else:
            high = middle - 1
    return low


class TextTrie:
    """Byte strings to ``(id, copies, row)``; the preferred id owns a string."""

    def __init__(self, largest: bool) -> None:
        self.root, self.bytes, self.largest = _Node(b""), 0, largest

    def _prefer(self, a: tuple, b: tuple) -> tuple:
        if a[0] is None or b[0] is None:  # a null id owns a text only if there is no other
            first = a if b[0] is None else b
        else:
            first = a if (a[0] >= b[0] if self.largest else a[0] <= b[0]) else b
        return first[0], a[1] + b[1], first[2]

    def insert(self, data: bytes, owner: tuple) -> None:
        node, at = self.root, 0
        while at < len(data):
            child = node.children.get(data[at])
            if child is None:
                node.children[data[at]] = _Node(data[at:], owner=owner)
                self.bytes += len(data) + _NODE_BYTES
                return
            if not data.startswith(child.label, at):
                cut = _shared(child.label, data, at)
                upper = _Node(child.label[:cut], {child.label[cut]: child})
                child.label = child.label[cut:]
                node.children[data[at]] = child = upper
            at += len(child.label)
            node = child
        if node.owner is None:
            node.owner = owner
            self.bytes += len(data) + _NODE_BYTES
        else:
            node.owner = self._prefer(node.owner, owner)

    def take(self, node: _Node | None = None) -> Iterator[tuple[bytes, tuple]]:
        """The strings below ``node`` (default: all) with their owners."""
        stack = [(b"", node or self.root)]
        while stack:
            prefix, node = stack.pop()
            text = prefix + node.label
            if node.owner is not None:
                yield text, node.owner
            stack.extend((text, child) for child in node.children.values())

    def spill(self) -> Iterator[tuple[bytes, tuple]]:
        """Cut off the root's largest subtrees, half of the trie at least,
        and return their strings."""
        taken = {first: list(self.take(child)) for first, child in self.root.children.items()}
        size = {first: sum(len(text) + _NODE_BYTES for text, _ in found) for first, found in taken.items()}
        half = self.bytes // 2
        for first in sorted(size, key=size.get, reverse=True):
            if self.bytes <= half:
                break
            self.bytes -= size[first]
            del self.root.children[first]
            yield from taken[first]


def _batches(found: Iterable[tuple[bytes, tuple]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in Arrow batches of a bounded number of text bytes."""
    rows, size = [], 0

    def batch() -> pa.RecordBatch:
        texts, owners = zip(*rows)
        return pa.RecordBatch.from_arrays([
            pa.array([t.decode("utf-8") for t in texts], schema.field("text").type),
            pa.array([o[0] for o in owners], schema.field("owner").type),
            pa.array([o[1] for o in owners], schema.field("copies").type),
            pa.array([o[2] for o in owners], schema.field("row").type),
            pa.array([hashlib.sha256(t).hexdigest() for t in texts], schema.field("sha256").type),
        ], schema=schema)

    for text, owner in found:
        rows.append((text, owner))
        size += len(text) + 100
        if size > 8 << 20:
            yield batch()
            rows, size = [], 0
    if rows:
        yield batch()


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bytes, tuple]]:
    for batch in batches:
        named = dict(zip(batch.schema.names, batch.columns))
        for text, owner, copies, row in zip(named["text"], named["owner"], named["copies"], named["row"]):
            yield text.as_py().encode("utf-8"), (owner.as_py(), copies.as_py(), row.as_py())


def distinct_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   largest: bool = False, carry: bool = False, partitions: int | None = None) -> DataFrame:
    """One row per different text: ``text``, ``owner`` (its smallest id, or
    its largest), ``copies``, ``sha256`` and ``row``, the owner's other
    columns if ``carry`` is set.

    A null text equals an empty one. A null id owns a text only if no copy
    has an id. Of rows equal in text and id, one stands for all. An empty
    table gives no rows. Other columns may have any name.
    """
    others = [f"`{c}`" for c in docs.columns if c != text_column] if carry else []
    row = F.struct(*others) if others else F.lit(None).cast("boolean")
    fed = docs.select(text_or_empty(text_column).alias("text"), F.col(id_column).alias("owner"),
                      F.lit(1).cast("long").alias("copies"), row.alias("row"))
    out = T.StructType([*fed.schema.fields, T.StructField("sha256", T.StringType())])

    def merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        def found() -> Iterator[tuple[bytes, tuple]]:
            trie = TextTrie(largest)
            for text, owner in _rows(batches):
                trie.insert(text, owner)
                if trie.bytes > TRIE_BYTES:
                    yield from trie.spill()
            yield from trie.take()

        yield from _batches(found(), to_arrow_schema(out))

    def owned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        def found() -> Iterator[tuple[bytes, tuple]]:
            # Rows come sorted by length and hash: once that key changes, the
            # subtree built so far is complete and is handed over.
            trie, key = TextTrie(largest), None
            for batch in batches:
                keys = zip(batch.column("length").to_pylist(), batch.column("hash").to_pylist())
                for now, (text, owner) in zip(keys, _rows([batch])):
                    if now != key:
                        yield from trie.take()
                        trie, key = TextTrie(largest), now
                    trie.insert(text, owner)
            yield from trie.take()

        yield from _batches(found(), to_arrow_schema(out))

    local = fed.mapInArrow(merged, out).drop("sha256")
    keyed = local.withColumns({"length": F.octet_length("text"), "hash": F.xxhash64("text")})
    dealt = keyed.repartition(partitions, "length", "hash") if partitions else keyed.repartition("length", "hash")
    return dealt.sortWithinPartitions("length", "hash").mapInArrow(owned, out)


def copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                largest: bool = False) -> DataFrame:
    """One row per document: its id, ``keep_id`` (the copy that stays),
    ``group_size``, ``kept`` and ``text_sha256``.

    Rows that share the id that stays are all marked as kept; a text without
    any id keeps its rows. Null texts count as empty.
    """
    owners = distinct_texts(docs.select(id_column, text_column), id_column, text_column, largest)
    owners = owners.select(F.col("sha256").alias("text_sha256"), F.col("owner").alias("keep_id"),
                           F.col("copies").alias("group_size"))
    rows = docs.select(F.col(id_column).alias("doc_id"), F.sha2(text_or_empty(text_column), 256).alias("text_sha256"))
    return rows.join(owners, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                largest: bool = False) -> DataFrame:
    """``docs`` with one row for each different text, all columns unchanged
    (a null text comes back empty)."""
    found = distinct_texts(docs, id_column, text_column, largest, carry=True)
    return found.select(*[F.col("text").alias(c) if c == text_column else F.col("row").getField(c).alias(c)
                          for c in docs.columns])
