"""Packing documents into training sequences of equal length and equal cost.

Attention makes a long document dearer than several short ones of the same
number of tokens. Pieces are placed in descending length, each into the
cheapest sequence that still has room for it, so sequences end up both full
and of similar cost.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.tokens import encoder

PIECE_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
                "token_ids array<int>")

#: Ids that are packed together. A larger block balances better and holds more memory.
BLOCK_IDS = 4 << 20


class _Room:
    """The open sequences, by free room and then by cost."""

    def __init__(self, sequences: int, capacity: int) -> None:
        self.heaps: list[list] = [[] for _ in range(capacity + 1)]
        self.heaps[capacity] = [(0.0, s) for s in range(sequences)]
        self.cheapest = np.full(capacity + 1, np.inf)
        if sequences:
            self.cheapest[capacity] = 0.0

    def take(self, length: int) -> tuple[int, float, int]:
        """The cheapest sequence with room for ``length``, or else the one
        with most room: its free room, cost and number."""
        room = length + int(np.argmin(self.cheapest[length:]))
        if self.cheapest[room] == np.inf:
            room = int(np.flatnonzero(np.isfinite(self.cheapest))[-1])
        cost, sequence = heapq.heappop(self.heaps[room])
        self.cheapest[room] = self.heaps[room][0][0] if self.heaps[room] else np.inf
        return room, cost, sequence

    def put(self, room: int, cost: float, sequence: int) -> None:
        heapq.heappush(self.heaps[room], (cost, sequence))
        self.cheapest[room] = self.heaps[room][0][0]


def balance(lengths: list[int], capacity: int, linear: float = 1.0,
            quadratic: float = 1 / 1024) -> list[tuple[int, int, int, int, int]]:
    """Place documents of ``lengths`` into the fewest sequences that hold
    them: ``(document, start, length, sequence, offset)`` for each piece.

    Documents longer than a sequence are cut into whole sequences and a rest;
    a piece that fits nowhere is cut at the end of the roomiest sequence. So
    only one sequence's worth of room can stay empty.
    """
    placed, queue, full = [], [], 0
    for document, length in enumerate(lengths):
        whole = length // capacity
        placed += [(document, k * capacity, capacity, full + k, 0) for k in range(whole)]
        full += whole
        if rest := length - whole * capacity:
            queue.append((-rest, document, whole * capacity))
    sequences = -(-sum(-rest for rest, _, _ in queue) // capacity)
    room = _Room(sequences, capacity)
    heapq.heapify(queue)
    while queue:
        rest, document, start = heapq.heappop(queue)
        free, cost, sequence = room.take(-rest)
        length = min(-rest, free)
        placed.append((document, start, length, full + sequence, capacity - free))
        if length < free:
            room.put(free - length, cost + linear * length + quadratic * length * length, sequence)
        if length < -rest:
            heapq.heappush(queue, (rest + length, document, start + length))
    return placed


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1, linear: float = 1.0,
                   quadratic: float = 1 / 1024, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenize whole documents and pack them: one row per piece, with its
    ids, its place in the document and its sequence and offset there.

    Each task packs its own documents block by block, so nothing is shuffled
    and memory is bounded; an unfinished sequence is left over at most once a
    block. Every document ends in ``end_id``; a null or empty text is that id
    alone. Null and repeated document ids are packed like any other. An empty
    table gives no rows.
    """

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        done = TaskContext.get().partitionId() << 36  # sequence ids: the task, then a running number

        def block(doc_ids: list, ids: list[np.ndarray]) -> tuple[list[pa.RecordBatch], int]:
            placed = balance([len(x) for x in ids], capacity, linear, quadratic)
            placed.sort(key=lambda p: (p[3], p[4]))
            out = []
            for at in range(0, len(placed), 20_000):
                document, start, length, sequence, offset = map(np.array, zip(*placed[at:at + 20_000]))
                flat = np.concatenate([ids[d][s:s + n] for d, s, n in zip(document, start, length)]).view("i4")
                ends = np.concatenate([[0], np.cumsum(length)]).astype("i4")
                out.append(pa.RecordBatch.from_arrays([
                    pa.array([doc_ids[d] for d in document], pa.int64()), pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()), pa.array([len(ids[d]) for d in document], pa.int64()),
                    pa.array(sequence + done, pa.int64()), pa.array(offset, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                ], names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"]))
            return out, max(p[3] for p in placed) + 1

        doc_ids, ids, held = [], [], 0
        for rows in batches:
            for doc_id, text in zip(rows.column(0).to_pylist(), rows.column(1)):
                doc_ids.append(doc_id)
                ids.append(encoder(tokenizer).ids(text.as_py(), end_id))
                held += len(ids[-1])
                if held >= BLOCK_IDS:
                    out, sequences = block(doc_ids, ids)
                    yield from out
                    done += sequences
                    doc_ids, ids, held = [], [], 0
        if ids:
            yield from block(doc_ids, ids)[0]

    return (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
            .mapInArrow(packed, PIECE_SCHEMA))
