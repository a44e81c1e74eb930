"""Repairing conversations whose turns are damaged, at the least cost.

A sound conversation has role initials ``(s?(ua)+)?``: perhaps a system turn,
then pairs of user and assistant turns. Each turn is kept (free), given the role
user or assistant (1) or deleted (2), and empty turns may be inserted (5 each).
Blank and repeated turns must go; a truncated one that stays costs 5 more.

The cheapest edits come from a dynamic programme over short symbols, one for a
turn's role and fault. Within a task, Re-Pair replaces frequent neighbours by
grammar rules; each rule has one min-plus matrix of edit costs from state to
state, computed from its two parts and used wherever the rule occurs, in any
conversation. Matrices multiply in any grouping, so a conversation of any length
may be split over many tasks. With each cost goes its audit, the edits' initials,
as a rope that shares the parts' ropes.
"""

from __future__ import annotations

import hashlib
import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.session import materialize

DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5
#: What has been read so far: nothing, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The symbol of a turn that must go; the others are 2 * role + truncated, with
#: the roles system, user, assistant and any other.
MUST_GO = 8
#: Symbols that one grammar covers.
BLOCK = 1 << 16
_BLANKS = " \t\n\x0b\x0c\r"

# A rope is a string or (length, left, right); a matrix maps (from, to) to (cost, rope).
Rope = "str | tuple"
Matrix = dict


def join_ropes(left: Rope, right: Rope) -> Rope:
    if not left or not right:
        return left or right
    size = sum(len(r) if isinstance(r, str) else r[0] for r in (left, right))
    return left + right if size <= 64 and isinstance(left, str) and isinstance(right, str) else (size, left, right)


def rope_text(rope: Rope) -> str:
    parts, stack = [], [rope]
    while stack:
        top = stack.pop()
        if isinstance(top, str):
            parts.append(top)
        else:
            stack += (top[2], top[1])
    return "".join(parts)


def before(one: Rope, other: Rope) -> bool:
    """Whether ``one`` sorts first; parts that both share are not read."""
    ones, others = [one], [other]
    while ones and others:
        a, b = ones.pop(), others.pop()
        if a is b:
            continue
        size_a, size_b = (len(r) if isinstance(r, str) else r[0] for r in (a, b))
        if not isinstance(a, str) and (size_a >= size_b or isinstance(b, str)):
            ones += (a[2], a[1])
            others.append(b)
        elif not isinstance(b, str):
            others += (b[2], b[1])
            ones.append(a)
        else:
            size = min(size_a, size_b)
            if a[:size] != b[:size]:
                return a[:size] < b[:size]
            ones += [a[size:]] if size_a > size else []
            others += [b[size:]] if size_b > size else []
    return bool(others)


def _offer(matrix: Matrix, step: tuple[int, int], cost: int, rope: Rope) -> None:
    held = matrix.get(step)
    if held is None or cost < held[0] or (cost == held[0] and before(rope, held[1])):
        matrix[step] = (cost, rope)


def multiply(first: Matrix, second: Matrix) -> Matrix:
    """Cheapest edits over one stretch of turns and then another. Audits of the
    same turns and cost are never prefixes of each other, so the least audit of
    the whole is made of least audits."""
    product: Matrix = {}
    for (start, middle), (cost, rope) in first.items():
        for end in range(4):
            more = second.get((middle, end))
            if more is not None:
                held = product.get((start, end))
                if held is None or cost + more[0] <= held[0]:
                    _offer(product, (start, end), cost + more[0], join_ropes(rope, more[1]))
    return product


#: Inserting nothing, one turn or two.
INSERTS: Matrix = {(s, s): (0, "") for s in range(4)} | {
    (START, USER): (INSERT, "I"), (START, ASSISTANT): (2 * INSERT, "II"), (SYSTEM, USER): (INSERT, "I"),
    (SYSTEM, ASSISTANT): (2 * INSERT, "II"), (USER, ASSISTANT): (INSERT, "I"), (ASSISTANT, USER): (INSERT, "I")}
_MOVES = {SYSTEM: [START], USER: [START, SYSTEM, ASSISTANT], ASSISTANT: [USER]}


def symbol_matrix(symbol: int) -> Matrix:
    """Insertions before a turn, then the edit of the turn itself."""
    edits: Matrix = {(s, s): (DELETE, "D") for s in range(4)}
    if symbol != MUST_GO:
        role, extra = symbol // 2 + 1, TRUNCATED * (symbol % 2)
        for end, starts in _MOVES.items():
            for start in starts:
                if end == role:
                    _offer(edits, (start, end), extra, "K")
                elif end != SYSTEM:
                    _offer(edits, (start, end), REROLE + extra, "R")
    return multiply(INSERTS, edits)


def re_pair(sequences: Sequence[Sequence[int]], first_rule: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Replace the most frequent neighbours by a new symbol until no two
    neighbours occur twice; returns the rules and the shortened sequences."""
    symbols: list[int] = []
    starts = []
    for sequence in sequences:
        starts.append(len(symbols))
        symbols += (*sequence, -1)
    after, prior = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
    places: dict[tuple[int, int], dict[int, None]] = defaultdict(dict)

    def note(place: int) -> None:
        if place >= 0 and symbols[place] >= 0 and symbols[after[place]] >= 0:
            places[symbols[place], symbols[after[place]]][place] = None

    def forget(place: int) -> None:
        if place >= 0 and symbols[place] >= 0:
            places.get((symbols[place], symbols[after[place]]), {}).pop(place, None)

    for place in range(len(symbols)):
        note(place)
    queue = [(-len(found), pair) for pair, found in places.items()]
    heapq.heapify(queue)
    rules: list[tuple[int, int]] = []
    while queue:
        count, pair = heapq.heappop(queue)
        found = places[pair]
        if len(found) < 2:
            continue
        if len(found) != -count:
            heapq.heappush(queue, (-len(found), pair))
            continue
        rule, made = first_rule + len(rules), set()
        rules.append(pair)
        for place in sorted(found):
            if place not in found:  # overlapped the pair replaced just before it
                continue
            gone, left = after[place], prior[place]
            forget(left), forget(place), forget(gone)
            symbols[place], after[place] = rule, after[gone]
            prior[after[gone]] = place
            for at in (left, place):
                note(at)
                if at >= 0 and symbols[at] >= 0:
                    made.add((symbols[at], symbols[after[at]]))
        for new in made:
            if len(places.get(new, ())) > 1:
                heapq.heappush(queue, (-len(places[new]), new))
    short = []
    for place in starts:
        sequence = []
        while symbols[place] >= 0:
            sequence.append(symbols[place])
            place = after[place]
        short.append(sequence)
    return rules, short


def sequence_matrices(sequences: Sequence[Sequence[int]]) -> list[Matrix]:
    """The matrix of every sequence of symbols, by way of their shared grammar."""
    rules, short = re_pair(sequences, MUST_GO + 1)
    matrices = [symbol_matrix(s) for s in range(MUST_GO + 1)]
    for left, right in rules:
        matrices.append(multiply(matrices[left], matrices[right]))
    done = []
    for sequence in short:
        product = matrices[sequence[0]]
        for symbol in sequence[1:]:
            product = multiply(product, matrices[symbol])
        done.append(product)
    return done


def _slim(turns: DataFrame) -> DataFrame:
    """Turns by their order and faults, without their texts."""
    end = F.rtrim("text", F.lit(_BLANKS))
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return turns.select(
        "conv_id", "turn", "role", "opening", "digest", (end == "").alias("blank"),
        (2 * role + F.when(F.right(end, F.lit(1)).isin(".", "!", "?"), 0).otherwise(1)).cast("int").alias("symbol"))


def _mark_repeats(slim: DataFrame) -> DataFrame:
    """``repeated`` is true where an earlier turn has the same role and text. Of
    equal turns with the same number, all are left to the sorted pass."""
    same = ["conv_id", "role", "digest"]
    groups = slim.where("NOT blank").groupBy(*same).agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct(F.col("turn").isNotNull(), "turn")).alias("first"))
    groups = groups.where("copies > 1").select(*[F.col(c).alias(f"_{c}") for c in same], F.col("first.turn").alias("_first"))
    matched = F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("role") == F.col("_role")) & (F.col("digest") == F.col("_digest"))
    later = F.col("_digest").isNotNull() & ~F.col("turn").eqNullSafe(F.col("_first"))
    return slim.join(groups, matched, "left").select(*slim.columns, later.alias("repeated"))


_ORDER = ["turn", "role", "opening", "digest"]
_STRETCH = "stretch long, faults array<long>, steps array<int>, costs array<long>, audits array<string>"


def _stretches(batches: Iterable[pa.RecordBatch], id_type: pa.DataType, block: int) -> Iterator[pa.RecordBatch]:
    """Turns in order to one row for each conversation and block of a task, with
    the stretch's faults by kind and its matrix."""
    part, number = TaskContext.get().partitionId() << 32, 0
    ids: list = []
    sequences: list[bytearray] = []
    faults: list[list[int]] = []
    held, last = 0, None

    def flush() -> pa.RecordBatch:
        nonlocal number
        matrices = sequence_matrices(sequences)
        columns = [
            pa.array(ids, id_type), pa.array(range(part + number, part + number + len(ids)), pa.int64()),
            pa.array(faults, pa.list_(pa.int64())), pa.array([[4 * a + b for a, b in m] for m in matrices], pa.list_(pa.int32())),
            pa.array([[c for c, _ in m.values()] for m in matrices], pa.list_(pa.int64())),
            pa.array([[rope_text(r) for _, r in m.values()] for m in matrices], pa.list_(pa.string()))]
        number += len(ids)
        return pa.RecordBatch.from_arrays(columns, names=["conv_id", "stretch", "faults", "steps", "costs", "audits"])

    for batch in batches:
        for conv, turn, role, digest, blank, symbol, repeated in zip(*(c.to_pylist() for c in batch.columns)):
            if held >= block:
                yield flush()
                ids, sequences, faults, held = [], [], [], 0
            if not ids or ids[-1] != conv:
                ids.append(conv)
                sequences.append(bytearray())
                faults.append([0, 0, 0])
            row = (conv, turn, role, digest)
            fault = 0 if blank else 1 if repeated or row == last else 2 if symbol % 2 else None
            last = row
            if fault is not None:
                faults[-1][fault] += 1
            sequences[-1].append(MUST_GO if fault in (0, 1) else symbol)
            held += 1
    if ids:
        yield flush()


class _Conversation:
    """One conversation as its rows come by: first its stretches, then its turns."""

    def __init__(self) -> None:
        self.paths: Matrix = {(START, START): (0, "")}
        self.faults = [0, 0, 0]
        self.audit: str | None = None
        self.cost, self.at, self.state = 0, 0, START
        self.hash, self.rows = hashlib.sha256(), 0
        self.first = self.final = self.initial = None
        self.turns = self.illegal = 0

    def add_stretch(self, faults: list[int], steps: list[int], costs: list[int], audits: list[str]) -> None:
        self.faults = [a + b for a, b in zip(self.faults, faults)]
        self.paths = multiply(self.paths, {divmod(s, 4): (c, a) for s, c, a in zip(steps, costs, audits)})

    def decide(self) -> None:
        ends = multiply(self.paths, INSERTS)
        best: Matrix = {}
        for state in (START, ASSISTANT):
            if (START, state) in ends:
                _offer(best, (START, START), *ends[START, state])
        self.cost, rope = best[START, START]
        self.audit = rope_text(rope)

    def _write(self, role: str, text: str) -> None:
        self.hash.update(f"{chr(10) if self.rows else ''}{role}:{text}".encode())
        self.rows += 1
        self.state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]

    def _next_role(self) -> str:
        return "assistant" if self.state == USER else "user"

    def _insert(self) -> None:
        while self.audit[self.at:self.at + 1] == "I":
            self._write(self._next_role(), "")
            self.at += 1

    def add_turn(self, turn: int | None, role: str, text: str) -> None:
        if self.audit is None:
            self.decide()
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.turns += turn != self.final
            self.final = turn
        if self.initial is not None:
            self.illegal += self.initial + role[:1] not in ("su", "ua", "au")
        self.initial = role[:1]
        self._insert()
        edit = self.audit[self.at]
        self.at += 1
        if edit != "D":
            self._write(role if edit == "K" else self._next_role(), text)

    def result(self) -> tuple:
        if self.audit is None:
            self.decide()
        self._insert()
        gaps = 0 if self.first is None else self.final - self.first + 1 - self.turns
        return (gaps, *self.faults, self.illegal, self.cost, self.audit, self.hash.hexdigest())


_RESULT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def _finish(batches: Iterable[pa.RecordBatch], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    ids: list = []
    done: list[tuple] = []
    current: _Conversation | None = None

    def flush() -> pa.RecordBatch:
        types = [pa.int64()] * 6 + [pa.string()] * 2
        columns = [pa.array(column, kind) for column, kind in zip(zip(*done), types)]
        return pa.RecordBatch.from_arrays([pa.array(ids, id_type), *columns], names=["conv_id", *_RESULT])

    for batch in batches:
        for conv, kind, turn, role, text, *stretch in zip(*(c.to_pylist() for c in batch.columns)):
            if current is None or conv != ids[-1]:
                if current is not None:
                    done.append(current.result())
                    if len(done) >= 4096:
                        yield flush()
                        ids, done = [], []
                ids.append(conv)
                current = _Conversation()
            if kind == 1:
                current.add_stretch(*stretch)
            elif kind == 2:
                current.add_turn(turn, role, text)
    if current is not None:
        done.append(current.result())
        yield flush()


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``turns`` (``conv_id,
    turn, role, text``; other columns are ignored).

    Turns go by number, unnumbered ones first, ties by role, then text. A null
    role or text counts as empty, and turns without a ``conv_id`` are one
    conversation. Ids in ``conversations`` without turns are reported as empty.

    Returns ``conv_id``; ``gaps``, the numbers missing between the first and last
    turn; turns that are ``blank``, ``duplicate`` or else ``truncated``;
    ``illegal`` neighbours; ``cost`` and ``audit`` of the repair, K(eep),
    R(erole), D(elete), I(nsert) in order, of equal cost the first by alphabet;
    and the SHA-256 of the repaired ``role:text`` lines.

    The turns of one conversation are hashed in order, so they pass through one
    task, one at a time; only the audit is held whole.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    turns = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).withColumns(
        {"opening": F.left("text", F.lit(64)), "digest": F.unhex(F.sha2("text", 256))})
    id_type = pa.int64() if turns.schema["conv_id"].dataType.typeName() == "long" else pa.string()
    id_sql = turns.schema["conv_id"].dataType.simpleString()
    # Written once: range partitioning reads its input twice.
    marked = materialize(_mark_repeats(_slim(turns)))
    ordered = marked.repartitionByRange("conv_id", *_ORDER).sortWithinPartitions("conv_id", *_ORDER)
    stretches = ordered.select("conv_id", "turn", "role", "digest", "blank", "symbol", "repeated").mapInArrow(
        lambda batches: _stretches(batches, id_type, block), f"conv_id {id_sql}, {_STRETCH}")

    def kind(number: int) -> Column:
        return F.lit(number).alias("kind")

    rows = turns.select("*", kind(2)).unionByName(stretches.select("*", kind(1)), allowMissingColumns=True)
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", kind(0)).distinct(), allowMissingColumns=True)
    # A conversation's stretches come before its turns, so its edits are known when they pass.
    grouped = rows.repartition("conv_id").sortWithinPartitions("conv_id", "kind", "stretch", *_ORDER)
    columns = ["conv_id", "kind", "turn", "role", "text", "faults", "steps", "costs", "audits"]
    counts = ", ".join(f"{c} {'long' if i < 6 else 'string'}" for i, c in enumerate(_RESULT))
    return grouped.select(*columns).mapInArrow(lambda batches: _finish(batches, id_type), f"conv_id {id_sql}, {counts}")
