"""Conversation repair against a plain search over all edits."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import pytest

from churnwise.llm import conversation_repair as cr

BLANK = " \t\n\x0b\x0c\r"


def plain_repair(turns: list[tuple]) -> tuple:
    """Faults, then the cheapest edits found by trying all, for short input."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    seen, faults = set(), []
    for _, role, text in turns:
        role, text = role or "", text or ""
        end = text.rstrip(BLANK)
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end[-1] in ".!?" else "truncated")
        seen.add((role, text))
    # The best way to each place: (turns read, roles so far as a state) to cost, audit and lines.
    best = {(0, ""): (0, "", [])}

    def offer(to, way):
        if to not in best or way[:2] < best[to][:2]:
            best[to] = way
            return True
        return False

    allowed = {"": "su", "s": "u", "u": "a", "a": "u"}
    for at in range(len(turns) + 1):
        for _ in range(3):  # insertions
            for (i, state), (cost, audit, lines) in list(best.items()):
                if i == at:
                    for role in ("user", "assistant"):
                        if role[0] in allowed[state]:
                            offer((i, role[0]), (cost + 5, audit + "I", [*lines, role + ":"]))
        if at == len(turns):
            break
        _, role, text = turns[at]
        role, text = role or "", text or ""
        for (i, state), (cost, audit, lines) in list(best.items()):
            if i != at:
                continue
            offer((at + 1, state), (cost + 2, audit + "D", lines))
            if faults[at] not in ("blank", "duplicate"):
                extra = 5 * (faults[at] == "truncated")
                if role[:1] and role[:1] in allowed[state]:
                    offer((at + 1, role[0]), (cost + extra, audit + "K", [*lines, f"{role}:{text}"]))
                for new in ("user", "assistant"):
                    if new[0] in allowed[state]:
                        offer((at + 1, new[0]), (cost + extra + 1, audit + "R", [*lines, f"{new}:{text}"]))
    cost, audit, lines = min(best[len(turns), s] for s in ("", "a") if (len(turns), s) in best)
    numbers = {t[0] for t in turns if t[0] is not None}
    initials = [(t[1] or "")[:1] for t in turns]
    counts = collections.Counter(faults)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, counts["blank"], counts["duplicate"],
            counts["truncated"], sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("block", [1 << 16, 7])
def test_repairs_equal_a_plain_search(spark, block):
    pick = random.Random(5)
    # Turns made up for this test: odd roles, no text, no number, repeats, cut sentences.
    texts = ["Yes.", "Well", "No!  \n", "", None, "  ", "Why?", "And so on", "x. ", "日本。"]
    roles = ["user", "assistant", "user", "assistant", "system", None, "tool", "User", ""]
    rows, plain = [], {}
    for conv in [*range(150), None]:
        turns = [(pick.choice([*range(9), None]), pick.choice(roles), pick.choice(texts)) for _ in range(pick.randint(1, 7))]
        plain[conv] = plain_repair(turns)
        rows += [(conv, *turn, 0) for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int").repartition(5)
    ids = spark.createDataFrame([(i,) for i in (1, 2, 2, 900)], "conv_id long")
    found = {r[0]: tuple(r[1:]) for r in cr.repair_conversations(turns, ids, block).collect()}
    plain[900] = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found == plain
    assert cr.repair_conversations(turns.limit(0)).count() == 0


def test_a_long_conversation_spread_over_tasks(spark):
    """A conversation with far more turns than a task's share, all sound but one."""
    turns = spark.range(20000).selectExpr(
        "7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "if(id = 5000, '', concat(id, '.')) text")
    found = cr.repair_conversations(turns).first()
    assert (found.gaps, found.blank, found.duplicate, found.illegal) == (0, 1, 0, 0)
    assert re.fullmatch("K*DK*", found.audit) is None and len(found.audit.replace("I", "")) == 20000
    assert found.cost == 4 and found.audit.count("D") == 2


def test_grammar_expands_to_its_sequences():
    pick = random.Random(2)
    sequences = [[pick.choice([0, 1, 1, 2]) for _ in range(pick.randint(1, 40))] for _ in range(300)] + [[1] * 50]
    rules, short = cr.re_pair(sequences, 9)

    def expand(symbol: int) -> list[int]:
        return [symbol] if symbol < 9 else expand(rules[symbol - 9][0]) + expand(rules[symbol - 9][1])

    assert [[s for symbol in row for s in expand(symbol)] for row in short] == sequences
    pairs = collections.Counter(pair for row in short for pair in set(zip(row, row[1:])))
    assert max(pairs.values(), default=0) < 2 and sum(map(len, short)) < sum(map(len, sequences)) / 2
