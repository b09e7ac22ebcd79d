"""Conversation repair against a search over all edits, and against plain Python for whole reports."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re

import pytest

from footfall.llm import conversations
from footfall.llm.conversations import repair_report
from footfall.llm.role_edits import cheapest_edits

PROPER = re.compile(r"(s?(ua)+)?")


def searched(symbols: bytes) -> tuple[int, str]:
    """The cheapest edits, ASCII-least among equals: the best letters so far are always extended first."""
    queue = [(0, "", 0, "")]
    done = set()
    while queue:
        cost, letters, at, roles = heapq.heappop(queue)
        if at == len(symbols) and PROPER.fullmatch(roles):
            return cost, letters
        key = at, roles[-1:], len(roles) == 1
        if key in done or len(letters) > 3 * len(symbols) + 3:
            continue
        done.add(key)
        for role in "ua":
            if any(PROPER.fullmatch(roles + role + rest) for rest in ("", "a", "ua")):
                heapq.heappush(queue, (cost + 3, letters + "I", at, roles + role))
        if at < len(symbols):
            fault, initial = divmod(symbols[at], 4)
            heapq.heappush(queue, (cost + 4, letters + "D", at + 1, roles))
            if fault not in (1, 2):
                for letter, price, role in [("K", 0, "sua?"[initial]), ("R", 3, "u"), ("R", 3, "a")]:
                    if any(PROPER.fullmatch(roles + role + rest) for rest in ("", "a", "ua")):
                        heapq.heappush(queue, (cost + price + 3 * (fault == 3), letters + letter, at + 1, roles + role))
    raise AssertionError


def test_edits_equal_a_search_over_all():
    for length in range(4):
        for symbols in itertools.product(range(16), repeat=length):
            assert cheapest_edits(bytes(symbols)) == searched(bytes(symbols)), symbols
    chance = random.Random(3)
    for _ in range(500):
        symbols = bytes(s for _ in range(4) for s in [chance.choice([1, 2, 1, 2, 0, 3, 5, 9, 13, 14])] * chance.randint(1, 4))
        assert cheapest_edits(symbols) == searched(symbols), symbols


def test_long_runs():
    cost, audit = cheapest_edits(bytes([1]) * 100_001)
    assert cost == 3 * 50_001 and len(audit) >= 100_001
    assert cheapest_edits(bytes([5]) * 1_000_000) == (4_000_000, "D" * 1_000_000)


def plain(turns: list[tuple]) -> tuple:
    """The whole report of one conversation whose turns are given in order."""
    seen, marks = set(), []
    for _, role, text in turns:
        said = text.rstrip(" \t\n\v\f\r")
        fault = 1 if not said else 2 if (role, text) in seen else 0 if said[-1] in ".!?" else 3
        seen.add((role, text))
        marks.append(4 * fault + ("sua".find(role[0]) if role and role[0] in "sua" else 3))
    cost, audit = cheapest_edits(bytes(marks))
    lines, left = [], list(turns)
    for letter in audit:
        role, text = ("", "") if letter == "I" else left.pop(0)[1:]
        if letter in "IR":
            role = "assistant" if lines and lines[-1].startswith("u") else "user"
        lines += [] if letter == "D" else [f"{role}:{text}"]
    numbers = {n for n, _, _ in turns if n is not None}
    pairs = ["sua?"[a % 4] + "sua?"[b % 4] for a, b in zip(marks, marks[1:])]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *[sum(m // 4 == f for m in marks) for f in (1, 2, 3)],
            sum(pair not in ("su", "ua", "au") for pair in pairs), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("fragment", [1, 40, 1 << 18])
def test_reports_equal_plain_python(spark, monkeypatch, fragment):
    # Turns made up for the test.
    texts = ["Hello.", "Hello.", "  ", "", "So it goes", "Yes! \n", "été?", " ", "line\nline.", "Why?"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", " ", "usher"]
    chance = random.Random(7)
    wanted = {i: [(turn, chance.choice(roles), chance.choice(texts) + f"{chance.randint(0, 3)}." * chance.randint(0, 1))
                  for turn in sorted(chance.sample(range(40), chance.randint(1, 12)))] for i in range(60)}
    wanted[60] = [(i, "user" if i % 2 == 0 else "assistant", f"Turn {i % 500}.") for i in range(2_000)]
    wanted[61] = [(None, "user", "Only one without a number.")]
    rows = [(i, *turn, "x", 0) for i, turns in wanted.items() for turn in turns]
    chance.shuffle(rows)
    monkeypatch.setattr(conversations, "FRAGMENT", fragment)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, kind string, cost int")
    got = {r[0]: tuple(r)[1:] for r in repair_report(turns.repartition(7)).collect()}
    assert got == {i: plain(turns) for i, turns in wanted.items()}


def test_nulls_ties_and_conversations_without_turns(spark):
    schema = "conv_id long, turn long, role string, text string"
    turns = spark.createDataFrame([(1, 0, None, None), (1, 0, "user", "Hi."), (1, None, "user", "Hi."), (None, 3, "user", "Hi.")], schema)
    ids = spark.createDataFrame([(1,), (2,), (2,), (None,)], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in repair_report(turns, ids).collect()}
    assert set(got) == {1, 2, None}
    assert got[2] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert got[None] == plain([(3, "user", "Hi.")])
    assert got[1][:4] == (0, 1, 1, 0)
    assert repair_report(turns.where("false")).count() == 0
