"""The cheapest edits that give a conversation a proper order of roles.

Proper roles are nothing at all, or an optional system turn and then pairs of a user's
and an assistant's turn.  A turn is a symbol: the initial of its role and its fault.
Runs of equal symbols are crossed with powers of the symbol's min-plus transition.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import groupby

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

INITIALS = "sua?"                                     # the last stands for any other role
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)         # faults; a symbol is 4 * fault + initial
NEVER = float("inf")

# What has been said so far: nothing, a system turn, up to a user's turn, up to an assistant's.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
SPEAKER = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}   # whom a new or changed turn goes to
KEPT = {(NOTHING, 0): SYSTEM, (NOTHING, 1): USER, (SYSTEM, 1): USER, (USER, 2): ASSISTANT, (ASSISTANT, 1): USER}

Costs = tuple[float, ...]


def product(a: tuple[Costs, ...], b: tuple[Costs, ...]) -> tuple[Costs, ...]:
    """Cheapest way through ``a`` and then ``b``, from every state to every state."""
    return tuple(tuple(min(row[k] + b[k][j] for k in range(4)) for j in range(4)) for row in a)


def ahead(step: tuple[Costs, ...], rest: Costs) -> Costs:
    """Cheapest cost from every state through ``step`` and what is left after it."""
    return tuple(min(row[k] + rest[k] for k in range(4)) for row in step)


def _insertions() -> tuple[Costs, ...]:
    one = tuple(tuple(0 if i == j else INSERT_COST if SPEAKER[i] == j else NEVER for j in range(4)) for i in range(4))
    return product(one, one)


INSERTIONS = _insertions()
END = ahead(INSERTIONS, (0, NEVER, NEVER, 0))


def choices(symbol: int, state: int) -> list[tuple[str, float, int]]:
    """Edits of one turn, in ASCII order: letter, cost and state after it."""
    fault, initial = divmod(symbol, 4)
    found = [(DELETE, DELETE_COST, state)]
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        if (state, initial) in KEPT:
            found.append((KEEP, extra, KEPT[state, initial]))
        found.append((REROLE, REROLE_COST + extra, SPEAKER[state]))
    return found


@lru_cache(None)   # 16 symbols, 64 doublings at most
def power(symbol: int, doublings: int) -> tuple[Costs, ...]:
    """The transition of 2 ** ``doublings`` turns with the same symbol, insertions before each included."""
    if doublings:
        half = power(symbol, doublings - 1)
        return product(half, half)
    turn = [[NEVER] * 4 for _ in range(4)]
    for state in range(4):
        for _, cost, after in choices(symbol, state):
            turn[state][after] = min(turn[state][after], cost)
    return product(INSERTIONS, tuple(map(tuple, turn)))


def across(symbol: int, length: int, rest: Costs) -> Costs:
    """Cheapest cost from every state through a run and what is left after it."""
    for doublings in range(length.bit_length()):
        if length >> doublings & 1:
            rest = ahead(power(symbol, doublings), rest)
    return rest


@lru_cache(1 << 14)
def unrolled(symbol: int, length: int, rest: Costs, state: int) -> tuple[str, int]:
    """The letters of the cheapest edits of a run, ASCII-least among equals, and the state after it.

    ``rest`` are the costs after the run, less the smallest of them, so that halves of a
    long run are mostly found in the cache.
    """
    if length > 1:
        half = length // 2
        first, state = unrolled(symbol, half, relative(across(symbol, length - half, rest)), state)
        second, state = unrolled(symbol, length - half, rest, state)
        return first + second, state
    letters, left = "", across(symbol, 1, rest)
    while True:
        options = choices(symbol, state)
        options.insert(1, (INSERT, INSERT_COST, SPEAKER[state]))
        for letter, cost, after in options:
            if cost + (left if letter == INSERT else rest)[after] == left[state]:
                break
        letters, state = letters + letter, after
        if letter != INSERT:
            return letters, state


def relative(costs: Costs) -> Costs:
    least = min(costs)
    return tuple(c - least for c in costs)


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """The cost of the cheapest edits and their letters, ASCII-least among equals."""
    runs = [(symbol, sum(1 for _ in run)) for symbol, run in groupby(symbols)]
    after = [END]
    for symbol, length in reversed(runs):
        after.append(across(symbol, length, after[-1]))
    cost, state, audit = int(after.pop()[NOTHING]), NOTHING, []
    for symbol, length in runs:
        letters, state = unrolled(symbol, length, relative(after.pop()), state)
        audit.append(letters)
    while state in (SYSTEM, USER):
        audit.append(INSERT)
        state = SPEAKER[state]
    return cost, "".join(audit)
