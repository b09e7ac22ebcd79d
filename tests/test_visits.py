"""Visits against a plain sessionisation of the same points, across hour boundaries."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from footfall.operators.visits import VISIT_GAP_SECONDS, visits

CODES = {"IN": 3, "LIMIT": 2, "OUT": 1}
NAMES = {v: k for k, v in CODES.items()}


def made_up_points(seed: int) -> list[tuple]:
    """Made up for the test: (spotId, key, seenEpoch, position) rows.

    One device holds most rows and is seen across many hours; the steps
    include gaps of exactly the limit and one second over it, repeated
    times, and steps that cross an hour boundary.
    """
    rng = random.Random(seed)
    steps = [0, 1, 59, 899, VISIT_GAP_SECONDS, VISIT_GAP_SECONDS + 1, 3600, 7200]
    rows = []
    for key, n in (("hot", 3000), ("a", 40), ("b", 40), ("c", 1)):
        t = 1_700_000_000 - 30 + rng.randrange(60)
        for _ in range(n):
            t += rng.choice(steps)
            rows.append((rng.choice(["s1", "s2"]), key, t, rng.choice(list(CODES))))
    return rows


def brute_force(rows, by_spot: bool) -> list[tuple]:
    groups = defaultdict(list)
    for spot, key, t, pos in rows:
        groups[(spot, key) if by_spot else (key,)].append((t, CODES[pos]))
    out = []
    for group, pts in groups.items():
        pts.sort()
        start = end = pts[0][0]
        n, code = 0, -10
        for t, c in pts:
            if t - end > VISIT_GAP_SECONDS:
                out.append((*group, start, end, n, NAMES[code]))
                start, n, code = t, 0, -10
            end = t
            n += 1
            code = max(code, c)
        out.append((*group, start, end, n, NAMES[code]))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("by_spot", [False, True])
def test_visits_equal_plain_sessionisation(spark, seed, by_spot):
    rows = made_up_points(seed)
    df = spark.createDataFrame(rows, "spotId string, key string, seenEpoch int, position string")
    by = ("spotId", "key") if by_spot else ("key",)
    got = sorted(tuple(r) for r in visits(df, by=by).collect())
    assert got == brute_force(rows, by_spot)
