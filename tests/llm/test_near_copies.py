"""Near duplicates and components against brute force on small tables."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from footfall.llm import near_copies
from footfall.llm.components import connected


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def brute(texts):
    """Shingle count and component of each text, from all pairs."""
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    holders = defaultdict(list)
    for i, shingles in sets.items():
        for shingle in shingles:
            holders[shingle].append(i)
    shared = defaultdict(int)
    for found in holders.values():
        for k, a in enumerate(found):
            for b in found[:k]:
                shared[a, b] += 1
    links = [(a, b) for (a, b), n in shared.items() if 100 * n >= 75 * (len(sets[a]) + len(sets[b]) - n)]
    found = components(texts, links)
    return {i: (len(sets[i]), found[i], found[i] == i) for i in texts}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"x{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    made = [None, "", " \n", "one", "ONE", "one two", "two one", "É a b c d", "é a b c d", "a b c d e f " * 900]
    for _ in range(12):
        base = [f"w{rng.randrange(4000)}" for _ in range(rng.randrange(8, 300))]
        made += [edited(rng, base, rng.randrange(0, max(1, len(base) // 18))) for _ in range(rng.randrange(1, 9))]
    crowd = [f"c{k}" for k in range(200)]
    made += [edited(rng, crowd, rng.randrange(2, 11)) for _ in range(150)] + [" ".join(crowd)] * 5
    rng.shuffle(made)
    return dict(enumerate(made))


@pytest.mark.parametrize("block_size", [1024, 16])
def test_near_copies_equal_brute_force(spark, texts, block_size):
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in texts.items()], "doc_id long, text string, label int, family int")
    got = near_copies.near_copies(docs.repartition(4), block_size=block_size)
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == brute(texts)


def test_loosely_linked_texts_never_meet_all_at_once(spark, monkeypatch):
    rng = random.Random(5)
    shared = [f"s{k}" for k in range(60)]
    made = [" ".join(shared + [f"w{rng.random()}" for _ in range(60)]) for _ in range(600)]
    made += [text + " end" for text in made[::40]]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    largest, verify = [], near_copies.verify

    def watched(members, similar):
        largest.append(members.groupBy("family", "block").count().agg({"count": "max"}).first()[0])
        return verify(members, similar)

    monkeypatch.setattr(near_copies, "verify", watched)
    got = {r.doc_id: tuple(r)[1:] for r in near_copies.near_copies(docs, block_size=32).collect()}
    assert got == brute(dict(enumerate(made)))
    assert len(largest) == 2 and max(largest) <= 80


def test_near_copies_of_stored_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text")
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert {r.doc_id: tuple(r)[1:] for r in near_copies.near_copies(docs).collect()} == brute(texts)


def test_no_documents_and_no_copies(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "d e f")], "doc_id long, text string")
    assert near_copies.near_copies(docs.where("false")).count() == 0
    assert all(r.kept for r in near_copies.near_copies(docs).collect())


def test_pruning_bound_rarely_drops_a_similar_pair():
    rng = np.random.default_rng(2)
    hits = (rng.random((200_000, 128)) < 0.75).cumsum(axis=1)[:, 31::32]
    dropped = (hits < np.array(near_copies.fewest_matches(75))).any(axis=1).mean()
    assert dropped <= 1e-4


def test_components_equal_union_find(spark):
    rng = random.Random(4)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(230)] + [(i, i + 1) for i in range(500, 560)]
    links += [(700, i) for i in range(600, 700)] + [(5, 5)]
    nodes = {n for a, b in links if a != b for n in (a, b)}
    got = {r.node: r.component for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == components(nodes, links)
