"""Repeated passages against brute force, domain scores against labels, and the whole pipeline."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from footfall.llm.domain_scores import domain_scores
from footfall.llm.near_copies import near_copies
from footfall.llm.repeated_passages import without_repeats


def brute(texts, length):
    places = defaultdict(int)
    data = {i: (t or "").encode() for i, t in texts.items()}
    for d in data.values():
        for k in range(len(d) - length + 1):
            places[d[k:k + length]] += 1
    out = {}
    for i, d in data.items():
        gone = [False] * len(d)
        for k in range(len(d) - length + 1):
            if places[d[k:k + length]] > 1:
                gone[k:k + length] = [True] * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(d), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest())
    return out


@pytest.mark.parametrize("length", [200, 24])
def test_repeated_passages_equal_brute_force(spark, length):
    rng = random.Random(length)
    passages = ["".join(rng.choice("abcd é") for _ in range(rng.randrange(length - 6, 3 * length))) for _ in range(12)]
    texts = [None, "", "x" * (length - 1), "y" * length, "z" * (length + 1), "ab" * length, "ab" * length]
    for _ in range(150):
        text = ""
        for _ in range(rng.randrange(1, 5)):
            p = rng.choice(passages)
            a = rng.randrange(len(p))
            text += rng.choice([p, p[a:], p[:a]]) + "".join(rng.choice("efgh") for _ in range(rng.randrange(40)))
        texts.append(text)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, first int")
    got = {r.doc_id: tuple(r)[1:] for r in without_repeats(docs.repartition(3), length).collect()}
    assert got == brute(dict(enumerate(texts)), length)


def test_repeated_passages_of_stored_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").orderBy("doc_id").limit(400)
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert {r.doc_id: tuple(r)[1:] for r in without_repeats(docs).collect()} == brute(texts, 200)
    assert without_repeats(docs.where("false")).count() == 0


def test_repeated_passages_broadcast_nothing(spark):
    text = " ".join(str(i) for i in range(200))
    found = without_repeats(spark.createDataFrame([(1, text), (2, f"{text} or not")], "doc_id long, text string"), 50)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def pairs_won(rows) -> float:
    """The share of pairs in which a text that should score lower does."""
    low, high = ([r.score for r in rows if r.wanted == side] for side in (True, False))
    return sum(a < b for a in low for b in high) / (len(low) * len(high))


def test_scores_tell_texts_of_the_target_kind(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("text is not null")
    target = docs.where("lang = 'de' and doc_id % 2 = 0")
    # All texts are learned from; those with copies are left out of the measurement, since both models know a copy.
    alone = near_copies(docs, similar=10).groupBy("component_id").agg(F.count("*").alias("n")).where("n = 1")
    rows = domain_scores(docs, target).join(docs, "doc_id").where("n_words > 30").join(
        alone.select(F.col("component_id").alias("doc_id")), "doc_id", "left_semi")
    assert pairs_won(rows.where("doc_id % 2 = 1").select("score", F.expr("lang <=> 'de'").alias("wanted")).collect()) > 0.95


def test_a_target_chosen_by_chance_scores_like_the_rest(spark):
    # Each text has words of its own, which a model that learned from the text would know it by.
    rng = random.Random(2)
    texts = [" ".join(f"w{rng.randrange(rng.choice([300, 10**7]))}" for _ in range(200)) for _ in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = domain_scores(docs, docs.where("xxhash64(doc_id) % 2 = 0")).select("score", F.expr("xxhash64(doc_id) % 2 = 0").alias("wanted"))
    assert 0.4 < pairs_won(rows.collect()) < 0.6


def test_scores_equal_a_count_of_every_word_and_pair(spark, monkeypatch):
    monkeypatch.setattr("footfall.llm.domain_scores.GROUP_BYTES", 200_000)
    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randrange(rng.choice([300, 10**7]))}" for _ in range(rng.randrange(1, 600))) for _ in range(700)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def counts(texts):
        words = [t.split() for t in texts]
        return Counter(w for t in words for w in t), Counter(p for t in words for p in zip(t, t[1:]))

    everything, wanted = counts(texts), counts(texts[::5])
    size = len(everything[0])
    assert size > 1 << 16

    def loss(words, model, own):
        one, two = (Counter(m) for m in own)
        total, sum_ = model[0].total(), 0.0
        for before, word in zip([None, *words], words):
            chance = (model[0][word] - one[word] + 1) / (total - one.total() + size)
            if before is not None:
                n = model[0][before] - one[before]
                chance = (min(model[1][before, word] - two[before, word], n) + 8 * chance) / (n + 8)
            sum_ -= math.log(chance)
        return sum_ / len(words)

    rows = domain_scores(docs.repartition(3), docs.where("doc_id % 5 = 0")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = texts[row.doc_id].split()
        assert row.n_words == len(words)
        own = counts([texts[row.doc_id]])
        assert row.target_loss == pytest.approx(loss(words, wanted, own if row.doc_id % 5 == 0 else ((), ())))
        assert row.background_loss == pytest.approx(loss(words, everything, own))


def test_scores_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "one"), (4, "a b a b"), (4, "a b a b")], "doc_id long, text string")
    rows = domain_scores(docs, docs.where("doc_id = 4")).orderBy("doc_id").collect()
    assert [r.n_words for r in rows] == [0, 0, 1, 4, 4]
    assert rows[0].score is None and rows[1].score is None and rows[3].score == rows[4].score < rows[2].score
    assert domain_scores(docs.where("false"), docs.where("false")).count() == 0


def test_pipeline_stages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, sf001).toPandas(), docs.schema)
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] > 0
    assert docs.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3
    encoded = corpus_pipeline.run(spark, sf001)
    assert encoded.count() == docs.count() and encoded.where(F.size("ids") == 0).count() == 0
