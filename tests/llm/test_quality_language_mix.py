"""Repetition figures against brute force, held-out language accuracy, and mixes against their targets."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm import language, mixing, repetition

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_figures(text):
    """Words, their characters, symbols, repeated lines, words and characters in repeated windows, longest repeat."""
    words = WORD.findall(text or "")
    lines, again = set(), 0
    for line in filter(WORD.search, (text or "").split("\n")):
        again += line in lines
        lines.add(line)
    covered, longest = set(), 0
    for size in range(5, len(words)):
        places = defaultdict(list)
        for i in range(len(words) - size + 1):
            places[tuple(words[i:i + size])].append(i)
        starts = [i for found in places.values() if len(found) > 1 for i in found]
        if not starts:
            break
        longest = size
        covered.update(j for i in starts for j in range(i, i + size))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again,
            len(covered), sum(len(words[i]) for i in covered), longest)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = ["", None, " \n\t ", "one", "a b c d e " * 60, "é# ñ$ " * 3, "x\n\nx\n x\nx", "w " * 3000,
            "same line here\n" * 4 + "end", "tab\x0bfeed\x0cé\xa0nbsp"]
    for _ in range(120):
        words = [rng.choice("abcdefgh") for _ in range(rng.randrange(60))]
        made.append("".join(w + rng.choice([" ", "  ", "\n"]) for w in words))
    passage = " ".join(f"w{i}" for i in range(60))
    # Few words, but most characters, lie in a passage that occurs twice.
    address = " ".join(c * 40 for c in "abcdef")
    made.append(address + " " + " ".join(f"u{i}" for i in range(60)) + " " + address)
    made.append(passage + " " + " ".join(f"v{i}" for i in range(900)) + " " + passage)
    return made


def test_quality_report_equals_brute_force(spark, texts):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, kept int")
    got = {r.doc_id: r for r in repetition.quality_report(docs.repartition(3)).collect()}
    for i, text in enumerate(texts):
        want = brute_figures(text) if text != "w " * 3000 else (3000, 3000, 0, 0, 3000, 3000, 2999)
        row = got[i]
        assert want == tuple(row)[1:8], text
        assert row.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert row.kept == (not row.base_failed and want[5] <= 0.2 * want[1] and want[6] <= 50)
    kept = {r.doc_id for r in repetition.good_documents(docs).collect()}
    assert kept == {i for i in got if got[i].kept}
    assert all(not got[len(texts) - k].base_failed and not got[len(texts) - k].kept for k in (1, 2))
    assert got[len(texts) - 2].longest_repeat == 6
    assert repetition.quality_report(docs.where("false")).count() == 0


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.col("doc_id") % 3 == 0
    dictionaries = language.learn_dictionaries(docs.where(~held_out))
    found = language.identify_languages(docs.where(held_out), dictionaries).join(docs, "doc_id")
    right, total = found.agg(F.sum((F.col("best") == F.col("lang")).cast("int")), F.count("lang")).first()
    assert right / total >= 0.9


def test_languages_of_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, "12 ²½ !?"), (4, "der die das und"), (5, "x"), (6, "漢字")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = {"de": b"der die das und ist nicht", "en": b"the and is not that of"}
    got = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    assert [got[i].best == "und" for i in range(1, 7)] == [True, True, True, False, False, False]
    assert got[4].lang_id == "de" and got[5].lang_id == "und"
    assert all(0 <= r.margin <= 1 for r in got.values())
    labelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert language.learn_dictionaries(labelled) == {}
    assert {r.best for r in language.identify_languages(docs, {}).collect()} == {"und"}


@pytest.mark.parametrize("size", [1, 2, 3, 5, 64, 1000])
def test_permutation_reaches_every_index_once(size):
    assert sorted(mixing.permuted(np.arange(size), size, 3)) == list(range(size))


def test_targets_share_the_total_and_stop_at_the_limit():
    sizes, weights = np.array([1000, 10, 100, 0]), np.array([1.0, 5.0, 2.0, 5.0])
    targets = mixing.share_out(sizes, weights, 3)
    assert targets.sum() == pytest.approx(1110) and targets[1] == 30 and targets[3] == 0
    assert targets[2] == 300 and targets[0] == pytest.approx(780)


@pytest.fixture(scope="module")
def sources(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        source = rng.choice(["a", "b", "b", "b", "c", None])
        text = rng.choice([None, "", " "]) if i % 50 == 0 else "".join(
            f" w{i}-{k}" + rng.choice(["", "\n"]) for k in range(rng.randrange(1, 400)))
        rows.append((i, text, source, len(text or ""), 1, 2))
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, block int, part int")


def test_mix_meets_its_targets_and_limits(sources):
    plan = mixing.mixture(sources, shard_blocks=100)
    rows = plan.withColumn("taken", mixing.words_taken()).join(sources.select("doc_id", "source", "text"), "doc_id").collect()
    assert len(rows) == 600
    by_source = defaultdict(list)
    for row in rows:
        assert row.size == len(WORD.findall(row.text or "")) == sum(p["words"] for p in row.parts)
        assert row.taken <= 3 * row.size
        by_source[row.source].append(row)
    for found in by_source.values():
        assert sum(r.size for r in found) == found[0].source_size
        assert sum(r.taken for r in found) == pytest.approx(found[0].target, abs=130)
    assert sum(r[0].target for r in by_source.values()) == pytest.approx(sum(r.size for r in rows))
    again = {r.doc_id: r.parts for r in mixing.mixture(sources.repartition(7), shard_blocks=100).collect()}
    assert again == {r.doc_id: r.parts for r in rows}


def test_mixed_documents_hold_the_words_taken(sources):
    taken = {r.doc_id: r.taken for r in mixing.mixture(sources).select("doc_id", mixing.words_taken().alias("taken")).collect()}
    originals = {r.doc_id: r.text for r in sources.collect()}
    sources = sources.withColumnRenamed("part", "parts")
    mixed = mixing.mixed_documents(sources)
    assert mixed.columns == sources.columns
    got = defaultdict(int)
    for row in mixed.collect():
        words = WORD.findall(row.text)
        assert words and set(words) <= set(WORD.findall(originals[row.doc_id])) and row.n_chars == len(row.text)
        got[row.doc_id] += len(words)
    assert got == {i: n for i, n in taken.items() if n}


@pytest.mark.parametrize("block_words", [64, 256])
def test_small_sources_are_taken_as_often_as_allowed(spark, block_words):
    sizes = [1, 10, 42, 65, 257, 20_000]
    docs = spark.createDataFrame([(i, "w " * n, f"s{i}") for i, n in enumerate(sizes)], "doc_id long, text string, source string")
    taken = {r.size: r.taken for r in mixing.mixture(docs, block_words=block_words).select(
        "size", mixing.words_taken().alias("taken")).collect()}
    assert all(taken[n] == 3 * n for n in sizes[:-1])


def test_mix_of_an_empty_table_is_empty(sources):
    assert mixing.mixture(sources.where("false")).count() == 0
    assert mixing.mixed_documents(sources.where("source is null and doc_id < 0")).count() == 0
