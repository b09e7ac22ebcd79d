"""License scans against a search word by word, and notices with changed words."""

from __future__ import annotations

import re

import pytest

from footfall.llm.license_texts import NOTICES, PHRASES
from footfall.llm.licenses import license_report, notice_runs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
MIT = NOTICES[0][1]
# Texts made up for the test.
TEXTS = [
    None, "", " \n", "mit", "Released under the MIT License.", "under the mit, license under the MIT-license",
    "CC BY-NC 4.0, cc by nc cc by nc; CC BY 4.0", "Licensed under the Apache License, Version 2.0.",
    "the MIT license under the\nmit", "été under the mit license été", "under the mit\x00license", "under the mitÉ license",
    "This work is licensed under the GNU General Public License, version 3.", "word " * 30_000 + "cc by nc " * 2_000,
    "preface " * 7 + MIT, MIT.replace("free of charge", "completely and really free of any charge"),
    " ".join(MIT.split()[:60]), "under the the mit license",
]


def lowered(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def searched(text: str | None) -> tuple:
    """The base figures of a text, found by trying every phrase at every word."""
    words = WORD.findall(lowered(text or ""))
    found = [(at, label) for label, phrase in PHRASES for wanted in [lowered(phrase).split()]
             for at in range(len(words)) if words[at:at + len(wanted)] == wanted]
    places = [at for at, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({n for _, n in found}))


@pytest.fixture(scope="module")
def report(spark):
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, label string, run int")
    return {r.doc_id: r for r in license_report(docs.repartition(3)).collect()}


def test_phrases_equal_a_search_word_by_word(report):
    assert {i: tuple(report[i])[1:6] for i in report} == {i: searched(t) for i, t in enumerate(TEXTS)}


def test_notices_are_found_with_words_put_in_and_not_when_cut_short(report):
    by_text = {TEXTS[i]: report[i] for i in report}
    assert by_text[TEXTS[12]].labels == "gpl-3" and by_text[TEXTS[12]].score == 1
    assert by_text[TEXTS[14]].labels == "mit" and by_text[TEXTS[14]].score == 1
    assert by_text[TEXTS[15]].labels == "mit" and 0.8 <= by_text[TEXTS[15]].score < 1
    assert by_text[TEXTS[16]].labels == "" and by_text[TEXTS[16]].score == 0


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, TEXTS[4]), (1, TEXTS[4]), (None, TEXTS[4])], "doc_id long, text string")
    assert {(r.doc_id, r.n_words, r.n_base) for r in license_report(docs).collect()} == {(1, 5, 1), (None, 5, 1)}
    assert license_report(docs.where("false")).count() == 0


def test_notices_shorter_than_a_run_are_refused(spark):
    with pytest.raises(ValueError):
        notice_runs(spark, [("x", "two words")], NOTICES)
