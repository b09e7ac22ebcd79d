"""Find license notices in texts by diagonal voting.

Every run of three words of every text is looked up among the runs of all known
phrases and notices.  A hit at word ``at`` of the text and word ``place`` of the
notice lies on the diagonal ``at - place``; a notice that stands in the text puts
its hits on one diagonal, or on neighbouring ones where words were put in or left
out.  Diagonals that gather most of a notice's words are reported.

The notices are a short fixed list, so their runs are broadcast and the texts' runs
never move.  Only hits are shuffled, and one row per text with its number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.llm.license_texts import NOTICES, PHRASES
from footfall.llm.textarrays import Words, mixed, pieces, word_hashes, words_of

RUN = 3             # words looked up together
SHIFT = 4           # diagonals this far apart belong to one place of a notice
LEAST_SHARE = 0.8   # of a notice's words that a place must have
SHORT = 10          # a notice with fewer words must be there whole
MOST_RUNS = 100_000  # of all notices together: what is broadcast
TEXT_END = 0        # stands for a run at the end of every text, so that no text is without a row

# Words are runs of digits, ASCII letters and characters beyond ASCII.
BETWEEN_WORDS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


def runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each run of words within one text: the text's number, the run's first word there, and its hash."""
    hashes = word_hashes(words, fold_case=True)
    scale = mixed(np.arange(31, 31 + RUN, dtype=np.uint64)) | np.uint64(1)
    found = np.zeros(max(0, len(hashes) - RUN + 1), np.uint64)
    for k in range(RUN):
        found += hashes[k:k + len(found)] * scale[k]
    text = np.repeat(np.arange(len(words.of_text) - 1), np.diff(words.of_text))
    whole = np.flatnonzero(text[:len(found)] == text[RUN - 1:])
    return text[whole], whole - words.of_text[text[whole]], (mixed(found) | np.uint64(1))[whole].view(np.int64)


def text_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, at, run`` for every run of words, and a row with ``TEXT_END`` and the number of words per text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = words_of(batch["text"], BETWEEN_WORDS)
            text, at, run = runs(words)
            rows = np.concatenate([text, np.arange(batch.num_rows)])
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].take(pa.array(rows)), pa.array(np.concatenate([at, np.diff(words.of_text)])),
                pa.array(np.concatenate([run, np.full(batch.num_rows, TEXT_END)]))], ["doc_id", "at", "run"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, at long, run long")


def notice_runs(spark: SparkSession, phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    """``run, place, notice, label, words, exact`` for every run of every phrase and notice."""
    listed = [*phrases, *notices]
    words = words_of(pa.array([text for _, text in listed]), BETWEEN_WORDS)
    sizes = np.diff(words.of_text).tolist()
    if min(sizes) < RUN or sum(sizes) > MOST_RUNS:
        raise ValueError(f"each notice needs {RUN} words or more, and all together at most {MOST_RUNS}")
    rows = [(run, place, n, listed[n][0], sizes[n], n < len(phrases))
            for n, place, run in zip(*(column.tolist() for column in runs(words)))]
    return spark.createDataFrame([*rows, (TEXT_END, 0, -1, None, 0, False)],
                                 "run long, place long, notice int, label string, words int, exact boolean")


def license_places(docs: DataFrame, phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    """Where notices stand: ``doc_id, notice, label, exact, first_word, share``.

    Rows with ``notice`` -1 tell the number of words of each text in ``first_word``.
    """
    known = notice_runs(docs.sparkSession, phrases, notices)
    votes = (text_runs(docs).join(F.broadcast(known), "run")
             .groupBy("doc_id", "notice", "label", "words", "exact", (F.col("at") - F.col("place")).alias("diagonal"))
             .agg(F.collect_set("place").alias("places")))
    # Places of a phrase never merge: their diagonals are spread too far apart to be neighbours.
    lane = F.col("diagonal") * F.when(F.col("exact") | (F.col("notice") < 0), SHIFT + 1).otherwise(1)
    near = Window.partitionBy("doc_id", "notice").orderBy("lane").rangeBetween(-SHIFT, SHIFT)
    strength = F.struct(F.size("places").alias("n"), (-F.col("lane")).alias("before"))
    # The words of a notice that a place has, each counted once, whichever neighbour found it.
    covered = F.array_distinct(F.flatten(F.transform(
        F.flatten(F.collect_list("places").over(near)), lambda place: F.sequence(place, place + RUN - 1))))
    least = F.when(F.col("exact") | (F.col("words") < SHORT), 1.0).otherwise(LEAST_SHARE)
    return (votes.withColumn("lane", lane)
            .withColumn("strongest", F.max(strength).over(near) == strength)
            .withColumn("share", F.when(F.col("notice") >= 0, F.size(covered) / F.col("words")))
            .where("strongest").where((F.col("notice") < 0) | (F.col("share") >= least))
            .select("doc_id", "notice", "label", "exact", F.col("diagonal").alias("first_word"), "share"))


def license_report(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES,
                   notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """The licenses that every text names or carries.

    Takes ``doc_id`` and ``text``; A-Z are compared as a-z, and anything between
    words is ignored.  Returns per document ``doc_id, n_words``; ``n_base``, the
    places where a phrase stands word for word, with the smallest and largest of
    their first words, ``first_word`` and ``last_word``, counted from 0 (null
    without one); ``base_labels`` of these phrases; ``labels`` of phrases and
    notices, both distinct, sorted and joined by commas; and ``score``, the largest
    share of a phrase or notice found, 0 to 1.  A notice counts with 80% of its
    words in order, one of fewer than ten words only whole.  Null and empty texts have no words.  Rows with the same
    ``doc_id`` are read as one document, in which equal places count once.  Other
    columns are ignored; an empty input gives an empty result.
    """
    exact = F.col("exact")
    labels = [F.array_join(F.array_sort(F.collect_set(label)), ",") for label in (F.when(exact, F.col("label")), F.col("label"))]
    return license_places(docs, phrases, notices).groupBy("doc_id").agg(
        F.max(F.when(F.col("notice") < 0, F.col("first_word"))).alias("n_words"),
        F.count_if(exact).alias("n_base"),
        F.min(F.when(exact, F.col("first_word"))).alias("first_word"),
        F.max(F.when(exact, F.col("first_word"))).alias("last_word"),
        labels[0].alias("base_labels"), labels[1].alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"))
