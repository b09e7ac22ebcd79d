"""Score documents by cross-entropy difference between two language models.

A target model learns from documents of the wanted kind, a background model from the
whole corpus; neither learns from the text that it scores.  Both are bigram models that
count every distinct word and word pair, so they grow with the corpus.  A document's score is the mean difference of the two
losses per word: the lower, the more the text reads like the target.

No task holds a whole model.  Documents are dealt into groups of bounded size.  Each
group lists its distinct words and pairs once, split by ranges of their hashes; each
range adds up its counts and answers every group in the order of its list.  So a word
that all texts share costs one entry per group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.components import stored, stored_by
from footfall.llm.textarrays import mixed, packed_texts, unpacked, word_hashes, words_of

GROUP_BYTES = 8 << 20     # text in a group of documents, about
RANGE_BYTES = 16 << 20    # text for each range of hashes, at most
LEAST_RANGES = 1 << 10
BACKING = 8.0             # weight of a word's own chance beside its counts after the word before
SUMS = -1                 # stands for a group in the rows that sum up a range
_U64 = np.uint64
NONE = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("target_loss", pa.float64()),
                  ("background_loss", pa.float64())]).empty_table()


def keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each word's key, that of the pair it ends, whether it begins a text, and the words of each text.

    Keys are 64-bit hashes; those of words are even, those of pairs odd.
    """
    words = words_of(texts)
    hashes = word_hashes(words, fold_case=True)
    begins = np.zeros(len(hashes), bool)
    begins[words.of_text[:-1][np.diff(words.of_text) > 0]] = True
    pair = mixed(np.roll(hashes, 1) * _U64(3) + hashes)
    return hashes & ~_U64(1), pair | _U64(1), begins, np.diff(words.of_text)


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed with bytes of equal weight side by side."""
    return zstandard.compress(numbers.astype(_U64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def numbers_of(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view(_U64).ravel()


def summed(found: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Sorted distinct keys of all parts, and for each the sums of the numbers that go with it."""
    all_keys, *numbers = (np.concatenate(column) for column in zip(*found))
    distinct, of = np.unique(all_keys, return_inverse=True)
    return distinct, *(np.bincount(of, n, len(distinct)).astype(np.int64) for n in numbers)


def listed(group: int, tally: tuple[np.ndarray, ...], ranges: int) -> pa.Table:
    """The distinct keys of a group and their counts, a row per range of hashes."""
    distinct, n, chosen = tally
    of_range = (distinct >> _U64(65 - ranges.bit_length())).astype(np.int64)
    met, first = np.unique(of_range, return_index=True)
    bounds = [*first.tolist(), len(distinct)]
    return pa.table({
        "group": pa.array([group] * len(met), pa.int64()), "range": pa.array(met, pa.int64()),
        "keys": pa.array([packed(np.diff(distinct[a:b], prepend=_U64(0))) for a, b in zip(bounds, bounds[1:])], pa.binary()),
        "n": pa.array([packed(n[a:b]) for a, b in zip(bounds, bounds[1:])], pa.binary()),
        "chosen": pa.array([packed(chosen[a:b]) for a, b in zip(bounds, bounds[1:])], pa.binary())})


def model_counts(lists: DataFrame) -> DataFrame:
    """For each list of a group, how often its keys occur in the whole corpus and in the target.

    A row with group ``SUMS`` has the range's distinct words and the words of both models.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for place, found in groupby(rows, key=lambda row: row[1]):
            groups, _, *parts = zip(*found)
            lists = [(np.cumsum(numbers_of(k), dtype=_U64), numbers_of(n), numbers_of(c)) for k, n, c in zip(*parts)]
            distinct, corpus, target = summed(lists)
            word = distinct & _U64(1) == 0
            out = [(SUMS, place, None, None, int(word.sum()), int(target[word].sum()), int(corpus[word].sum()))]
            for group, (own, _, _) in zip(groups, lists):
                here = np.searchsorted(distinct, own)
                out.append((group, place, packed(target[here]), packed(corpus[here]), 0, 0, 0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*out), [pa.int64()] * 2 + [pa.binary()] * 2 + [pa.int64()] * 3)],
                ["group", "range", "target", "corpus", "vocabulary", "target_words", "corpus_words"])

    return lists.repartition("range").sortWithinPartitions("range").mapInArrow(
        add_up, "group long, range long, target binary, corpus binary, "
                "vocabulary long, target_words long, corpus_words long")


def losses(word_counts: np.ndarray, pair_counts: np.ndarray, total: np.ndarray, vocabulary: int, begins: np.ndarray) -> np.ndarray:
    """Negative log-probability of each word after the one before it, from the counts of both."""
    own = (word_counts + 1) / (total + vocabulary)
    before = np.roll(word_counts, 1)
    after = (np.minimum(pair_counts, before) + BACKING * own) / (before + BACKING)
    return -np.log(np.where(begins, own, after))


def counts_within(text: np.ndarray, key: np.ndarray) -> np.ndarray:
    """How often each position's key, given by its number, occurs in its own text."""
    _, of, n = np.unique(text * (1 + key.max(initial=0)) + key, return_inverse=True, return_counts=True)
    return n[of]


def domain_scores(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id, n_words, target_loss, background_loss`` and ``score``, their difference, per word.

    ``target`` has the ``doc_id`` of documents of the wanted kind; the background model
    learns from all of ``docs``.  Both leave out the text in question.  Null texts and texts
    without words have 0 words and null losses and score.  An empty target knows no word, so
    that scores rank texts by how rare their words are.  Repeated rows count and are scored
    each; other columns are ignored; an empty input gives an empty result.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(LEAST_RANGES, 1 << (size // RANGE_BYTES).bit_length())
    group = F.pmod(F.xxhash64("doc_id"), F.lit(1 + size // GROUP_BYTES)).alias("group")
    texts = stored_by(packed_texts(docs).select("*", group), "group", "domain_scores")
    wanted = target.select(group, "doc_id").distinct()

    def list_group(key: tuple, rows: pa.Table, chosen: pa.Table) -> pa.Table:
        parts = [(np.zeros(0, _U64), *[np.zeros(0, np.int64)] * 2)]
        for part in unpacked(rows.select(["doc_id", "packed"]).to_batches()):
            word, pair, begins, n = keys(part["text"])
            of_target = np.repeat(pc.is_in(part["doc_id"], chosen["doc_id"].combine_chunks()).to_numpy(zero_copy_only=False), n)
            found, of_target = np.concatenate([word, pair[~begins]]), np.concatenate([of_target, of_target[~begins]])
            parts.append(summed([(found, np.ones(len(found), np.int64), of_target)]))
        return listed(key[0].as_py(), summed(parts), ranges)

    lists = texts.groupBy("group").cogroup(wanted.groupBy("group")).applyInArrow(
        list_group, "group long, range long, keys binary, n binary, chosen binary")
    counts = stored(model_counts(lists), "domain_scores")
    vocabulary, *totals = (n or 0 for n in counts.agg(
        F.sum("vocabulary"), F.sum("target_words"), F.sum("corpus_words")).first())

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        parts = []
        for part in unpacked(rows.select(["doc_id", "packed"]).to_batches()):
            word, pair, begins, n = keys(part["text"])
            # A text's first word ends no pair; its own key stands in and is not used.
            distinct, of = np.unique(np.concatenate([word, np.where(begins, word, pair)]), return_inverse=True)
            parts.append((part["doc_id"], distinct, of.astype(np.int32), begins, n))
        known = np.unique(np.concatenate([distinct for _, distinct, *_ in parts]))
        chosen = answers["doc_id"].combine_chunks().drop_null()
        answers = answers.filter(pc.is_valid(answers["range"])).sort_by("range")
        models = [np.concatenate([np.zeros(0, np.int64), *(numbers_of(a).astype(np.int64) for a in answers[name].to_pylist())])
                  for name in ("target", "corpus")]
        out = []
        for doc_id, distinct, of, begins, n in parts:
            text = np.repeat(np.arange(len(n)), n)
            word, pair = np.searchsorted(known, distinct)[of].reshape(2, -1)
            own, own_pair = counts_within(text, word), counts_within(text, pair)
            learned = pc.is_in(doc_id, chosen).to_numpy(zero_copy_only=False)
            means = []
            for model, total, known_text in zip(models, totals, (learned, np.ones(len(n), bool))):
                left_out = known_text[text]
                loss = losses(model[word] - own * left_out, np.maximum(model[pair] - own_pair * left_out, 0),
                              (total - n * known_text)[text], vocabulary, begins)
                means.append(pa.array(np.bincount(text, loss, len(n)) / np.maximum(n, 1), mask=n == 0))
            out.append(pa.table([doc_id, pa.array(n, pa.int64()), *means], ["doc_id", "n_words", "target_loss", "background_loss"]))
        return pa.concat_tables(out)

    answers = counts.where(F.col("group") != SUMS).select("group", "range", "target", "corpus", F.lit(None).cast("long").alias("doc_id"))
    ids = wanted.select("group", *[F.lit(None).cast(kind).alias(name) for name, kind in answers.dtypes[1:4]], "doc_id")
    # Only groups with texts are scored: ids of documents that are not there have none.
    return texts.groupBy("group").cogroup(answers.union(ids).groupBy("group")).applyInArrow(
        lambda rows, found: score(rows, found) if rows.num_rows else NONE,
        "doc_id long, n_words long, target_loss double, background_loss double"
    ).withColumn("score", F.col("target_loss") - F.col("background_loss"))
