"""Quality rules on repetition, from suffix arrays over the words of each text.

The suffixes of a text are sorted by prefix doubling.  Suffixes that share a
beginning then stand side by side, and the longest common prefix of neighbours
gives the repeated passages.  The spans of all repeated passages are united, and
a text fails when they cover too much of it or one of them is too long.

All texts of an Arrow batch are sorted together.  The text's number is part of
each word's hash, so a passage only ever matches within its own text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.llm.textarrays import Words, mixed, pieces, powers, range_hasher, range_hashes, word_hashes, words_of

MIN_WORDS = 10            # shorter texts fail
WINDOW = 5                # a passage of so many words counts when it occurs again
MAX_REPEATED = 0.20       # of a text's characters in words that may lie in repeated passages
MAX_LONGEST = 50          # words that one repeated passage may have
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def longest_repeats(tokens: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest run from there that also starts elsewhere.

    ``tokens`` are words as numbers; sort suffixes by their first 1, 2, 4, ...
    words until no two are equal, then find the common prefixes of neighbours by
    halving steps on hashes of word ranges.
    """
    n = len(tokens)
    _, group, sizes = np.unique(tokens, return_inverse=True, return_counts=True)
    starts = np.cumsum(sizes) - sizes
    rank = np.append(starts[group], -1).astype(np.int32)  # where a position's group begins among the sorted suffixes
    suffixes = np.argsort(rank[:-1], kind="stable").astype(np.int32)
    open_ = np.flatnonzero(sizes[group] > 1).astype(np.int32)
    del group
    step = 1
    while len(open_):
        key = (rank[open_].astype(np.uint64) << np.uint64(32)) | (rank[np.minimum(open_ + step, n)] + 1).astype(np.uint64)
        by_key = np.argsort(key, kind="stable")
        key, moved = key[by_key], open_[by_key]
        del by_key
        old = rank[moved]
        places = np.arange(len(old), dtype=np.int32)
        first_of_old = np.maximum.accumulate(np.where(np.diff(old, prepend=np.int32(-1)) != 0, places, np.int32(0)))
        new_group = np.diff(key, prepend=~key[:1]) != 0
        suffixes[old + places - first_of_old] = moved
        rank[moved] = old + np.maximum.accumulate(np.where(new_group, places, np.int32(0))) - first_of_old
        edges = np.append(np.flatnonzero(new_group), len(old))
        open_ = np.sort(moved[np.repeat(np.diff(edges) > 1, np.diff(edges))])
        step *= 2
    longest = np.zeros(n, np.int64)
    hashed = range_hasher(tokens)
    part = 1 << 18                             # neighbours compared at a time
    for at in range(0, n - 1, part):
        left, right = (suffixes[a:min(a + part, b)].astype(np.int64) for a, b in ((at, n - 1), (at + 1, n)))
        common, span = np.zeros(len(left), np.int64), step // 2
        while span:
            fits = np.flatnonzero(np.maximum(left, right) + common + span <= n)
            a, b = left[fits] + common[fits], right[fits] + common[fits]
            common[fits[hashed(a, a + span) == hashed(b, b + span)]] += span
            span //= 2
        longest[left] = np.maximum(longest[left], common)
        longest[right] = np.maximum(longest[right], common)
    return longest


def covered(lengths: np.ndarray) -> np.ndarray:
    """Which positions lie in the union of the spans ``[i, i + lengths[i])``."""
    return np.maximum.accumulate(np.arange(len(lengths)) + lengths) > np.arange(len(lengths))


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def repeated_lines(words: Words, random_bytes: np.ndarray) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line of the text."""
    breaks = np.flatnonzero(words.data == 0x0A)
    starts = np.union1d(words.bounds[:-1], breaks + 1)
    starts = starts[starts < len(words.data)]
    ends = np.minimum(np.append(starts[1:], len(words.data)), len(words.data))
    ends = ends - ((ends > starts) & (words.data[ends - 1] == 0x0A))
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[full], ends[full]
    text = np.searchsorted(words.bounds, starts, side="right") - 1
    lines = mixed(range_hashes(random_bytes, starts, ends) + mixed(text.astype(np.uint64)))
    _, firsts = np.unique(lines, return_index=True)
    count = len(words.bounds) - 1
    return np.bincount(text, minlength=count) - np.bincount(text[firsts], minlength=count)


def measure(texts: pa.Array, max_repeated: float = MAX_REPEATED, max_longest: int = MAX_LONGEST) -> dict[str, np.ndarray]:
    """The figures of each text and the verdict on it."""
    words = words_of(texts)
    hashes = word_hashes(words, fold_case=False)
    n_words = np.diff(words.of_text)
    text = np.repeat(np.arange(len(n_words), dtype=np.uint64), n_words)
    longest = longest_repeats(mixed(hashes + mixed(text)))
    longest[longest < WINDOW] = 0
    again = covered(longest)
    repeated = sums_by_text(again, words.of_text)
    top = np.zeros(len(n_words), np.int64)
    np.maximum.at(top, text.astype(np.int64), longest)
    characters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80, dtype=np.int64)])
    sizes = characters[words.ends] - characters[words.starts]
    word_chars = sums_by_text(sizes, words.of_text)
    repeated_chars = sums_by_text(sizes * again, words.of_text)
    failed = (n_words < MIN_WORDS) | (100 * repeated > 20 * n_words)
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": sums_by_text(_SYMBOLS[words.data], words.bounds),
        "n_dup_lines": repeated_lines(words, powers(257, 0xD1342543DE82EF95)[1:][words.data]),
        "n_repeat_words": repeated,
        "n_repeat_chars": repeated_chars,
        "longest_repeat": top,
        "base_failed": failed,
        "kept": ~failed & (repeated_chars <= max_repeated * word_chars) & (top <= max_longest),
    }


def quality_report(docs: DataFrame, max_repeated: float = MAX_REPEATED, max_longest: int = MAX_LONGEST) -> DataFrame:
    """Per document its word, symbol, line and repetition figures, and whether it is ``kept``.

    ``base_failed`` marks texts of under 10 words and those with over 20% of
    their words in repeated five-word windows.  The others are kept unless
    repeated passages cover more than ``max_repeated`` of the characters in words,
    so long words weigh more, or the longest one has over ``max_longest`` words.  Null and empty texts have no
    words and fail.  Repeated rows are each reported, other columns are ignored,
    and an empty input gives an empty result.
    """
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"], **measure(batch["text"], max_repeated, max_longest)})

    return docs.select("doc_id", "text").mapInArrow(
        report, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                "n_repeat_words long, n_repeat_chars long, longest_repeat long, base_failed boolean, kept boolean")


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text :func:`quality_report` keeps."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            yield batch.filter(pa.array(measure(batch["text"])["kept"]))

    return docs.mapInArrow(keep, docs.schema)
