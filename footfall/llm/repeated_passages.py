"""Remove passages that occur elsewhere, by prefix doubling over a sparse suffix array.

A full suffix array holds a row per byte.  Here each run of neighbouring positions
is sorted as one, by an anchor: the position whose next bytes hash lowest among
those that follow.  Equal strings have equal anchors, so copies always meet.

1. Anchors are ranked by the bytes that every string of their run must share.
   Those with a unique rank are done: nothing in their run repeats.
2. The others are ranked again by rank and whole context.  Where that repeats,
   all strings of the run do.
3. Where it does not, at the edges of repeated passages, the run is cut into parts
   of a few positions.  A part is ranked by the bytes that its strings share, which
   is nearly all of them.
4. Strings of parts whose rank repeats differ in a few bytes at most.  Those bytes
   travel with the part and tell its strings apart, without another look at the text.

Ranks are hashes of 128 bits from step 2 on, so equal ranks mean equal bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.components import stored, stored_by
from footfall.llm.textarrays import mixed, packed_texts, pieces, powers, text_bytes, unpacked

_U64 = np.uint64
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


class StringHashes:
    """Hashes of any substrings of a batch of texts."""

    def __init__(self, data: np.ndarray, lane: int) -> None:
        size = 1 << max(16, len(data).bit_length())
        random = np.random.default_rng(100 + lane).integers(0, 2**64, 256, _U64, endpoint=False)
        self._sums = np.zeros(len(data) + 1, _U64)
        np.cumsum(random[data] * powers(size, _BASES[lane])[:len(data)], out=self._sums[1:])
        self._back = powers(size, pow(_BASES[lane], -1, 2**64))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._back[starts])


def window_of(length: int) -> int:
    """Positions among which a string's anchor is chosen; a wider window means fewer anchors."""
    return length * 4 // 5


def anchored_runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First and last position of each run of strings with the same anchor, and the anchor."""
    window, gram = window_of(length), max(1, length // 8)
    ends = np.repeat(bounds[1:], np.diff(bounds))
    starts = np.flatnonzero(np.arange(len(data)) + length <= ends)
    if not len(starts):
        return starts, starts, starts
    at = np.arange(len(data) - gram + 1)
    least = (StringHashes(data, 0).of(at, at + gram) & ~_U64(0xFFFFFFFF)) | at.astype(_U64)
    width = 1
    while width < window:
        step = min(width, window - width)
        least[:-step] = np.minimum(least[:-step], least[step:])
        width += step
    anchor = (least[starts] & _U64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.diff(anchor, prepend=-1) != 0)
    return starts[new], starts[np.append(new[1:], len(starts)) - 1], anchor[new]


def anchors(docs: DataFrame, length: int) -> DataFrame:
    """A row per anchor: where its run starts, its ``shape``, and the ranks ``core`` and ``context``.

    ``shape`` is ``length`` times the way from the run's first position to the anchor, plus that to its last.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            data, bounds = text_bytes(batch["text"])
            first, last, anchor = anchored_runs(data, bounds, length)
            text = np.searchsorted(bounds, first, side="right") - 1
            core = StringHashes(data, 0).of(anchor, anchor + length - window_of(length) + 1)
            shape = (anchor - first) * length + last - first
            context = mixed(StringHashes(data, 1).of(first, last + length) + mixed(shape.astype(_U64)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(text)), pa.array(first - bounds[text], pa.int32()),
                 pa.array(shape), pa.array(core.view(np.int64)), pa.array(context.view(np.int64))],
                ["doc_id", "first", "shape", "core", "context"])

    return docs.select("doc_id", "text").mapInArrow(
        find, "doc_id long, first int, shape long, core long, context long")


def part_of(length: int) -> int:
    """Positions in a part of a run."""
    return max(1, length // 12)


def open_parts(candidates: DataFrame, length: int) -> DataFrame:
    """The parts of all runs that are still to be told apart.

    A part's strings start ``low`` to ``high`` bytes before ``head``.  They share the bytes ranked
    by ``a`` and ``b``; ``edge`` holds the bytes before and after these.
    """
    part = part_of(length)
    core = length - part + 1
    around = np.concatenate([np.arange(1 - part, 0), np.arange(core, length)])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in unpacked(batches):
            data, bounds = text_bytes(batch["text"])
            runs = [(i, run["first"], run["shape"]) for i, found in enumerate(batch["runs"].to_pylist())
                    for run in found if run["open"]]
            if not runs:
                continue
            text, first, shape = np.array(runs).T
            last, anchor = first + shape % length, first + shape // length
            nearest = (anchor - last) // part
            count = (anchor - first) // part - nearest + 1
            turn = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            text, first, last, anchor = (np.repeat(x, count) for x in (text, first, last, anchor))
            head = anchor - (np.repeat(nearest, count) + turn) * part
            low, high = np.maximum(head - last, 0), np.minimum(head - first, part - 1)
            at = head[:, None] + around
            # Bytes that no string of the run covers count as zero.
            inside = (at >= first[:, None]) & (at < last[:, None] + length)
            edge = np.where(inside, data[np.where(inside, at + bounds[text][:, None], 0)], 0).astype(np.uint8)
            start = head + bounds[text]
            a, b = (StringHashes(data, lane).of(start, start + core).view(np.int64) for lane in (0, 1))
            ends = np.arange(len(head) + 1, dtype=np.int32) * len(around)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(text)), pa.array(head, pa.int32()), pa.array(low, pa.int32()),
                 pa.array(high, pa.int32()), pa.array(a), pa.array(b),
                 pa.Array.from_buffers(pa.binary(), len(head), [None, pa.py_buffer(ends), pa.py_buffer(edge.tobytes())])],
                ["doc_id", "head", "low", "high", "a", "b", "edge"])

    return candidates.select("doc_id", "packed", "runs").mapInArrow(
        rank, "doc_id long, head int, low int, high int, a long, b long, edge binary")


def sharing(rows: DataFrame, *rank: str) -> DataFrame:
    """The rows whose rank occurs more than once.

    The repeated ranks are stored first: the join then deals out both sides itself, and Spark can
    split a rank that very many rows have.
    """
    repeated = rows.groupBy(*rank).agg(F.count(F.lit(1)).alias("all")).where("all > 1").select(*rank)
    return rows.join(stored(repeated, "repeated_passages/ranks").hint("merge"), list(rank), "left_semi")


def repeated_in_parts(parts: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``first`` and ``last`` of the strings in these parts that occur more than once.

    All joins are merges, here and below: stored ranks compress to a fraction of what they take in
    memory, so Spark would choose to broadcast tables that grow with the texts.
    """
    part = part_of(length)
    alike = ["a", "b", "low", "high", "edge"]
    contexts = parts.groupBy(*alike).agg(F.count(F.lit(1)).alias("same"), F.min(F.struct("doc_id", "head")).alias("one"))
    whole = parts.join(contexts.where("same > 1").hint("merge"), alike, "left_semi").select(
        "doc_id", (F.col("head") - F.col("high")).alias("first"), (F.col("head") - F.col("low")).alias("last"))
    rest = F.substring("edge", part - F.col("back"), F.lit(part - 1))
    strings = contexts.withColumn("back", F.explode(F.sequence("low", "high"))).select(
        "a", F.xxhash64("b", "back", rest).alias("string"), "back", "same", "one")
    again = strings.groupBy("a", "string").agg(F.sum("same").alias("all")).where("all > 1")
    start = F.col("one.head") - F.col("back")
    single = strings.where("same = 1").join(again.hint("merge"), ["a", "string"], "left_semi").select(
        "one.doc_id", start.alias("first"), start.alias("last"))
    return whole.union(single)


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Each text without the bytes covered by a ``length``-byte string that also starts elsewhere.

    Takes ``doc_id`` (unique) and ``text``, read as UTF-8.  Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs of bytes) and
    ``kept_sha256`` of the bytes that remain.  Strings never reach across
    documents; a second occurrence in the same document counts, also one that
    overlaps the first; all occurrences go.  Null counts as empty.  Other columns
    are ignored; an empty input gives an empty result.
    """
    # Finding the anchors a second time costs less than storing or moving those that turn out unique.
    found = stored(sharing(anchors(docs, length), "core"), "repeated_passages/anchors")
    contexts = found.groupBy("core", "context").agg(F.count(F.lit(1)).alias("same"), F.min(F.struct("doc_id", "first")).alias("one"))
    ranked = contexts.join(contexts.groupBy("core").agg(F.count(F.lit(1)).alias("contexts")).hint("merge"), "core")
    # One run per context is enough to tell whether other contexts share its strings.
    run = F.struct("first", "shape", (F.col("same") > 1).alias("repeated"),
                   ((F.col("contexts") > 1) & (F.col("one") == F.struct("doc_id", "first"))).alias("open"))
    runs = (found.join(ranked.hint("merge"), ["core", "context"]).where("same > 1 or contexts > 1")
            .groupBy("doc_id").agg(F.collect_list(run).alias("runs")))
    # The texts move once, to the buckets of their ids.
    candidates = stored_by(packed_texts(docs).join(runs.hint("merge"), "doc_id"), "doc_id", "repeated_passages/candidates")

    parts = stored(sharing(open_parts(candidates, length), "a", "b"), "repeated_passages/parts")
    more = repeated_in_parts(parts, length).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("more"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in unpacked(batches):
            rows = []
            for text, found, more in zip(batch["text"].to_pylist(), batch["runs"].to_pylist(), batch["more"].to_pylist()):
                data = np.frombuffer(text.encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                runs = [(run["first"], run["first"] + run["shape"] % length) for run in found if run["repeated"]]
                for first, last in runs + [(run["first"], run["last"]) for run in more or []]:
                    change[first] += 1
                    change[last + length] -= 1
                gone = np.cumsum(change[:-1]) > 0
                spans = np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)
                rows.append((int(gone.sum()), spans, hashlib.sha256(data[~gone].tobytes()).hexdigest()))
            removed, spans, digests = zip(*rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                                              pa.array(digests)], ["doc_id", "n_removed", "n_spans", "digest"])

    changed = candidates.join(more.hint("merge"), "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_removed long, n_spans long, digest string")
    text = F.coalesce("text", F.lit(""))
    whole = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole"))
    return whole.join(changed.hint("merge"), "doc_id", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0).cast("long")).alias("n_spans"), F.coalesce("digest", "whole").alias("kept_sha256"))
