"""Whole Arrow batches of texts as NumPy arrays: words, word hashes, shingles.

A word is a run of bytes other than space and the control characters 0x09-0x0D.
Those bytes never occur inside a multi-byte UTF-8 character, so words can be cut
on the encoded bytes of many texts at once, with no Python loop over words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

_SEED = 20240304
_U64 = np.uint64


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or one longer row."""
    for batch in batches:
        yield from slices(batch, pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), limit)


def slices(batch: pa.RecordBatch, lengths: np.ndarray, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the lengths of each part's rows add up to ``limit`` at most, or it has one row."""
    ends = np.cumsum(lengths, dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(at, to - at)
        at = to


def packed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``packed``, the compressed text: less to move and to store.  Null counts as empty."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor()
        for batch in pieces(batches):
            packed = [compressor.compress((text or "").encode()) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(packed, pa.binary())], ["doc_id", "packed"])

    return docs.select("doc_id", "text").mapInArrow(pack, "doc_id long, packed binary")


def unpacked(batches: Iterator[pa.RecordBatch], limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """As ``pieces``, for batches with ``packed`` texts; column ``text`` takes its place."""
    expand = zstandard.ZstdDecompressor()
    for batch in batches:
        lengths = np.array([zstandard.frame_content_size(text) for text in batch["packed"].to_pylist()], np.int64)
        for part in slices(batch, lengths, limit):
            texts = pa.array([expand.decompress(text).decode() for text in part["packed"].to_pylist()], pa.string())
            yield part.set_column(part.schema.get_field_index("packed"), "text", texts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and each text's bounds in them; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or not bounds[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


@lru_cache(1)
def _byte_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which bytes separate words, A-Z folded to a-z, and a random number for each byte."""
    space = np.zeros(256, bool)
    space[[0x20, *range(0x09, 0x0E)]] = True
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    return space, lower, np.random.default_rng(_SEED).integers(0, 2**64, 256, _U64, endpoint=False)


@lru_cache(4)
def powers(size: int, base: int) -> np.ndarray:
    """``base`` to the power 0, 1, ... ``size`` - 1, modulo 2**64."""
    steps = np.full(size, base % 2**64, _U64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def range_hasher(values: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Gives, for starts and ends, a 64-bit hash of each range of ``values`` that depends on its content alone."""
    size = 1 << max(16, int(len(values)).bit_length())
    sums = np.zeros(len(values) + 1, _U64)
    np.cumsum(values * powers(size, _BASE)[:len(values)], out=sums[1:])
    back = powers(size, _INVERSE)
    return lambda starts, ends: mixed((sums[ends] - sums[starts]) * back[starts])


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return range_hasher(values)(starts, ends)


@dataclass
class Words:
    """The words of a batch of texts, in order."""
    data: np.ndarray     # bytes of all texts
    bounds: np.ndarray   # of each text in data
    starts: np.ndarray   # of each word in data
    ends: np.ndarray
    of_text: np.ndarray  # bounds of each text's words among all words


def words_of(texts: pa.Array, between: np.ndarray | None = None) -> Words:
    """Cut texts into words; ``between`` says for each of the 256 bytes whether it separates them."""
    data, bounds = text_bytes(texts)
    inside = np.ones(len(data) + 2, bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = ~(_byte_tables()[0] if between is None else between)[data]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[1:-1][cuts]          # a text's first word never joins the last of the text before
    stops[cuts - 1] = inside[1:-1][cuts - 1]
    starts = np.flatnonzero(begins)
    return Words(data, bounds, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, bounds))


def word_hashes(words: Words, fold_case: bool) -> np.ndarray:
    """A 64-bit hash per word; with ``fold_case``, A-Z count as a-z."""
    _, lower, random = _byte_tables()
    table = random[lower] if fold_case else random
    return range_hashes(table[words.data], words.starts, words.ends)


def shingle_hashes(words: Words, hashes: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct runs of ``size`` words.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    scale = mixed(np.arange(1, size + 1, dtype=_U64)) | _U64(1)
    runs = np.zeros(max(0, len(hashes) - size + 1), _U64)
    for k in range(size):
        runs += hashes[k:k + len(runs)] * scale[k]
    runs = mixed(runs)
    for first, last in zip(words.of_text[:-1], words.of_text[1:]):
        if last - first >= size:
            yield np.unique(runs[first:last - size + 1])
        elif last > first:
            short = (hashes[first:last] * scale[:last - first]).sum(dtype=_U64)
            yield mixed(np.array([short + _U64(last - first)], _U64))
        else:
            yield np.zeros(0, _U64)
