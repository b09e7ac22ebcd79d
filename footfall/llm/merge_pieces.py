"""Encode and decode texts with a merge-type SentencePiece vocabulary.

Encoding keeps an agenda of adjacent symbol pairs ordered by score and merges
the best pair until none forms a piece.  No piece reaches across a border between
letters and other characters, except for spaces before a word, so a text is
encoded part by part and each distinct part once per cache.  Every newly encoded
part is checked against the sentencepiece library, one call per Arrow batch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from footfall.llm.textarrays import pieces

SPACE = "▁"                      # how pieces write a space
_PART = re.compile(r" *[^\W\d_²³¹¼½¾]+| *(?:[^\w ]|[\d_²³¹¼½¾])+| +")


class MergeVocabulary(dict):
    """Part of a text (with its leading spaces) to its ids as int32 bytes; new parts are encoded."""

    def __init__(self, model: bytes, cache_size: int = 400_000) -> None:
        super().__init__()
        self._library = sp = SentencePieceProcessor(model_proto=model)
        every = range(sp.get_piece_size())
        plain = [i for i in every if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))]
        texts = {i: sp.id_to_piece(i) for i in plain}
        if any(len(_PART.findall(t.replace(SPACE, " "))) > 1 or "\n" in t for t in texts.values()):
            raise ValueError("the vocabulary has pieces that span several parts of a text")
        self._ids = {t: i for i, t in texts.items()}
        self._costs = {t: -sp.get_score(i) for i, t in texts.items() if len(t) > 1}
        self._bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._limit, self._fresh = cache_size, []

    def merged(self, part: str) -> list[int]:
        """Ids of one part: merge the best-scored adjacent pair, leftmost first among equals."""
        symbols = list(part)
        costs, n = self._costs, len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(costs[pair], i, i + 1, pair) for i in range(n - 1)
                  if (pair := symbols[i] + symbols[i + 1]) in costs]
        heapify(agenda)
        while agenda:
            _, left, right, pair = heappop(agenda)
            if after[left] != right or symbols[left] + symbols[right] != pair:
                continue                                    # one side has merged with another symbol since
            symbols[left], symbols[right] = pair, ""
            after[left] = end = after[right]
            after[right] = -1
            if end < n:
                before[end] = left
                if (longer := pair + symbols[end]) in costs:
                    heappush(agenda, (costs[longer], left, end, longer))
            if (start := before[left]) >= 0 and (longer := symbols[start] + pair) in costs:
                heappush(agenda, (costs[longer], start, left, longer))
        ids: list[int] = []
        for symbol in filter(None, symbols):
            known = self._ids.get(symbol)
            ids += [known] if known is not None else [self._bytes[b] for b in symbol.encode()]
        return ids

    def __missing__(self, part: str) -> bytes:
        ids = self.merged(part.replace(" ", SPACE))
        self._fresh.append((part, ids))
        self[part] = packed = np.array(ids, np.int32).tobytes()
        return packed

    def encode(self, text: str) -> bytes:
        """The text's ids as int32 bytes."""
        if not text:
            return b""
        return b"".join(map(self.__getitem__, _PART.findall(" " + text.replace(SPACE, " "))))

    def check(self) -> None:
        """Compare the parts encoded since the last call with the library; keep the cache bounded.

        A line break before each part keeps the space that the library puts first
        from merging into it; both add one id in front.
        """
        expected = self._library.encode(["\n" + part for part, _ in self._fresh], num_threads=1)
        for (part, ids), right in zip(self._fresh, expected):
            if ids != right[2:]:
                raise ValueError(f"{part!r} has ids {right[2:]} in the library, {ids} here")
        self._fresh.clear()
        if len(self) > self._limit:
            self.clear()

    def decode(self, texts: list[list[int]]) -> list[str]:
        """The texts that the library makes of lists of ids."""
        return self._library.decode(texts, num_threads=1) if texts else []


def encode_and_decode(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, its ``ids`` (array of int) and the text ``decoded`` from them.

    ``model`` is the content of a merge-type SentencePiece model file that keeps
    spaces as they are and puts one before the text.  Ids equal the library's,
    without begin or end ids.  Decoding returns the text, with each U+2581 as a
    space.  Null and empty texts have no ids and decode to an empty text.
    Repeated rows are encoded each, other columns are ignored, and an empty
    input gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = MergeVocabulary(shared.value)
        for batch in pieces(batches):
            packed = [vocabulary.encode(text or "") for text in batch["text"].to_pylist()]
            vocabulary.check()
            ends = np.cumsum([0, *map(len, packed)]) // 4
            flat = np.frombuffer(b"".join(packed), np.int32)
            decoded = vocabulary.decode([flat[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)),
                 pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded string")
