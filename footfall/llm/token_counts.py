"""Token counts of texts from the lengths of their pre-tokens.

A byte-level BPE tokenizer first splits a text into pre-tokens and then encodes
each on its own, so a text's token count is the sum of its pre-tokens' counts.
Frequent pre-tokens are looked up in a small broadcast table; the others are
encoded once per worker and cached there.  No pre-token is ever shuffled.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from footfall.llm.textarrays import pieces

#: How the tokenizer cuts a text into pre-tokens.
PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Characters outside the long-settled blocks of Unicode.  The installed libraries follow different
#: Unicode versions there and may split differently, so such texts go to the tokenizer whole.
UNSETTLED = re.compile("[^\0-ԯ -⁯₠-₿　-〩ぁ-ゖァ-ヺ一-龥가-힣]")


class PreTokenLengths(dict):
    """Tokens per pre-token: a table of frequent ones, and a bounded cache of all others met."""

    def __init__(self, tokenizer_json: str, frequent: dict[str, int], cache_size: int = 500_000) -> None:
        super().__init__(frequent)
        self._frequent, self._limit = frequent, len(frequent) + cache_size
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        added = [re.escape(t["content"]) for t in json.loads(tokenizer_json).get("added_tokens") or []]
        self._whole = re.compile("|".join([UNSETTLED.pattern, *added]))

    def __missing__(self, pre_token: str) -> int:
        if len(self) >= self._limit:
            self.clear()
            self.update(self._frequent)
        self[pre_token] = n = self.encoded(pre_token)
        return n

    def encoded(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def count(self, text: str) -> int:
        if self._whole.search(text):
            return self.encoded(text)
        return sum(map(self.__getitem__, PRE_TOKENS.findall(text)))


def frequent_lengths(docs: DataFrame, tokenizer_json: str, size: int, sample_docs: int) -> dict[str, int]:
    """Tokens of the ``size`` most frequent pre-tokens of the first ``sample_docs`` documents.

    The table only saves work: whatever the sample holds, counts stay exact.
    """
    seen: Counter[str] = Counter()
    for row in docs.select("text").take(sample_docs):
        seen.update(PRE_TOKENS.findall(row.text or ""))
    lengths = PreTokenLengths(tokenizer_json, {}, size)
    return {pre_token: lengths.encoded(pre_token) for pre_token, _ in seen.most_common(size)}


def token_counts(docs: DataFrame, tokenizer_json: str, table_size: int = 50_000,
                 sample_docs: int = 500) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file.
    Counts equal the tokenizer's own, without added begin or end tokens;
    special strings inside a text count as the tokenizer counts them.  A null
    text counts as empty: 0 bytes, 0 tokens.  Repeated rows are counted each,
    other columns are ignored, and an empty input gives an empty result.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(
        frequent_lengths(docs, tokenizer_json, table_size, sample_docs))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = PreTokenLengths(tokenizer_json, frequent.value)
        for batch in pieces(batches):
            texts = [t or "" for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array(map(lengths.count, texts), pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
