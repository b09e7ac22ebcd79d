"""Token counts, SentencePiece ids and exact copies against their libraries and brute force."""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from footfall.llm.exact_copies import LOWER, UPPER, exact_copies
from footfall.llm.merge_pieces import encode_and_decode
from footfall.llm.token_counts import UNSETTLED, PRE_TOKENS, token_counts

TEXTS = ["", None, " ", "  two  spaces ", "The cat's hat, isn't it?", "THE CAT'S HAT, isn't it?",
         "line\n\n\n  end\t\t", "a▁b ▁", "naïve café ÀÉ", "naïve café Àé", "漢字 and 𝕏 ²½ 12345", "x" * 5000,
         "word " * 20000, "<|endoftext|> inside <s> text</s>", "\x00\x1f\x85 ", "Ꟊ new letters ࡰ", " ⁇ "]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "other", i) for i, t in enumerate(TEXTS * 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, run int").repartition(5)


@pytest.fixture(scope="module")
def tokenizer_json():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


@pytest.mark.parametrize("table_size", [1, 50_000])
def test_token_counts_equal_the_tokenizer(docs, tokenizer_json, table_size):
    library = Tokenizer.from_str(tokenizer_json)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts(docs, tokenizer_json, table_size).collect()}
    want = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
            for i, t in enumerate(TEXTS * 3)}
    assert got == want


def test_settled_characters_split_as_in_the_tokenizer(tokenizer_json):
    split = Tokenizer.from_str(tokenizer_json).pre_tokenizer.pre_tokenize_str
    for code in range(0xD800):
        if not UNSETTLED.search(chr(code)):
            text = f"a{chr(code)}1! {chr(code)} "
            assert [at for _, at in split(text)] == [m.span() for m in PRE_TOKENS.finditer(text)], hex(code)


def test_pieces_equal_the_library_and_decode_to_the_text(docs, model):
    library = SentencePieceProcessor(model_proto=model)
    for row in encode_and_decode(docs, model).collect():
        text = (TEXTS * 3)[row.doc_id] or ""
        assert row.ids == library.encode(text)
        assert row.decoded == library.decode(row.ids) == text.replace("▁", " ")


@pytest.mark.parametrize("keep, pick", [("smallest", min), ("largest", max)])
def test_exact_copies_equal_brute_force(docs, keep, pick):
    groups: dict[str, list[int]] = {}
    folded = [(t or "").translate(str.maketrans(UPPER, LOWER)) for t in TEXTS * 3]
    for i, text in enumerate(folded):
        groups.setdefault(text, []).append(i)
    got = {tuple(r) for r in exact_copies(docs, keep).collect()}
    assert got == {(i, pick(groups[t]), len(groups[t]), i == pick(groups[t]),
                    hashlib.sha256(t.encode()).hexdigest()) for i, t in enumerate(folded)}


def test_empty_tables_give_empty_results(docs, tokenizer_json, model):
    none = docs.where("false")
    assert token_counts(none, tokenizer_json).count() == 0
    assert encode_and_decode(none, model).count() == 0
    assert exact_copies(none).count() == 0
