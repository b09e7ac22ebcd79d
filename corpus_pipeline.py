"""From raw documents to encoded training text, in five stages.

Each stage takes the documents that the one before kept.  All but the last return
documents again; the last returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.llm.components import stored
from footfall.llm.exact_copies import exact_copies
from footfall.llm.jobs import documents, tokenizer_file
from footfall.llm.merge_pieces import encode_and_decode
from footfall.llm.mixing import mixed_documents
from footfall.llm.near_copies import near_copies
from footfall.llm.repetition import good_documents


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return good_documents(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document, by id, of each group with the same text."""
    return docs.join(exact_copies(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document, by id, of each group of near duplicates; texts without words are no duplicates."""
    return docs.join(near_copies(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source as often as its weight asks, at most three times; one row per time a document is taken."""
    return mixed_documents(docs, block_words=256)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return encode_and_decode(docs, tokenizer_file("piece_bpe_32k.model")).select("doc_id", "ids")


STAGES = [
    ("quality rules", quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is stored before the next reads it."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
