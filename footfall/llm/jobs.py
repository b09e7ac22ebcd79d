"""Ready-to-run corpus jobs over a folder of stored tables.

Each job takes ``(spark, tables_dir)``, applies one operator with production
settings to every row of its table, and reports the result per document or page.
Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import (
    domain_scores, exact_copies, language, licenses, merge_pieces, mixing, near_copies, repeated_passages, repetition, token_counts, warc,
    whitening,
)
from footfall.session import run_folder

MAX_TOKENS = 1024


def tokenizer_file(name: str) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_copies.near_copies(documents(spark, tables_dir))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and which exceed a context of 1,024 tokens."""
    counts = token_counts.token_counts(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json").decode())
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents; of each group the latest document, by id, stays."""
    return exact_copies.exact_copies(documents(spark, tables_dir), keep="largest")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    encoded = merge_pieces.encode_and_decode(documents(spark, tables_dir), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones.

    The other third, chosen by a checksum of the id, is held out to measure accuracy.
    """
    docs = documents(spark, tables_dir)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    dictionaries = language.learn_dictionaries(docs.where(~held_out))
    found = language.identify_languages(docs, dictionaries)
    return found.select("doc_id", held_out.alias("held_out"), F.col("best").alias("lang_pred"),
                        F.col("margin").alias("score"), "lang_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition figures of every document, and whether it passes the quality rules."""
    return repetition.quality_report(documents(spark, tables_dir))


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of all sources, weighted 5, 2, 1 in turn, takes from every document."""
    plan = mixing.mixture(documents(spark, tables_dir))
    return plan.select("doc_id", "size", "source_size", "target", mixing.words_taken().alias("taken"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read these back, and report every page's payload and kind of record."""
    folder = run_folder(spark, "page_archives")
    warc.write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return warc.page_report(warc.read_pages(spark, folder))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without the 200-byte strings that also occur elsewhere."""
    return repeated_passages.without_repeats(documents(spark, tables_dir))


def document_domain_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every document reads like those labelled as good, against the corpus as a whole."""
    good = spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality = 1")
    return domain_scores.domain_scores(documents(spark, tables_dir), good)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that every document names or carries."""
    return licenses.license_report(documents(spark, tables_dir))


def embeddings_whitened(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the four components with the largest variance."""
    return whitening.whitened(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
