"""Exact duplicates by a tree merge of sorted digest runs.

Every input partition reduces its texts to a run: one row per distinct digest,
with the identifier to keep and the number of copies.  Runs then meet in rounds.
In each round ``fan_in`` neighbouring runs merge into one, so a text with copies
in every partition adds at most ``fan_in`` rows to any merge, however many
copies there are.  Only digests, identifiers and counts move, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEY = ["digest", "n_bytes", "check"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def fold_ascii(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def digest_rows(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the SHA-256 of its folded text; length and a second hash verify equal digests."""
    text = docs.select("doc_id", fold_ascii(F.col("text")).alias("folded"))
    return text.select("doc_id", F.sha2("folded", 256).alias("digest"),
                       F.octet_length("folded").alias("n_bytes"), F.xxhash64("folded").alias("check"))


def merge_runs(digests: DataFrame, keep: str = "smallest", runs: int = 512, fan_in: int = 8) -> DataFrame:
    """One row per distinct text: its digest columns, ``keep_id`` and ``group_size``.

    The kept identifier sits in a struct, which Spark aggregates over sorted
    rows: each round sorts the runs it receives and merges them in one pass.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    level = digests.select(F.pmod(F.spark_partition_id(), F.lit(runs)).alias("run"), *_KEY,
                           F.struct("doc_id").alias("kept"), F.lit(1).cast("long").alias("copies"))
    while runs > 1:
        runs = -(-runs // fan_in)
        level = (level.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
                 .groupBy("run", *_KEY)
                 .agg(pick("kept").alias("kept"), F.sum("copies").alias("copies")))
    return level.select(*_KEY, F.col("kept.doc_id").alias("keep_id"), F.col("copies").alias("group_size"))


def exact_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Which documents repeat a text, ignoring the case of A-Z, and which one of each group stays.

    Takes ``doc_id`` (unique) and ``text``; other columns are ignored.  Returns
    one row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.
    Null texts count as empty, and all empty texts form one group.  ``keep``
    says whether the smallest or the largest ``doc_id`` of a group stays.
    An empty input gives an empty result.
    """
    digests = digest_rows(docs)
    groups = merge_runs(digests, keep)
    return (digests.join(groups, _KEY)
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                    F.col("digest").alias("text_sha256")))
