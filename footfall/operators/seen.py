"""Which records were read before, as bitmaps of their ``seq``.

Copies of a record may land days after it.  To know them exactly, a stored table keeps
one bit per ``seq`` ever read, in blocks of 64 that fit a number.  Where records follow
each other closely a block tells many of them; where their ``seq`` lie far apart, as those
made from the time do, each takes one small row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.functions.joins import broadcast_if_small
from footfall.operators.tables import StoredTable, committed_versions

BLOCK_BITS = 6
SEEN_SCHEMA = T.StructType([T.StructField("block", T.LongType()), T.StructField("bits", T.LongType())])


def seen_table(path: str) -> StoredTable:
    return StoredTable(path, SEEN_SCHEMA, lambda rows: rows.groupBy("block").agg(F.bit_or("bits").alias("bits")))


def _block() -> Column:
    return F.shiftright("seq", BLOCK_BITS)


def _bit() -> Column:
    return F.pmod("seq", F.lit(1 << BLOCK_BITS)).cast("int")


def seqs_of(records: DataFrame) -> DataFrame:
    """The ``seq`` of ``records`` as rows of the table, not yet reduced."""
    return records.select(_block().alias("block"), F.call_function("shiftleft", F.lit(1).cast("long"), _bit()).alias("bits"))


def seen_near(spark: SparkSession, table: StoredTable, records: DataFrame, upto: int | None = None) -> DataFrame:
    """The rows of the table, as of version ``upto``, for the blocks in which ``records`` lie."""
    if not _has_rows(spark, table, upto):
        return table.rows(spark, upto)
    return table.rows(spark, upto).join(records.select(_block().alias("block")).distinct(), "block", "left_semi")


def _has_rows(spark: SparkSession, table: StoredTable, upto: int | None) -> bool:
    return any(upto is None or version <= upto for version in committed_versions(spark, table.deltas))


def unseen(spark: SparkSession, table: StoredTable, records: DataFrame, upto: int | None = None,
           near: DataFrame | None = None) -> DataFrame:
    """The records whose ``seq`` the table, as of version ``upto``, does not have.

    Copies within ``records`` are all kept.  Each use of the result reads the whole table
    again, unless ``near`` has what ``seen_near`` gave, stored before.
    """
    if not _has_rows(spark, table, upto):
        return records
    known = broadcast_if_small(seen_near(spark, table, records, upto) if near is None else near)
    return (records.withColumn("block", _block()).join(known, "block", "left")
            .where(F.coalesce(F.getbit("bits", _bit()), F.lit(0)) == 0)
            .select(*records.columns))
