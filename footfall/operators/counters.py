"""Exact all-time counters of distinct keys, and their history.

A key counts once, the first time it is ever seen; the payload plays no part
and keys compare exactly (case, spaces and Unicode form matter).  Counting
distinct keys is a two-step aggregation: partial de-duplication on each
partition, a shuffle of the surviving keys, then one partial count per
partition, so a key held by a third of all rows is collapsed before it moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.timebuckets import timestamp_day, timestamp_window_start


def distinct_key_count(df: DataFrame, name: str = "devices") -> DataFrame:
    """One row with the number of distinct non-null keys."""
    return df.where(F.col("key").isNotNull()).agg(F.count_distinct("key").alias(name))


def first_record_per_key(df: DataFrame, columns: list[str]) -> DataFrame:
    """The record with the smallest seq of every key: the one a counter admits."""
    return (df.groupBy("key")
            .agg(F.min_by(F.struct("seq", *columns), "seq").alias("r"))
            .select("key", "r.*"))


def first_seen(df: DataFrame) -> DataFrame:
    """Keep a key only the first time it is seen: one row per key, the earliest."""
    return first_record_per_key(df, ["arrived"])


def stamp_counts(counts: DataFrame, clock: Column | None = None) -> DataFrame:
    """Add ``time``, the emission time in epoch seconds (wall clock by default)."""
    now = F.unix_seconds(F.current_timestamp()) if clock is None else clock
    return counts.withColumn("time", now.cast("long"))


def count_history(df: DataFrame, new_name: str) -> DataFrame:
    """New keys and running total per UTC minute of first arrival.

    A key becomes new at the earliest ``arrived`` among its records.  The
    running total is a prefix sum over minutes, computed in two levels so
    that no single task sees all minutes: within each day, then across the
    per-day totals.
    """
    firsts = df.groupBy("key").agg(F.min("arrived").alias("first_arrived"))
    per_minute = (firsts
                  .groupBy(timestamp_window_start("first_arrived", "minute").alias("minute_start"))
                  .agg(F.count(F.lit(1)).alias(new_name))
                  .withColumn("day", timestamp_day("minute_start")))
    within_day = Window.partitionBy("day").orderBy("minute_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    per_minute = per_minute.withColumn("day_running", F.sum(new_name).over(within_day))
    per_day = per_minute.groupBy("day").agg(F.sum(new_name).alias("day_total"))
    before_day = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.withColumn("offset", F.coalesce(F.sum("day_total").over(before_day),
                                                      F.lit(0))).select("day", "offset")
    return (per_minute.join(offsets, "day")
            .select("minute_start", F.col(new_name),
                    (F.col("offset") + F.col("day_running")).alias("total"))
            )
