"""Per-device profiles, kept exact under incremental merges.

A profile holds the first and last sighting time, the number of sightings and
the number of distinct sensors and days.  Distinct counts do not merge from
counts alone, so the stored form keeps a row per (key, sensor, day) with the first
and last sighting time and the number of sightings; a key seen at every sensor adds
many rows, never one oversized row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.functions.timebuckets import epoch_day
from footfall.operators.tables import StoredTable

PROFILE_COLUMNS = ["key", "first_seen", "last_seen", "sightings", "sensors", "days"]


def device_profile(sightings: DataFrame) -> DataFrame:
    """Profile of every device over ``sightings`` (one row per record)."""
    return (sightings.groupBy("key")
            .agg(F.min("seenEpoch").alias("first_seen"),
                 F.max("seenEpoch").alias("last_seen"),
                 F.count(F.lit(1)).alias("sightings"),
                 F.count_distinct("sensorName").alias("sensors"),
                 F.count_distinct(epoch_day("seenEpoch")).alias("days")))


PROFILE_ROW = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("sensorName", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("first_seen", T.IntegerType()),
    T.StructField("last_seen", T.IntegerType()),
    T.StructField("sightings", T.LongType()),
])


def profile_rows(sightings: DataFrame) -> DataFrame:
    """The stored form of ``sightings`` (one row per record), not yet reduced."""
    return sightings.select("key", "sensorName", epoch_day("seenEpoch").alias("day"), F.col("seenEpoch").alias("first_seen"),
                            F.col("seenEpoch").alias("last_seen"), F.lit(1).cast("long").alias("sightings"))


def _totals() -> list:
    return [F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
            F.sum("sightings").alias("sightings")]


def profile_table(path: str, compact_every: int = 100) -> StoredTable:
    """Device profiles as a stored table to which new sightings are added."""
    return StoredTable(path, PROFILE_ROW, lambda rows: rows.groupBy("key", "sensorName", "day").agg(*_totals()), compact_every)


def profiles_of(stored: DataFrame) -> DataFrame:
    """One profile per device from the rows of a profile table."""
    return (stored.groupBy("key").agg(*_totals(), F.count_distinct("sensorName").alias("sensors"),
                                      F.count_distinct("day").alias("days"))
            .select(*PROFILE_COLUMNS))
