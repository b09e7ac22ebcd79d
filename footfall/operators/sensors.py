"""Per-sensor daily reports: signal drift and what settings changes did to the counts.

Both group by sensor and UTC day of sighting time, so their output grows with
sensors times days, not with sightings.  Where a report counts distinct
devices, rows are first reduced to one per (sensor, day, device) with flags,
which partial aggregation collapses on each partition before the shuffle, so
a device or sensor holding a large share of all rows moves as few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.timebuckets import epoch_day
from footfall.functions.zones import in_range


def daily_rssi_drift(sightings: DataFrame) -> DataFrame:
    """Per sensor and UTC day: sightings, exact median rssi and its change since the last day.

    ``sightings`` holds one row per record with ``sensorName``, ``seenEpoch``
    and ``rssi``.  The median interpolates between the two middle values of
    an even count.  Its aggregation buffer counts each distinct rssi value,
    so memory per group is bounded by the range of signal strengths, not by
    the number of sightings.  ``prev_day`` is the sensor's previous day with
    sightings; the window over it holds one row per day of one sensor.
    """
    per_day = (sightings.groupBy("sensorName", epoch_day("seenEpoch").alias("day"))
               .agg(F.count(F.lit(1)).alias("sightings"),
                    F.median("rssi").cast("double").alias("median_rssi")))
    by_day = Window.partitionBy("sensorName").orderBy("day")
    return (per_day
            .withColumn("prev_day", F.lag("day").over(by_day))
            .withColumn("prev_median_rssi", F.lag("median_rssi").over(by_day))
            .withColumn("median_change", F.col("median_rssi") - F.col("prev_median_rssi"))
            .select("sensorName", "day", "sightings", "median_rssi", "prev_day",
                    "prev_median_rssi", "median_change"))


def daily_settings_impact(classified: DataFrame) -> DataFrame:
    """Per sensor and UTC day: what today's settings would change against those at arrival.

    ``classified`` holds one row per sighting with ``key``, ``sensorName``,
    ``seenEpoch``, ``asof_position`` (zone under the setting in force at
    arrival) and ``latest_position`` (zone under today's setting).  Returns
    sightings, in-range devices under each setting, their difference, and
    the number of sightings whose zone differs.
    """
    per_device = (classified
                  .groupBy("sensorName", epoch_day("seenEpoch").alias("day"), "key")
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.max(in_range("asof_position").cast("int")).alias("asof_in"),
                       F.max(in_range("latest_position").cast("int")).alias("latest_in"),
                       F.sum((F.col("asof_position") != F.col("latest_position")).cast("int"))
                       .alias("changed")))
    return (per_device.groupBy("sensorName", "day")
            .agg(F.sum("n").alias("sightings"),
                 F.sum("asof_in").cast("long").alias("asof_devices"),
                 F.sum("latest_in").cast("long").alias("latest_devices"),
                 F.sum("changed").cast("long").alias("changed_sightings"))
            .withColumn("device_change", F.col("latest_devices") - F.col("asof_devices"))
            .select("sensorName", "day", "sightings", "asof_devices", "latest_devices",
                    "device_change", "changed_sightings"))
