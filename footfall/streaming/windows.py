"""Live per-window device counts on the position stream, with watermarks.

Sighting time is the event time.  The watermark trails the latest sighting
time by a delay; records later than that are left out of the live counts
(the batch jobs count them), and window state older than the watermark is
evicted, which bounds it.

A device whose clock runs ahead would push the watermark past everybody else's
sightings.  Records dated more than half the delay after their arrival therefore
stay out of the live counts; ``dated_ahead`` returns them for a report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.zones import zone_code, zone_name

DAY_DELAY, HOUR_DELAY, MINUTE_DELAY = "2 days", "6 hours", "10 minutes"


def _is_ahead(delay: str) -> Column:
    return F.timestamp_seconds(F.col("seenEpoch").cast("long")) > F.col("arrived") + F.expr(f"INTERVAL {delay}") / 2


def dated_ahead(decoded: DataFrame, delay: str = DAY_DELAY) -> DataFrame:
    """Records that live windows with this delay leave out because their device's clock runs ahead."""
    return decoded.where(_is_ahead(delay)).select("key", "seq", "arrived", "sensorName", "seenEpoch")


def _event_time(decoded: DataFrame, delay: str) -> DataFrame:
    return (decoded.where(~_is_ahead(delay)).withColumn("event_time", F.timestamp_seconds(F.col("seenEpoch").cast("long")))
            .withWatermark("event_time", delay))


def live_unique_devices(decoded: DataFrame, width: str = "1 day",
                        delay: str = DAY_DELAY) -> DataFrame:
    """Distinct devices per tumbling window: ``window_start``, ``devices``.

    Keys are de-duplicated per window, then counted; it runs in update mode
    (current counts each batch) or append mode (final counts once a window
    closes).
    """
    t = _event_time(decoded, delay)
    per_key = (t.withColumn("window", F.window("event_time", width))
               .dropDuplicates(["key", "window"]))
    return (per_key.groupBy("window").agg(F.count(F.lit(1)).alias("devices"))
            .select(F.col("window.start").alias("window_start"), "devices"))


def live_presence_counts(decoded: DataFrame, width: str = "1 minute",
                         delay: str = MINUTE_DELAY) -> DataFrame:
    """Devices per window and closest zone, emitted once each window closes (append mode)."""
    t = _event_time(decoded, delay)
    per_key = (t.groupBy(F.window("event_time", width).alias("window"), "key")
               .agg(F.max(zone_code("position")).alias("code")))
    return (per_key.groupBy("window", "code").agg(F.count(F.lit(1)).alias("devices"))
            .select(F.col("window.start").alias("window_start"),
                    zone_name("code").alias("position"), "devices"))
