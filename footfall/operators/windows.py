"""Tumbling-window device counts on sighting time.

Windows are UTC minutes, hours or days of ``seenEpoch``; every record counts
however late it arrived.  Distinct keys are counted with a partial
aggregation on (window, key) first, so a key held by a large share of rows is
collapsed on each partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.timebuckets import epoch_window_start
from footfall.functions.zones import zone_code, zone_name


def unique_devices_per_window(df: DataFrame, unit: str) -> DataFrame:
    """Distinct keys per window: ``window_start``, ``devices``."""
    return (df.groupBy(epoch_window_start("seenEpoch", unit).alias("window_start"))
            .agg(F.count_distinct("key").alias("devices")))


def closest_zone_per_key(df: DataFrame, group_cols: list) -> DataFrame:
    """The closest zone (highest code) each key reached within each group."""
    return df.groupBy(*group_cols, "key").agg(F.max(zone_code("position")).alias("code"))


def presence_counts_per_window(df: DataFrame, unit: str, extra_keys: list[str] | None = None
                               ) -> DataFrame:
    """Devices per window and zone, each device once, in the closest zone it reached."""
    extra = list(extra_keys or [])
    ws = epoch_window_start("seenEpoch", unit).alias("window_start")
    per_key = closest_zone_per_key(df, extra + [ws])
    return (per_key.groupBy(*extra, "window_start", "code")
            .agg(F.count(F.lit(1)).alias("devices"))
            .select(*extra, "window_start", zone_name("code").alias("position"), "devices"))
