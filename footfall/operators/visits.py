"""Visits: a device's in-range sightings split at gaps of more than fifteen minutes.

Sessionising per key with one window over all of a key's rows would send a
cloned device holding a large share of all rows to one task.  Instead the
rows are first reduced to one point per (key, second), which bounds a key's
points by the seconds in the data span, and sessions are cut within each
(key, hour).  Fragments are then stitched across hour boundaries with a second
window over fragments, of which a key has at most one per hour plus one per
real gap.  Both windows therefore hold a bounded number of rows per group,
whatever the skew of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.timebuckets import SECONDS, epoch_bucket, epoch_day
from footfall.functions.zones import zone_code, zone_name

VISIT_GAP_SECONDS = 900


def visits(positions: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS,
           bucket: str = "hour", by: tuple[str, ...] = ("key",)) -> DataFrame:
    """One row per visit: the ``by`` columns, visit_start, visit_end, sightings, best_position.

    Visits are cut per distinct value of ``by`` (the device key by default;
    a spot and a key give visits to one spot).  A visit starts at a group's
    first row and at every row whose ``seenEpoch`` exceeds the previous one
    by more than ``gap_seconds``; equal times never split.  ``positions``
    holds one row per record (landing copies removed).
    """
    by = list(by)
    points = (positions
              .groupBy(*by, F.col("seenEpoch").cast("long").alias("t"))
              .agg(F.count(F.lit(1)).alias("n"), F.max(zone_code("position")).alias("code"))
              .withColumn("b", epoch_bucket("t", bucket)))
    in_bucket = Window.partitionBy(*by, "b").orderBy("t")
    fragments = (points
                 .withColumn("new", F.coalesce(F.col("t") - F.lag("t").over(in_bucket)
                                               > F.lit(gap_seconds), F.lit(True)).cast("int"))
                 .withColumn("frag", F.sum("new").over(in_bucket.rowsBetween(
                     Window.unboundedPreceding, Window.currentRow)))
                 .groupBy(*by, "b", "frag")
                 .agg(F.min("t").alias("start"), F.max("t").alias("end"),
                      F.sum("n").alias("n"), F.max("code").alias("code")))
    per_key = Window.partitionBy(*by).orderBy("start")
    return (fragments
            .withColumn("new", F.coalesce(F.col("start") - F.lag("end").over(per_key)
                                          > F.lit(gap_seconds), F.lit(True)).cast("int"))
            .withColumn("visit", F.sum("new").over(per_key.rowsBetween(
                Window.unboundedPreceding, Window.currentRow)))
            .groupBy(*by, "visit")
            .agg(F.min("start").alias("visit_start"), F.max("end").alias("visit_end"),
                 F.sum("n").alias("sightings"), F.max("code").alias("code"))
            .select(*by, "visit_start", "visit_end", F.col("sightings").cast("long"),
                    zone_name("code").alias("best_position")))


def daily_dwell(visit_rows: DataFrame) -> DataFrame:
    """Per UTC day of visit start: visits, distinct visitors, mean and longest dwell."""
    dwell = F.col("visit_end") - F.col("visit_start")
    return (visit_rows.groupBy(epoch_day("visit_start").alias("day"))
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.count_distinct("key").alias("devices"),
                 F.avg(dwell).cast("double").alias("mean_dwell"),
                 F.max(dwell).cast("long").alias("max_dwell")))


def dwell_per_spot(spot_visits: DataFrame) -> DataFrame:
    """Per spot, UTC day of visit start and closest zone: visits, visitors and dwell in seconds.

    ``spot_visits`` holds visits cut per (spotId, key); each visit counts
    once, in the closest zone it reached.
    """
    dwell = F.col("visit_end") - F.col("visit_start")
    return (spot_visits
            .groupBy("spotId", epoch_day("visit_start").alias("day"),
                     F.col("best_position").alias("position"))
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.count_distinct("key").alias("devices"),
                 F.sum(dwell).cast("long").alias("total_dwell"),
                 F.avg(dwell).cast("double").alias("mean_dwell")))


def peak_occupancy(spot_visits: DataFrame) -> DataFrame:
    """Per spot and UTC day: the most devices present in one second, and the first second with that many.

    ``spot_visits`` holds visits cut per (spotId, key); a device is present from
    the first to the last second of a visit, both included.  Arrivals and
    departures are summed per second before they are ordered, so a spot and day
    never order more than one row per second.
    """
    day_start = F.col("day_number") * SECONDS["day"]
    arrival = F.greatest("visit_start", day_start)
    departure = F.col("visit_end") + 1
    steps = (spot_visits
             .withColumn("day_number", F.explode(F.sequence(epoch_bucket("visit_start", "day"),
                                                            epoch_bucket("visit_end", "day"))))
             .select("spotId", "day_number", F.explode(F.array(
                 F.struct(arrival.alias("t"), F.lit(1).alias("change")),
                 F.struct(departure.alias("t"), F.lit(-1).alias("change")))).alias("step"))
             .where(F.col("step.t") < day_start + SECONDS["day"])
             .groupBy("spotId", "day_number", "step.t").agg(F.sum("step.change").alias("change")))
    so_far = Window.partitionBy("spotId", "day_number").orderBy("t").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    present = steps.withColumn("devices", F.sum("change").over(so_far))
    peak = F.max(F.struct("devices", (-F.col("t")).alias("before")))
    return (present.groupBy("spotId", "day_number").agg(peak.alias("peak"))
            .select("spotId", F.date_from_unix_date(F.col("day_number").cast("int")).alias("day"),
                    F.col("peak.devices").alias("peak_devices"),
                    F.timestamp_seconds(-F.col("peak.before")).alias("peak_time")))
