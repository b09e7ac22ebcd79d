"""Moves: a device seen at one venue spot and next at another.

One window over all rows of a device would send a cloned device with a large
share of all rows to one task.  Moves are therefore found within each device and
hour, and then between the last row of an hour and the first of the next hour
with any, of which a device has at most one pair per hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.timebuckets import epoch_bucket


def moves(positions: DataFrame) -> DataFrame:
    """One row per move: key, from_spot and to_spot.

    Rows of a key are ordered by ``seenEpoch``, ties by ``seq``.  Landing copies
    share both and the spot, so they add no move.
    """
    rows = positions.select("key", "spotId", "seenEpoch", "seq", epoch_bucket("seenEpoch", "hour").alias("hour"))
    in_hour = Window.partitionBy("key", "hour").orderBy("seenEpoch", "seq")
    steps = rows.select("key", "hour", "seenEpoch", "seq", "spotId", F.lag("spotId").over(in_hour).alias("before"),
                        F.lead("spotId").over(in_hour).alias("after"))
    within = steps.where("before <> spotId").select("key", F.col("before").alias("from_spot"),
                                                    F.col("spotId").alias("to_spot"))
    hours = (steps.where("before is null or after is null").groupBy("key", "hour")
             .agg(F.max(F.when(F.col("before").isNull(), F.col("spotId"))).alias("first"),
                  F.max(F.when(F.col("after").isNull(), F.col("spotId"))).alias("last")))
    between = hours.select("key", F.lag("last").over(Window.partitionBy("key").orderBy("hour")).alias("from_spot"),
                           F.col("first").alias("to_spot")).where("from_spot <> to_spot")
    return within.union(between)


def flows(move_rows: DataFrame) -> DataFrame:
    """Per pair of spots, in the direction taken: moves and distinct devices."""
    per_device = move_rows.groupBy("from_spot", "to_spot", "key").agg(F.count(F.lit(1)).alias("moves"))
    return per_device.groupBy("from_spot", "to_spot").agg(F.sum("moves").alias("moves"),
                                                          F.count(F.lit(1)).alias("devices"))
