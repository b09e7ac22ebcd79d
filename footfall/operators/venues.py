"""What a venue reads: its daily report in local time, and the visitors to expect each hour."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.joins import broadcast_if_small
from footfall.functions.timebuckets import epoch_bucket
from footfall.functions.zones import zone_code, zone_name
from footfall.operators.visits import visits
from footfall.session import stored

WEEK_HOURS = 168


def local_time(epoch_seconds: str, zone: Column) -> Column:
    """An epoch second on the clocks of a time zone, whatever the session's own zone."""
    utc = F.expr(f"TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, {epoch_seconds})")
    return F.convert_timezone(F.lit("UTC"), zone, utc)


def daily_report(positions: DataFrame, spots: DataFrame) -> DataFrame:
    """Per venue spot and local day: devices, new ones, those inside, busiest hour, visits and mean dwell.

    ``spots`` gives each ``spotId`` its ``timeZone``; UTC where it is missing or null.
    A device is new on its first day at the spot.  ``busiest_hour`` is the local hour
    with the most devices, the earliest of equals.  Visits end at gaps of over fifteen
    minutes and belong to the day on which they start; ``mean_dwell`` is null on days
    on which none does.
    """
    # One point per device, spot and second serves both halves of the report.
    points = stored(positions.groupBy("spotId", "key", "seenEpoch").agg(
        zone_name(F.max(zone_code("position"))).alias("position")), "daily_report")
    zones = broadcast_if_small(spots.select("spotId", "timeZone"))
    zone = F.coalesce("timeZone", F.lit("UTC"))

    clock = points.join(zones, "spotId", "left").withColumn("clock", local_time("seenEpoch", zone))
    hours = clock.groupBy("spotId", "key", F.to_date("clock").alias("day"), F.hour("clock").alias("hour")).agg(
        F.max((F.col("position") == "IN").cast("int")).alias("inside"))
    busiest = hours.groupBy("spotId", "day", "hour").agg(F.count(F.lit(1)).alias("devices")).groupBy("spotId", "day").agg(
        (-F.max(F.struct("devices", (-F.col("hour")).alias("before")))["before"]).alias("busiest_hour"))
    days = hours.groupBy("spotId", "key", "day").agg(F.max("inside").alias("inside"))
    new = days.groupBy("spotId", "key").agg(F.min("day").alias("day")).groupBy("spotId", "day").agg(
        F.count(F.lit(1)).alias("new_devices"))
    devices = days.groupBy("spotId", "day").agg(F.count(F.lit(1)).alias("devices"), F.sum("inside").alias("inside_devices"))

    stays = (visits(points, by=("spotId", "key")).join(zones, "spotId", "left")
             .groupBy("spotId", F.to_date(local_time("visit_start", zone)).alias("day"))
             .agg(F.count(F.lit(1)).alias("visits"), F.avg(F.col("visit_end") - F.col("visit_start")).alias("mean_dwell")))
    zero = F.lit(0).cast("long")
    return (devices.join(busiest, ["spotId", "day"]).join(new, ["spotId", "day"], "left").join(stays, ["spotId", "day"], "left")
            .select("spotId", "day", "devices", F.coalesce("new_devices", zero).alias("new_devices"), "inside_devices",
                    "busiest_hour", F.coalesce("visits", zero).alias("visits"), "mean_dwell"))


def hourly_forecast(positions: DataFrame, start: datetime, weeks: int = 3) -> DataFrame:
    """Visitors to expect at each venue spot in every hour of the week from ``start``, a UTC midnight.

    An hour's forecast is the mean of the same hour on the working days, or on the
    weekend days, of the last ``weeks`` weeks.  Only records that arrived before
    ``start`` count, so later ones never change it.  ``visitors`` is what came true,
    from all records, and ``last_week`` the same hour a week earlier, as a yardstick.
    Spots without a record before ``start`` are left out.
    """
    first = int(start.timestamp()) // 3600
    hour = epoch_bucket("seenEpoch", "hour")
    counts = (positions.groupBy("spotId", hour.alias("hour"), "key").agg(F.min("arrived").alias("arrived"))
              .groupBy("spotId", "hour").agg(
                  F.count(F.lit(1)).alias("visitors"), F.count_if(F.col("arrived") < F.lit(start)).alias("known")))
    counts = stored(counts, "hourly_forecast")

    def weekend(of: Column) -> Column:
        return F.weekday(F.date_from_unix_date(F.floor(of / 24).cast("int"))) >= 5

    recent = counts.where((F.col("hour") >= first - weeks * WEEK_HOURS) & (F.col("hour") < first))
    profile = recent.groupBy("spotId", weekend(F.col("hour")).alias("weekend"), F.pmod("hour", F.lit(24)).alias("of_day")).agg(
        F.sum("known").alias("known"))
    week = (counts.where("known > 0").select("spotId").distinct()
            .withColumn("hour", F.explode(F.sequence(F.lit(first).cast("long"), F.lit(first + WEEK_HOURS - 1).cast("long"))))
            .withColumns({"weekend": weekend(F.col("hour")), "of_day": F.pmod("hour", F.lit(24))}))
    before = counts.select("spotId", (F.col("hour") + WEEK_HOURS).alias("hour"), F.col("known").alias("last_week"))
    days = weeks * F.when(F.col("weekend"), 2).otherwise(5)
    zero = F.lit(0).cast("long")
    return (week.join(profile, ["spotId", "weekend", "of_day"], "left")
            .join(counts.select("spotId", "hour", "visitors"), ["spotId", "hour"], "left")
            .join(before, ["spotId", "hour"], "left")
            .select("spotId", F.timestamp_seconds(F.col("hour") * 3600).alias("window_start"),
                    (F.coalesce("known", zero) / days).alias("forecast"), F.coalesce("visitors", zero).alias("visitors"),
                    F.coalesce("last_week", zero).alias("last_week")))
