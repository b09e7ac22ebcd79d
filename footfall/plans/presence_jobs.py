"""Jobs on the positions: in-range devices, zones, visits and venue reports.

Positions are the valid sightings in range under the setting in force when
they arrived.  Jobs that only count distinct keys skip the removal of landing
copies, which cannot change such counts, and save a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.timebuckets import epoch_day, epoch_week
from footfall.functions.zones import in_range
from footfall.operators.counters import distinct_key_count
from footfall.operators.moves import flows, moves
from footfall.operators.presence import classify_asof, presence_positions
from footfall.operators.settings import enrich_with_latest, with_position
from footfall.operators.tables import add_new_records, latest_position_table
from footfall.operators.visits import daily_dwell, dwell_per_spot, peak_occupancy, visits
from footfall.operators.windows import presence_counts_per_window
from footfall.plans import inputs
from footfall.schemas import SIGHTINGS
from footfall.session import job_folder
from footfall.sources import decode
from footfall.sources.topics import one_per_seq, read_topic, topic_path


def positions_of(spark: SparkSession, tables_dir: str, distinct_seq: bool = True) -> DataFrame:
    """In-range sightings classified with the setting in force at arrival."""
    return presence_positions(inputs.sightings(spark, tables_dir),
                              inputs.history(spark, tables_dir), distinct_seq=distinct_seq)


def typed_rows(decoded: DataFrame, *more: str) -> DataFrame:
    """Decoded records as a flat table, one row per seq: the columns that reports use, and ``more``."""
    place = [F.col(f"countryLocation.{name}").alias(name) for name in ("countryId", "stateId", "cityId", "zipCode")]
    return one_per_seq(decoded.select("key", "seq", "arrived", "sensorName", "spotId", "rssi", "seenEpoch", "clientMac",
                                      "manufacturer", *place, "generation", *more))


def decode_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid sighting as a typed row, so that reports need not parse its JSON again."""
    return typed_rows(inputs.sightings(spark, tables_dir))


def decode_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid position record as a typed row with its zone."""
    return typed_rows(inputs.positions(spark, tables_dir), "position")


def presence_positions_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The positions table: in-range sightings with the zone under the setting in force at arrival.

    ``matched`` is false where no setting was in force and the defaults applied.
    """
    return typed_rows(positions_of(spark, tables_dir, distinct_seq=False), "matched", "position")


def presence_unique_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many distinct devices came within range of any sensor, over all history.

    The positions job followed by the unique-device counter, in batch: one
    row, ``devices``.  A device only ever out of range does not count.
    """
    return distinct_key_count(positions_of(spark, tables_dir, distinct_seq=False))


def unique_devices_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices in range when every sighting is classified with today's settings."""
    enriched = with_position(enrich_with_latest(inputs.sightings(spark, tables_dir),
                                                inputs.latest(spark, tables_dir)))
    return distinct_key_count(enriched.where(in_range("position")))


def distinct_devices_any_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct device keys among all valid sightings, before any range filter."""
    return distinct_key_count(inputs.sightings(spark, tables_dir))


def latest_device_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's most recently arrived in-range position (largest seq).

    The positions are kept between runs; each run merges the sightings that are new.
    """
    table = latest_position_table(job_folder(spark, "latest_device_position", topic_path(tables_dir, SIGHTINGS)))
    add_new_records(spark, table, read_topic(spark, tables_dir, SIGHTINGS), lambda raw: presence_positions(
        decode.decode_sightings(raw), inputs.history(spark, tables_dir), distinct_seq=False))
    return table.rows(spark)


def device_visit_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's in-range sightings split into visits at gaps over fifteen minutes."""
    return visits(positions_of(spark, tables_dir))


def daily_visit_dwell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: visits, visitors, mean and longest dwell in seconds."""
    return daily_dwell(visits(positions_of(spark, tables_dir, distinct_seq=False)))


def zone_dwell_per_spot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per venue spot, UTC day and closest zone: visits to the spot, visitors and dwell time."""
    return dwell_per_spot(visits(positions_of(spark, tables_dir, distinct_seq=False), by=("spotId", "key")))


def peak_occupancy_per_spot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per venue spot and UTC day: the most devices present at one moment and when, to plan room and staff."""
    return peak_occupancy(visits(positions_of(spark, tables_dir, distinct_seq=False), by=("spotId", "key")))


def visitor_flows_between_spots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves and devices from each venue spot to the next one visited, to see which venues share visitors."""
    return flows(moves(positions_of(spark, tables_dir, distinct_seq=False)))


def unique_devices_per_spot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct in-range devices per venue spot over all time."""
    return (positions_of(spark, tables_dir, distinct_seq=False)
            .groupBy("spotId").agg(F.count_distinct("key").alias("devices")))


def unique_devices_by_manufacturer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct in-range devices per reported manufacturer (null is its own group)."""
    return (positions_of(spark, tables_dir, distinct_seq=False)
            .groupBy("manufacturer").agg(F.count_distinct("key").alias("devices")))


def device_os_mix_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct in-range devices per UTC day of sighting time and reported operating system.

    Devices report their system in varying case ("iOS", "ios"), so names are
    folded to lower case; a device that reports no system counts under null,
    and one that reports several on a day counts under each.
    """
    rows = positions_of(spark, tables_dir, distinct_seq=False).select(
        "key", epoch_day("seenEpoch").alias("day"), F.lower("event.device.os").alias("os"))
    return rows.groupBy("day", "os").agg(F.count_distinct("key").alias("devices"))


def unique_devices_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct in-range devices by city, with subtotals per state, country and overall.

    The (city, key) pairs are made distinct first so that the rollup expands
    pairs rather than sightings.
    """
    cl = F.col("countryLocation")
    pairs = (positions_of(spark, tables_dir, distinct_seq=False)
             .select(cl["countryId"].alias("countryId"), cl["stateId"].alias("stateId"),
                     cl["cityId"].alias("cityId"), "key")
             .distinct())
    gid = F.grouping_id("countryId", "stateId", "cityId")
    level = (F.when(gid == 0, "city").when(gid == 1, "state").when(gid == 3, "country")
             .otherwise("all"))
    return (pairs.rollup("countryId", "stateId", "cityId")
            .agg(F.count_distinct("key").alias("devices"), level.alias("level"))
            .select("level", "countryId", "stateId", "cityId", "devices"))


def top_devices_by_sightings(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The device keys with the most in-range sightings, ranked (ties by key)."""
    counts = (positions_of(spark, tables_dir)
              .groupBy("key").agg(F.count(F.lit(1)).alias("sightings")))
    best = counts.orderBy(F.col("sightings").desc(), F.col("key").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("sightings").desc(), F.col("key").asc()))
    return best.select(rank.alias("rank"), "key", "sightings")


def returning_devices_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: in-range devices, those new that day and those returning."""
    days = (positions_of(spark, tables_dir, distinct_seq=False)
            .select("key", epoch_day("seenEpoch").alias("day")).distinct())
    first = F.min("day").over(Window.partitionBy("key"))
    return (days.withColumn("first_day", first)
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("devices"),
                 F.sum((F.col("day") == F.col("first_day")).cast("long")).alias("new_devices"))
            .select("day", "devices", "new_devices",
                    (F.col("devices") - F.col("new_devices")).alias("returning_devices")))


def weekly_device_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices by the week they were first seen, and the share of them seen again in each later week."""
    weeks = (positions_of(spark, tables_dir, distinct_seq=False)
             .select("key", epoch_week("seenEpoch").alias("week")).distinct())
    cohorts = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("key")))
    weeks_later = (F.date_diff("week", "cohort_week") / 7).cast("long")
    counts = (cohorts.groupBy("cohort_week", weeks_later.alias("weeks_later"))
              .agg(F.count(F.lit(1)).alias("devices")))
    newcomers = F.max(F.when(F.col("weeks_later") == 0, F.col("devices"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("retention", F.col("devices") / newcomers)


def visit_frequency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-range devices by the number of distinct days on which they were seen."""
    per_key = (positions_of(spark, tables_dir, distinct_seq=False)
               .groupBy("key").agg(F.count_distinct(epoch_day("seenEpoch")).alias("days_seen")))
    return per_key.groupBy("days_seen").agg(F.count(F.lit(1)).alias("devices"))


def hourly_presence_by_spot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices per venue spot, UTC hour and closest zone."""
    return presence_counts_per_window(positions_of(spark, tables_dir, distinct_seq=False),
                                      "hour", extra_keys=["spotId"])


def daily_capture_rate_per_spot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per spot and UTC day: in-range devices, those that reached IN, and the rate."""
    per_key = (positions_of(spark, tables_dir, distinct_seq=False)
               .groupBy("spotId", epoch_day("seenEpoch").alias("day"), "key")
               .agg(F.max((F.col("position") == "IN").cast("int")).alias("inside")))
    return (per_key.groupBy("spotId", "day")
            .agg(F.count(F.lit(1)).alias("devices"),
                 F.sum("inside").cast("long").alias("inside_devices"))
            .withColumn("capture_rate", F.col("inside_devices") / F.col("devices")))


def zone_counts(classified: DataFrame, group_cols: list[str]) -> DataFrame:
    """Sightings and distinct devices per group and zone (one row per record in)."""
    return (classified.groupBy(*group_cols, "position")
            .agg(F.count(F.lit(1)).alias("sightings"),
                 F.count_distinct("key").alias("devices")))


def zone_counts_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sightings and distinct devices per zone, classified with the setting at arrival."""
    s = one_per_seq(inputs.sightings(spark, tables_dir)
                    .select("key", "seq", "arrived", "sensorName", "rssi"))
    return zone_counts(classify_asof(s, inputs.history(spark, tables_dir)), [])


def zone_counts_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sightings and distinct devices per zone, classified with today's settings."""
    s = one_per_seq(inputs.sightings(spark, tables_dir)
                    .select("key", "seq", "sensorName", "rssi"))
    return zone_counts(with_position(enrich_with_latest(s, inputs.latest(spark, tables_dir))), [])


def sensor_zone_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and zone: sightings and distinct devices, classified as of arrival."""
    s = one_per_seq(inputs.sightings(spark, tables_dir)
                    .select("key", "seq", "arrived", "sensorName", "rssi"))
    return (zone_counts(classify_asof(s, inputs.history(spark, tables_dir)), ["sensorName"])
            .select("sensorName", "position", "sightings", "devices"))
