"""Jobs on the position records and sign-ups: first sightings, counter history, windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.timebuckets import epoch_window_start
from footfall.operators.counters import count_history, first_record_per_key
from footfall.operators.profiles import profile_rows, profile_table, profiles_of
from footfall.operators.sensors import daily_rssi_drift
from footfall.operators.tables import add_new_records
from footfall.operators.windows import presence_counts_per_window, unique_devices_per_window
from footfall.plans import inputs
from footfall.schemas import SIGHTINGS
from footfall.session import job_folder
from footfall.sources.decode import decode_sightings
from footfall.sources.topics import one_per_seq, read_topic, topic_path


def first_seen_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first position record of every device key, the one the counter admits."""
    return first_record_per_key(inputs.positions(spark, tables_dir),
                                ["arrived", "position", "seenEpoch"])


def first_signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first sign-up of every user key, the one the registered-user counter admits."""
    return first_record_per_key(inputs.signups(spark, tables_dir), ["arrived", "username"])


def device_count_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unique-device counter replayed: new devices and running total per arrival minute."""
    return count_history(inputs.positions(spark, tables_dir).select("key", "arrived"),
                         "new_devices")


def registered_count_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registered-user counter replayed: new users and running total per arrival minute."""
    return count_history(inputs.signups(spark, tables_dir).select("key", "arrived"),
                         "new_users")


def daily_unique_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices per UTC day of sighting time over the position records."""
    return unique_devices_per_window(inputs.positions(spark, tables_dir), "day")


def hourly_unique_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices per UTC hour of sighting time over the position records."""
    return unique_devices_per_window(inputs.positions(spark, tables_dir), "hour")


def minute_unique_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices per UTC minute of sighting time over the position records."""
    return unique_devices_per_window(inputs.positions(spark, tables_dir), "minute")


def daily_presence_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices per zone and UTC day, each once, in the closest zone it reached."""
    return presence_counts_per_window(inputs.positions(spark, tables_dir), "day")


def hourly_presence_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices per zone and UTC hour, each once, in the closest zone it reached."""
    return presence_counts_per_window(inputs.positions(spark, tables_dir), "hour")


def minute_presence_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices per zone and UTC minute, each once, in the closest zone it reached."""
    return presence_counts_per_window(inputs.positions(spark, tables_dir), "minute")


def device_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: first and last sighting, sightings, distinct sensors and days.

    The profiles are kept between runs; each run merges the sightings that are new.
    """
    table = profile_table(job_folder(spark, "device_profile", topic_path(tables_dir, SIGHTINGS)))
    add_new_records(spark, table, read_topic(spark, tables_dir, SIGHTINGS), lambda raw: profile_rows(
        one_per_seq(decode_sightings(raw).select("key", "seq", "sensorName", "seenEpoch"))))
    return profiles_of(table.rows(spark))


def rssi_profile_per_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor: count, minimum, maximum and mean rssi of its valid sightings."""
    s = one_per_seq(inputs.sightings(spark, tables_dir).select("seq", "sensorName", "rssi"))
    return (s.groupBy("sensorName")
            .agg(F.count(F.lit(1)).alias("sightings"),
                 F.min("rssi").alias("min_rssi"), F.max("rssi").alias("max_rssi"),
                 F.avg("rssi").cast("double").alias("mean_rssi")))


def sensor_rssi_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and UTC day: median rssi of its valid sightings and its change since its last day."""
    s = one_per_seq(inputs.sightings(spark, tables_dir)
                    .select("seq", "sensorName", "seenEpoch", "rssi"))
    return daily_rssi_drift(s)


def sensor_hourly_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sightings and distinct devices per sensor and UTC hour."""
    s = one_per_seq(inputs.sightings(spark, tables_dir)
                    .select("key", "seq", "sensorName", "seenEpoch"))
    return (s.groupBy("sensorName", epoch_window_start("seenEpoch", "hour").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("sightings"),
                 F.count_distinct("key").alias("devices")))
