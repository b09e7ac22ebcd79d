"""Jobs on the sensor-settings log and how sightings meet it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.presence import classify_asof
from footfall.operators.sensors import daily_settings_impact
from footfall.operators.settings import (
    SETTING_COLUMNS, current_settings_table, enrich_with_latest, settings_history as history_of,
    settings_latest as latest_of, unordered_edges, with_position,
)
from footfall.operators.tables import add_new_records
from footfall.plans import inputs
from footfall.schemas import SETTINGS
from footfall.sources.decode import decode_settings, reject_settings
from footfall.session import job_folder, run_folder
from footfall.sources.sinks import write_quarantine
from footfall.sources.topics import one_per_seq, read_topic, topic_path


def settings_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded settings log, one row per seq, defaults filled and deletions kept.

    Rejected records go to a quarantine table with their reason.
    """
    raw = read_topic(spark, tables_dir, SETTINGS)
    write_quarantine(reject_settings(raw), f"{run_folder(spark, 'settings_defaults')}/quarantine")
    return one_per_seq(inputs.settings_log(spark, tables_dir))


def settings_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current settings table: one live setting per sensor key.

    The table is kept between runs; each run merges the log records that are new.
    """
    table = current_settings_table(job_folder(spark, "settings_latest", topic_path(tables_dir, SETTINGS)))
    add_new_records(spark, table, read_topic(spark, tables_dir, SETTINGS), decode_settings)
    return latest_of(table.rows(spark))


def settings_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of each sensor's setting versions, also stored as a history table.

    The stored table is clustered by sensor key and version (seq).
    """
    history = history_of(inputs.settings_log(spark, tables_dir))
    (history.repartition("key").sortWithinPartitions("key", "seq")
     .write.parquet(f"{run_folder(spark, 'settings_history')}/history"))
    return history


def enrich_with_latest_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid sighting with its sensor's current setting, or the defaults."""
    s = one_per_seq(inputs.sightings(spark, tables_dir)
                    .select("seq", "key", "sensorName", "rssi"))
    return (enrich_with_latest(s, inputs.latest(spark, tables_dir))
            .select("seq", "key", "sensorName", "rssi", "matched", *SETTING_COLUMNS))


def unordered_edge_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live settings whose edges are not strictly descending, with unreachable zones."""
    return unordered_edges(inputs.latest(spark, tables_dir))


def orphan_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live settings filed under a key that no valid sighting names as its sensor."""
    used = inputs.sightings(spark, tables_dir).select(F.col("sensorName").alias("key")).distinct()
    return (inputs.latest(spark, tables_dir).select("key", "id", "arrived")
            .join(used, "key", "left_anti"))


def unknown_sensor_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors reporting sightings while no setting is in force for them."""
    s = one_per_seq(inputs.sightings(spark, tables_dir)
                    .select("key", "seq", "arrived", "sensorName", "rssi"))
    unmatched = classify_asof(s, inputs.history(spark, tables_dir)).where(~F.col("matched"))
    return (unmatched.groupBy("sensorName")
            .agg(F.count(F.lit(1)).alias("unmatched"),
                 F.count_distinct("key").alias("devices"),
                 F.min("arrived").alias("first_arrived"),
                 F.max("arrived").alias("last_arrived")))


def _zones_asof_and_latest(spark: SparkSession, tables_dir: str, keep: list[str]) -> DataFrame:
    """Each valid sighting (one per seq) with its zone at arrival and under today's settings."""
    s = one_per_seq(inputs.sightings(spark, tables_dir)
                    .select(*dict.fromkeys(["key", "seq", "arrived", "sensorName", "rssi"] + keep)))
    asof = (classify_asof(s, inputs.history(spark, tables_dir))
            .select(*dict.fromkeys(["seq", "key", "arrived", "sensorName", "rssi"] + keep),
                    F.col("position").alias("asof_position")))
    return with_position(enrich_with_latest(asof, inputs.latest(spark, tables_dir)),
                         "latest_position")


def asof_latest_zone_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sightings whose zone at arrival differs from their zone under today's settings."""
    both = _zones_asof_and_latest(spark, tables_dir, [])
    return (both.where(F.col("asof_position") != F.col("latest_position"))
            .select("seq", "key", "sensorName", "rssi", "asof_position", "latest_position"))


def settings_change_impact_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and UTC day of sighting time: in-range devices under the setting at
    arrival and under today's setting, and how many sightings change zone."""
    return daily_settings_impact(_zones_asof_and_latest(spark, tables_dir, ["seenEpoch"]))


def settings_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor key: versions, deletions, rejected records, last change and liveness."""
    valid = one_per_seq(inputs.settings_log(spark, tables_dir).select("key", "seq", "arrived",
                                                                      "deleted"))
    rejected = one_per_seq(reject_settings(read_topic(spark, tables_dir, SETTINGS))
                           .where(F.col("key").isNotNull()).select("key", "seq"))
    rows = (valid.withColumn("rejected", F.lit(False))
            .unionByName(rejected.select("key", "seq", F.lit(None).cast("timestamp").alias("arrived"),
                                         F.lit(None).cast("boolean").alias("deleted"),
                                         F.lit(True).alias("rejected"))))
    is_valid = ~F.col("rejected")
    last = F.max_by(F.when(is_valid, F.col("deleted")), F.when(is_valid, F.col("seq")))
    return (rows.groupBy("key")
            .agg(F.sum((is_valid & ~F.col("deleted")).cast("long")).alias("versions"),
                 F.sum((is_valid & F.col("deleted")).cast("long")).alias("deletions"),
                 F.sum(F.col("rejected").cast("long")).alias("rejected"),
                 F.max(F.when(is_valid, F.col("arrived"))).alias("last_change"),
                 last.alias("last_deleted"))
            .select("key", F.coalesce("versions", F.lit(0)).alias("versions"),
                    F.coalesce("deletions", F.lit(0)).alias("deletions"), "rejected",
                    "last_change",
                    F.coalesce(~F.col("last_deleted"), F.lit(False)).alias("live")))


def silent_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live sensors that sent no valid sighting during the last 24 hours of data."""
    s = inputs.sightings(spark, tables_dir).select("sensorName", "arrived")
    end = s.select(F.max("arrived")).scalar()
    recent = (s.where((F.col("arrived") > end - F.expr("INTERVAL 24 HOURS"))
                      & (F.col("arrived") <= end))
              .select(F.col("sensorName").alias("key")).distinct())
    last = s.groupBy(F.col("sensorName").alias("key")).agg(F.max("arrived").alias("last_arrived"))
    return (inputs.latest(spark, tables_dir).select("key")
            .join(recent, "key", "left_anti")
            .join(last, "key", "left")
            .select("key", "last_arrived"))
