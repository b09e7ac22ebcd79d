"""Stream jobs run over a folder of landed topics until they have caught up.

Each job reads its topic as a stream, processes with an ``availableNow`` trigger what
is new since its last run, and returns its stored result.  Its tables and progress lie
in a folder of their own per job and input under the shared checkpoint folder, so a
job that is run again, or was stopped, goes on where it was.  Landed files count as
read by their names, so new records come in new files.  A processing-time trigger on
the functions in :mod:`footfall.streaming` gives the long-running form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.tables import claim, commit, read_all_committed
from footfall.schemas import (
    DEVICES_COUNTER_KEY, POSITIONS, SETTINGS, SIGHTINGS, SIGNUPS, USERS_COUNTER_KEY,
)
from footfall.session import job_folder
from footfall.sources.decode import (
    decode_positions, decode_settings, decode_signups, reject_positions, reject_signups,
)
from footfall.sources.topics import read_topic, stream_topic, topic_path
from footfall.streaming import counters, tables
from footfall.streaming.positions import start_positions, written_positions
from footfall.streaming.runner import run_to_end, start, use_rocksdb_state
from footfall.streaming.corrections import hourly_presence, start_hourly_presence
from footfall.streaming.windows import (
    DAY_DELAY, HOUR_DELAY, MINUTE_DELAY, dated_ahead, live_presence_counts, live_unique_devices,
)

DEVICES_METRIC = "unique_devices_detected"
USERS_METRIC = "unique_devices_registered"


def _counter(spark: SparkSession, tables_dir: str, topic: str, decode, reject, key: str,
             metric: str, job: str) -> DataFrame:
    root = job_folder(spark, job, topic_path(tables_dir, topic))
    run = counters.CounterRun(f"{root}/counts", f"{root}/quarantine", f"{root}/checkpoint")
    raw = stream_topic(spark, topic_path(tables_dir, topic))
    for q in counters.start_counter(spark, raw, decode, reject, key, metric, run,
                                    available_now=True):
        run_to_end(q)
    return counters.final_count(spark, run.counts)


def unique_devices_detected_counter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live unique-device counter over the position records: ``key, count, time``."""
    return _counter(spark, tables_dir, POSITIONS, decode_positions, reject_positions,
                    DEVICES_COUNTER_KEY, DEVICES_METRIC, "unique_devices_detected_counter")


def registered_users_counter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live registered-user counter over the sign-ups: ``key, count, time``."""
    return _counter(spark, tables_dir, SIGNUPS, decode_signups, reject_signups,
                    USERS_COUNTER_KEY, USERS_METRIC, "registered_users_counter")


def settings_table_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-settings table kept up to date from the settings log as a stream."""
    root = job_folder(spark, "settings_table_stream", topic_path(tables_dir, SETTINGS))
    raw = stream_topic(spark, topic_path(tables_dir, SETTINGS))
    run_to_end(tables.start_settings_table(spark, raw, f"{root}/table", f"{root}/quarantine",
                                           f"{root}/checkpoint", available_now=True))
    return tables.current_settings(spark, f"{root}/table")


def device_profile_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The device-profile table kept current from the sightings stream."""
    root = job_folder(spark, "device_profile_stream", topic_path(tables_dir, SIGHTINGS))
    raw = stream_topic(spark, topic_path(tables_dir, SIGHTINGS))
    run_to_end(tables.start_profile_table(spark, raw, f"{root}/table", f"{root}/quarantine",
                                          f"{root}/checkpoint", available_now=True))
    return tables.current_profiles(spark, f"{root}/table")


def presence_positions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The positions job on the sightings stream while the settings log grows."""
    root = job_folder(spark, "presence_positions_stream", topic_path(tables_dir, SIGHTINGS))
    raw = stream_topic(spark, topic_path(tables_dir, SIGHTINGS))
    run_to_end(start_positions(spark, raw,
                               lambda: decode_settings(read_topic(spark, tables_dir, SETTINGS)),
                               f"{root}/positions", f"{root}/quarantine", f"{root}/checkpoint",
                               available_now=True))
    return written_positions(spark, f"{root}/positions")


def _windowed(spark: SparkSession, tables_dir: str, counts, delay: str, mode: str, job: str) -> DataFrame:
    """Every count that ``counts`` has emitted over the position records, with the batch it came from as ``version``.

    Records dated ahead go to a table of their own beside the counts.
    """
    use_rocksdb_state(spark)
    path = topic_path(tables_dir, POSITIONS)
    root = job_folder(spark, job, path)
    decoded = decode_positions(stream_topic(spark, path))
    stream = counts(decoded)
    claim(spark, f"{root}/checkpoint", f"{root}/out")

    def publish(batch: DataFrame, batch_id: int) -> None:
        commit(spark, f"{root}/out", batch_id, batch)

    run_to_end(start(stream.writeStream.outputMode(mode).foreachBatch(publish),
                     f"{root}/checkpoint", available_now=True))
    ahead = dated_ahead(decoded, delay).writeStream.format("parquet").option("path", f"{root}/dated_ahead")
    run_to_end(start(ahead, f"{root}/checkpoint_dated_ahead", available_now=True))
    return read_all_committed(spark, f"{root}/out", stream.schema)


def daily_unique_devices_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live distinct devices per UTC day of sighting time, latest value per day."""
    emitted = _windowed(spark, tables_dir, lambda rows: live_unique_devices(rows, "1 day", DAY_DELAY), DAY_DELAY,
                        "update", "daily_unique_devices_stream")
    return (emitted.groupBy("window_start")
            .agg(F.max_by("devices", "version").alias("devices")))


def hourly_unique_devices_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live distinct devices per UTC hour of sighting time, latest value per hour."""
    emitted = _windowed(spark, tables_dir, lambda rows: live_unique_devices(rows, "1 hour", HOUR_DELAY), HOUR_DELAY,
                        "update", "hourly_unique_devices_stream")
    return (emitted.groupBy("window_start")
            .agg(F.max_by("devices", "version").alias("devices")))


def minute_presence_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live devices per zone and UTC minute, each window emitted once it closes."""
    return _windowed(spark, tables_dir, lambda rows: live_presence_counts(rows, "1 minute", MINUTE_DELAY), MINUTE_DELAY,
                     "append", "minute_presence_counts_stream").drop("version")


def late_presence_corrections_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices per zone and UTC hour as published ten minutes after the hour, and what late records changed."""
    path = topic_path(tables_dir, POSITIONS)
    root = job_folder(spark, "late_presence_corrections_stream", path)
    run_to_end(start_hourly_presence(spark, stream_topic(spark, path), root, available_now=True))
    return hourly_presence(spark, root)
