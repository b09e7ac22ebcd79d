"""Stored tables kept current from a stream: settings and device profiles.

Each micro-batch adds what its own records say, under its batch id, so a replayed
batch is applied once and a restart resumes from the checkpoint's progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.operators.profiles import profile_rows, profile_table, profiles_of
from footfall.operators.seen import seen_near, seen_table, seqs_of, unseen
from footfall.operators.settings import current_settings_table, settings_latest
from footfall.operators.tables import claim, commit, stored_meanwhile
from footfall.sources.decode import decode_settings, decode_sightings, reject_settings, reject_sightings
from footfall.sources.topics import one_per_seq
from footfall.streaming.runner import start


def start_settings_table(spark: SparkSession, raw_stream: DataFrame, table: str,
                         quarantine: str, checkpoint: str, available_now: bool = False,
                         trigger: str = "1 second") -> StreamingQuery:
    """Keep the current-settings table at ``table`` up to date from the settings log."""
    stored = current_settings_table(table)
    claim(spark, checkpoint, table, quarantine)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        stored.add(spark, batch_id, decode_settings(batch))
        commit(spark, quarantine, batch_id, one_per_seq(reject_settings(batch))
               .select("key", "value", "seq", "arrived", "reason"))
        batch.unpersist()

    return start(raw_stream.writeStream.foreachBatch(merge), checkpoint, trigger, available_now)


def current_settings(spark: SparkSession, table: str) -> DataFrame:
    """The current settings as of the latest committed batch."""
    return settings_latest(current_settings_table(table).rows(spark))


def start_profile_table(spark: SparkSession, raw_stream: DataFrame, table: str,
                        quarantine: str, checkpoint: str, available_now: bool = False,
                        trigger: str = "1 second", compact_every: int = 100) -> StreamingQuery:
    """Keep the device-profile table at ``table`` current from the sightings stream.

    Landing copies are left out exactly, whatever order files arrive in and however
    late: the query remembers a bit per record beside its checkpoint.
    """
    stored, seen = profile_table(table, compact_every), seen_table(f"{checkpoint.rstrip('/')}-seen")
    claim(spark, checkpoint, table, quarantine, seen.path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Every use of a batch reads all of it again, so texts are parsed once, here.  What the outputs
        # share is short: a few columns, and the texts that fail.
        decoded = decode_sightings(batch, keep_failed=True).select(
            "key", "seq", "arrived", "value", "sensorName", "seenEpoch", "valid")
        folder, before = f"{checkpoint.rstrip('/')}-batch", batch_id - 1
        # Only earlier batches count as seen, so a batch that is run again finds its records.
        with (stored_meanwhile(spark, folder, decoded, by=["valid"]) as records,
              stored_meanwhile(spark, folder, seen_near(spark, seen, records, before)) as near):
            new = unseen(spark, seen, records, before, near)
            sightings = one_per_seq(new.where("valid").select("key", "seq", "sensorName", "seenEpoch"))
            stored.add(spark, batch_id, profile_rows(sightings))
            failed = new.where("not valid").select("key", "value", "seq", "arrived")
            commit(spark, quarantine, batch_id, one_per_seq(reject_sightings(failed))
                   .select("key", "value", "seq", "arrived", "reason"))
            seen.add(spark, batch_id, seqs_of(records))

    return start(raw_stream.writeStream.foreachBatch(merge), checkpoint, trigger, available_now)


def current_profiles(spark: SparkSession, table: str) -> DataFrame:
    """The device-profile table as of the latest committed batch."""
    return profiles_of(profile_table(table).rows(spark))
