"""The positions job on a live sightings stream while the settings log keeps changing.

A stream-static join would keep the settings as they were when the query
started.  Instead the query keeps a table of all setting versions beside its
checkpoint.  Each micro-batch adds the settings records that are new in the log and
classifies its sightings with the setting in force when each arrived, so a settings
change applies from its own arrival on.  Position records are written in topic form,
committed per batch id.

Copies of a record give one position record, however many batches lie between them:
a second table remembers which records were read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.operators.presence import presence_positions
from footfall.operators.seen import seen_table, seqs_of, unseen
from footfall.operators.settings import settings_history, settings_log_table
from footfall.operators.tables import add_new_records, claim, commit, read_all_committed
from footfall.schemas import ENVELOPE
from footfall.sources.decode import decode_sightings, reject_sightings
from footfall.sources.sinks import encode_positions
from footfall.sources.topics import one_per_seq
from footfall.streaming.runner import start


def start_positions(spark: SparkSession, raw_stream: DataFrame,
                    settings_log: Callable[[], DataFrame], positions_out: str,
                    quarantine: str, checkpoint: str, available_now: bool = False,
                    trigger: str = "1 second") -> StreamingQuery:
    """Classify each micro-batch of sightings with the settings in force.

    ``settings_log`` returns the decoded settings log as it stands; each
    micro-batch reads only the records that are new in it.
    """
    versions = settings_log_table(f"{checkpoint.rstrip('/')}-settings")
    seen = seen_table(f"{checkpoint.rstrip('/')}-seen")
    claim(spark, checkpoint, positions_out, quarantine, versions.path, seen.path)

    def classify(batch: DataFrame, batch_id: int) -> None:
        add_new_records(spark, versions, settings_log())
        # Only earlier batches count as seen, so a batch that is run again finds its records.
        # The batch is read for each output: kept in memory, its texts take many times their stored size.
        new = unseen(spark, seen, batch, upto=batch_id - 1)
        positions = presence_positions(decode_sightings(new), settings_history(versions.rows(spark)))
        commit(spark, positions_out, batch_id, encode_positions(positions))
        commit(spark, quarantine, batch_id, one_per_seq(reject_sightings(new))
               .select("key", "value", "seq", "arrived", "reason"))
        seen.add(spark, batch_id, seqs_of(batch))

    return start(raw_stream.writeStream.foreachBatch(classify), checkpoint, trigger,
                 available_now)


def written_positions(spark: SparkSession, positions_out: str) -> DataFrame:
    """All position records written so far, in topic form ``(key, value, seq, arrived)``."""
    return read_all_committed(spark, positions_out, ENVELOPE).drop("version")
