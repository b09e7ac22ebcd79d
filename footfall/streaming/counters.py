"""Live exact counters of distinct keys: unique devices detected and registered users.

The seen-set is the state of a streaming ``dropDuplicates`` on the key with
no watermark, so a key is remembered for all time and counted once however
late, repeated or re-sent its records are.  Repeats are removed within each
partition first, so a device that sends a large share of all records adds only a
few rows to the task that remembers it.  The count is an aggregate in
update mode grouped by the counter's constant key: it emits a row only in a
micro-batch where it grew, and never a zero.  Each emission is stamped with
the wall clock, encoded as ``{"count", "time"}`` and committed per batch id,
and its value is reported through the query's observed metrics.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from footfall.operators.counters import stamp_counts
from footfall.operators.tables import claim, commit, read_all_committed
from footfall.sources.sinks import encode_counts
from footfall.streaming.runner import start, use_rocksdb_state

COUNT_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("time", T.LongType()),
])


RECENT_KEYS = 100_000   # remembered by a task to leave out their repeats


def without_repeats(keys: DataFrame) -> DataFrame:
    """``key`` without most of its repeats: those within a partition, as long as few other keys lie between.

    Streaming aggregates move every row to the task of its key, so this runs before.
    """
    def first_ones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent: dict[str, None] = {}
        for batch in batches:
            new = [key for key in batch["key"].unique().to_pylist() if key not in recent]
            recent.update(dict.fromkeys(new))
            if len(recent) > RECENT_KEYS:
                recent = dict.fromkeys(new[-RECENT_KEYS:])
            yield pa.RecordBatch.from_arrays([pa.array(new, pa.string())], ["key"])

    return keys.select("key").mapInArrow(first_ones, "key string")


def running_count(decoded: DataFrame, counter_key: str, metric: str) -> DataFrame:
    """Streaming ``(key, count, time)`` of the distinct keys of ``decoded``."""
    seen = without_repeats(decoded.where(F.col("key").isNotNull())).dropDuplicates(["key"])
    counts = (seen.groupBy(F.lit(counter_key).alias("key"))
              .agg(F.count(F.lit(1)).alias("count")))
    return stamp_counts(counts).observe(metric, F.max("count").alias("count"))


@dataclass
class CounterRun:
    """Locations of one counter: its emitted counts, quarantine and checkpoints."""

    counts: str
    quarantine: str
    checkpoint: str


def start_counter(spark: SparkSession, raw_stream: DataFrame, decode, reject,
                  counter_key: str, metric: str, run: CounterRun,
                  available_now: bool = False, trigger: str = "1 second"
                  ) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the counter query and its quarantine query on one raw topic stream.

    The counter remembers every key it has seen, so its state is kept in
    RocksDB on disk.
    """
    use_rocksdb_state(spark)
    claim(spark, f"{run.checkpoint}/counter", run.counts)
    counts = running_count(decode(raw_stream), counter_key, metric)

    def publish(batch: DataFrame, batch_id: int) -> None:
        commit(spark, run.counts, batch_id, encode_counts(batch))

    counter = start(counts.writeStream.outputMode("update").foreachBatch(publish),
                    f"{run.checkpoint}/counter", trigger, available_now)
    rejects = (reject(raw_stream).select("key", "value", "seq", "arrived", "reason")
               .writeStream.outputMode("append").format("parquet")
               .option("path", run.quarantine))
    quarantine = start(rejects, f"{run.checkpoint}/quarantine", trigger, available_now)
    return counter, quarantine


def emitted_counts(spark: SparkSession, counts_root: str) -> DataFrame:
    """Every count emitted so far, with the batch id that emitted it as ``version``."""
    return read_all_committed(spark, counts_root, COUNT_SCHEMA)


def final_count(spark: SparkSession, counts_root: str) -> DataFrame:
    """The latest emitted total: one row ``(key, count, time)``."""
    return (emitted_counts(spark, counts_root).groupBy("key")
            .agg(F.max_by(F.struct("count", "time"), "count").alias("r"))
            .select("key", "r.count", "r.time"))
