"""Stream jobs equal their batch counterparts across micro-batches and restarts."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from footfall.operators.counters import distinct_key_count
from footfall.operators.presence import presence_positions
from footfall.operators.profiles import device_profile
from footfall.operators.settings import settings_history, settings_latest
from footfall.operators.tables import committed_paths, read_all_committed
from footfall.plans import counter_jobs, stream_jobs
from footfall.schemas import DEVICES_COUNTER_KEY, POSITIONS, SETTINGS, SIGHTINGS
from footfall.sources.decode import (
    decode_positions, decode_settings, decode_sightings, reject_positions,
)
from footfall.sources.topics import one_per_seq, read_topic, stream_topic
from footfall.streaming import counters, tables
from footfall.streaming.positions import start_positions, written_positions
from footfall.streaming.runner import observed, run_to_end, start
from footfall.streaming.windows import dated_ahead, live_unique_devices
from tests.compare import normalized
from tests.test_hand_cases import detection, rows as topic_rows

PARTS = 4


def split_topic(src_dir: str, topic: str, dest: str) -> list[str]:
    """Split a topic into files by arrival order; the first rows land again in the last file."""
    table = pq.read_table(os.path.join(src_dir, f"{topic}.parquet")).sort_by("seq")
    n = table.num_rows
    bounds = [n * i // PARTS for i in range(PARTS + 1)]
    paths = []
    for i in range(PARTS):
        part = table.slice(bounds[i], bounds[i + 1] - bounds[i])
        if i == PARTS - 1:
            # Landing copies of earlier records in a later file.
            part = pa.concat_tables([part, table.slice(0, 5)])
        paths.append(os.path.join(dest, f"part-{i}.parquet"))
        pq.write_table(part, paths[-1])
    return paths


def staged(src_dir: str, topic: str):
    """A folder for the stream and the split files, published into it in stages."""
    base = tempfile.mkdtemp(prefix="run-stream-")
    staging, live = os.path.join(base, "staging"), os.path.join(base, "live")
    os.makedirs(staging)
    os.makedirs(live)
    files = split_topic(src_dir, topic, staging)
    return base, live, files


def publish(files, live, which):
    for i in which:
        shutil.copy(files[i], os.path.join(live, os.path.basename(files[i])))


def test_device_counter_stream_equals_batch_across_restart(spark, odd):
    base, live, files = staged(odd, POSITIONS)
    run = counters.CounterRun(f"{base}/counts", f"{base}/quarantine", f"{base}/checkpoint")
    seen_metrics = []
    for stage in ([0, 1], [2, 3]):
        publish(files, live, stage)
        raw = spark.readStream.schema(read_topic(spark, odd, POSITIONS).schema) \
            .option("maxFilesPerTrigger", "1").parquet(live)
        counter, quarantine = counters.start_counter(
            spark, raw, decode_positions, reject_positions, DEVICES_COUNTER_KEY,
            "devices", run, available_now=True)
        run_to_end(counter)
        run_to_end(quarantine)
        seen_metrics += [m["count"] for m in observed(counter, "devices")]
    emitted = [r["count"] for r in counters.emitted_counts(spark, run.counts)
               .orderBy("version").collect()]
    expected = distinct_key_count(decode_positions(spark.read.parquet(live))).first().devices
    assert emitted == sorted(set(emitted)) and emitted[-1] == expected and 0 not in emitted
    assert max(seen_metrics) == expected
    final = counters.final_count(spark, run.counts).first()
    assert final.key == DEVICES_COUNTER_KEY and final["count"] == expected
    quarantined = spark.read.parquet(run.quarantine).select("seq").distinct().count()
    assert quarantined == one_per_seq(reject_positions(spark.read.parquet(live))).count()


def test_counter_emits_nothing_for_repeats(spark, odd):
    base, live, files = staged(odd, POSITIONS)
    run = counters.CounterRun(f"{base}/counts", f"{base}/quarantine", f"{base}/checkpoint")
    publish(files, live, [0])
    schema = read_topic(spark, odd, POSITIONS).schema
    for _ in range(2):
        raw = spark.readStream.schema(schema).parquet(live)
        c, q = counters.start_counter(spark, raw, decode_positions, reject_positions,
                                      DEVICES_COUNTER_KEY, "devices", run, available_now=True)
        run_to_end(c)
        run_to_end(q)
        # The same records again under a new file name: nothing new to count.
        shutil.copy(os.path.join(live, "part-0.parquet"), os.path.join(live, "again.parquet"))
    assert counters.emitted_counts(spark, run.counts).count() == 1


def test_settings_table_stream_equals_batch(spark, odd):
    base, live, files = staged(odd, SETTINGS)
    for stage in ([0, 1], [2, 3]):
        publish(files, live, stage)
        raw = stream_topic(spark, live, max_files_per_trigger=1)
        run_to_end(tables.start_settings_table(spark, raw, f"{base}/table", f"{base}/q",
                                               f"{base}/ckpt", available_now=True))
    got = tables.current_settings(spark, f"{base}/table")
    want = settings_latest(decode_settings(read_topic(spark, odd, SETTINGS)))
    assert normalized(got.collect()) == normalized(want.select(*got.columns).collect())


def test_profile_stream_equals_batch(spark, odd):
    base, live, files = staged(odd, SIGHTINGS)
    for stage in ([0, 1], [2, 3]):
        publish(files, live, stage)
        raw = stream_topic(spark, live, max_files_per_trigger=1)
        run_to_end(tables.start_profile_table(spark, raw, f"{base}/table", f"{base}/q",
                                              f"{base}/ckpt", available_now=True))
    got = tables.current_profiles(spark, f"{base}/table")
    rows = one_per_seq(decode_sightings(read_topic(spark, odd, SIGHTINGS))
                       .select("key", "seq", "sensorName", "seenEpoch"))
    want = device_profile(rows)
    assert normalized(got.collect()) == normalized(want.select(*got.columns).collect())


def test_profile_stream_equals_batch_in_any_file_order(spark, odd):
    # The newest file lands first and the oldest last, hours behind in arrival
    # time; compaction every two batches makes readers merge bases and deltas.
    base, live, files = staged(odd, SIGHTINGS)
    for stage in ([3], [1, 2], [0]):
        publish(files, live, stage)
        raw = stream_topic(spark, live, max_files_per_trigger=1)
        run_to_end(tables.start_profile_table(spark, raw, f"{base}/table", f"{base}/q",
                                              f"{base}/ckpt", available_now=True,
                                              compact_every=2))
    assert sorted(committed_paths(spark, f"{base}/table/bases")) == [1, 3]
    got = tables.current_profiles(spark, f"{base}/table")
    rows = one_per_seq(decode_sightings(read_topic(spark, odd, SIGHTINGS))
                       .select("key", "seq", "sensorName", "seenEpoch"))
    want = device_profile(rows)
    assert normalized(got.collect()) == normalized(want.select(*got.columns).collect())


def test_profile_stream_parses_each_payload_once(spark):
    # Made-up records, some broken or without key or seq; the second file has copies of the first one's.
    base = tempfile.mkdtemp(prefix="run-once-")
    first = [("a", detection(seen=10), 1, 5), ("a", detection(seen=10), 1, 5), ("a", detection(seen=90_000), None, 6),
             ("a", detection(seen=90_000), None, 6), (None, detection(), 2, 6), ("b", None, 3, 6), ("b", "{", 4, 7), ("b", "{", 4, 7)]
    second = [*first[:2], first[6], ("a", detection(seen=5), 5, 8), ("b", detection(seen=7), 6, 8), ("b", detection(apMac=None), 7, 9)]
    for records in (first, second):
        topic_rows(spark, records).coalesce(1).write.mode("append").parquet(f"{base}/live")
    parsed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(value):
        parsed.add(1)
        return value

    raw = stream_topic(spark, f"{base}/live", max_files_per_trigger=1).withColumn("value", counted("value"))
    run_to_end(tables.start_profile_table(spark, raw, f"{base}/table", f"{base}/q", f"{base}/ckpt", available_now=True))
    assert parsed.value == len(first) + len(second)
    assert os.listdir(f"{base}/ckpt-batch") == []
    assert sorted(map(tuple, tables.current_profiles(spark, f"{base}/table").collect())) == [("a", 5, 90_000, 3, 1, 2), ("b", 7, 7, 1, 1, 1)]
    failed = read_all_committed(spark, f"{base}/q", "key string, value string, seq long, arrived timestamp, reason string")
    assert sorted((r.seq, r.reason, r.key, r.value is None) for r in failed.collect()) == [
        (2, "null_key", None, False), (3, "null_value", "b", True), (4, "malformed", "b", False), (7, "missing_field", "b", False)]


def test_positions_stream_round_trips_through_the_topic(spark, odd):
    base, live, files = staged(odd, SIGHTINGS)
    publish(files, live, range(PARTS))
    raw = stream_topic(spark, live, max_files_per_trigger=2)
    def log():
        return decode_settings(read_topic(spark, odd, SETTINGS))
    run_to_end(start_positions(spark, raw, log, f"{base}/out", f"{base}/q", f"{base}/ckpt",
                               available_now=True))
    written = decode_positions(written_positions(spark, f"{base}/out"))
    batch = presence_positions(decode_sightings(read_topic(spark, odd, SIGHTINGS)),
                               settings_history(log()))
    cols = ["key", "seq", "position", "sensorName", "rssi", "seenEpoch"]
    got = one_per_seq(written.select(*cols))
    assert normalized(got.collect()) == normalized(batch.select(*cols).collect())


def test_windowed_unique_device_streams_equal_batch(spark, odd):
    # One micro-batch: the watermark drops nothing, so every window is complete.
    for stream_job, batch_job in ((stream_jobs.daily_unique_devices_stream,
                                   counter_jobs.daily_unique_devices),
                                  (stream_jobs.hourly_unique_devices_stream,
                                   counter_jobs.hourly_unique_devices)):
        got = stream_job(spark, odd)
        want = batch_job(spark, odd)
        assert normalized(got.collect()) == normalized(want.select(*got.columns).collect())


@pytest.mark.parametrize("width, delay, ahead", [("1 day", "2 days", 365 * 86_400), ("1 day", "2 days", 20 * 3600),
                                                 ("1 hour", "6 hours", 20 * 3600), ("1 hour", "6 hours", 1200),
                                                 ("1 minute", "10 minutes", 20 * 3600), ("1 minute", "10 minutes", 1200)])
def test_a_clock_that_runs_ahead_does_not_close_windows(spark, width, delay, ahead):
    # Made-up records, one file a batch: an honest one, one from a clock that runs ahead, and
    # more honest ones that arrive after it.
    base = tempfile.mkdtemp(prefix="run-clocks-")
    schema = "key string, seq long, arrived timestamp, sensorName string, seenEpoch int"
    out = {}
    for seq, (key, arrived, seen) in enumerate([("a", 0, 0), ("x", 5, 5 + ahead), ("b", 20, 20), ("c", 40, 30)]):
        one = spark.createDataFrame([(key, seq, arrived, "s", seen)], "key string, seq long, at long, sensorName string, seenEpoch int")
        one.select("key", "seq", F.timestamp_seconds("at").alias("arrived"), "sensorName", "seenEpoch").coalesce(1).write.mode(
            "append").parquet(f"{base}/in")
    decoded = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(f"{base}/in")
    query = run_to_end(start(
        live_unique_devices(decoded, width, delay).select(F.unix_seconds("window_start").alias("start"), "devices").writeStream
        .outputMode("update").foreachBatch(lambda batch, _: out.update({r.start: r.devices for r in batch.collect()})),
        f"{base}/checkpoint", available_now=True))
    assert out.pop(0) == (4 if (5 + ahead) // 3600 == 0 and width == "1 hour" or ahead < 80_000 and width == "1 day" else 3)
    left_out = [r.key for r in dated_ahead(spark.read.schema(schema).parquet(f"{base}/in"), delay).collect()]
    assert (left_out == ["x"]) == (ahead > {"1 day": 86_400, "1 hour": 10_800, "1 minute": 300}[width])
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 4


def test_minute_presence_stream_emits_closed_windows_as_batch(spark, odd):
    # Append mode emits a window once the watermark, ten minutes behind the
    # latest sighting time, passes its end; later windows stay open.
    got = normalized(stream_jobs.minute_presence_counts_stream(spark, odd).collect())
    want = counter_jobs.minute_presence_counts(spark, odd)
    last_seen = (decode_positions(read_topic(spark, odd, POSITIONS))
                 .agg(F.max("seenEpoch")).first()[0])
    closed = want.where(F.unix_seconds("window_start") + 60 <= F.lit(last_seen - 600))
    closed_rows = normalized(closed.select("window_start", "position", "devices").collect())
    assert closed_rows
    assert set(closed_rows) <= set(got)
    assert set(got) <= set(normalized(want.select("window_start", "position", "devices")
                                      .collect()))
