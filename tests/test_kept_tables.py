"""Tables and progress that jobs keep between runs: only new records are read, and none is lost or counted twice."""

from __future__ import annotations

import os
import tempfile
from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from footfall.operators.seen import seen_table, seqs_of, unseen
from footfall.operators.tables import StoredTable, claim, committed_versions
from footfall.plans import counter_jobs, daily_tables, presence_jobs, settings_jobs, stream_jobs
from footfall.schemas import POSITIONS, SETTINGS, SIGHTINGS, TOPICS
from footfall.session import job_folder
from footfall.sources.topics import topic_path
from footfall.streaming.corrections import shown_counts
from footfall.streaming.counters import without_repeats
from footfall.streaming.positions import written_positions
from tests.compare import normalized

PARTS = 3


@pytest.fixture()
def landing(odd):
    """A folder of topics, and a function that lands part ``i`` of them, with copies of earlier records."""
    root = tempfile.mkdtemp(prefix="run-landing-")
    tables = {topic: pq.read_table(os.path.join(odd, f"{topic}.parquet")).sort_by("seq") for topic in TOPICS}

    arrivals = tables[SIGHTINGS]["arrived"]
    cuts = [arrivals[len(arrivals) * n // PARTS] for n in range(1, PARTS)]

    def land(i: int) -> None:
        for topic, table in tables.items():
            os.makedirs(topic_path(root, topic), exist_ok=True)
            part = table
            if i > 0:
                part = part.filter(pc.greater_equal(part["arrived"], cuts[i - 1]))
            if i < PARTS - 1:
                part = part.filter(pc.less(part["arrived"], cuts[i]))
            pq.write_table(pa.concat_tables([part, table.slice(0, 20 * i)]), os.path.join(topic_path(root, topic), f"part-{i}.parquet"))

    return root, land


def same(got, want) -> None:
    assert normalized(got.collect()) == normalized(want.select(*got.columns).collect())


@pytest.mark.parametrize("job", [settings_jobs.settings_latest, counter_jobs.device_profile, presence_jobs.latest_device_position],
                         ids=lambda job: job.__name__)
def test_a_kept_table_merges_what_is_new(spark, odd, landing, job):
    root, land = landing
    for i in range(PARTS):
        land(i)
        got = job(spark, root)
    source = topic_path(root, SETTINGS if job is settings_jobs.settings_latest else SIGHTINGS)
    folder = job_folder(spark, job.__name__, source)
    assert len(committed_versions(spark, f"{folder}/deltas")) == PARTS
    same(got, job(spark, odd))
    job(spark, root)
    assert len(committed_versions(spark, f"{folder}/deltas")) == PARTS


def test_registered_streams_go_on_where_they_stopped(spark, odd, landing):
    root, land = landing
    for i in range(PARTS):
        land(i)
        counted = stream_jobs.unique_devices_detected_counter(spark, root).first()
        stream_jobs.presence_positions_stream(spark, root)
        late = stream_jobs.late_presence_corrections_stream(spark, root)
    devices = counter_jobs.first_seen_devices(spark, odd).count()
    assert counted["count"] == devices
    folder = job_folder(spark, "unique_devices_detected_counter", topic_path(root, POSITIONS))
    assert committed_versions(spark, f"{folder}/counts") == list(range(PARTS))
    again = stream_jobs.unique_devices_detected_counter(spark, root).first()
    assert again == counted and committed_versions(spark, f"{folder}/counts") == list(range(PARTS))

    # Copies of sightings that landed two batches later are not written again.
    positions = written_positions(spark, job_folder(spark, "presence_positions_stream", topic_path(root, SIGHTINGS)) + "/positions")
    assert positions.count() == positions.select("seq").distinct().count()
    assert positions.count() == presence_jobs.presence_positions_table(spark, odd).count()

    # Published counts and corrections add up to the counts over all records, for every hour that is closed.
    same(late, stream_jobs.late_presence_corrections_stream(spark, odd))
    shown = shown_counts(spark, job_folder(spark, "late_presence_corrections_stream", topic_path(root, POSITIONS)))
    end = spark.read.parquet(topic_path(odd, POSITIONS)).agg(F.max("arrived")).first()[0]
    hourly = counter_jobs.hourly_presence_counts(spark, odd)
    same(shown, hourly.where(F.col("window_start") + F.expr("INTERVAL 70 MINUTES") <= F.lit(end)))


def test_daily_tables_take_in_each_record_once(spark, odd, landing):
    root, land = landing
    for i in (2, 0, 1, 1):
        land(i)
        report = daily_tables.load_daily_tables(spark, root)
    assert report.where("landed <> copies + rejected + stored or copies < 0").count() == 0
    rows = daily_tables.daily_records(spark, root, SIGHTINGS)
    want = presence_jobs.decode_sightings(spark, odd)
    same(rows.drop("day"), want)
    day = date(2024, 3, 5)
    one = daily_tables.daily_records(spark, root, SIGHTINGS, day, day)
    assert one.count() == want.where(F.col("seenEpoch").between(1709596800, 1709683199)).count() > 0
    assert "PartitionFilters: [isnotnull(day" in one._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [stream_jobs.presence_positions_stream, stream_jobs.device_profile_stream])
def test_live_jobs_keep_no_batch_in_memory(spark, landing, monkeypatch, job):
    root, land = landing
    land(0)
    kept = []
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda rows: kept.append(rows) or rows)
    assert job(spark, root).count() > 0
    assert not kept


def test_another_checkpoint_is_refused(spark):
    base = tempfile.mkdtemp(prefix="run-claims-")
    claim(spark, f"{base}/one", f"{base}/out")
    claim(spark, f"{base}/one", f"{base}/out")
    with pytest.raises(ValueError, match="another checkpoint"):
        claim(spark, f"{base}/two", f"{base}/out")


def test_seen_records_are_told_exactly(spark):
    table = seen_table(tempfile.mkdtemp(prefix="run-seen-") + "/seen")
    read = [0, 1, 7, 8, 9, 32_767, 32_768, 32_769, 70_000, 2**50]
    ids = spark.createDataFrame([(i,) for i in [*read, *(i + 1 for i in read), 2]], "seq long")
    assert unseen(spark, table, ids).count() == ids.count()
    table.add(spark, 0, seqs_of(ids.where(F.col("seq").isin(read[:5]))))
    table.add(spark, 1, seqs_of(ids.where(F.col("seq").isin(read[5:]))))
    assert {r.seq for r in unseen(spark, table, ids).collect()} == {i + 1 for i in [*read, 1]} - set(read)
    assert {r.seq for r in unseen(spark, table, ids, upto=0).collect()} == {r.seq for r in ids.collect()} - set(read[:5])


def test_a_live_batch_reads_the_table_of_seen_records_once(spark, landing, monkeypatch):
    root, land = landing
    reads = []
    rows = StoredTable.rows
    monkeypatch.setattr(StoredTable, "rows", lambda table, spark, upto=None: counted(rows(table, spark, upto), table.path))

    def counted(found, path):
        if not path.endswith("-seen"):
            return found
        read = spark.sparkContext.accumulator(0)
        reads.append((read, found.count()))
        return found.withColumn("block", F.udf(lambda block: read.add(1) or block, "long")("block"))

    for i in range(2):
        land(i)
        stream_jobs.device_profile_stream(spark, root)
    read, size = reads[-1]
    assert 0 < size <= read.value < 2 * size


def test_seen_records_far_apart_take_little_room(spark):
    table = seen_table(tempfile.mkdtemp(prefix="run-apart-") + "/seen")
    table.add(spark, 0, seqs_of(spark.range(1000).select((F.col("id") * 2**22).alias("seq"))))
    assert table.rows(spark).agg(F.sum(F.octet_length(F.col("bits").cast("string")))).first()[0] <= 20 * 1000


def test_a_cloned_device_adds_one_row_per_partition(spark):
    keys = spark.range(0, 40_000, 1, 4).select(F.when(F.col("id") % 2 == 0, "clone").otherwise(F.col("id").cast("string")).alias("key"))
    left = without_repeats(keys)
    assert left.where("key = 'clone'").count() == 4 and left.count() == 20_004
