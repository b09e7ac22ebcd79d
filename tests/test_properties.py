"""Properties: results do not change when the landed input is duplicated, reordered or
split differently, and the settings joins keep exactly one row per sighting."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from footfall.functions.joins import MAX_BROADCAST_ROWS_CONF
from footfall.operators.settings import enrich_with_latest, enrich_with_setting_asof
from footfall.plans import counter_jobs, inputs, presence_jobs, settings_jobs
from footfall.schemas import TOPICS
from footfall.sources.topics import one_per_seq
from tests.compare import normalized

JOBS = [
    presence_jobs.presence_unique_devices,
    presence_jobs.zone_counts_asof,
    presence_jobs.device_visit_sessions,
    presence_jobs.top_devices_by_sightings,
    counter_jobs.device_profile,
    counter_jobs.daily_presence_counts,
    counter_jobs.registered_count_history,
    settings_jobs.settings_latest,
    settings_jobs.settings_history,
]


def _duplicated(table: pa.Table) -> list[pa.Table]:
    return [pa.concat_tables([table, table])]


def _reversed(table: pa.Table) -> list[pa.Table]:
    return [table.take(pa.array(range(table.num_rows - 1, -1, -1)))]


def _split(table: pa.Table) -> list[pa.Table]:
    n = table.num_rows
    cuts = [0, n // 5, n // 2, n]
    return [table.slice(a, b - a) for a, b in zip(cuts, cuts[1:])]


VARIANTS = {"duplicated": _duplicated, "reversed": _reversed, "split": _split}


@pytest.fixture(scope="module")
def variant_dirs(odd):
    root = tempfile.mkdtemp(prefix="run-variants-")
    dirs = {}
    for name, make in VARIANTS.items():
        folder = os.path.join(root, name)
        for topic in TOPICS:
            parts = make(pq.read_table(os.path.join(odd, f"{topic}.parquet")))
            topic_dir = os.path.join(folder, f"{topic}.parquet")
            os.makedirs(topic_dir)
            for i, part in enumerate(parts):
                pq.write_table(part, os.path.join(topic_dir, f"part-{i}.parquet"))
        dirs[name] = folder
    return dirs


@pytest.mark.parametrize("variant", sorted(VARIANTS))
@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_result_is_unchanged(spark, odd, variant_dirs, job, variant):
    want = normalized(job(spark, odd).collect())
    got = normalized(job(spark, variant_dirs[variant]).collect())
    assert got == want


@pytest.mark.parametrize("max_rows", ["500000", "1"], ids=["broadcast", "shuffled"])
def test_settings_joins_keep_one_row_per_sighting(spark, odd, max_rows):
    sightings = one_per_seq(inputs.sightings(spark, odd).select("key", "seq", "arrived",
                                                                "sensorName", "rssi"))
    n = sightings.count()
    spark.conf.set(MAX_BROADCAST_ROWS_CONF, max_rows)
    try:
        for joined in (enrich_with_setting_asof(sightings, inputs.history(spark, odd)),
                       enrich_with_latest(sightings, inputs.latest(spark, odd))):
            assert joined.count() == n
            assert joined.select("seq").distinct().count() == n
    finally:
        spark.conf.unset(MAX_BROADCAST_ROWS_CONF)
