"""Physical plans: broadcast settings lookups, pruned scans, no Python in the hot path."""

from __future__ import annotations

import pytest

from footfall.plans import counter_jobs, presence_jobs, settings_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [presence_jobs.presence_unique_devices,
                                 presence_jobs.zone_counts_latest,
                                 settings_jobs.asof_latest_zone_changes])
def test_settings_lookup_is_a_broadcast_join(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("job", [presence_jobs.presence_unique_devices,
                                 presence_jobs.device_visit_sessions,
                                 counter_jobs.device_profile,
                                 settings_jobs.settings_audit])
def test_no_python_functions_in_plans(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(counter_jobs.daily_unique_devices(spark, sf001))
    assert "ReadSchema: struct<key:string,value:string>" in plan


def test_broadcast_falls_back_to_a_shuffle_past_the_bound(spark, sf001):
    expected = presence_jobs.presence_unique_devices(spark, sf001).first().devices
    spark.conf.set("footfall.broadcast.maxRows", "1")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = presence_jobs.presence_unique_devices(spark, sf001)
        plan = plan_text(df)
        devices = df.first().devices
    finally:
        spark.conf.unset("footfall.broadcast.maxRows")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert devices == expected
