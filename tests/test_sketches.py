"""Estimates stay within their error bounds of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from footfall.plans import counter_jobs, sketch_jobs
from footfall.plans import inputs
from footfall.sources.topics import one_per_seq


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def test_total_estimate_within_two_percent(spark, tables):
    est = sketch_jobs.approx_unique_devices_total(spark, tables).first().devices_estimate
    exact = inputs.positions(spark, tables).select("key").distinct().count()
    assert abs(est - exact) <= 0.02 * exact


def test_daily_estimates_within_five_percent_on_every_day(spark, tables):
    est = {r.window_start: r.devices_estimate
           for r in sketch_jobs.approx_daily_unique_devices(spark, tables).collect()}
    exact = {r.window_start: r.devices
             for r in counter_jobs.daily_unique_devices(spark, tables).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n, day


def test_quantiles_within_one_percent_rank_error(spark, tables):
    q = {r.sensorName: r for r in sketch_jobs.approx_rssi_quantiles_per_sensor(spark, tables)
         .collect()}
    s = one_per_seq(inputs.sightings(spark, tables).select("seq", "sensorName", "rssi"))
    values = {}
    for r in s.groupBy("sensorName").agg(F.collect_list("rssi").alias("v")).collect():
        values[r.sensorName] = r.v
    assert q.keys() == values.keys()
    for sensor, vs in values.items():
        n = len(vs)
        assert q[sensor].sightings == n
        for frac, v in ((0.1, q[sensor].p10), (0.5, q[sensor].p50), (0.9, q[sensor].p90)):
            below = sum(1 for x in vs if x < v)
            at_most = sum(1 for x in vs if x <= v)
            assert v in vs
            assert below <= frac * n + 0.01 * n and at_most >= frac * n - 0.01 * n


def test_heavy_hitters_bounds(spark, tables):
    got = {r.key: r.share_estimate for r in sketch_jobs.heavy_hitter_devices(spark, tables)
           .collect()}
    s = one_per_seq(inputs.sightings(spark, tables).select("seq", "key"))
    n = s.count()
    shares = {r.key: r["count"] / n for r in s.groupBy("key").count().collect()}
    for key, share in shares.items():
        if share >= 0.01:
            assert key in got
        if share < 0.005:
            assert key not in got
    for key, est in got.items():
        assert abs(est - shares[key]) <= 0.1 * shares[key]
