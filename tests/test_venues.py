"""Guest Wi-Fi sessions, visitors, erasure and forecasts on small made-up records."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from footfall.operators import venues, wifi
from footfall.plans import venue_jobs
from footfall.plans.presence_jobs import positions_of
from footfall.schemas import ACTIVITY

START = datetime(2024, 3, 4, 8, tzinfo=timezone.utc)


def activity(spark, rows):
    """Made-up accounting records: session, minutes after the start, user, device, bytes in."""
    made = [(i, START, s, "INTERIM", START + timedelta(minutes=m), u, d, None, b, None) for i, (s, m, u, d, b) in enumerate(rows)]
    return spark.createDataFrame(made, ACTIVITY)


def test_counters_restart_and_sessions_cross_hours(spark):
    rows = [(1, 0, "ann", None, 5), (1, 90, None, "D1", 20), (1, 30, None, None, None), (1, 95, None, None, 4),
            (1, 200, "bob", None, 4), (1, 205, None, None, 0), (1, 300, None, None, 7), (2, 0, None, None, None)]
    records = activity(spark, rows)
    got = {r.sessionId: r for r in wifi.sessions(records.union(records)).collect()}
    assert got[1].bytesIn == 5 + 15 + 4 + 0 + 0 + 7 and got[1].bytesOut is None
    assert (got[1].username, got[1].clientMac, got[1].spotId, got[1].closed) == ("bob", "D1", None, False)
    assert got[2].bytesIn is None and wifi.sessions(records.where("false")).count() == 0


def test_visitors_follow_chains_but_not_shared_equipment(spark):
    chain = [(f"u{i:02}", f"D{i + k}") for i in range(30) for k in (0, 1)]
    scanner = [(f"u{i:02}", "scan") for i in range(20, 30)] + [(f"v{i:02}", "SCAN") for i in range(12)]
    used = spark.createDataFrame(chain + scanner + [(None, "D1"), ("w", None), ("A", "d99")], "username string, clientMac string")
    got = {(r.kind, r.id): (r.visitor, r.users, r.devices) for r in wifi.visitors(used).collect()}
    assert got["user", "u29"] == got["device", "d30"] == ("u00", 30, 31)
    assert got["user", "v03"] == ("v03", 1, 0) and got["user", "A"] == ("A", 1, 1)
    assert ("device", "scan") not in got and len(got) == 30 + 31 + 12 + 2
    assert wifi.visitors(used.where("false")).count() == 0


def test_forecast_beats_last_week_and_ignores_later_records(spark, sf001):
    positions = positions_of(spark, sf001, distinct_seq=False).select("spotId", "key", "seenEpoch", "arrived").cache()
    start = venue_jobs.FORECAST_START
    forecast = venues.hourly_forecast(positions, start)
    rows = forecast.collect()
    assert len(rows) == 168 * len({r.spotId for r in rows}) and all(r.forecast >= 0 for r in rows)
    error, naive = (sum((r[name] - r.visitors) ** 2 for r in rows) for name in ("forecast", "last_week"))
    assert error <= 0.65 * naive
    early = venues.hourly_forecast(positions.where(F.col("arrived") < F.lit(start)), start).collect()
    known = ["spotId", "window_start", "forecast", "last_week"]
    assert {tuple(r[c] for c in known) for r in early} == {tuple(r[c] for c in known) for r in rows}
    assert sum(r.visitors for r in early) < sum(r.visitors for r in rows)
    seen = positions.where(F.col("spotId") == rows[0].spotId).select((F.floor(F.col("seenEpoch") / 3600) * 3600).alias("t"), "key")
    truth = {r.t: r.n for r in seen.groupBy("t").agg(F.count_distinct("key").alias("n")).collect()}
    assert all(truth.get(int(r.window_start.timestamp()), 0) == r.visitors for r in rows if r.spotId == rows[0].spotId)


def test_local_days_and_hours_follow_daylight_saving(spark):
    # Made-up positions around the night on which Madrid's clocks go forward.
    at = [int(datetime(2024, 3, 30, 22, 59, tzinfo=timezone.utc).timestamp()) + 60 * m for m in (0, 1, 120)]
    rows = [("s", "a", at[0], "IN"), ("s", "a", at[1], "OUT"), ("s", "b", at[2], "OUT"), ("x", "b", at[2], "LIMIT")]
    positions = spark.createDataFrame(rows, "spotId string, key string, seenEpoch int, position string")
    spots = spark.createDataFrame([("s", "Europe/Madrid"), ("x", None)], "spotId string, timeZone string")
    got = {(r.spotId, r.day.isoformat()): tuple(r)[2:] for r in venues.daily_report(positions, spots).collect()}
    assert got == {("s", "2024-03-30"): (1, 1, 1, 23, 1, 60.0), ("s", "2024-03-31"): (2, 1, 0, 0, 1, 0.0),
                   ("x", "2024-03-31"): (1, 1, 0, 0, 1, 0.0)}


@pytest.mark.parametrize("value, name", [
    ('{"username": "ann"}', "ann"), ('{"username": 7}', None), ('{"username": "7"}', "7"), ('["ann"]', None),
    ('{"username": "ann"', None), (None, None), ("{}", None)])
def test_only_objects_name_a_user(spark, value, name):
    row = spark.createDataFrame([(value,)], "value string").select(venue_jobs.payload_text("username").alias("name")).first()
    assert row.name == name
