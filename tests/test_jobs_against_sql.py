"""Every exact job equals its reference SQL on DuckDB, on regular and odd tables."""

from __future__ import annotations

import pytest

from footfall.plans import counter_jobs as C
from footfall.plans import daily_tables as D
from footfall.plans import presence_jobs as P
from footfall.plans import quality_jobs as Q
from footfall.plans import reference_sql as R
from footfall.plans import settings_jobs as S
from footfall.plans import stream_jobs as T
from footfall.plans import venue_jobs as V
from tests.compare import assert_same

CASES = [
    (P.decode_sightings, R.DECODE_SIGHTINGS),
    (P.decode_positions, R.DECODE_POSITIONS),
    (P.presence_positions_table, R.PRESENCE_POSITIONS),
    (P.presence_unique_devices, R.PRESENCE_UNIQUE_DEVICES),
    (P.unique_devices_latest, R.UNIQUE_DEVICES_LATEST),
    (P.distinct_devices_any_range, R.DISTINCT_DEVICES_ANY_RANGE),
    (P.latest_device_position, R.LATEST_DEVICE_POSITION),
    (P.device_visit_sessions, R.DEVICE_VISIT_SESSIONS),
    (P.daily_visit_dwell, R.DAILY_VISIT_DWELL),
    (P.zone_dwell_per_spot, R.ZONE_DWELL_PER_SPOT),
    (P.peak_occupancy_per_spot, R.PEAK_OCCUPANCY_PER_SPOT),
    (P.visitor_flows_between_spots, R.VISITOR_FLOWS_BETWEEN_SPOTS),
    (P.weekly_device_retention, R.WEEKLY_DEVICE_RETENTION),
    (P.unique_devices_per_spot, R.UNIQUE_DEVICES_PER_SPOT),
    (P.unique_devices_by_manufacturer, R.UNIQUE_DEVICES_BY_MANUFACTURER),
    (P.unique_devices_by_country, R.UNIQUE_DEVICES_BY_COUNTRY),
    (P.device_os_mix_daily, R.DEVICE_OS_MIX_DAILY),
    (P.top_devices_by_sightings, R.TOP_DEVICES_BY_SIGHTINGS),
    (P.returning_devices_daily, R.RETURNING_DEVICES_DAILY),
    (P.visit_frequency_histogram, R.VISIT_FREQUENCY_HISTOGRAM),
    (P.hourly_presence_by_spot, R.HOURLY_PRESENCE_BY_SPOT),
    (P.daily_capture_rate_per_spot, R.DAILY_CAPTURE_RATE_PER_SPOT),
    (P.zone_counts_asof, R.ZONE_COUNTS_ASOF),
    (P.zone_counts_latest, R.ZONE_COUNTS_LATEST),
    (P.sensor_zone_counts, R.SENSOR_ZONE_COUNTS),
    (C.first_seen_devices, R.FIRST_SEEN_DEVICES),
    (C.first_signups, R.FIRST_SIGNUPS),
    (C.device_count_history, R.DEVICE_COUNT_HISTORY),
    (C.registered_count_history, R.REGISTERED_COUNT_HISTORY),
    (C.daily_unique_devices, R.DAILY_UNIQUE_DEVICES),
    (C.hourly_unique_devices, R.HOURLY_UNIQUE_DEVICES),
    (C.minute_unique_devices, R.MINUTE_UNIQUE_DEVICES),
    (C.daily_presence_counts, R.DAILY_PRESENCE_COUNTS),
    (C.hourly_presence_counts, R.HOURLY_PRESENCE_COUNTS),
    (C.minute_presence_counts, R.MINUTE_PRESENCE_COUNTS),
    (C.device_profile, R.DEVICE_PROFILE),
    (C.rssi_profile_per_sensor, R.RSSI_PROFILE_PER_SENSOR),
    (C.sensor_hourly_sightings, R.SENSOR_HOURLY_SIGHTINGS),
    (C.sensor_rssi_drift, R.SENSOR_RSSI_DRIFT),
    (S.settings_defaults, R.SETTINGS_DEFAULTS),
    (S.settings_latest, R.SETTINGS_LATEST),
    (S.settings_history, R.SETTINGS_HISTORY),
    (S.enrich_with_latest_settings, R.ENRICH_WITH_LATEST_SETTINGS),
    (S.unordered_edge_settings, R.UNORDERED_EDGE_SETTINGS),
    (S.orphan_settings, R.ORPHAN_SETTINGS),
    (S.unknown_sensor_sightings, R.UNKNOWN_SENSOR_SIGHTINGS),
    (S.asof_latest_zone_changes, R.ASOF_LATEST_ZONE_CHANGES),
    (S.settings_audit, R.SETTINGS_AUDIT),
    (S.settings_change_impact_daily, R.SETTINGS_CHANGE_IMPACT_DAILY),
    (S.silent_sensors, R.SILENT_SENSORS),
    (Q.decode_signups, R.DECODE_SIGNUPS),
    (Q.location_defaults, R.LOCATION_DEFAULTS),
    (Q.payload_generations, R.PAYLOAD_GENERATIONS),
    (Q.reject_bad_records, R.REJECT_BAD_RECORDS),
    (Q.reject_summary, R.REJECT_SUMMARY),
    (Q.position_codes, R.POSITION_CODES),
    (Q.landing_duplicates, R.LANDING_DUPLICATES),
    (Q.redelivered_records, R.REDELIVERED_RECORDS),
    (Q.device_key_anomalies, R.DEVICE_KEY_ANOMALIES),
    (Q.signup_key_mismatch, R.SIGNUP_KEY_MISMATCH),
    (Q.arrival_lag_profile, R.ARRIVAL_LAG_PROFILE),
    (D.load_daily_tables, R.LOAD_DAILY_TABLES),
    (T.late_presence_corrections_stream, R.LATE_PRESENCE_CORRECTIONS),
    (V.wifi_sessions, R.WIFI_SESSIONS),
    (V.resolve_visitors, R.RESOLVE_VISITORS),
    (V.signup_conversion_by_spot, R.SIGNUP_CONVERSION_BY_SPOT),
    (V.daily_venue_report, R.DAILY_VENUE_REPORT),
    (V.erase_users, R.ERASE_USERS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_sf001(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_odd(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
