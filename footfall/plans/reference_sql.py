"""Reference SQL, for DuckDB, stating what each exact job returns.

The tests run every job on Spark and the matching statement here on DuckDB
over the same Parquet tables, registered as views under their topic names,
and compare the results.  The statements decode the payloads independently
with DuckDB's JSON functions, so a decoding slip on either side shows up.
Jobs whose result is an estimate have no statement; their tests check the
estimate against an exact count instead.
"""

from __future__ import annotations


def _is_str(v: str, path: str) -> str:
    return f"json_type({v}, '{path}') = 'VARCHAR'"


def _is_int32(v: str, path: str) -> str:
    return (f"(json_type({v}, '{path}') IN ('BIGINT', 'UBIGINT') AND "
            f"TRY_CAST(json_extract_string({v}, '{path}') AS INTEGER) IS NOT NULL)")


def _detection_ok(v: str, p: str) -> str:
    strings = [f"{p}.{f}" for f in ("apMac", "groupName", "hotSpot", "sensorName", "spotId")]
    strings += [f"{p}.device.clientMac", f"{p}.device.seenTime"]
    checks = [_is_str(v, s) for s in strings]
    checks += [f"json_type({v}, '{p}.device') = 'OBJECT'",
               f"json_type({v}, '{p}.device.location') = 'OBJECT'",
               f"json_type({v}, '{p}.device.location.x') = 'ARRAY'",
               f"json_type({v}, '{p}.device.location.y') = 'ARRAY'",
               f"json_type({v}, '{p}.apFloors') = 'ARRAY'",
               _is_int32(v, f"{p}.device.rssi"), _is_int32(v, f"{p}.device.seenEpoch")]
    cl = f"json_type({v}, '{p}.countryLocation')"
    ids = " AND ".join(_is_str(v, f"{p}.countryLocation.{f}")
                       for f in ("countryId", "stateId", "cityId"))
    checks.append(f"({cl} IS NULL OR {cl} = 'NULL' OR ({cl} = 'OBJECT' AND {ids}))")
    return "\n      AND ".join(checks)


def _detection_columns(v: str, p: str) -> str:
    cl = f"json_type({v}, '{p}.countryLocation')"
    return f""",
    json_extract_string({v}, '{p}.sensorName') AS sensorName,
    json_extract_string({v}, '{p}.spotId') AS spotId,
    CAST(json_extract_string({v}, '{p}.device.rssi') AS INTEGER) AS rssi,
    CAST(json_extract_string({v}, '{p}.device.seenEpoch') AS INTEGER) AS seenEpoch,
    json_extract_string({v}, '{p}.device.clientMac') AS clientMac,
    json_extract_string({v}, '{p}.device.manufacturer') AS manufacturer,
    CASE WHEN {cl} = 'OBJECT' THEN json_extract_string({v}, '{p}.countryLocation.countryId') END AS countryId,
    CASE WHEN {cl} = 'OBJECT' THEN json_extract_string({v}, '{p}.countryLocation.stateId') END AS stateId,
    CASE WHEN {cl} = 'OBJECT' THEN json_extract_string({v}, '{p}.countryLocation.cityId') END AS cityId,
    CASE WHEN {cl} = 'OBJECT' THEN COALESCE(json_extract_string({v}, '{p}.countryLocation.zipCode'), '') END AS zipCode,
    CASE WHEN {cl} IS NULL OR {cl} = 'NULL' THEN 1
         WHEN json_type({v}, '{p}.countryLocation.zipCode') IS NOT NULL THEN 3 ELSE 2 END AS generation"""


def _setting_columns(v: str) -> str:
    cols = [("id", f"json_extract_string({v}, '$.id')")]
    for f in ("spot", "sensorId", "location"):
        cols.append((f, f"CASE WHEN {_is_str(v, '$.' + f)} THEN json_extract_string({v}, '$.{f}') "
                        f"ELSE 'default' END"))
    for f, d in (("inEdge", -35), ("limitEdge", -45), ("outEdge", -300)):
        cols.append((f, f"COALESCE(TRY_CAST(json_extract_string({v}, '$.{f}') AS INTEGER), {d})"))
    return ",\n    ".join(f"CASE WHEN value IS NOT NULL THEN {e} END AS {n}" for n, e in cols)


def _setting_ok(v: str) -> str:
    checks = [_is_str(v, "$.id")]
    for f in ("inEdge", "limitEdge", "outEdge"):
        t = f"json_type({v}, '$.{f}')"
        checks.append(f"({t} IS NULL OR {t} = 'NULL' OR {_is_int32(v, '$.' + f)})")
    return " AND ".join(checks)


# Decoded topics as DuckDB common table expressions.  ``v`` is the payload
# when it is valid JSON and null otherwise, so JSON functions never see
# malformed text.  Landing copies are identical rows, removed with DISTINCT.
DECODED_TOPICS = f"""
WITH
sighting_raw AS (
  SELECT key, value, seq, arrived, CASE WHEN json_valid(value) THEN value END AS v FROM sightings),
sighting_rows AS (
  SELECT DISTINCT key, seq, arrived{_detection_columns('v', '$')}
  FROM sighting_raw
  WHERE key IS NOT NULL AND json_type(v) = 'OBJECT'
      AND {_detection_ok('v', '$')}),
position_raw AS (
  SELECT key, value, seq, arrived, CASE WHEN json_valid(value) THEN value END AS v FROM device_positions),
position_rows AS (
  SELECT DISTINCT key, seq, arrived{_detection_columns('v', '$.deviceDetectedEvent')},
    json_extract_string(v, '$.position') AS position
  FROM position_raw
  WHERE key IS NOT NULL AND json_type(v) = 'OBJECT'
      AND json_type(v, '$.deviceDetectedEvent') = 'OBJECT'
      AND {_detection_ok('v', '$.deviceDetectedEvent')}
      AND {_is_str('v', '$.position')}
      AND json_extract_string(v, '$.position') IN ('IN', 'LIMIT', 'OUT', 'NO_POSITION')),
signup_raw AS (
  SELECT key, value, seq, arrived, CASE WHEN json_valid(value) THEN value END AS v FROM signups),
signup_rows AS (
  SELECT DISTINCT key, seq, arrived, json_extract_string(v, '$.username') AS username
  FROM signup_raw
  WHERE key IS NOT NULL AND json_type(v) = 'OBJECT' AND {_is_str('v', '$.username')}),
setting_raw AS (
  SELECT key, value, seq, arrived, CASE WHEN json_valid(value) THEN value END AS v
  FROM sensor_settings),
setting_rows AS (
  SELECT DISTINCT key, seq, arrived, value IS NULL AS deleted,
    {_setting_columns('v')}
  FROM setting_raw
  WHERE key IS NOT NULL AND (value IS NULL OR (json_type(v) = 'OBJECT' AND {_setting_ok('v')}))),
setting_last AS (
  SELECT * FROM setting_rows
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1),
settings_latest AS (
  SELECT key, seq, arrived, id, spot, sensorId, location, inEdge, limitEdge, outEdge
  FROM setting_last WHERE NOT deleted),
settings_history AS (
  SELECT key, seq, valid_from, valid_to, id, spot, sensorId, location, inEdge, limitEdge, outEdge
  FROM (SELECT *, arrived AS valid_from,
               lead(arrived) OVER (PARTITION BY key ORDER BY seq) AS valid_to
        FROM setting_rows)
  WHERE NOT deleted),
sighting_asof AS (
  SELECT s.*, h.key IS NOT NULL AS matched,
    CASE WHEN s.rssi >= COALESCE(h.inEdge, -35) THEN 'IN'
         WHEN s.rssi >= COALESCE(h.limitEdge, -45) THEN 'LIMIT'
         WHEN s.rssi >= COALESCE(h.outEdge, -300) THEN 'OUT'
         ELSE 'NO_POSITION' END AS position
  FROM sighting_rows s LEFT JOIN settings_history h
    ON h.key = s.sensorName AND h.valid_from <= s.arrived
       AND (h.valid_to IS NULL OR s.arrived < h.valid_to)),
sighting_latest AS (
  SELECT s.*, l.key IS NOT NULL AS matched,
    COALESCE(l.id, 'default') AS id, COALESCE(l.spot, 'default') AS spot,
    COALESCE(l.sensorId, 'default') AS sensorId, COALESCE(l.location, 'default') AS location,
    COALESCE(l.inEdge, -35) AS inEdge, COALESCE(l.limitEdge, -45) AS limitEdge,
    COALESCE(l.outEdge, -300) AS outEdge,
    CASE WHEN s.rssi >= COALESCE(l.inEdge, -35) THEN 'IN'
         WHEN s.rssi >= COALESCE(l.limitEdge, -45) THEN 'LIMIT'
         WHEN s.rssi >= COALESCE(l.outEdge, -300) THEN 'OUT'
         ELSE 'NO_POSITION' END AS position
  FROM sighting_rows s LEFT JOIN settings_latest l ON l.key = s.sensorName),
presence AS (SELECT * FROM sighting_asof WHERE position <> 'NO_POSITION')
"""


def _window(col: str, seconds: int) -> str:
    return f"to_timestamp(CAST(floor({col} / {seconds}.0) AS BIGINT) * {seconds})"


def _day(col: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor({col} / 86400.0) AS INTEGER))"


def _arrival_day(col: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({col}) / 86400000000.0) AS INTEGER))"


def _code(col: str) -> str:
    return (f"CASE {col} WHEN 'IN' THEN 3 WHEN 'LIMIT' THEN 2 WHEN 'OUT' THEN 1 "
            f"WHEN 'NO_POSITION' THEN -1 END")


def _name(col: str) -> str:
    return (f"CASE {col} WHEN 3 THEN 'IN' WHEN 2 THEN 'LIMIT' WHEN 1 THEN 'OUT' "
            f"WHEN -1 THEN 'NO_POSITION' END")


def _unique_per_window(seconds: int) -> str:
    return DECODED_TOPICS + f"""
SELECT {_window('seenEpoch', seconds)} AS window_start, count(DISTINCT key) AS devices
FROM position_rows GROUP BY 1"""


def _presence_per_window(seconds: int) -> str:
    return DECODED_TOPICS + f"""
SELECT window_start, {_name('code')} AS position, count(*) AS devices
FROM (SELECT {_window('seenEpoch', seconds)} AS window_start, key, max({_code('position')}) AS code
      FROM position_rows GROUP BY 1, 2)
GROUP BY window_start, code"""


def _count_history(rows: str, new_name: str) -> str:
    return DECODED_TOPICS + f"""
SELECT minute_start, n AS {new_name}, sum(n) OVER (ORDER BY minute_start) AS total
FROM (SELECT to_timestamp(CAST(floor(epoch_us(first_arrived) / 60000000.0) AS BIGINT) * 60) AS minute_start,
             count(*) AS n
      FROM (SELECT key, min(arrived) AS first_arrived FROM {rows} GROUP BY key)
      GROUP BY 1)"""


VISITS = """
visit_points AS (
  SELECT key, seenEpoch, CASE WHEN seenEpoch - lag(seenEpoch) OVER w > 900 OR lag(seenEpoch) OVER w IS NULL
                              THEN 1 ELSE 0 END AS new_visit, position
  FROM (SELECT * FROM presence) WINDOW w AS (PARTITION BY key ORDER BY seenEpoch)),
visit_ids AS (
  SELECT *, sum(new_visit) OVER (PARTITION BY key ORDER BY seenEpoch, new_visit DESC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit
  FROM visit_points),
visits AS (
  SELECT key, min(seenEpoch)::BIGINT AS visit_start, max(seenEpoch)::BIGINT AS visit_end,
         count(*) AS sightings, max(""" + _code("position") + """) AS code
  FROM visit_ids GROUP BY key, visit)
"""

DECODE_SIGHTINGS = DECODED_TOPICS + "SELECT * FROM sighting_rows"
DECODE_POSITIONS = DECODED_TOPICS + "SELECT * FROM position_rows"
PRESENCE_POSITIONS = DECODED_TOPICS + "SELECT * FROM presence"

PRESENCE_UNIQUE_DEVICES = DECODED_TOPICS + "SELECT count(DISTINCT key) AS devices FROM presence"

UNIQUE_DEVICES_LATEST = DECODED_TOPICS + """
SELECT count(DISTINCT key) AS devices FROM sighting_latest WHERE position <> 'NO_POSITION'"""

DISTINCT_DEVICES_ANY_RANGE = DECODED_TOPICS + "SELECT count(DISTINCT key) AS devices FROM sighting_rows"

LATEST_DEVICE_POSITION = DECODED_TOPICS + """
SELECT key, seq, arrived, position, sensorName, spotId, seenEpoch FROM presence
QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1"""

DEVICE_VISIT_SESSIONS = DECODED_TOPICS + "," + VISITS + f"""
SELECT key, visit_start, visit_end, sightings, {_name('code')} AS best_position FROM visits"""

DAILY_VISIT_DWELL = DECODED_TOPICS + "," + VISITS + f"""
SELECT {_day('visit_start')} AS day, count(*) AS visits, count(DISTINCT key) AS devices,
       avg(visit_end - visit_start) AS mean_dwell, max(visit_end - visit_start) AS max_dwell
FROM visits GROUP BY 1"""

UNIQUE_DEVICES_PER_SPOT = DECODED_TOPICS + """
SELECT spotId, count(DISTINCT key) AS devices FROM presence GROUP BY spotId"""

UNIQUE_DEVICES_BY_MANUFACTURER = DECODED_TOPICS + """
SELECT manufacturer, count(DISTINCT key) AS devices FROM presence GROUP BY manufacturer"""

UNIQUE_DEVICES_BY_COUNTRY = DECODED_TOPICS + """
SELECT CASE grouping(countryId, stateId, cityId) WHEN 0 THEN 'city' WHEN 1 THEN 'state'
            WHEN 3 THEN 'country' ELSE 'all' END AS level,
       countryId, stateId, cityId, count(DISTINCT key) AS devices
FROM presence GROUP BY ROLLUP (countryId, stateId, cityId)"""

TOP_DEVICES_BY_SIGHTINGS = DECODED_TOPICS + """
SELECT CAST(row_number() OVER (ORDER BY sightings DESC, key ASC) AS INTEGER) AS rank,
       key, sightings
FROM (SELECT key, count(*) AS sightings FROM presence GROUP BY key)
QUALIFY rank <= 20"""

RETURNING_DEVICES_DAILY = DECODED_TOPICS + f"""
SELECT day, count(*) AS devices, count(*) FILTER (WHERE day = first_day) AS new_devices,
       count(*) FILTER (WHERE day <> first_day) AS returning_devices
FROM (SELECT key, day, min(day) OVER (PARTITION BY key) AS first_day
      FROM (SELECT DISTINCT key, {_day('seenEpoch')} AS day FROM presence))
GROUP BY day"""

VISIT_FREQUENCY_HISTOGRAM = DECODED_TOPICS + f"""
SELECT days_seen, count(*) AS devices
FROM (SELECT key, count(DISTINCT {_day('seenEpoch')}) AS days_seen FROM presence GROUP BY key)
GROUP BY days_seen"""

HOURLY_PRESENCE_BY_SPOT = DECODED_TOPICS + f"""
SELECT spotId, window_start, {_name('code')} AS position, count(*) AS devices
FROM (SELECT spotId, {_window('seenEpoch', 3600)} AS window_start, key,
             max({_code('position')}) AS code
      FROM presence GROUP BY 1, 2, 3)
GROUP BY spotId, window_start, code"""

DAILY_CAPTURE_RATE_PER_SPOT = DECODED_TOPICS + f"""
SELECT spotId, day, count(*) AS devices, count(*) FILTER (WHERE inside) AS inside_devices,
       count(*) FILTER (WHERE inside) / count(*) AS capture_rate
FROM (SELECT spotId, {_day('seenEpoch')} AS day, key, bool_or(position = 'IN') AS inside
      FROM presence GROUP BY 1, 2, 3)
GROUP BY spotId, day"""

ZONE_COUNTS_ASOF = DECODED_TOPICS + """
SELECT position, count(*) AS sightings, count(DISTINCT key) AS devices
FROM sighting_asof GROUP BY position"""

ZONE_COUNTS_LATEST = DECODED_TOPICS + """
SELECT position, count(*) AS sightings, count(DISTINCT key) AS devices
FROM sighting_latest GROUP BY position"""

SENSOR_ZONE_COUNTS = DECODED_TOPICS + """
SELECT sensorName, position, count(*) AS sightings, count(DISTINCT key) AS devices
FROM sighting_asof GROUP BY sensorName, position"""

FIRST_SEEN_DEVICES = DECODED_TOPICS + """
SELECT key, seq, arrived, position, seenEpoch FROM position_rows
QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq) = 1"""

FIRST_SIGNUPS = DECODED_TOPICS + """
SELECT key, seq, arrived, username FROM signup_rows
QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq) = 1"""

DEVICE_COUNT_HISTORY = _count_history("position_rows", "new_devices")
REGISTERED_COUNT_HISTORY = _count_history("signup_rows", "new_users")

DAILY_UNIQUE_DEVICES = _unique_per_window(86400)
HOURLY_UNIQUE_DEVICES = _unique_per_window(3600)
MINUTE_UNIQUE_DEVICES = _unique_per_window(60)

DAILY_PRESENCE_COUNTS = _presence_per_window(86400)
HOURLY_PRESENCE_COUNTS = _presence_per_window(3600)
MINUTE_PRESENCE_COUNTS = _presence_per_window(60)

# An hour is published ten minutes after its end, from the records that had arrived by then.
LATE_PRESENCE_CORRECTIONS = DECODED_TOPICS + f""",
device_hours AS (
  SELECT {_window('seenEpoch', 3600)} AS window_start, key, max({_code('position')}) AS code,
         max({_code('position')}) FILTER (WHERE epoch_us(arrived) < (seenEpoch::BIGINT // 3600 * 3600 + 4200) * 1000000) AS in_time
  FROM position_rows GROUP BY 1, 2)
SELECT window_start, {_name('code')} AS position, sum(published)::BIGINT AS published,
       (sum(devices) - sum(published))::BIGINT AS correction, sum(devices)::BIGINT AS devices
FROM (SELECT window_start, code, 0 AS published, 1 AS devices FROM device_hours
      UNION ALL SELECT window_start, in_time, 1, 0 FROM device_hours WHERE in_time IS NOT NULL)
GROUP BY window_start, code"""

DEVICE_PROFILE = DECODED_TOPICS + f"""
SELECT key, min(seenEpoch) AS first_seen, max(seenEpoch) AS last_seen, count(*) AS sightings,
       count(DISTINCT sensorName) AS sensors, count(DISTINCT {_day('seenEpoch')}) AS days
FROM sighting_rows GROUP BY key"""

RSSI_PROFILE_PER_SENSOR = DECODED_TOPICS + """
SELECT sensorName, count(*) AS sightings, min(rssi) AS min_rssi, max(rssi) AS max_rssi,
       avg(rssi) AS mean_rssi
FROM sighting_rows GROUP BY sensorName"""

SENSOR_HOURLY_SIGHTINGS = DECODED_TOPICS + f"""
SELECT sensorName, {_window('seenEpoch', 3600)} AS window_start, count(*) AS sightings,
       count(DISTINCT key) AS devices
FROM sighting_rows GROUP BY 1, 2"""

SETTINGS_DEFAULTS = DECODED_TOPICS + "SELECT * FROM setting_rows"

SETTINGS_LATEST = DECODED_TOPICS + "SELECT * FROM settings_latest"

SETTINGS_HISTORY = DECODED_TOPICS + "SELECT * FROM settings_history"

ENRICH_WITH_LATEST_SETTINGS = DECODED_TOPICS + """
SELECT seq, key, sensorName, rssi, matched, id, spot, sensorId, location, inEdge, limitEdge, outEdge
FROM sighting_latest"""

UNORDERED_EDGE_SETTINGS = DECODED_TOPICS + """
SELECT key, inEdge, limitEdge, outEdge, limitEdge < inEdge AS limit_reachable,
       outEdge < inEdge AND outEdge < limitEdge AS out_reachable
FROM settings_latest WHERE NOT (inEdge > limitEdge AND limitEdge > outEdge)"""

ORPHAN_SETTINGS = DECODED_TOPICS + """
SELECT key, id, arrived FROM settings_latest
WHERE key NOT IN (SELECT sensorName FROM sighting_rows)"""

UNKNOWN_SENSOR_SIGHTINGS = DECODED_TOPICS + """
SELECT sensorName, count(*) AS unmatched, count(DISTINCT key) AS devices,
       min(arrived) AS first_arrived, max(arrived) AS last_arrived
FROM sighting_asof WHERE NOT matched GROUP BY sensorName"""

ASOF_LATEST_ZONE_CHANGES = DECODED_TOPICS + """
SELECT a.seq, a.key, a.sensorName, a.rssi, a.position AS asof_position, l.position AS latest_position
FROM sighting_asof a JOIN sighting_latest l USING (seq)
WHERE a.position <> l.position"""

SETTINGS_AUDIT = DECODED_TOPICS + """,
setting_rejects AS (
  SELECT DISTINCT key, seq FROM setting_raw
  WHERE key IS NOT NULL AND seq NOT IN (SELECT seq FROM setting_rows)),
audit_keys AS (SELECT key FROM setting_rows UNION SELECT key FROM setting_rejects)
SELECT k.key,
  (SELECT count(*) FROM setting_rows r WHERE r.key = k.key AND NOT r.deleted) AS versions,
  (SELECT count(*) FROM setting_rows r WHERE r.key = k.key AND r.deleted) AS deletions,
  (SELECT count(*) FROM setting_rejects r WHERE r.key = k.key) AS rejected,
  (SELECT max(arrived) FROM setting_rows r WHERE r.key = k.key) AS last_change,
  k.key IN (SELECT key FROM settings_latest) AS live
FROM audit_keys k"""

SILENT_SENSORS = DECODED_TOPICS + """,
sighting_end AS (SELECT max(arrived) AS end_at FROM sighting_rows)
SELECT l.key, (SELECT max(arrived) FROM sighting_rows s WHERE s.sensorName = l.key) AS last_arrived
FROM settings_latest l
WHERE NOT EXISTS (
  SELECT 1 FROM sighting_rows s, sighting_end e
  WHERE s.sensorName = l.key AND s.arrived > e.end_at - INTERVAL 24 HOURS AND s.arrived <= e.end_at)"""

DECODE_SIGNUPS = DECODED_TOPICS + "SELECT key, seq, arrived, username FROM signup_rows"

LOCATION_DEFAULTS = DECODED_TOPICS + """
SELECT seq, key, countryId, stateId, cityId, zipCode, generation FROM sighting_rows"""

PAYLOAD_GENERATIONS = DECODED_TOPICS + f"""
SELECT {_day('seenEpoch')} AS day, generation, count(*) AS sightings
FROM sighting_rows GROUP BY 1, 2"""


def _rejects(topic: str, raw: str, rows: str, null_value: bool, position: bool) -> str:
    reasons = ["WHEN key IS NULL THEN 'null_key'"]
    if null_value:
        reasons.append("WHEN value IS NULL THEN 'null_value'")
    reasons.append("WHEN v IS NULL OR json_type(v) <> 'OBJECT' THEN 'malformed'")
    if position:
        reasons.append("WHEN json_type(v, '$.position') = 'VARCHAR' "
                       "AND json_extract_string(v, '$.position') NOT IN "
                       "('IN', 'LIMIT', 'OUT', 'NO_POSITION') "
                       "AND seq IN (SELECT seq FROM position_shape_ok) THEN 'bad_position'")
    reasons.append("ELSE 'missing_field'")
    cases = "\n         ".join(reasons)
    return f"""
  SELECT DISTINCT '{topic}' AS topic, seq, key,
    CASE {cases} END AS reason
  FROM {raw} WHERE seq NOT IN (SELECT seq FROM {rows})"""


REJECTS = DECODED_TOPICS + f""",
position_shape_ok AS (
  SELECT seq FROM position_raw
  WHERE json_type(v) = 'OBJECT' AND json_type(v, '$.deviceDetectedEvent') = 'OBJECT'
    AND {_detection_ok('v', '$.deviceDetectedEvent')}),
rejects AS (
{_rejects('sightings', 'sighting_raw', 'sighting_rows', True, False)}
  UNION ALL
{_rejects('device_positions', 'position_raw', 'position_rows', True, True)}
  UNION ALL
{_rejects('sensor_settings', 'setting_raw', 'setting_rows', False, False)}
  UNION ALL
{_rejects('signups', 'signup_raw', 'signup_rows', True, False)})
"""

REJECT_BAD_RECORDS = REJECTS + "SELECT topic, seq, key, reason FROM rejects"

LOAD_DAILY_TABLES = REJECTS + """,
landed AS (SELECT 'sightings' AS topic, seq, arrived FROM sightings
           UNION ALL SELECT 'device_positions', seq, arrived FROM device_positions)
SELECT topic, CAST(make_timestamp(epoch_us(arrived)) AS DATE) AS arrival_day, count(*) AS landed,
       count(*) - count(DISTINCT seq) AS copies, count(DISTINCT seq) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(DISTINCT seq) FILTER (WHERE reason IS NULL) AS stored
FROM landed LEFT JOIN rejects USING (topic, seq) GROUP BY 1, 2"""

REJECT_SUMMARY = REJECTS + """
SELECT topic, reason, count(*) AS records FROM rejects GROUP BY topic, reason"""

POSITION_CODES = """
SELECT DISTINCT seq, key, position, code, code IS NOT NULL AS known
FROM (SELECT seq, key,
             CASE WHEN json_type(value, '$.position') = 'VARCHAR'
                  THEN json_extract_string(value, '$.position') END AS position,
             CASE json_extract_string(value, '$.position')
                  WHEN 'IN' THEN 3 WHEN 'LIMIT' THEN 2 WHEN 'OUT' THEN 1 WHEN 'NO_POSITION' THEN -1
             END AS code
      FROM (SELECT seq, key, CASE WHEN json_valid(value) THEN value END AS value
            FROM device_positions)
      WHERE json_type(value) = 'OBJECT')"""

LANDING_DUPLICATES = " UNION ALL ".join(
    f"SELECT '{t}' AS topic, seq, count(*) AS copies FROM {t} GROUP BY seq HAVING count(*) > 1"
    for t in ("sightings", "device_positions", "sensor_settings", "signups"))

REDELIVERED_RECORDS = " UNION ALL ".join(f"""
SELECT '{t}' AS topic, key, min(seq) AS first_seq, max(seq) AS last_seq,
       count(DISTINCT seq) AS deliveries,
       CAST(floor((epoch_us(max(arrived)) - epoch_us(min(arrived))) / 1000000.0) AS BIGINT) AS lag_seconds
FROM {t} WHERE key IS NOT NULL AND value IS NOT NULL
GROUP BY key, value HAVING count(DISTINCT seq) > 1""" for t in ("sightings", "device_positions", "signups"))

DEVICE_KEY_ANOMALIES = DECODED_TOPICS + """
SELECT seq, key, clientMac, canonical, matches
FROM (SELECT seq, key, clientMac,
             regexp_full_match(key, '[0-9a-f]{2}(:[0-9a-f]{2}){5}') AS canonical,
             key = clientMac AS matches
      FROM sighting_rows)
WHERE NOT canonical OR NOT matches"""

SIGNUP_KEY_MISMATCH = DECODED_TOPICS + """
SELECT seq, key, username FROM signup_rows WHERE key <> username"""

ARRIVAL_LAG_PROFILE = DECODED_TOPICS + f"""
SELECT {_arrival_day('arrived')} AS day,
       CASE WHEN lag < 0 THEN 'early' WHEN lag < 10 THEN '0-10s' WHEN lag < 600 THEN '10s-10m'
            WHEN lag < 3600 THEN '10m-1h' WHEN lag < 86400 THEN '1h-1d' ELSE 'over-1d' END AS band,
       count(*) AS sightings
FROM (SELECT arrived, epoch_us(arrived) / 1000000.0 - seenEpoch AS lag FROM sighting_rows)
GROUP BY 1, 2"""

SENSOR_RSSI_DRIFT = DECODED_TOPICS + f"""
SELECT sensorName, day, sightings, median_rssi,
       lag(day) OVER w AS prev_day,
       lag(median_rssi) OVER w AS prev_median_rssi,
       median_rssi - lag(median_rssi) OVER w AS median_change
FROM (SELECT sensorName, {_day('seenEpoch')} AS day, count(*) AS sightings,
             CAST(quantile_cont(rssi, 0.5) AS DOUBLE) AS median_rssi
      FROM sighting_rows GROUP BY 1, 2)
WINDOW w AS (PARTITION BY sensorName ORDER BY day)"""

SETTINGS_CHANGE_IMPACT_DAILY = DECODED_TOPICS + f"""
SELECT sensorName, day, sightings, asof_devices, latest_devices,
       latest_devices - asof_devices AS device_change, changed_sightings
FROM (SELECT a.sensorName, {_day('a.seenEpoch')} AS day, count(*) AS sightings,
             count(DISTINCT CASE WHEN a.position <> 'NO_POSITION' THEN a.key END) AS asof_devices,
             count(DISTINCT CASE WHEN l.position <> 'NO_POSITION' THEN l.key END) AS latest_devices,
             sum(CASE WHEN a.position <> l.position THEN 1 ELSE 0 END) AS changed_sightings
      FROM sighting_asof a JOIN sighting_latest l USING (seq)
      GROUP BY 1, 2)"""

DEVICE_OS_MIX_DAILY = DECODED_TOPICS + f""",
reported_os AS (
  SELECT DISTINCT seq, lower(json_extract_string(v, '$.device.os')) AS os FROM sighting_raw)
SELECT {_day('seenEpoch')} AS day, os, count(DISTINCT key) AS devices
FROM presence JOIN reported_os USING (seq)
GROUP BY 1, 2"""

SPOT_VISITS = """
spot_visit_points AS (
  SELECT spotId, key, seenEpoch, position,
         CASE WHEN seenEpoch - lag(seenEpoch) OVER w > 900 OR lag(seenEpoch) OVER w IS NULL
              THEN 1 ELSE 0 END AS new_visit
  FROM presence WINDOW w AS (PARTITION BY spotId, key ORDER BY seenEpoch)),
spot_visit_ids AS (
  SELECT *, sum(new_visit) OVER (PARTITION BY spotId, key ORDER BY seenEpoch, new_visit DESC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit
  FROM spot_visit_points),
spot_visits AS (
  SELECT spotId, key, min(seenEpoch)::BIGINT AS visit_start, max(seenEpoch)::BIGINT AS visit_end,
         max(""" + _code("position") + """) AS code
  FROM spot_visit_ids GROUP BY spotId, key, visit)
"""

ZONE_DWELL_PER_SPOT = DECODED_TOPICS + "," + SPOT_VISITS + f"""
SELECT spotId, {_day('visit_start')} AS day, {_name('code')} AS position, count(*) AS visits,
       count(DISTINCT key) AS devices, sum(visit_end - visit_start)::BIGINT AS total_dwell,
       avg(visit_end - visit_start) AS mean_dwell
FROM spot_visits GROUP BY 1, 2, 3"""

# Counts the devices of every second, one by one.
PEAK_OCCUPANCY_PER_SPOT = DECODED_TOPICS + "," + SPOT_VISITS + f"""
SELECT spotId, {_day('t')} AS day, max(devices) AS peak_devices,
       {_window('min_by(t, (-devices, t))', 1)} AS peak_time
FROM (SELECT spotId, t, count(DISTINCT key) AS devices
      FROM (SELECT spotId, key, unnest(range(visit_start, visit_end + 1)) AS t FROM spot_visits)
      GROUP BY spotId, t)
GROUP BY 1, 2"""

VISITOR_FLOWS_BETWEEN_SPOTS = DECODED_TOPICS + """
SELECT from_spot, spotId AS to_spot, count(*) AS moves, count(DISTINCT key) AS devices
FROM (SELECT key, spotId, lag(spotId) OVER (PARTITION BY key ORDER BY seenEpoch, seq) AS from_spot FROM presence)
WHERE from_spot <> spotId GROUP BY 1, 2"""

WEEKLY_DEVICE_RETENTION = DECODED_TOPICS + f""",
weeks AS (SELECT DISTINCT key, date_trunc('week', {_day('seenEpoch')})::DATE AS week FROM presence),
cohorts AS (SELECT key, min(week) AS cohort_week FROM weeks GROUP BY key)
SELECT cohort_week, (week - cohort_week) // 7 AS weeks_later, count(*) AS devices,
       count(*) / (SELECT count(*) FROM cohorts AS c WHERE c.cohort_week = cohorts.cohort_week) AS retention
FROM weeks JOIN cohorts USING (key) GROUP BY 1, 2"""

WIFI_SESSIONS = """
SELECT sessionId,
  arg_max(username, (eventTime, seq)) FILTER (username IS NOT NULL) AS username,
  arg_max(clientMac, (eventTime, seq)) FILTER (clientMac IS NOT NULL) AS clientMac,
  arg_max(spotId, (eventTime, seq)) FILTER (spotId IS NOT NULL) AS spotId,
  min(eventTime) AS started, max(eventTime) AS ended, COALESCE(bool_or(status = 'STOP'), false) AS closed,
  sum(CASE WHEN lastIn <= bytesIn THEN bytesIn - lastIn ELSE bytesIn END)::BIGINT AS bytesIn,
  sum(CASE WHEN lastOut <= bytesOut THEN bytesOut - lastOut ELSE bytesOut END)::BIGINT AS bytesOut
FROM (SELECT *, last_value(bytesIn IGNORE NULLS) OVER earlier AS lastIn, last_value(bytesOut IGNORE NULLS) OVER earlier AS lastOut
      FROM (SELECT DISTINCT * FROM session_activity)
      WINDOW earlier AS (PARTITION BY sessionId ORDER BY eventTime, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
GROUP BY sessionId"""

PERSONAL_DEVICES = f"""
wifi AS ({WIFI_SESSIONS}),
pairs AS (SELECT DISTINCT username, lower(clientMac) AS device FROM wifi WHERE username IS NOT NULL AND clientMac IS NOT NULL),
personal AS (
  SELECT * FROM pairs WHERE device IN (SELECT device FROM pairs GROUP BY device HAVING count(*) <= 20))
"""

RESOLVE_VISITORS = f"""
WITH RECURSIVE {PERSONAL_DEVICES},
linked AS (SELECT DISTINCT a.username AS a, b.username AS b FROM personal a JOIN personal b USING (device)),
reached AS (
  SELECT DISTINCT username AS start, username AS account FROM pairs
  UNION SELECT r.start, l.b FROM reached r JOIN linked l ON l.a = r.account),
accounts AS (SELECT start AS username, min(account) AS visitor FROM reached GROUP BY start),
members AS (
  SELECT 'user' AS kind, username AS id, visitor FROM accounts
  UNION SELECT 'device', device, visitor FROM personal JOIN accounts USING (username))
SELECT kind, id, visitor, count(*) FILTER (kind = 'user') OVER same AS users, count(*) FILTER (kind = 'device') OVER same AS devices
FROM members WINDOW same AS (PARTITION BY visitor)"""

SIGNUP_CONVERSION_BY_SPOT = DECODED_TOPICS + f""",
{PERSONAL_DEVICES},
first_signup AS (SELECT key, arrived FROM signup_rows QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq) = 1),
credited AS (
  SELECT f.key, (SELECT arg_max(p.spotId, (p.seenEpoch, p.seq)) FROM presence p JOIN personal d ON lower(p.key) = d.device
                 WHERE d.username = f.key AND to_timestamp(p.seenEpoch) <= f.arrived) AS spotId
  FROM first_signup f),
by_spot AS (
  SELECT spotId, count(DISTINCT key) AS devices, 0 AS signups FROM presence GROUP BY spotId
  UNION ALL SELECT spotId, 0, count(*) FROM credited GROUP BY spotId)
SELECT spotId, sum(devices) AS devices, sum(signups) AS signups,
       CASE WHEN sum(devices) > 0 THEN sum(signups) / sum(devices) END AS conversion
FROM by_spot GROUP BY spotId"""

DAILY_VENUE_REPORT = DECODED_TOPICS + f""",
clocks AS (
  SELECT p.*, timezone(COALESCE(timeZone, 'UTC'), to_timestamp(seenEpoch)) AS clock
  FROM presence p LEFT JOIN spots USING (spotId)),
local AS (SELECT *, clock::DATE AS day, hour(clock) AS hour, min(clock::DATE) OVER (PARTITION BY spotId, key) AS first_day FROM clocks),
hours AS (
  SELECT spotId, day, hour FROM local GROUP BY spotId, day, hour
  QUALIFY row_number() OVER (PARTITION BY spotId, day ORDER BY count(DISTINCT key) DESC, hour) = 1),
starts AS (
  SELECT *, COALESCE(seenEpoch - lag(seenEpoch) OVER (PARTITION BY spotId, key ORDER BY seenEpoch, seq) > 900, true) AS starts
  FROM local),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY spotId, key ORDER BY seenEpoch, seq) AS visit FROM starts),
stays AS (
  SELECT spotId, arg_min(day, seenEpoch) AS day, max(seenEpoch) - min(seenEpoch) AS dwell FROM numbered GROUP BY spotId, key, visit),
by_day AS (SELECT spotId, day, count(*) AS visits, avg(dwell) AS mean_dwell FROM stays GROUP BY ALL)
SELECT spotId, day, count(DISTINCT key) AS devices, count(DISTINCT key) FILTER (day = first_day) AS new_devices,
       count(DISTINCT key) FILTER (position = 'IN') AS inside_devices, any_value(hours.hour) AS busiest_hour,
       COALESCE(any_value(visits), 0) AS visits, any_value(mean_dwell) AS mean_dwell
FROM local JOIN hours USING (spotId, day) LEFT JOIN by_day USING (spotId, day) GROUP BY spotId, day"""

ERASE_USERS = f"""
WITH wifi AS ({WIFI_SESSIONS}),
asked AS (SELECT username, max(requested) AS until FROM erasure_requests WHERE username IS NOT NULL GROUP BY username),
own AS (
  SELECT lower(trim(clientMac)) AS device, any_value(until) AS until FROM wifi LEFT JOIN asked USING (username)
  WHERE username IS NOT NULL AND clientMac IS NOT NULL GROUP BY 1 HAVING count(DISTINCT username) = 1 AND any_value(until) IS NOT NULL),
objects AS (
  SELECT topic, key, arrived, CASE WHEN json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT' THEN value END AS v
  FROM (SELECT 'signups' AS topic, * FROM signups UNION ALL SELECT 'sightings', * FROM sightings
        UNION ALL SELECT 'device_positions', * FROM device_positions)),
named AS (
  SELECT topic, arrived, key, json_extract_string(v, CASE topic WHEN 'signups' THEN '$.username'
    WHEN 'sightings' THEN '$.device.clientMac' ELSE '$.deviceDetectedEvent.device.clientMac' END) AS name FROM objects),
checked AS (
  SELECT topic, CASE WHEN topic = 'signups'
    THEN EXISTS (SELECT 1 FROM asked WHERE username IN (key, name) AND arrived <= until)
    ELSE EXISTS (SELECT 1 FROM own WHERE device IN (lower(trim(key)), lower(trim(name))) AND arrived <= until) END AS erased
  FROM named
  UNION ALL
  SELECT 'session_activity', COALESCE(a.arrived <= until, false)
  FROM session_activity a JOIN wifi USING (sessionId) LEFT JOIN asked ON asked.username = wifi.username)
SELECT topic, count(*) FILTER (erased) AS erased, count(*) FILTER (NOT COALESCE(erased, false)) AS kept FROM checked GROUP BY topic"""
