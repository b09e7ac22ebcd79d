"""Hand-worked cases for classification, the settings lookup, the counters and decoding."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from footfall.functions.zones import classify, zone_code
from footfall.operators.counters import count_history, distinct_key_count, first_seen
from footfall.operators.presence import presence_positions
from footfall.operators.settings import (
    enrich_with_latest, enrich_with_setting_asof, settings_history, settings_latest, with_position,
)
from footfall.schemas import ENVELOPE
from footfall.sources.decode import (
    decode_positions, decode_settings, decode_sightings, decode_signups, reject_positions,
    reject_settings, reject_sightings, reject_signups,
)

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def detection(sensor="door", rssi=-50, seen=1704067200, **extra):
    # Made up for the test: a detection payload in the newest form.
    d = {"apMac": "02:00:00:00:00:01", "groupName": "north", "hotSpot": "mall",
         "sensorName": sensor, "spotId": "spot-1",
         "device": {"clientMac": "02:00:00:00:10:01", "ipv4": None, "ipv6": None,
                    "location": {"lat": 40.4, "lng": -3.7, "unc": None, "x": ["1.5", None],
                                 "y": []},
                    "manufacturer": "Acme", "os": None, "rssi": rssi, "seenEpoch": seen,
                    "seenTime": "2024-01-01T00:00:00Z", "ssid": None},
         "apFloors": [], "countryLocation": {"countryId": "ES", "stateId": "MD", "cityId": "MAD"}}
    d.update(extra)
    return d


def rows(spark, records):
    """Raw topic rows from (key, value, seq, seconds after T0)."""
    data = [(k, v if v is None or isinstance(v, str) else json.dumps(v), seq,
             T0 + dt.timedelta(seconds=s)) for k, v, seq, s in records]
    return spark.createDataFrame(data, ENVELOPE)


CLASSIFY = [
    (-35, -45, -300, 20, "IN"), (-35, -45, -300, -35, "IN"), (-35, -45, -300, -36, "LIMIT"),
    (-35, -45, -300, -45, "LIMIT"), (-35, -45, -300, -46, "OUT"), (-35, -45, -300, -300, "OUT"),
    (-35, -45, -300, -301, "NO_POSITION"), (-50, -50, -50, -50, "IN"),
    (-60, -40, -80, -50, "IN"), (-60, -40, -80, -61, "OUT"),
]


def test_classification_edges_are_inclusive_and_first_match_wins(spark):
    df = spark.createDataFrame(CLASSIFY, "i int, l int, o int, r int, expected string")
    got = df.select(classify("r", "i", "l", "o").alias("p"), "expected").collect()
    assert [r.p for r in got] == [r.expected for r in got]


def test_zone_codes_exact_names_only(spark):
    df = spark.createDataFrame([("IN",), ("LIMIT",), ("OUT",), ("NO_POSITION",), ("in",),
                                ("NEAR",), (None,)], "p string")
    assert [r.c for r in df.select(zone_code("p").alias("c")).collect()] == [3, 2, 1, -1, None,
                                                                           None, None]


def test_settings_lookup_steps(spark):
    """After each settings step a detection from sensor "door" with rssi -50 arrives."""
    steps = [
        (None, "OUT"),
        (("hall", {"id": "door", "sensorId": "door", "inEdge": -90}), "OUT"),
        (("door", {"id": "x", "inEdge": -55}), "IN"),
        (("door", {"id": "x", "limitEdge": -60}), "LIMIT"),
        (("door", None), "OUT"),
    ]
    log = []
    for i, (record, expected) in enumerate(steps):
        if record is not None:
            log.append((record[0], record[1], 100 + i, 10 * i))
        settings = decode_settings(rows(spark, log)) if log else decode_settings(rows(spark, [
            ("unused", None, 1, 0)]))
        sighting = decode_sightings(rows(spark, [("dev", detection(), 1000 + i, 10 * i + 5)]))
        latest = with_position(enrich_with_latest(sighting, settings_latest(settings)))
        asof = with_position(enrich_with_setting_asof(sighting, settings_history(settings)))
        assert latest.select("position").first().position == expected, i
        assert asof.select("position").first().position == expected, i


def test_asof_lookup_is_not_retroactive(spark):
    settings = decode_settings(rows(spark, [("door", {"id": "x", "inEdge": -55}, 10, 100),
                                            ("door", {"id": "x", "inEdge": -20}, 11, 200),
                                            ("door", None, 12, 300)]))
    sightings = decode_sightings(rows(spark, [("a", detection(), 1, 50), ("b", detection(), 2, 100),
                                              ("c", detection(), 3, 150), ("d", detection(), 4, 250),
                                              ("e", detection(), 5, 300)]))
    got = {r.key: r.position for r in with_position(
        enrich_with_setting_asof(sightings, settings_history(settings))).collect()}
    assert got == {"a": "OUT", "b": "IN", "c": "IN", "d": "OUT", "e": "OUT"}


def test_one_row_per_sighting_even_with_shared_arrival(spark):
    # Two versions of one key share an arrival time: the earlier is never in force.
    settings = decode_settings(rows(spark, [("door", {"id": "x", "inEdge": -55}, 10, 100),
                                            ("door", {"id": "x", "inEdge": -20}, 11, 100)]))
    sightings = decode_sightings(rows(spark, [("a", detection(), 1, 100)]))
    out = with_position(enrich_with_setting_asof(sightings, settings_history(settings))).collect()
    assert len(out) == 1 and out[0].inEdge == -20


def test_counter_counts_keys_exactly_and_once(spark):
    recs = [("a", detection(), 1, 0), ("b", detection(), 2, 1), ("a", detection(), 3, 2),
            ("a", detection(rssi=-10), 4, 3), ("c", detection(seen=1672531200), 5, 4),
            ("b", detection(), 6, 5), ("A", detection(), 7, 6), ("a ", detection(), 8, 7),
            (None, detection(), 9, 8), ("a", detection(), 1, 0)]
    df = decode_sightings(rows(spark, recs))
    assert distinct_key_count(df).first().devices == 5
    firsts = {r.key: r.seq for r in first_seen(df).collect()}
    assert firsts == {"a": 1, "b": 2, "c": 5, "A": 7, "a ": 8}


def test_out_of_range_only_device_is_not_counted(spark):
    settings = decode_settings(rows(spark, [("door", {"id": "x"}, 10, 0)]))
    s = decode_sightings(rows(spark, [("far", detection(rssi=-400), 1, 5),
                                      ("near", detection(rssi=-40), 2, 6)]))
    p = presence_positions(s, settings_history(settings))
    assert distinct_key_count(p).first().devices == 1


def test_count_history_is_a_strictly_increasing_prefix_sum(spark):
    recs = [(k, detection(), i, 30 * i) for i, k in enumerate("abacdbeaf")]
    h = count_history(decode_sightings(rows(spark, recs)).select("key", "arrived"), "new")
    got = [(r.new, r.total) for r in h.orderBy("minute_start").collect()]
    assert got == [(2, 2), (1, 3), (1, 4), (1, 5), (1, 6)]


DECODING = [
    ({k: v for k, v in detection().items() if k != "countryLocation"}, None, 1),
    (detection(countryLocation={"countryId": "ES", "stateId": "M", "cityId": "C"}), None, 2),
    (detection(countryLocation={"countryId": "ES", "stateId": "M", "cityId": "C",
                                "zipCode": "28001"}), None, 3),
    (detection(countryLocation=None), None, 1),
    (detection(extra_field=1), None, 2),
    ({k: v for k, v in detection().items() if k != "sensorName"}, "missing_field", None),
    ({k: v for k, v in detection().items() if k != "apFloors"}, "missing_field", None),
    (detection(countryLocation={"countryId": "ES", "stateId": "M"}), "missing_field", None),
    (detection(rssi="-61"), "missing_field", None),
    (detection(rssi=-40.7), "missing_field", None),
    (detection(rssi=2 ** 31), "missing_field", None),
    (detection(rssi=None), "missing_field", None),
    ('{"apMac": "02:00', "malformed", None),
    ("", "malformed", None),
    ("[1, 2]", "malformed", None),
]


@pytest.mark.parametrize("payload,reason,generation", DECODING)
def test_sighting_decoding(spark, payload, reason, generation):
    raw = rows(spark, [("k", payload, 1, 0)])
    valid = decode_sightings(raw).collect()
    rejected = reject_sightings(raw).collect()
    if reason is None:
        assert len(valid) == 1 and not rejected
        assert valid[0].generation == generation
    else:
        assert not valid and [r.reason for r in rejected] == [reason]


def test_country_location_defaults(spark):
    raw = rows(spark, [("k", DECODING[1][0], 1, 0), ("k", DECODING[2][0], 2, 0),
                       ("k", DECODING[0][0], 3, 0)])
    got = {r.seq: r.countryLocation for r in decode_sightings(raw).collect()}
    assert got[1].zipCode == "" and got[2].zipCode == "28001" and got[3] is None


def test_reject_reason_order(spark):
    raw = rows(spark, [(None, None, 1, 0), ("k", None, 2, 0), ("k", "{", 3, 0),
                       ("k", {"deviceDetectedEvent": detection(), "position": "in"}, 4, 0),
                       ("k", {"deviceDetectedEvent": detection()}, 5, 0),
                       ("k", {"deviceDetectedEvent": detection(), "position": "LIMIT"}, 6, 0)])
    got = {r.seq: r.reason for r in reject_positions(raw).collect()}
    assert got == {1: "null_key", 2: "null_value", 3: "malformed", 4: "bad_position",
                   5: "missing_field"}
    assert [r.seq for r in decode_positions(raw).collect()] == [6]


def test_settings_decoding(spark):
    raw = rows(spark, [("s", {"id": "x", "spot": 5, "inEdge": None, "note": "extra"}, 1, 0),
                       ("s", {"id": "x", "limitEdge": "-40"}, 2, 0),
                       ("s", {"spot": "a"}, 3, 0), ("s", None, 4, 0), (None, None, 5, 0),
                       ("s", {"id": "x", "outEdge": 2 ** 40}, 6, 0), ("s", "{", 7, 0)])
    valid = {r.seq: r for r in decode_settings(raw).collect()}
    assert set(valid) == {1, 4}
    assert (valid[1].spot, valid[1].sensorId, valid[1].inEdge, valid[1].outEdge) == (
        "default", "default", -35, -300)
    assert valid[4].deleted and valid[4].id is None
    got = {r.seq: r.reason for r in reject_settings(raw).collect()}
    assert got == {2: "missing_field", 3: "missing_field", 5: "null_key", 6: "missing_field",
                   7: "malformed"}


def test_signup_decoding_keeps_text_exact(spark):
    # Made-up user names, including a decomposed accent.
    raw = rows(spark, [("José", {"username": "josé"}, 1, 0), ("josé", {"username": "x"}, 2, 0),
                       ("u", {"name": "u"}, 3, 0), ("v", {"username": None}, 4, 0),
                       ("w", None, 5, 0)])
    got = {r.seq: (r.key, r.username) for r in decode_signups(raw).collect()}
    assert got == {1: ("José", "josé"), 2: ("josé", "x")}
    reasons = {r.seq: r.reason for r in reject_signups(raw).collect()}
    assert reasons == {3: "missing_field", 4: "missing_field", 5: "null_value"}
    assert distinct_key_count(decode_signups(raw)).first().devices == 2


@pytest.mark.parametrize("payload, reason", [
    ('{"username": "ana"}', None), (' {"username": "12"} ', None), ('{"username": "ana", "n": {"username": 1}}', None),
    ('{"username": 123}', "missing_field"), ('{"username": true}', "missing_field"),
    ('{"username": {"a": 1}}', "missing_field"), ('{"username": ["a"]}', "missing_field"),
    ("{'username': 'ana'}", "malformed"), ('{"username": "ana"} x', "malformed"),
    ('{"username": "ana"}{}', "malformed"), ('{"username": "ana"},{}', "malformed"), ('{"username": "ana"}]', "malformed"),
])
def test_signups_are_read_strictly(spark, payload, reason):
    raw = spark.createDataFrame([("k", payload, 1)], "key string, value string, seq long").withColumn("arrived", F.current_timestamp())
    assert [r.reason for r in reject_signups(raw).collect()] == ([reason] if reason else [])
    assert decode_signups(raw).count() == (reason is None)


@pytest.mark.parametrize("rest", ["]}", "]", "}", ",{}", "],\"a\":[", " {}", ",", ":1", "\u00a0"])
def test_an_object_with_something_after_it_is_rejected_in_every_topic(spark, rest):
    payloads = [detection(), {"deviceDetectedEvent": detection(), "position": "IN"}, {"id": "x"}, {"username": "x"}]
    readers = [(decode_sightings, reject_sightings), (decode_positions, reject_positions),
               (decode_settings, reject_settings), (decode_signups, reject_signups)]
    for payload, (decode, reject) in zip(payloads, readers):
        raw = rows(spark, [("k", payload, 1, 0)])
        assert decode(raw).count() == 1
        raw = raw.withColumn("value", F.concat("value", F.lit(rest)))
        assert decode(raw).count() == 0
        assert [r.reason for r in reject(raw).collect()] == ["malformed"]


def test_settings_that_arrive_out_of_order_never_overlap(spark):
    rows = [("s", i, f"2024-03-0{day} 00:00:00", False) for i, day in enumerate([2, 5, 3, 6])]
    log = spark.createDataFrame(rows, "key string, seq long, arrived string, deleted boolean").withColumn(
        "arrived", F.to_timestamp("arrived"))
    for name in ("id", "spot", "sensorId", "location", "inEdge", "limitEdge", "outEdge"):
        log = log.withColumn(name, F.lit(None).cast("string"))
    spans = [(r.valid_from, r.valid_to) for r in settings_history(log).orderBy("seq").collect()]
    assert all(end == start for (_, end), (start, _) in zip(spans, spans[1:])) and spans[-1][1] is None
